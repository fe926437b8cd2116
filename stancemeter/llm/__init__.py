"""Corpus preparation for language-model training: cleaning, deduplication, mixing, tokens."""
