"""DataFrame steps that clean comment bodies and build n-gram features.

Each step adds columns to a DataFrame and keeps every other column, so the
cleaner composes with scans, joins and filters.  The steps are separate
projections on purpose: the tokenizer is the expensive expression, and staging
keeps exactly one copy of it in the optimized plan even though several later
columns read the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancemeter.functions import text as tx

_TOKENS = "_tokens"
_WORDS = "_words"
_BIGRAMS = "_bigram_slots"
_TRIGRAMS = "_trigram_slots"


def strip_markup(df: DataFrame, col: str = "body", out: str = "markup_free") -> DataFrame:
    """Add ``out``: the text with forum markup removed."""
    return df.withColumn(out, tx.strip_markup(F.col(col)))


def strip_urls(df: DataFrame, col: str = "markup_free", out: str = "url_free") -> DataFrame:
    """Add ``out``: the text with bare web addresses removed (greedy rule)."""
    return df.withColumn(out, tx.strip_urls(F.col(col)))


def tokenize(df: DataFrame, col: str = "body", out: str = "tokens") -> DataFrame:
    """Add ``out``: word and punctuation tokens of the cleaned, lower-cased body."""
    cleaned = df.withColumn("_clean", tx.strip_urls(tx.strip_markup(F.col(col))))
    return cleaned.withColumn(out, tx.tokenize(F.col("_clean"))).drop("_clean")


def _gram_slots(df: DataFrame, tokens: str) -> DataFrame:
    staged = df.withColumn(_WORDS, tx.word_slots(F.col(tokens)))
    staged = staged.withColumn(_BIGRAMS, tx.bigram_slots(F.col(_WORDS)))
    return staged.withColumn(_TRIGRAMS, tx.trigram_slots(F.col(_WORDS), F.col(_BIGRAMS)))


def split_phrases(df: DataFrame, tokens: str = "tokens", out: str = "phrases") -> DataFrame:
    """Add ``out``: maximal runs of word tokens, cut at punctuation tokens."""
    parsed = df.withColumn("_parsed", F.array_join(F.col(tokens), " "))
    return parsed.withColumn(out, tx.phrases_from_parsed(F.col("_parsed"))).drop("_parsed")


def unigrams(df: DataFrame, tokens: str = "tokens", out: str = "unigrams") -> DataFrame:
    """Add ``out``: the word tokens, space-joined."""
    staged = df.withColumn(_WORDS, tx.word_slots(F.col(tokens)))
    return staged.withColumn(out, tx.join_slots(F.col(_WORDS))).drop(_WORDS)


def bigrams(df: DataFrame, tokens: str = "tokens", out: str = "bigrams") -> DataFrame:
    """Add ``out``: adjacent word pairs as ``a_b``, space-joined."""
    staged = _gram_slots(df, tokens)
    return staged.withColumn(out, tx.join_slots(F.col(_BIGRAMS))).drop(_WORDS, _BIGRAMS, _TRIGRAMS)


def trigrams(df: DataFrame, tokens: str = "tokens", out: str = "trigrams") -> DataFrame:
    """Add ``out``: adjacent word triples as ``a_b_c``, space-joined."""
    staged = _gram_slots(df, tokens)
    return staged.withColumn(out, tx.join_slots(F.col(_TRIGRAMS))).drop(_WORDS, _BIGRAMS, _TRIGRAMS)


def sanitize(df: DataFrame, col: str = "body") -> DataFrame:
    """Add ``parsed_text``, ``unigrams``, ``bigrams`` and ``trigrams`` for ``col``.

    All four are NULL for a NULL body and '' for a body without tokens.
    """
    staged = tokenize(df, col, _TOKENS)
    staged = _gram_slots(staged, _TOKENS)
    staged = staged.select(
        "*",
        F.array_join(F.col(_TOKENS), " ").alias("parsed_text"),
        tx.join_slots(F.col(_WORDS)).alias("unigrams"),
        tx.join_slots(F.col(_BIGRAMS)).alias("bigrams"),
        tx.join_slots(F.col(_TRIGRAMS)).alias("trigrams"),
    )
    return staged.drop(_TOKENS, _WORDS, _BIGRAMS, _TRIGRAMS)


def ngram_features(df: DataFrame, col: str = "body", out: str = "features") -> DataFrame:
    """Add ``out``: the feature bag of ``col`` (three whole gram strings, then their terms)."""
    staged = tokenize(df, col, _TOKENS)
    staged = _gram_slots(staged, _TOKENS)
    staged = staged.select(
        "*",
        tx.join_slots(F.col(_WORDS)).alias("_u"),
        tx.join_slots(F.col(_BIGRAMS)).alias("_b"),
        tx.join_slots(F.col(_TRIGRAMS)).alias("_t"),
    )
    staged = staged.withColumn(out, tx.feature_bag(F.col("_u"), F.col("_b"), F.col("_t")))
    return staged.drop(_TOKENS, _WORDS, _BIGRAMS, _TRIGRAMS, "_u", "_b", "_t")
