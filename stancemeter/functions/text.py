"""Column expressions that turn forum markdown into tokens and n-gram strings.

Every function here maps a Column to a Column using Spark's own string, regex
and array functions, so the whole cleaner runs inside the JVM with no Python
worker.  The steps and their order matter:

1. line feeds and tabs become spaces, then markup is deleted, then bare URLs;
   both deletions happen before lower-casing, so both are case-sensitive;
2. the text is lower-cased and cut into word and punctuation tokens;
3. punctuation tokens are nulled out, so pairs and triples of adjacent words
   built with ``zip_with`` never span a punctuation token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates pieces of text: exactly the characters on which
# Python's ``str.split()`` splits, written as the inside of a regex class.
WHITESPACE_CLASS = (
    r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# The six characters that count as punctuation tokens.
PUNCTUATION = ["?", ".", ",", "!", ":", ";"]
_PUNCT_CLASS = r"?.,!:;"

# Markup removed in one left-to-right pass: '__', one of * # [ ], or a
# parenthesised link target that starts with http:, https: or www.
MARKUP_PATTERN = r"(?s)__|[*#\[\]]|\((?:https?:|www\.).*?\)"

# A bare URL: from its start through the last dot of the text and the run of
# lower-case ASCII letters after it (greedy, no word boundary).
URL_PATTERN = r"(?s)(?:https?://|www\.).*\.[a-z]*"

# A token is one punctuation character, or a run of non-space characters that
# neither starts nor ends with punctuation (inner punctuation is kept).  The
# word is written as word-character runs joined by punctuation runs.  The
# quantifiers are possessive: without backtracking the matcher needs no stack,
# so a comment may hold any number of inner punctuation marks.
# The first 256 characters are listed one by one, since the matcher looks those up
# in a table; it tests every range of a class in turn.
_LATIN_WORD = "".join(
    rf"\x{code:02x}" for code in range(256) if not chr(code).isspace() and chr(code) not in PUNCTUATION
)
_WORD = rf"[[{_LATIN_WORD}][^\x00-\xff{WHITESPACE_CLASS}]]"
TOKEN_PATTERN = rf"[{_PUNCT_CLASS}]|{_WORD}++(?:[{_PUNCT_CLASS}]++{_WORD}++)*+"

# Splits a space-joined token string at punctuation tokens.
PHRASE_BREAK_PATTERN = rf"(?:^| )[{_PUNCT_CLASS}]"


def strip_markup(text: Column) -> Column:
    """Delete forum markup, keeping link text and dropping link targets."""
    spaced = F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\t"), F.lit(" "))
    return F.regexp_replace(spaced, MARKUP_PATTERN, "")


def strip_urls(text: Column) -> Column:
    """Delete a bare web address through the last dot of the text."""
    return F.regexp_replace(text, URL_PATTERN, "")


def tokenize(text: Column) -> Column:
    """Lower-case the text and cut it into word and punctuation tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def is_punctuation(token: Column) -> Column:
    """True for the six single-character punctuation tokens."""
    return token.isin(PUNCTUATION)


def word_slots(tokens: Column) -> Column:
    """The tokens with every punctuation token replaced by NULL."""
    return F.transform(tokens, lambda t: F.when(~is_punctuation(t), t))


def bigram_slots(words: Column) -> Column:
    """``a_b`` for each adjacent pair of word slots, NULL across punctuation."""
    return F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda a, b: F.concat(a, F.lit("_"), b),
    )


def trigram_slots(words: Column, bigrams: Column) -> Column:
    """``a_b_c`` for each run of three word slots, NULL across punctuation."""
    return F.zip_with(
        bigrams,
        F.slice(words, 3, F.size(words)),
        lambda ab, c: F.concat(ab, F.lit("_"), c),
    )


def join_slots(slots: Column) -> Column:
    """Space-join the non-NULL entries; '' when there are none."""
    return F.array_join(slots, " ")


def phrases_from_parsed(parsed_text: Column) -> Column:
    """Cut a space-joined token string into runs of word tokens."""
    pieces = F.split(parsed_text, PHRASE_BREAK_PATTERN)
    runs = F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p != "")
    return F.transform(runs, lambda p: F.split(p, " "))


def feature_bag(unigrams: Column, bigrams: Column, trigrams: Column) -> Column:
    """The model input: the three gram strings whole, then each split on spaces."""
    return F.concat(
        F.array(unigrams, bigrams, trigrams),
        F.split(unigrams, " "),
        F.split(bigrams, " "),
        F.split(trigrams, " "),
    )
