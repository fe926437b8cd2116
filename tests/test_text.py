"""Text cleaning: hand-traced cases, contract examples and plan shape."""

import pytest
from pyspark.sql import functions as F

from stancemeter.functions.text import TOKEN_PATTERN
from stancemeter.operators import text as T

# [body, parsed_text, unigrams, bigrams, trigrams], traced by hand.
SANITIZE_CASES = [
    ["Hello, World! This is fine.", "hello , world ! this is fine .", "hello world this is fine", "this_is is_fine", "this_is_fine"],
    ["Wow", "wow", "wow", "", ""],
    ["", "", "", "", ""],
    ["?!...", "? ! . . .", "", "", ""],
    ["...wait what?!", ". . . wait what ? !", "wait what", "wait_what", ""],
    [",Both; ends", ", both ; ends", "both ends", "", ""],
    ["U.S. costs $3.50, isn't it", "u.s . costs $3.50 , isn't it", "u.s costs $3.50 isn't it", "costs_$3.50 isn't_it", ""],
    ["**Big** [news](https://a.com/x) #__now__", "big news now", "big news now", "big_news news_now", "big_news_now"],
    ["see http://a.com/x now. Keep this", "see keep this", "see keep this", "see_keep keep_this", "see_keep_this"],
    ["go https://a.com/path ok", "go /path ok", "go /path ok", "go_/path /path_ok", "go_/path_ok"],
    ["awww. so cute.", "a", "a", "", ""],
    ["HTTP://A.COM x", "http://a.com x", "http://a.com x", "http://a.com_x", ""],
    ['"No." (really)', '"no." (really)', '"no." (really)', '"no."_(really)', ""],
    ["a\tb\nc d", "a b c d", "a b c d", "a_b b_c c_d", "a_b_c b_c_d"],
    ["dont stop", "dont stop", "dont stop", "dont_stop", ""],
    ["[deleted]", "deleted", "deleted", "", ""],
    ["a_b c", "a_b c", "a_b c", "a_b_c", ""],
    ["x http://a.b\ry. z", "x z", "x z", "x_z", ""],
    ["ÉCOLE Größe", "école größe", "école größe", "école_größe", ""],
    ["_*_", "__", "__", "", ""],
    ["one two　three", "one two three", "one two three", "one_two two_three", "one_two_three"],
    ["  edge  spaces  ", "edge spaces", "edge spaces", "edge_spaces", ""],
]


@pytest.fixture(scope="module")
def sanitized(spark):
    rows = [(i, c[0]) for i, c in enumerate(SANITIZE_CASES)] + [(len(SANITIZE_CASES), None)]
    df = spark.createDataFrame(rows, "id int, body string")
    return {r.id: r for r in T.sanitize(df).collect()}


@pytest.mark.parametrize("i", range(len(SANITIZE_CASES)))
def test_sanitize_hand_traced(sanitized, i):
    r = sanitized[i]
    assert [r.body, r.parsed_text, r.unigrams, r.bigrams, r.trigrams] == SANITIZE_CASES[i]


def test_sanitize_null_body(sanitized):
    r = sanitized[len(SANITIZE_CASES)]
    assert (r.parsed_text, r.unigrams, r.bigrams, r.trigrams) == (None, None, None, None)


def test_feature_bags(spark):
    df = spark.createDataFrame([(0, ""), (1, "Wow"), (2, "a b"), (3, "a b c"), (4, None)], "id int, body string")
    got = {r.id: r.features for r in T.ngram_features(df).collect()}
    assert got[0] == ["", "", "", "", "", ""]
    assert got[1] == ["wow", "", "", "wow", "", ""]
    assert got[2] == ["a b", "a_b", "", "a", "b", "a_b", ""]
    assert got[3] == ["a b c", "a_b b_c", "a_b_c", "a", "b", "c", "a_b", "b_c", "a_b_c"]
    assert got[4] is None


def test_phrases(spark):
    df = spark.createDataFrame([(0, "...wait what?! Ok, fine"), (1, "?!"), (2, None), (3, "")], "id int, body string")
    got = {r.id: r.phrases for r in T.split_phrases(T.tokenize(df)).collect()}
    assert got[0] == [["wait", "what"], ["ok"], ["fine"]]
    assert got[1] == []
    assert got[2] is None
    assert got[3] == []


def test_markup_and_urls(spark):
    df = spark.createDataFrame(
        [
            (0, "**Big** [news](https://a.example/x) #__now__"),
            (1, "(HTTP://x.y) keep"),
            (2, "open (www.a.b never closed"),
            (3, "a\r\nb\tc"),
            (4, None),
        ],
        "id int, body string",
    )
    got = {r.id: r for r in T.strip_urls(T.strip_markup(df)).collect()}
    assert got[0].markup_free == "Big news now"
    assert got[1].markup_free == "(HTTP://x.y) keep"
    assert got[2].markup_free == "open (www.a.b never closed"
    assert got[2].url_free == "open ( never closed"
    assert got[3].markup_free == "a\r b c"
    assert got[4].markup_free is None and got[4].url_free is None


def test_tokens(spark):
    df = spark.createDataFrame([(0, "...wait what?!"), (1, "U.S. costs $3.50,"), (2, "")], "id int, body string")
    got = {r.id: r.tokens for r in T.tokenize(df).collect()}
    assert got[0] == [".", ".", ".", "wait", "what", "?", "!"]
    assert got[1] == ["u.s", ".", "costs", "$3.50", ","]
    assert got[2] == []


def test_one_tokenizer_and_no_python_in_plan(spark):
    df = spark.createDataFrame([(0, "a b")], "id int, body string")
    for staged in (T.sanitize(df), T.ngram_features(df)):
        execution = staged._jdf.queryExecution()
        assert execution.optimizedPlan().toString().count("regexp_extract_all") == 1
        physical = execution.executedPlan().toString()
        assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical


def test_sql_functions(spark):
    from stancemeter.plans.io_jobs import register_sql

    register_sql(spark, {})
    row = spark.sql(
        "SELECT parser('a b') AS bag, parser(NULL) AS none, strip_t3('t3_abc') AS post, strip_t3('t3') AS empty, "
        "strip_t3(NULL) AS missing"
    ).first()
    assert row.bag == ["a b", "a_b", "", "a", "b", "a_b", ""]
    assert row.none is None and row.post == "abc" and row.empty == "" and row.missing is None


def test_each_character_is_a_word_a_break_or_white_space(spark):
    codes = [*range(1, 0x3100), 0xFFFD, 0x1F600]
    rows = spark.createDataFrame([(c, f"a{chr(c)}b") for c in codes], "code int, body string")
    tokens = F.regexp_extract_all("body", F.lit(TOKEN_PATTERN), 0)
    found = {r.code: r.tokens for r in rows.select("code", tokens.alias("tokens")).collect()}
    # Inner punctuation is part of a word.
    assert found == {c: f"a{chr(c)}b".split() for c in codes}
