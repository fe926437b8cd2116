"""Boundary cases of the preparation, scoring and report steps on rows built here."""

import datetime as dt
import math

import pytest

from pyspark.sql import functions as F
from stancemeter.functions import text as tx
from stancemeter.sources import files
from stancemeter.operators import features as feat
from stancemeter.operators import prepare, reports
from stancemeter.operators.scoring import StanceModel, flag_sentiment, score_comments


def test_binarize_labels(spark):
    rows = [("a", "1"), ("b", "1.0"), ("c", " 1"), ("d", "-1"), ("e", " -1"), ("f", "0"), ("g", "-99"),
            ("h", "x"), ("i", None), ("j", "?"), ("k", ""), ("l", "1.9"), ("m", "-1.5")]
    df = spark.createDataFrame(rows, "Input_id string, labeldjt string")
    got = {r.Input_id: (r.positive, r.negative) for r in prepare.binarize_labels(df).collect()}
    assert got == {"a": (1, 0), "b": (1, 0), "c": (1, 0), "d": (0, 1), "e": (0, 1), "f": (0, 0), "g": (0, 0),
                   "h": (0, 0), "i": (0, 0), "j": (0, 0), "k": (0, 0), "l": (1, 0), "m": (0, 1)}


def test_quote_and_sarcasm_filter(spark):
    bodies = ["&gt; hi", "&gt;x", "sure /s", "his/someone", None, "> hi", "a &gt; b", "sure /S", "", "  &gt; hi"]
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "id string, body string")
    kept = sorted(r.body for r in prepare.drop_quotes_and_sarcasm(df).collect())
    assert kept == sorted(["> hi", "a &gt; b", "sure /S", "", "  &gt; hi"])


def test_tag_state(spark):
    regions = spark.createDataFrame(
        [("Texas", "TX", "state"), ("District of Columbia", "DC", "district"), ("Puerto Rico", "PR", "territory")],
        "name string, postal string, kind string",
    )
    flairs = ["Texas", "District of Columbia", "texas", "Texas ", "Puerto Rico", None, "TX", "Texas, USA", "Tex as"]
    df = spark.createDataFrame([(str(i), f) for i, f in enumerate(flairs)], "id string, author_flair_text string")
    got = {r.id: r.state for r in prepare.tag_state(df, regions).collect()}
    assert [got[str(i)] for i in range(len(flairs))] == [
        "Texas", "District of Columbia"] + ["not_state"] * (len(flairs) - 2)


def test_ids_and_days(spark):
    df = spark.createDataFrame(
        [("t3_abc", 1546300799), ("t1_abc", 1546300800), ("t3", None), (None, 0)], "link_id string, created_utc long"
    )
    out = prepare.with_date(prepare.with_submission_id(df)).collect()
    assert [r.submission_id for r in out] == ["abc", "abc", "", None]
    assert [r.date for r in out] == [dt.date(2018, 12, 31), dt.date(2019, 1, 1), None, dt.date(1970, 1, 1)]


def test_days_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1546300800,)], "created_utc long")
        assert prepare.with_date(df).first().date == dt.date(2019, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_vocabulary_min_df_and_ranking(spark):
    rows = [(["keep"] + ["common"] * 3,) for _ in range(10)] + [(["rare"] * 50,) for _ in range(9)]
    rows += [(["b"],)] * 10 + [(["a"],)] * 10
    df = spark.createDataFrame(rows, "features array<string>")
    vocab = {r.term: r for r in feat.fit_vocabulary(df).collect()}
    assert "rare" not in vocab
    assert vocab["common"].rank == 0 and vocab["common"].total_count == 30 and vocab["common"].doc_freq == 10
    assert [vocab[t].rank for t in ("a", "b", "keep")] == [1, 2, 3]


def test_vocabulary_cap(spark):
    rows = [([f"t{i:02d}" for i in range(20)] + ["x"] * (k + 1),) for k in range(12)]
    df = spark.createDataFrame(rows, "features array<string>")
    vocab = feat.fit_vocabulary(df, max_terms=5).orderBy("rank").collect()
    assert [r.term for r in vocab] == ["x", "t00", "t01", "t02", "t03"]


def test_vocabulary_cap_inside_a_large_tie(spark):
    rows = [([f"w{i:03d}" for i in range(60)] + ["top"] * 3,) for _ in range(10)]
    df = spark.createDataFrame(rows, "features array<string>")
    vocab = feat.fit_vocabulary(df, max_terms=25, tie_rows_per_bucket=7).orderBy("rank").collect()
    assert [r.rank for r in vocab] == list(range(25))
    assert [r.term for r in vocab] == ["top"] + [f"w{i:03d}" for i in range(24)]


def test_flag_thresholds_are_strict(spark):
    df = spark.createDataFrame([(0.2, 0.25), (0.2001, 0.2501), (0.9, 0.1)], "p_pos double, p_neg double")
    got = [(r.pos_flag, r.neg_flag) for r in flag_sentiment(df).collect()]
    assert got == [(0, 0), (1, 1), (1, 0)]


def test_share_is_flag_mean(spark):
    df = spark.createDataFrame(
        [("s", p, 0.0) for p in (0.21, 0.9, 0.1, 0.2)], "submission_id string, p_pos double, p_neg double"
    )
    row = reports.sentiment_by_submission(flag_sentiment(df)).first()
    assert row.pos_prob == 0.5 and row.neg_prob == 0.0


def test_gap_and_intensity(spark):
    report = spark.createDataFrame([("Ohio", 0.15, 0.45)], "state string, pos_prob double, neg_prob double")
    assert reports.state_sentiment_gap(report).first().gap == pytest.approx(0.3)
    regions = spark.createDataFrame(
        [("Ohio", "OH", "state"), ("Utah", "UT", "state"), ("Puerto Rico", "PR", "territory")],
        "name string, postal string, kind string",
    )
    got = {r.name: r for r in reports.state_intensity(regions, report).collect()}
    assert set(got) == {"Ohio", "Utah"}
    assert got["Ohio"].pos_intensity == pytest.approx(0.5)
    assert got["Ohio"].neg_intensity == pytest.approx(1.5)
    assert got["Ohio"].gap_intensity == pytest.approx(1.0)
    assert got["Utah"].pos_intensity is None


def test_exclude_dates_keeps_null(spark):
    df = spark.createDataFrame(
        [(dt.date(2018, 12, 31), 0.1), (dt.date(2019, 1, 1), 0.2), (None, 0.3)], "date date, pos_prob double"
    )
    assert sorted(r.pos_prob for r in prepare.exclude_dates(df).collect()) == [0.2, 0.3]


def test_latest_snapshot_wins_even_when_deleted(spark):
    rows = [("a", 1, "first", 5), ("a", 3, "[deleted]", 9), ("a", 3, "[deleted]", 9), ("b", 2, "only", 1)]
    df = spark.createDataFrame(rows, "id string, retrieved_on long, body string, score long")
    got = {r.id: r for r in prepare.latest_comment_snapshots(df).collect()}
    assert len(got) == 2 and got["a"].body == "[deleted]" and got["a"].retrieved_on == 3


def test_sample_edges(spark):
    df = spark.range(2000)
    assert prepare.sample_comments(df, 1.0).count() == 2000
    assert prepare.sample_comments(df, 0.0).count() == 0
    n = prepare.sample_comments(df, 0.1, seed=3).count()
    assert abs(n - 200) <= 4 * (2000 * 0.1 * 0.9) ** 0.5 + 1
    assert prepare.sample_comments(df, 0.1, seed=3).count() == n
    keyed = {r.id for r in prepare.sample_comments(df, 0.1, seed=3, key=("id",)).collect()}
    again = {r.id for r in prepare.sample_comments(df.repartition(7), 0.1, seed=3, key=("id",)).collect()}
    assert keyed == again and abs(len(keyed) - 200) <= 4 * (2000 * 0.1 * 0.9) ** 0.5 + 1


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame(
        [(f"c{i}", "hot" if i % 3 else f"p{i % 5}") for i in range(300)], "id string, post string"
    )
    posts = spark.createDataFrame([("hot", 1), ("p0", 2), ("p1", 3), ("p2", 4)], "pid string, score long")
    salted = prepare.join_posts(left, posts, left["post"], "pid", ["hot", "p1"], ("id",), buckets=8)
    plain = left.join(posts, left["post"] == posts["pid"])
    assert sorted(salted.collect()) == sorted(plain.collect())


def test_join_labels_multiplies(spark):
    comments = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y")], "id string, body string")
    labels = spark.createDataFrame(
        [("a", "0", "0", "1"), ("a", "0", "0", "-1"), ("A", "0", "0", "1"), ("z", "0", "0", "1")],
        "Input_id string, labeldem string, labelgop string, labeldjt string",
    )
    assert prepare.join_labels(labels, comments).count() == 4


def test_weight_scoring_keeps_copies_and_ignores_unknown_terms(spark):
    weights = spark.createDataFrame([("a", 1.0, -1.0), ("b", 0.5, 0.0)], "term string, w_positive double, w_negative double")
    model = StanceModel(["a", "b"], weights, {"positive": 0.0, "negative": 0.0})
    df = spark.createDataFrame(
        [("x", ["a", "a", "zz"]), ("x", ["a", "a", "zz"]), ("y", ["zz"]), ("n", None)], "id string, features array<string>"
    )
    got = sorted((r.id, r.p_pos, r.p_neg) for r in score_comments(df, model, key=("id",)).collect() if r.id != "n")

    def s(m):
        return 1 / (1 + math.exp(-m))

    assert got == [("x", pytest.approx(s(2.0)), pytest.approx(s(-2.0))),
                   ("x", pytest.approx(s(2.0)), pytest.approx(s(-2.0))), ("y", 0.5, 0.5)]
    nulls = [r for r in score_comments(df, model, key=("id",)).collect() if r.id == "n"]
    assert len(nulls) == 1 and nulls[0].p_pos is None


def test_comment_term_counts_once_per_snapshot(spark):
    vocab = spark.createDataFrame([(0, "a"), (1, "b")], "rank int, term string")
    df = spark.createDataFrame(
        [("x", 1, ["a", "a", "q"]), ("x", 1, ["a", "a", "q"]), ("y", 2, ["q"])],
        "id string, retrieved_on long, features array<string>",
    )
    got = [(r["id"], r["term"], r["count"]) for r in feat.comment_term_counts(df, vocab).collect()]
    assert got == [("x", "a", 2)]


def test_all_reports_match_single_reports(spark):
    rows = [
        ("c1", "s1", dt.date(2019, 1, 1), 1, 10, "Ohio", 1, 0),
        ("c2", "s1", dt.date(2019, 1, 1), None, 10, "not_state", 0, 1),
        ("c3", "s2", dt.date(2019, 1, 2), 1, None, "Utah", 1, 1),
    ]
    scored = spark.createDataFrame(
        rows, "comment_id string, submission_id string, date date, c_score long, s_score long, state string, "
        "pos_flag int, neg_flag int",
    )
    union = {(r.report, r.key): (r.pos_prob, r.neg_prob) for r in reports.all_reports(scored).collect()}
    single = {}
    for name, fn in reports.REPORTS.items():
        for r in reports.report_as_keyed(name, fn(scored)).collect():
            single[(r.report, r.key)] = (r.pos_prob, r.neg_prob)
    assert union == single
    assert ("state", None) not in union and ("comment_score", None) in union


def test_report_dates_parse_and_format(spark):
    from pyspark.sql import functions as F

    from stancemeter.functions import keys

    df = spark.createDataFrame([("12/5/18",), ("1/2/19",), ("13/1/18",), ("2/30/18",), ("x",), (None,)], "t string")
    got = [r.d for r in df.select(keys.parse_report_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2018, 12, 5), dt.date(2019, 1, 2), None, None, None, None]
    day = spark.createDataFrame([(dt.date(2018, 12, 5),)], "d date")
    assert day.select(keys.format_report_date(F.col("d")).alias("t")).first().t == "12/5/18"


def test_many_inner_punctuation_marks_are_one_token(spark):
    body = ",".join(["a"] * 50_000)
    df = spark.createDataFrame([(body,)], "body string")
    tokens = df.select(tx.tokenize(F.col("body")).alias("t")).first().t
    assert tokens == [body]


def test_plain_numbers_only_count_as_labels(spark):
    df = spark.createDataFrame([("1",), (" -1",), ("1.0",), ("1d",), ("-1f",), ("?",), (None,)], "labeldjt string")
    rows = [(r.positive, r.negative) for r in prepare.binarize_labels(df).collect()]
    assert rows == [(1, 0), (0, 1), (1, 0), (0, 0), (0, 0), (0, 0), (0, 0)]


def test_sample_depends_on_the_seed_and_the_files_alone(spark, tmp_dir):
    # One value repeated: copies must be drawn apart.
    spark.range(4000).selectExpr("'x' AS id", "id AS n").repartition(3).write.parquet(f"{tmp_dir}/comments.parquet")

    def drawn():
        placed = files.read_placed(spark, tmp_dir, "comments")
        return sorted(r.n for r in prepare.sample_comments(placed, 0.1, 5, key=("_file", "_row")).collect())

    first = drawn()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert drawn() == first and 250 < len(first) < 550
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_weight_scoring_is_a_map_without_a_shuffle(spark):
    weights = spark.createDataFrame([("a", 1.0, -1.0)], "term string, w_positive double, w_negative double")
    bags = spark.createDataFrame([("x", ["a"])], "id string, features array<string>")
    scored = score_comments(bags, StanceModel(["a"], weights, {"positive": 0.0, "negative": 0.0}), key=("id",))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Generate" not in plan
