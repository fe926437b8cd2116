"""Shares by author, surging terms, camps and doubtful labels on small made-up tables."""

import datetime as dt

import pytest

from stancemeter.operators import people
from stancemeter.plans import study_jobs

VOICES = "author string, state string, date date, pos_flag int, neg_flag int"


def day(n):
    return dt.date(2018, 12, 3) + dt.timedelta(days=n)  # day 0 is a Monday


def test_each_author_counts_once_in_a_state(spark):
    rows = [("a", "Ohio", 1, 0), ("a", "Ohio", 1, 0), ("b", "Ohio", 1, 0), ("c", "Ohio", 0, 0), ("A", "Ohio", 0, 0)]
    rows += [("[deleted]", "Ohio", 1, 1), ("a", "Utah", 1, 1), ("a", "not_state", 1, 1), ("[deleted]", "Iowa", 1, 1)]

    def shares(repeats):
        again = [r for r in rows for _ in range(repeats if r[0] == "a" else 1)]
        table = spark.createDataFrame([(a, s, day(0), p, n) for a, s, p, n in again], VOICES)
        return {r.state: r for r in people.state_shares_by_author(table).collect()}

    found = shares(1)
    assert set(found) == {"Ohio", "Utah"}
    ohio = found["Ohio"]
    assert (ohio.comments, ohio.authors, ohio.pos_share, ohio.neg_share, ohio.neg_low) == (5, 4, 0.5, 0.0, 0.0)
    assert (round(ohio.pos_low, 3), round(ohio.pos_high, 3)) == (0.150, 0.850)
    assert found["Utah"].pos_high == 1.0 and 0 < found["Utah"].pos_low < 1
    assert shares(50)["Ohio"][2:] == ohio[2:]


def test_returning_authors_are_followed(spark):
    rows = [("a", 0, 1), ("a", 6, 0), ("a", 7, 1), ("a", 8, 1), ("a", 13, 1)]
    rows += [("new", 7, 0), ("gap", 0, 1), ("gap", 14, 1), ("[deleted]", 0, 1), ("[deleted]", 7, 0)]
    table = spark.createDataFrame([(a, "Ohio", day(d), p, 0) for a, d, p in rows], VOICES)
    found = {(r.target, r.week): r for r in people.weekly_opinion_shift(table).collect()}
    assert len(found) == 6
    assert tuple(found["positive", day(7)])[2:] == (5, 0.6, 1, 0.5, 1.0)
    assert tuple(found["positive", day(0)])[2:] == (4, 0.75, 0, None, None)
    assert found["positive", day(14)].returning_authors == 0
    assert found["negative", day(7)].returning_now == 0.0


# Made-up comments whose words go with their labels, and posts for most of them.
@pytest.fixture(scope="module")
def tables(spark):
    words, labels = ["good", "bad", "plain"], ["1", "-1", "0"]
    comments = [(f"c{i}", f"t3_p{i % 5}", f"{words[i % 3]} word{i % 4}", i, i) for i in range(240)]
    comments += [("q", "t3_p1", "&gt; good", 1, 1), ("none", "t3_p1", None, 1, 1)]
    hand = [(f"c{i}", labels[i % 3], labels[(i + 1) % 3], labels[i % 3]) for i in range(240)]
    return (
        spark.createDataFrame(comments, "id string, link_id string, body string, created_utc long, retrieved_on long"),
        spark.createDataFrame(hand, "Input_id string, labeldem string, labelgop string, labeldjt string"),
    )


def test_wrong_labels_come_first(spark, tables):
    comments, labels = tables
    wrong = labels.replace({"1": "-1"}, subset="labeldjt").where("Input_id = 'c30'").union(labels.where("Input_id <> 'c30'"))
    found = study_jobs.label_doubts(comments, wrong, min_df=5).collect()
    assert len(found) == 480
    first = {(r.target, r.label): r.id for r in found if r["rank"] == 1}
    assert first["positive", 0] == "c30" and first["negative", 1] == "c30"
    # A comment's own label leaves its probability alone.
    before = {(r.target, r.id): r.held_out for r in study_jobs.label_doubts(comments, labels, min_df=5).collect()}
    assert all(r.held_out == pytest.approx(before[r.target, r.id], abs=1e-9) for r in found if r.id == "c30")


def test_doubts_without_terms_are_null(spark, tables):
    found = study_jobs.label_doubts(*tables, min_df=1000).collect()
    assert len(found) == 480 and {r.held_out for r in found} == {None}
