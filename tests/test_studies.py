"""Studies of replies, flags, thresholds and models on small made-up tables."""

import math

import pytest
from pyspark.ml.linalg import Vectors
from stancemeter.plans import study_jobs

COMMENTS = "id string, parent_id string, retrieved_on long"


# Made-up comments of three months, whose words go with their labels more or less.
def labelled_tables(spark, last_word="good", last_label="1"):
    words = ["good", "bad", "plain"]
    comments, labels = [], []
    for i in range(240):
        month, kind = i % 3, i // 3 % 3
        word = words[kind] if i % 7 else words[(kind + 1) % 3]
        label = ["1", "-1", "0"][kind]
        if month == 2 and i % 2:
            word, label = last_word, last_label
        comments.append((f"c{i}", f"t3_p{i % 5}", f"{word} word{i % 4}", 1_541_000_000 + month * 2_678_400, i, i % 11 if i % 13 else None))
        labels.append((f"c{i}", None, None, label))
    comment_schema = "id string, link_id string, body string, created_utc long, retrieved_on long, score long"
    return (
        spark.createDataFrame(comments, comment_schema),
        spark.createDataFrame(labels, "Input_id string, labeldem string, labelgop string, labeldjt string"),
    )


def test_later_rows_leave_earlier_models_alone(spark):
    def run(**last):
        return {(r.target, r.trained_through, r.tested_month): r for r in study_jobs.ageing_of_models(*labelled_tables(spark, **last), min_df=5).collect()}

    one, two = run(), run(last_word="strange", last_label="-1")
    months = sorted({k[1] for k in one} | {k[2] for k in one})
    assert len(months) == 3 and len(one) == 6
    for target in ("positive", "negative"):
        assert one[target, months[0], months[1]] == two[target, months[0], months[1]]
        assert one[target, months[0], months[2]].test_auc != two[target, months[0], months[2]].test_auc
        assert one[target, months[0], months[1]].test_auc > 0.7
        assert one[target, months[1], months[2]].train_rows == 160 and one[target, months[1], months[2]].test_rows == 80


def test_ageing_without_a_class_or_terms(spark):
    comments, labels = labelled_tables(spark)
    assert {r.test_auc for r in study_jobs.ageing_of_models(comments, labels, min_df=1000).collect()} == {None}
    neither = labels.replace({"1": "0", "-1": "0"}, subset="labeldjt")
    found = study_jobs.ageing_of_models(comments, neither, min_df=5).collect()
    assert len(found) == 6 and {(r.test_positives, r.test_auc) for r in found} == {(0, None)}


def test_vote_trial_uses_the_same_halves(spark):
    comments, labels = labelled_tables(spark)
    posts = spark.createDataFrame([(f"p{i}", i if i != 3 else None) for i in range(4)], "id string, score long")
    found = study_jobs.trial_of_vote_features(comments, posts, labels, min_df=5).collect()
    assert [(r.target, r.features) for r in found] == [(t, f) for t in ("positive", "negative") for f in study_jobs.VOTES]
    kept = comments.where("score is not null and link_id in ('t3_p0', 't3_p1', 't3_p2')").count()
    for target in ("positive", "negative"):
        own = [r for r in found if r.target == target]
        assert len({(r.labelled_rows, r.positives, r.train_rows, r.test_rows) for r in own}) == 1
        assert own[0].labelled_rows == kept == own[0].train_rows + own[0].test_rows
        assert all(0.5 < r.test_auc <= 1 for r in own)


def test_votes_follow_the_terms_without_a_description_of_each(spark):
    rows = spark.createDataFrame([(Vectors.sparse(4, [1, 3], [2.0, 1.0]), -7)], ["terms", "votes"])
    found = rows.select(study_jobs.with_number("terms", "votes").alias("x"))
    assert found.first().x == Vectors.sparse(5, [1, 3, 4], [2.0, 1.0, -7.0])
    assert found.schema["x"].metadata == {}


@pytest.mark.parametrize("rows", [0, 1])
def test_vote_trial_of_too_little(spark, rows):
    comments, labels = labelled_tables(spark)
    posts = spark.createDataFrame([("p1", 1)], "id string, score long")
    found = study_jobs.trial_of_vote_features(comments.limit(rows), posts, labels).collect()
    assert len(found) == 6 and {r.test_auc for r in found} == {None}
