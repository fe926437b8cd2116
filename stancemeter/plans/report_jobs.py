"""Scoring and reporting jobs over a folder of forum tables.

These jobs score with the fixed-weight model over the vocabulary fitted on the
folder's labels, so their results are exactly determined by the tables; the
trained-model job is ``score_and_report`` in ``model_jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.functions import keys
from stancemeter.operators import context, prepare, reports
from stancemeter.operators.prepare import quote_or_sarcasm_free
from stancemeter.operators.scoring import flag_sentiment as flag
from stancemeter.operators.scoring import score_comments as score
from stancemeter.operators.text import ngram_features
from stancemeter.plans import inputs, text_jobs


def scored_comment_table(spark: SparkSession, folder: str) -> DataFrame:
    model = inputs.stand_in(spark, folder)
    return context.scored_comments(
        inputs.comments(spark, folder), inputs.submissions(spark, folder), inputs.regions(spark, folder), model
    )


def _scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """comment_id, submission_id, p_pos, p_neg for reportable comments with a post."""
    model = inputs.stand_in(spark, folder)
    key = ("id", "retrieved_on", "link_id")
    comments = inputs.comments(spark, folder)
    c = comments.select(*key, "body").where(quote_or_sarcasm_free(F.col("body")))
    scored = score(ngram_features(c, "body").drop("body"), model, key=key)
    posts = inputs.submissions(spark, folder).select(F.col("id").alias("submission_id"))
    joined = prepare.join_posts(
        scored, posts, keys.strip_id_prefix(F.col("link_id")), "submission_id",
        prepare.hot_posts(comments), ("id", "retrieved_on"),
    )
    return joined.select(F.col("id").alias("comment_id"), "submission_id", "p_pos", "p_neg")


def score_comments(spark: SparkSession, folder: str) -> DataFrame:
    return _scored_pairs(spark, folder)


def flag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return flag(_scored_pairs(spark, folder))


def sentiment_by_submission(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_by_submission(scored_comment_table(spark, folder))


def sentiment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_by_day(scored_comment_table(spark, folder))


def sentiment_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_by_state(scored_comment_table(spark, folder))


def sentiment_by_comment_score(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_by_comment_score(scored_comment_table(spark, folder))


def sentiment_by_submission_score(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_by_submission_score(scored_comment_table(spark, folder))


def state_sentiment_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.state_sentiment_gap(sentiment_by_state(spark, folder))


def join_regions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.join_regions(inputs.regions(spark, folder), sentiment_by_state(spark, folder))


def state_intensity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.state_intensity(inputs.regions(spark, folder), sentiment_by_state(spark, folder))


def exclude_dates(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.exclude_dates(sentiment_by_day(spark, folder))


def sentiment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_timeline(sentiment_by_day(spark, folder))


def score_series(spark: SparkSession, folder: str) -> DataFrame:
    """Both vote-score reports from one grouping-sets pass, reshaped into chart points."""
    union = reports.all_reports(scored_comment_table(spark, folder))
    by = {
        name: union.where(F.col("report") == name).select(
            F.col("key").cast("bigint").alias(col), "pos_prob", "neg_prob"
        )
        for name, col in (("comment_score", "c_score"), ("submission_score", "s_score"))
    }
    return reports.score_series(by["comment_score"], by["submission_score"])


def all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All five reports in one layout (report, key, pos_prob, neg_prob) from one aggregate."""
    return reports.all_reports(scored_comment_table(spark, folder))


def latest_snapshot_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The five reports over each comment's most recent snapshot, so repeated crawls count once."""
    model = inputs.stand_in(spark, folder)
    comments = inputs.comments(spark, folder)
    scored = context.scored_comments(
        prepare.latest_comment_snapshots(comments), inputs.submissions(spark, folder), inputs.regions(spark, folder),
        model, hot=prepare.hot_posts(comments),
    )
    return reports.all_reports(scored)


def sentiment_by_community(spark: SparkSession, folder: str) -> DataFrame:
    """community, pos_prob, neg_prob: flagged shares in each forum community."""
    model = inputs.stand_in(spark, folder)
    scored = context.scored_comments(
        inputs.comments(spark, folder), inputs.submissions(spark, folder), inputs.regions(spark, folder), model,
        carry=("community",),
    )
    return reports.sentiment_by_community(scored)


def sampled_state_report(
    spark: SparkSession, folder: str, fraction: float = 0.002, seed: int = 17
) -> DataFrame:
    """state, n, pos_prob, neg_prob estimated from a Bernoulli sample of comment rows."""
    model = inputs.stand_in(spark, folder)
    sample = text_jobs.sample_comments(spark, folder, fraction, seed)
    scored = context.scored_comments(sample, inputs.submissions(spark, folder), inputs.regions(spark, folder), model)
    return (
        scored.where(F.col("state") != prepare.NOT_STATE)
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("pos_flag").alias("pos_prob"), F.avg("neg_flag").alias("neg_prob"))
    )
