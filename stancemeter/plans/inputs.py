"""Reading the forum tables from a folder, and the derived inputs most jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.operators import features as feat
from stancemeter.operators import prepare
from stancemeter.operators.scoring import StanceModel, stand_in_model
from stancemeter.operators.text import ngram_features
from stancemeter.sources.files import read_table, spread


def comments(spark: SparkSession, folder: str) -> DataFrame:
    """The comments table, spread over the cluster's cores when the scan is narrow."""
    return spread(read_table(spark, folder, "comments"))


def submissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "submissions")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labeled_data")


def regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "state_regions")


def labelled_training_table(
    comments_df: DataFrame, labels_df: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """id, body, labeldjt, positive, negative, features for labelled comments with a body.

    One row per (comment row, label row) pair, so repeated snapshots and
    second opinions each count.  ``carry`` names further comment columns to keep.
    """
    joined = prepare.join_labels(labels_df, comments_df, carry).where(F.col("body").isNotNull())
    labelled = prepare.binarize_labels(joined.select("id", "body", "labeldjt", *carry))
    return ngram_features(labelled, "body")


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_training_table(comments(spark, folder), labels(spark, folder))


def vocabulary(spark: SparkSession, folder: str, min_df: int = feat.MIN_DOC_FREQ) -> DataFrame:
    """term, rank, doc_freq, total_count fitted on the labelled comments."""
    return feat.fit_vocabulary(training_table(spark, folder), min_df=min_df)


def stand_in(spark: SparkSession, folder: str) -> StanceModel:
    """The fixed-weight model over the vocabulary fitted on this folder's labels."""
    vocab = vocabulary(spark, folder)
    return stand_in_model(spark, vocab)
