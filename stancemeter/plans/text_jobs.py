"""Cleaning and counting jobs over the whole comment table of a folder.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.functions import keys
from stancemeter.operators import features as feat
from stancemeter.operators import prepare
from stancemeter.operators import text as tx
from stancemeter.plans import inputs
from stancemeter.sources.files import read_placed


def _bodies(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.comments(spark, folder).select("id", "body", "retrieved_on")


def strip_markup(spark: SparkSession, folder: str) -> DataFrame:
    return tx.strip_markup(_bodies(spark, folder), "body", "markup_free").select("id", "markup_free")


def strip_urls(spark: SparkSession, folder: str) -> DataFrame:
    df = tx.strip_markup(_bodies(spark, folder), "body", "markup_free")
    return tx.strip_urls(df, "markup_free", "url_free").select("id", "url_free")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return tx.tokenize(_bodies(spark, folder), "body", "tokens").select("id", "tokens")


def split_phrases(spark: SparkSession, folder: str) -> DataFrame:
    df = tx.tokenize(_bodies(spark, folder), "body", "tokens")
    return tx.split_phrases(df, "tokens", "phrases").select("id", "phrases")


def unigrams(spark: SparkSession, folder: str) -> DataFrame:
    df = tx.tokenize(_bodies(spark, folder), "body", "tokens")
    return tx.unigrams(df, "tokens", "unigrams").select("id", "unigrams")


def bigrams(spark: SparkSession, folder: str) -> DataFrame:
    df = tx.tokenize(_bodies(spark, folder), "body", "tokens")
    return tx.bigrams(df, "tokens", "bigrams").select("id", "bigrams")


def trigrams(spark: SparkSession, folder: str) -> DataFrame:
    df = tx.tokenize(_bodies(spark, folder), "body", "tokens")
    return tx.trigrams(df, "tokens", "trigrams").select("id", "trigrams")


def sanitize(spark: SparkSession, folder: str) -> DataFrame:
    return tx.sanitize(_bodies(spark, folder), "body").select("id", "parsed_text", "unigrams", "bigrams", "trigrams")


def ngram_features(spark: SparkSession, folder: str) -> DataFrame:
    return tx.ngram_features(_bodies(spark, folder), "body").select("id", "features")


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Document and occurrence counts of every feature term over all comment rows with a body."""
    bodies = _bodies(spark, folder).where(F.col("body").isNotNull())
    return feat.term_document_frequency(tx.ngram_features(bodies, "body"))


def comment_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """id, retrieved_on, term, count of vocabulary terms in each comment snapshot."""
    vocab = inputs.vocabulary(spark, folder)
    bodies = _bodies(spark, folder).where(F.col("body").isNotNull()).dropDuplicates(["id", "retrieved_on"])
    return feat.comment_term_counts(tx.ngram_features(bodies, "body"), vocab)


def drop_quotes_and_sarcasm(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.drop_quotes_and_sarcasm(inputs.comments(spark, folder).select("id", "body"))


def strip_id_prefix(spark: SparkSession, folder: str) -> DataFrame:
    df = inputs.comments(spark, folder).select("id", "link_id")
    return df.withColumn("submission_id", keys.strip_id_prefix(F.col("link_id")))


def epoch_to_date(spark: SparkSession, folder: str) -> DataFrame:
    df = inputs.comments(spark, folder).select("id", "created_utc")
    return df.withColumn("date", keys.epoch_to_date(F.col("created_utc")))


def tag_state(spark: SparkSession, folder: str) -> DataFrame:
    df = inputs.comments(spark, folder).select("id", "author_flair_text")
    return prepare.tag_state(df, inputs.regions(spark, folder))


def latest_comment_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.latest_comment_snapshots(inputs.comments(spark, folder))


def sample_comments(spark: SparkSession, folder: str, fraction: float = 0.002, seed: int = 17) -> DataFrame:
    """A sample that depends on the seed and the stored rows alone, not on the cluster's size."""
    placed = read_placed(spark, folder, "comments")
    return prepare.sample_comments(placed, fraction, seed, key=("_file", "_row")).drop("_file", "_row")


def join_labels(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.join_labels(inputs.labels(spark, folder), inputs.comments(spark, folder))


def join_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.join_submissions(inputs.comments(spark, folder), inputs.submissions(spark, folder))


def binarize_labels(spark: SparkSession, folder: str) -> DataFrame:
    df = inputs.labels(spark, folder).select("Input_id", "labeldjt")
    return prepare.binarize_labels(df)


def exclude_regions(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.exclude_regions(inputs.regions(spark, folder))


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    from stancemeter.schemas import COMMENTS
    from stancemeter.sources.files import scan_parquet as read

    return read(spark, f"{folder.rstrip('/')}/comments.parquet", [f.name for f in COMMENTS.fields])
