"""Exact deduplication that stays even when one text makes up much of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.llm.tables import documents, stored

WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
SALTS = 64
HOT_SHARE = 1000  # a digest is hot from one in so many rows: at most as many hot digests


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN, " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 for every row of ``docs``.

    Rows with equal normalised text form a group, and the row with the smallest
    doc_id stays; a missing doc_id comes last.  Of rows that repeat both doc_id
    and text one stays.  Other columns are not read, an empty table gives
    none.  Texts count as equal only when their whole content is compared:
    each task first combines the copies it has read; the copies of a hot
    digest are then merged in salted groups, and the winners of the salts once
    more.  Other digests need no salt, so their texts move once.
    """
    text = docs.select("doc_id", normalized(F.col("text")).alias("content"))
    keyed = text.withColumn("digest", F.unhex(F.sha2("content", 256))).withColumn("check", F.xxhash64("content"))
    rows = stored(
        keyed.groupBy("doc_id", "digest", "check").agg(F.count(F.lit(1)).alias("copies")), "digests"
    )
    total = rows.agg(F.sum("copies")).first()[0] or 0
    hot = rows.groupBy("digest").agg(F.sum("copies").alias("n")).where(F.col("n") * HOT_SHARE > total)
    marked = keyed.join(F.broadcast(hot.select("digest", F.lit(True).alias("hot"))), "digest", "left")
    group = ["digest", "check", "content"]
    first = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    salted = (
        marked.where("hot").groupBy(*group, F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")).agg(*first)
    )
    merged = salted.groupBy(*group).agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    winners = marked.where("hot is null").groupBy(*group).agg(*first).union(merged).drop("content")
    found = rows.join(winners, ["digest", "check"])
    copy = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return found.withColumn("copy", copy).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, whatever their names.

    Of each text one row stays, as ``exact_duplicates`` says; an empty table stays empty.
    """
    key = F.concat_ws("/", "text_sha256", "doc_id")
    kept = exact_duplicates(docs).where("kept").select(key.alias("row_key"))
    digest = F.sha2(normalized(F.col("text")), 256)
    keyed = docs.select(F.struct("*").alias("row"), F.concat_ws("/", digest, "doc_id").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-duplicate groups of a folder's documents."""
    return exact_duplicates(documents(spark, folder))
