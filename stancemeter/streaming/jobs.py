"""Structured Streaming jobs: score comments as they arrive and keep reports current.

* ``streaming_score_comments`` scores each batch of arriving comments with the
  batch scorer, so hot posts are salted and no Python runs per comment.  A
  batch appears as one complete folder, and a replayed batch finds it there and
  leaves it alone, so streams that read the table meet each row once.
* ``streaming_daily_sentiment`` and ``streaming_submission_sentiment`` read
  that table as a stream and keep per-key counts in Spark's state store; the
  checkpoint records both progress and state, so a restart neither loses nor
  double-counts rows.  No watermark is set: every row counts however late,
  and the state holds one small row per day or per post.
* ``merge_scored_snapshots`` upserts scored snapshots into a table keyed by
  comment id, keeping the most recently crawled version.

A keyed table is kept as the changes of its batches.  Every eighth batch also
takes in the seven before it, every 64th the 63 before it, and so on, so the newest
rows of all keys lie in a few folders however many batches there were.  Folders
that a later one has taken in are not read any more; their owner can remove them.

Folders are written aside and renamed, which file systems such as HDFS do at
once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancemeter import schemas
from stancemeter.operators import context
from stancemeter.operators.scoring import StanceModel


FAN_IN = 8  # batches taken in at a time


def _file_system(spark: SparkSession, path: str):
    """The path as an object of the Hadoop client, and the file system that holds it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish(df: DataFrame, folder: str, name: str) -> None:
    """Write ``df`` as ``folder``/``name``, which appears complete or not at all; if it is there already, keep it."""
    target, files = _file_system(df.sparkSession, f"{folder}/{name}")
    if files.exists(target):
        return
    aside = f"{folder}/_writing-{uuid.uuid4().hex[:12]}"
    df.write.parquet(aside)
    if not files.rename(_file_system(df.sparkSession, aside)[0], target):
        raise OSError(f"can't rename {aside} to {target}")


def read_comment_stream(
    spark: SparkSession, source_dir: str, fmt: str = "json", files_per_batch: int = 1
) -> DataFrame:
    """Comments arriving as files in ``source_dir``, oldest file first."""
    return (
        spark.readStream.schema(schemas.COMMENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .format(fmt)
        .load(source_dir)
    )


def streaming_score_comments(
    spark: SparkSession,
    source_dir: str,
    submissions: DataFrame,
    regions: DataFrame,
    model: StanceModel,
    table_path: str,
    checkpoint: str,
    fmt: str = "json",
    files_per_batch: int = 1,
) -> DataFrame:
    """Score every file in ``source_dir`` not yet processed, append to ``table_path``, return the table.

    Posts are merged with each batch where they lie: a broadcast would gather all of them on the driver once per batch.
    """
    submissions = submissions.hint("merge")

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = context.scored_comments(batch, submissions, regions, model, keep_retrieved_on=True)
        publish(scored, table_path, f"batch={batch_id}")

    query = (
        read_comment_stream(spark, source_dir, fmt, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table_path).drop("batch")


# Files of the scored table taken per micro-batch by the downstream streams.
SCORED_FILES_PER_BATCH = 16


def _scored_table_stream(spark: SparkSession, table_path: str) -> DataFrame:
    schema = T.StructType(list(schemas.SCORED_COMMENTS.fields) + [T.StructField("retrieved_on", T.LongType())])
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", SCORED_FILES_PER_BATCH).parquet(table_path)


def _counts(stream: DataFrame, key: str) -> DataFrame:
    return stream.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("pos_flag").alias("pos"),
        F.sum("neg_flag").alias("neg"),
    )


def _shares(counts: DataFrame, key: str) -> DataFrame:
    return counts.select(
        key,
        (F.col("pos") / F.col("n")).alias("pos_prob"),
        (F.col("neg") / F.col("n")).alias("neg_prob"),
    )


def streaming_daily_sentiment(
    spark: SparkSession, scored_table: str, out_path: str, checkpoint: str
) -> DataFrame:
    """Keep date, pos_prob, neg_prob current as scored rows arrive; return the final table.

    Per-day counts live in the state store; each batch writes the full, small
    per-day table.
    """
    counts = _counts(_scored_table_stream(spark, scored_table), "date")

    def write(batch: DataFrame, batch_id: int) -> None:
        _shares(batch, "date").write.mode("overwrite").parquet(out_path)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out_path)


def _taken_in(number: int) -> int:
    """How many batches the folder of the batch with this number, from 1, holds."""
    size = 1
    while number % (size * FAN_IN) == 0:
        size *= FAN_IN
    return size


def _folders(table_path: str, last: int, before: int = 0) -> list[str]:
    """The folders that together hold the batches after ``before`` up to ``last``."""
    found = []
    while last > before:
        found.append(f"{table_path}/upto-{last}")
        last -= _taken_in(last)
    return found


def _newest(changes: DataFrame, key: str, newer: str | None) -> DataFrame:
    order = F.struct(*([newer] if newer else []), "_batch")
    return changes.groupBy(key).agg(F.max_by(F.struct(*changes.columns), order).alias("_row")).select("_row.*")


def write_changes(table_path: str, batch_id: int, changes: DataFrame, key: str, newer: str | None = None) -> None:
    """Add a batch's changed rows, one per key, to a keyed table; a replayed batch changes nothing.

    Of a key's rows the one greatest in ``newer`` counts, or the one written last.
    """
    number = batch_id + 1
    rows = changes.withColumn("_batch", F.lit(number))
    earlier = _folders(table_path, number - 1, number - _taken_in(number))
    if earlier:
        rows = _newest(rows.unionByName(changes.sparkSession.read.schema(rows.schema).parquet(*earlier)), key, newer)
    publish(rows, table_path, f"upto-{number}")


def read_keyed_table(spark: SparkSession, table_path: str, key: str, newer: str | None = None) -> DataFrame:
    """The current row of each key."""
    where, files = _file_system(spark, table_path)
    names = [status.getPath().getName() for status in files.listStatus(where)]
    last = max(int(name.removeprefix("upto-")) for name in names if name.startswith("upto-"))
    return _newest(spark.read.parquet(*_folders(table_path, last)), key, newer).drop("_batch")


def streaming_submission_sentiment(
    spark: SparkSession, scored_table: str, out_path: str, checkpoint: str
) -> DataFrame:
    """Upsert submission_id, pos_prob, neg_prob for the posts changed in each batch; return the table."""
    counts = _counts(_scored_table_stream(spark, scored_table), "submission_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(out_path, batch_id, _shares(batch, "submission_id"), "submission_id")

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_keyed_table(spark, out_path, "submission_id")


def merge_scored_snapshots(
    spark: SparkSession, scored_table: str, out_path: str, checkpoint: str
) -> DataFrame:
    """Merge scored snapshots batch by batch into a table keyed by comment_id, latest crawl wins."""
    cols = ["comment_id", "retrieved_on", "state", "date", "p_pos", "p_neg", "pos_flag", "neg_flag"]
    stream = _scored_table_stream(spark, scored_table).select(*cols)

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("comment_id").agg(
            F.max_by(F.struct(*cols), F.col("retrieved_on")).alias("_r")
        ).select("_r.*")
        write_changes(out_path, batch_id, latest, "comment_id", newer="retrieved_on")

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_keyed_table(spark, out_path, "comment_id", newer="retrieved_on")
