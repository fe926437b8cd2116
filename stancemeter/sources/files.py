"""Readers and writers for the forum tables and the exported reports.

Inputs are read with declared schemas (no inference pass over the data), and
every writer leaves replacing an existing target to Spark's save modes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancemeter import schemas

REPORT_KEY_TYPES = {
    "submission": ("submission_id", T.StringType()),
    "day": ("date", T.DateType()),
    "state": ("state", T.StringType()),
    "comment_score": ("c_score", T.LongType()),
    "submission_score": ("s_score", T.LongType()),
}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows when a scan yields fewer tasks than the cluster has cores.

    A small table stored as a single row group is read by one task; text work
    on it would then run on one core.  Large inputs already split into many
    tasks and are returned untouched, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def scan_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table, optionally only some of its columns."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_placed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``read_table`` with each row's place in the files: ``_file`` and ``_row``.

    The place tells repeated rows apart and doesn't depend on how the files are
    split into tasks.
    """
    table = read_table(spark, folder, name)
    return table.select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def scan_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType = schemas.COMMENTS,
    keep_extra: bool = False,
) -> DataFrame:
    """Read JSON-lines records (plain or compressed by extension) with a declared schema.

    With ``keep_extra`` the fields the files hold beyond the schema are carried
    through as well; this costs one schema-inference pass.
    """
    if keep_extra:
        inferred = spark.read.json(path).schema
        declared = {f.name for f in schema.fields}
        extra = [f for f in inferred.fields if f.name not in declared]
        schema = T.StructType(list(schema.fields) + extra)
    return spark.read.schema(schema).json(path)


def scan_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file with a header row; every column is a string unless a schema is given.

    Values are not trimmed or converted, and an empty field reads as NULL.  A
    quote inside a quoted field is doubled.  With ``multi_line`` quoted fields may
    hold line breaks; each file is then read by one task.
    """
    reader = spark.read.option("header", "true").option("inferSchema", "false")
    reader = reader.option("escape", '"').option("multiLine", str(multi_line).lower())
    reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an unpartitioned Parquet folder.

    The default mode fails when the target exists and leaves it unchanged;
    'overwrite' replaces it and 'append' adds rows.
    """
    df.write.mode(mode).parquet(path)


def load_cached(
    spark: SparkSession,
    json_path: str,
    cache_path: str,
    schema: T.StructType,
) -> DataFrame:
    """Read the Parquet copy of a raw JSON table, converting the JSON once when it is missing.

    Only a missing copy (Spark's PATH_NOT_FOUND) counts as a cache miss; any
    other failure to read the copy is raised.  The returned frame always
    reads the Parquet copy.
    """
    try:
        return spark.read.parquet(cache_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    scan_json(spark, json_path, schema).write.mode("errorifexists").parquet(cache_path)
    return spark.read.parquet(cache_path)


def sink_report_csv(df: DataFrame, path: str) -> None:
    """Write one report as a CSV folder with a header row, replacing earlier files.

    Dates are written as yyyy-MM-dd and numbers at full precision; no index
    column is added.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def report_schema(report: str) -> T.StructType:
    """The typed layout of an exported report file."""
    key, key_type = REPORT_KEY_TYPES[report]
    return T.StructType(
        [
            T.StructField(key, key_type),
            T.StructField("pos_prob", T.DoubleType()),
            T.StructField("neg_prob", T.DoubleType()),
        ]
    )


def scan_report_csv(
    spark: SparkSession,
    path: str,
    report: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read an exported report with its declared types, optionally only some columns.

    A value that does not parse as its type reads as NULL.
    """
    df = (
        spark.read.option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .schema(report_schema(report))
        .csv(path)
    )
    return df.select(*columns) if columns else df


def quarantine_malformed_records(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    schema: T.StructType = schemas.COMMENTS,
    required: tuple[str, ...] = schemas.REQUIRED_COMMENT_FIELDS,
) -> tuple[DataFrame, DataFrame]:
    """Split raw JSON lines into good records and malformed lines.

    A line is malformed when it is not valid JSON, is not an object, holds a
    field whose JSON type does not fit the schema, or lacks a required field.
    Malformed lines are written to ``quarantine_path`` as Parquet with their
    file name and line number (from 1, within the file).  Returns the good
    records (typed by ``schema``) and the quarantine table read back.
    """
    corrupt = "_corrupt_record"
    lines = _numbered_lines(spark, path)
    parse_schema = T.StructType(list(schema.fields) + [T.StructField(corrupt, T.StringType())])
    parsed = lines.withColumn(
        "rec",
        F.from_json(
            "raw_line",
            parse_schema,
            {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt},
        ),
    )
    # The parser stops at the closing brace, so the line is read as the only entry
    # of an array: text after the brace then doesn't fit.  The variant keeps the
    # types that from_json would convert to text.
    value = F.try_parse_json(F.concat(F.lit("["), F.col("raw_line"), F.lit("]")))
    alone = value.isNotNull() & F.try_variant_get(value, "$[1]", "variant").isNull()
    is_object = F.ltrim(F.col("raw_line")).startswith("{") & alone
    fits = F.col(f"rec.{corrupt}").isNull() & F.col("rec").isNotNull()
    for name in (f.name for f in schema.fields if isinstance(f.dataType, T.StringType)):
        kind = F.schema_of_variant(F.try_variant_get(value, f"$[0].{name}", "variant"))
        fits = fits & (kind.isNull() | kind.isin("STRING", "VOID"))
    for name in required:
        fits = fits & F.col(f"rec.{name}").isNotNull()
    checked = parsed.withColumn("good", F.coalesce(is_object & fits, F.lit(False)))
    checked.where(~F.col("good")).select("file", "line_number", "raw_line").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    good = checked.where(F.col("good")).select(*[F.col(f"rec.{f.name}").alias(f.name) for f in schema.fields])
    return good, spark.read.parquet(quarantine_path)


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every text line with its file name and its line number within that file.

    Each task reads one contiguous split of a file, in order.  Lines are
    counted per split, the counts are summed over earlier splits of the same
    file (a table with one row per split), and each line adds its position
    within the split.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("raw_line"),
        F.input_file_name().alias("path"),
        F.input_file_block_start().alias("block_start"),
        F.spark_partition_id().alias("pid"),
        F.monotonically_increasing_id().alias("mid"),
    )
    splits = raw.groupBy("path", "block_start", "pid").agg(
        F.count(F.lit(1)).alias("n"), F.min("mid").alias("first_mid")
    )
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # One row per file split: as many rows as this job has tasks.
    splits = F.broadcast(splits.select("path", "block_start", "pid", "first_mid", "offset"))
    numbered = raw.join(splits, ["path", "block_start", "pid"])
    return numbered.select(
        F.element_at(F.split("path", "/"), -1).alias("file"),
        (F.col("offset") + F.col("mid") - F.col("first_mid") + 1).alias("line_number"),
        "raw_line",
    )
