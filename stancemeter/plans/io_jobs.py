"""Jobs that write and read files: Parquet tables, report CSVs, cleaned corpora and SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.operators import reports
from stancemeter.functions import text as tx
from stancemeter.operators import text as text_ops
from stancemeter.plans import inputs, model_jobs, report_jobs
from stancemeter.session import new_work_dir
from stancemeter.sources import files


def sink_parquet(spark: SparkSession, folder: str, out_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write the scored comment table to a new Parquet folder and read it back."""
    out_path = out_path or new_work_dir(spark, "scored")
    files.sink_parquet(report_jobs.scored_comment_table(spark, folder), out_path, mode)
    return spark.read.parquet(out_path)


def export_reports_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the five reports as CSV folders (one layout, ISO dates) and read them back as one union."""
    out_dir = out_dir or new_work_dir(spark, "reports")
    union = reports.all_reports(report_jobs.scored_comment_table(spark, folder))
    materialized = f"{out_dir}/union"
    union.write.mode("overwrite").parquet(materialized)
    model_jobs.write_report_files(spark.read.parquet(materialized), f"{out_dir}/csv")
    return model_jobs.read_report_files(spark, f"{out_dir}/csv")


def _exported(spark: SparkSession, folder: str) -> str:
    out_dir = new_work_dir(spark, "reports")
    export_reports_csv(spark, folder, out_dir)
    return f"{out_dir}/csv"


def scan_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The exported by-day report read back with types, only date and pos_prob."""
    csv = _exported(spark, folder)
    return files.scan_report_csv(spark, f"{csv}/day", "day", ["date", "pos_prob"])


def report_chart_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every chart point, derived from the report files read back from CSV."""
    csv = _exported(spark, folder)

    def read(name: str) -> DataFrame:
        return files.scan_report_csv(spark, f"{csv}/{name}", name)

    return reports.report_chart_tables(
        read("day"), read("state"), read("comment_score"), read("submission_score"), inputs.regions(spark, folder)
    )


def sanitize_corpus(spark: SparkSession, json_path: str, out_path: str) -> DataFrame:
    """Read a JSON-lines comment corpus, write id and the four cleaned strings as Parquet, read it back."""
    corpus = files.spread(files.scan_json(spark, json_path).select("id", "body"))
    cleaned = text_ops.sanitize(corpus, "body").select("id", "parsed_text", "unigrams", "bigrams", "trigrams")
    cleaned.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


# ------------------------------------------------------------------ SQL

_PUNCT_SQL = "('?', '.', ',', '!', ':', ';')"


def register_sql(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register tables as temp views and the text parser and id function as SQL functions.

    ``parser(text)`` returns the feature bag of a body and ``strip_t3(id)``
    drops a kind prefix; both return NULL for NULL.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION sm_tokens(text STRING) RETURNS ARRAY<STRING>
        RETURN regexp_extract_all(lower(regexp_replace(regexp_replace(
            replace(replace(text, char(10), ' '), char(9), ' '),
            r'{tx.MARKUP_PATTERN}', ''), r'{tx.URL_PATTERN}', '')), r'{tx.TOKEN_PATTERN}', 0)"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION sm_words(tokens ARRAY<STRING>) RETURNS ARRAY<STRING>
        RETURN transform(tokens, t -> CASE WHEN t IN {_PUNCT_SQL} THEN NULL ELSE t END)"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION sm_pairs(w ARRAY<STRING>) RETURNS ARRAY<STRING>
        RETURN zip_with(w, slice(w, 2, size(w)), (a, b) -> concat(a, '_', b))"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION sm_grams(w ARRAY<STRING>) RETURNS ARRAY<STRING>
        RETURN array(array_join(w, ' '), array_join(sm_pairs(w), ' '),
                     array_join(zip_with(sm_pairs(w), slice(w, 3, size(w)), (ab, c) -> concat(ab, '_', c)), ' '))"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION sm_bag(g ARRAY<STRING>) RETURNS ARRAY<STRING>
        RETURN concat(g, split(g[0], ' '), split(g[1], ' '), split(g[2], ' '))"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION parser(text STRING) RETURNS ARRAY<STRING>
        RETURN CASE WHEN text IS NULL THEN NULL ELSE sm_bag(sm_grams(sm_words(sm_tokens(text)))) END"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION strip_t3(id STRING) RETURNS STRING RETURN substr(id, 4)"""
    )


# The state report as SQL over the registered views and a term_weights view
# (term, w_positive, w_negative) with the two intercepts and thresholds bound
# in.  Copies of a snapshot share (id, retrieved_on) and are scored once; the
# copy count weights them back into the shares.  Comments are scored before they
# meet their posts, so no body is shuffled.
STATE_REPORT_SQL = """
WITH ctx AS (
  SELECT c.id, c.retrieved_on, c.link_id, c.author_flair_text AS flair, parser(c.body) AS features
  FROM comments c
  WHERE c.body IS NOT NULL AND NOT startswith(c.body, '&gt;') AND NOT contains(c.body, '/s')),
terms AS (
  SELECT id, retrieved_on, link_id, flair, pos, term FROM ctx LATERAL VIEW OUTER posexplode(features) t AS pos, term),
summed AS (
  SELECT id, retrieved_on, link_id, flair,
    sum(coalesce(w.w_positive, 0D)) AS sp, sum(coalesce(w.w_negative, 0D)) AS sn,
    sum(CASE WHEN pos = 0 THEN 1 ELSE 0 END) AS copies
  FROM terms LEFT JOIN term_weights w USING (term)
  GROUP BY id, retrieved_on, link_id, flair),
flagged AS (
  SELECT CASE WHEN flair IN (SELECT name FROM state_regions WHERE kind IN ('state', 'district'))
              THEN flair ELSE 'not_state' END AS state,
    copies,
    CAST(1D / (1D + exp(-(sp / copies + {ip}))) > {tp} AS INT) AS pos_flag,
    CAST(1D / (1D + exp(-(sn / copies + {in_}))) > {tn} AS INT) AS neg_flag
  FROM summed JOIN submissions s ON strip_t3(summed.link_id) = s.id)
SELECT state, sum(pos_flag * copies) / sum(copies) AS pos_prob, sum(neg_flag * copies) / sum(copies) AS neg_prob
FROM flagged WHERE state <> 'not_state' GROUP BY state
"""


def sql_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The state report computed by SQL statements over registered views."""
    model = inputs.stand_in(spark, folder)
    register_sql(
        spark,
        {
            "comments": inputs.comments(spark, folder),
            "submissions": inputs.submissions(spark, folder),
            "labeled_data": inputs.labels(spark, folder),
            "state_regions": inputs.regions(spark, folder),
            "term_weights": F.broadcast(model.weights),
        },
    )
    return spark.sql(
        STATE_REPORT_SQL.format(
            ip=repr(model.intercepts["positive"]),
            in_=repr(model.intercepts["negative"]),
            tp=repr(model.thresholds["positive"]),
            tn=repr(model.thresholds["negative"]),
        )
    ).select("state", F.col("pos_prob").cast("double"), F.col("neg_prob").cast("double"))
