"""Stance-share reports and the data behind the charts.

Each report is the share of flagged comments per group: the mean of the 0/1
flags, so a value k/g for k flagged rows out of g.  The five reports can be
computed one by one or together with one grouping-sets aggregate, which reads
the scored table once and shuffles once.  Partial aggregation on each task
keeps a hot group (one post may hold a tenth of all comments) to a single row
per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancemeter.operators.prepare import NOT_STATE, exclude_dates, exclude_regions, BAD_DATES, UNMAPPED_REGIONS

# Report name, its key column in the scored table.
REPORT_KEYS = (
    ("submission", "submission_id"),
    ("day", "date"),
    ("state", "state"),
    ("comment_score", "c_score"),
    ("submission_score", "s_score"),
)

# The color range of the state maps.
MAP_LOW, MAP_HIGH = 0.0, 0.3


def _shares(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.avg("pos_flag").alias("pos_prob"),
        F.avg("neg_flag").alias("neg_prob"),
    )


def sentiment_by_submission(scored: DataFrame) -> DataFrame:
    """submission_id, pos_prob, neg_prob: flagged shares under each post."""
    return _shares(scored, "submission_id")


def sentiment_by_day(scored: DataFrame) -> DataFrame:
    """date, pos_prob, neg_prob: flagged shares per UTC day; empty days are absent."""
    return _shares(scored, "date")


def sentiment_by_state(scored: DataFrame) -> DataFrame:
    """state, pos_prob, neg_prob: flagged shares per exact state flair, not_state left out."""
    return _shares(scored.where(F.col("state") != NOT_STATE), "state")


def sentiment_by_comment_score(scored: DataFrame) -> DataFrame:
    """c_score, pos_prob, neg_prob: flagged shares per exact comment score (NULL is a group)."""
    return _shares(scored, "c_score")


def sentiment_by_submission_score(scored: DataFrame) -> DataFrame:
    """s_score, pos_prob, neg_prob: flagged shares per exact post score, weighted by comment."""
    return _shares(scored, "s_score")


def sentiment_by_community(scored: DataFrame) -> DataFrame:
    """community, pos_prob, neg_prob: flagged shares per forum community."""
    return _shares(scored, "community")


REPORTS = {
    "submission": sentiment_by_submission,
    "day": sentiment_by_day,
    "state": sentiment_by_state,
    "comment_score": sentiment_by_comment_score,
    "submission_score": sentiment_by_submission_score,
}


def key_text(col: str) -> F.Column:
    """A report key as text: ISO day for dates, decimal for scores."""
    if col == "date":
        return F.date_format(F.col(col), "yyyy-MM-dd")
    return F.col(col).cast("string")


def all_reports(scored: DataFrame) -> DataFrame:
    """report, key, pos_prob, neg_prob for all five reports from one aggregate.

    The state set excludes not_state rows by grouping them under a NULL state
    key and dropping that group afterwards (a real state is never NULL).
    """
    keyed = scored.select(
        F.col("submission_id").alias("k_submission"),
        F.col("date").alias("k_day"),
        F.when(F.col("state") != NOT_STATE, F.col("state")).alias("k_state"),
        F.col("c_score").alias("k_comment_score"),
        F.col("s_score").alias("k_submission_score"),
        "pos_flag",
        "neg_flag",
    )
    names = [f"k_{name}" for name, _ in REPORT_KEYS]
    grouped = keyed.groupingSets([[n] for n in names], *names).agg(
        *[F.grouping(n).alias(f"g_{n}") for n in names],
        F.avg("pos_flag").alias("pos_prob"),
        F.avg("neg_flag").alias("neg_prob"),
    )
    report = F.lit(None).cast("string")
    key = F.lit(None).cast("string")
    for (name, col), n in zip(REPORT_KEYS, names):
        this = F.col(f"g_{n}") == 0
        report = F.when(this, F.lit(name)).otherwise(report)
        text = F.date_format(F.col(n), "yyyy-MM-dd") if col == "date" else F.col(n).cast("string")
        key = F.when(this, text).otherwise(key)
    out = grouped.select(report.alias("report"), key.alias("key"), "pos_prob", "neg_prob")
    return out.where(~((F.col("report") == "state") & F.col("key").isNull()))


def report_as_keyed(report: str, df: DataFrame) -> DataFrame:
    """One report in the common layout: report, key (text), pos_prob, neg_prob."""
    col = dict(REPORT_KEYS)[report]
    return df.select(F.lit(report).alias("report"), key_text(col).alias("key"), "pos_prob", "neg_prob")


def state_sentiment_gap(state_report: DataFrame) -> DataFrame:
    """state, pos_prob, neg_prob, gap = |pos_prob - neg_prob|."""
    return state_report.withColumn("gap", F.abs(F.col("pos_prob") - F.col("neg_prob")))


def join_regions(regions: DataFrame, state_report: DataFrame) -> DataFrame:
    """name, pos_prob, neg_prob for every named region; NULL rates where no report row exists."""
    r = regions.select("name")
    s = state_report.select(F.col("state").alias("_state"), "pos_prob", "neg_prob")
    return r.join(s, r["name"] == s["_state"], "left").select("name", "pos_prob", "neg_prob")


def scale(col: F.Column, lo: float, hi: float) -> F.Column:
    return (col - F.lit(lo)) / F.lit(hi - lo)


def state_intensity(
    regions: DataFrame,
    state_report: DataFrame,
    lo: float = MAP_LOW,
    hi: float = MAP_HIGH,
    drop=UNMAPPED_REGIONS,
) -> DataFrame:
    """name, pos_intensity, neg_intensity, gap_intensity for each mapped state.

    Each value is (x - lo) / (hi - lo), unclamped; states without a report
    row get NULL in all three.
    """
    rates = join_regions(exclude_regions(regions, drop), state_report)
    rates = rates.withColumn("gap", F.abs(F.col("pos_prob") - F.col("neg_prob")))
    return rates.select(
        "name",
        scale(F.col("pos_prob"), lo, hi).alias("pos_intensity"),
        scale(F.col("neg_prob"), lo, hi).alias("neg_intensity"),
        scale(F.col("gap"), lo, hi).alias("gap_intensity"),
    )


def sentiment_timeline(day_report: DataFrame, bad_dates=BAD_DATES) -> DataFrame:
    """date, pos_prob, neg_prob without the known-bad days, ordered by date."""
    return exclude_dates(day_report, bad_dates).orderBy("date")


def score_series(comment_score_report: DataFrame, submission_score_report: DataFrame) -> DataFrame:
    """report, score, polarity, share: one point per score and polarity for both score reports."""
    parts = []
    for name, df, col in (
        ("comment", comment_score_report, "c_score"),
        ("submission", submission_score_report, "s_score"),
    ):
        points = df.select(F.lit(name).alias("report"), F.col(col).alias("score"), "pos_prob", "neg_prob")
        parts.append(
            points.unpivot(
                ["report", "score"],
                [F.col("pos_prob").alias("positive"), F.col("neg_prob").alias("negative")],
                "polarity",
                "share",
            )
        )
    return parts[0].unionByName(parts[1])


def report_chart_tables(
    day_report: DataFrame,
    state_report: DataFrame,
    comment_score_report: DataFrame,
    submission_score_report: DataFrame,
    regions: DataFrame,
    bad_dates=BAD_DATES,
) -> DataFrame:
    """chart, key, series, value: every point of the four charts."""
    timeline = exclude_dates(day_report, bad_dates).select(
        F.lit("timeline").alias("chart"),
        F.date_format("date", "yyyy-MM-dd").alias("key"),
        "pos_prob",
        "neg_prob",
    )
    timeline = timeline.unpivot(
        ["chart", "key"], [F.col("pos_prob").alias("positive"), F.col("neg_prob").alias("negative")], "series", "value"
    )
    states = state_intensity(regions, state_report).select(
        F.lit("state_map").alias("chart"), F.col("name").alias("key"), "pos_intensity", "neg_intensity", "gap_intensity"
    )
    states = states.unpivot(
        ["chart", "key"],
        [
            F.col("pos_intensity").alias("positive"),
            F.col("neg_intensity").alias("negative"),
            F.col("gap_intensity").alias("gap"),
        ],
        "series",
        "value",
    )
    series = score_series(comment_score_report, submission_score_report).select(
        F.concat(F.col("report"), F.lit("_score")).alias("chart"),
        F.col("score").cast("string").alias("key"),
        F.col("polarity").alias("series"),
        F.col("share").alias("value"),
    )
    return timeline.unionByName(states).unionByName(series)
