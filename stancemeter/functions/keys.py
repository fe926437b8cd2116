"""Column expressions for ids, days and stance labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def strip_id_prefix(link_id: Column) -> Column:
    """Drop the three-character kind prefix ('t3_', 't1_', ...) of a forum id.

    Shorter strings give '' and NULL stays NULL.
    """
    return F.substring(link_id, 4, 2147483647)


def epoch_to_date(seconds: Column) -> Column:
    """Calendar day in UTC of an epoch-second time, independent of the session zone."""
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def parse_report_date(text: Column, fmt: str = "M/d/yy") -> Column:
    """Parse report dates such as '12/5/18'; a two-digit year is read as 20yy.

    Text that is not a valid date in this form gives NULL.
    """
    return F.try_to_date(text, fmt)


def format_report_date(day: Column) -> Column:
    """Write a day as month/day/two-digit-year text without leading zeros."""
    return F.date_format(day, "M/d/yy")


def label_number(label: Column) -> Column:
    """The stance label read as a whole number: trimmed, fraction dropped toward zero.

    Anything that is not written as a plain decimal number gives NULL; a cast
    alone would also take type suffixes such as '1d'.
    """
    trimmed = F.regexp_replace(label, r"^\s+|\s+$", "")
    plain = F.when(trimmed.rlike(r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"), trimmed)
    return plain.try_cast("double").try_cast("int")


def positive_target(label: Column) -> Column:
    """1 when the label reads as the number 1, else 0."""
    return F.coalesce((label_number(label) == 1).cast("int"), F.lit(0))


def negative_target(label: Column) -> Column:
    """1 when the label reads as the number -1, else 0."""
    return F.coalesce((label_number(label) == -1).cast("int"), F.lit(0))
