"""Stance shares in which people count, not comments: by state with margins of error, and from week to week.

Both take the scored comment table with each comment's author.  Comments whose
author is gone say nothing about who wrote them.  Rows are added up per author
before anything else, so a person with very many comments is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancemeter.operators.prepare import NOT_STATE
from stancemeter.operators.scoring import TARGETS

DELETED_AUTHOR = "[deleted]"
Z_95 = 1.96  # standard deviations on each side that hold 95 % of a normal distribution
FLAG = {"positive": "pos_flag", "negative": "neg_flag"}


def share_bounds(share: Column, n: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Wilson's lower and upper bound for a share measured on ``n`` people; a share of 0 or 1 is its own bound."""
    middle = share + z * z / (2 * n)
    reach = z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))
    scale = 1 + z * z / n
    return (
        F.when(share == 0, 0.0).otherwise((middle - reach) / scale),
        F.when(share == 1, 1.0).otherwise((middle + reach) / scale),
    )


def state_shares_by_author(scored: DataFrame) -> DataFrame:
    """state, comments, authors, then share and bounds of positive and of negative people in each state.

    An author counts once in a state, with the mean flag of their rows there.
    """
    named = scored.where((F.col("state") != NOT_STATE) & (F.col("author") != DELETED_AUTHOR))
    own = named.groupBy("state", "author").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("pos_flag").alias("pos"), F.avg("neg_flag").alias("neg")
    )
    states = own.groupBy("state").agg(
        F.sum("rows").alias("comments"), F.count(F.lit(1)).alias("authors"),
        F.avg("pos").alias("pos_share"), F.avg("neg").alias("neg_share"),
    )
    columns = ["state", "comments", "authors"]
    for name in ("pos", "neg"):
        low, high = share_bounds(F.col(f"{name}_share"), F.col("authors"))
        columns += [f"{name}_share", low.alias(f"{name}_low"), high.alias(f"{name}_high")]
    return states.select(*columns)


def weekly_opinion_shift(scored: DataFrame) -> DataFrame:
    """target, week, comments, share, returning_authors, returning_before, returning_now.

    A week is named by its Monday.  ``share`` is over all comments of the week.  The
    last two follow the people who also wrote in the week before: the mean of
    their own shares then and now, NULL if nobody returned.  If these agree while
    ``share`` moves, other people commented.
    """
    own = scored.groupBy(F.trunc("date", "week").alias("week"), "author").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(FLAG[t]).alias(t) for t in TARGETS]
    )
    # One row per week that a person wrote in.
    past = Window.partitionBy("author").orderBy("week")
    before = F.lag(F.struct("week", "rows", *TARGETS)).over(past)
    seen = own.withColumn("before", before)
    returned = (F.col("author") != DELETED_AUTHOR) & (F.col("before.week") == F.date_sub("week", 7))
    weeks = seen.groupBy("week").agg(
        F.sum("rows").alias("comments"), F.count_if(returned).alias("returning_authors"),
        *[
            F.struct(
                F.lit(t).alias("target"), (F.sum(t) / F.sum("rows")).alias("share"),
                F.avg(F.when(returned, F.col(f"before.{t}") / F.col("before.rows"))).alias("returning_before"),
                F.avg(F.when(returned, F.col(t) / F.col("rows"))).alias("returning_now"),
            ).alias(t)
            for t in TARGETS
        ],
    )
    return weeks.select("week", "comments", "returning_authors", F.explode(F.array(*TARGETS)).alias("own")).select(
        "own.target", "week", "comments", "own.share", "returning_authors", "own.returning_before", "own.returning_now"
    )
