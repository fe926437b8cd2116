"""Joins, filters and tags that put comments in context before scoring.

The joins are equi-joins.  Join strategy is left to Spark: a side whose
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast
and anything larger is shuffled.  One discussion can hold a tenth or more of
all comments, so the comment-post join salts the posts that a frequent-items
sketch marks as hot, and adaptive execution can still split what remains.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancemeter.functions import keys

# The region kinds that a state flair may name.
STATE_KINDS = ("state", "district")
# Regions left off the state maps.
UNMAPPED_REGIONS = ("District of Columbia", "Puerto Rico")
# The day the daily report drops.
BAD_DATES = (dt.date(2018, 12, 31),)
NOT_STATE = "not_state"
# Longest region list that becomes part of the plan.
MAX_LISTED_REGIONS = 1_000


def join_labels(labels: DataFrame, comments: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Attach hand labels to the comments they label (inner join, exact id match).

    A comment id with k comment rows and m label rows gives k*m rows.  ``carry``
    names further comment columns to keep.
    """
    c = comments.select("id", "body", *carry)
    lab = labels.select("Input_id", "labeldem", "labelgop", "labeldjt")
    joined = c.join(lab, c["id"] == lab["Input_id"], "inner")
    return joined.select("id", "body", "labeldem", "labelgop", "labeldjt", *carry)


def with_submission_id(df: DataFrame, col: str = "link_id", out: str = "submission_id") -> DataFrame:
    """Add the bare post id of ``col`` (kind prefix dropped)."""
    return df.withColumn(out, keys.strip_id_prefix(F.col(col)))


def with_date(df: DataFrame, col: str = "created_utc", out: str = "date") -> DataFrame:
    """Add the UTC calendar day of an epoch-second column."""
    return df.withColumn(out, keys.epoch_to_date(F.col(col)))


# A post is hot when it may hold at least this share of the comment rows.
HOT_POST_SHARE = 0.01
# Hot posts are spread over this many join keys.
SALT_BUCKETS = 64


def hot_posts(comments: DataFrame, link_col: str = "link_id", share: float = HOT_POST_SHARE) -> list[str]:
    """Bare post ids that may hold at least ``share`` of the comment rows.

    One pass of Spark's frequent-items sketch over the narrow link column; it
    returns at most 1 / ``share`` candidates and may include a few that are
    not hot, which only costs a little extra spreading.
    """
    return hot_values(comments, keys.strip_id_prefix(F.col(link_col)), share)


def hot_values(df: DataFrame, value: F.Column, share: float = HOT_POST_SHARE) -> list[str]:
    """Values that may make up at least ``share`` of the rows, from the same sketch."""
    row = df.select(value.alias("_value")).stat.freqItems(["_value"], support=share).first()
    return sorted(v for v in (row[0] if row else []) if v is not None)


def join_posts(
    left: DataFrame,
    posts: DataFrame,
    left_key: F.Column,
    post_key: str,
    hot: list[str],
    spread_by: tuple[str, ...],
    buckets: int = SALT_BUCKETS,
    how: str = "inner",
) -> DataFrame:
    """Equi-join of rows with their posts that spreads hot posts over many tasks.

    Rows under a hot post get a salt from a hash of ``spread_by``; the hot
    post's row is repeated once per salt, and the join also matches the
    salt.  Every row still meets its post exactly once, so the result equals
    the plain join; a post with a tenth of all rows is just split into
    ``buckets`` parts instead of landing in one task.
    """
    if not hot:
        return left.join(posts, left_key == posts[post_key], how)
    salted = left.withColumn(
        "_salt",
        F.when(left_key.isin(hot), F.pmod(F.xxhash64(*spread_by), F.lit(buckets))).otherwise(F.lit(0)).cast("int"),
    )
    salts = F.when(F.col(post_key).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    replicated = posts.withColumn("_post_salt", F.explode(salts))
    cond = (left_key == replicated[post_key]) & (F.col("_salt") == F.col("_post_salt"))
    return salted.join(replicated, cond, how).drop("_salt", "_post_salt")


def join_submissions(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Put each comment in the context of its post.

    Inner join of the comment's bare post id with ``submissions.id``; comments
    whose post is absent drop out.  Hot posts are salted (``join_posts``).
    Returns created_time, post_title,
    com_state, body, comment_id, submission_id, s_score and c_score.
    """
    c = comments.select(
        F.col("id").alias("comment_id"),
        keys.strip_id_prefix(F.col("link_id")).alias("_post"),
        F.col("created_utc").alias("created_time"),
        F.col("author_flair_text").alias("com_state"),
        "body",
        F.col("score").alias("c_score"),
    )
    s = submissions.select(
        F.col("id").alias("submission_id"),
        F.col("title").alias("post_title"),
        F.col("score").alias("s_score"),
    )
    hot = hot_posts(comments)
    joined = join_posts(c, s, F.col("_post"), "submission_id", hot, ("comment_id", "created_time"))
    return joined.select(
        "created_time", "post_title", "com_state", "body",
        "comment_id", "submission_id", "s_score", "c_score",
    )


def quote_or_sarcasm_free(body) -> F.Column:
    """True for a body that is present, does not open with '&gt;' and has no '/s'."""
    return body.isNotNull() & ~body.startswith("&gt;") & ~body.contains("/s")


def drop_quotes_and_sarcasm(df: DataFrame, col: str = "body") -> DataFrame:
    """Drop rows whose body opens with a quote, contains '/s' anywhere, or is NULL."""
    return df.where(quote_or_sarcasm_free(F.col(col)))


def state_names(regions: DataFrame, kinds: tuple[str, ...] = STATE_KINDS) -> DataFrame:
    """The region names a flair may match: the states and the district."""
    return regions.where(F.col("kind").isin(list(kinds))).select(F.col("name").alias("_state_name")).distinct()


def tag_state(df: DataFrame, regions: DataFrame, flair: str = "author_flair_text", out: str = "state") -> DataFrame:
    """Add ``out``: the flair when it is exactly a state or district name, else 'not_state'.

    No trimming, case folding or Unicode normalization: 'texas', 'Texas ' and
    'Puerto Rico' are not states.  The region list is a fixed, small table, so
    its names are compared on the spot; a join would build a hash table of it
    on the driver each time.  A longer list is joined.
    """
    states = state_names(regions)
    names = [r[0] for r in states.limit(MAX_LISTED_REGIONS + 1).collect()]
    if len(names) <= MAX_LISTED_REGIONS:
        return df.withColumn(out, F.when(F.col(flair).isin(names), F.col(flair)).otherwise(NOT_STATE))
    tagged = df.join(states, F.col(flair) == states["_state_name"], "left")
    return tagged.withColumn(out, F.coalesce(F.col("_state_name"), F.lit(NOT_STATE))).drop("_state_name")


def sample_comments(
    df: DataFrame, fraction: float = 0.002, seed: int = 17, key: tuple[str, ...] | None = None
) -> DataFrame:
    """Bernoulli sample without replacement: each row is kept with probability ``fraction``.

    Without ``key`` this is Spark's per-partition sampler.  With ``key`` a
    row is kept when a seeded hash of its key columns falls below
    ``fraction``, so the sample is the same however the input is
    partitioned; rows equal in the key are then kept or dropped together.
    """
    if fraction >= 1.0:
        return df
    if fraction <= 0.0:
        return df.where(F.lit(False))
    if key:
        h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key]).bitwiseAND(F.lit((1 << 53) - 1))
        return df.where(h.cast("double") / F.lit(float(1 << 53)) < F.lit(fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def latest_comment_snapshots(comments: DataFrame) -> DataFrame:
    """One row per comment id: its most recently crawled snapshot.

    ``max_by`` aggregates partially on each task before the shuffle, so only
    one candidate row per id and task moves.  Rows equal in id and
    retrieved_on are copies, so the choice is unique.
    """
    cols = comments.columns
    latest = comments.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("retrieved_on")).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def binarize_labels(df: DataFrame, label_col: str = "labeldjt") -> DataFrame:
    """Add 0/1 ``positive`` and ``negative`` targets read from a string label.

    The label is read as a number after trimming, fraction dropped toward
    zero; 1 is positive, -1 negative, anything else (text, NULL) neither.
    """
    label = F.col(label_col)
    return df.withColumn("positive", keys.positive_target(label)).withColumn(
        "negative", keys.negative_target(label)
    )


def exclude_dates(df: DataFrame, dates=BAD_DATES, col: str = "date") -> DataFrame:
    """Remove rows on the given days; a NULL day is kept."""
    c = F.col(col)
    return df.where(c.isNull() | ~c.isin([F.lit(d) for d in dates]))


def exclude_regions(df: DataFrame, names=UNMAPPED_REGIONS, col: str = "name") -> DataFrame:
    """Remove rows naming the given regions (exact match)."""
    return df.where(~F.col(col).isin(list(names)))
