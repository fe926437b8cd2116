"""The per-comment result table that every report groups.

Order of work, chosen for large inputs:

1. drop quoted, sarcastic and empty comments and prune to the few columns the
   reports need, right at the scan (the filter is pushed into Parquet);
2. build feature bags and score each comment where it was read, so the body,
   by far the widest column, never crosses the network;
3. join the narrow scored rows with their posts.  Posts that may hold a
   large share of the comments are found with a one-pass sketch over the
   link column and salted, so no single task joins a hot post's rows.

Scoring before the join also scores comments whose post is missing (a few
per cent); that costs less than shuffling every body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancemeter.functions import keys
from stancemeter.operators import prepare
from stancemeter.operators.scoring import StanceModel, flag_sentiment, score_comments
from stancemeter.operators.text import ngram_features

SCORED_COLUMNS = (
    "comment_id", "submission_id", "created_time", "date", "c_score", "s_score",
    "com_state", "state", "p_pos", "p_neg", "pos_flag", "neg_flag",
)

# Columns of a comment that identify it up to exact copies, plus the context
# the reports need; these travel with the score.
_CONTEXT = ("id", "retrieved_on", "link_id", "created_utc", "score", "author_flair_text")


def scored_comments(
    comments: DataFrame,
    submissions: DataFrame,
    regions: DataFrame,
    model: StanceModel,
    keep_retrieved_on: bool = False,
    carry: tuple[str, ...] = (),
    hot: list[str] | None = None,
) -> DataFrame:
    """The scored comment table: context, UTC day, state tag, probabilities and flags.

    One row per comment row that has a post in ``submissions`` and passes
    the quote and sarcasm filter, repeated rows included.  ``carry`` names
    further comment columns to keep, such as the community.  ``hot`` names the posts
    to salt where the caller knows them; else they are looked up in ``comments``.
    """
    kept = _CONTEXT + tuple(col for col in carry if col not in _CONTEXT)
    c = comments.select(*kept, "body").where(prepare.quote_or_sarcasm_free(F.col("body")))
    c = ngram_features(c, "body").drop("body")
    scored = score_comments(c, model, key=kept)
    posts = submissions.select(F.col("id").alias("submission_id"), F.col("score").alias("s_score"))
    if hot is None:
        hot = prepare.hot_posts(comments)
    joined = prepare.join_posts(
        scored, posts, keys.strip_id_prefix(F.col("link_id")), "submission_id", hot, ("id", "retrieved_on")
    )
    tagged = prepare.tag_state(joined, regions, flair="author_flair_text")
    flagged = flag_sentiment(
        tagged, model.thresholds["positive"], model.thresholds["negative"]
    )
    cols = [
        F.col("id").alias("comment_id"),
        "submission_id",
        F.col("created_utc").alias("created_time"),
        keys.epoch_to_date(F.col("created_utc")).alias("date"),
        F.col("score").alias("c_score"),
        "s_score",
        F.col("author_flair_text").alias("com_state"),
        "state",
        "p_pos",
        "p_neg",
        "pos_flag",
        "neg_flag",
    ]
    if keep_retrieved_on:
        cols.append("retrieved_on")
    cols.extend(col for col in carry if col not in _CONTEXT)
    return flagged.select(*cols)


def latest_scored(
    comments: DataFrame,
    submissions: DataFrame,
    model: StanceModel,
    carry: tuple[str, ...] = (),
    usable: Column | None = None,
) -> DataFrame:
    """id, retrieved_on, ``carry``, p_pos, p_neg: each comment's latest snapshot, once, if it can be reported.

    It can if it passes the quote and sarcasm filter and its post exists;
    ``usable`` is a further condition on the snapshot.  Older snapshots never
    stand in for it.  Which snapshot is the latest comes from ids and times
    alone, so no body is shuffled.
    """
    condition = prepare.quote_or_sarcasm_free(F.col("body"))
    if usable is not None:
        condition = condition & usable
    key = ("id", "retrieved_on", "link_id", *carry)
    rows = ngram_features(comments.where(condition).select(*key, "body"), "body").drop("body")
    scored = score_comments(rows, model, key=key).dropDuplicates(["id", "retrieved_on"])
    newest = comments.groupBy("id").agg(F.max("retrieved_on").alias("retrieved_on"))
    posts = submissions.select(F.col("id").alias("_post_id"))
    joined = prepare.join_posts(
        scored.join(newest, ["id", "retrieved_on"]), posts, keys.strip_id_prefix(F.col("link_id")), "_post_id",
        prepare.hot_posts(comments), ("id",),
    )
    return joined.select("id", "retrieved_on", *carry, "p_pos", "p_neg")
