"""Declared schemas of the forum tables and of the per-comment result table."""

from __future__ import annotations

from pyspark.sql import types as T

COMMENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("community", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("controversiality", T.IntegerType()),
        T.StructField("gilded", T.IntegerType()),
        T.StructField("edited", T.LongType()),
        T.StructField("stickied", T.BooleanType()),
        T.StructField("distinguished", T.StringType()),
    ]
)

SUBMISSIONS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("community", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("is_self", T.BooleanType()),
        T.StructField("over_18", T.BooleanType()),
    ]
)

LABELS = T.StructType(
    [
        T.StructField("Input_id", T.StringType()),
        T.StructField("labeldem", T.StringType()),
        T.StructField("labelgop", T.StringType()),
        T.StructField("labeldjt", T.StringType()),
    ]
)

REGIONS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("postal", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

SCORED_COMMENTS = T.StructType(
    [
        T.StructField("comment_id", T.StringType()),
        T.StructField("submission_id", T.StringType()),
        T.StructField("created_time", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("c_score", T.LongType()),
        T.StructField("s_score", T.LongType()),
        T.StructField("com_state", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("p_pos", T.DoubleType()),
        T.StructField("p_neg", T.DoubleType()),
        T.StructField("pos_flag", T.IntegerType()),
        T.StructField("neg_flag", T.IntegerType()),
    ]
)

# Columns required to be present in a valid raw comment record.
REQUIRED_COMMENT_FIELDS = ("id", "link_id", "created_utc")

BY_TABLE = {
    "comments": COMMENTS,
    "submissions": SUBMISSIONS,
    "labeled_data": LABELS,
    "state_regions": REGIONS,
}
