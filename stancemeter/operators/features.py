"""Term statistics, the model vocabulary and sparse term counts.

All counting explodes the feature bags and aggregates by term.  Hash
aggregation combines rows on each task before the shuffle, so a term that
occurs in nearly every comment (the empty string does) costs one row per task
in the exchange, not one per occurrence.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancemeter.session import work_root

# Spark's default vocabulary cap for CountVectorizer.
MAX_VOCABULARY = 262_144
MIN_DOC_FREQ = 10


def term_document_frequency(df: DataFrame, features: str = "features", by: tuple[str, ...] = ()) -> DataFrame:
    """term, doc_freq (rows whose bag holds it) and total_count (occurrences), for each value of ``by`` if given.

    Every row is a document, repeated rows included; rows with a NULL bag are
    skipped.  Each bag contributes its entries once as occurrences and its
    distinct entries once as document hits, in a single explode.
    """
    bag = F.col(features)
    entries = F.concat(
        F.transform(bag, lambda t: F.struct(t.alias("term"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct(bag), lambda t: F.struct(t.alias("term"), F.lit(1).alias("doc"))),
    )
    exploded = df.select(*by, F.explode_outer(entries).alias("e")).where(F.col("e").isNotNull())
    return exploded.groupBy(*by, F.col("e.term").alias("term")).agg(
        F.sum("e.doc").cast("long").alias("doc_freq"),
        F.sum(1 - F.col("e.doc")).cast("long").alias("total_count"),
    )


# Terms per range bucket when a tie group at the vocabulary cap is ranked.
TIE_ROWS_PER_BUCKET = 100_000


def fit_vocabulary(
    df: DataFrame,
    features: str = "features",
    min_df: int = MIN_DOC_FREQ,
    max_terms: int = MAX_VOCABULARY,
    tie_rows_per_bucket: int = TIE_ROWS_PER_BUCKET,
) -> DataFrame:
    """term, rank, doc_freq, total_count of the terms kept for the model.

    Terms found in at least ``min_df`` rows are ranked by total_count
    descending, then term ascending by code point; ranks run from 0 and stop
    below ``max_terms``.
    """
    return rank_terms(term_document_frequency(df, features), min_df, max_terms, tie_rows_per_bucket)


def rank_terms(
    stats: DataFrame,
    min_df: int = MIN_DOC_FREQ,
    max_terms: int = MAX_VOCABULARY,
    tie_rows_per_bucket: int = TIE_ROWS_PER_BUCKET,
) -> DataFrame:
    """The vocabulary that ``fit_vocabulary`` describes, from a table of term, doc_freq and total_count.

    No global sort of all terms is needed: a term's rank
    is the number of kept terms with a higher count (from a table with one
    row per distinct count) plus its position among terms of equal count.

    Count groups that lie wholly below the cap hold fewer than ``max_terms``
    terms together, so a window per count ranks them within a proven bound.
    The one group that straddles the cap can be arbitrarily large (many
    terms tied at a low count); it is range-partitioned by term into
    balanced buckets, each bucket's start comes from a small table of bucket
    sizes, and a window per bucket adds the position inside it.  The term
    statistics feed several branches, so they are checkpointed to the shared
    work folder.
    """
    spark = stats.sparkSession
    work_root(spark)
    stats = stats.where(F.col("doc_freq") >= min_df).checkpoint()
    counts = stats.groupBy("total_count").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.desc("total_count")).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_above", F.coalesce(F.sum("_n").over(higher), F.lit(0)))
    counts = counts.where(F.col("_above") < max_terms).checkpoint()

    whole = counts.where(F.col("_above") + F.col("_n") <= max_terms).select("total_count", "_above")
    within = Window.partitionBy("total_count").orderBy("term")
    ranked = stats.join(whole, "total_count").select(
        "term", (F.col("_above") + F.row_number().over(within) - 1).cast("int").alias("rank"),
        "doc_freq", "total_count",
    )
    cut = counts.where(F.col("_above") + F.col("_n") > max_terms).collect()
    if not cut:
        return ranked
    tie_count, above, size = cut[0]["total_count"], cut[0]["_above"], cut[0]["_n"]
    buckets = max(1, min(-(-size // tie_rows_per_bucket), 4 * spark.sparkContext.defaultParallelism))
    tied = (
        stats.where(F.col("total_count") == tie_count)
        .repartitionByRange(buckets, "term")
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint()
    )
    sizes = tied.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    in_bucket = Window.partitionBy("_bucket").orderBy("term")
    position = F.col("_start") + F.row_number().over(in_bucket) - 1
    tail = tied.join(F.broadcast(starts), "_bucket").select(
        "term", (F.lit(above) + position).cast("int").alias("rank"), "doc_freq", "total_count"
    )
    return ranked.unionByName(tail.where(F.col("rank") < max_terms))


def vocabulary_frame(spark, terms: list[str]) -> DataFrame:
    """The vocabulary list as a (rank, term) table built on the driver.

    The list is capped at ``MAX_VOCABULARY`` entries, so the table is small
    enough to broadcast to every task.
    """
    if len(terms) > MAX_VOCABULARY:
        raise ValueError(f"vocabulary has {len(terms)} terms, more than {MAX_VOCABULARY}")
    return spark.createDataFrame(list(enumerate(terms)), "rank int, term string")


def comment_term_counts(
    comments: DataFrame,
    vocabulary: DataFrame,
    features: str = "features",
    key: tuple[str, ...] = ("id", "retrieved_on"),
) -> DataFrame:
    """key columns, term, count: occurrences of vocabulary terms in each bag.

    ``key`` must identify a row up to exact copies; copies count once.  Terms
    are counted within their row, so only the rows move when copies are dropped.
    Terms outside the vocabulary, whose size is capped, are left out.
    """
    spark = comments.sparkSession
    terms = [r.term for r in vocabulary.select("term").distinct().collect()]
    if not terms:
        return comments.select(*key, F.lit("").alias("term"), F.lit(0).cast("long").alias("count")).where(F.lit(False))
    # An empty bag instead of a filter, which would clean every text once more.
    bags = F.coalesce(features, F.array().cast("array<string>")).alias(features)
    snapshots = comments.dropDuplicates(list(key)).select(*key, bags)
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol=features, outputCol="_x")
    counts = counter.transform(snapshots).select(*key, F.unwrap_udt("_x").alias("_x"))
    hits = counts.select(*key, F.explode(F.arrays_zip("_x.indices", "_x.values")).alias("_hit"))
    named = hits.join(F.broadcast(vocabulary_frame(spark, terms)), F.col("_hit.indices") == F.col("rank"))
    return named.select(*key, "term", F.col("_hit.values").cast("long").alias("count"))
