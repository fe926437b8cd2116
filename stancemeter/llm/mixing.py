"""Mixing sources to target weights with distributed running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancemeter.llm.tables import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SLICES = 4096  # hash ranges into which each source is cut for its running sums


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add rank and target to one row per source (source, source_size).

    Sources take the weights in turn, in code-point order with the missing
    source last, and share the sum of all sizes.  No target exceeds ``epochs``
    times its source's size; what is above goes to the others by weight.  The
    shares that result are ``least(cap, level * weight)``.  The level follows
    from running sums over the sources in the order in which they fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fills_at", "rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights)).cast("int") + 1)
    ranked = (
        sizes.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size") * float(epochs))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
    )
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    return levels.withColumn("level", level).select(
        "source", "source_size", "rank", F.least("cap", F.col("level") * F.col("weight")).alias("target")
    )


def mixed(docs: DataFrame, seed: int = 7, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """doc_id, size, source, source_size, target, taken for every row of ``docs``.

    ``taken`` is the number of words that the mix takes from the document,
    repeats counted.  Each source is put in the order of a seeded hash of id
    and text.  Whole epochs come first; the rest of the budget takes documents
    from the start of that order and cuts the last one, so a source's sum is
    its target rounded to a word.  A running sum is the sum of the hash
    ranges before the document's, plus the sum inside its range, so no task
    sorts a whole source.  Reruns agree.  Missing ids and texts are allowed,
    a text without words is never taken, equal rows are taken like any others
    (which of them is cut is not defined), and other columns are not read.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")), "sizes")
    rows = rows.withColumn("slice", F.shiftright("key", 64 - SLICES.bit_length() + 1))
    sums = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("offset", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    targets = source_targets(sums.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, epochs)
    known = sums.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        F.col("s.source").alias("its_source"), F.col("slice").alias("its_slice"), "offset", "source_size", "target"
    )
    inside = Window.partitionBy("source", "slice").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(known, F.expr("source <=> its_source and slice = its_slice"))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size") - F.col("offset") - F.col("inside")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc_id", "size", "source", "source_size", "target", taken.alias("taken"), "key")


def _numbered(rows: DataFrame) -> DataFrame:
    """Number rows of the same id and text from 0.

    Rows that are equal throughout are counted where they are read, so many of them are one row in the shuffle.
    """
    same = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("mix_key", "its_source").orderBy(F.xxhash64("row")).rowsBetween(Window.unboundedPreceding, -1)
    first = same.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
    each = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1))
    return first.select(*rows.columns, each.alias("copy"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with the columns of ``docs``: repeats as rows of their own.

    The one document at which a source's budget ends keeps its first words;
    its n_chars is counted anew.  Of rows that repeat id and text each takes its
    own part.  Columns may have any names.
    """
    text, source = F.col("row.text"), F.col("row.source")
    key = F.xxhash64(F.lit(options.get("seed", 7)), "row.doc_id", text)
    whole_rows = docs.select(F.struct("*").alias("row")).withColumn("mix_key", key)
    share = mixed(docs, **options).groupBy(F.col("key").alias("its_key"), F.col("source").alias("its_source")).agg(
        F.sum("taken").alias("total"), F.min("taken").alias("least"), F.max("size").alias("size"),
        F.count(F.lit(1)).alias("copies"),
    )
    share = stored(share.where("total > 0"), "shares")
    rows = whole_rows.join(share, (F.col("mix_key") == F.col("its_key")) & source.eqNullSafe(F.col("its_source")))
    copy = F.lit(0)
    if not share.where("copies > 1").isEmpty():
        rows = rows.where("copies = 1").withColumn("copy", F.lit(0).cast("long")).union(_numbered(rows.where("copies > 1")))
        copy = F.col("copy")
    # Copies follow each other in the order of the source: the first ones take more.
    whole = F.floor(F.col("least") / F.col("size")) * F.col("size")
    rest = F.col("total") - F.col("copies") * whole - copy * F.col("size")
    rows = rows.withColumn("taken", whole + F.greatest(F.lit(0), F.least("size", rest)))
    times = F.floor(F.col("taken") / F.col("size"))
    part = F.col("taken") - times * F.col("size")
    amounts = F.filter(F.concat(F.array_repeat("size", times.cast("int")), F.array(part)), lambda n: n > 0)
    rows = rows.withColumn("amount", F.explode(amounts))
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), 0)
    start = F.array_join(F.slice(words, 1, F.col("amount").cast("int")), "")
    cut = F.col("row").withField("text", start)
    if "n_chars" in docs.columns:
        cut = cut.withField("n_chars", F.length(start).cast(docs.schema["n_chars"].dataType))
    return rows.select(F.when(F.col("amount") == F.col("size"), F.col("row")).otherwise(cut).alias("row")).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the default mix takes."""
    return mixed(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")
