"""Dropping lines that repeat an earlier line of the corpus, up to one changed word.

The edit distance counts words: one word replaced, inserted or removed.  A line
with one word taken out is a variant of it, and two lines within the bound have
a variant in common (or one is a variant of the other).  A variant's hash is
joined from hashes of its words and their places, so that it follows from running
values over the line.

Most lines have no partner.  Of two lines within the bound either the first or
the last half is the same word for word.  So only lines that share such a half with
another line get variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.llm.tables import documents, stored

LEAST_WORDS = 8  # shorter lines count as repeated only when all their words are equal


def _words(line: Column) -> Column:
    return F.filter(F.split(line, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _lines(docs: DataFrame) -> DataFrame:
    """place (doc_id and number from 0) and content of every line."""
    found = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    return found.select(F.struct("doc_id", "line").alias("place"), "content")


def _halves(words: Column) -> Column:
    """Hashes of the first and the last words, as many as half the line or half of one word less."""
    n = F.size(words)
    lengths = F.array_distinct(F.array(F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")))
    first = F.transform(lengths, lambda k: F.xxhash64(F.lit("first"), F.slice(words, F.lit(1), k)))
    last = F.transform(lengths, lambda k: F.xxhash64(F.lit("last"), F.slice(words, n - k + 1, k)))
    return F.concat(first, last)


def _joined(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, x: total.bitwiseXOR(x))


def _running(hashes: Column) -> Column:
    """Zero, then what the first, the first two and so on up to all ``hashes`` join to."""
    begin = F.array(F.lit(0).cast("long"))
    return F.aggregate(hashes, begin, lambda found, x: F.concat(found, F.array(F.element_at(found, -1).bitwiseXOR(x))))


def _variants(lines: DataFrame) -> DataFrame:
    """key, place, and whether the line stands whole or with a word taken out.

    Lines that differ in the word at one place agree when that word is
    blanked, so every row of these keys counts as both kinds.  For an inserted
    word a whole line meets another's variant, in which the words after the gap
    move up by one place.  All keys follow the order of the words, so what
    stands under one key is equal, and a line need only meet the earliest other.
    """
    words, n = F.col("words"), F.size("words")

    def placed(word: Column, i: Column) -> Column:
        return F.xxhash64(i, word)

    def moved(word: Column, i: Column) -> Column:
        return F.xxhash64(i - 1, word)

    hashed = lines.select(
        "place",
        "words",
        _joined(F.transform(words, placed)).alias("all_placed"),
        _joined(F.transform(words, moved)).alias("all_moved"),
        F.transform(words, lambda w, i: placed(w, i).bitwiseXOR(moved(w, i))).alias("turns"),
        F.ceil(F.sqrt(n)).cast("int").alias("width"),
    )
    # Running values in blocks, since each step copies the array before it.
    starts = F.sequence(F.lit(1), n, F.col("width"))
    blocks = F.transform(starts, lambda start: _running(F.slice("turns", start, F.col("width"))))
    hashed = hashed.withColumn("blocks", blocks)
    hashed = hashed.withColumn("offsets", _running(F.transform("blocks", lambda block: F.element_at(block, -1))))
    blanked = F.transform(
        words, lambda w, i: F.xxhash64(F.lit("blank"), n, i, F.col("all_placed").bitwiseXOR(placed(w, i)))
    )

    def without(w: Column, i: Column) -> Column:
        block = F.floor(i / F.col("width")).cast("int")
        before = F.get("offsets", block).bitwiseXOR(F.get(F.get("blocks", block), i % F.col("width")))
        return F.xxhash64(F.lit("whole"), n - 1, F.col("all_moved").bitwiseXOR(moved(w, i)).bitwiseXOR(before))

    def keyed(keys: Column, whole: bool, cut: bool) -> DataFrame:
        return hashed.select(F.explode(keys).alias("key"), "place", F.lit(whole).alias("whole"), F.lit(cut).alias("cut"))

    whole = F.array(F.xxhash64(F.lit("whole"), n, "all_placed"))
    return keyed(blanked, True, True).union(keyed(F.transform(words, without), False, True)).union(
        keyed(whole, True, False)
    )


def _equal_start(a: Column, b: Column) -> Column:
    """How many words two lines have in common from the start."""
    shorter = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, F.lit(1), shorter), F.slice(b, F.lit(1), shorter), lambda x, y: x == y)
    differs = F.array_position(same, False)
    return F.when(differs == 0, shorter).otherwise(differs - 1)


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, n_lines, n_dropped, dropped_lines (numbers from 0) for every doc_id of ``docs``.

    A line is dropped when an earlier line, by doc_id and line number, has the same
    words or, from ``least_words`` words on, the same but for one.  Lines without
    words stay.  A document with missing text has no lines.  Rows that repeat a
    doc_id are one document, whose equal lines at one place stay or go together.
    Other columns are not read.
    """
    halves = F.when(F.size("words") >= least_words - 1, _halves(F.col("words")))
    lines = _lines(docs).select("place", _words(F.col("content")).alias("words")).select(
        "place",
        F.size("words").alias("n"),
        F.xxhash64("words").alias("hash"),
        F.xxhash64(F.lit("check"), "words").alias("check"),
        halves.alias("halves"),
    )
    lines = stored(lines, "lines")
    worded = lines.where("n > 0")
    firsts = stored(
        worded.groupBy("hash", "check").agg(F.min(F.struct("place", "halves")).alias("first")).select(
            "hash", "check", "first.*"
        ),
        "first-lines",
    )
    keys = firsts.select("place", F.explode("halves").alias("half"))
    shared = keys.groupBy("half").count().where("count > 1").select("half")
    paired = keys.join(shared, "half", "left_semi").select("place").distinct()
    # Lines are cut into words after the shuffle, since an array of words takes several times the room.
    texts = _lines(docs).join(paired, "place", "left_semi").dropDuplicates(["place"])
    texts = stored(texts.select("place", _words(F.col("content")).alias("words")), "paired-lines")

    variants = _variants(texts)
    earliest = variants.groupBy("key").agg(
        F.min(F.when(F.col("whole"), F.col("place"))).alias("first_whole"),
        F.min(F.when(F.col("cut"), F.col("place"))).alias("first_cut"),
        F.count(F.lit(1)).alias("n"),
    )
    met = variants.join(earliest.where("n > 1"), "key")
    partner = F.when(F.col("cut"), F.col("first_whole")).otherwise(F.col("first_cut"))
    pairs = met.select("place", partner.alias("earlier")).where("earlier < place").distinct()
    both = pairs.join(texts, "place").join(texts.toDF("earlier", "earlier_words"), "earlier")
    a, b = F.col("words"), F.col("earlier_words")
    common = _equal_start(a, b) + _equal_start(F.reverse(a), F.reverse(b))
    longest = F.greatest(F.size(a), F.size(b))
    near = both.where((common >= longest - 1) & (longest >= least_words)).select("place").distinct()

    known = firsts.join(near.withColumn("near", F.lit(True)), "place", "left").select(
        "hash", "check", F.col("place").alias("first"), F.coalesce("near", F.lit(False)).alias("near")
    )
    judged = lines.join(known, ["hash", "check"], "left").select(
        "place", F.coalesce(F.col("near") | (F.col("first") < F.col("place")), F.lit(False)).alias("dropped")
    )
    numbers = F.array_sort(F.collect_set(F.when(F.col("dropped"), F.col("place.line"))))
    counted = judged.groupBy(F.col("place.doc_id").alias("id")).agg(
        F.countDistinct("place.line").alias("n_lines"), numbers.alias("dropped_lines")
    )
    ids = docs.select("doc_id").distinct()
    return ids.join(counted, F.expr("doc_id <=> id"), "left").select(
        "doc_id",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("dropped_lines"), F.lit(0)).alias("n_dropped"),
        F.coalesce("dropped_lines", F.array().cast("array<int>")).alias("dropped_lines"),
    )


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the repeated lines cut out of its texts; other columns, whatever their names, stay as they are.

    Missing and empty texts stay, and a text of repeated lines alone becomes empty.
    """
    found = repeated_lines(docs, least_words).where("n_dropped > 0").select(
        F.col("doc_id").alias("line_doc"), "dropped_lines"
    )
    rows = docs.select(F.struct("*").alias("row")).join(found, F.expr("row.doc_id <=> line_doc"), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("dropped_lines", i))
    text = F.when(F.col("dropped_lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated lines of a folder's documents."""
    return repeated_lines(documents(spark, folder))
