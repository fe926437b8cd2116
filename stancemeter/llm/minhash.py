"""Near-duplicate documents by the weighted Jaccard similarity of their word shingles.

A shingle is five words in a row.  It weighs how often it occurs in the text,
times one to two for how rare its words are in the corpus.  Rarity comes from
the words, not from the shingle itself: the shingles of a text with a thousand
copies are common, and would hide the very groups that are sought.

Improved consistent weighted sampling draws shingles so that two texts draw the
same one with a probability equal to their similarity.  Texts that agree on all
draws of a band share a bucket.  In each bucket a few documents are compared
exactly with the others: first the one that meets most documents, then a few from
the groups that are still apart.  This joins nearly all that belongs together.
What is still apart then is compared in full: every document outside its bucket's
largest group with all members of other groups, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancemeter.llm.components import components
from stancemeter.llm.tables import documents, stored
from stancemeter.llm.words import mix, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 10
BAND_DRAWS = 3  # a pair at similarity 0.8 shares a bucket with probability 0.9992
COUNTERS = 1 << 20  # in each of the tables that count words; a word's rarity is the larger one of its two
COUNTER_BLOCK = 1 << 13  # counters that reach the driver as one row
MARKS = 1 << 26  # bits that tell which documents are compared
PIVOTS = 8
BLOCK_BYTES = 8 << 20  # shingles compared with as many others in one task
BLOCK = 1 << 17  # draws computed at a time

_SEEDS = mix(np.arange(1, BANDS * BAND_DRAWS + 1, dtype=np.uint64))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _counters(words: np.ndarray) -> np.ndarray:
    """A word's place in each of the two tables, by different bits of its hash."""
    size = np.uint64(COUNTERS)
    return np.stack([words % size, size + (words >> np.uint64(32)) % size]).astype(np.int64)


@dataclass
class Rarity:
    """Weight factors from 1 (in every document) to 2 (in one), for each counter."""

    factors: np.ndarray

    def of(self, words: np.ndarray) -> np.ndarray:
        return self.factors[_counters(words)].max(axis=0)


def word_rarity(docs: DataFrame) -> Rarity:
    """Count in how many documents each word occurs, in tables of one size for all corpora.

    Words that share a counter add up; few share both with a common word.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            own = [np.unique(_counters(np.unique(word_hashes(text)))) for text in rows["text"]]
            places, n = np.unique(np.concatenate(own), return_counts=True)
            yield pd.DataFrame({"place": places, "n": n})

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        block = int(rows["place"].iloc[0]) // COUNTER_BLOCK
        n = np.ones(COUNTER_BLOCK, "<i8")
        n[rows["place"] % COUNTER_BLOCK] = rows["n"]
        return pd.DataFrame({"block": [block], "n": [n.tobytes()]})

    counts = docs.select("text").mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    blocks = counts.groupBy(F.floor(F.col("place") / COUNTER_BLOCK)).applyInPandas(pack, "block long, n binary")
    n = np.ones(2 * COUNTERS)
    for row in blocks.collect():
        n[row.block * COUNTER_BLOCK:(row.block + 1) * COUNTER_BLOCK] = np.frombuffer(row.n, "<i8")
    total = max(docs.count(), 2)
    return Rarity((1 + np.log(total / np.minimum(n, total)) / np.log(total)).astype(np.float32))


def shingle_weights(words: np.ndarray, rarity: Rarity) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text's word hashes, in order, with their weights.

    A text of fewer than five words is one shingle.
    """
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    sums = np.zeros(count, np.uint64)
    for i in range(width):
        sums = sums * _STEP + words[i:i + count]
    rare = np.concatenate([[0.0], np.cumsum(rarity.of(words))])
    shingles, first, times = np.unique(mix(sums), return_index=True, return_counts=True)
    return shingles, (times * (rare[first + width] - rare[first]) / width).astype(np.float32)


def _uniform(bits: np.ndarray) -> np.ndarray:
    """24 bits as a number between 0 and 1."""
    return ((bits & np.uint64(0xFFFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-24)


def draws(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One consistent weighted sample for each seed, as a hash of shingle and weight step."""
    logs = np.log(weights)
    found = np.empty(len(_SEEDS), np.uint64)
    at_once = max(1, BLOCK // len(shingles))
    for start in range(0, len(_SEEDS), at_once):
        seeds = _SEEDS[start:start + at_once, None]
        a = mix(shingles ^ seeds)
        b = mix(a + _STEP)
        r = -np.log(_uniform(a) * _uniform(a >> np.uint64(24)))
        beta = (a >> np.uint64(48)).astype(np.float32) * np.float32(2**-16)
        log_c = np.log(-np.log(_uniform(b) * _uniform(b >> np.uint64(24))))
        step = np.floor(logs / r + beta)
        best = (log_c - r * (step - beta + 1)).argmin(axis=1)
        steps = step[np.arange(len(best)), best].astype(np.int64).view(np.uint64)
        found[start:start + at_once] = mix(shingles[best] + steps * _STEP)
    return found


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One bucket key per band."""
    rows = samples.reshape(BANDS, BAND_DRAWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        key = mix(key * _STEP + column)
    return key.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two (shingles, weights)."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][i], b[1][j]).sum(dtype="float64")
    return float(common / (a[1].sum(dtype="float64") + b[1].sum(dtype="float64") - common))


def _signatures(docs: DataFrame, rarity) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                words = word_hashes(text)[:, 0]
                if len(words):
                    content = hashlib.blake2b(words.tobytes(), digest_size=16).digest()
                    found.append((doc_id, content, band_keys(draws(*shingle_weights(words, rarity.value)))))
            yield pd.DataFrame(found, columns=["doc_id", "content", "bands"])

    return docs.mapInPandas(sign, "doc_id long, content binary, bands array<bigint>")


def _marks(docs: DataFrame) -> np.ndarray:
    """A bit for each place that some document has, in bytes; of one size for all corpora."""
    place = _mark("doc_id")
    blocks = docs.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    marks = np.zeros(MARKS // 8, np.uint8)
    for row in blocks.collect():
        start = (row.block - 1) * len(row.bits)  # blocks count from 1
        marks[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return marks


def _mark(doc_id: str) -> Column:
    """A document's place among the marks, from 1."""
    return F.pmod(F.xxhash64(doc_id), F.lit(MARKS)) + 1


def _shingle_sets(docs: DataFrame, wanted: DataFrame, rarity) -> DataFrame:
    """The shingles of the documents in ``wanted``, and of a few others that share a mark with one.

    Each text is judged where it is read, so none is shuffled to find its document in ``wanted``.
    """
    marks = docs.sparkSession.sparkContext.broadcast(_marks(wanted))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            place = rows["mark"].to_numpy() - 1
            rows = rows[(marks.value[place >> 3] >> (place & 7) & 1).astype(bool)]
            sets = [shingle_weights(word_hashes(text)[:, 0], rarity.value) for text in rows["text"]]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"],
                "total": [float(w.sum(dtype="float64")) for _, w in sets],
                "shingles": [s.tobytes() for s, _ in sets],
                "weights": [w.tobytes() for _, w in sets],
            })

    marked = docs.select("doc_id", "text", _mark("doc_id").alias("mark"))
    return marked.mapInPandas(build, "doc_id long, total double, shingles binary, weights binary")


def _similarities(a: pd.Series, a_weights: pd.Series, b: pd.Series, b_weights: pd.Series) -> pd.Series:
    def read(shingles: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(shingles, np.uint64), np.frombuffer(weights, np.float32)

    return pd.Series([
        similarity(read(s, v), read(t, w)) for s, v, t, w in zip(a, a_weights, b, b_weights)
    ], dtype="float64")


def _placed(buckets: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Add to each document the group that it has joined so far."""
    if groups is None:
        return buckets.withColumn("component", F.col("doc_id"))
    placed = buckets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return placed.withColumn("component", F.coalesce("component", "doc_id"))


def _compare_apart(threshold: float):
    """One block of a bucket's members with one of its outsiders: links from outsiders to other groups."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        members, outsiders = rows[~rows["outsider"]], rows[rows["outsider"]]
        found = []
        if len(members) and len(outsiders):
            shingles = np.frombuffer(b"".join(members["shingles"]), np.uint64)
            order = np.argsort(shingles, kind="stable")
            shingles = shingles[order]
            weights = np.frombuffer(b"".join(members["weights"]), np.float32)[order]
            owners = np.repeat(np.arange(len(members)), members["shingles"].str.len() // 8)[order]
            groups, totals = members["component"].to_numpy(), members["total"].to_numpy()
            for one in outsiders.itertuples():
                own = np.frombuffer(one.shingles, np.uint64)
                start = np.searchsorted(shingles, own)
                count = np.searchsorted(shingles, own, "right") - start
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                least = np.minimum(weights[at], np.repeat(np.frombuffer(one.weights, np.float32), count))
                common = np.bincount(owners[at], least, len(members))
                near = (common >= threshold * (totals + one.total - common)) & (groups != one.component)
                found += [(one.doc_id, group) for group in np.unique(groups[near])]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def _remaining_links(
    buckets: DataFrame, before: DataFrame, groups: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Links (a, b) from documents to the groups that they still belong to.

    ``before`` has the groups from which the last pivots came.  A bucket that had
    no more groups than pivots, and one group of several documents at most, has
    been compared in full.  In others one document of a pair is always outside
    the bucket's largest group, so a large group costs as many comparisons as
    there are documents apart from it.
    """

    def sizes(placed: DataFrame) -> DataFrame:
        return placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))

    tried = sizes(_placed(buckets, before)).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("groups"), F.count_if(F.col("n") > 1).alias("several")
    )
    rest = buckets.join(tried.where((F.col("groups") > PIVOTS) | (F.col("several") > 1)).select("bucket"), "bucket")
    placed = stored(_placed(rest, groups), "placed")
    split = sizes(placed).groupBy("bucket").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("groups")
    )
    apart = placed.join(split.where("groups > 1"), "bucket").join(sets, "doc_id")
    apart = apart.withColumn("outsider", F.col("component") != F.col("largest")).select(
        "bucket", "doc_id", "component", "outsider", "total", "shingles", "weights"
    )
    apart = stored(apart, "apart")
    room = F.octet_length("shingles") / BLOCK_BYTES
    blocks = apart.groupBy("bucket").agg(
        F.ceil(F.sum(room)).alias("blocks"), F.ceil(F.sum(F.when(F.col("outsider"), room))).alias("outer_blocks")
    )
    rows, place = apart.join(blocks, "bucket"), F.xxhash64("doc_id")

    def each(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    members = rows.withColumn("outsider", F.lit(False)).withColumn("block", F.pmod(place, "blocks"))
    outsiders = rows.where("outsider").withColumn("block", each("blocks"))
    both = members.withColumn("outer", each("outer_blocks")).unionByName(
        outsiders.withColumn("outer", F.pmod(place, "outer_blocks"))
    )
    return both.groupBy("bucket", "block", "outer").applyInPandas(_compare_apart(threshold), "a long, b long").distinct()


def _candidate_pairs(buckets: DataFrame, groups: DataFrame | None, turn: int) -> DataFrame:
    """In each bucket pair a few documents, of different groups, with all documents of other groups."""
    placed = _placed(buckets, groups)
    # The first pivot is the member that meets most others: the text that its group was copied from, as a rule.
    first = -F.col("met") if groups is None else F.xxhash64(F.lit(turn), "doc_id")
    order = F.struct(first.alias("h"), F.col("doc_id").alias("pivot"))
    firsts = placed.groupBy("bucket", F.col("component").alias("own")).agg(F.min(order).alias("first"))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("first"))
    pivots = firsts.withColumn("rank", rank).where(F.col("rank") <= (1 if groups is None else PIVOTS))
    pairs = placed.join(pivots.select("bucket", "own", "first.pivot"), "bucket").where("own <> component")
    return pairs.select(F.least("pivot", "doc_id").alias("a"), F.greatest("pivot", "doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """doc_id, group_id, group_size, kept for every doc_id of ``docs``.

    Documents whose texts have a weighted Jaccard similarity of ``threshold``
    or more are linked, a group is what links connect, and its smallest doc_id
    names it and stays.  Texts with the same words in a row are compared once.
    Missing texts and texts without words stay alone.  Rows that repeat a
    doc_id count as one document, those without one are left out, and other
    columns are not read.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    rarity = docs.sparkSession.sparkContext.broadcast(word_rarity(texts))
    signed = stored(_signatures(texts, rarity), "signatures")
    classes = signed.groupBy("content").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    keys = classes.select("first.doc_id", F.explode("first.bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(keys.join(shared, "bucket"), "members")
    met = members.groupBy("doc_id").agg(F.sum("size").alias("met"))
    buckets = stored(members.join(met, "doc_id").select("doc_id", "bucket", "met"), "buckets")
    sets = stored(_shingle_sets(texts, buckets, rarity), "shingles")
    one = sets.select(F.col("doc_id").alias("a"), *[F.col(c).alias(f"a_{c}") for c in sets.columns[1:]])
    two = sets.select(F.col("doc_id").alias("b"), *[F.col(c).alias(f"b_{c}") for c in sets.columns[1:]])
    same = signed.join(classes.select("content", "first.doc_id").withColumnRenamed("doc_id", "src"), "content")
    links = stored(same.select("src", F.col("doc_id").alias("dst")), "copies")
    compare = F.pandas_udf(_similarities, "double")
    near, before, groups = None, None, None
    for turn in (1, 2):
        pairs = _candidate_pairs(buckets, groups, turn)
        pairs = pairs.join(one, "a").join(two, "b")
        close = F.least("a_total", "b_total") >= threshold * F.greatest("a_total", "b_total") * (1 - 1e-6)
        scored = pairs.where(close).withColumn(
            "similarity", compare("a_shingles", "a_weights", "b_shingles", "b_weights")
        )
        found = stored(scored.where(F.col("similarity") >= threshold).select("a", "b"), "near")
        near = found if near is None else near.union(found)
        before, groups = groups, stored(components(near.toDF("src", "dst")), "groups")
    rest = stored(_remaining_links(buckets, before, groups, sets, threshold), "rest")
    if not rest.isEmpty():
        groups = stored(components(near.union(rest).toDF("src", "dst")), "groups")
    members = links.join(groups.withColumnRenamed("node", "src"), "src", "left").select(
        F.col("dst").alias("doc_id"), F.coalesce("component", "src").alias("component")
    )
    members = members.groupBy("doc_id").agg(F.min("component").alias("component"))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    named = members.join(sizes, "component")
    rows = texts.select("doc_id").distinct().join(named, "doc_id", "left")
    group = F.coalesce("component", "doc_id")
    return rows.select(
        "doc_id",
        group.alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == group).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` but for those of documents that a near copy stands for."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate groups of a folder's documents."""
    return near_duplicates(documents(spark, folder))
