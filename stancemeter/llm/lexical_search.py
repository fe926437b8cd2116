"""Ranking all documents for each item of a query set by the terms that they share.

The terms are dealt among owners, the rarest first.  Each owner is a stage: the
bundles of item scores, sparse sums per document, meet the owner's
postings in a cogroup and take on its contributions.  Few documents hold rare
terms, so the bundles that move between stages stay small.  The last owner
has the frequent terms, which give nearly every document a score; there each item's
best documents are chosen on the spot, and only those are merged.

Bundles and postings are grouped by blocks of documents, so no item or term,
however common, is collected in one task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.llm.tables import documents, stored
from stancemeter.llm.top_lists import LISTS, best_of, merged
from stancemeter.sources.files import read_table

RESULTS = 50
LENGTH_WEIGHT = 50  # per cent of a document's length that counts against its terms
OWNERS = 4
CARRIED = 8  # item scores per document that move between stages, about
ITEM_BYTES = 4 << 20  # texts of items ranked at a time
BLOCK_BYTES = 16 << 20  # postings in a block of documents, about
DOCS_AT_ONCE = 1000  # documents whose postings are laid out together

_ASCII = bytes(range(128))
_TABLE = bytes(c if chr(c).isalnum() else 32 for c in _ASCII.lower()) + bytes(range(128, 256))

POSTING = np.dtype([("doc", "<i8"), ("term", "<i4"), ("gain", "<i8")])
SUM = np.dtype([("item", "<i4"), ("doc", "<i8"), ("score", "<i8")])


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII; only A to Z are lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_TABLE).split()


@dataclass
class Items:
    """The terms of a block of items: each term's number, and per number the items that hold it."""

    ids: np.ndarray
    numbers: dict[bytes, int]
    holders: list[np.ndarray]


def _read_items(items: DataFrame) -> Items:
    """Items of the same id count as one with the terms of all."""
    own = defaultdict(set)
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        own[item_id].update(terms(text))
    ids = sorted(own)
    numbers = {term: n for n, term in enumerate(sorted(set().union(*own.values())))}
    holders = [[] for _ in numbers]
    for place, item_id in enumerate(ids):
        for term in own[item_id]:
            holders[numbers[term]].append(place)
    return Items(np.array(ids, np.int64), numbers, [np.array(h, np.int32) for h in holders])


def _count_terms(docs: DataFrame, items: Items) -> DataFrame:
    """doc_id, n_terms (all of them), and the items' terms in each document with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(items.numbers)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for rows in batches:
            found = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                words = terms(text)
                hits = Counter(map(number, words))
                hits.pop(None, None)
                found.append((
                    doc_id, len(words), np.fromiter(hits, "<i4", len(hits)).tobytes(),
                    np.fromiter(hits.values(), "<i4", len(hits)).tobytes(),
                ))
            yield pd.DataFrame(found, columns=["doc_id", "n_terms", "terms", "times"])

    counted = docs.mapInPandas(count, "doc_id long, n_terms long, terms binary, times binary")
    one = F.min(F.struct("n_terms", "terms", "times")).alias("one")
    return stored(counted.groupBy("doc_id").agg(one).select("doc_id", "one.*"), "term-counts")


def _document_frequency(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the items' terms occurs."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for rows in batches:
            total += np.bincount(np.frombuffer(b"".join(rows["terms"]), "<i4"), minlength=size)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"term": held, "n": total[held]})

    found = np.zeros(size, np.int64)
    for term, n in counted.select("terms").mapInPandas(add, "term int, n long").groupBy("term").agg(F.sum("n")).toLocalIterator():
        found[term] = n
    return found


def _owners(frequency: np.ndarray, holders: list[np.ndarray], documents: int) -> np.ndarray:
    """Each term's owner.  All but the last share the rare terms, whose scores may move, evenly."""
    moved = frequency * np.array([len(h) for h in holders], np.int64)
    order = np.argsort(frequency, kind="stable")
    most = CARRIED * documents
    owners = np.empty(len(frequency), np.int64)
    owners[order] = np.minimum(np.cumsum(moved[order]) * (OWNERS - 1) // max(most, 1), OWNERS - 1)
    return owners


def _postings(counted: DataFrame, owners: np.ndarray, weights: np.ndarray, documents: int, length: int, blocks: int) -> DataFrame:
    """owner, block, postings: what each term adds to a document's score, packed by block of documents."""
    shared = counted.sparkSession.sparkContext.broadcast((owners, weights))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        owners, weights = shared.value
        for rows in (batch.iloc[i:i + DOCS_AT_ONCE] for batch in batches for i in range(0, len(batch), DOCS_AT_ONCE)):
            held = rows["terms"].str.len().to_numpy() // 4
            times = np.frombuffer(b"".join(rows["times"]), "<i4").astype(np.int64)
            size = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * rows["n_terms"].to_numpy() * documents // max(length, 1)
            found = np.empty(len(times), POSTING)
            found["doc"] = np.repeat(rows["doc_id"].to_numpy(), held)
            found["term"] = np.frombuffer(b"".join(rows["terms"]), "<i4")
            found["gain"] = weights[found["term"]] * (10**9 * times // (1000 * times + 20 * np.repeat(size, held)))
            place = owners[found["term"]] * blocks + np.repeat(rows["block"].to_numpy(), held)
            order = np.argsort(place, kind="stable")
            cuts = np.flatnonzero(np.diff(place[order], prepend=-1))
            parts = np.split(found[order], cuts[1:])
            yield pd.DataFrame({
                "owner": place[order][cuts] // blocks, "block": place[order][cuts] % blocks,
                "postings": [p.tobytes() for p in parts[:len(cuts)]],
            })

    dealt = counted.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    return stored(dealt.mapInPandas(pack, "owner int, block long, postings binary"), "postings")


def _read(parts: pd.Series, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def _contribute(holders):
    """A stage: add an owner's postings to the sums of a block of documents."""

    def contribute(bundles: pd.DataFrame, owned: pd.DataFrame) -> pd.DataFrame:
        postings, before = _read(owned["postings"], POSTING), _read(bundles["sums"], SUM)
        items = [holders.value[t] for t in postings["term"]]
        counts = np.fromiter(map(len, items), np.int64, len(items))
        new = np.empty(counts.sum(), SUM)
        new["item"] = np.concatenate([np.zeros(0, np.int32), *items])
        new["doc"], new["score"] = np.repeat(postings["doc"], counts), np.repeat(postings["gain"], counts)
        both = np.concatenate([before, new])
        both = both[np.lexsort((both["doc"], both["item"]))]
        first = np.flatnonzero((np.diff(both["item"], prepend=-1) != 0) | (np.diff(both["doc"], prepend=0) != 0))
        sums = both[first]
        if len(first):
            sums["score"] = np.add.reduceat(both["score"], first)
        block = (bundles if len(bundles) else owned)["block"].iloc[0]
        return pd.DataFrame({"block": [block], "sums": [sums.tobytes()]})

    return contribute


def _select(holders, ids: np.ndarray, k: int):
    """The last stage: add the frequent terms item by item, and keep each item's best documents of the block."""

    def select(bundles: pd.DataFrame, owned: pd.DataFrame) -> pd.DataFrame:
        postings, before = _read(owned["postings"], POSTING), _read(bundles["sums"], SUM)
        docs = np.unique(np.concatenate([postings["doc"], before["doc"]]))
        postings = postings[np.argsort(postings["term"], kind="stable")]
        at, gains = np.searchsorted(docs, postings["doc"]), postings["gain"].copy()
        starts = np.flatnonzero(np.diff(postings["term"], prepend=-1))
        of_item = defaultdict(list)
        for start, stop in zip(starts, [*starts[1:], len(postings)]):
            for item in holders.value[postings["term"][start]]:
                of_item[item].append(slice(start, stop))
        carried = np.searchsorted(before["item"], np.arange(len(ids) + 1))
        block = int((bundles if len(bundles) else owned)["block"].iloc[0])
        found = []
        for item, item_id in enumerate(ids):
            own = before[carried[item]:carried[item + 1]]
            if not len(own) and item not in of_item:
                continue
            scores = np.zeros(len(docs), np.int64)
            scores[np.searchsorted(docs, own["doc"])] = own["score"]
            for part in of_item[item]:
                scores[at[part]] += gains[part]  # a document has one posting per term
            above = np.flatnonzero(scores)
            best, best_docs = best_of(scores[None, above], docs[above], k)
            found.append((item_id, block, best[0], best_docs[0]))
        return pd.DataFrame(found, columns=["query_id", "part", "scores", "ids"])

    return select


def _rank_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """The lists of one block of items."""
    context = docs.sparkSession.sparkContext
    counted = _count_terms(docs, items)
    total, length, size = counted.agg(
        F.count_if(F.col("n_terms") > 0), F.sum("n_terms"), F.sum(F.octet_length("terms"))
    ).first()
    frequency = _document_frequency(counted, len(items.numbers))
    weights = np.array([floor(1000 * log((2 * total + 2) / (2 * int(n) + 1))) for n in frequency], np.int64)
    blocks = (size or 0) * POSTING.itemsize // 4 // BLOCK_BYTES + 1
    postings = _postings(counted, _owners(frequency, items.holders, total), weights, total, length or 0, blocks)
    holders = context.broadcast(items.holders)
    bundles = docs.sparkSession.createDataFrame([], "block long, sums binary")
    for owner in range(OWNERS):
        owned = postings.where(F.col("owner") == owner)
        stage = bundles.groupBy("block").cogroup(owned.groupBy("block"))
        if owner < OWNERS - 1:
            bundles = stage.applyInPandas(_contribute(holders), "block long, sums binary")
    return stored(stage.applyInPandas(_select(holders, items.ids, k), LISTS), "item-lists")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """item_id, rank, doc_id, score: for each item the ``k`` documents that score highest, above 0.

    ``docs`` has doc_id and text, ``items`` item_id and text.  With N documents
    that have terms, df of them with a given term, n terms in a document and L in all, a term
    weighs floor(1000 * ln((2N + 2) / (2 df + 1))).  It adds that times
    10**9 tf div (1000 tf + 20 m), where tf counts it in the document and m is
    50 + 50 n N div L.  Each distinct term of an item counts once.

    Equal scores go by ascending doc_id.  Missing texts have no terms, and items without
    a match no rows.  Rows without an id are left out.  Of documents that repeat
    a doc_id the one with the fewest terms counts; items that repeat an item_id count as
    one with the terms of all.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = items.select("item_id", "text").where("item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    lists = docs.sparkSession.createDataFrame([], LISTS)
    for number in range(blocks):
        some = _read_items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number))
        if some.numbers:
            lists = lists.union(_rank_block(docs, some, k))
    return merged(lists, k).withColumnsRenamed({"query_id": "item_id", "id": "doc_id"})


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """A folder's documents ranked for each item of its benchmark."""
    return ranked_documents(documents(spark, folder), read_table(spark, folder, "benchmark"))
