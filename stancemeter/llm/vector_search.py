"""Exact search for the vectors with the highest inner product, in tiles.

A tile is the matrix product of a block of queries and a shard of candidates.
Each task keeps the best entries of its tiles, and the lists of all tasks are
merged as a tree.  Queries are sent to the tasks in slices of bounded size, and
every slice is one scan of the candidates, which never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.llm.tables import stored
from stancemeter.llm.top_lists import ABSENT, LISTS, best_of, merged
from stancemeter.sources.files import read_table

SCALE = 1024  # components become whole numbers of this fraction
NEIGHBOURS = 10
SLICE_BYTES = 16 << 20  # queries sent to the tasks at a time
TILE_QUERIES = 512
TILE_ROWS = 4096
EXACT = 2.0**53  # up to here doubles hold every whole number


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector of the rows in which both are there and every component is a finite number."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = vectors.select("vec_id", F.col("embedding").alias("vector"))
    return named.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite)


def whole_numbers(vectors: pd.Series, width: int) -> np.ndarray:
    """The scaled vectors as rows of whole numbers, cut or filled with zeros to ``width``."""
    found = np.zeros((len(vectors), width))
    sizes = vectors.str.len().to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        found[at, :size] = np.stack(vectors.iloc[at].to_numpy())[:, :width]
    return np.floor(SCALE * found)


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; what exceeds 64 bits is held at the nearest one within."""
    bound = np.outer(np.abs(queries).max(axis=1, initial=0), np.abs(rows).max(axis=1, initial=0)) * max(1, rows.shape[1])
    large = bound >= EXACT
    if not large.any():
        return (queries @ rows.T).astype(np.int64)
    found = np.where(large, 0, queries @ rows.T).astype(np.int64)
    for q in np.flatnonzero(large.any(axis=1)):
        at = np.flatnonzero(large[q])
        own = [int(x) for x in queries[q]]
        sums = [sum(x * int(y) for x, y in zip(own, row)) for row in rows[at]]
        found[q, at] = [min(max(s, ABSENT + 1), np.iinfo(np.int64).max) for s in sums]
    return found


def _slice_of(queries: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and scaled vectors of one slice of queries, packed on the executors."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                vectors = whole_numbers(rows["vector"], width)
                yield pd.DataFrame({"ids": [rows["vec_id"].to_numpy("<i8").tobytes()], "vectors": [vectors.tobytes()]})

    blocks = queries.mapInPandas(pack, "ids binary, vectors binary").collect()
    ids = np.frombuffer(b"".join(bytes(b.ids) for b in blocks), "<i8")
    vectors = np.frombuffer(b"".join(bytes(b.vectors) for b in blocks)).reshape(len(ids), width)
    order = np.lexsort((*vectors.T[::-1], ids))
    ids, first = np.unique(ids[order], return_index=True)
    return ids, vectors[order][first]


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id, score: each query's ``k`` rows of ``vectors`` with the highest score.

    Both tables have vec_id and embedding.  The score is the inner product of
    the vectors after each component x became floor(1024 * x).  Equal
    scores go by ascending vec_id, and a query never finds rows of its own
    vec_id.  Rows without an id or a vector, or with a component that is missing
    or not finite, take no part.  Of unequal vectors the shorter one counts as
    filled with zeros.  Of queries that repeat a vec_id the smallest vector counts;
    candidates that repeat one each count.  With fewer than ``k`` candidates all
    are returned, with none no row.  Other columns are not read.
    """
    spark = vectors.sparkSession
    queries, candidates = _usable(queries), _usable(vectors)
    count, width = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    slices = count * width * 8 // SLICE_BYTES + 1
    lists = spark.createDataFrame([], LISTS)
    for number in range(slices if count else 0):
        shared = spark.sparkContext.broadcast(
            _slice_of(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(slices)) == number), width)
        )

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            ids, wanted = shared.value
            scores = np.full((len(ids), k), ABSENT)
            found = np.zeros((len(ids), k), np.int64)
            for batch in batches:
                batch = batch.sort_values("vec_id")
                for start in range(0, len(batch), TILE_ROWS):
                    rows = batch.iloc[start:start + TILE_ROWS]
                    own, shard = rows["vec_id"].to_numpy(), whole_numbers(rows["vector"], width)
                    for first in range(0, len(ids), TILE_QUERIES):
                        block = slice(first, first + TILE_QUERIES)
                        tile = inner_products(wanted[block], shard)
                        tile[ids[block, None] == own] = ABSENT
                        new_scores, new_ids = best_of(tile, own, k)
                        both = np.concatenate([scores[block], new_scores], axis=1)
                        both_ids = np.concatenate([found[block], new_ids], axis=1)
                        order = np.lexsort((both_ids, ~both))[:, :k]
                        scores[block] = np.take_along_axis(both, order, axis=1)
                        found[block] = np.take_along_axis(both_ids, order, axis=1)
            yield pd.DataFrame({
                "query_id": ids, "part": TaskContext.get().partitionId(), "scores": list(scores), "ids": list(found),
            })

        lists = lists.union(stored(candidates.mapInPandas(search, LISTS), "top-lists"))
    return merged(lists, k).withColumnsRenamed({"id": "vec_id"})


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """The nearest vectors of every row of a folder's embeddings whose vec_id is divisible by ``every``."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % every == 0), vectors)
