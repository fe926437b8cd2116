"""The best entries of each query: choosing them within a block, and merging the lists of many blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 32  # lists of one query merged at a time
ABSENT = np.iinfo(np.int64).min  # score of an entry that is no candidate
LISTS = "query_id long, part int, scores array<bigint>, ids array<bigint>"


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` highest entries in each row, or of all, in no order.

    ``ids`` belong to the columns and ascend, so of equal scores the smaller ids are taken.
    """
    if scores.shape[1] <= k:
        return scores, np.broadcast_to(ids, scores.shape)
    last = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > last, scores == last
    equal &= equal.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
    at = np.nonzero(above | equal)[1].reshape(len(scores), k)
    return np.take_along_axis(scores, at, axis=1), ids[at]


def merged(lists: DataFrame, k: int) -> DataFrame:
    """query_id, rank, id, score: the ``k`` highest entries over all lists of a query.

    ``lists`` has the columns of LISTS; ``part`` numbers a query's lists from 0.
    Neighbouring lists are merged level by level, so no task ever holds more
    than a few short lists of a query, however many there are.  Equal scores go by
    ascending id.
    """
    # The complement turns "highest first" into ascending order without overflow.
    entries = F.transform(
        F.arrays_zip("scores", "ids"), lambda e: F.struct(F.bitwise_not(e["scores"]).alias("below"), e["ids"].alias("id"))
    )
    lists = lists.select("query_id", "part", F.filter(entries, lambda e: e["below"] < np.iinfo(np.int64).max).alias("entries"))
    parts = lists.agg(F.max("part")).first()[0] or 0
    while True:
        lists = lists.groupBy("query_id", F.floor(F.col("part") / FAN_IN).alias("part")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("entries"))), 1, k).alias("entries")
        )
        parts //= FAN_IN
        if not parts:
            break
    ranked = lists.select("query_id", F.posexplode("entries").alias("place", "entry"))
    return ranked.select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("entry.id").alias("id"),
        F.bitwise_not("entry.below").alias("score"),
    )
