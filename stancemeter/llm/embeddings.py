"""Near-duplicate embeddings found with binary codes of randomly rotated vectors.

A vector's code is the signs of its coordinates after a random rotation.  With
the stored correction factor (the inner product of the vector and its code) a
code gives an unbiased estimate of the vector's cosine with any other, and a
bound on the estimate's error.  Only pairs whose estimate comes near enough to
the threshold are computed exactly.

Pairs meet in buckets: other signs of the same kind, a few bits at a time, in
several tables.  The more vectors a label has, the more bits a bucket takes, and
the more tables keep the chance of missing a pair at the threshold the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.llm.components import components
from stancemeter.llm.tables import stored
from stancemeter.sources.files import read_table

THRESHOLD = 0.93
MISSED = 1e-5  # share of pairs right at the threshold that meet in no bucket
BUCKET_ROWS = 500  # vectors in a bucket, about
BLOCK_ROWS = 1000  # vectors compared with as many others in one task
BOUND = 6.0  # standard errors of an estimate that its bound allows for
SEED = 11


def bucket_plan(rows: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """Bits of a bucket key and number of tables for labels of up to ``rows`` vectors."""
    bits = max(1, ceil(log2(max(rows, 1) / BUCKET_ROWS))) if rows > BUCKET_ROWS else 1
    meet = (1 - acos(threshold) / pi) ** bits
    return bits, ceil(log(MISSED) / log(1 - meet))


def _rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype("float64")
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _encode(bits: int, tables: int):
    """Rows (vec_id, embedding) to their codes, correction factors and bucket keys."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["embedding"].str.len()):
                unit = _unit(rows["embedding"])
                size = unit.shape[1]
                turned = unit @ _rotation(size)
                planes = np.random.default_rng(SEED + 1).normal(size=(size, tables * bits))
                sides = (unit @ planes > 0).reshape(len(rows), tables, bits)
                keys = sides @ (1 << np.arange(bits, dtype=np.int64))
                yield rows.assign(
                    code=[x.tobytes() for x in np.packbits(turned > 0, axis=1)],
                    factor=np.abs(turned).sum(axis=1) / sqrt(size),
                    keys=list(keys),
                )

    return encode


def _near_pairs(left: pd.DataFrame, right: pd.DataFrame, table: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the linked pairs of two blocks that no earlier table's bucket holds."""
    a, b = _unit(left["embedding"]), _unit(right["embedding"])
    size = a.shape[1]
    signs = np.unpackbits(np.stack([np.frombuffer(x, np.uint8) for x in left["code"]]), axis=1, count=size)
    codes = (signs.astype("float32") * 2 - 1) / np.float32(sqrt(size))
    factor = left["factor"].to_numpy()[:, None]
    estimates = codes @ (b @ _rotation(size)).T.astype("float32") / factor
    # A vector at cosine t lies within sqrt(1 - t * t) of t times the coded one,
    # so the error at the threshold is that share of a free vector's error.
    spread = np.sqrt(np.maximum(0, (1 - factor**2) / factor**2) * (1 - threshold**2) / max(size - 1, 1))
    i, j = np.nonzero(estimates >= threshold - BOUND * spread - 1e-4)
    seen = np.stack(left["keys"])[i, :table] == np.stack(right["keys"])[j, :table]
    first = ~seen.any(axis=1)
    i, j = i[first], j[first]
    cosines = np.concatenate([
        np.einsum("ij,ij->i", a[i[s:s + 100_000]], b[j[s:s + 100_000]]) for s in range(0, max(len(i), 1), 100_000)
    ])
    near = cosines >= threshold
    return i[near], j[near]


def _compare(threshold: float):
    """One pair of blocks of a bucket: each linked row's number of links and a row it is connected to."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, table, _, _, first, second = key
        left = rows[rows["block"] == first].reset_index(drop=True)
        right = rows[rows["block"] == second].reset_index(drop=True)
        found = {"vec_id": [], "links": [], "root": []}
        if len(left) and len(right):
            i, j = _near_pairs(left, right, int(table), threshold)
            if first == second:
                i, j = i[i != j], j[i != j]
                ids, copies = left["vec_id"].to_numpy(), left["copies"].to_numpy()
            else:
                i, j = np.concatenate([i, j + len(left)]), np.concatenate([j + len(left), i])
                ids = np.concatenate([left["vec_id"], right["vec_id"]])
                copies = np.concatenate([left["copies"], right["copies"]])
            links = np.bincount(i, copies[j], len(ids)).astype("int64")
            root = np.arange(len(ids))
            while True:  # spread the smallest place over each connected group
                low = root.copy()
                np.minimum.at(low, i, root[j])
                low = low[low]
                if (low == root).all():
                    break
                root = low
            linked = np.flatnonzero(links)
            found = {"vec_id": ids[linked], "links": links[linked], "root": ids[root[linked]]}
        return pd.DataFrame(found).astype("int64")

    return compare


def near_duplicate_embeddings(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """vec_id, n_links, component_id, kept for every row of ``vectors`` (vec_id, embedding, label).

    Rows link when their labels are equal and their cosine is at least
    ``threshold``.  Missing labels, and vectors that are missing, empty, zero or
    hold a missing or non-finite number, link with nothing.  Vectors of
    different lengths don't link.  Equal vectors of a label are compared once
    and counted as often as they occur.  A large bucket is cut into blocks that
    are compared by pairs in tasks of their own; a task returns counts and one
    connection per row instead of pairs.  vec_id names a row; rows that repeat
    it get the same result.  Other columns are not read.
    """
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = usable & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    sound = vectors.select("vec_id", "embedding", "label").where(usable & ~F.exists("embedding", F.isnan))
    classes = sound.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("class"), F.countDistinct("vec_id").alias("copies")
    )
    classes = stored(classes, "vectors")
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = bucket_plan(most, threshold)
    plain = classes.select("label", F.col("class").alias("vec_id"), "copies", "embedding")
    schema = "label int, vec_id long, copies long, embedding array<float>, code binary, factor double, keys array<bigint>"
    coded = stored(plain.mapInPandas(_encode(bits, tables), schema), "codes")

    placed = coded.select("*", F.size("embedding").alias("width"), F.posexplode("keys").alias("table", "bucket"))
    bucket = ["label", "table", "width", "bucket"]
    sizes = placed.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    placed = placed.join(sizes, bucket).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    pairs = placed.select("*", other).withColumns(
        {"first": F.least("block", "other"), "second": F.greatest("block", "other")}
    )
    found = pairs.groupBy(*bucket, "first", "second").applyInPandas(
        _compare(threshold), "vec_id long, links long, root long"
    )
    found = stored(found, "found")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    named = (
        plain.join(links, "vec_id", "left")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "label", "embedding", "copies", F.coalesce("links", F.lit(0)).alias("links"),
            F.coalesce("component", "vec_id").alias("component"),
        )
    )
    members = sound.join(named, ["label", "embedding"]).select(
        "vec_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id")
    )
    rows = vectors.select("vec_id").join(members.dropDuplicates(["vec_id"]), "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate groups of a folder's embeddings."""
    return near_duplicate_embeddings(read_table(spark, folder, "embeddings"))
