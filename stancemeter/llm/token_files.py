"""Token ids on disk: one compressed frame per document, a shared dictionary, an offset index.

A set of token files is a folder.  ``dictionary`` holds the zstandard
dictionary and its hash.  ``shards`` holds rows of about SHARD_BYTES
in doc_id order.  A shard's ``payload`` is the documents' frames in a row, and
its index arrays say where each frame starts and how many ids it holds.  Both
are Parquet, so every store that Spark reaches will do, and the index columns
are read without the payload.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancemeter.llm import tokenizers
from stancemeter.llm.tables import documents, new_folder, stored

END_ID = 2
SAMPLE_DOCS = 2000  # texts from which the dictionary is trained; others compress with it all the same
SAMPLE_BYTES = 4096  # of each of them
DICTIONARY_BYTES = 64 << 10
SHARD_BYTES = 1 << 20

SHARD_SCHEMA = """part int, shard int, first_doc long, last_doc long, dictionary_hash string, id_bytes int,
start long, n_tokens long, doc_ids array<bigint>, counts array<bigint>, offsets array<bigint>, payload binary"""


def _train(samples: list[bytes]) -> bytes:
    """A dictionary from sample frames; few samples serve as they are, since training needs many."""
    whole = b"".join(samples)
    if len(samples) < 100 or len(whole) < 10 * DICTIONARY_BYTES:
        return whole[:DICTIONARY_BYTES]
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text and write its ids, with ``end_id`` last, to the new folder ``path``.

    Missing texts are empty documents of one id.  Rows without a doc_id come
    first, and rows that repeat a doc_id each get a frame.  An empty table
    gives empty files.  Other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        file = spark.sparkContext.broadcast(f.read())
    size = tokenizers.WordMemo(tokenizer, file.value, len).encoder.size
    dtype = "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"
    end = np.array([end_id], dtype).tobytes()

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
        memo = tokenizers.id_memo(tokenizer, file.value, dtype)
        for rows in batches:
            yield rows, [b"".join(values) + end for values in memo.values(rows["text"])]

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, ids in encoded(batches):
            yield pd.DataFrame({"ids": [x[:SAMPLE_BYTES] for x in ids]})

    texts = docs.select("doc_id", "text")
    picked = texts.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    samples = texts.join(F.broadcast(picked), "doc_id").mapInPandas(sample, "ids binary").limit(SAMPLE_DOCS)
    dictionary = _train([bytes(r.ids) for r in samples.collect()])
    name = hashlib.sha256(dictionary).hexdigest()
    shared = spark.sparkContext.broadcast(dictionary)

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        press = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(shared.value))
        for rows, ids in encoded(batches):
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].astype("Int64"),
                "n_tokens": [len(x) // len(end) for x in ids],
                "frame": [press.compress(x) for x in ids],
            })

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, shard, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = batch["frame"].str.len().cumsum()
            for _, rows in batch.groupby((sizes - 1) // SHARD_BYTES):
                total = int(rows["n_tokens"].sum())
                lengths = rows["frame"].str.len().to_numpy()
                yield pd.DataFrame({
                    "part": [part], "shard": [shard], "first_doc": [rows["doc_id"].min()],
                    "last_doc": [rows["doc_id"].max()], "dictionary_hash": [name], "id_bytes": [len(end)],
                    "start": [start], "n_tokens": [total], "doc_ids": [rows["doc_id"].astype(object).where(rows["doc_id"].notna(), None).tolist()],
                    "counts": [rows["n_tokens"].tolist()], "offsets": [(np.cumsum(lengths) - lengths).tolist()],
                    "payload": [b"".join(rows["frame"])],
                })
                shard, start = shard + 1, start + total

    frames = stored(texts.mapInPandas(compress, "doc_id long, n_tokens long, frame binary"), "frames")
    ordered = frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "frame")
    ordered.mapInPandas(pack, SHARD_SCHEMA).write.parquet(f"{path}/shards")
    table = spark.createDataFrame([(name, bytearray(dictionary))], "hash string, dictionary binary")
    table.coalesce(1).write.parquet(f"{path}/dictionary")


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """doc_id, start, n_tokens, ids of every document, or of one.

    ``start`` is the number of ids in all documents before it.  With a
    ``doc_id`` only shards whose range holds it are read, and only its frame
    is decompressed.
    """
    stored_hash, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast(bytes(dictionary))
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    if doc_id is not None:
        shards = shards.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        press = zstandard.ZstdDecompressor(dict_data=_dictionary(shared.value))
        for batch in batches:
            for row in batch.itertuples():
                if row.dictionary_hash != stored_hash:
                    raise ValueError(f"shard {row.part}/{row.shard} was written with another dictionary")
                starts = row.base + row.start + np.cumsum(row.counts) - row.counts
                ends = np.append(row.offsets[1:], len(row.payload)).astype("int64")
                at = range(len(starts)) if doc_id is None else np.flatnonzero(row.doc_ids == doc_id)
                ids = [press.decompress(row.payload[row.offsets[i]:ends[i]]) for i in at]
                wide = [np.frombuffer(x, f"<u{row.id_bytes}").astype("<u4") for x in ids]
                yield pd.DataFrame({
                    "doc_id": pd.array([row.doc_ids[i] for i in at], "Int64"),
                    "start": [starts[i] for i in at],
                    "n_tokens": [len(x) for x in wide],
                    "ids": [x.tobytes() for x in wide],
                })

    # One row per file part, so the broadcast doesn't grow beyond the number of tasks that wrote.
    based = shards.join(F.broadcast(parts), "part")
    return based.mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write a folder's documents as token files and describe each document as read back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_folder(spark, "token-files")
    write_token_files(documents(spark, folder), tokenizer, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
