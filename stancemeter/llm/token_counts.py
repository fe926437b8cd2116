"""Token counts through a table of counts already known."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.llm import tokenizers
from stancemeter.llm.tables import documents, new_folder

CACHE_SCHEMA = "tokenizer string, text_digest binary, n_tokens long"
TOKEN_LIMIT = 4096


def _known_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """text_digest, n_tokens stored for a tokenizer version; none if there is no cache yet."""
    try:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        table = spark.createDataFrame([], CACHE_SCHEMA)
    known = table.where(F.col("tokenizer") == version)
    return known.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit for every row of ``docs``.

    ``tokenizer`` is the path of a .model or .json file on the driver, and
    ``cache`` a folder of counts by text digest and tokenizer version, made if
    missing.  Only distinct texts that the cache lacks are encoded, and their
    counts are appended to it.  A job that fails halfway appends nothing, and
    rows that two runs appended at once count once.  Missing text counts as
    empty; repeated rows each get their count; other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        data = f.read()
    version = tokenizers.file_digest(data)
    shared = spark.sparkContext.broadcast(data)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = tokenizers.count_memo(tokenizer, shared.value)
        for rows in batches:
            counts = [sum(values) for values in memo.values(rows["content"])]
            yield pd.DataFrame({"tokenizer": version, "text_digest": rows["text_digest"], "n_tokens": counts})

    content = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", content.alias("content"), F.unhex(F.sha2(content, 256)).alias("text_digest"))
    misses = texts.join(_known_counts(spark, cache, version), "text_digest", "left_anti")
    misses = misses.select("text_digest", "content").distinct()
    misses.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    sizes = texts.select("doc_id", "text_digest", F.octet_length("content").cast("long").alias("n_bytes"))
    return sizes.join(_known_counts(spark, cache, version), "text_digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None
) -> DataFrame:
    """Token counts of a folder's documents, by default with the 32k piece model and a new cache."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(documents(spark, folder), tokenizer, cache or new_folder(spark, "token-counts"))
