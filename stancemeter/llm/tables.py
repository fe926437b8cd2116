"""Reading a corpus folder's tables and keeping intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stancemeter.session import work_root
from stancemeter.sources.files import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars of every document in the folder."""
    return read_table(spark, folder, "documents")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path under the cluster's shared work folder, with that folder's scheme."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: later steps read the files, so they neither repeat
    the work nor depend on the executors that did it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
