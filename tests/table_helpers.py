"""Comparing Spark rows with DuckDB rows over the same tables."""

import math

import duckdb

TABLES = ("comments", "submissions", "labeled_data", "state_regions")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if value.__class__.__name__ == "Decimal":
        return round(float(value), 9)
    return value


def as_multiset(rows):
    return sorted((norm(tuple(r)) for r in rows), key=repr)
