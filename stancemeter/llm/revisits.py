"""Resolving "not modified" captures of a web crawl to the page they stand for.

A crawler that asks for a page again may be told that it hasn't changed.  It then
archives a revisit record without a body.  The page's state at that time
is the latest earlier full response for the same URL, with the header fields
that the revisit brings up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields that describe the connection or the stored body, so an answer without a body can't change them.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-connection", "te", "trailer", "transfer-encoding",
    "upgrade",
]
SPAN_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, fragment or default port, lower-case host, sorted parameters."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    parts = F.regexp_replace(bare, r"^(?i:https?)://(?:[^/?@]*@)?", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(parts, r"^[^/?]*", 0), r"(?::80|:443|\.)$", ""))
    path = F.regexp_extract(parts, r"^[^/?]*([^?]*)", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(parts, r"\?(.*)$", 1), "&"), lambda p: p != "")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Header fields by lower-case name; of names that differ in case only the last one counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(
        names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"])
    )


def resolve_revisits(records: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """record_id, url, captured_at, outcome, response_id, response_at, headers for every revisit.

    ``records`` has record_id, kind ('response' or 'revisit'; others are left out),
    url, captured_at (epoch seconds) and headers (a map).  The outcome is

    - ``resolved``: the ETag (weak or not) of revisit and response agree, or,
      where one of them has none, their Last-Modified; headers are merged;
    - ``changed``: a response was found, but its validators differ;
    - ``unverified``: neither validator is there on both sides;
    - ``missing``: no full response of the URL is earlier.

    Headers are missing but for resolved revisits.  A response of the same second
    isn't earlier; of responses in one second the largest record_id counts.
    Records without URL or time resolve to nothing.  Repeated rows each give a
    row, and other columns are not read.

    The as-of join works in spans of time: each span of a URL looks up its own
    responses, and takes the last one before the span from a summary with one row
    per span.  So the captures of one URL spread over many tasks.
    """
    fields = F.coalesce(_lower_names(F.col("headers")), F.create_map().cast("map<string,string>"))
    events = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "kind", "url", "captured_at", canonical_url(F.col("url")).alias("page"), fields.alias("headers"),
        F.floor(F.col("captured_at") / span_seconds).alias("span"),
    )
    usable = (F.col("kind") == "response") & F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    full = F.when(usable, F.struct("captured_at", "record_id", "headers"))
    events = events.withColumn("full", full)
    order = F.struct("captured_at", "record_id")
    spans = events.where("full is not null").groupBy("page", "span").agg(F.max_by("full", order).alias("last_full"))
    marks = events.select("page", "span").distinct().join(spans, ["page", "span"], "left")
    before = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.withColumn("carried", F.last("last_full", ignorenulls=True).over(before)).drop("last_full")
    # Revisits sort before responses of the same second.
    inside = Window.partitionBy("page", "span").orderBy("captured_at", F.desc("kind"), "record_id")
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("latest", F.last("full", ignorenulls=True).over(inside)).where("kind = 'revisit'")
    found = events.join(marks.toDF("its_page", "its_span", "carried"), F.expr("page = its_page and span = its_span"), "left")
    found = found.withColumn("response", F.coalesce("latest", "carried"))

    def tag(headers: str) -> Column:
        return F.regexp_replace(F.col(headers)["etag"], r"^\s*W/", "")

    same_tag = tag("headers") == tag("response.headers")
    same_date = F.col("headers")["last-modified"] == F.col("response.headers")["last-modified"]
    same = F.coalesce(same_tag, same_date)
    outcome = (
        F.when(F.col("response").isNull(), "missing").when(same.isNull(), "unverified").when(same, "resolved").otherwise("changed")
    )
    updates = F.map_filter("headers", lambda name, _: ~name.isin(FIXED_HEADERS))
    old = F.map_filter("response.headers", lambda name, _: ~F.map_contains_key(updates, name))
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome",
        F.col("response.record_id").alias("response_id"),
        F.col("response.captured_at").alias("response_at"),
        F.when(F.col("outcome") == "resolved", F.map_concat(old, updates)).alias("headers"),
    )
