"""Connected components of a link table, by contracting nodes into a neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancemeter.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(src, dst) links to (node, component), the component named by its smallest node.

    In each round every node joins the neighbour (or itself) that comes first
    in an order drawn anew for the round, and links are rewritten between the
    nodes joined to.  A constant share of the nodes goes in each round, so long
    chains end after few rounds.  The random order also keeps one large group
    from staying a chain.  Links with a missing end and links of a node to itself
    count for nothing; nodes without links don't appear.
    """
    named = links.select(F.col("src").cast("long"), F.col("dst").cast("long"))
    edges = stored(named.where("src <> dst").distinct(), "links")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    nodes = nodes.withColumn("at", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.union(edges.select("dst", "src"))

        def order(name: str):
            return F.struct(F.xxhash64(F.lit(turn), F.col(name)).alias("h"), F.col(name).alias("n"))

        first = both.groupBy("src").agg(F.min(order("dst")).alias("best"))
        moves = stored(
            first.select(F.col("src").alias("at"), F.least("best", order("src"))["n"].alias("to")), "moves"
        )
        nodes = stored(
            nodes.join(moves, "at", "left").select("node", F.coalesce("to", "at").alias("at")), "nodes"
        )
        edges = (
            edges.join(moves.select(F.col("at").alias("src"), F.col("to").alias("a")), "src")
            .join(moves.select(F.col("at").alias("dst"), F.col("to").alias("b")), "dst")
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .where("src <> dst")
        )
        edges = stored(edges.distinct(), "links")
    names = nodes.groupBy("at").agg(F.min("node").alias("component"))
    return nodes.join(names, "at").select("node", "component")
