"""Connected components of large graphs, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lookback.session import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b); label is the component's smallest node.

    Alternates two steps until nothing changes: link every larger neighbour of a node to the
    node's smallest neighbour, then every smaller one. Each step keeps the components and roughly
    halves their depth. No neighbour list is ever gathered: smallest neighbours are an
    aggregation, joined back to the edges. Steps are stored as tables, so lineage stays short.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        # The checksum that tells a change is gathered while the edges are written.
        seen = Observation()
        shorter = small.select("e.a", "e.b").where("a <> b").distinct()
        shorter = materialize(shorter.observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")))
        discard(edges)
        edges, state = shorter, seen.get
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
