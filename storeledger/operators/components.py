"""Connected components of an edge table, found by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.sources.checkpoints import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (columns ``a``, ``b``) to its component's smallest node.

    Returns ``node``, ``component``. Each round links every node's neighbours to
    the smallest of them, first the larger neighbours, then the smaller ones, so
    components shrink to stars in a logarithmic number of rounds. Only tables of
    edges move; a hub's rows are reduced by map-side minima and skew-split joins.
    Loops, repeated edges and NULL ends are ignored. No edges give no rows.
    """
    current = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    current, seen = checkpointed(current), None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = checkpointed(smaller.union(least).distinct())
