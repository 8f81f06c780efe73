"""Groups of similar items, found from shared keys without pairing all members of a key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.storage import checkpointed
from storeledger.operators.components import connected_components

#: Length of the sketches, in words of 64 bits.
SKETCH_WORDS = 8


def groups_by_shared_keys(
    keyed: DataFrame, percent: int, verify: Callable[[DataFrame], DataFrame], sketches: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Connect the items that share a key and that ``verify`` finds similar.

    ``keyed`` has ``id``, ``n`` (the size of the item's set) and ``key``; ``verify``
    keeps the similar ones of a table of pairs (``a``, ``b``). Sets whose sizes alone
    rule out a similarity of ``percent`` hundredths are never verified, nor are those whose
    ``sketches`` differ in more bits than similar sets can: it gives ``id`` and ``bits`` (``SKETCH_WORDS``
    longs) for a table of ``id``, and may give other items too. Returns
    ``node``, ``component`` for the items that have a link.

    Each item is first verified against the most central one of its key, the one that
    shares its keys with most others, as an original does among its edited copies. Only
    items that stay in different groups after that are verified against each other,
    so a key held by many copies costs one link for each, and no link is lost.
    """
    # each row sees how many hold its key: the keyed rows, by far the largest table here, are shuffled only once
    holders = Window.partitionBy("key")
    met = keyed.select("key", "id", "n", F.count("*").over(holders).alias("held"), F.max("n").over(holders).alias("most"))
    met = checkpointed(met.where("held > 1 and most > 0").drop("most"))
    central = met.groupBy("id").agg(F.sum("held").alias("score"))
    met = checkpointed(met.join(central, "id").select("key", "id", "n", "score"))

    sizes_fit = f"100 * least(n, m) >= {percent} * greatest(n, m)"
    leaders = met.groupBy("key").agg(F.max(F.struct("score", "id", "n")).alias("l")).select(
        "key", F.col("l.id").alias("first"), F.col("l.n").alias("m")
    )
    near = met.join(leaders, "key").where(f"id <> first and {sizes_fit}")
    tried = checkpointed(near.select(F.least("first", "id").alias("a"), F.greatest("first", "id").alias("b")).distinct())
    links = checkpointed(verify(tried))
    groups = connected_components(links)

    placed = met.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("g")
    )
    apart = placed.groupBy("key").agg(F.min("g").alias("x"), F.max("g").alias("y")).where("x < y").select("key")
    apart = checkpointed(placed.join(apart, "key"))
    apart = apart.join(sketches(apart.select("id").distinct()), "id")
    apart = apart.select("key", "id", "n", "g", *(F.col("bits")[k].alias(f"s{k}") for k in range(SKETCH_WORDS)))
    differing = " + ".join(f"bit_count(s{k} ^ t{k})" for k in range(SKETCH_WORDS))
    bits_fit = f"{100 + percent} * ({differing}) <= {100 - percent} * (n + m)"
    names = {"id": "b", "n": "m", "g": "h"} | {f"s{k}": f"t{k}" for k in range(SKETCH_WORDS)}
    others = apart.withColumnsRenamed(names)
    rest = apart.join(others, "key").where(f"g <> h and id < b and {sizes_fit} and {bits_fit}")
    rest = checkpointed(rest.select(F.col("id").alias("a"), "b").distinct().join(tried, ["a", "b"], "left_anti"))
    more = checkpointed(verify(rest))
    return connected_components(links.union(more)) if more.take(1) else groups
