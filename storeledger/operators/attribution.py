"""Seeded campaign attribution: a point-in-range join turned into an equi-join.

A share of orders is attributed to one campaign running on the order date.
"Running on the date" is a range condition (start <= date <= end); Spark
would plan it as a nested loop.  Campaigns are short and few compared with
orders, so each campaign is expanded to one row per day it runs and orders
join that table on the date: an ordinary equi-join (broadcast when the
expanded table is small, shuffled otherwise, as adaptive execution measures
it).  Which orders are picked, and which of the running campaigns each gets,
depends only on the seed and the order id, so any partitioning gives the
same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNIT = 1_000_000_000  # resolution of the pick threshold


def attribute_campaigns(orders: DataFrame, campaigns: DataFrame, rate: float = 0.25, seed: int = 42) -> DataFrame:
    """One row per order row: ``order_id``, ``order_date`` and the attributed ``campaign_id`` (or NULL)."""
    threshold = int(round(rate * _UNIT))
    picked_flag = F.pmod(F.xxhash64(F.lit(seed), F.lit("pick"), F.col("order_id")), F.lit(_UNIT)) < threshold
    base = orders.select("order_id", "order_date")

    days = campaigns.filter(
        F.col("campaign_id").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
    ).select(
        "campaign_id",
        F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY"))).alias("day"),
    )
    picked = base.filter(picked_flag & F.col("order_date").isNotNull()).distinct()
    candidates = picked.join(days, picked["order_date"] == days["day"]).select(
        "order_id",
        "order_date",
        "campaign_id",
        F.xxhash64(F.lit(seed), F.lit("campaign"), F.col("order_id"), F.col("campaign_id")).alias("__h"),
    )
    chosen = candidates.groupBy(F.col("order_id").alias("__oid"), F.col("order_date").alias("__day")).agg(
        F.min_by("campaign_id", F.struct("__h", "campaign_id")).alias("__campaign")
    )
    joined = base.join(
        chosen,
        base["order_id"].eqNullSafe(chosen["__oid"]) & (base["order_date"] == chosen["__day"]),
        "left",
    )
    return joined.select("order_id", "order_date", F.col("__campaign").alias("campaign_id"))
