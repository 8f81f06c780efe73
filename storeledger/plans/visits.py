"""Visits to the shop's site: which campaign brought a customer last, and how many visits end in an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import count_as_decimal, guarded_ratio
from storeledger.operators.dedup import dedup_keep_first


def stg_visits(visits: DataFrame) -> DataFrame:
    """The latest row of each visit id, a missing time ranking latest; ids trimmed, no campaign -> ``organic``."""
    kept = dedup_keep_first(visits, ["visit_id"], "visit_time")
    return kept.select(
        "visit_id",
        F.trim("customer_id").alias("customer_id"),
        "visit_time",
        F.coalesce(F.nullif(F.trim("campaign_id"), F.lit("")), F.lit("organic")).alias("campaign_id"),
        F.nullif(F.trim("order_id"), F.lit("")).alias("order_id"),
    )


def last_visit_attribution(stg_orders: DataFrame, staged_visits: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Credit every order without a campaign to the one that last brought its customer to the site.

    Orders recorded with a campaign keep it. Others get that of their customer's latest visit through a campaign
    known to ``campaigns``, up to the end of the order date; without one they stay ``organic``. Of visits
    at the same time the greatest id counts.

    Orders are never paired with visits. Both are first reduced to one row for each customer and day, and a
    single pass over a customer's days carries the last campaign forward, so even a shared account is short.
    """
    known = campaigns.where("campaign_id <> 'organic'").select("campaign_id").distinct()
    latest = F.max(F.struct("visit_time", "visit_id", "campaign_id")).alias("visit")
    brought = staged_visits.where("visit_time is not null and customer_id is not null").join(known, "campaign_id", "left_semi")
    brought = brought.groupBy("customer_id", F.to_date("visit_time").alias("order_date")).agg(latest)
    open_orders = stg_orders.where("campaign_id = 'organic' and customer_id is not null and order_date is not null")
    asked = open_orders.select("customer_id", "order_date", F.lit(None).cast(brought.schema["visit"].dataType).alias("visit"), F.lit(True).alias("asked"))
    days = brought.withColumn("asked", F.lit(False)).unionByName(asked).groupBy("customer_id", "order_date").agg(F.max("visit").alias("visit"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credits = days.withColumn("credited", F.last("visit", ignorenulls=True).over(so_far)["campaign_id"]).where("asked")
    joined = stg_orders.join(credits.select("customer_id", "order_date", "credited"), ["customer_id", "order_date"], "left")
    credited = F.when(F.col("campaign_id") == "organic", F.coalesce("credited", "campaign_id")).otherwise(F.col("campaign_id"))
    return joined.select("order_id", "customer_id", "order_date", F.col("campaign_id").alias("recorded_campaign_id"), credited.alias("credited_campaign_id"))


def conversion_rates(staged_visits: DataFrame, stg_orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Visits, those that led to an order, and their share, by campaign and by channel.

    An order counts if it exists and isn't cancelled. Rows with a NULL ``campaign_id`` sum up a channel. Visits through
    a campaign that isn't known are in the channel ``Unknown``; those without one are ``organic``.
    """
    sold = stg_orders.where("order_id is not null and coalesce(order_status, '') <> 'cancelled'").select("order_id").distinct()
    visits = staged_visits.join(sold.withColumn("sold", F.lit(1)), "order_id", "left")
    visits = visits.groupBy("campaign_id").agg(F.count("*").alias("visits"), F.count("sold").alias("converted"))
    names = campaigns.where("campaign_id is not null").groupBy("campaign_id").agg(F.min("channel").alias("channel"))
    rows = visits.join(names, "campaign_id", "left").withColumn("channel", F.coalesce("channel", F.lit("Unknown")))
    sums = rows.groupingSets([["channel", "campaign_id"], ["channel"]], "channel", "campaign_id").agg(
        F.sum("visits").alias("visits"), F.sum("converted").alias("converted_visits")
    )
    rate = guarded_ratio(count_as_decimal("converted_visits"), count_as_decimal("visits"), 4)
    return sums.withColumn("conversion_rate", rate).orderBy("channel", F.col("campaign_id").asc_nulls_first())
