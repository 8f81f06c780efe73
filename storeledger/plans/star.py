"""The shop's star schema: four dimensions and five facts.

Facts carry ``customer_id`` and ``order_date`` copied from the staged order,
so marts never re-join orders.  Child facts keep only rows whose order exists
(inner join on the trimmed id); a line whose order id appears twice among the
staged orders appears twice, exactly as the join defines it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions import guarded_ratio, zero_money


def dim_customers(stg_customers: DataFrame, customer_orders: DataFrame) -> DataFrame:
    """Every staged customer with full name and order totals (zeros without orders)."""
    joined = stg_customers.join(customer_orders, "customer_id", "left")
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email",
        "signup_date",
        "city",
        "state",
        "country",
        "customer_segment",
        F.coalesce(F.col("total_orders"), F.lit(0).cast("bigint")).alias("total_orders"),
        "first_order_date",
        "last_order_date",
        F.coalesce(F.col("total_spend"), zero_money()).alias("lifetime_value"),
        F.coalesce(F.col("average_order_value"), F.lit(0.0)).alias("average_order_value"),
        F.coalesce(F.col("total_orders") > 1, F.lit(False)).alias("is_repeat_customer"),
    )


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Staged products with markup amount and markup fraction (0 unless cost > 0)."""
    markup = (F.col("unit_price") - F.col("cost_price")).cast("decimal(13,2)")
    return stg_products.select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "unit_price",
        "cost_price",
        markup.alias("markup_amount"),
        guarded_ratio(markup, F.col("cost_price"), 4).alias("markup_pct"),
        "is_active",
    )


DEFAULT_CALENDAR_START = dt.date(2023, 1, 1)
DEFAULT_CALENDAR_END = dt.date(2026, 12, 31)


def dim_date(
    spark: SparkSession,
    start: dt.date = DEFAULT_CALENDAR_START,
    end: dt.date = DEFAULT_CALENDAR_END,
) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive.

    ``month_name`` is the English month padded to 9 characters and
    ``day_of_week`` the upper-case three-letter day (``SUN``); the weekend is
    Saturday and Sunday.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_day")
    )
    d = F.col("date_day")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.upper(F.date_format(d, "EEE")).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.quarter(d).alias("quarter"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


#: The campaign row that stands for orders without a campaign.
ORGANIC_CAMPAIGN = (
    "organic",
    "Organic Traffic",
    "None",
    "0.00",
    dt.date(2023, 1, 1),
    dt.date(2026, 12, 31),
    "General",
)


def dim_marketing_campaigns(stg_campaigns: DataFrame) -> DataFrame:
    """Staged campaigns plus the fixed ``organic`` row, always appended."""
    cid, name, channel, budget, start, end, segment = ORGANIC_CAMPAIGN
    organic = stg_campaigns.sparkSession.range(1).select(
        F.lit(cid).alias("campaign_id"),
        F.lit(name).alias("campaign_name"),
        F.lit(channel).alias("channel"),
        F.lit(budget).cast("decimal(12,2)").alias("budget"),
        F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"),
        F.lit(segment).alias("target_segment"),
    )
    return stg_campaigns.unionByName(organic)


def fact_orders(stg_orders: DataFrame, order_revenue: DataFrame, refund_metrics: DataFrame) -> DataFrame:
    """Every staged order with its revenue measures and processed refund amount."""
    refunds = refund_metrics.select("order_id", "total_refunded_amount")
    joined = stg_orders.join(order_revenue, "order_id", "left").join(refunds, "order_id", "left")
    refunded = F.coalesce(F.col("total_refunded_amount"), zero_money())
    return joined.select(
        "order_id",
        "customer_id",
        "campaign_id",
        "order_date",
        "order_status",
        F.coalesce(F.col("gross_revenue"), zero_money()).alias("gross_revenue"),
        F.coalesce(F.col("total_discount"), zero_money()).alias("total_discount"),
        F.coalesce(F.col("total_tax"), zero_money()).alias("total_tax"),
        F.coalesce(F.col("net_revenue"), zero_money()).alias("net_revenue"),
        F.coalesce(F.col("total_items"), F.lit(0).cast("bigint")).alias("total_items"),
        refunded.alias("refunded_amount"),
        (refunded > 0).alias("is_refunded"),
    )


def _order_context(stg_orders: DataFrame, *cols: str) -> DataFrame:
    return stg_orders.select("order_id", *cols).filter(F.col("order_id").isNotNull())


def fact_order_items(stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Staged lines of existing orders, with the order's customer, campaign and date."""
    orders = _order_context(stg_orders, "customer_id", "campaign_id", "order_date")
    return stg_order_items.join(orders, "order_id", "inner").select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "campaign_id",
        "order_date",
        "quantity",
        "unit_price",
        "discount",
        "tax",
        "item_total",
    )


def fact_payments(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Staged payments of existing orders, with the order's customer and date."""
    orders = _order_context(stg_orders, "customer_id", "order_date")
    return stg_payments.join(orders, "order_id", "inner").select(
        "payment_id",
        "order_id",
        "customer_id",
        "order_date",
        "payment_method",
        "payment_status",
        "payment_amount",
        "currency",
        "transaction_id",
        "payment_date",
    )


def fact_shipments(delivery_metrics: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Shipments with delivery metrics, of existing orders, with the order's customer and date."""
    orders = _order_context(stg_orders, "customer_id", "order_date")
    return delivery_metrics.join(orders, "order_id", "inner").select(
        "shipment_id",
        "order_id",
        "customer_id",
        "order_date",
        "shipment_date",
        "expected_delivery_date",
        "actual_delivery_date",
        "shipping_provider",
        "shipment_status",
        "delivery_duration_days",
        "is_delayed",
    )


def fact_refunds(stg_refunds: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Staged refunds of existing orders (every status), with the order's customer and date."""
    orders = _order_context(stg_orders, "customer_id", "order_date")
    return stg_refunds.join(orders, "order_id", "inner").select(
        "refund_id",
        "order_id",
        "customer_id",
        "order_date",
        "refund_date",
        "refund_reason",
        "refund_status",
        "refund_amount",
    )
