"""Reporting marts built from the star schema.

Every mart aggregates its fact before joining a dimension, so joins see one
row per product, campaign or customer.  Distinct counts are planned by Spark
as a two-step aggregation keyed first on (group, order id), which spreads a
hot group (the ``organic`` campaign, the hot product) across tasks.  One-row
totals are scalar subqueries, computed once and never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import (
    count_as_decimal,
    guarded_ratio,
    money,
    money_sum,
    rounded_ratio,
    zero_money,
)
from storeledger.operators.rank import global_dense_rank


def _sales_orders(fact_orders: DataFrame) -> DataFrame:
    """Orders that count as sales: a known status other than ``cancelled``."""
    status = F.col("order_status")
    return fact_orders.filter(status.isNotNull() & (status != "cancelled"))


def mart_daily_revenue(fact_orders: DataFrame) -> DataFrame:
    """Daily revenue of non-cancelled orders, newest date first.

    A NULL date is one row.  A repeated order id adds its measures twice but
    counts once in ``total_orders``.
    """
    daily = _sales_orders(fact_orders).groupBy("order_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_sum("gross_revenue").alias("gross_revenue"),
        money_sum("total_discount").alias("total_discount"),
        money_sum("total_tax").alias("total_tax"),
        money_sum("net_revenue").alias("net_revenue"),
        F.sum("total_items").alias("total_items_sold"),
    )
    return daily.select(
        "*",
        guarded_ratio(F.col("net_revenue"), count_as_decimal("total_orders"), 2).alias(
            "average_order_value"
        ),
    )


def buyers(dim_customers: DataFrame) -> DataFrame:
    """Customers with at least one order and what they are worth; cancelled orders count too."""
    return dim_customers.filter(F.col("total_orders") > 0).select(
        "customer_id",
        "full_name",
        "email",
        "signup_date",
        "city",
        "state",
        "customer_segment",
        "total_orders",
        "first_order_date",
        "last_order_date",
        "lifetime_value",
        "average_order_value",
        "is_repeat_customer",
    )


def mart_customer_lifetime_value(dim_customers: DataFrame) -> DataFrame:
    """Customers with at least one order, dense-ranked by lifetime value (highest = 1).

    The rank is computed without a single-partition window (see
    ``global_dense_rank``).  Cancelled orders count toward value.
    """
    return global_dense_rank(buyers(dim_customers), "lifetime_value", "ltv_rank", descending=True)


PRODUCT_KEYS = ["product_id", "product_name", "category", "subcategory", "brand"]


def mart_product_performance(
    dim_products: DataFrame, fact_order_items: DataFrame, fact_refunds: DataFrame
) -> DataFrame:
    """Per product: units, revenue, cost, profit, and exposure to processed refunds.

    Lines are joined to every processed refund of their order, so an order with
    k processed refunds counts its lines k times in every measure (the fan-out
    is part of the definition).  The plan keeps that meaning without building
    the fan-out: refunds are counted per order, lines are weighted by the
    count and aggregated per product id, and only then joined to the product
    dimension.  Unsold products get NULL sales measures and 0 refund measures.
    """
    refunds_per_order = (
        fact_refunds.filter(F.col("refund_status") == "processed")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("refunds"))
    )
    lines = fact_order_items.select("order_id", "product_id", "quantity", "item_total").join(
        refunds_per_order, "order_id", "left"
    )
    k = F.col("refunds")
    fan_out = F.coalesce(k, F.lit(1).cast("bigint"))
    refunded = F.coalesce(k > 0, F.lit(False))
    qty = F.col("quantity").cast("bigint")
    per_product = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum(qty * fan_out).alias("units"),
            F.sum(F.col("item_total") * fan_out).alias("revenue"),
            F.sum(F.when(refunded, qty * k).otherwise(F.lit(0).cast("bigint"))).alias("refunded_units"),
            F.sum(F.when(refunded, F.col("item_total") * k).otherwise(F.lit(0))).alias("refunded_amount"),
            F.count_distinct(F.when(refunded, F.col("order_id"))).alias("refunded_orders"),
        )
        .withColumn("has_lines", F.lit(True))
    )
    joined = dim_products.select(*PRODUCT_KEYS, "cost_price").join(per_product, "product_id", "left")
    sold = F.coalesce(F.col("has_lines"), F.lit(False))
    grouped = joined.groupBy(*PRODUCT_KEYS).agg(
        F.sum("units").alias("total_units_sold"),
        money_sum("revenue").alias("net_revenue"),
        money_sum(F.col("cost_price") * F.col("units")).alias("total_cost"),
        F.max(F.when(sold, F.col("refunded_orders")).otherwise(F.lit(0).cast("bigint"))).alias(
            "order_refund_count"
        ),
        money_sum(F.when(sold, F.col("refunded_amount")).otherwise(F.lit(0))).alias(
            "estimated_refund_amount"
        ),
        F.sum(F.when(sold, F.col("refunded_units")).otherwise(F.lit(0).cast("bigint"))).alias(
            "_refunded_units"
        ),
    )
    units = F.col("total_units_sold")
    return grouped.select(
        *PRODUCT_KEYS,
        "total_units_sold",
        "net_revenue",
        "total_cost",
        money(F.col("net_revenue") - F.col("total_cost")).alias("gross_profit"),
        "order_refund_count",
        "estimated_refund_amount",
        F.when(
            units > 0, rounded_ratio(count_as_decimal("_refunded_units"), count_as_decimal(units), 4)
        )
        .otherwise(F.lit(0).cast("decimal(18,4)"))
        .alias("refund_rate_by_unit"),
    )


def product_performance_by_line(
    dim_products: DataFrame, fact_order_items: DataFrame, stg_refunds: DataFrame
) -> DataFrame:
    """Per product, with each order flagged refunded at most once (no fan-out).

    ``order_refund_count`` counts refunded *lines*, and the refund rate is
    refunded lines over units.  Products without lines get 0 in every measure.
    """
    refunded_orders = (
        stg_refunds.filter((F.col("refund_status") == "processed") & F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
        .withColumn("refunded", F.lit(True))
    )
    lines = fact_order_items.select("order_id", "product_id", "quantity", "item_total").join(
        refunded_orders, "order_id", "left"
    )
    refunded = F.coalesce(F.col("refunded"), F.lit(False))
    per_product = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum(F.col("quantity").cast("bigint")).alias("units"),
            F.sum("item_total").alias("revenue"),
            F.count_if(refunded).alias("refunded_lines"),
            F.sum(F.when(refunded, F.col("item_total"))).alias("refunded_amount"),
        )
    )
    joined = dim_products.select(*PRODUCT_KEYS, "cost_price").join(per_product, "product_id", "left")
    zero = F.lit(0)
    grouped = joined.groupBy(*PRODUCT_KEYS).agg(
        F.coalesce(F.sum("units"), zero.cast("bigint")).alias("total_units_sold"),
        F.coalesce(money_sum("revenue"), zero_money()).alias("net_revenue"),
        F.coalesce(money_sum(F.col("cost_price") * F.col("units")), zero_money()).alias("total_cost"),
        F.coalesce(F.sum("refunded_lines"), zero.cast("bigint")).alias("order_refund_count"),
        F.coalesce(money_sum("refunded_amount"), zero_money()).alias("estimated_refund_amount"),
    )
    units = F.col("total_units_sold")
    return grouped.select(
        *PRODUCT_KEYS,
        "total_units_sold",
        "net_revenue",
        "total_cost",
        money(F.col("net_revenue") - F.col("total_cost")).alias("gross_profit"),
        "order_refund_count",
        "estimated_refund_amount",
        F.when(
            units > 0, rounded_ratio(count_as_decimal("order_refund_count"), count_as_decimal(units), 4)
        )
        .otherwise(F.lit(0).cast("decimal(18,4)"))
        .alias("refund_rate_by_unit"),
    )


def store_sales(fact_orders: DataFrame) -> DataFrame:
    """One row: net revenue of all non-cancelled orders."""
    return _sales_orders(fact_orders).agg(money_sum("net_revenue").alias("total_store_sales"))


def mart_refund_analysis(fact_refunds: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Refunds per (reason, status) against total store sales, amount descending."""
    total_sales = store_sales(fact_orders).scalar()
    grouped = fact_refunds.groupBy("refund_reason", "refund_status").agg(
        F.count("refund_id").alias("refund_count"),
        money_sum("refund_amount").alias("total_refund_amount"),
        F.count("refund_amount").alias("_amounts"),
    )
    sales = money(total_sales)
    return grouped.select(
        "refund_reason",
        "refund_status",
        "refund_count",
        "total_refund_amount",
        F.when(
            F.col("_amounts") > 0,
            rounded_ratio(F.col("total_refund_amount"), count_as_decimal("_amounts"), 2),
        ).alias("average_refund_amount"),
        sales.alias("total_store_sales"),
        guarded_ratio(F.col("total_refund_amount"), sales, 4).alias("refund_to_sales_ratio"),
    )


def mart_delivery_performance(fact_shipments: DataFrame) -> DataFrame:
    """Per carrier (as staged): shipments, completed deliveries, average days, delays, delay rate."""
    grouped = fact_shipments.groupBy("shipping_provider").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(F.coalesce(F.col("shipment_status") == "delivered", F.lit(False))).alias(
            "completed_deliveries"
        ),
        F.sum(F.col("delivery_duration_days").cast("bigint")).alias("_days"),
        F.count("delivery_duration_days").alias("_timed"),
        F.sum(F.col("is_delayed").cast("bigint")).alias("delayed_shipments"),
    )
    return grouped.select(
        "shipping_provider",
        "total_shipments",
        "completed_deliveries",
        F.when(
            F.col("_timed") > 0,
            rounded_ratio(count_as_decimal("_days"), count_as_decimal("_timed"), 2),
        ).alias("average_delivery_days"),
        "delayed_shipments",
        rounded_ratio(count_as_decimal("delayed_shipments"), count_as_decimal("total_shipments"), 4).alias(
            "delay_rate"
        ),
    )


CAMPAIGN_KEYS = ["campaign_id", "campaign_name", "channel", "budget", "start_date", "end_date"]


def mart_campaign_performance(dim_campaigns: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per campaign (organic included): non-cancelled orders, revenue and revenue per budget dollar.

    Orders are aggregated per campaign id first; campaign dates do not filter
    orders, and orders of unknown campaigns appear nowhere.
    """
    per_campaign = (
        _sales_orders(fact_orders)
        .filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("net_revenue").alias("revenue"),
        )
    )
    joined = dim_campaigns.select(*CAMPAIGN_KEYS).join(per_campaign, "campaign_id", "left")
    grouped = joined.groupBy(*CAMPAIGN_KEYS).agg(
        F.coalesce(F.max("orders"), F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce(money_sum("revenue"), zero_money()).alias("total_revenue"),
    )
    return grouped.select(
        *CAMPAIGN_KEYS,
        "total_orders",
        "total_revenue",
        guarded_ratio(F.col("total_revenue"), F.col("budget"), 2).alias("campaign_roi"),
    )


# How each mart is presented: its rows in report order.  The models above are
# unordered, so marts feeding other reports never pay for a global sort; only
# a mart that is shown or exported as it is gets ordered.
def _presentation_order() -> dict[str, list]:
    return {
        "mart_daily_revenue": [F.col("order_date").desc_nulls_first()],
        "mart_customer_lifetime_value": [F.col("lifetime_value").desc(), F.col("customer_id").asc_nulls_last()],
        "mart_product_performance": [
            F.col("net_revenue").desc_nulls_first(),
            F.col("product_id").asc_nulls_last(),
        ],
        "product_performance_by_line": [F.col("net_revenue").desc(), F.col("product_id").asc_nulls_last()],
        "mart_refund_analysis": [
            F.col("total_refund_amount").desc_nulls_first(),
            F.col("refund_reason").asc_nulls_last(),
            F.col("refund_status").asc_nulls_last(),
        ],
        "mart_delivery_performance": [
            F.col("delay_rate").desc_nulls_first(),
            F.col("shipping_provider").asc_nulls_last(),
        ],
        "mart_campaign_performance": [F.col("total_revenue").desc(), F.col("campaign_id").asc_nulls_last()],
    }


def presented(name: str, mart: DataFrame) -> DataFrame:
    """The mart in its report order; a table without one stays as it is."""
    order = _presentation_order().get(name)
    return mart.orderBy(*order) if order else mart
