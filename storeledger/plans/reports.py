"""Business questions answered from the marts.

These read small marts (one row per day, product, campaign, carrier or
customer) and add grouping, ratios and ordering.  Ratios are exact decimal
divisions rounded half away from zero; top-k reports break ties on the key so
the same rows come back every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import count_as_decimal, guarded_ratio, money_sum, nullable_ratio


def recent_daily_revenue(daily_revenue: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` latest order dates with sales (NULL date excluded), newest first."""
    return (
        daily_revenue.filter(F.col("order_date").isNotNull())
        .orderBy(F.col("order_date").desc())
        .limit(n)
        .select("order_date", "total_orders", "net_revenue", "average_order_value", "total_items_sold")
    )


def category_profitability(product_performance: DataFrame) -> DataFrame:
    """Per category: products (unsold included), units, revenue, profit and margin as a fraction."""
    grouped = product_performance.groupBy("category").agg(
        F.count_distinct("product_id").alias("unique_products_sold"),
        F.sum("total_units_sold").alias("total_units"),
        money_sum("net_revenue").alias("total_revenue"),
        money_sum("gross_profit").alias("total_profit"),
    )
    return grouped.select(
        "*",
        nullable_ratio(F.col("total_profit"), F.col("total_revenue"), 4).alias("profit_margin"),
    ).orderBy(F.col("total_revenue").desc_nulls_first(), F.col("category").asc_nulls_last())


def _round_double(col: str, scale: int) -> F.Column:
    # Go through a wide decimal first so a double just below a half-cent
    # boundary (e.g. 21.604999999999997 for 21.605) rounds the way the exact
    # value would.
    return F.round(F.col(col).cast("decimal(38,9)"), scale).cast(f"decimal(18,{scale})")


def top_customers(customer_value: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest lifetime value, ties by customer id.

    Every higher value is among these ``n`` rows, so ranking them alone gives their dense rank.
    """
    best_first = [F.col("lifetime_value").desc(), F.col("customer_id").asc_nulls_last()]
    top = customer_value.orderBy(*best_first).limit(n).agg(
        F.collect_list(F.struct(*(c for c in customer_value.columns if c != "ltv_rank"))).alias("rows"),
        F.sort_array(F.collect_set("lifetime_value"), asc=False).alias("values"),
    )
    return (
        top.select("values", F.explode("rows").alias("r"))
        .select(F.array_position("values", F.col("r.lifetime_value")).alias("ltv_rank"), "r.*")
        .orderBy(*best_first)
        .select(
            "ltv_rank",
            "customer_id",
            "full_name",
            "customer_segment",
            "total_orders",
            "lifetime_value",
            _round_double("average_order_value", 2).alias("average_order_value"),
        )
    )


def carrier_delay_report(delivery_performance: DataFrame) -> DataFrame:
    """Carriers with their delay rate as a percentage, worst first."""
    return delivery_performance.select(
        "shipping_provider",
        "total_shipments",
        "completed_deliveries",
        "average_delivery_days",
        "delayed_shipments",
        F.round(F.col("delay_rate") * 100, 2).cast("decimal(18,2)").alias("delay_percentage"),
    ).orderBy(F.col("delay_percentage").desc_nulls_first(), F.col("shipping_provider").asc_nulls_last())


def category_refund_rates(product_performance: DataFrame) -> DataFrame:
    """Per category: units, refund counts (summed per product), sales and refunded share."""
    grouped = product_performance.groupBy("category").agg(
        F.sum("total_units_sold").alias("units_sold"),
        F.sum("order_refund_count").alias("total_refunds"),
        money_sum("net_revenue").alias("category_sales"),
        money_sum("estimated_refund_amount").alias("total_refund_amount"),
    )
    return grouped.select(
        "*",
        nullable_ratio(F.col("total_refund_amount") * 100, F.col("category_sales"), 2).alias(
            "revenue_refund_percentage"
        ),
    ).orderBy(F.col("revenue_refund_percentage").desc_nulls_first(), F.col("category").asc_nulls_last())


def paid_campaign_returns(campaign_performance: DataFrame) -> DataFrame:
    """Campaigns other than organic (and with an id), by revenue."""
    return (
        campaign_performance.filter(F.col("campaign_id") != "organic")
        .orderBy(F.col("total_revenue").desc(), F.col("campaign_id").asc())
        .select(
            "campaign_name",
            "channel",
            "budget",
            "total_orders",
            "total_revenue",
            F.col("campaign_roi").alias("revenue_per_campaign_dollar"),
        )
    )


def payment_failure_rates(fact_payments: DataFrame) -> DataFrame:
    """Per payment method: transactions, failures and failure percentage."""
    grouped = fact_payments.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.coalesce(F.col("payment_status") == "failed", F.lit(False))).alias(
            "failed_transactions"
        ),
    )
    return grouped.select(
        "*",
        guarded_ratio(
            count_as_decimal("failed_transactions") * 100, count_as_decimal("total_transactions"), 2
        ).alias("failure_percentage"),
    ).orderBy(F.col("failure_percentage").desc_nulls_first(), F.col("payment_method").asc_nulls_last())


def channel_roi(campaign_performance: DataFrame) -> DataFrame:
    """Revenue per budget dollar by marketing channel, over paid campaigns."""
    paid = campaign_performance.filter(~F.col("campaign_id").eqNullSafe("organic"))
    grouped = paid.groupBy("channel").agg(
        F.count(F.lit(1)).alias("campaigns"),
        money_sum("budget").alias("total_budget"),
        F.sum("total_orders").alias("total_orders"),
        money_sum("total_revenue").alias("total_revenue"),
    )
    return grouped.select(
        "*",
        guarded_ratio(F.col("total_revenue"), F.col("total_budget"), 2).alias("channel_roi"),
    ).orderBy(F.col("channel_roi").desc(), F.col("channel").asc_nulls_last())
