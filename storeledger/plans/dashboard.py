"""Headline figures and rankings behind the sales dashboard.

Each function returns the table a chart or KPI tile shows, computed on the
marts; shares and percentages are unrounded (rounding is for display only).
Dashboard filters keep a NULL order status, unlike the SQL marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import count_as_decimal, double_ratio, money_sum


def sales_kpis(fact_orders: DataFrame) -> DataFrame:
    """One row: net sales, distinct orders and average order value, cancelled orders excluded."""
    kept = fact_orders.filter(~F.col("order_status").eqNullSafe("cancelled"))
    totals = kept.agg(
        money_sum("net_revenue").alias("total_net_sales"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    return totals.select(
        "total_net_sales",
        "total_orders",
        F.when(
            F.col("total_orders") > 0,
            (F.col("total_net_sales") / count_as_decimal("total_orders")).cast("double"),
        )
        .otherwise(F.lit(0.0))
        .alias("average_order_value"),
    )


def repeat_customer_rate(customer_value: DataFrame) -> DataFrame:
    """One row: percentage of purchasing customers with more than one order."""
    counts = customer_value.agg(
        F.count_if(F.col("total_orders") > 1).alias("repeat"),
        F.count(F.lit(1)).alias("all"),
    )
    return counts.select(
        double_ratio(count_as_decimal("repeat") * 100, count_as_decimal("all")).alias("repeat_customer_pct")
    )


def monthly_revenue(daily_revenue: DataFrame) -> DataFrame:
    """Net revenue per ``yyyy-MM`` month (the NULL date is one NULL month)."""
    return (
        daily_revenue.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(money_sum("net_revenue").alias("net_revenue"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def _share(value: str, total_alias: str = "__total") -> F.Column:
    return double_ratio(F.col(value), F.col(total_alias))


def campaign_revenue_share(campaign_performance: DataFrame) -> DataFrame:
    """Revenue and share of total revenue per campaign name, organic included."""
    per_name = campaign_performance.groupBy("campaign_name").agg(
        money_sum("total_revenue").alias("total_revenue")
    )
    total = per_name.agg(money_sum("total_revenue")).scalar()
    return per_name.select(
        "campaign_name",
        "total_revenue",
        double_ratio(F.col("total_revenue"), total).alias("revenue_share"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("campaign_name").asc_nulls_last())


def daily_revenue_series(daily_revenue: DataFrame) -> DataFrame:
    """Date and net revenue per sales day, oldest first, without gap filling."""
    return daily_revenue.select("order_date", "net_revenue").orderBy(F.col("order_date").asc_nulls_last())


def campaign_roi_ranking(campaign_performance: DataFrame) -> DataFrame:
    """Campaigns other than organic, by revenue per budget dollar."""
    return (
        campaign_performance.filter(~F.col("campaign_id").eqNullSafe("organic"))
        .select("campaign_id", "campaign_name", "channel", "campaign_roi")
        .orderBy(F.col("campaign_roi").desc(), F.col("campaign_id").asc_nulls_last())
    )


def segment_revenue_share(customer_value: DataFrame) -> DataFrame:
    """Lifetime value per customer segment and its share of the total."""
    per_segment = customer_value.groupBy("customer_segment").agg(
        money_sum("lifetime_value").alias("lifetime_value")
    )
    total = per_segment.agg(money_sum("lifetime_value")).scalar()
    return per_segment.select(
        "customer_segment",
        "lifetime_value",
        double_ratio(F.col("lifetime_value"), total).alias("value_share"),
    ).orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("customer_segment").asc_nulls_last())


def top_customer_contacts(customer_value: DataFrame, n: int = 10) -> DataFrame:
    """Contact details of the ``n`` customers with the highest lifetime value."""
    return (
        customer_value.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc_nulls_last())
        .limit(n)
        .select(
            "full_name", "email", "customer_segment", "total_orders", "lifetime_value", "average_order_value"
        )
    )


def segment_purchase_stats(customer_value: DataFrame) -> DataFrame:
    """Per segment: purchasing customers, mean orders and mean lifetime value."""
    grouped = customer_value.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_orders").alias("_orders"),
        money_sum("lifetime_value").alias("_value"),
    )
    return grouped.select(
        "customer_segment",
        "customer_count",
        (count_as_decimal("_orders") / count_as_decimal("customer_count")).cast("double").alias("avg_orders"),
        (F.col("_value") / count_as_decimal("customer_count")).cast("double").alias("avg_spend"),
    ).orderBy(F.col("customer_segment").asc_nulls_last())


def category_revenue(product_performance: DataFrame) -> DataFrame:
    """Net revenue per product category, highest first."""
    return (
        product_performance.groupBy("category")
        .agg(money_sum("net_revenue").alias("net_revenue"))
        .orderBy(F.col("net_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
    )


def category_margin(product_performance: DataFrame) -> DataFrame:
    """Per category: revenue, cost and profit margin as a percentage."""
    grouped = product_performance.groupBy("category").agg(
        money_sum("net_revenue").alias("total_rev"),
        money_sum("total_cost").alias("total_cost"),
    )
    return grouped.select(
        "*",
        double_ratio((F.col("total_rev") - F.col("total_cost")) * 100, F.col("total_rev")).alias("profit_margin"),
    ).orderBy(F.col("profit_margin").desc_nulls_last(), F.col("category").asc_nulls_last())


def category_refund_leakage(product_performance: DataFrame) -> DataFrame:
    """Per category: sales, estimated refunded amount and refunded percentage of sales."""
    grouped = product_performance.groupBy("category").agg(
        money_sum("net_revenue").alias("sales"),
        money_sum("estimated_refund_amount").alias("refunded_amt"),
    )
    return grouped.select(
        "*",
        double_ratio(F.col("refunded_amt") * 100, F.col("sales")).alias("refund_pct"),
    ).orderBy(F.col("refund_pct").desc_nulls_last(), F.col("category").asc_nulls_last())


def carrier_delay_ranking(delivery_performance: DataFrame) -> DataFrame:
    """Carriers by delay rate, lowest first."""
    return delivery_performance.select("shipping_provider", "delay_rate").orderBy(
        F.col("delay_rate").asc_nulls_last(), F.col("shipping_provider").asc_nulls_last()
    )


def carrier_lead_time_ranking(delivery_performance: DataFrame) -> DataFrame:
    """Carriers by average delivery days, fastest first."""
    return delivery_performance.select("shipping_provider", "average_delivery_days").orderBy(
        F.col("average_delivery_days").asc_nulls_last(), F.col("shipping_provider").asc_nulls_last()
    )
