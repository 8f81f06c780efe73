"""Analyses across facts: how operational events relate to outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_delay_refund_lift(fact_shipments: DataFrame, fact_refunds: DataFrame) -> DataFrame:
    """Refund rate of orders with a late shipment against orders without one.

    Each shipped order (distinct non-NULL id) is delayed if any of its
    shipments is late, and refunded if it has any refund row.  Returns two
    rows (``is_delayed`` 0 and 1) with the refund rate and its lift over the
    on-time group.  Orders are reduced to one row each before the join, so the
    join is one-to-one on the order id.
    """
    spark = fact_shipments.sparkSession
    shipped = (
        fact_shipments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max("is_delayed").alias("is_delayed"))
    )
    refunded = (
        fact_refunds.filter(F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
        .withColumn("refunded", F.lit(1))
    )
    groups = (
        shipped.join(refunded, "order_id", "left")
        .groupBy("is_delayed")
        .agg(
            F.count(F.lit(1)).alias("shipped_orders"),
            F.count("refunded").alias("refunded_orders"),
        )
    )
    both = spark.createDataFrame([(0,), (1,)], "is_delayed int").join(groups, "is_delayed", "left")
    shipped_n = F.coalesce(F.col("shipped_orders"), F.lit(0).cast("bigint"))
    refunded_n = F.coalesce(F.col("refunded_orders"), F.lit(0).cast("bigint"))
    with_rate = both.select(
        "is_delayed",
        shipped_n.alias("shipped_orders"),
        refunded_n.alias("refunded_orders"),
        F.when(shipped_n > 0, refunded_n.cast("double") / shipped_n.cast("double")).alias("refund_rate"),
    )
    base = with_rate.filter(F.col("is_delayed") == 0).select("refund_rate").scalar()
    return with_rate.select(
        "is_delayed",
        "shipped_orders",
        "refunded_orders",
        "refund_rate",
        F.when(base > 0, F.col("refund_rate") / base).alias("lift"),
    ).orderBy("is_delayed")


def payment_reconciliation(fact_orders: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Orders whose successful payments do not add up to their net revenue.

    Payments are summed per order first (successful amounts, and counts of
    successful and failed attempts), then joined to the order fact, so the
    join is one row per order.  One row per order row with a difference:
    order_id, order_status, net_revenue, paid_amount (0.00 without a
    successful payment), difference = paid - net revenue, the attempt counts,
    and ``reconciliation`` 'underpaid' or 'overpaid'.  Cancelled orders are
    included: a cancelled order that was charged shows up as overpaid.
    """
    per_order = fact_payments.groupBy("order_id").agg(
        F.sum(F.when(F.col("payment_status") == "success", F.col("payment_amount"))).alias("paid"),
        F.count_if(F.coalesce(F.col("payment_status") == "success", F.lit(False))).alias("successful_payments"),
        F.count_if(F.coalesce(F.col("payment_status") == "failed", F.lit(False))).alias("failed_payments"),
    )
    joined = fact_orders.select("order_id", "order_status", "net_revenue").join(per_order, "order_id", "left")
    paid = F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(18,2)")
    difference = (paid - F.col("net_revenue")).cast("decimal(18,2)")
    return joined.select(
        "order_id",
        "order_status",
        "net_revenue",
        paid.alias("paid_amount"),
        difference.alias("difference"),
        F.coalesce(F.col("successful_payments"), F.lit(0).cast("bigint")).alias("successful_payments"),
        F.coalesce(F.col("failed_payments"), F.lit(0).cast("bigint")).alias("failed_payments"),
        F.when(difference < 0, F.lit("underpaid")).otherwise(F.lit("overpaid")).alias("reconciliation"),
    ).filter(F.col("difference") != 0)
