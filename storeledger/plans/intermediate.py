"""Intermediate metrics: per-order revenue, per-customer totals, delivery and refund metrics.

These are aggregated before they are joined to anything (aggregate-then-join),
so the joins in the star schema see one row per order or customer instead of
one row per line.  All aggregations are hash aggregations with a map-side
partial step, so a hot customer (the guest checkout account) or a hot order
id is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import count_as_decimal, money, money_sum


def int_order_revenue(stg_order_items: DataFrame) -> DataFrame:
    """Per order id of the staged lines: gross, discount, tax, net revenue and units.

    Net revenue is the sum of line totals, so it includes tax and ignores
    refunds.  Bad quantities count as they are.  Orders without lines do not
    appear; lines of unknown orders do (the NULL id is one group).
    """
    return stg_order_items.groupBy("order_id").agg(
        money_sum(F.col("quantity") * F.col("unit_price")).alias("gross_revenue"),
        money_sum("discount").alias("total_discount"),
        money_sum("tax").alias("total_tax"),
        money_sum("item_total").alias("net_revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_items"),
    )


def int_customer_orders(stg_orders: DataFrame, order_revenue: DataFrame) -> DataFrame:
    """Per customer id of the staged orders, over every status (cancelled included).

    ``total_orders`` counts distinct order ids; spend and the average's divisor
    count every staged order row, an order without lines adding 0.
    """
    revenue = order_revenue.select("order_id", "net_revenue")
    orders = stg_orders.select("customer_id", "order_id", "order_date")
    # Each customer's first row of an order id is marked where the join sorts the orders anyway, which spares the
    # hash tables of a distinct count.
    customer = F.struct("customer_id")
    earlier = F.lag(customer).over(Window.partitionBy("order_id").orderBy("customer_id"))
    orders = orders.withColumn("_counted", F.col("order_id").isNotNull() & ~earlier.eqNullSafe(customer))
    return customer_totals(orders.join(revenue, "order_id", "left"), F.count_if("_counted"))


def customer_totals(orders: DataFrame, order_ids: Column | None = None) -> DataFrame:
    """The totals of ``int_customer_orders`` from orders that have their ``net_revenue``, such as the order fact.

    ``order_ids`` counts a customer's distinct order ids, if the orders have marks that make it cheaper.
    """
    spend = F.coalesce(F.col("net_revenue"), F.lit(0).cast("decimal(18,2)"))
    totals = orders.groupBy("customer_id").agg(
        (F.count_distinct("order_id") if order_ids is None else order_ids).alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        money_sum(spend).alias("total_spend"),
        F.count(F.lit(1)).alias("_order_rows"),
    )
    return totals.select(
        "customer_id",
        "total_orders",
        "first_order_date",
        "last_order_date",
        "total_spend",
        (F.col("total_spend") / count_as_decimal("_order_rows")).cast("double").alias("average_order_value"),
    )


def int_delivery_metrics(stg_shipments: DataFrame) -> DataFrame:
    """Staged shipments plus delivery duration (days) and a 0/1 delayed flag.

    The flag ignores status: a parcel without a delivery date is not delayed.
    """
    return stg_shipments.select(
        "*",
        F.datediff("actual_delivery_date", "shipment_date").alias("delivery_duration_days"),
        F.when(F.col("actual_delivery_date") > F.col("expected_delivery_date"), 1)
        .otherwise(0)
        .alias("is_delayed"),
    )


def int_refund_metrics(stg_refunds: DataFrame) -> DataFrame:
    """Per order id of staged refunds: claims (any status), processed amount and count."""
    processed = F.col("refund_status") == "processed"
    return stg_refunds.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_refund_claims"),
        money(
            F.coalesce(F.sum(F.when(processed, F.col("refund_amount"))), F.lit(0))
        ).alias("total_refunded_amount"),
        F.count_if(F.coalesce(processed, F.lit(False))).alias("processed_refund_count"),
    )
