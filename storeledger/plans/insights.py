"""Answers for planning: retention, profit by month, bundles, late parcels and a sales cube.

Each function reads staged tables or facts.  Rows are summed per customer, order
or product before any join, so a guest account or a best-selling product
reaches the shuffle as a few partial sums.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import count_as_decimal, guarded_ratio, money, money_sum, rounded_ratio, zero_money

#: Labels of the sales cube, in the order in which ``grouped_by`` names them.
CUBE_LABELS = ("order_month", "category", "state", "channel")


def _sales_orders(fact_orders: DataFrame) -> DataFrame:
    status = F.col("order_status")
    return fact_orders.filter(status.isNotNull() & (status != "cancelled"))


def cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """Customers of each first-purchase month that buy again in later months, and what they spend.

    A purchase is a dated order with a customer and a status other than cancelled.
    ``months_since`` counts calendar months from the customer's first purchase.
    """
    purchases = _sales_orders(fact_orders).filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    monthly = purchases.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        money_sum("net_revenue").alias("net_revenue")
    )
    first = F.first("month").over(Window.partitionBy("customer_id").orderBy("month"))
    placed = monthly.withColumn("cohort_month", first).withColumn(
        "months_since",
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"),
    )
    active = placed.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"), money_sum("net_revenue").alias("net_revenue")
    )
    # everyone in a cohort buys in its first month
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return (
        active.withColumn("cohort_customers", size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_customers",
            "active_customers",
            rounded_ratio(count_as_decimal("active_customers"), count_as_decimal("cohort_customers"), 4).alias(
                "retention_rate"
            ),
            "net_revenue",
        )
        .orderBy("cohort_month", "months_since")
    )


def monthly_profit_statement(fact_orders: DataFrame, stg_order_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Sales, discounts, refunds, product cost and profit per month of non-cancelled orders, oldest first.

    Net revenue is what remains after discounts and processed refunds, without tax; refunds count
    in their order's month.  Undated orders make up one NULL month, put last.  A line
    without a quantity, a known product or a cost adds no cost.
    """
    costs = stg_products.groupBy("product_id").agg(F.max("cost_price").alias("cost_price"))
    order_costs = (
        stg_order_items.join(costs, "product_id")
        .groupBy("order_id")
        .agg(money_sum(F.col("quantity") * F.col("cost_price")).alias("product_cost"))
    )
    months = (
        _sales_orders(fact_orders)
        .join(order_costs, "order_id", "left")
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            money_sum("gross_revenue").alias("sales_value"),
            money_sum("total_discount").alias("discounts"),
            money_sum("refunded_amount").alias("refunds"),
            F.coalesce(money_sum("product_cost"), zero_money()).alias("product_cost"),
        )
        .withColumn("net_revenue", money(F.col("sales_value") - F.col("discounts") - F.col("refunds")))
    )
    return months.select(
        "order_month",
        "total_orders",
        "sales_value",
        "discounts",
        "refunds",
        "net_revenue",
        guarded_ratio(F.col("net_revenue"), count_as_decimal("total_orders"), 2).alias("average_order_value"),
        "product_cost",
        money(F.col("net_revenue") - F.col("product_cost")).alias("profit"),
    ).orderBy(F.col("order_month").asc_nulls_last())


def products_bought_together(fact_order_items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with the lift over buying them independently.

    An order's basket is its set of products; quantities and repeated lines don't matter.
    """
    lines = fact_order_items.filter(F.col("product_id").isNotNull())
    baskets = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    sold = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    n_baskets = baskets.agg(F.count("order_id").cast("double")).scalar()
    # pairs are read off each sorted basket, which spares a join of all baskets with themselves
    firsts = baskets.filter(F.col("order_id").isNotNull()).select("products", F.posexplode("products").alias("place", "product_a"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = (
        firsts.select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    return (
        pairs.join(sold.toDF("product_a", "orders_a"), "product_a")
        .join(sold.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together") * n_baskets / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def transit_warnings(fact_shipments: DataFrame, stg_customers: DataFrame, as_of: dt.date, days: int = 5) -> DataFrame:
    """Parcels in transit for more than ``days`` days, with whom to contact, longest first.

    Unknown customers leave name and e-mail NULL.
    """
    late = fact_shipments.withColumn("days_in_transit", F.datediff(F.lit(as_of), "shipment_date")).filter(
        (F.col("shipment_status") == "in_transit")
        & F.col("actual_delivery_date").isNull()
        & (F.col("days_in_transit") > days)
    )
    contacts = stg_customers.select(
        "customer_id", F.concat("first_name", F.lit(" "), "last_name").alias("full_name"), "email"
    )
    return (
        late.join(contacts, "customer_id", "left")
        .select(
            "shipment_id",
            "order_id",
            "shipping_provider",
            "shipment_date",
            "expected_delivery_date",
            "days_in_transit",
            "customer_id",
            "full_name",
            "email",
        )
        .orderBy(F.col("days_in_transit").desc(), F.col("shipment_id").asc_nulls_last())
    )


def sales_cube(
    fact_order_items: DataFrame, dim_products: DataFrame, stg_customers: DataFrame, dim_campaigns: DataFrame
) -> DataFrame:
    """Orders, units and revenue for every combination of month, category, state and channel, with all subtotals.

    ``grouped_by`` names the labels that a row is grouped by; the others are NULL.  An id that stands
    for several rows takes the smallest label, so no line counts twice.
    """
    label = lambda table, key, name: table.groupBy(key).agg(F.min(name).alias(name))
    lines = (
        fact_order_items.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
        .join(label(dim_products, "product_id", "category"), "product_id", "left")
        .join(label(stg_customers, "customer_id", "state"), "customer_id", "left")
        .join(label(dim_campaigns, "campaign_id", "channel"), "campaign_id", "left")
    )
    # one row per order and label set, before the cube multiplies the rows; one shuffle serves this step and the next
    orders = lines.repartition("order_id").groupBy("order_id", *CUBE_LABELS).agg(
        F.sum("quantity").alias("units"), F.sum("item_total").alias("amount")
    )
    # An order counts once for each group it is in. Its rows are brought together to mark the first one of every group,
    # so that only sums are shuffled after the rows are multiplied.
    baskets = orders.groupBy("order_id").agg(F.collect_list(F.struct(*CUBE_LABELS, "units", "amount")).alias("rows"))
    label_sets = [chosen for size in range(len(CUBE_LABELS) + 1) for chosen in combinations(CUBE_LABELS, size)]
    types = {c: orders.schema[c].dataType for c in CUBE_LABELS}
    kept = lambda chosen: lambda row: F.struct(*((row[c] if c in chosen else F.lit(None).cast(types[c])).alias(c) for c in CUBE_LABELS))
    groups = baskets.select("order_id", "rows", *(F.transform("rows", kept(chosen)).alias(f"g{k}") for k, chosen in enumerate(label_sets)))

    def placed(k: int, chosen: tuple[str, ...]) -> Column:
        first = lambda group, i: F.col("order_id").isNotNull() & (F.array_position(f"g{k}", group) == i + 1)
        row = lambda group, i: F.struct(
            F.lit(",".join(chosen)).alias("grouped_by"),
            *(group[c].alias(c) for c in CUBE_LABELS),
            first(group, i).alias("first"),
            F.col("rows")[i]["units"].alias("units"),
            F.col("rows")[i]["amount"].alias("amount"),
        )
        return F.transform(f"g{k}", row)

    cube = groups.select(F.inline(F.flatten(F.array(*(placed(k, chosen) for k, chosen in enumerate(label_sets))))))
    cube = cube.groupBy("grouped_by", *CUBE_LABELS).agg(
        F.count_if("first").alias("total_orders"), F.sum("units").alias("total_units"), money_sum("amount").alias("revenue")
    )
    return cube.filter("total_orders > 0")
