"""Data-quality rules, declared tests, reconciliations and the graded scorecard.

Checks report; they never remove rows.  Every function takes a ``tables``
object with a ``table(name)`` method (the lazy ``ShopModel`` or the stored
warehouse), so the same check runs on freshly built plans or on stored tables.
The test suite and the scorecard read each table once and count all its
values together; smaller reports are scalar subqueries over the checked tables.
Nothing but the counts reaches Spark's driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.operators.checks import (
    check_accepted_values,
    check_relationships,
    check_unique,
    not_in_count,
)
from storeledger.operators.tally import Counted, tally, with_figures


class Tables(Protocol):
    spark: object

    def table(self, name: str) -> DataFrame: ...


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _session(tables: Tables):
    return tables.spark


def _table_of_values(spark, columns: list[tuple[str, str]], rows: list[tuple]) -> DataFrame:
    """One small table whose cells are literals or one-value columns (scalar subqueries).

    All values are computed in one query: Spark runs the subqueries
    concurrently and shares identical scans and shuffles between them, and
    the plan stays one node per value instead of a deep union.
    """
    values, cells = [], []
    for row in rows:
        cell = []
        for (name, dtype), value in zip(columns, row):
            if isinstance(value, Column):
                alias = f"__v{len(values)}"
                values.append(value.cast(dtype).alias(alias))
                cell.append(F.col(alias).alias(name))
            else:
                cell.append(F.lit(value).cast(dtype).alias(name))
        cells.append(F.struct(*cell))
    base = spark.range(1).select(*values) if values else spark.range(1)
    return base.select(F.explode(F.array(*cells)).alias("__row")).select("__row.*")


def _count_of(df: DataFrame) -> Column:
    return _count(df, "n").scalar()


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


# ---------------------------------------------------------------------------
# Business rules (each returns the violating rows)
# ---------------------------------------------------------------------------


#: Rules that look at single rows: rule name -> (model it reads, condition of a violation on the as-of day).
ROW_RULES: dict[str, tuple[str, Callable[[dt.date | None], Column]]] = {
    "rule_payment_positive": (
        "fact_payments",
        lambda _: (F.col("payment_status") == "success") & (F.col("payment_amount") <= 0),
    ),
    "rule_quantity_positive": ("fact_order_items", lambda _: F.col("quantity") <= 0),
    "rule_delivered_has_date": (
        "fact_shipments",
        lambda _: (F.col("shipment_status") == "delivered") & F.col("actual_delivery_date").isNull(),
    ),
    "rule_delivery_after_shipment": (
        "fact_shipments",
        lambda _: F.col("actual_delivery_date") < F.col("shipment_date"),
    ),
    "rule_order_not_future": (
        "fact_orders",
        lambda as_of: F.col("order_date") > (F.lit(as_of) if as_of is not None else F.current_date()),
    ),
}


def _violations(df: DataFrame, rule: str, as_of: dt.date | None = None) -> DataFrame:
    return df.filter(ROW_RULES[rule][1](as_of))


def rule_payment_positive(fact_payments: DataFrame) -> DataFrame:
    """Successful payments whose amount is zero or negative."""
    found = _violations(fact_payments, "rule_payment_positive")
    return found.select("payment_id", "order_id", "payment_amount", "payment_status")


def rule_quantity_positive(fact_order_items: DataFrame) -> DataFrame:
    """Order lines whose quantity is zero or negative."""
    return _violations(fact_order_items, "rule_quantity_positive").select("order_item_id", "order_id", "quantity")


def rule_refund_within_order(fact_refunds: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Processed refunds larger than their order's net revenue, each refund compared alone."""
    refunds = fact_refunds.filter(F.col("refund_status") == "processed").select(
        "refund_id", "order_id", "refund_amount"
    )
    orders = fact_orders.select("order_id", "net_revenue")
    return (
        refunds.join(orders, "order_id", "inner")
        .filter(F.col("refund_amount") > F.col("net_revenue"))
        .select("refund_id", "order_id", "refund_amount", "net_revenue")
    )


def rule_delivered_has_date(fact_shipments: DataFrame) -> DataFrame:
    """Shipments marked delivered that have no delivery date."""
    found = _violations(fact_shipments, "rule_delivered_has_date")
    return found.select("shipment_id", "order_id", "shipment_status", "actual_delivery_date")


def rule_delivery_after_shipment(fact_shipments: DataFrame) -> DataFrame:
    """Shipments delivered before they were shipped (the same day passes)."""
    found = _violations(fact_shipments, "rule_delivery_after_shipment")
    return found.select("shipment_id", "shipment_date", "actual_delivery_date")


def rule_order_not_future(fact_orders: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Orders dated after ``as_of`` (default: today)."""
    return _violations(fact_orders, "rule_order_not_future", as_of).select("order_id", "order_date")


#: Every business rule and the model it is about, in the order of reports.
RULES = {
    "rule_payment_positive": "fact_payments",
    "rule_quantity_positive": "fact_order_items",
    "rule_refund_within_order": "fact_refunds",
    "rule_delivered_has_date": "fact_shipments",
    "rule_delivery_after_shipment": "fact_shipments",
    "rule_order_not_future": "fact_orders",
}


def _figures(tables: Tables, columns: list[tuple[str, Counted]], as_of: dt.date | None) -> DataFrame:
    """Count the values of model columns, and under each rule's name its violations (as rows without a value).

    Each model is read once, whatever the number of checks on it.
    """
    rules = [(model, Counted(rule, 0, F.lit(None), broken(as_of))) for rule, (model, broken) in ROW_RULES.items()]
    by_model: dict[str, list[Counted]] = {}
    for model, counted in [*columns, *rules]:
        by_model.setdefault(model, []).append(counted)
    too_high = rule_refund_within_order(tables.table("fact_refunds"), tables.table("fact_orders"))
    return tally(
        [(tables.table(model), counted) for model, counted in by_model.items()]
        + [(too_high, [Counted("rule_refund_within_order", 0, F.lit(None))])]
    )


# ---------------------------------------------------------------------------
# Declared tests
# ---------------------------------------------------------------------------

#: Columns declared unique, as (model, column).
UNIQUE_TESTS = [
    ("stg_customers", "customer_id"),
    ("stg_products", "product_id"),
    ("stg_orders", "order_id"),
    ("stg_order_items", "order_item_id"),
    ("stg_payments", "payment_id"),
    ("stg_shipments", "shipment_id"),
    ("stg_refunds", "refund_id"),
    ("stg_marketing_campaigns", "campaign_id"),
    ("dim_customers", "customer_id"),
    ("dim_products", "product_id"),
    ("dim_marketing_campaigns", "campaign_id"),
    ("dim_date", "date_day"),
    ("fact_orders", "order_id"),
]

#: Columns declared not-null, as (model, column).
NOT_NULL_TESTS = [
    ("stg_customers", "customer_id"),
    ("stg_products", "product_id"),
    ("stg_orders", "order_id"),
    ("stg_orders", "customer_id"),
    ("stg_orders", "order_status"),
    ("stg_order_items", "order_item_id"),
    ("stg_order_items", "order_id"),
    ("stg_order_items", "product_id"),
    ("stg_payments", "payment_id"),
    ("stg_payments", "order_id"),
    ("stg_payments", "payment_status"),
    ("stg_shipments", "shipment_id"),
    ("stg_shipments", "order_id"),
    ("stg_shipments", "shipment_status"),
    ("stg_refunds", "refund_id"),
    ("stg_refunds", "order_id"),
    ("stg_refunds", "refund_status"),
    ("stg_marketing_campaigns", "campaign_id"),
    ("dim_customers", "customer_id"),
    ("dim_products", "product_id"),
    ("dim_marketing_campaigns", "campaign_id"),
    ("dim_date", "date_day"),
    ("fact_orders", "order_id"),
    ("fact_orders", "customer_id"),
    ("fact_orders", "campaign_id"),
]

#: Declared foreign keys, as (child model, column, parent model, parent column).
RELATIONSHIP_TESTS = [
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_order_items", "product_id", "stg_products", "product_id"),
    ("stg_payments", "order_id", "stg_orders", "order_id"),
    ("stg_shipments", "order_id", "stg_orders", "order_id"),
    ("stg_refunds", "order_id", "stg_orders", "order_id"),
    ("fact_orders", "customer_id", "dim_customers", "customer_id"),
    ("fact_orders", "campaign_id", "dim_marketing_campaigns", "campaign_id"),
]

#: Status columns and the values they accept.
ACCEPTED_VALUES_TESTS = [
    ("stg_orders", "order_status", ("completed", "shipped", "returned", "cancelled", "pending")),
    ("stg_payments", "payment_status", ("success", "failed", "pending")),
    ("stg_shipments", "shipment_status", ("delivered", "in_transit", "delayed", "cancelled")),
    ("stg_refunds", "refund_status", ("processed", "pending", "rejected")),
]


def _labelled(df: DataFrame, model: str, column: str) -> DataFrame:
    return df.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "*")


def check_unique_all(tables: Tables) -> DataFrame:
    """Duplicated key values for every declared uniqueness test."""
    return _union(
        [
            _labelled(check_unique(tables.table(m), c), m, c).select(
                "model", "column_name", F.col("value").cast("string").alias("value"), "occurrences"
            )
            for m, c in UNIQUE_TESTS
        ]
    )


def _not_null_by_model() -> dict[str, list[str]]:
    by_model: dict[str, list[str]] = {}
    for model, col in NOT_NULL_TESTS:
        by_model.setdefault(model, []).append(col)
    return by_model


def _null_counts_by_model(tables: Tables) -> dict[tuple[str, str], Column]:
    """NULL count of every declared not-null column, one scan per model."""
    counts = {}
    for model, cols in _not_null_by_model().items():
        per_model = tables.table(model).agg(
            F.struct(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).alias("s")
        ).scalar()
        counts.update({(model, c): per_model.getField(c) for c in cols})
    return counts


def check_not_null_all(tables: Tables) -> DataFrame:
    """NULL counts of every declared not-null column; one scan per model."""
    counts = _null_counts_by_model(tables)
    return _table_of_values(
        _session(tables),
        [("model", "string"), ("column_name", "string"), ("null_rows", "bigint")],
        [(m, c, counts[(m, c)]) for m, c in NOT_NULL_TESTS],
    )


def check_relationships_all(tables: Tables) -> DataFrame:
    """Child rows whose non-NULL key has no parent, for every declared relationship."""
    return _union(
        [
            check_relationships(tables.table(child), fk, tables.table(parent), pk).select(
                F.lit(child).alias("model"), F.lit(fk).alias("column_name"), F.col(fk).alias("value")
            )
            for child, fk, parent, pk in RELATIONSHIP_TESTS
        ]
    )


def check_accepted_values_all(tables: Tables) -> DataFrame:
    """Status values outside their accepted lists, with counts."""
    return _union(
        [
            _labelled(check_accepted_values(tables.table(m), c, values), m, c)
            for m, c, values in ACCEPTED_VALUES_TESTS
        ]
    )


def _places(relationships: list[tuple[str, str, str, str]]) -> dict[tuple[str, str], tuple[str, int]]:
    """Where the values of each child column are counted: under the parent's column, on a side of their own."""
    places: dict[tuple[str, str], tuple[str, int]] = {}
    for child, fk, parent, pk in relationships:
        domain = f"{parent}.{pk}"
        places[child, fk] = domain, 1 + sum(d == domain for d, _ in places.values())
    return places


def test_suite(tables: Tables, as_of: dt.date | None = None) -> DataFrame:
    """Run all 56 declared tests: one row per test with its failures and PASS/FAIL."""
    children = _places(RELATIONSHIP_TESTS)
    accepted = {(m, c): values for m, c, values in ACCEPTED_VALUES_TESTS}
    place = lambda m, c: children.get((m, c), (f"{m}.{c}", 0))
    columns = []
    for m, c in dict.fromkeys([*UNIQUE_TESTS, *NOT_NULL_TESTS, *children, *accepted]):
        # of columns with accepted values only the others are counted
        wanted = F.col(c).isNull() | ~F.col(c).isin(*accepted[m, c]) if (m, c) in accepted else None
        columns.append((m, Counted(*place(m, c), F.col(c), wanted)))
    tests = [(m, "unique", c, f"{m}.{c}", "repeated") for m, c in UNIQUE_TESTS]
    for m, c in NOT_NULL_TESTS:
        domain, side = place(m, c)
        tests.append((m, "not_null", c, domain, f"null_{side}"))
    for (m, c), (domain, side) in children.items():
        tests.append((m, "relationships", c, domain, f"unmatched_{side}"))
    tests += [(m, "accepted_values", c, f"{m}.{c}", "keys") for m, c in accepted]
    tests += [(model, rule, None, rule, "null_0") for rule, model in RULES.items()]
    names = ("model", "test", "column_name", "domain", "measure")
    listed = _table_of_values(_session(tables), [(name, "string") for name in names], tests)
    results = with_figures(listed, _figures(tables, columns, as_of), "failures")
    return results.withColumn("status", F.when(F.col("failures") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


# ---------------------------------------------------------------------------
# Reconciliations and the scorecard
# ---------------------------------------------------------------------------

#: Raw table -> its staged table and its modelled (star) table.
RAW_TO_STAGED = {
    "marketing_campaigns": "stg_marketing_campaigns",
    "customers": "stg_customers",
    "products": "stg_products",
    "shop_orders": "stg_orders",
    "order_items": "stg_order_items",
    "payments": "stg_payments",
    "shipments": "stg_shipments",
    "refunds": "stg_refunds",
}
RAW_TO_MODELLED = {
    "marketing_campaigns": "dim_marketing_campaigns",
    "customers": "dim_customers",
    "products": "dim_products",
    "shop_orders": "fact_orders",
    "order_items": "fact_order_items",
    "payments": "fact_payments",
    "shipments": "fact_shipments",
    "refunds": "fact_refunds",
}


def _row_counts(raw: dict[str, DataFrame], tables: Tables, mapping: dict[str, str], alias: str) -> DataFrame:
    return _table_of_values(
        _session(tables),
        [("table_name", "string"), ("raw_rows", "bigint"), (alias, "bigint")],
        [(name, _count_of(raw[name]), _count_of(tables.table(target))) for name, target in mapping.items()],
    )


def row_count_reconciliation(raw: dict[str, DataFrame], tables: Tables) -> DataFrame:
    """Raw row counts beside the row counts of the modelled table built from each."""
    return _row_counts(raw, tables, RAW_TO_MODELLED, "modelled_rows")


def dedup_audit(raw: dict[str, DataFrame], tables: Tables) -> DataFrame:
    """Per raw table: raw rows, rows kept by staging, rows removed."""
    counts = _row_counts(raw, tables, RAW_TO_STAGED, "kept_rows")
    return counts.withColumn("removed_rows", F.col("raw_rows") - F.col("kept_rows"))


#: Tables whose key duplicates are counted, as (table, key).
DUPLICATE_KEY_TABLES = [
    ("dim_customers", "customer_id"),
    ("dim_products", "product_id"),
    ("dim_marketing_campaigns", "campaign_id"),
    ("fact_orders", "order_id"),
]


def _duplicate_count(df: DataFrame, key: str) -> Column:
    return df.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("d")).scalar()


def duplicate_key_counts(tables: Tables) -> DataFrame:
    """Rows minus distinct non-NULL keys; every NULL-key row adds one."""
    return _table_of_values(
        _session(tables),
        [("table_name", "string"), ("duplicate_count", "bigint")],
        [(t, _duplicate_count(tables.table(t), key)) for t, key in DUPLICATE_KEY_TABLES],
    )


#: NOT IN orphan checks, as (name, child, key, parent, parent key).
ORPHAN_CHECKS = [
    ("orders_without_customer", "fact_orders", "customer_id", "dim_customers", "customer_id"),
    ("items_without_product", "fact_order_items", "product_id", "dim_products", "product_id"),
    ("items_without_order", "fact_order_items", "order_id", "fact_orders", "order_id"),
    ("payments_without_order", "fact_payments", "order_id", "fact_orders", "order_id"),
    ("shipments_without_order", "fact_shipments", "order_id", "fact_orders", "order_id"),
    ("refunds_without_order", "fact_refunds", "order_id", "fact_orders", "order_id"),
]


def _orphan_counts(tables: Tables) -> list[tuple[str, Column]]:
    return [
        (name, not_in_count(tables.table(child), fk, tables.table(parent), pk).scalar())
        for name, child, fk, parent, pk in ORPHAN_CHECKS
    ]


def orphan_counts(tables: Tables) -> DataFrame:
    """Six ``NOT IN`` orphan counts between facts and their parents."""
    return _table_of_values(
        _session(tables), [("check_name", "string"), ("orphan_count", "bigint")], _orphan_counts(tables)
    )


#: Scorecard rule checks: check name -> rule; these three only warn.
SCORECARD_RULES = {
    "payment_not_positive": "rule_payment_positive",
    "quantity_not_positive": "rule_quantity_positive",
    "refund_over_order": "rule_refund_within_order",
    "delivered_without_date": "rule_delivered_has_date",
    "delivery_before_shipment": "rule_delivery_after_shipment",
    "order_in_future": "rule_order_not_future",
}
WARNING_CHECKS = ("payment_not_positive", "quantity_not_positive", "refund_over_order")


def quality_scorecard(tables: Tables, as_of: dt.date | None = None) -> DataFrame:
    """Fifteen graded checks: PASS at zero, else WARNING for three rules and FAIL for the rest."""
    names = {"dim_customers": "customers", "dim_products": "products", "dim_marketing_campaigns": "campaigns"}
    keys = [(t, key) for t, key in DUPLICATE_KEY_TABLES if t in names]
    children = _places([orphan_check[1:] for orphan_check in ORPHAN_CHECKS])
    parents = dict.fromkeys([*keys, *((parent, pk) for *_, parent, pk in ORPHAN_CHECKS)])
    columns = [(t, Counted(f"{t}.{key}", 0, F.col(key))) for t, key in parents]
    columns += [(t, Counted(*place, F.col(fk))) for (t, fk), place in children.items()]
    rows = [(f"duplicate_{names[t]}", f"{t}.{key}", "surplus") for t, key in keys]
    for name, child, fk, *_ in ORPHAN_CHECKS:
        domain, side = children[child, fk]
        rows.append((name, domain, f"not_in_{side}"))
    rows += [(check, rule, "null_0") for check, rule in SCORECARD_RULES.items()]
    listed = _table_of_values(_session(tables), [(name, "string") for name in ("check_name", "domain", "measure")], rows)
    checks = with_figures(listed, _figures(tables, columns, as_of), "violations")
    return checks.withColumn(
        "status",
        F.when(F.col("violations") == 0, F.lit("PASS"))
        .when(F.col("check_name").isin(*WARNING_CHECKS), F.lit("WARNING"))
        .otherwise(F.lit("FAIL")),
    )
