"""A warehouse that passes every data test although the raw data has bad rows.

The declared tests are applied to the staged rows behind them. Rows that fail are stored apart, in
full and with the tests that they fail; the star schema and the marts are built from the others. Parents
are tested before their children, which see only the parents that were kept: the lines of an
order that is set aside go with it.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.operators.checks import check_unique
from storeledger.plans import quality
from storeledger.plans.build import StoredTables, marts_build, star_schema_build
from storeledger.plans.intermediate import int_order_revenue
from storeledger.plans.star import ORGANIC_CAMPAIGN
from storeledger.sources.checkpoints import checkpointed
from storeledger.sources.export import marts_export
from storeledger.sources.warehouse import REPORTS, STAGING, Warehouse

QUARANTINE = "quarantine"

#: Staged tables in the order in which they are tested, each with its id and the fact table built from it.
TESTED = {
    "stg_customers": ("customer_id", None),
    "stg_products": ("product_id", None),
    "stg_marketing_campaigns": ("campaign_id", None),
    "stg_orders": ("order_id", "fact_orders"),
    "stg_order_items": ("order_item_id", "fact_order_items"),
    "stg_payments": ("payment_id", "fact_payments"),
    "stg_shipments": ("shipment_id", "fact_shipments"),
    "stg_refunds": ("refund_id", "fact_refunds"),
}
#: Tests of a dimension or fact apply to the staged table behind it.
_STAGED = {fact: table for table, (_, fact) in TESTED.items() if fact} | {
    "dim_customers": "stg_customers",
    "dim_products": "stg_products",
    "dim_marketing_campaigns": "stg_marketing_campaigns",
}


def _tests_of(table: str, tests: list[tuple]) -> list[tuple]:
    """What follows the model's name in the tests of ``table`` and of the tables built from it, each once."""
    return list(dict.fromkeys(tuple(rest) for model, *rest in tests if _STAGED.get(model, model) == table))


def tested_rows(table: str, rows: DataFrame, kept: dict[str, DataFrame], as_of: dt.date | None = None) -> DataFrame:
    """``rows`` of a staged table with ``failed``: an array of (``test``, ``column_name``) for the tests that each fails.

    ``kept`` has the rows of the tables tested before. Rules on what belongs to an order apply only if
    that order was kept. All rows of a repeated id fail; a NULL id fails as missing only.
    """
    key, fact = TESTED[table]
    failures: list[tuple[str, str | None, Column]] = []
    repeated = check_unique(rows, key).select(F.col("value").alias(key), F.lit(True).alias("__repeated"))
    found = rows.join(repeated, key, "left")
    known_twice = F.col("__repeated").isNotNull()
    if table == "stg_marketing_campaigns":  # the campaign dimension adds a row with this id
        known_twice |= F.col(key) == ORGANIC_CAMPAIGN[0]
    failures.append(("unique", key, known_twice))
    failures += [("not_null", c, F.col(c).isNull()) for (c,) in _tests_of(table, quality.NOT_NULL_TESTS)]
    relationships = {c: (_STAGED.get(parent, parent), pk) for c, parent, pk in _tests_of(table, quality.RELATIONSHIP_TESTS)}
    for c, (parent, pk) in relationships.items():
        parents = kept[parent].select(F.col(pk).alias(c))  # a kept id is unique and not NULL
        if parent == "stg_marketing_campaigns":
            parents = parents.union(rows.sparkSession.range(1).select(F.lit(ORGANIC_CAMPAIGN[0])))
        found = found.join(parents.withColumn(f"__has_{c}", F.lit(True)), c, "left")
        failures.append(("relationships", c, F.col(c).isNotNull() & F.col(f"__has_{c}").isNull()))
    failures += [("accepted_values", c, ~F.col(c).isin(*values)) for c, values in _tests_of(table, quality.ACCEPTED_VALUES_TESTS)]
    of_kept_order = F.col("__has_order_id").isNotNull() if "order_id" in relationships else F.lit(True)
    for rule, (model, broken) in quality.ROW_RULES.items():
        if model == fact:
            failures.append((rule, None, of_kept_order & broken(as_of)))
    if table == "stg_refunds":
        paid = int_order_revenue(kept["stg_order_items"]).select("order_id", F.col("net_revenue").alias("__paid"))
        found = found.join(paid, "order_id", "left")
        too_high = (F.col("refund_status") == "processed") & (F.col("refund_amount") > F.coalesce("__paid", F.lit(0)))
        failures.append(("rule_refund_within_order", None, of_kept_order & too_high))
    tests = [
        F.when(condition, F.struct(F.lit(test).alias("test"), F.lit(column).cast("string").alias("column_name")))
        for test, column, condition in failures
    ]
    return found.select(*rows.columns, F.array_compact(F.array(*tests)).alias("failed"))


def quarantine_build(
    raw: dict[str, DataFrame], staged: dict[str, DataFrame], warehouse: Warehouse, as_of: dt.date | None = None, export_dir: str | None = None
) -> DataFrame:
    """Store and export a warehouse of the rows that pass every test; the others go to ``quarantine.<staged table>``.

    Returns ``table_name``, ``row_id``, ``test`` and ``column_name`` (NULL for rules) for each row set
    aside and each test that it fails. Nothing is exported, and an error raised, if a test still fails.
    """
    kept: dict[str, DataFrame] = {}
    for table in TESTED:
        rows = checkpointed(tested_rows(table, staged[table], kept, as_of))
        warehouse.write(rows.where("size(failed) = 0").drop("failed"), STAGING, table)
        warehouse.write(rows.where("size(failed) > 0"), QUARANTINE, table)
        kept[table] = warehouse.read(STAGING, table)
    star_schema_build(raw, warehouse)
    marts_build(raw, warehouse)
    warehouse.write(quality.test_suite(StoredTables(warehouse), as_of), REPORTS, "test_results")
    broken = warehouse.read(REPORTS, "test_results").where("status = 'FAIL'").collect()
    if broken:
        raise RuntimeError(f"tests fail on the kept rows: {', '.join(f'{r.model} {r.test} {r.column_name}' for r in broken)}")
    exported = marts_export(warehouse, export_dir or os.path.join(warehouse.root, "exports"))
    if not exported.ok:
        raise RuntimeError(f"export stopped: {exported.error}")
    apart = [
        warehouse.read(QUARANTINE, table).select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.inline("failed"))
        for table, (key, _) in TESTED.items()
    ]
    return reduce(DataFrame.unionByName, apart)
