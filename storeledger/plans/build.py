"""Stored builds: staging, star schema, marts and the daily end-to-end job.

Each layer is written once to the warehouse (its independent tables side by
side) and the next layer is built from what was stored, so a dimension read by six models is computed once, every
layer cuts the lineage of the next, and a rerun over the same raw tables
rewrites identical tables.  Data tests run on the stored tables before any
export, and a failed load or test marks the run failed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.plans import quality, star
from storeledger.plans.intermediate import customer_totals
from storeledger.plans.model import ShopModel
from storeledger.plans.staging import STAGING_MODELS, tables_to_store
from storeledger.schemas import RAW_TABLES, ddl_schema
from storeledger.sources.export import EXPORTED_TABLES, marts_export
from storeledger.sources.load import LoadSpec, raw_load, read_loaded_raw
from storeledger.sources.warehouse import MARTS, REPORTS, STAGING, Warehouse

STAR_TABLES = (
    "dim_customers",
    "dim_products",
    "dim_date",
    "dim_marketing_campaigns",
    "fact_orders",
    "fact_order_items",
    "fact_payments",
    "fact_shipments",
    "fact_refunds",
)
MART_TABLES = (
    "mart_daily_revenue",
    "mart_customer_lifetime_value",
    "mart_product_performance",
    "mart_refund_analysis",
    "mart_delivery_performance",
    "mart_campaign_performance",
)
#: The fourteen stored star and mart tables that are counted (all but the calendar).
COUNTED_TABLES = tuple(t for t in STAR_TABLES if t != "dim_date") + MART_TABLES

#: The history of runs of the daily job.
RUNS_DDL = "run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, outcome string, message string"
_COUNTS = "table_name string, row_count bigint"


def _counts_frame(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, ddl_schema(_COUNTS))


def stored_model(raw: dict[str, DataFrame], warehouse: Warehouse, upto: str) -> ShopModel:
    """A model whose staged (and, for ``upto='marts'``, star) tables come from storage."""
    stored = {name: warehouse.read(STAGING, name) for name in STAGING_MODELS}
    if upto == "marts":
        stored.update({name: warehouse.read(MARTS, name) for name in STAR_TABLES})
    return ShopModel(raw, stored=stored)


class StoredTables:
    """Stored staging, star and mart tables by model name (for the data tests)."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def table(self, name: str) -> DataFrame:
        namespace = STAGING if name.startswith("stg_") else MARTS
        return self.warehouse.read(namespace, name)


def staging_build(raw: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Store the eight staged tables; returns (table_name, row_count)."""
    counts = warehouse.write_many(tables_to_store(raw), STAGING)
    return _counts_frame(warehouse.spark, list(counts.items()))


def star_schema_build(
    raw: dict[str, DataFrame],
    warehouse: Warehouse,
    calendar: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Store the four dimensions and five facts, built from the stored staged tables.

    Customers come last: their totals are read from the stored order fact, not from the order lines again.
    """
    model = stored_model(raw, warehouse, upto="staging")
    frames = {
        name: model.dim_date(*calendar) if (name == "dim_date" and calendar) else model.table(name)
        for name in STAR_TABLES
        if name != "dim_customers"
    }
    counts = warehouse.write_many(frames, MARTS)
    customers = star.dim_customers(model.stg_customers, customer_totals(warehouse.read(MARTS, "fact_orders")))
    counts["dim_customers"] = warehouse.write(customers, MARTS, "dim_customers")
    return _counts_frame(warehouse.spark, [(name, counts[name]) for name in STAR_TABLES])


def marts_build(raw: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Store the six reporting marts, built from the stored star schema."""
    model = stored_model(raw, warehouse, upto="marts")
    counts = warehouse.write_many({name: model.table(name) for name in MART_TABLES}, MARTS)
    return _counts_frame(warehouse.spark, list(counts.items()))


def mart_row_counts(warehouse: Warehouse) -> DataFrame:
    """Row counts of the fourteen stored tables; NULL (not built) where a table is missing."""
    spark = warehouse.spark
    frames = []
    for name in COUNTED_TABLES:
        try:
            rows = warehouse.read(MARTS, name).count()
        except Exception:  # missing or unreadable: only this table has no count
            rows = None
        frames.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit(rows).cast("bigint").alias("row_count")))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result.withColumn("built", F.col("row_count").isNotNull())


@dataclass(frozen=True)
class BuildOutcome:
    """What the daily job did: per-table results and whether the run succeeded."""

    tables: DataFrame
    ok: bool
    load_ok: bool
    tests_ok: bool
    exported: bool
    message: str


def warehouse_build(
    spark: SparkSession,
    manifest: list[LoadSpec],
    warehouse: Warehouse,
    export_dir: str | None = None,
    as_of: dt.date | None = None,
    loaded_at: dt.datetime | None = None,
) -> BuildOutcome:
    """The daily job: load, stage, model, test, and export plus report only when every test passes.

    How the run ended is added to ``reports.runs``, also if it stops with an error.

    A raw table that failed to load is stored empty and everything after it
    sees no rows.  Rerunning after a stop at any step rebuilds every layer in
    full and gives the same tables.
    """
    started = dt.datetime.now().replace(microsecond=0)
    try:
        outcome = _build(spark, manifest, warehouse, export_dir, as_of, loaded_at)
    except Exception as exc:
        record_run(warehouse, started, False, f"{type(exc).__name__}: {exc}")
        raise
    record_run(warehouse, started, outcome.ok, outcome.message)
    return outcome


def record_run(warehouse: Warehouse, started: dt.datetime, ok: bool, message: str) -> None:
    """Add one row to the history of runs: its id, start and end, ``SUCCESS`` or ``FAILED``, and why."""
    ended = dt.datetime.now().replace(microsecond=0)
    row = (uuid.uuid4().hex, started, ended, "SUCCESS" if ok else "FAILED", message)
    warehouse.write(warehouse.spark.createDataFrame([row], ddl_schema(RUNS_DDL)), REPORTS, "runs", mode="append")


def last_run_failed(warehouse: Warehouse) -> bool:
    """Whether the latest recorded run of the daily job failed."""
    latest = warehouse.read(REPORTS, "runs").orderBy(F.desc("ended_at"), F.desc("started_at")).first()
    return latest.outcome == "FAILED"


def _build(
    spark: SparkSession,
    manifest: list[LoadSpec],
    warehouse: Warehouse,
    export_dir: str | None,
    as_of: dt.date | None,
    loaded_at: dt.datetime | None,
) -> BuildOutcome:
    load = raw_load(spark, manifest, warehouse, loaded_at=loaded_at)
    raw = read_loaded_raw(warehouse)
    staging_build(raw, warehouse)
    star_counts = star_schema_build(raw, warehouse).collect()
    mart_counts = marts_build(raw, warehouse).collect()

    tests = quality.test_suite(StoredTables(warehouse), as_of)
    test_rows = warehouse.write(tests, REPORTS, "test_results")
    failures = warehouse.read(REPORTS, "test_results").filter(F.col("status") == "FAIL").count()
    tests_ok = failures == 0

    exported: set[str] = set()
    message = f"{failures} of {test_rows} data tests failed" if not tests_ok else "all data tests passed"
    if tests_ok:
        export_dir = export_dir or os.path.join(warehouse.root, "exports")
        outcome = marts_export(warehouse, export_dir)
        exported = {r.table_name for r in outcome.results.collect()}
        if outcome.ok:
            write_quality_report(warehouse, raw, as_of)
        else:
            message = f"export stopped: {outcome.error}"
    rows = [(r.table_name, r.row_count, r.table_name in exported) for r in star_counts + mart_counts]
    tables = spark.createDataFrame(rows, ddl_schema("table_name string, row_count bigint, exported boolean"))
    ok = load.ok and tests_ok and exported == set(EXPORTED_TABLES)
    if not load.ok:
        message = "a raw table failed to load; " + message
    return BuildOutcome(tables, ok, load.ok, tests_ok, bool(exported), message)


def write_quality_report(warehouse: Warehouse, raw: dict[str, DataFrame], as_of: dt.date | None) -> None:
    """Store the graded scorecard and the row counts it is read with."""
    tables = StoredTables(warehouse)
    warehouse.write(quality.quality_scorecard(tables, as_of), REPORTS, "quality_scorecard")
    warehouse.write(quality.row_count_reconciliation(raw, tables), REPORTS, "row_count_reconciliation")
    warehouse.write(mart_row_counts(warehouse), REPORTS, "mart_row_counts")


__all__ = [
    "COUNTED_TABLES",
    "MART_TABLES",
    "RAW_TABLES",
    "STAR_TABLES",
    "BuildOutcome",
    "StoredTables",
    "mart_row_counts",
    "marts_build",
    "staging_build",
    "star_schema_build",
    "warehouse_build",
    "write_quality_report",
]
