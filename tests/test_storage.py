"""Loads, stored builds and exports: by-name typed loads, all-or-nothing tables, reruns, round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from storeledger.plans import build
from storeledger.schemas import RAW_TABLES, raw_schema
from storeledger.sources.export import EXPORTED_TABLES, marts_export, read_export
from storeledger.sources.tables import read_raw_tables
from storeledger.sources.warehouse import MARTS, Warehouse

from conftest import canonical_rows, data_dir

LOADED_AT = dt.datetime(2025, 6, 1, 8, 30, 0)


def _fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-test-"))


def _write_csv(spark, df, folder: str) -> str:
    (
        df.coalesce(1)
        .write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    return folder


def test_stored_customers_take_their_totals_from_the_order_fact(spark, monkeypatch):
    raw, warehouse = read_raw_tables(spark, data_dir("odd")), _fresh_warehouse(spark)
    build.staging_build(raw, warehouse)
    whole = build.stored_model(raw, warehouse, upto="staging").dim_customers
    monkeypatch.setattr(build.ShopModel, "dim_customers", None)  # it would read all order lines again
    counts = {r.table_name: r.row_count for r in build.star_schema_build(raw, warehouse).collect()}
    stored = warehouse.read(MARTS, "dim_customers")
    assert list(counts) == list(build.STAR_TABLES) and counts["dim_customers"] == whole.count()
    assert canonical_rows(stored.collect()) == canonical_rows(whole.collect())


def test_stored_tables_are_compressed_well(spark):
    warehouse = _fresh_warehouse(spark)
    warehouse.write(spark.range(9), MARTS, "plain")
    warehouse.write_many({"many": spark.range(9)}, MARTS)
    for name in ("plain", "many"):
        files = os.listdir(warehouse.path(MARTS, name))
        assert [f for f in files if f.endswith(".parquet")] == [f for f in files if f.endswith(".zstd.parquet")] != []


def test_export_round_trip_and_stop_on_failure(spark):
    warehouse = _fresh_warehouse(spark)
    raw = read_raw_tables(spark, data_dir("sf0.001"))
    build.staging_build(raw, warehouse)
    build.star_schema_build(raw, warehouse)
    build.marts_build(raw, warehouse)
    out = tempfile.mkdtemp(prefix="export-")
    outcome = marts_export(warehouse, out)
    assert outcome.ok
    written = {r.table_name: r.rows_written for r in outcome.results.collect()}
    assert list(written) == list(EXPORTED_TABLES)
    for table in EXPORTED_TABLES:
        stored = warehouse.read(MARTS, table)
        back = read_export(warehouse, os.path.join(out, table), stored.schema)
        assert written[table] == stored.count()
        assert canonical_rows(back.collect()) == canonical_rows(stored.collect())
    partial = marts_export(warehouse, out, tables=("dim_products", "no_such_table", "fact_orders"))
    assert not partial.ok
    assert [r.table_name for r in partial.results.collect()] == ["dim_products"]


def _clean_subset(spark, folder: str) -> str:
    """Rows of the sample that pass every data test, written as a new source folder."""
    raw = read_raw_tables(spark, folder)
    target = tempfile.mkdtemp(prefix="clean-src-")
    statuses = ["completed", "shipped", "returned", "cancelled", "pending"]
    orders = (
        raw["shop_orders"]
        .filter(F.col("order_id").rlike("^[A-Za-z0-9-]+$") & F.col("customer_id").rlike("^[A-Za-z0-9-]+$"))
        .filter(F.col("order_status").isin(statuses) & (F.col("order_date") <= "2025-12-31"))
        .dropDuplicates(["order_id"])
    )
    customers = raw["customers"].filter(F.col("customer_id").rlike("^[A-Za-z0-9-]+$")).dropDuplicates(
        ["customer_id"]
    )
    orders = orders.join(customers.select("customer_id"), "customer_id").select(*raw["shop_orders"].columns)
    campaigns = raw["marketing_campaigns"].filter(F.col("campaign_id").isNotNull()).dropDuplicates(["campaign_id"])
    orders = orders.join(campaigns.select("campaign_id"), "campaign_id", "left_semi").unionByName(
        orders.filter(F.col("campaign_id").isNull())
    )
    products = raw["products"].filter(F.col("product_id").isNotNull()).dropDuplicates(["product_id"])
    items = (
        raw["order_items"]
        .filter(F.col("order_item_id").isNotNull() & (F.col("quantity") > 0))
        .dropDuplicates(["order_item_id"])
        .join(orders.select("order_id"), "order_id", "left_semi")
        .join(products.select("product_id"), "product_id", "left_semi")
    )
    payments = (
        raw["payments"]
        .filter(F.col("payment_id").isNotNull() & F.col("payment_status").isin("success", "failed", "pending"))
        .filter(F.col("payment_amount") > 0)
        .dropDuplicates(["payment_id"])
        .join(orders.select("order_id"), "order_id", "left_semi")
    )
    shipments = (
        raw["shipments"]
        .filter(F.col("shipment_status").isin("delivered", "in_transit", "delayed", "cancelled"))
        .filter(F.col("actual_delivery_date").isNull() | (F.col("actual_delivery_date") >= F.col("shipment_date")))
        .filter((F.col("shipment_status") != "delivered") | F.col("actual_delivery_date").isNotNull())
        .dropDuplicates(["shipment_id"])
        .join(orders.select("order_id"), "order_id", "left_semi")
    )
    refunds = (
        raw["refunds"]
        .filter(F.col("refund_id").isNotNull() & F.col("refund_status").isin("pending", "rejected"))
        .dropDuplicates(["refund_id"])
        .join(orders.select("order_id"), "order_id", "left_semi")
    )
    clean = {
        "shop_orders": orders,
        "customers": customers.withColumn("email", F.substring("email", 1, 100)),
        "marketing_campaigns": campaigns,
        "products": products.withColumn("product_name", F.substring("product_name", 1, 100)),
        "order_items": items,
        "payments": payments,
        "shipments": shipments,
        "refunds": refunds,
    }
    for name in RAW_TABLES:
        clean[name].write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_file_scans_and_materialize(spark):
    import pytest
    from pyspark.errors import PySparkException

    from storeledger.sources.files import csv_scan_inferred, csv_scan_typed, materialize

    raw = read_raw_tables(spark, data_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="scan-")
    refunds = raw["refunds"]
    path = _write_csv(spark, refunds.select(*reversed(refunds.columns)), os.path.join(work, "refunds"))
    typed = csv_scan_typed(spark, path, raw_schema("refunds"))
    assert typed.schema == raw_schema("refunds")
    assert canonical_rows(typed.collect()) == canonical_rows(refunds.collect())
    # A made-up unconvertible amount fails the typed read.
    bad = _write_csv(spark, refunds.limit(3).withColumn("refund_amount", F.lit("n/a")), os.path.join(work, "bad"))
    with pytest.raises(PySparkException):
        csv_scan_typed(spark, bad, raw_schema("refunds")).collect()
    inferred = csv_scan_inferred(spark, path)
    assert inferred.count() == refunds.count()
    assert csv_scan_inferred(spark, os.path.join(work, "absent"), optional=True) is None
    view = materialize(refunds, "refunds_view", "view")
    assert spark.table("refunds_view").count() == view.count()
    stored = materialize(refunds, "refunds_copy", "table", _fresh_warehouse(spark))
    assert canonical_rows(stored.collect()) == canonical_rows(refunds.collect())
