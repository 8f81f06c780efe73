"""Refreshing stored marts with a delivery, and reports that never come from marts of other data."""

from __future__ import annotations

import datetime as dt

from storeledger import jobs
from storeledger.plans import quality
from storeledger.plans.stored_reports import STORED_REPORTS, current_marts, report_refresh
from storeledger.schemas import RAW_TABLES, raw_schema
from storeledger.sources.landing import csv_landing_load
from storeledger.sources.warehouse import MARTS, REPORTS, Warehouse


def _tables(spark, rows):
    """Made-up raw tables from dicts of the columns that matter."""
    frame = lambda t: [tuple(r.get(c) for c in raw_schema(t).names) for r in rows.get(t, [])]
    return {t: spark.createDataFrame(frame(t), raw_schema(t)) for t in RAW_TABLES}


def _order(number, day, customer="C1"):
    return {"order_id": f"O{number}", "customer_id": customer, "order_date": day, "order_status": "completed"}


def test_reports_follow_the_raw_data(spark, tmp_path):
    folder, rows = str(tmp_path), {"shop_orders": [_order(1, dt.date(2024, 1, 5))]}
    for t, df in _tables(spark, rows).items():
        df.write.parquet(f"{folder}/{t}.parquet")
    orders = lambda warehouse: report_refresh(warehouse).count() == len(STORED_REPORTS) and warehouse.read(REPORTS, "sales_kpis").first()[1]
    first = current_marts(spark, folder)
    assert orders(first) == 1
    files = spark.read.parquet(first.path(MARTS, "fact_orders")).inputFiles()
    assert spark.read.parquet(current_marts(spark, folder).path(MARTS, "fact_orders")).inputFiles() == files  # not built again
    _tables(spark, {"shop_orders": [_order(2, dt.date(2024, 1, 6))]})["shop_orders"].write.mode("append").parquet(f"{folder}/shop_orders.parquet")
    assert orders(current_marts(spark, folder)) == 2


def test_scorecard_moves_no_rows_to_count_them(spark, tmp_path, monkeypatch):
    rows = {"shop_orders": [_order(n, dt.date(2024, 1, 5)) for n in (1, 1, 2, 3)], "customers": [{"customer_id": "C1"}, {"customer_id": None}]}
    for t, df in _tables(spark, rows).items():
        df.write.parquet(f"{tmp_path}/{t}.parquet")
    plans, write = {}, Warehouse.write

    def noted(self, df, namespace, table, *args):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        return write(self, df, namespace, table, *args)

    monkeypatch.setattr(Warehouse, "write", noted)
    day = dt.date(2024, 12, 31)
    card = jobs.quality_scorecard(spark, str(tmp_path), day).collect()
    assert card == quality.quality_scorecard(jobs.shop_model(spark, str(tmp_path)), day).collect()
    # rows whose key does not occur again are kept where they are, in each of the eight tables
    assert plans["row_count_reconciliation"].count("LeftAnti") >= 8
