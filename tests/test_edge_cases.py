"""Every job runs on empty raw tables, and the two product marts agree where they should."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from storeledger import jobs
from storeledger.plans.marts import mart_product_performance, product_performance_by_line
from storeledger.plans.model import ShopModel
from storeledger.schemas import RAW_TABLES, VISITS_DDL, ddl_schema, raw_schema
from storeledger.sources.tables import read_raw_tables

from conftest import data_dir

ALL_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "shop_model"
)


@pytest.fixture(scope="module")
def empty_source(spark):
    folder = tempfile.mkdtemp(prefix="empty-source-")
    for table in RAW_TABLES:
        spark.createDataFrame([], raw_schema(table)).write.parquet(os.path.join(folder, f"{table}.parquet"))
    spark.createDataFrame([], ddl_schema(VISITS_DDL)).write.parquet(os.path.join(folder, "visits.parquet"))
    return folder


@pytest.mark.parametrize("name", ALL_JOBS)
def test_job_runs_on_empty_tables(spark, empty_source, name):
    result = getattr(jobs, name)(spark, empty_source)
    rows = result.collect()
    fixed_rows = {
        "dim_date": 1461,
        "dim_marketing_campaigns": 1,
        "mart_campaign_performance": 1,
        "campaign_revenue_share": 1,
        "delivery_delay_refund_lift": 2,
        "sales_kpis": 1,
        "repeat_customer_rate": 1,
    }
    if name in fixed_rows:
        assert len(rows) == fixed_rows[name]


def test_empty_shop_reports(spark, empty_source):
    kpis = jobs.sales_kpis(spark, empty_source).first()
    assert kpis.total_orders == 0 and kpis.average_order_value == 0.0
    assert jobs.repeat_customer_rate(spark, empty_source).first().repeat_customer_pct is None
    suite = jobs.test_suite(spark, empty_source).collect()
    assert len(suite) == 56
    assert {r.status for r in suite if r.test != "not_null" or r.model != "dim_date"} == {"PASS"}


def test_product_marts_agree_without_double_refunds(spark):
    model = ShopModel(read_raw_tables(spark, data_dir("sf0.01")))
    doubled = (
        model.fact_refunds.filter(F.col("refund_status") == "processed")
        .groupBy("order_id")
        .count()
        .filter(F.col("count") > 1)
        .select("order_id")
    )
    # Keep only lines of orders with at most one processed refund, so nothing fans out.
    lines = model.fact_order_items.join(doubled, "order_id", "left_anti")
    fan_out = mart_product_performance(model.dim_products, lines, model.fact_refunds)
    by_line = product_performance_by_line(model.dim_products, lines, model.stg_refunds)
    sold = fan_out.filter(F.col("net_revenue").isNotNull()).select("product_id", "product_name", "net_revenue")
    same = by_line.join(sold, ["product_id", "product_name"]).filter(
        by_line["net_revenue"] != sold["net_revenue"]
    )
    assert sold.count() > 0
    assert same.count() == 0
