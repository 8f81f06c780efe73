"""Demand forecasts: the span of months that fitted the past is used, and nothing later is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storeledger.plans.forecast import demand_forecast
from storeledger.plans.model import ShopModel
from storeledger.sources.tables import read_raw_tables

from conftest import data_dir


def _forecast(spark, units, later=5):
    """Forecasts of made-up sales: for each product its units by month, the last one just before December 2025."""
    orders, lines = [("O0", dt.date(2025, 12, 9), "completed"), ("OC", dt.date(2025, 11, 9), "cancelled"), ("ON", dt.date(2025, 11, 9), None)], []
    lines += [("O0", "P1", later), ("O0", "P1", None), ("OC", "P1", 1000), ("ON", "P1", 1000)]
    for product, sold in units.items():
        for ago, n in enumerate(reversed(sold)):
            number = f"{product}-{ago}"
            orders.append((number, dt.date(2025 - (ago > 10), (10 - ago) % 12 + 1, 28), "shipped"))
            lines.append((number, product, n))
    products = spark.createDataFrame([("P1",), ("P2",), ("P3",), ("P3",), (None,)], "product_id string")
    orders = spark.createDataFrame(orders, "order_id string, order_date date, order_status string")
    lines = spark.createDataFrame(lines, "order_id string, product_id string, quantity int")
    return {r.product_id: (r.forecast_units, r.actual_units) for r in demand_forecast(products, orders, lines, dt.date(2025, 12, 1)).collect()}


def test_span_follows_the_past(spark):
    growing = _forecast(spark, {"P1": [2**k for k in range(12)], "P2": [0] * 11 + [-3]})
    assert growing == {"P1": (2048.0, 5), "P2": (0.0, 0), "P3": (0.0, 0)}  # the month before is the best guess
    alternating = _forecast(spark, {"P1": [10, 20] * 10}, later=7)
    assert alternating["P1"] == (15.0, 7)
    assert _forecast(spark, {"P1": [10, 20] * 10}, later=9999)["P1"][0] == 15.0


def test_better_than_repeating_the_month_before(spark):
    model, month = ShopModel(read_raw_tables(spark, data_dir("sf0.01"))), dt.date(2025, 12, 1)
    tables = model.stg_products, model.stg_orders, model.stg_order_items
    before = demand_forecast(*tables, dt.date(2025, 11, 1)).select("product_id", F.col("actual_units").alias("before"))
    both = demand_forecast(*tables, month).join(before, "product_id")
    ours, naive = both.agg(F.sum(F.expr("pow(forecast_units - actual_units, 2)")), F.sum(F.expr("pow(before - actual_units, 2)"))).first()
    assert 0 < ours <= naive
