"""Units that each product is likely to sell next month, from its monthly sales so far.

The forecast is a product's mean over its last few months. How many months is decided by the data: each
choice is tried on the months just past, and the one with the smallest squared error over all products is taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers of months that a mean may cover; 1 repeats the month before.
SPANS = (1, 2, 3, 4, 6, 9, 12)
#: On how many past months each span is tried.
TRIALS = 6


def _mean_before(offset: int, span: int) -> Column:
    """Mean units of the ``span`` months before the one that lies ``offset`` months back."""
    return sum(F.col(f"m{k}") for k in range(offset + 1, offset + span + 1)) / F.lit(float(span))


def demand_forecast(stg_products: DataFrame, stg_orders: DataFrame, stg_order_items: DataFrame, month: dt.date) -> DataFrame:
    """``product_id``, ``forecast_units`` (double) and ``actual_units`` (long) of ``month``, given by its first day.

    One row for each staged product id, sold or not. Orders without a status or date, and cancelled ones,
    don't count. Units are taken as they are, so corrections lower them; a forecast is never below 0.
    Only orders dated before the month influence the forecast.
    """
    sold = stg_orders.where("order_status <> 'cancelled' and order_id is not null").select(
        "order_id", F.expr(f"12 * (year(DATE'{month}') - year(order_date)) + month(DATE'{month}') - month(order_date)").alias("ago")
    )
    sold = sold.where(F.col("ago").between(0, TRIALS + max(SPANS)))
    units = stg_order_items.select("order_id", "product_id", "quantity").join(sold, "order_id")
    months = range(TRIALS + max(SPANS) + 1)
    by_month = units.groupBy("product_id").agg(*(F.sum(F.when(F.col("ago") == k, F.col("quantity"))).alias(f"m{k}") for k in months))
    products = stg_products.where("product_id is not null").select("product_id").distinct()
    by_month = products.join(by_month, "product_id", "left").fillna(0)

    errors = [
        F.struct(sum(F.sum(F.pow(F.col(f"m{t}") - _mean_before(t, span), F.lit(2.0))) for t in range(1, TRIALS + 1)).alias("error"), F.lit(span).alias("span"))
        for span in SPANS
    ]
    best = by_month.agg(F.array_min(F.array(*errors))["span"].alias("span")).scalar()
    forecast = F.coalesce(*(F.when(best == span, _mean_before(0, span)) for span in SPANS))
    return by_month.select("product_id", F.greatest(forecast, F.lit(0.0)).alias("forecast_units"), F.col("m0").alias("actual_units"))
