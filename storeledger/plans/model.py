"""The whole warehouse as one lazily built graph of DataFrames.

``ShopModel`` wires the model functions together: raw -> staging ->
intermediate -> star -> marts.  Each attribute is built on first use and
memoised, so a job that reads several marts shares one logical plan per
model, and Spark reuses identical shuffles inside a query.  Nothing is
computed until an action runs; the stored build (``plans.build``) writes each
layer once and rebuilds the next layer from what it stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from storeledger.plans import intermediate, marts, staging, star


class ShopModel:
    """Lazily built staging, star and mart tables over raw shop tables."""

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        stored: Mapping[str, DataFrame] | None = None,
    ):
        """``stored`` maps model names to already stored tables, used instead of rebuilding them."""
        self.raw = raw
        self.stored = dict(stored or {})
        self.spark = getattr(raw, "spark", None) or self._any_session(raw, self.stored)

    @staticmethod
    def _any_session(raw: Mapping[str, DataFrame], stored: Mapping[str, DataFrame]):
        frames = list(stored.values()) or [raw[next(iter(raw))]]
        return frames[0].sparkSession

    def _pick(self, name: str, build) -> DataFrame:
        return self.stored[name] if name in self.stored else build()

    # staging ---------------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._pick("stg_customers", lambda: staging.stg_customers(self.raw["customers"]))

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._pick("stg_products", lambda: staging.stg_products(self.raw["products"]))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._pick("stg_orders", lambda: staging.stg_orders(self.raw["shop_orders"]))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._pick("stg_order_items", lambda: staging.stg_order_items(self.raw["order_items"]))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return self._pick("stg_payments", lambda: staging.stg_payments(self.raw["payments"]))

    @cached_property
    def stg_shipments(self) -> DataFrame:
        return self._pick("stg_shipments", lambda: staging.stg_shipments(self.raw["shipments"]))

    @cached_property
    def stg_refunds(self) -> DataFrame:
        return self._pick("stg_refunds", lambda: staging.stg_refunds(self.raw["refunds"]))

    @cached_property
    def stg_marketing_campaigns(self) -> DataFrame:
        return self._pick(
            "stg_marketing_campaigns",
            lambda: staging.stg_marketing_campaigns(self.raw["marketing_campaigns"]),
        )

    # intermediate ----------------------------------------------------------
    @cached_property
    def int_order_revenue(self) -> DataFrame:
        return self._pick("int_order_revenue", lambda: intermediate.int_order_revenue(self.stg_order_items))

    @cached_property
    def int_customer_orders(self) -> DataFrame:
        return self._pick(
            "int_customer_orders",
            lambda: intermediate.int_customer_orders(self.stg_orders, self.int_order_revenue),
        )

    @cached_property
    def int_delivery_metrics(self) -> DataFrame:
        return self._pick(
            "int_delivery_metrics",
            lambda: intermediate.int_delivery_metrics(self.stg_shipments),
        )

    @cached_property
    def int_refund_metrics(self) -> DataFrame:
        return self._pick("int_refund_metrics", lambda: intermediate.int_refund_metrics(self.stg_refunds))

    # star ------------------------------------------------------------------
    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._pick(
            "dim_customers",
            lambda: star.dim_customers(self.stg_customers, self.int_customer_orders),
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._pick("dim_products", lambda: star.dim_products(self.stg_products))

    def dim_date(
        self,
        start: dt.date = star.DEFAULT_CALENDAR_START,
        end: dt.date = star.DEFAULT_CALENDAR_END,
    ) -> DataFrame:
        if "dim_date" in self.stored:
            return self.stored["dim_date"]
        return star.dim_date(self.spark, start, end)

    @cached_property
    def dim_marketing_campaigns(self) -> DataFrame:
        return self._pick(
            "dim_marketing_campaigns",
            lambda: star.dim_marketing_campaigns(self.stg_marketing_campaigns),
        )

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._pick(
            "fact_orders",
            lambda: star.fact_orders(self.stg_orders, self.int_order_revenue, self.int_refund_metrics),
        )

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._pick(
            "fact_order_items",
            lambda: star.fact_order_items(self.stg_order_items, self.stg_orders),
        )

    @cached_property
    def fact_payments(self) -> DataFrame:
        return self._pick("fact_payments", lambda: star.fact_payments(self.stg_payments, self.stg_orders))

    @cached_property
    def fact_shipments(self) -> DataFrame:
        return self._pick(
            "fact_shipments",
            lambda: star.fact_shipments(self.int_delivery_metrics, self.stg_orders),
        )

    @cached_property
    def fact_refunds(self) -> DataFrame:
        return self._pick("fact_refunds", lambda: star.fact_refunds(self.stg_refunds, self.stg_orders))

    # marts -----------------------------------------------------------------
    @cached_property
    def mart_daily_revenue(self) -> DataFrame:
        return self._pick("mart_daily_revenue", lambda: marts.mart_daily_revenue(self.fact_orders))

    @cached_property
    def mart_customer_lifetime_value(self) -> DataFrame:
        return self._pick(
            "mart_customer_lifetime_value",
            lambda: marts.mart_customer_lifetime_value(self.dim_customers),
        )

    @cached_property
    def mart_product_performance(self) -> DataFrame:
        return self._pick(
            "mart_product_performance",
            lambda: marts.mart_product_performance(self.dim_products, self.fact_order_items, self.fact_refunds),
        )

    @cached_property
    def product_performance_by_line(self) -> DataFrame:
        return self._pick(
            "product_performance_by_line",
            lambda: marts.product_performance_by_line(self.dim_products, self.fact_order_items, self.stg_refunds),
        )

    @cached_property
    def mart_refund_analysis(self) -> DataFrame:
        return self._pick(
            "mart_refund_analysis",
            lambda: marts.mart_refund_analysis(self.fact_refunds, self.fact_orders),
        )

    @cached_property
    def mart_delivery_performance(self) -> DataFrame:
        return self._pick(
            "mart_delivery_performance",
            lambda: marts.mart_delivery_performance(self.fact_shipments),
        )

    @cached_property
    def mart_campaign_performance(self) -> DataFrame:
        return self._pick(
            "mart_campaign_performance",
            lambda: marts.mart_campaign_performance(self.dim_marketing_campaigns, self.fact_orders),
        )

    def table(self, name: str) -> DataFrame:
        """Any staged, intermediate, star or mart table by name."""
        if name == "dim_date":
            return self.dim_date()
        value = getattr(self, name)
        if not isinstance(value, DataFrame):
            raise KeyError(name)
        return value
