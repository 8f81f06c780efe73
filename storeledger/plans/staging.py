"""Staging: one cleaned row per raw key.

Every staged table is ``dedup_keep_first`` on the raw, untrimmed key followed
by string cleaning.  Ranking happens before cleaning on purpose: ids that
differ only by padding are different raw keys, both survive, and the
uniqueness tests then report the collision instead of hiding it.  Columns keep
the raw order.  Nothing is dropped besides the deduplication.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import title_case
from storeledger.operators.dedup import dedup_keep_first, dedup_repeated_keys


def stg_customers(customers: DataFrame, dedup: Callable[..., DataFrame] = dedup_keep_first) -> DataFrame:
    """Latest signup per raw customer id; e-mail lower, city/segment title, state/country upper."""
    kept = dedup(customers, ["customer_id"], "signup_date")
    t = F.trim
    return kept.select(
        t("customer_id").alias("customer_id"),
        t("first_name").alias("first_name"),
        t("last_name").alias("last_name"),
        F.lower(t("email")).alias("email"),
        F.col("signup_date"),
        title_case(t("city")).alias("city"),
        F.upper(t("state")).alias("state"),
        F.upper(t("country")).alias("country"),
        title_case(t("customer_segment")).alias("customer_segment"),
    )


def stg_products(products: DataFrame, dedup: Callable[..., DataFrame] = dedup_keep_first) -> DataFrame:
    """Highest list price per raw product id; labels title-cased, flag turned boolean."""
    kept = dedup(products, ["product_id"], "unit_price")
    t = F.trim
    flag = F.lower(t("active_flag"))
    return kept.select(
        t("product_id").alias("product_id"),
        t("product_name").alias("product_name"),
        title_case(t("category")).alias("category"),
        title_case(t("subcategory")).alias("subcategory"),
        t("brand").alias("brand"),
        F.col("unit_price"),
        F.col("cost_price"),
        F.coalesce(flag.isin("true", "active"), F.lit(False)).alias("is_active"),
    )


def stg_orders(orders: DataFrame, dedup: Callable[..., DataFrame] = dedup_keep_first) -> DataFrame:
    """Latest order date per raw order id; status lower-cased; no campaign -> ``organic``."""
    kept = dedup(orders, ["order_id"], "order_date")
    t = F.trim
    return kept.select(
        t("order_id").alias("order_id"),
        t("customer_id").alias("customer_id"),
        F.col("order_date"),
        F.lower(t("order_status")).alias("order_status"),
        F.coalesce(F.nullif(t("campaign_id"), F.lit("")), F.lit("organic")).alias("campaign_id"),
    )


def stg_order_items(order_items: DataFrame, dedup: Callable[..., DataFrame] = dedup_keep_first) -> DataFrame:
    """Highest line total per raw line id; ids trimmed; amounts untouched, bad ones included."""
    kept = dedup(order_items, ["order_item_id"], "item_total")
    t = F.trim
    return kept.select(
        t("order_item_id").alias("order_item_id"),
        t("order_id").alias("order_id"),
        t("product_id").alias("product_id"),
        "quantity",
        "unit_price",
        "discount",
        "tax",
        "item_total",
    )


def stg_payments(payments: DataFrame, dedup: Callable[..., DataFrame] = dedup_keep_first) -> DataFrame:
    """Latest payment time per raw payment id; method/status lower, currency upper."""
    kept = dedup(payments, ["payment_id"], "payment_date")
    t = F.trim
    return kept.select(
        t("payment_id").alias("payment_id"),
        t("order_id").alias("order_id"),
        F.lower(t("payment_method")).alias("payment_method"),
        F.lower(t("payment_status")).alias("payment_status"),
        F.col("payment_amount"),
        F.upper(t("currency")).alias("currency"),
        t("transaction_id").alias("transaction_id"),
        F.col("payment_date"),
    )


def stg_shipments(shipments: DataFrame, dedup: Callable[..., DataFrame] = dedup_keep_first) -> DataFrame:
    """Latest shipment date per raw shipment id; status lower-cased, carrier keeps its case."""
    kept = dedup(shipments, ["shipment_id"], "shipment_date")
    t = F.trim
    return kept.select(
        t("shipment_id").alias("shipment_id"),
        t("order_id").alias("order_id"),
        "shipment_date",
        "expected_delivery_date",
        "actual_delivery_date",
        t("shipping_provider").alias("shipping_provider"),
        F.lower(t("shipment_status")).alias("shipment_status"),
    )


def stg_refunds(refunds: DataFrame, dedup: Callable[..., DataFrame] = dedup_keep_first) -> DataFrame:
    """Latest refund date per raw refund id; reason and status lower-cased."""
    kept = dedup(refunds, ["refund_id"], "refund_date")
    t = F.trim
    return kept.select(
        t("refund_id").alias("refund_id"),
        t("order_id").alias("order_id"),
        F.lower(t("refund_reason")).alias("refund_reason"),
        F.lower(t("refund_status")).alias("refund_status"),
        "refund_amount",
        "refund_date",
    )


def stg_marketing_campaigns(campaigns: DataFrame, dedup: Callable[..., DataFrame] = dedup_keep_first) -> DataFrame:
    """Latest start per raw campaign id; channel and target segment title-cased."""
    kept = dedup(campaigns, ["campaign_id"], "start_date")
    t = F.trim
    return kept.select(
        t("campaign_id").alias("campaign_id"),
        t("campaign_name").alias("campaign_name"),
        title_case(t("channel")).alias("channel"),
        "budget",
        "start_date",
        "end_date",
        title_case(t("target_segment")).alias("target_segment"),
    )


#: Staged table name -> (raw table, staging function), in build order.
STAGING_MODELS = {
    "stg_customers": ("customers", stg_customers),
    "stg_products": ("products", stg_products),
    "stg_orders": ("shop_orders", stg_orders),
    "stg_order_items": ("order_items", stg_order_items),
    "stg_payments": ("payments", stg_payments),
    "stg_shipments": ("shipments", stg_shipments),
    "stg_refunds": ("refunds", stg_refunds),
    "stg_marketing_campaigns": ("marketing_campaigns", stg_marketing_campaigns),
}


def tables_to_store(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All staged tables, for builds that store them: repeated keys are looked up at once, and only their rows move."""
    return {name: stage(raw[table], dedup_repeated_keys) for name, (table, stage) in STAGING_MODELS.items()}
