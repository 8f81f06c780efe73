"""Reports from stored star and mart tables, which are rebuilt first if the raw data has changed since.

A fingerprint of the raw files (names, sizes and times of change) is stored when a build has ended. It is
taken off before a build starts, so neither an unfinished build nor one of other data passes as current.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.plans import dashboard, marts, reports
from storeledger.plans.build import marts_build, staging_build, star_schema_build
from storeledger.schemas import RAW_TABLES, ddl_schema
from storeledger.sources.tables import read_raw_tables
from storeledger.sources.warehouse import MARTS, REPORTS, Warehouse

_MARK = "built_from"


def _of_buyers(report: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    return lambda customers: report(marts.buyers(customers))


#: Report name -> (stored table it is read from, report function).
STORED_REPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "recent_daily_revenue": ("mart_daily_revenue", reports.recent_daily_revenue),
    "category_profitability": ("mart_product_performance", reports.category_profitability),
    "top_customers": ("dim_customers", _of_buyers(reports.top_customers)),
    "carrier_delay_report": ("mart_delivery_performance", reports.carrier_delay_report),
    "category_refund_rates": ("mart_product_performance", reports.category_refund_rates),
    "paid_campaign_returns": ("mart_campaign_performance", reports.paid_campaign_returns),
    "payment_failure_rates": ("fact_payments", reports.payment_failure_rates),
    "sales_kpis": ("fact_orders", dashboard.sales_kpis),
    "repeat_customer_rate": ("dim_customers", _of_buyers(dashboard.repeat_customer_rate)),
    "monthly_revenue": ("mart_daily_revenue", dashboard.monthly_revenue),
    "campaign_revenue_share": ("mart_campaign_performance", dashboard.campaign_revenue_share),
    "daily_revenue_series": ("mart_daily_revenue", dashboard.daily_revenue_series),
    "campaign_roi_ranking": ("mart_campaign_performance", dashboard.campaign_roi_ranking),
    "segment_revenue_share": ("dim_customers", _of_buyers(dashboard.segment_revenue_share)),
    "top_customer_contacts": ("dim_customers", _of_buyers(dashboard.top_customer_contacts)),
    "segment_purchase_stats": ("dim_customers", _of_buyers(dashboard.segment_purchase_stats)),
    "category_revenue": ("mart_product_performance", dashboard.category_revenue),
    "category_margin": ("mart_product_performance", dashboard.category_margin),
    "category_refund_leakage": ("mart_product_performance", dashboard.category_refund_leakage),
    "carrier_delay_ranking": ("mart_delivery_performance", dashboard.carrier_delay_ranking),
    "carrier_lead_time_ranking": ("mart_delivery_performance", dashboard.carrier_lead_time_ranking),
}


def raw_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """A text that changes with any raw file of the folder; the files' content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "[!_.]*")
    files = files.load([f"{source_dir}/{table}.*" for table in RAW_TABLES]).select("path", "length", "modificationTime")
    row_hash = F.xxhash64("path", "length", "modificationTime")
    return "-".join(map(str, files.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)")), F.bit_xor(row_hash)).first()))


def current_marts(spark: SparkSession, source_dir: str) -> Warehouse:
    """The stored star and mart tables of a folder, built first unless they belong to its present files."""
    warehouse = Warehouse.for_source(spark, source_dir, "marts")
    fingerprint = raw_fingerprint(spark, source_dir)
    mark = warehouse.try_read(REPORTS, _MARK)
    if mark is None or [r.fingerprint for r in mark.collect()] != [fingerprint]:
        sign = lambda text: warehouse.write(spark.createDataFrame([(text,)], ddl_schema("fingerprint string")), REPORTS, _MARK)
        sign("unfinished")
        raw = read_raw_tables(spark, source_dir)
        staging_build(raw, warehouse)
        star_schema_build(raw, warehouse)
        marts_build(raw, warehouse)
        sign(fingerprint)
    return warehouse


def report_refresh(warehouse: Warehouse) -> DataFrame:
    """Answer every report from the stored tables and store it under its name; returns ``report_name`` and ``row_count``."""
    answers = {name: report(warehouse.read(MARTS, table)) for name, (table, report) in STORED_REPORTS.items()}
    counts = warehouse.write_many(answers, REPORTS)
    return warehouse.spark.createDataFrame(list(counts.items()), ddl_schema("report_name string, row_count bigint"))
