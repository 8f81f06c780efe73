"""Runnable jobs: each takes a session and a folder of raw shop tables.

Every function here reads the eight raw tables from ``source_dir`` (Parquet
files named after the tables), builds what it needs through ``ShopModel`` and
returns the result as a DataFrame.  Nothing is collected; the caller decides
whether to show, write or count the result.  Jobs that store tables (the
builds, the load, the export) write under the session's warehouse folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storeledger.plans import analysis, dashboard, insights, marts, quality, reports
from storeledger.plans.model import ShopModel
from storeledger.sources.tables import read_raw_tables

def shop_model(spark: SparkSession, source_dir: str) -> ShopModel:
    """The lazily built warehouse over the raw tables of ``source_dir``."""
    return ShopModel(read_raw_tables(spark, source_dir))


# staging -------------------------------------------------------------------


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders reduced to one row per raw order id: latest date (NULL first), unchanged."""
    from storeledger.operators.dedup import dedup_keep_first as keep_first

    return keep_first(read_raw_tables(spark, source_dir)["shop_orders"], ["order_id"], "order_date")


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers: one per raw id, latest signup, names and places normalised."""
    return shop_model(spark, source_dir).stg_customers


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products: one per raw id, highest price, labels title-cased, boolean flag."""
    return shop_model(spark, source_dir).stg_products


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders: one per raw id, latest date, status lower-cased, organic campaign."""
    return shop_model(spark, source_dir).stg_orders


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order lines: one per raw id, highest total, ids trimmed."""
    return shop_model(spark, source_dir).stg_order_items


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payments: one per raw id, latest time, method/status/currency normalised."""
    return shop_model(spark, source_dir).stg_payments


def stg_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged shipments: one per raw id, latest shipment date, status lower-cased."""
    return shop_model(spark, source_dir).stg_shipments


def stg_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged refunds: one per raw id, latest refund date, reason/status lower-cased."""
    return shop_model(spark, source_dir).stg_refunds


def stg_marketing_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged campaigns: one per raw id, latest start, channel/segment title-cased."""
    return shop_model(spark, source_dir).stg_marketing_campaigns


# intermediate --------------------------------------------------------------


def int_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order id of the staged lines: gross, discount, tax, net revenue and units."""
    return shop_model(spark, source_dir).int_order_revenue


def int_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer id of the staged orders: orders, first/last date, spend, average."""
    return shop_model(spark, source_dir).int_customer_orders


def int_delivery_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged shipments with delivery days and a 0/1 delayed flag."""
    return shop_model(spark, source_dir).int_delivery_metrics


def int_refund_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order id of the staged refunds: claims, processed amount and count."""
    return shop_model(spark, source_dir).int_refund_metrics


# star ----------------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with full name and order totals."""
    return shop_model(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with markup amount and fraction."""
    return shop_model(spark, source_dir).dim_products


def dim_marketing_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign dimension plus the organic row."""
    return shop_model(spark, source_dir).dim_marketing_campaigns


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact with revenue measures and processed refund amount."""
    return shop_model(spark, source_dir).fact_orders


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order line fact of existing orders."""
    return shop_model(spark, source_dir).fact_order_items


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment fact of existing orders."""
    return shop_model(spark, source_dir).fact_payments


def fact_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment fact with delivery metrics, of existing orders."""
    return shop_model(spark, source_dir).fact_shipments


def fact_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund fact of existing orders, every status."""
    return shop_model(spark, source_dir).fact_refunds


# marts ---------------------------------------------------------------------


def mart_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue of non-cancelled orders: orders, gross, discount, tax, net, units, average."""
    return marts.presented("mart_daily_revenue", shop_model(spark, source_dir).mart_daily_revenue)


def mart_customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with orders, dense-ranked by lifetime value."""
    return marts.presented("mart_customer_lifetime_value", shop_model(spark, source_dir).mart_customer_lifetime_value)


def mart_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product sales, cost, profit and processed-refund exposure (with the refund fan-out)."""
    return marts.presented("mart_product_performance", shop_model(spark, source_dir).mart_product_performance)


def product_performance_by_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product sales and refunded lines, each order flagged refunded once."""
    return marts.presented("product_performance_by_line", shop_model(spark, source_dir).product_performance_by_line)


def mart_refund_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunds per reason and status against store sales."""
    return marts.presented("mart_refund_analysis", shop_model(spark, source_dir).mart_refund_analysis)


def mart_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier: shipments, completions, average days, delays and delay rate."""
    return marts.presented("mart_delivery_performance", shop_model(spark, source_dir).mart_delivery_performance)


def mart_campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign (organic included): orders, revenue and revenue per budget dollar."""
    return marts.presented("mart_campaign_performance", shop_model(spark, source_dir).mart_campaign_performance)


# business reports ----------------------------------------------------------


def recent_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 30 latest order dates with sales."""
    return reports.recent_daily_revenue(shop_model(spark, source_dir).mart_daily_revenue)


def category_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: products, units, revenue, profit and margin."""
    return reports.category_profitability(shop_model(spark, source_dir).mart_product_performance)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest lifetime value."""
    return reports.top_customers(marts.buyers(shop_model(spark, source_dir).dim_customers))


def carrier_delay_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers with delay percentage, worst first."""
    return reports.carrier_delay_report(shop_model(spark, source_dir).mart_delivery_performance)


def category_refund_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: units, refunds, sales and refunded percentage of revenue."""
    return reports.category_refund_rates(shop_model(spark, source_dir).mart_product_performance)


def paid_campaign_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid campaigns by revenue with revenue per budget dollar."""
    return reports.paid_campaign_returns(shop_model(spark, source_dir).mart_campaign_performance)


def payment_failure_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment method: transactions, failures and failure percentage."""
    return reports.payment_failure_rates(shop_model(spark, source_dir).fact_payments)


def channel_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per budget dollar by marketing channel, over paid campaigns."""
    return reports.channel_roi(shop_model(spark, source_dir).mart_campaign_performance)


def delivery_delay_refund_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund rate of orders with a late shipment against on-time orders."""
    model = shop_model(spark, source_dir)
    return analysis.delivery_delay_refund_lift(model.fact_shipments, model.fact_refunds)


# planning --------------------------------------------------------------------


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-purchase month that keep buying, and what they spend."""
    return insights.cohort_retention(shop_model(spark, source_dir).fact_orders)


def monthly_profit_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, discounts, refunds, product cost and profit."""
    model = shop_model(spark, source_dir)
    return insights.monthly_profit_statement(model.fact_orders, model.stg_order_items, model.stg_products)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share an order, with their lift."""
    return insights.products_bought_together(shop_model(spark, source_dir).fact_order_items)


def transit_warnings(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Parcels in transit for over five days, with the customer's contact details."""
    model = shop_model(spark, source_dir)
    return insights.transit_warnings(model.fact_shipments, model.stg_customers, as_of or dt.date.today())


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units and revenue by month, category, state and channel, with every subtotal."""
    model = shop_model(spark, source_dir)
    return insights.sales_cube(
        model.fact_order_items, model.dim_products, model.stg_customers, model.dim_marketing_campaigns
    )


# dashboard -----------------------------------------------------------------


def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales, orders and average order value over non-cancelled orders."""
    return dashboard.sales_kpis(shop_model(spark, source_dir).fact_orders)


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of purchasing customers with more than one order."""
    return dashboard.repeat_customer_rate(marts.buyers(shop_model(spark, source_dir).dim_customers))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per calendar month."""
    return dashboard.monthly_revenue(shop_model(spark, source_dir).mart_daily_revenue)


def campaign_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and revenue share per campaign name."""
    return dashboard.campaign_revenue_share(shop_model(spark, source_dir).mart_campaign_performance)


def daily_revenue_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per sales day, oldest first."""
    return dashboard.daily_revenue_series(shop_model(spark, source_dir).mart_daily_revenue)


def campaign_roi_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid campaigns by revenue per budget dollar."""
    return dashboard.campaign_roi_ranking(shop_model(spark, source_dir).mart_campaign_performance)


def segment_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime value per customer segment and its share."""
    return dashboard.segment_revenue_share(marts.buyers(shop_model(spark, source_dir).dim_customers))


def top_customer_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact details of the ten most valuable customers."""
    return dashboard.top_customer_contacts(marts.buyers(shop_model(spark, source_dir).dim_customers))


def segment_purchase_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment: purchasing customers, mean orders and mean lifetime value."""
    return dashboard.segment_purchase_stats(marts.buyers(shop_model(spark, source_dir).dim_customers))


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per product category."""
    return dashboard.category_revenue(shop_model(spark, source_dir).mart_product_performance)


def category_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: revenue, cost and margin percentage."""
    return dashboard.category_margin(shop_model(spark, source_dir).mart_product_performance)


def category_refund_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: sales, estimated refunds and refunded percentage."""
    return dashboard.category_refund_leakage(shop_model(spark, source_dir).mart_product_performance)


def carrier_delay_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers by delay rate, lowest first."""
    return dashboard.carrier_delay_ranking(shop_model(spark, source_dir).mart_delivery_performance)


def carrier_lead_time_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers by average delivery days, fastest first."""
    return dashboard.carrier_lead_time_ranking(shop_model(spark, source_dir).mart_delivery_performance)


# data quality --------------------------------------------------------------


def rule_payment_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful payments with an amount of zero or less."""
    return quality.rule_payment_positive(shop_model(spark, source_dir).fact_payments)


def rule_quantity_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with a quantity of zero or less."""
    return quality.rule_quantity_positive(shop_model(spark, source_dir).fact_order_items)


def rule_refund_within_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed refunds above their order's net revenue."""
    model = shop_model(spark, source_dir)
    return quality.rule_refund_within_order(model.fact_refunds, model.fact_orders)


def rule_delivered_has_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered shipments without a delivery date."""
    return quality.rule_delivered_has_date(shop_model(spark, source_dir).fact_shipments)


def rule_delivery_after_shipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments delivered before they were shipped."""
    return quality.rule_delivery_after_shipment(shop_model(spark, source_dir).fact_shipments)


def rule_order_not_future(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Orders dated after the as-of day."""
    return quality.rule_order_not_future(shop_model(spark, source_dir).fact_orders, as_of or dt.date.today())


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicated key values for every declared uniqueness test."""
    return quality.check_unique_all(shop_model(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every declared not-null column."""
    return quality.check_not_null_all(shop_model(spark, source_dir))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan child rows for every declared relationship."""
    return quality.check_relationships_all(shop_model(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status values outside their accepted lists."""
    return quality.check_accepted_values_all(shop_model(spark, source_dir))


def test_suite(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """All 56 declared data tests with failures and PASS/FAIL."""
    return quality.test_suite(shop_model(spark, source_dir), as_of or dt.date.today())


def duplicate_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows minus distinct keys of the dimensions and the order fact."""
    return quality.duplicate_key_counts(shop_model(spark, source_dir))


def orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six NOT IN orphan counts between facts and their parents."""
    return quality.orphan_counts(shop_model(spark, source_dir))


def quality_scorecard(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Fifteen graded data-quality checks, stored as a report together with the row counts."""
    from storeledger.plans.staging import tables_to_store
    from storeledger.sources.warehouse import REPORTS, Warehouse

    raw, warehouse = read_raw_tables(spark, source_dir), Warehouse.for_source(spark, source_dir, "quality_scorecard")
    model = ShopModel(raw, stored=tables_to_store(raw))  # both reports read every staged table
    # one file each, so that the checks are read back in their order
    warehouse.write(quality.row_count_reconciliation(model.raw, model).coalesce(1), REPORTS, "row_count_reconciliation")
    warehouse.write(quality.quality_scorecard(model, as_of or dt.date.today()).coalesce(1), REPORTS, "quality_scorecard")
    return warehouse.read(REPORTS, "quality_scorecard")


def row_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw row counts beside their modelled tables' row counts."""
    model = shop_model(spark, source_dir)
    return quality.row_count_reconciliation(model.raw, model)


def dedup_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, kept and removed rows per raw table."""
    model = shop_model(spark, source_dir)
    return quality.dedup_audit(model.raw, model)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension, one row per day of the default range."""
    return shop_model(spark, source_dir).dim_date()


# stored builds -----------------------------------------------------------------
# These write to the session warehouse (``spark.sql.warehouse.dir``), in an
# area of their own for each source folder, and return what they stored.


def raw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the eight raw tables by column name into the raw namespace, with an ingestion log."""
    from storeledger.sources.load import folder_manifest
    from storeledger.sources.load import raw_load as load
    from storeledger.sources.warehouse import Warehouse

    warehouse = Warehouse.for_source(spark, source_dir, "raw_load")
    return load(spark, folder_manifest(source_dir), warehouse).results


def recent_ingestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen latest ingestion log rows after loading the raw tables."""
    from storeledger.sources.load import folder_manifest
    from storeledger.sources.load import raw_load as load
    from storeledger.sources.load import recent_ingestions as recent
    from storeledger.sources.warehouse import RAW, Warehouse

    warehouse = Warehouse.for_source(spark, source_dir, "recent_ingestions")
    load(spark, folder_manifest(source_dir), warehouse)
    return recent(warehouse.read(RAW, "ingestion_log"))


def _built(spark: SparkSession, source_dir: str, upto: str, job: str):
    from storeledger.plans import build
    from storeledger.sources.warehouse import Warehouse

    warehouse = Warehouse.for_source(spark, source_dir, job)
    raw = read_raw_tables(spark, source_dir)
    counts = build.staging_build(raw, warehouse)
    if upto in ("star", "marts"):
        counts = build.star_schema_build(raw, warehouse)
    if upto == "marts":
        counts = build.marts_build(raw, warehouse)
    return warehouse, counts


def staging_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the eight staged tables; one row per table with its row count."""
    return _built(spark, source_dir, "staging", "staging_build")[1]


def star_schema_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store staging, then the four dimensions and five facts; their row counts."""
    return _built(spark, source_dir, "star", "star_schema_build")[1]


def marts_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store staging, star schema and the six marts; the marts' row counts."""
    return _built(spark, source_dir, "marts", "marts_build")[1]


def mart_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the fourteen stored star and mart tables, built first if they aren't current."""
    from storeledger.plans.build import mart_row_counts as counts
    from storeledger.plans.stored_reports import current_marts

    return counts(current_marts(spark, source_dir))


def marts_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export nine stored tables as CSV folders, built first if they aren't current; rows written per table."""
    import os

    from storeledger.plans.stored_reports import current_marts
    from storeledger.sources.export import marts_export as export

    warehouse = current_marts(spark, source_dir)
    return export(warehouse, os.path.join(warehouse.root, "exports")).results


def report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store 21 reports, answered from the stored marts; these are built first if they aren't current."""
    from storeledger.plans.stored_reports import current_marts
    from storeledger.plans.stored_reports import report_refresh as refresh

    return refresh(current_marts(spark, source_dir))


def csv_landing_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the eight CSV files of a folder into the raw namespace; rows and missing values per table."""
    from storeledger.sources.landing import csv_landing_load as load
    from storeledger.sources.load import folder_manifest
    from storeledger.sources.warehouse import Warehouse

    return load(spark, folder_manifest(source_dir, "csv"), Warehouse.for_source(spark, source_dir, "csv_landing_load"))


def warehouse_build(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The daily job end to end; one row per stored table with its count and export flag."""
    from storeledger.plans.build import warehouse_build as run
    from storeledger.sources.load import folder_manifest
    from storeledger.sources.warehouse import Warehouse

    warehouse = Warehouse.for_source(spark, source_dir, "warehouse_build")
    return run(spark, folder_manifest(source_dir), warehouse, as_of=as_of or dt.date.today()).tables


def quarantine_build(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Store and export a warehouse that passes every test; one row per row set aside and test it fails."""
    from storeledger.plans.quarantine import quarantine_build as build
    from storeledger.plans.staging import tables_to_store
    from storeledger.sources.warehouse import Warehouse

    raw, warehouse = read_raw_tables(spark, source_dir), Warehouse.for_source(spark, source_dir, "quarantine_build")
    return build(raw, tables_to_store(raw), warehouse, as_of or dt.date.today())


def streaming_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue maintained by a stream over the orders, lines and refunds of ``source_dir``.

    Runs the stream until it has caught up with the files present, then
    returns the current result; a rerun resumes from the stream's checkpoint.
    """
    import os

    from storeledger.sources.tables import source_path
    from storeledger.sources.warehouse import Warehouse
    from storeledger.streaming.daily_revenue import STREAMED_TABLES, DailyRevenueStore, run_until_caught_up

    store = DailyRevenueStore(spark, Warehouse.for_source(spark, source_dir, "streaming_daily_revenue").root)
    sources = {t: source_path(source_dir, t) for t in STREAMED_TABLES}
    return run_until_caught_up(spark, sources, store)


# table operators -----------------------------------------------------------------

#: Sample size and seed of the sampling jobs.
SAMPLE_SIZE = 1000
SAMPLE_SEED = 42


def attribute_campaigns(spark: SparkSession, source_dir: str, rate: float = 0.25, seed: int = 42) -> DataFrame:
    """Attribute a seeded share of staged orders to one campaign running on the order date."""
    from storeledger.operators.attribution import attribute_campaigns as attribute

    model = shop_model(spark, source_dir)
    return attribute(model.stg_orders, model.stg_marketing_campaigns, rate, seed)


def price_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base amount, 8% tax rounded to cents and line total for every staged line."""
    from storeledger.operators.pricing import price_order_lines as price

    return price(shop_model(spark, source_dir).stg_order_items)


def sample_eligible(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly n staged orders eligible for shipment (or from all orders if too few are)."""
    from storeledger.operators.sampling import sample_eligible as sample

    return sample(shop_model(spark, source_dir).stg_orders, n, seed)


def sample_with_top_up(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly n staged orders for refunds: returned orders first, topped up with others."""
    from storeledger.operators.sampling import sample_with_top_up as sample

    return sample(shop_model(spark, source_dir).stg_orders, n, seed)


def customer_churn_prediction(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Churn probability of every purchasing customer, from purchase frequency and return history."""
    from storeledger.plans.churn import customer_churn_prediction as predict

    model = shop_model(spark, source_dir)
    return predict(model.fact_orders, model.fact_refunds, model.stg_customers, as_of or dt.date.today())


def demand_forecast(spark: SparkSession, source_dir: str, month: dt.date | None = None) -> DataFrame:
    """Units that each product is likely to sell in a month (given by its first day; default: this month)."""
    from storeledger.plans.forecast import demand_forecast as forecast

    model = shop_model(spark, source_dir)
    return forecast(model.stg_products, model.stg_orders, model.stg_order_items, month or dt.date.today().replace(day=1))


def customer_identity_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person behind every customer account, with all that person's orders and spend."""
    from storeledger.plans.identity import customer_identity_map as identities

    model = shop_model(spark, source_dir)
    return identities(model.stg_customers, model.int_customer_orders)


def last_visit_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with the campaign that last brought its customer, where none was recorded."""
    from storeledger.plans import visits
    from storeledger.sources.tables import read_visits

    model = shop_model(spark, source_dir)
    return visits.last_visit_attribution(model.stg_orders, visits.stg_visits(read_visits(spark, source_dir)), model.dim_marketing_campaigns)


def conversion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of site visits that led to an order, by campaign and channel."""
    from storeledger.plans import visits
    from storeledger.sources.tables import read_visits

    model = shop_model(spark, source_dir)
    return visits.conversion_rates(visits.stg_visits(read_visits(spark, source_dir)), model.stg_orders, model.dim_marketing_campaigns)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose successful payments differ from their net revenue, under- or overpaid."""
    model = shop_model(spark, source_dir)
    return analysis.payment_reconciliation(model.fact_orders, model.fact_payments)
