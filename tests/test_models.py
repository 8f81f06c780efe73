"""The marts on a shop small enough to work out by hand, plus invariants on a sample."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storeledger.plans import dashboard, marts, quality, reports
from storeledger.plans.intermediate import int_customer_orders
from storeledger.plans.model import ShopModel
from storeledger.schemas import RAW_TABLES, raw_schema
from storeledger.sources.tables import read_raw_tables

from conftest import data_dir

DAY = dt.date


def _table(spark, name, rows):
    """Rows given as dicts of the columns that matter; every other column is NULL."""
    fields = raw_schema(name).fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], raw_schema(name))


@pytest.fixture(scope="module")
def tiny(spark):
    """A made-up shop: three customers, two campaigns, three products and four order rows."""
    raw = {
        "customers": [{"customer_id": c, "first_name": "A", "last_name": c} for c in ("C1", "C2", "C3")],
        "marketing_campaigns": [
            {"campaign_id": "MC1", "campaign_name": "One", "channel": "email", "budget": D("100.00")},
            {"campaign_id": "MC2", "campaign_name": "Two", "channel": "email", "budget": D("50.00")},
        ],
        "products": [
            {"product_id": "P1", "category": "toys", "unit_price": D("10.00"), "cost_price": D("4.00")},
            {"product_id": "P2", "category": "toys", "unit_price": D("20.00"), "cost_price": D("0.00")},
            {"product_id": "P3", "category": "games", "unit_price": D("5.00"), "cost_price": D("2.00")},
        ],
        "shop_orders": [
            {"order_id": "O1", "customer_id": "C1", "order_date": DAY(2024, 1, 1), "order_status": "COMPLETED",
             "campaign_id": "MC1"},
            {"order_id": "O1", "customer_id": "C1", "order_date": DAY(2023, 12, 31), "order_status": "cancelled",
             "campaign_id": "MC1"},
            {"order_id": "O2", "customer_id": "C1", "order_date": DAY(2024, 1, 1), "order_status": "completed"},
            {"order_id": "O3", "customer_id": "C2", "order_date": DAY(2024, 1, 2), "order_status": "cancelled",
             "campaign_id": "  "},
        ],
        "order_items": [
            {"order_item_id": "L1", "order_id": "O1", "product_id": "P1", "quantity": 2, "unit_price": D("10.00"),
             "discount": D("0.00"), "tax": D("1.60"), "item_total": D("21.60")},
            {"order_item_id": "L2", "order_id": "O3", "product_id": "P2", "quantity": 1, "unit_price": D("20.00"),
             "discount": D("0.00"), "tax": D("1.60"), "item_total": D("21.60")},
        ],
        "payments": [
            {"payment_id": "Y1", "order_id": "O1", "payment_method": "paypal", "payment_status": "success",
             "payment_amount": D("21.60")},
            {"payment_id": "Y2", "order_id": "O3", "payment_method": "paypal", "payment_status": "failed",
             "payment_amount": D("21.60")},
            {"payment_id": "Y3", "order_id": "O9", "payment_method": "paypal", "payment_status": "success",
             "payment_amount": D("-50.00")},
        ],
        "shipments": [
            {"shipment_id": "H1", "order_id": "O1", "shipment_date": DAY(2024, 1, 2),
             "expected_delivery_date": DAY(2024, 1, 4), "actual_delivery_date": DAY(2024, 1, 5),
             "shipping_provider": "UPS", "shipment_status": "delayed"},
            {"shipment_id": "H2", "order_id": "O2", "shipment_date": DAY(2024, 1, 2),
             "expected_delivery_date": DAY(2024, 1, 4), "shipping_provider": "UPS",
             "shipment_status": "in_transit"},
        ],
        "refunds": [
            {"refund_id": "R1", "order_id": "O1", "refund_reason": "damaged_item", "refund_status": "processed",
             "refund_amount": D("5.00")},
            {"refund_id": "R2", "order_id": "O1", "refund_reason": "damaged_item", "refund_status": "PROCESSED",
             "refund_amount": D("30.00")},
        ],
    }
    return ShopModel({name: _table(spark, name, raw[name]) for name in RAW_TABLES})


def test_daily_revenue(tiny):
    rows = tiny.mart_daily_revenue.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.order_date, r.total_orders, r.gross_revenue, r.net_revenue, r.total_items_sold) == (
        DAY(2024, 1, 1), 2, D("20.00"), D("21.60"), 2
    )
    assert r.average_order_value == D("10.80")


def values(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_customer_totals_cover_every_status(tiny):
    assert sorted(values(tiny.int_customer_orders)) == [
        ("C1", 2, DAY(2024, 1, 1), DAY(2024, 1, 1), D("21.60"), 10.8),
        ("C2", 1, DAY(2024, 1, 2), DAY(2024, 1, 2), D("21.60"), 21.6),
    ]
    rows = {r.customer_id: r for r in tiny.dim_customers.collect()}
    assert (rows["C1"].full_name, rows["C1"].lifetime_value, rows["C1"].is_repeat_customer) == ("A C1", D("21.60"), True)
    assert (rows["C3"].total_orders, rows["C3"].first_order_date, rows["C3"].lifetime_value, rows["C3"].average_order_value) == (0, None, D("0.00"), 0.0)


def test_customer_totals_count_order_ids_once_without_a_distinct_count(spark):
    day = dt.date(2024, 1, 1)
    orders = [("A", "O1"), ("A", "O1"), ("B", "O1"), ("A", "O2"), ("A", None), (None, "O2"), (None, "O2"), (None, None), ("C", None)]
    orders = spark.createDataFrame([(c, o, day) for c, o in orders], "customer_id string, order_id string, order_date date")
    revenue = spark.createDataFrame([("O1", D("2.00")), (None, D("9.00"))], "order_id string, net_revenue decimal(18,2)")
    totals = int_customer_orders(orders, revenue)
    assert {r.customer_id: (r.total_orders, r.total_spend, r.average_order_value) for r in totals.collect()} == {
        "A": (2, D("4.00"), 1.0), "B": (1, D("2.00"), 2.0), "C": (0, D("0.00"), 0.0), None: (1, D("0.00"), 0.0)}
    assert "distinct" not in totals._jdf.queryExecution().optimizedPlan().toString()


def test_facts_carry_their_order(tiny):
    first = ("C1", DAY(2024, 1, 1))
    pick = lambda df, *columns: sorted(values(df.select(*columns)), key=str)
    assert pick(tiny.fact_order_items, "order_item_id", "product_id", "campaign_id", "customer_id", "order_date", "item_total") == [
        ("L1", "P1", "MC1", *first, D("21.60")), ("L2", "P2", "organic", "C2", DAY(2024, 1, 2), D("21.60"))]
    assert pick(tiny.fact_shipments, "shipment_id", "customer_id", "order_date", "delivery_duration_days", "is_delayed") == [
        ("H1", *first, 3, 1), ("H2", *first, None, 0)]
    assert pick(tiny.fact_refunds, "refund_id", "customer_id", "order_date", "refund_status", "refund_amount") == [
        ("R1", *first, "processed", D("5.00")), ("R2", *first, "processed", D("30.00"))]


def test_category_reports_put_missing_ratios_where_each_defines_it(tiny):
    # toys: four fanned-out units of P1 for 43.20 at a cost of 16, and one of P2 for 21.60; games never sold
    products = tiny.mart_product_performance
    assert values(reports.category_profitability(products)) == [
        ("Games", 1, None, None, None, None), ("Toys", 2, 5, D("64.80"), D("48.80"), D("0.7531"))]
    assert values(reports.category_refund_rates(products)) == [
        ("Games", None, 0, None, D("0.00"), None), ("Toys", 5, 1, D("64.80"), D("43.20"), D("66.67"))]
    assert values(dashboard.category_revenue(products)) == [("Toys", D("64.80")), ("Games", None)]
    assert values(dashboard.category_margin(products)) == [
        ("Toys", D("64.80"), D("16.00"), pytest.approx(100 * 48.8 / 64.8)), ("Games", None, None, None)]
    assert values(dashboard.category_refund_leakage(products)) == [
        ("Toys", D("64.80"), D("43.20"), pytest.approx(100 * 43.2 / 64.8)), ("Games", None, D("0.00"), None)]


def test_campaign_reports_leave_organic_out(tiny):
    campaigns = tiny.mart_campaign_performance
    assert values(reports.paid_campaign_returns(campaigns)) == [
        ("One", "Email", D("100.00"), 1, D("21.60"), D("0.22")), ("Two", "Email", D("50.00"), 0, D("0.00"), D("0.00"))]
    assert values(dashboard.campaign_roi_ranking(campaigns)) == [("MC1", "One", "Email", D("0.22")), ("MC2", "Two", "Email", D("0.00"))]


def test_revenue_series_skip_cancelled_days(tiny):
    daily = tiny.mart_daily_revenue
    assert values(reports.recent_daily_revenue(daily)) == [(DAY(2024, 1, 1), 2, D("21.60"), D("10.80"), 2)]
    assert values(dashboard.daily_revenue_series(daily)) == [(DAY(2024, 1, 1), D("21.60"))]
    assert values(dashboard.monthly_revenue(daily)) == [("2024-01", D("21.60"))]


def test_segment_reports_keep_customers_without_a_segment(tiny):
    buyers = marts.buyers(tiny.dim_customers)
    assert values(dashboard.segment_revenue_share(buyers)) == [(None, D("43.20"), 1.0)]
    assert values(dashboard.segment_purchase_stats(buyers)) == [(None, 2, 1.5, pytest.approx(21.6))]
    assert values(dashboard.top_customer_contacts(buyers)) == [
        ("A C1", None, None, 2, D("21.60"), 10.8), ("A C2", None, None, 1, D("21.60"), 21.6)]


def test_counts_of_rows_and_late_orders(tiny):
    assert values(quality.rule_order_not_future(tiny.fact_orders, DAY(2024, 1, 1))) == [("O3", DAY(2024, 1, 2))]
    rows = dict((t, (raw, kept)) for t, raw, kept in values(quality.row_count_reconciliation(tiny.raw, tiny)))
    assert rows["shop_orders"] == (4, 3) and rows["payments"] == (3, 2) and rows["marketing_campaigns"] == (2, 3)
    assert set(values(quality.duplicate_key_counts(tiny))) == {
        (t, 0) for t in ("dim_customers", "dim_products", "dim_marketing_campaigns", "fact_orders")}


def test_lifetime_value_counts_cancelled_orders(tiny):
    rows = {r.customer_id: r for r in tiny.mart_customer_lifetime_value.collect()}
    assert set(rows) == {"C1", "C2"}
    assert rows["C1"].lifetime_value == rows["C2"].lifetime_value == D("21.60")
    assert rows["C1"].ltv_rank == rows["C2"].ltv_rank == 1
    assert rows["C1"].total_orders == 2 and rows["C1"].is_repeat_customer


def test_product_performance_keeps_refund_fan_out(tiny):
    rows = marts.presented("mart_product_performance", tiny.mart_product_performance).collect()
    assert rows[0].product_id == "P3" and rows[0].net_revenue is None  # unsold first
    p = {r.product_id: r for r in rows}
    assert (p["P1"].total_units_sold, p["P1"].net_revenue, p["P1"].total_cost) == (4, D("43.20"), D("16.00"))
    assert (p["P1"].order_refund_count, p["P1"].refund_rate_by_unit) == (1, D("1.0000"))
    assert (p["P2"].total_units_sold, p["P2"].net_revenue) == (1, D("21.60"))
    assert (p["P3"].order_refund_count, p["P3"].estimated_refund_amount, p["P3"].refund_rate_by_unit) == (
        0, D("0.00"), D("0.0000")
    )


def test_product_performance_by_line_has_no_fan_out(tiny):
    p = {r.product_id: r for r in tiny.product_performance_by_line.collect()}
    assert (p["P1"].total_units_sold, p["P1"].net_revenue, p["P1"].total_cost) == (2, D("21.60"), D("8.00"))
    assert (p["P1"].order_refund_count, p["P1"].refund_rate_by_unit) == (1, D("0.5000"))
    assert (p["P3"].total_units_sold, p["P3"].net_revenue, p["P3"].order_refund_count) == (0, D("0.00"), 0)


def test_refund_analysis(tiny):
    r = tiny.mart_refund_analysis.collect()[0]
    assert (r.refund_count, r.total_refund_amount, r.average_refund_amount) == (2, D("35.00"), D("17.50"))
    assert (r.total_store_sales, r.refund_to_sales_ratio) == (D("21.60"), D("1.6204"))


def test_delivery_performance(tiny):
    r = tiny.mart_delivery_performance.collect()[0]
    assert (r.total_shipments, r.completed_deliveries, r.average_delivery_days) == (2, 0, D("3.00"))
    assert (r.delayed_shipments, r.delay_rate) == (1, D("0.5000"))


def test_campaign_performance(tiny):
    c = {r.campaign_id: r for r in tiny.mart_campaign_performance.collect()}
    assert (c["MC1"].total_orders, c["MC1"].total_revenue, c["MC1"].campaign_roi) == (1, D("21.60"), D("0.22"))
    assert (c["MC2"].total_orders, c["MC2"].total_revenue, c["MC2"].campaign_roi) == (0, D("0.00"), D("0.00"))
    assert (c["organic"].total_orders, c["organic"].total_revenue, c["organic"].campaign_roi) == (
        1, D("0.00"), D("0.00")
    )


def test_payment_failures(tiny):
    r = reports.payment_failure_rates(tiny.fact_payments).collect()[0]
    assert (r.total_transactions, r.failed_transactions, r.failure_percentage) == (2, 1, D("50.00"))


def test_rules_on_staging_and_facts(tiny):
    assert [r.payment_id for r in quality.rule_payment_positive(tiny.fact_payments).collect()] == []
    staged = tiny.stg_payments.filter((F.col("payment_status") == "success") & (F.col("payment_amount") <= 0))
    assert [r.payment_id for r in staged.collect()] == ["Y3"]
    over = quality.rule_refund_within_order(tiny.fact_refunds, tiny.fact_orders).collect()
    assert [r.refund_id for r in over] == ["R2"]
    orphans = {r.check_name: r.orphan_count for r in quality.orphan_counts(tiny).collect()}
    assert orphans["payments_without_order"] == 0  # the fact already dropped Y3


def test_scorecard_grades(tiny):
    card = {r.check_name: (r.violations, r.status) for r in quality.quality_scorecard(tiny, DAY(2025, 12, 31)).collect()}
    assert len(card) == 15
    assert card["refund_over_order"] == (1, "WARNING")
    assert card["duplicate_customers"] == (0, "PASS")


def test_test_suite_has_56_tests(tiny):
    suite = quality.test_suite(tiny, DAY(2025, 12, 31)).collect()
    assert len(suite) == 56
    by_key = {(r.model, r.test, r.column_name): r for r in suite}
    assert by_key[("stg_payments", "relationships", "order_id")].failures == 1  # Y3's order does not exist
    assert by_key[("fact_refunds", "rule_refund_within_order", None)].status == "FAIL"


def test_invariants_on_sample(spark):
    model = ShopModel(read_raw_tables(spark, data_dir("sf0.01")))
    assert model.fact_orders.count() == model.stg_orders.count()
    daily_total = model.mart_daily_revenue.agg(F.sum("net_revenue")).first()[0]
    fact_total = (
        model.fact_orders.filter(F.col("order_status") != "cancelled").agg(F.sum("net_revenue")).first()[0]
    )
    assert daily_total == fact_total
