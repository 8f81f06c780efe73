"""Rows that fail a data test are set aside with the reason, and what is left passes every test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from storeledger.jobs import quarantine_build
from storeledger.plans.build import MART_TABLES
from storeledger.schemas import RAW_TABLES, raw_schema
from storeledger.sources.warehouse import MARTS, REPORTS, Warehouse

DAY = dt.date(2025, 1, 5)


def test_bad_rows_and_what_hangs_off_them_are_set_aside(spark, tmp_path):
    order = lambda number, **changes: {"order_id": number, "customer_id": "C1", "order_date": DAY, "order_status": "completed"} | changes
    line = lambda number, order_id, **changes: {
        "order_item_id": number, "order_id": order_id, "product_id": "P1", "quantity": 1, "item_total": D("5.00")} | changes
    refund = lambda number, order_id, amount: {
        "refund_id": number, "order_id": order_id, "refund_status": "processed", "refund_amount": D(amount)}
    shipment = {"shipment_id": "S1", "order_id": "O1", "shipment_status": "delivered", "shipment_date": DAY}
    # made-up rows, one fault each unless noted
    rows = {
        "customers": [{"customer_id": "C1"}, {"customer_id": "C2"}, {"customer_id": " C2"}, {"customer_id": None}],
        "products": [{"product_id": "P1"}],
        "marketing_campaigns": [{"campaign_id": "organic"}, {"campaign_id": "M1"}],
        "shop_orders": [
            order("O1", campaign_id="M1"), order("O2", customer_id="C2"), order("O3", order_date=dt.date(2026, 1, 1)),
            order("O4", order_status="on_hold", campaign_id="M9"), order("O5")],
        "order_items": [line("L1", "O1"), line("L2", "O2", quantity=0), line("L3", "O1", quantity=0), line("L4", "O5", product_id=None)],
        "payments": [{"payment_id": "Y1", "order_id": "O1", "payment_status": "success", "payment_amount": D("0.00")}],
        "shipments": [shipment, shipment | {"shipment_id": "S2", "actual_delivery_date": dt.date(2025, 1, 4)}],
        "refunds": [refund("R1", "O1", "5.00"), refund("R2", "O1", "5.01"), refund("R3", "O5", "0.01"), refund("R4", "O9", "9.00")],
    }
    for t in RAW_TABLES:
        values = [tuple(r.get(c) for c in raw_schema(t).names) for r in rows[t]]
        spark.createDataFrame(values, raw_schema(t)).write.parquet(f"{tmp_path}/{t}.parquet")
    found = sorted(map(str, (tuple(r) for r in quarantine_build(spark, str(tmp_path), dt.date(2025, 12, 31)).collect())))
    assert found == sorted(map(str, [
        ("stg_customers", "C2", "unique", "customer_id"),
        ("stg_customers", "C2", "unique", "customer_id"),
        ("stg_customers", None, "not_null", "customer_id"),
        ("stg_marketing_campaigns", "organic", "unique", "campaign_id"),
        ("stg_orders", "O2", "relationships", "customer_id"),
        ("stg_orders", "O3", "rule_order_not_future", None),
        ("stg_orders", "O4", "accepted_values", "order_status"),
        ("stg_orders", "O4", "relationships", "campaign_id"),
        ("stg_order_items", "L2", "relationships", "order_id"),  # no rule for lines of an order set aside
        ("stg_order_items", "L3", "rule_quantity_positive", None),
        ("stg_order_items", "L4", "not_null", "product_id"),
        ("stg_payments", "Y1", "rule_payment_positive", None),
        ("stg_shipments", "S1", "rule_delivered_has_date", None),
        ("stg_shipments", "S2", "rule_delivery_after_shipment", None),
        ("stg_refunds", "R2", "rule_refund_within_order", None),
        ("stg_refunds", "R3", "rule_refund_within_order", None),  # its order's only line was set aside
        ("stg_refunds", "R4", "relationships", "order_id"),
    ]))
    warehouse = Warehouse.for_source(spark, str(tmp_path), "quarantine_build")
    assert warehouse.read(REPORTS, "test_results").where("status = 'PASS'").count() == 56
    assert {r.order_id for r in warehouse.read(MARTS, "fact_orders").collect()} == {"O1", "O5"}
    assert all(warehouse.try_read(MARTS, t) is not None for t in MART_TABLES)
    assert warehouse.read("quarantine", "stg_refunds").where("refund_id = 'R2'").first().refund_amount == D("5.01")
