"""Churn prediction: features checked by hand, held-out quality checked on a sample."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from storeledger.plans.churn import FEATURES, churn_examples, customer_churn_prediction, held_out_auc, purchases
from storeledger.plans.model import ShopModel
from storeledger.sources.tables import read_raw_tables

from conftest import data_dir

ORDERS = "order_id string, customer_id string, order_date date, order_status string, net_revenue decimal(18,2)"
REFUNDS = "order_id string, refund_status string, refund_amount decimal(12,2), refund_date date"
DAY = dt.date


def _tables(spark):
    # Made-up orders of three known customers, an unknown one and nobody.
    orders = [
        ("O1", "C1", DAY(2025, 1, 1), "completed", D("10.00")),
        ("O2", "C1", DAY(2025, 3, 1), "returned", D("30.00")),
        ("O3", "C1", DAY(2025, 5, 1), "completed", D("20.00")),
        ("O4", "C2", DAY(2025, 2, 1), None, D("5.00")),
        ("O5", "C2", DAY(2025, 4, 5), "cancelled", D("7.00")),
        ("O6", "C3", None, "completed", D("5.00")),
        ("O7", "C9", DAY(2025, 2, 1), "completed", D("5.00")),
        ("O8", None, DAY(2025, 2, 1), "completed", D("5.00")),
    ]
    refunds = [
        ("O1", "processed", D("4.00"), DAY(2025, 3, 31)),
        ("O2", "processed", D("30.00"), DAY(2025, 4, 1)),
        ("O2", "pending", D("30.00"), DAY(2025, 3, 5)),
        ("O4", "processed", D("5.00"), None),
    ]
    customers = spark.createDataFrame([("C1",), ("C2",), ("C3",), (None,)], "customer_id string")
    return spark.createDataFrame(orders, ORDERS), spark.createDataFrame(refunds, REFUNDS), customers


def test_features_hold_only_what_was_known(spark):
    orders, refunds, customers = _tables(spark)
    examples = churn_examples(purchases(orders, customers), refunds, DAY(2025, 3, 31), 90)
    found = {r.customer_id: r for r in examples.collect()}
    assert set(found) == {"C1", "C2"}
    c1 = found["C1"]
    assert (c1.recency_days, c1.tenure_days, c1.orders, c1.recent_orders, c1.spend) == (30.0, 89.0, 2.0, 2.0, 40.0)
    assert (c1.refunded_share, c1.refunded_amount) == (0.5, 4.0)  # the refund of O2 came a day later
    assert (c1.label, found["C2"].label) == (0.0, 1.0)  # a cancelled order doesn't count as buying
    assert found["C2"].refunded_amount == 0.0


def test_nothing_to_learn_from(spark):
    orders, refunds, customers = _tables(spark)
    early = customer_churn_prediction(orders, refunds, customers, DAY(2025, 3, 1)).collect()
    assert {(r.customer_id, r.churn_probability, r.predicted_churn) for r in early} == {("C1", None, None), ("C2", None, None)}
    assert customer_churn_prediction(orders.limit(0), refunds, customers, DAY(2025, 3, 1)).count() == 0


def test_held_out_quality_and_scores(spark):
    model, day = ShopModel(read_raw_tables(spark, data_dir("sf0.01"))), DAY(2025, 12, 31)
    bought = purchases(model.fact_orders, model.stg_customers)
    examples = churn_examples(bought, model.fact_refunds, day - dt.timedelta(days=90)).cache()
    assert held_out_auc(examples) > 0.6  # better than chance on customers the model never saw
    scored = customer_churn_prediction(model.fact_orders, model.fact_refunds, model.stg_customers, day).cache()
    assert scored.columns == ["customer_id", *FEATURES, "churn_probability", "predicted_churn"]
    assert scored.where("churn_probability between 0 and 1").count() == scored.count()
    assert scored.count() == bought.where("order_date <= '2025-12-31'").select("customer_id").distinct().count()
