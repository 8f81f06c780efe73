"""People behind several accounts, and campaigns credited by the last visit, on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from storeledger.plans.identity import customer_identity_map
from storeledger.plans.visits import conversion_rates, last_visit_attribution, stg_visits
from storeledger.schemas import VISITS_DDL, ddl_schema


def test_accounts_are_joined_through_shared_addresses(spark):
    chain = [(f"A{k:03}", f"m{k + d}@x.example") for k in range(40) for d in (0, 1)]  # each shares an address with the next
    family = [(f"F{k:04}", "shared@x.example") for k in range(2000)]
    alone = [("N1", None), ("N2", None), ("E1", ""), ("E2", ""), (None, "m0@x.example")]
    customers = spark.createDataFrame(chain + family + alone, "customer_id string, email string")
    orders = spark.createDataFrame([("A003", 2, D("5.00")), ("A039", 1, D("1.50")), (None, 9, D("9.00"))], "customer_id string, total_orders long, total_spend decimal(18,2)")
    found = {r.customer_id: tuple(r)[1:] for r in customer_identity_map(customers, orders).collect()}
    expected = {f"A{k:03}": ("A000", 40, 3, D("6.50")) for k in range(40)} | {f: ("F0000", 2000, 0, D("0.00")) for f, _ in family}
    assert found == expected | {c: (c, 1, 0, D("0.00")) for c in ("N1", "N2", "E1", "E2")}


def test_last_campaign_visit_is_credited(spark):
    at = lambda day, hour=12: dt.datetime(2024, 1, day, hour)
    visits = [
        (1, " C1", at(1), "M1", None), (2, "C1", at(3), "M2", "O2"), (3, "C1", at(3), "M1 ", None), (4, "C1", at(4), "organic", None),
        (5, "C1", at(4), "unknown", None), (6, "C1", None, "M2", None), (7, None, at(1), "M1", None), (8, "C2", at(9, 23), "M2", "O5"),
        (9, "C3", at(1), "M1", None), (9, "C3", at(2), None, None), (None, "C1", at(3), "M2", None),
    ]
    orders = [("O1", "C1", 2, "organic"), ("O2", "C1", 3, "organic"), ("O3", "C1", 8, "organic"), ("O4", "C1", 8, "other"), ("O5", "C2", 9, "organic"),
              ("O6", "C2", 8, "organic"), ("O7", None, 8, "organic"), ("O8", "C1", None, "organic"), ("O9", "C3", 5, "organic"), ("O9", "C3", 5, "organic")]
    orders = spark.createDataFrame([(o, c, d and dt.date(2024, 1, d), m, "completed") for o, c, d, m in orders],
                                   "order_id string, customer_id string, order_date date, campaign_id string, order_status string")
    campaigns = spark.createDataFrame([("M1", "Email"), ("M2", "Email"), ("organic", "None")], "campaign_id string, channel string")
    staged = stg_visits(spark.createDataFrame(visits, ddl_schema(VISITS_DDL)))
    found = last_visit_attribution(orders, staged, campaigns).collect()
    assert len(found) == 10  # a repeated order stays repeated
    assert {r.order_id: r.credited_campaign_id for r in found} == {
        "O1": "M1", "O2": "M1", "O3": "M1", "O4": "other", "O5": "M2", "O6": "organic", "O7": "organic", "O8": "organic", "O9": "organic"}
    rates = {(r.channel, r.campaign_id): (r.visits, r.converted_visits, r.conversion_rate) for r in conversion_rates(staged, orders, campaigns).collect()}
    assert rates == {
        ("Email", None): (7, 2, D("0.2857")), ("Email", "M1"): (3, 0, D("0.0000")), ("Email", "M2"): (4, 2, D("0.5000")),
        ("None", None): (2, 0, D("0.0000")), ("None", "organic"): (2, 0, D("0.0000")), ("Unknown", None): (1, 0, D("0.0000")), ("Unknown", "unknown"): (1, 0, D("0.0000"))}
