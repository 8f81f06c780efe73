"""Planning answers on rows made up for these tests, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F
from storeledger.plans import insights, reports
from storeledger.sources.export import export_csv, read_csv_export

DAY = dt.date


def _orders(spark, rows):
    return spark.createDataFrame(
        [(o, c, d, s, D(g), D(x), D(n), D(r)) for o, c, d, s, g, x, n, r in rows],
        "order_id string, customer_id string, order_date date, order_status string, gross_revenue decimal(18,2), "
        "total_discount decimal(18,2), net_revenue decimal(18,2), refunded_amount decimal(18,2)",
    )


ORDERS = [
    ("O1", "C1", DAY(2023, 12, 30), "completed", 10, 1, 10, 0),
    ("O2", "C1", DAY(2024, 2, 1), "shipped", 20, 0, 21, 5),
    ("O3", "C2", DAY(2023, 12, 1), "completed", 5, 0, 5, 0),
    ("O4", "C2", DAY(2024, 1, 1), "cancelled", 50, 0, 50, 0),
    ("O5", None, DAY(2024, 2, 3), "completed", 7, 0, 7, 0),
    ("O6", "C3", None, "completed", 8, 0, 8, 0),
    ("O7", "C3", DAY(2024, 2, 9), None, 9, 0, 9, 0),
]


def test_cohort_retention(spark):
    rows = insights.cohort_retention(_orders(spark, ORDERS)).collect()
    assert [tuple(r) for r in rows] == [
        (DAY(2023, 12, 1), 0, 2, 2, D("1.0000"), D("15.00")),
        (DAY(2023, 12, 1), 2, 2, 1, D("0.5000"), D("21.00")),
    ]


def test_monthly_profit_statement(spark):
    items = spark.createDataFrame(
        [("O1", "P1", 2), ("O1", "P9", 1), ("O2", "P1", None), ("O2", "P2", 3)], "order_id string, product_id string, quantity int"
    )
    products = spark.createDataFrame(
        [("P1", D("1.50")), ("P1", D("2.00")), ("P2", D("0.10"))], "product_id string, cost_price decimal(12,2)"
    )
    rows = insights.monthly_profit_statement(_orders(spark, ORDERS), items, products).collect()
    assert [tuple(r) for r in rows] == [
        ("2023-12", 2, D(15), D(1), D(0), D(14), D(7), D(4), D(10)),
        ("2024-02", 2, D(27), D(0), D(5), D(22), D(11), D("0.30"), D("21.70")),
        (None, 1, D(8), D(0), D(0), D(8), D(8), D(0), D(8)),
    ]


def test_products_bought_together(spark):
    lines = [("O1", "A"), ("O1", "A"), ("O1", "B"), ("O2", "B"), ("O2", "A"), ("O3", "A"), ("O3", None), ("O4", "C"), ("O5", None)]
    rows = insights.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string")).collect()
    assert [tuple(r) for r in rows] == [("A", "B", 2, 3, 2, 2 * 4 / 6)]


def test_products_bought_together_reads_pairs_off_each_basket(spark):
    lines = [("O1", "C"), ("O1", "A"), ("O1", "B"), ("O2", "B"), ("O2", "C"), (None, "A"), (None, "B")]
    pairs = insights.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string"))
    assert sorted(tuple(r)[:5] for r in pairs.collect()) == [("A", "B", 1, 2, 3), ("A", "C", 1, 2, 2), ("B", "C", 2, 3, 2)]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 2  # only the two that add each product's orders


def test_transit_warnings(spark):
    parcels = spark.createDataFrame(
        [
            ("H1", "C1", DAY(2024, 1, 1), None, "in_transit"),
            ("H2", "C1", DAY(2024, 1, 5), None, "in_transit"),  # exactly five days
            ("H3", "C9", DAY(2024, 1, 4), None, "in_transit"),
            ("H4", "C1", DAY(2024, 1, 1), DAY(2024, 1, 3), "in_transit"),
            ("H5", "C1", None, None, "in_transit"),
            ("H6", "C1", DAY(2024, 1, 1), None, "delivered"),
        ],
        "shipment_id string, customer_id string, shipment_date date, actual_delivery_date date, shipment_status string",
    ).selectExpr("*", "'O' order_id", "'UPS' shipping_provider", "date'2024-01-09' expected_delivery_date")
    customers = spark.createDataFrame([("C1", "Ann", "Lee", "a@x.example")], "customer_id string, first_name string, last_name string, email string")
    rows = insights.transit_warnings(parcels, customers, DAY(2024, 1, 10)).collect()
    assert [(r.shipment_id, r.days_in_transit, r.full_name, r.email) for r in rows] == [
        ("H1", 9, "Ann Lee", "a@x.example"),
        ("H3", 6, None, None),
    ]


def test_sales_cube_adds_up(spark):
    lines = spark.createDataFrame(
        [
            ("O1", "P1", "C1", "M1", DAY(2024, 1, 1), 1, D("10.00")),
            ("O1", "P2", "C1", "M1", DAY(2024, 1, 1), 2, D("5.00")),
            ("O2", "P9", "C9", "M1", None, None, D("1.00")),
        ],
        "order_id string, product_id string, customer_id string, campaign_id string, order_date date, quantity int, item_total decimal(12,2)",
    )
    products = spark.createDataFrame([("P1", "Toys"), ("P1", "Games"), ("P2", "Toys")], "product_id string, category string")
    customers = spark.createDataFrame([("C1", "NY"), ("C1", None)], "customer_id string, state string")
    campaigns = spark.createDataFrame([("M1", "Email")], "campaign_id string, channel string")
    cube = insights.sales_cube(lines, products, customers, campaigns)
    rows = [tuple(r) for r in cube.collect()]
    assert ("", None, None, None, None, 2, 3, D(16)) in rows
    assert ("category", None, "Games", None, None, 1, 1, D(10)) in rows
    assert ("category", None, None, None, None, 1, None, D(1)) in rows
    assert ("order_month,category,state,channel", "2024-01", "Toys", "NY", "Email", 1, 2, D(5)) in rows
    totals = {}
    for r in rows:
        totals[r[0]] = totals.get(r[0], 0) + r[-1]
    assert len(totals) == 16 and set(totals.values()) == {D(16)}
    assert insights.sales_cube(lines.limit(0), products, customers, campaigns).count() == 0


def test_sales_cube_counts_orders_without_shuffling_every_combination(spark):
    rows = [(f"O{n % 40}", f"P{n % 7}", f"C{n % 5}", f"M{n % 3}", DAY(2024, 1 + n % 2, 1), n, D(n)) for n in range(200)]
    columns = "order_id string, product_id string, customer_id string, campaign_id string, order_date date, quantity int, item_total decimal(12,2)"
    lines = spark.createDataFrame(rows + [(None, "P1", "C1", "M1", None, 1, D(1))], columns)
    named = lambda key, name: lines.select(key, F.substring(key, 2, 1).alias(name)).distinct()
    cube = insights.sales_cube(lines, named("product_id", "category"), named("customer_id", "state"), named("campaign_id", "channel"))
    labels = lines.select("order_id", F.date_format("order_date", "yyyy-MM"), *(F.substring(c, 2, 1) for c in ("product_id", "customer_id", "campaign_id")))
    expected = labels.toDF("order_id", *insights.CUBE_LABELS).cube(*insights.CUBE_LABELS).agg(F.count_distinct("order_id").alias("n")).where("n > 0")
    found = cube.select(*insights.CUBE_LABELS, "total_orders").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, map(tuple, expected.collect())))
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()


def test_top_customers_share_ranks_on_ties(spark):
    buyers = spark.createDataFrame(
        [("C3", D(5)), ("C1", D(9)), ("C2", D(9)), ("C4", D(5)), ("C5", D(1))], "customer_id string, lifetime_value decimal(18,2)"
    ).selectExpr("*", "'N' full_name", "'S' customer_segment", "1L total_orders", "2.005D average_order_value")
    rows = reports.top_customers(buyers, 4).collect()
    assert [(r.ltv_rank, r.customer_id) for r in rows] == [(1, "C1"), (1, "C2"), (2, "C3"), (2, "C4")]


def test_exported_text_reads_back_unchanged(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, 'say "hi", then\\go'), (4, "two\nlines"), (5, " padded "), (6, '"'), (7, "\\")]
    df = spark.createDataFrame(rows, "id int, t string")
    export_csv(df, str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv_export(spark, str(tmp_path / "t"), df.schema).collect())) == rows
