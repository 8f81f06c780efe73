"""Operators checked against hand-worked cases and brute-force versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from storeledger.functions import title_case
from storeledger.operators.attribution import attribute_campaigns
from storeledger.operators import dedup
from storeledger.operators.dedup import dedup_keep_first, dedup_repeated_keys
from storeledger.operators.pricing import price_order_lines
from storeledger.operators.rank import global_dense_rank
from storeledger.operators.sampling import sample_eligible, sample_with_top_up, seeded_hash, take_first_by_hash
from storeledger.plans.model import ShopModel
from storeledger.sources.tables import read_raw_table, read_raw_tables

from conftest import canonical_rows, data_dir


def test_title_case_runs_of_letters_and_digits(spark):
    cases = [
        ("o'brann-tei", "O'Brann-Tei"),
        ("kids' toys", "Kids' Toys"),
        ("TikTok", "Tiktok"),
        ("home & garden/outdoor", "Home & Garden/Outdoor"),
        ("x1y 2nd", "X1y 2nd"),
        ("élan VITAL", "Élan Vital"),
        ("tab\tended", "Tab\tEnded"),
        ("", ""),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == [expected for _, expected in cases]


def test_dedup_keeps_latest_with_null_first_and_is_stable(spark):
    # Made-up raw orders: re-sent versions, padded and NULL ids, exact repeats.
    rows = [
        ("O1", "C1", dt.date(2024, 1, 1), "completed", None),
        ("O1", "C1", dt.date(2023, 12, 31), "cancelled", None),
        ("O2", "C2", None, "pending", None),
        ("O2", "C2", dt.date(2024, 5, 1), "completed", None),
        ("O3", "C9", dt.date(2024, 1, 1), "shipped", None),
        ("O3", "C1", dt.date(2024, 1, 1), "shipped", None),
        (" O3", "C1", dt.date(2020, 1, 1), "shipped", None),
        (None, "C1", dt.date(2020, 1, 1), "a", None),
        (None, "C1", dt.date(2021, 1, 1), "b", None),
        ("O4", "C4", dt.date(2024, 1, 1), "x", "M"),
        ("O4", "C4", dt.date(2024, 1, 1), "x", "M"),
    ]
    schema = "order_id string, customer_id string, order_date date, order_status string, campaign_id string"
    df = spark.createDataFrame(rows, schema)
    kept = dedup_keep_first(df, ["order_id"], "order_date")
    got = {r.order_id: r for r in kept.collect()}
    assert len(got) == 6
    assert got["O1"].order_status == "completed"
    assert got["O2"].order_date is None  # a NULL date ranks above every date
    assert got["O3"].customer_id == "C1"  # tie broken on the remaining columns
    assert got[" O3"].order_date == dt.date(2020, 1, 1)  # padded ids are separate keys
    assert got[None].order_status == "b"
    again = dedup_keep_first(kept, ["order_id"], "order_date")
    assert canonical_rows(again.collect()) == canonical_rows(kept.collect())
    shuffled = dedup_keep_first(df.repartition(3, "customer_id").orderBy(F.rand(7)), ["order_id"], "order_date")
    assert canonical_rows(shuffled.collect()) == canonical_rows(kept.collect())


def test_dedup_sorts_nothing_before_its_shuffle(spark, tmp_path):
    spark.range(1000).selectExpr("if(id % 3 = 0, null, id % 400) k", "id v", "id % 7 w").write.parquet(str(tmp_path / "t"))
    kept = dedup_keep_first(spark.read.parquet(str(tmp_path / "t")), ["k"], "v")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" not in plan
    rows = {r.k: r.v for r in kept.collect()}
    best = {}
    for v in range(1000):
        best[None if v % 3 == 0 else v % 400] = v
    assert kept.count() == len(rows) and rows == best  # a third of the rows have no key and give one row


def test_stored_dedup_moves_only_rows_with_a_repeated_key(spark, monkeypatch):
    df = spark.range(1000, numPartitions=4).selectExpr("if(id % 100 = 99, null, id % 970) k", "id v", "id % 7 w")
    expected = canonical_rows(dedup_keep_first(df, ["k"], "v").collect())
    kept = dedup_repeated_keys(df, ["k"], "v")
    assert canonical_rows(kept.collect()) == expected
    single = kept.where("k >= 30").select("v", F.spark_partition_id().alias("partition")).collect()
    assert len(single) == 931 and all(r.partition == r.v // 250 for r in single)
    monkeypatch.setattr(dedup, "BROADCAST_KEYS", 3)
    assert canonical_rows(dedup_repeated_keys(df, ["k"], "v").collect()) == expected


def test_dedup_laws_on_sample(spark):
    raw = read_raw_table(spark, data_dir("odd"), "shop_orders")
    kept = dedup_keep_first(raw, ["order_id"], "order_date")
    distinct_ids = raw.select("order_id").distinct().count()
    assert kept.count() == distinct_ids
    again = dedup_keep_first(kept, ["order_id"], "order_date")
    assert canonical_rows(again.collect()) == canonical_rows(kept.collect())


def test_global_dense_rank_matches_single_window(spark):
    # Ties, NULLs, negatives, zero, fractions and values spanning many buckets.
    values = [5, 3, 3, None, 9, 1, 9, 9, 0, None, 7, 2, 2, 2, 8, 4, 6, -1, -1, -250, 0.5, 0.25, 10**12, 10**12 + 1]
    df = spark.createDataFrame(
        [(i, None if v is None else Decimal(str(v))) for i, v in enumerate(values * 3)], "id int, v decimal(18,2)"
    )
    for descending in (True, False):
        order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
        brute = df.withColumn("r", F.dense_rank().over(Window.orderBy(order))).select("id", F.col("r").cast("bigint"))
        got = global_dense_rank(df, "v", "r", descending=descending).select("id", "r")
        assert canonical_rows(got.collect()) == canonical_rows(brute.collect())


def _brute_first(df, n, seed, tier=None):
    keyed = df.withColumn("__h", seeded_hash(seed, *[F.col(c) for c in df.columns]))
    keyed = keyed.withColumn("__t", tier if tier is not None else F.lit(0))
    rows = keyed.collect()
    rows.sort(key=lambda r: (r["__t"], r["__h"], *[(v is None, v) for v in r[: len(df.columns)]]))
    return [tuple(r[: len(df.columns)]) for r in rows[:n]]


def test_take_first_by_hash_matches_brute_force(spark):
    orders = ShopModel(read_raw_tables(spark, data_dir("sf0.001"))).stg_orders
    for n in (0, 1, 57, 700, 5000):
        got = take_first_by_hash(orders, n, seed=11).collect()
        assert canonical_rows(got) == canonical_rows(_brute_first(orders, n, 11))
    reordered = take_first_by_hash(orders.repartition(5).orderBy(F.rand(3)), 57, seed=11).collect()
    assert canonical_rows(reordered) == canonical_rows(_brute_first(orders, 57, 11))


def test_sample_eligible_and_top_up(spark):
    orders = ShopModel(read_raw_tables(spark, data_dir("sf0.001"))).stg_orders
    eligible = {"completed", "shipped", "returned"}
    sample = sample_eligible(orders, 100, seed=5).collect()
    assert len(sample) == 100 and all(r.order_status in eligible for r in sample)
    total = orders.count()
    everything = sample_eligible(orders, total, seed=5).collect()
    assert len(everything) == total  # too few eligible: drawn from all rows
    returned = orders.filter(F.col("order_status") == "returned").count()
    topped = sample_with_top_up(orders, returned + 30, seed=5).collect()
    assert len(topped) == returned + 30
    assert sum(r.order_status == "returned" for r in topped) == returned
    few = sample_with_top_up(orders, 10, seed=5).collect()
    assert len(few) == 10 and all(r.order_status == "returned" for r in few)


def test_attribute_campaigns_is_seeded_and_picks_running_campaigns(spark):
    model = ShopModel(read_raw_tables(spark, data_dir("sf0.01")))
    orders, campaigns = model.stg_orders, model.stg_marketing_campaigns
    result = attribute_campaigns(orders, campaigns, rate=0.25, seed=3)
    assert result.count() == orders.count()
    again = attribute_campaigns(orders.repartition(7).orderBy(F.rand(1)), campaigns, rate=0.25, seed=3)
    assert canonical_rows(again.collect()) == canonical_rows(result.collect())
    running = (
        result.filter(F.col("campaign_id").isNotNull())
        .join(campaigns, "campaign_id")
        .filter(~F.col("order_date").between(F.col("start_date"), F.col("end_date")))
    )
    assert running.count() == 0
    share = result.agg(F.avg(F.col("campaign_id").isNotNull().cast("double"))).first()[0]
    assert 0.15 < share <= 0.26
    none = attribute_campaigns(orders, campaigns, rate=0.0, seed=3)
    assert none.filter(F.col("campaign_id").isNotNull()).count() == 0


def test_price_order_lines_rounds_half_away_from_zero(spark):
    # Made-up order lines chosen to land on rounding edges.
    rows = [
        ("L1", "O1", 2, Decimal("10.00"), Decimal("0.00")),  # 20.00 -> tax 1.60
        ("L2", "O1", 1, Decimal("0.63"), Decimal("0.00")),  # 0.0504 -> 0.05
        ("L3", "O1", 1, Decimal("0.0625"), Decimal("0.00")),
        ("L4", "O1", -1, Decimal("10.00"), Decimal("0.00")),  # negative quantity stays negative
        ("L5", "O1", None, Decimal("10.00"), Decimal("0.00")),
        ("L6", "O1", 3, Decimal("6.25"), Decimal("0.00")),  # 18.75 * 0.08 = 1.5
        ("L7", "O1", 1, Decimal("0.56"), Decimal("0.00")),  # 0.0448 -> 0.04
        ("L8", "O1", 1, Decimal("1.44"), Decimal("0.50")),  # 0.94 * 0.08 = 0.0752 -> 0.08
    ]
    schema = "order_item_id string, order_id string, quantity int, unit_price decimal(12,4), discount decimal(12,2)"
    got = {r.order_item_id: r for r in price_order_lines(spark.createDataFrame(rows, schema)).collect()}
    assert (got["L1"].base_amount, got["L1"].tax, got["L1"].item_total) == (
        Decimal("20.00"), Decimal("1.60"), Decimal("21.60")
    )
    assert got["L2"].tax == Decimal("0.05")
    assert got["L4"].tax == Decimal("-0.80") and got["L4"].item_total == Decimal("-10.80")
    assert got["L5"].base_amount is None and got["L5"].tax is None and got["L5"].item_total is None
    assert got["L6"].tax == Decimal("1.50")
    assert got["L7"].tax == Decimal("0.04")
    assert got["L8"].tax == Decimal("0.08") and got["L8"].item_total == Decimal("1.02")
