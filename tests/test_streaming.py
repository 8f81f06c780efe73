"""The streaming daily revenue equals the batch mart once every row has arrived.

Rows of each raw table are dealt into three files that arrive in separate
steps, so re-sent versions of an order and lines of an order can arrive before
or after each other, and the stream is stopped and restarted between steps.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from storeledger.jobs import mart_daily_revenue
from storeledger.plans.marts import mart_daily_revenue as daily_revenue_model
from storeledger.plans.model import ShopModel
from storeledger.sources.tables import read_raw_tables
from storeledger.streaming.daily_revenue import STREAMED_TABLES, DailyRevenueStore, run_until_caught_up

from conftest import canonical_rows, data_dir


def _deal(spark, folder: str, target: str, parts: int = 3) -> dict[str, list[str]]:
    """Split each streamed table into ``parts`` files by a hash of the whole row."""
    raw = read_raw_tables(spark, folder)
    paths: dict[str, list[str]] = {}
    for table in STREAMED_TABLES:
        df = raw[table].withColumn("__part", F.pmod(F.xxhash64(*raw[table].columns), F.lit(parts)))
        paths[table] = []
        for part in range(parts):
            path = os.path.join(target, "staged", table, f"part{part}")
            df.filter(F.col("__part") == part).drop("__part").coalesce(1).write.parquet(path)
            paths[table].append(path)
    return paths


def _arrive(staged_path: str, arrival_dir: str, name: str) -> None:
    files = [f for f in os.listdir(staged_path) if f.endswith(".parquet")]
    os.makedirs(arrival_dir, exist_ok=True)
    for f in files:
        os.link(os.path.join(staged_path, f), os.path.join(arrival_dir, f"{name}-{f}"))


def test_stream_matches_batch_with_restarts(spark):
    folder = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-test-")
    staged = _deal(spark, folder, work)
    arrivals = {t: os.path.join(work, "arrivals", t) for t in STREAMED_TABLES}
    store = DailyRevenueStore(spark, os.path.join(work, "store"))

    # Step 1: lines arrive before most of their orders.
    _arrive(staged["order_items"][0], arrivals["order_items"], "a")
    _arrive(staged["order_items"][1], arrivals["order_items"], "b")
    _arrive(staged["shop_orders"][0], arrivals["shop_orders"], "a")
    _arrive(staged["refunds"][0], arrivals["refunds"], "a")
    run_until_caught_up(spark, arrivals, store, max_files_per_trigger=1)

    # Step 2: restart; the rest of the orders (with re-sent versions) and lines.
    _arrive(staged["shop_orders"][1], arrivals["shop_orders"], "b")
    _arrive(staged["shop_orders"][2], arrivals["shop_orders"], "c")
    _arrive(staged["order_items"][2], arrivals["order_items"], "c")
    _arrive(staged["refunds"][1], arrivals["refunds"], "b")
    _arrive(staged["refunds"][2], arrivals["refunds"], "c")
    streamed = run_until_caught_up(spark, arrivals, store, max_files_per_trigger=1)

    expected = mart_daily_revenue(spark, folder)
    assert streamed.columns == expected.columns
    assert canonical_rows(streamed.collect()) == canonical_rows(expected.collect())

    # Step 3: a restart with nothing new changes nothing.
    again = run_until_caught_up(spark, arrivals, store, max_files_per_trigger=1)
    assert canonical_rows(again.collect()) == canonical_rows(expected.collect())


def test_partial_arrival_equals_batch_over_arrived_rows(spark):
    folder = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-test-")
    staged = _deal(spark, folder, work, parts=2)
    arrivals = {t: os.path.join(work, "arrivals", t) for t in STREAMED_TABLES}
    store = DailyRevenueStore(spark, os.path.join(work, "store"))
    for table in STREAMED_TABLES:
        _arrive(staged[table][0], arrivals[table], "a")
    streamed = run_until_caught_up(spark, arrivals, store)

    arrived = {t: spark.read.parquet(arrivals[t]) for t in STREAMED_TABLES}
    full = read_raw_tables(spark, folder)
    model = ShopModel({**full, **arrived})
    expected = daily_revenue_model(model.fact_orders)
    assert canonical_rows(streamed.collect()) == canonical_rows(expected.collect())


def test_batches_are_landed_without_being_kept_in_memory(spark, monkeypatch, tmp_path):
    def kept(*_):
        raise AssertionError("a batch takes many times the size of its files in memory")

    folder = data_dir("sf0.001")
    monkeypatch.setattr(type(spark.range(1)), "persist", kept)
    store = DailyRevenueStore(spark, str(tmp_path / "store"))
    streamed = run_until_caught_up(spark, {t: os.path.join(folder, f"{t}.parquet") for t in STREAMED_TABLES}, store)
    assert canonical_rows(streamed.collect()) == canonical_rows(mart_daily_revenue(spark, folder).collect())
