"""Physical plans stay on the JVM and never funnel a growing table into one task.

Every job that returns a computed result is planned (not run) over a sample
and its physical plan is checked: no Python UDF evaluation, no Cartesian or
nested-loop join, and no window without a partition key except over the
bounded per-bucket tables of the rank and sampling operators.
"""

from __future__ import annotations

import inspect

import pytest

from storeledger import jobs

from conftest import data_dir

#: Jobs that write stored tables or train a model while being called.
_EAGER = {
    "raw_load",
    "recent_ingestions",
    "staging_build",
    "star_schema_build",
    "marts_build",
    "mart_row_counts",
    "marts_export",
    "warehouse_build",
    "quarantine_build",
    "streaming_daily_revenue",
    "customer_churn_prediction",
}
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "shop_model" and name not in _EAGER
)

#: Window outputs over tables with a proven small size (one row per bucket).
_BOUNDED_WINDOWS = ("__rank_bucket", "__sample_bucket")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _bracket_groups(text: str) -> int:
    """Number of top-level ``[...]`` groups in ``text``."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators printed as ``Window [functions], [order]``, i.e. without partition keys."""
    found = []
    for line in plan.splitlines():
        at = line.find("Window [")
        if at >= 0 and "WindowGroupLimit" not in line and _bracket_groups(line[at:]) == 2:
            found.append(line.strip())
    return found


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name}: {forbidden}"
    for line in unpartitioned_windows(plan):
        assert any(mark in line for mark in _BOUNDED_WINDOWS), f"{name}: unpartitioned window: {line}"


def test_check_detects_a_single_partition_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(physical_plan(bad))
    good = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert not unpartitioned_windows(physical_plan(good))
