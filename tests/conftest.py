"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` samples is
read from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from storeledger.session import build_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        app_name="storeledger-tests",
        shuffle_partitions=4,
        extra_conf={
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="storeledger-test-warehouse-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def canonical(value):
    """A comparable text form: exact for decimals and ints, 9 significant digits for floats."""
    if value is None:
        return "∅"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, (int, decimal.Decimal)):
        d = decimal.Decimal(value)
        return "0" if d == 0 else format(d.normalize(), "f")
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)


def canonical_rows(rows) -> list[tuple]:
    return sorted(tuple(canonical(v) for v in row) for row in rows)
