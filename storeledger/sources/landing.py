"""CSV landing files: every text arrives unchanged, and the usual markers for missing values are NULL.

Quoted fields may hold line breaks, so a file is read by one task; deliver a large table as a folder of files.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.schemas import ddl_schema
from storeledger.sources.warehouse import RAW, Warehouse

if TYPE_CHECKING:
    from storeledger.sources.load import LoadSpec

#: Whole fields that stand for a missing value, beside the empty one.
MISSING = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a headed CSV as text, missing values as NULL; a padded marker is ordinary text."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("mode", "FAILFAST")
    text = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    present = lambda name: F.when(~F.col(f"`{name}`").isin("", *MISSING), F.col(f"`{name}`")).alias(name)
    return text.select(*map(present, text.columns))


def csv_landing_load(spark: SparkSession, manifest: Sequence[LoadSpec], warehouse: Warehouse) -> DataFrame:
    """Load CSV files into the raw tables as ``raw_load`` does, and count what is missing.

    Returns ``table_name``, ``load_status``, ``rows_loaded`` and ``missing_values`` (NULLs over all columns), both 0 for a
    table that failed.
    """
    from storeledger.sources.load import raw_load

    rows = []
    for r in raw_load(spark, manifest, warehouse).results.collect():
        table = warehouse.read(RAW, r.table_name)
        missing = table.select(F.sum(sum((F.col(c).isNull().cast("long") for c in table.columns), F.lit(0)))).first()[0]
        rows.append((r.table_name, r.load_status, r.rows_loaded, missing or 0))
    return spark.createDataFrame(rows, ddl_schema("table_name string, load_status string, rows_loaded bigint, missing_values bigint"))
