"""CSV export of stored tables, one folder per table.

Tables are exported in the given order; the export stops at the first table
that cannot be read or written, and reports what it wrote.  Each folder is
replaced in full and holds every row and column with a header line, so
reading it back with the header gives the same rows.  Rows written are
counted on the stored table that was exported.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storeledger.plans.marts import presented
from storeledger.schemas import ddl_schema
from storeledger.sources.warehouse import MARTS, Warehouse

#: Tables published as CSV, in export order.
EXPORTED_TABLES = (
    "dim_customers",
    "dim_products",
    "fact_orders",
    "mart_daily_revenue",
    "mart_customer_lifetime_value",
    "mart_product_performance",
    "mart_refund_analysis",
    "mart_delivery_performance",
    "mart_campaign_performance",
)


@dataclass(frozen=True)
class ExportOutcome:
    results: DataFrame
    ok: bool
    error: str | None


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV with a header into ``folder``, replacing it."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        # A quote inside a text is doubled, as other CSV readers expect.
        .option("escape", '"')
        # Keep padded values as they are: the CSV writer trims them by default.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )


def marts_export(
    warehouse: Warehouse, out_dir: str, tables: Sequence[str] = EXPORTED_TABLES
) -> ExportOutcome:
    """Export stored mart-namespace tables to ``out_dir/<table>``; stop at the first failure."""
    written, error = [], None
    for table in tables:
        try:
            stored = warehouse.read(MARTS, table)
            export_csv(presented(table, stored), os.path.join(out_dir, table))
            rows = stored.count()
        except Exception as exc:  # stop at the first table that cannot be read or written
            error = f"{table}: {exc}"
            break
        written.append((table, rows))
    results = warehouse.spark.createDataFrame(written, ddl_schema("table_name string, rows_written bigint"))
    return ExportOutcome(results, error is None, error)


def read_csv_export(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read an exported CSV folder back with its header and the given schema.

    An empty field is NULL and a quoted empty one is an empty string; a marker
    that no text holds keeps Spark from taking both as NULL.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    return reader.option("nullValue", "\u0000").schema(schema).csv(folder)


def read_export(warehouse: Warehouse, folder: str, schema) -> DataFrame:
    """Read an exported table of ``warehouse`` back."""
    return read_csv_export(warehouse.spark, folder, schema)
