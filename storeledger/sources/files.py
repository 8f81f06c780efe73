"""File and database scans, and publishing a result as a view or a table.

- ``csv_scan_typed``: a CSV with a header, columns matched by *name* and
  converted to a declared schema.  Under ANSI mode a value that does not
  convert fails the read; an empty field is NULL.
- ``csv_scan_inferred``: a CSV with inferred types, for ad-hoc inputs such as
  exported marts; a missing optional file gives ``None``.
- ``jdbc_table_scan`` / ``jdbc_table_append``: a warehouse table over JDBC,
  read in parallel slices of a numeric column, or appended in batches.
- ``materialize``: publish a result as a session view (cheap, recomputed on
  use) or as a stored table (computed once, lineage cut).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.sources.warehouse import Warehouse


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV and convert its columns, matched by name, to ``schema``.

    Missing columns raise ``ValueError``; extra columns are ignored.
    """
    text = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {', '.join(missing)}")
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_scan_inferred(spark: SparkSession, path: str, optional: bool = False) -> DataFrame | None:
    """Read a headed CSV with inferred types; ``None`` if it is missing and ``optional``."""
    try:
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        if optional:
            return None
        raise FileNotFoundError(path) from exc


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A whole table over JDBC; with a numeric ``partition_column`` it is read in parallel slices."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )


def jdbc_table_append(
    df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000
) -> None:
    """Append ``df`` to a JDBC table in batched inserts from every partition."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)


def materialize(df: DataFrame, name: str, kind: str, warehouse: Warehouse | None = None, namespace: str = "marts"):
    """Publish ``df`` as a session view (``kind='view'``) or a stored table (``kind='table'``).

    A view is only a name for the plan; a table is written in full to the
    warehouse and read back, so later steps start from stored rows.  Returns
    the DataFrame later steps should read.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        if warehouse is None:
            raise ValueError("a stored table needs a warehouse")
        warehouse.write(df, namespace, name)
        return warehouse.read(namespace, name)
    raise ValueError(f"unknown kind {kind!r}; use 'view' or 'table'")
