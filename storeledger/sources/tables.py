"""Reading the raw shop tables from a folder.

A source folder holds one table per raw name (``customers.parquet``,
``shop_orders.parquet``, ... or CSV files).  Columns are matched by name and
cast to the declared types, so a file with reordered columns reads the same;
selecting by name also lets Parquet prune unread columns at the scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.schemas import RAW_TABLES, VISITS_DDL, ddl_schema, raw_schema
from storeledger.sources.landing import read_landing_csv


def source_path(folder: str, table: str, fmt: str = "parquet") -> str:
    """Path of a raw table's source inside ``folder``."""
    return os.path.join(folder, f"{table}.{fmt}")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns by name, in declared order, with declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in raw_schema(table).fields])


def read_raw_table(spark: SparkSession, folder: str, table: str, fmt: str | None = None) -> DataFrame:
    """Read one raw table from ``folder``: Parquet, or CSV with a header. Without a format, CSV is read where there is no Parquet.

    Parquet is read with the declared schema, which binds columns by name and
    skips schema inference; CSV is read as text and converted by name.
    """
    if fmt != "csv":
        try:
            return spark.read.schema(raw_schema(table)).format(fmt or "parquet").load(source_path(folder, table))
        except AnalysisException as exc:
            if fmt or exc.getCondition() != "PATH_NOT_FOUND":
                raise
    return conform(read_landing_csv(spark, source_path(folder, table, "csv")), table)


def read_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The log of site visits that lies beside the raw tables."""
    return spark.read.schema(ddl_schema(VISITS_DDL)).parquet(source_path(folder, "visits"))


class RawTables(Mapping[str, DataFrame]):
    """The raw tables of a folder, each opened on first use."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str | None = None):
        self.spark, self.folder, self.fmt = spark, folder, fmt
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in RAW_TABLES:
            raise KeyError(table)
        if table not in self._opened:
            self._opened[table] = read_raw_table(self.spark, self.folder, table, self.fmt)
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)


def read_raw_tables(spark: SparkSession, folder: str, fmt: str | None = None) -> RawTables:
    """All eight raw shop tables of ``folder``, keyed by raw table name, opened lazily."""
    return RawTables(spark, folder, fmt)
