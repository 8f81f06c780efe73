"""Stored namespaces (raw, staging, marts, reports) as Parquet folders.

A ``Warehouse`` is a root folder; every table lives at
``<root>/<namespace>/<table>`` and is also registered in the session catalog
as ``<namespace>.<table>`` so that ``spark.sql`` and ``spark.table`` see it.
Writes replace a table in full (``overwrite``), so re-running a build gives
the same tables; the row count of each write is read from the stored Parquet
files, which needs no column data.  Stored tables also cut the lineage
between build steps: a lost executor only recomputes the current step.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from storeledger.session import warehouse_root

RAW = "raw"
STAGING = "staging"
MARTS = "marts"
REPORTS = "reports"

#: Compression of stored tables: ids and money take a third less space than with Spark's default.
CODEC = "zstd"

#: Folder column of tables that are stored by the month of their ``order_date``; readers don't see it.
MONTH = "stored_month"


def with_month(df: DataFrame) -> DataFrame:
    """Add the month under which rows with an ``order_date`` are stored."""
    return df.withColumn(MONTH, F.coalesce(F.date_format("order_date", "'m'yyyy-MM"), F.lit("none")))


class Warehouse:
    """Parquet tables under ``root``, grouped in namespaces."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, job: str | None = None) -> Warehouse:
        """The session warehouse's area for the raw tables of ``source_dir``.

        Each source folder gets its own area, so building two samples in one
        session never mixes their tables; ``job`` gives a job an area of its
        own inside it, so different jobs can run at the same time.
        """
        base = os.path.basename(os.path.normpath(source_dir)) or "source"
        slug = re.sub(r"[^A-Za-z0-9_.-]", "_", base)
        digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:8]
        root = os.path.join(warehouse_root(spark), f"{slug}-{digest}")
        return cls(spark, os.path.join(root, job) if job else root)

    def path(self, namespace: str, table: str) -> str:
        return os.path.join(self.root, namespace, table)

    def write_many(
        self, frames: dict[str, DataFrame], namespace: str, parallelism: int = 4, by_month: Collection[str] = ()
    ) -> dict[str, int]:
        """Store several independent tables at once, those ``by_month`` in a folder for each; returns rows written per table.

        The writes are independent Spark jobs, so they are submitted from a
        few threads and run side by side; catalog registration stays serial.
        """
        def store(item: tuple[str, DataFrame]) -> str:
            name, df = item
            if name in by_month:
                with_month(df).write.mode("overwrite").option("compression", CODEC).partitionBy(MONTH).parquet(self.path(namespace, name))
                if self.try_read(namespace, name) is None:  # no row, so no folder: leave one that tells the columns
                    df.limit(0).write.parquet(f"{self.path(namespace, name)}/{MONTH}=none")
            else:
                df.write.mode("overwrite").option("compression", CODEC).parquet(self.path(namespace, name))
            return name

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            list(pool.map(store, frames.items()))
        for name in frames:
            self.register(namespace, name)
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            counts = list(pool.map(lambda name: self.read(namespace, name).count(), frames))
        return dict(zip(frames, counts))

    def write(self, df: DataFrame, namespace: str, table: str, mode: str = "overwrite") -> int:
        """Store ``df`` as ``namespace.table`` (replacing it by default); returns rows written."""
        df.write.mode(mode).option("compression", CODEC).parquet(self.path(namespace, table))
        self.register(namespace, table)
        # Counting the stored files reads no columns, only Parquet row groups.
        return self.read(namespace, table).count()

    def register(self, namespace: str, table: str) -> None:
        """Expose a stored table in the session catalog as ``namespace.table``."""
        if not self.spark.catalog.databaseExists(namespace):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        name = f"{namespace}.{table}"
        location = self.path(namespace, table)
        if not self.spark.catalog.tableExists(name):
            try:
                self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
                return
            except AnalysisException:
                pass  # created meanwhile by another job of this session: move it below
        # The name follows the latest write, wherever an earlier run stored it;
        # moving the location also drops any cached listing of the old files.
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")

    def read(self, namespace: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(namespace, table)).drop(MONTH)

    def try_read(self, namespace: str, table: str) -> DataFrame | None:
        """The stored table, or None if it does not exist or cannot be read."""
        try:
            df = self.read(namespace, table)
            df.schema  # resolves the files
            return df
        except AnalysisException:
            return None
