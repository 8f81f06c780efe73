"""Daily revenue kept current while orders, lines and refunds arrive as streams.

The three raw tables are read with Structured Streaming and unioned into one
stream of tagged rows, so every micro-batch is handled once, in order, by
``foreachBatch``:

1. **Land** the batch: each table's rows are written to
   ``landing/<table>/batch_id=<id>``, replacing that folder.  A batch that is
   replayed after a crash rewrites the same folder, so landing is idempotent.
2. **Find what changed**: the trimmed order ids the batch touches (its orders,
   its lines, and every order an older version of a touched line pointed to),
   and every order date any version of those orders carries (NULL included).
3. **Recompute only those dates**: the raw orders with a version on such a
   date are deduplicated over their whole history (a re-sent order replaces
   its earlier version, a NULL date wins), their lines likewise, and the
   batch daily-revenue model runs on that slice.
4. **Publish a new version** ``result/version=<id>``: the previous version's
   untouched dates plus the recomputed ones.  The previous version is the
   latest one below ``id``, so a replayed batch produces the same version.

The stream's checkpoint records which files were consumed; a restart resumes
after the last committed batch, and steps 1-4 make a re-run batch harmless.
Once every row has arrived the newest version equals ``mart_daily_revenue``
computed in batch over the same rows.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from storeledger.plans import intermediate, marts, staging, star
from storeledger.schemas import raw_schema

STREAMED_TABLES = ("shop_orders", "order_items", "refunds")
RESULT_DDL = (
    "order_date date, total_orders bigint, gross_revenue decimal(18,2), total_discount decimal(18,2), "
    "total_tax decimal(18,2), net_revenue decimal(18,2), total_items_sold bigint, "
    "average_order_value decimal(18,2)"
)


def _envelope_columns() -> list[tuple[str, object]]:
    seen: dict[str, object] = {}
    for table in STREAMED_TABLES:
        for field in raw_schema(table).fields:
            seen.setdefault(field.name, field.dataType)
    return list(seen.items())


def tagged_stream(spark: SparkSession, sources: Mapping[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The three raw tables as one stream of rows tagged with their table name.

    Each source is a folder that new Parquet files arrive in, or one file.
    """
    columns = _envelope_columns()
    streams = []
    for table in STREAMED_TABLES:
        reader = spark.readStream.schema(raw_schema(table))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        path = sources[table]
        if os.path.isfile(path):
            # A single file: watch its folder, but only files with that name.
            reader = reader.option("pathGlobFilter", os.path.basename(path))
            path = os.path.dirname(path)
        df = reader.parquet(path)
        own = set(df.columns)
        streams.append(
            df.select(
                F.lit(table).alias("source_table"),
                *[(F.col(c) if c in own else F.lit(None).cast(t)).alias(c) for c, t in columns],
            )
        )
    tagged = streams[0]
    for other in streams[1:]:
        tagged = tagged.unionByName(other)
    return tagged


class DailyRevenueStore:
    """Landing tables and versioned results of the streaming daily revenue."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def landing_path(self, table: str) -> str:
        return os.path.join(self.root, "landing", table)

    @property
    def result_path(self) -> str:
        return os.path.join(self.root, "result")

    @property
    def checkpoint_path(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def _read(self, path: str, ddl: str) -> DataFrame:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], ddl)

    def landed(self, table: str) -> DataFrame:
        """Every landed row of ``table`` (all versions), with its ``batch_id``."""
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in raw_schema(table).fields)
        return self._read(self.landing_path(table), ddl + ", batch_id bigint")

    def versions(self) -> DataFrame:
        return self._read(self.result_path, RESULT_DDL + ", version bigint")

    def result(self, before: int | None = None) -> DataFrame:
        """The newest published result (or the newest one older than ``before``)."""
        versions = self.versions()
        if before is not None:
            versions = versions.filter(F.col("version") < before)
        latest = versions.agg(F.max("version")).scalar()
        return versions.filter(F.col("version") == latest).drop("version")

    # -- one micro-batch ----------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is read once for each table: kept in memory, a file split would take many times its size there.
        for table in STREAMED_TABLES:
            columns = [f.name for f in raw_schema(table).fields]
            rows = batch.filter(F.col("source_table") == table).select(*columns)
            rows.write.mode("overwrite").parquet(os.path.join(self.landing_path(table), f"batch_id={batch_id}"))
        self._publish(batch_id)

    def _publish(self, batch_id: int) -> None:
        orders = self.landed("shop_orders").drop("batch_id")
        items = self.landed("order_items")
        refunds = self.landed("refunds").drop("batch_id")
        this_batch = F.col("batch_id") == batch_id
        new_orders = self.landed("shop_orders").filter(this_batch)

        # Orders whose revenue may have changed: those in the batch, those the
        # batch's lines point to now, and those older versions of them pointed to.
        touched_items = items.filter(this_batch).select("order_item_id").distinct()
        item_versions = items.join(touched_items, items["order_item_id"].eqNullSafe(touched_items["order_item_id"]), "left_semi")
        touched = (
            new_orders.select(F.trim("order_id").alias("oid"))
            .unionByName(item_versions.select(F.trim("order_id").alias("oid")))
            .filter(F.col("oid").isNotNull())
            .distinct()
        )
        by_trimmed_id = orders.join(touched, F.trim(orders["order_id"]) == touched["oid"], "left_semi")
        # The raw ids of the batch's orders, the NULL id included (its group may get a new winner).
        batch_ids = new_orders.select(F.col("order_id").alias("rid")).distinct()
        by_raw_id = orders.join(batch_ids, orders["order_id"].eqNullSafe(batch_ids["rid"]), "left_semi")
        dates = by_trimmed_id.unionByName(by_raw_id).select(F.col("order_date").alias("d")).distinct()

        # Every raw order with a version on a touched date, with its whole history.
        on_dates = orders.join(dates, orders["order_date"].eqNullSafe(dates["d"]), "left_semi")
        raw_ids = on_dates.select(F.col("order_id").alias("rid")).distinct()
        history = orders.join(raw_ids, orders["order_id"].eqNullSafe(raw_ids["rid"]), "left_semi")
        winners = staging.stg_orders(history)
        winners = winners.join(dates, winners["order_date"].eqNullSafe(dates["d"]), "left_semi")
        winner_ids = winners.select(F.col("order_id").alias("oid")).filter(F.col("oid").isNotNull()).distinct()

        lines = items.drop("batch_id")
        line_ids = lines.join(winner_ids, F.trim(lines["order_id"]) == winner_ids["oid"], "left_semi").select(
            F.col("order_item_id").alias("lid")
        ).distinct()
        line_history = lines.join(line_ids, lines["order_item_id"].eqNullSafe(line_ids["lid"]), "left_semi")
        staged_lines = staging.stg_order_items(line_history)
        order_refunds = refunds.join(winner_ids, F.trim(refunds["order_id"]) == winner_ids["oid"], "left_semi")
        staged_refunds = staging.stg_refunds(order_refunds)

        fact = star.fact_orders(
            winners,
            intermediate.int_order_revenue(staged_lines),
            intermediate.int_refund_metrics(staged_refunds),
        )
        fresh = marts.mart_daily_revenue(fact)
        previous = self.result(before=batch_id)
        kept = previous.join(dates, previous["order_date"].eqNullSafe(dates["d"]), "left_anti")
        current = kept.unionByName(fresh.select(*kept.columns))
        current.write.mode("overwrite").parquet(os.path.join(self.result_path, f"version={batch_id}"))


def start_daily_revenue_stream(
    spark: SparkSession,
    sources: Mapping[str, str],
    store: DailyRevenueStore,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; ``sources`` maps each streamed raw table to its folder or file."""
    writer = (
        tagged_stream(spark, sources, max_files_per_trigger)
        .writeStream.foreachBatch(store.process_batch)
        .option("checkpointLocation", store.checkpoint_path)
        .queryName(f"daily_revenue_{abs(hash(store.root)) % 10**8}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(spark: SparkSession, sources: Mapping[str, str], store: DailyRevenueStore, **kwargs) -> DataFrame:
    """Process everything that has arrived, stop, and return the current daily revenue."""
    query = start_daily_revenue_stream(spark, sources, store, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.result().orderBy(F.col("order_date").desc_nulls_first())
