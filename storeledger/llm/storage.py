"""Tables stored between the steps of an operator, and small ones for broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.sources.checkpoints import checkpoint_folder, checkpointed

#: Tables of ids are broadcast up to this number of rows (8 bytes each), and joined by a shuffle beyond.
BROADCAST_IDS = 2_000_000


def stored(df: DataFrame) -> DataFrame:
    """Like ``checkpointed``, but as a Parquet table, which takes half the space for tables of many short rows.

    Spark's cleaner leaves the table in place; it goes with the session's checkpoint folder.
    """
    path = f"{checkpoint_folder(df)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(ids: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Mark a table of ids for a broadcast if it is counted to be small enough; if it holds lists, ``items`` has a row for each entry."""
    counted = ids if items is None else items
    return F.broadcast(ids) if counted.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids


__all__ = ["broadcast_if_small", "checkpointed", "stored"]
