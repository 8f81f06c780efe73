"""Keep one row per key under a total ordering.

Raw shop tables repeat rows and re-send changed versions of a record.  Staging
keeps, for every key value exactly as stored, the row that is greatest on one
ordering column, where NULL ranks above every value (a re-sent record that
lost its date still wins).  Ties are broken on the remaining columns,
ascending, NULLs last, so the survivor does not depend on file or partition
order, and exact repeats collapse to one row.

The rows go to their keys in one shuffle and are sorted there.  Nothing is sorted
before it: a map-side limit per key would hold the whole input split of a task in
memory, and raw tables repeat few keys.  Rows without a key can be many, and they are
one group; their first row is found as a top-1, which keeps one row per task.

Tables that are stored next take ``dedup_repeated_keys``, which looks for the repeated keys first and moves
only their rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.sources.checkpoints import checkpointed

_EARLIER = "__dedup_earlier"
#: So many hashes of repeated keys are broadcast (8 bytes each); with more of them, all rows are shuffled.
BROADCAST_KEYS = 2_000_000


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys`` value: greatest ``order_col`` (NULL first), ties by the rest.

    ``tie_breakers`` defaults to every other column in the frame's order.
    Keys are compared exactly (untrimmed, case kept) and all-NULL keys form one
    group.  The result keeps the input's columns and column order.
    """
    keys = list(keys)
    if tie_breakers is None:
        tie_breakers = [c for c in df.columns if c not in keys and c != order_col]
    ordering = [F.col(order_col).desc_nulls_first()] + [
        F.col(c).asc_nulls_last() for c in tie_breakers
    ]
    window = Window.partitionBy(*keys).orderBy(*ordering)
    no_key = reduce(and_, [F.col(k).isNull() for k in keys])
    keyed = df.filter(~no_key).withColumn(_EARLIER, F.lag(F.lit(True)).over(window))
    first = keyed.filter(F.col(_EARLIER).isNull()).drop(_EARLIER)
    return first.union(df.filter(no_key).orderBy(*ordering).limit(1))


def dedup_repeated_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """The rows of ``dedup_keep_first``, found with less data moved; a job runs at once.

    Only a hash of each key is shuffled, to find those that occur again.  Rows with one of these hashes are
    deduplicated; all others stay where they are.
    """
    key_hash = F.xxhash64(*keys)
    hashes = df.select(key_hash.alias("__key_hash")).repartition("__key_hash")
    repeated = checkpointed(hashes.groupBy("__key_hash").agg(F.count("*").alias("n")).where("n > 1").select("__key_hash"))
    if repeated.count() > BROADCAST_KEYS:
        return dedup_keep_first(df, keys, order_col, tie_breakers)
    rows = lambda how: df.join(F.broadcast(repeated), key_hash == F.col("__key_hash"), how)
    return rows("left_anti").union(dedup_keep_first(rows("left_semi"), keys, order_col, tie_breakers))
