"""Exact-size seeded samples without a global sort.

A row's place in the sample order is a seeded 64-bit hash of its content, so
the same seed picks the same rows whatever the partitioning or row order.
Taking the first n rows of that order with ``orderBy().limit(n)`` would funnel
a large n through one task.  Instead:

1. every row falls in one of ``buckets`` ordered hash ranges (optionally
   after a priority tier);
2. rows are counted per bucket, a bounded table of at most
   ``tiers * buckets`` rows, and cumulative counts locate the bucket where
   the n-th row lies;
3. buckets before it are taken whole, and only that boundary bucket is
   ranked (by hash, then by row content, so ties are broken the same way
   every run).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH = "__sample_hash"
_BUCKET = "__sample_bucket"
_BUCKET_BITS = 10  # 1024 hash ranges per tier


def seeded_hash(seed: int, *cols: Column) -> Column:
    """A 64-bit hash of ``cols`` under ``seed`` (NULLs included)."""
    return F.xxhash64(F.lit(seed), *cols)


def take_first_by_hash(df: DataFrame, n: int, seed: int, tier: Column | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: the smallest (tier, seeded hash, row content).

    ``tier`` (an integer column, 0 first) ranks groups of rows ahead of others,
    e.g. preferred rows before the rest.
    """
    columns = df.columns
    size = 1 << _BUCKET_BITS
    hashed = df.withColumn(_HASH, seeded_hash(seed, *[F.col(c) for c in columns]))
    hash_bucket = F.shiftright(F.col(_HASH), 64 - _BUCKET_BITS) + F.lit(size // 2)
    tier_col = (tier if tier is not None else F.lit(0)).cast("bigint")
    bucketed = hashed.withColumn(_BUCKET, tier_col * size + hash_bucket)

    counts = bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    running = counts.select(
        _BUCKET,
        "__n",
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__before"),
    )
    boundary = running.filter(F.col("__before") + F.col("__n") >= n).agg(
        F.min_by(F.struct(_BUCKET, "__before"), F.col(_BUCKET)).alias("b")
    )
    boundary_bucket = boundary.select("b." + _BUCKET).scalar()
    taken_before = boundary.select("b.__before").scalar()

    whole = bucketed.filter(boundary_bucket.isNull() | (F.col(_BUCKET) < boundary_bucket))
    edge = bucketed.filter(F.col(_BUCKET) == boundary_bucket)
    order = [F.col(_HASH)] + [F.col(c).asc_nulls_last() for c in columns]
    edge = edge.withColumn("__rank", F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order))).filter(
        F.col("__rank") <= F.lit(n) - taken_before
    )
    return whole.select(*columns).unionByName(edge.select(*columns))


def sample_eligible(
    orders: DataFrame,
    n: int,
    seed: int,
    eligible_statuses: tuple[str, ...] = ("completed", "shipped", "returned"),
) -> DataFrame:
    """Exactly n distinct eligible rows, or ``min(n, rows)`` from all rows if too few are eligible."""
    eligible = F.coalesce(F.col("order_status").isin(*eligible_statuses), F.lit(False))
    enough = orders.agg(F.count_if(eligible).alias("k")).scalar() >= n
    pool = orders.filter(eligible | ~enough)
    return take_first_by_hash(pool, n, seed)


def sample_with_top_up(orders: DataFrame, n: int, seed: int, preferred_status: str = "returned") -> DataFrame:
    """Exactly ``min(n, rows)`` rows: preferred rows first, topped up with the others."""
    preferred = F.coalesce(F.col("order_status") == preferred_status, F.lit(False))
    return take_first_by_hash(orders, n, seed, tier=F.when(preferred, 0).otherwise(1))
