"""Dense rank over a whole table without a single-partition window.

``dense_rank().over(Window.orderBy(v))`` moves every row into one task.  Here
the rank is computed on the *distinct* values only, which a partial
aggregation collapses map-side (so a value shared by a third of the rows costs
nothing extra), and the distinct values are ranked in parallel:

1. Each distinct value goes to an order-preserving bucket,
   ``floor(16 * sign(v) * log2(1 + |v|))``: equal values share a bucket and a
   larger value never lands in a lower bucket.  The bucket is a fixed function
   of the value, so no sampling pass is needed and every re-execution puts a
   value in the same bucket.  For ``decimal(18,2)`` amounts there are at most
   about 1,700 buckets (at most 65,538 for any double), so the per-bucket
   table below has a proven size bound.
2. Values are ranked inside their bucket, and offset by the number of
   distinct values in all buckets before it (a running sum over the small
   per-bucket table, which is broadcast).
3. Ranks, plus one row ranking NULL last, are joined back to the rows on the
   value (NULL-safe).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_V = "__rank_value"
_B = "__rank_bucket"
_STEPS_PER_OCTAVE = 16


def _bucket(value: F.Column) -> F.Column:
    v = value.cast("double")
    return F.floor(F.signum(v) * F.log2(F.abs(v) + 1) * _STEPS_PER_OCTAVE).cast("int")


def global_dense_rank(df: DataFrame, value_col: str, rank_col: str, descending: bool = True) -> DataFrame:
    """Add ``rank_col`` = dense rank of numeric ``value_col`` over all rows (1 = first).

    NULL values rank after every non-NULL value.  The rank is a ``bigint``.
    """
    values = (
        df.select(F.col(value_col).alias(_V))
        .filter(F.col(_V).isNotNull())
        .distinct()
        .withColumn(_B, _bucket(F.col(_V)))
    )
    value_order = F.col(_V).desc() if descending else F.col(_V).asc()
    bucket_order = F.col(_B).desc() if descending else F.col(_B).asc()
    local = values.withColumn("__local", F.row_number().over(Window.partitionBy(_B).orderBy(value_order)))
    counts = values.groupBy(_B).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _B,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    ranks = local.join(F.broadcast(offsets), _B).select(
        _V, (F.col("__offset") + F.col("__local")).cast("bigint").alias(rank_col)
    )
    # NULL ranks after every value: one more row, keyed by NULL, from the bucket counts.
    value_type = df.schema[value_col].dataType
    null_row = counts.agg((F.coalesce(F.sum("__n"), F.lit(0)) + 1).cast("bigint").alias(rank_col)).select(
        F.lit(None).cast(value_type).alias(_V), rank_col
    )
    ranks = ranks.unionByName(null_row)

    joined = df.join(ranks, df[value_col].eqNullSafe(ranks[_V]), "left")
    return joined.select(*[df[c] for c in df.columns], F.col(rank_col))
