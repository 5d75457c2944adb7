"""Global positions and running totals without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` runs in one task, and one
partitioned by a label runs in as many tasks as there are labels.  Here rows
are first put in ordered buckets: either a caller-given expression that is
monotone in the order (a hash prefix, a binned probability) or Spark's own
range partitioning.  Bucket totals form a small table whose running sum gives
each bucket's offset; rows are then ranked inside their bucket only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmodel.session import materialize

# Target rows per ordered bucket when Spark's range partitioning makes them.
ROWS_PERBUCKET = 1_000_000

BUCKET = "_ord_bucket"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def range_buckets(df: DataFrame, order: Sequence[str | Column], rows_per_bucket: int = ROWS_PERBUCKET) -> DataFrame:
    """Add ``_ord_bucket``: the index of the key range holding each row.

    Buckets come from ``repartitionByRange`` and are frozen by a checkpoint,
    so positions computed from them cannot shift if a stage is recomputed.
    """
    n = df.count()
    parts = max(1, math.ceil(n / rows_per_bucket))
    ranged = df.repartitionByRange(parts, *_cols(order)).withColumn(BUCKET, F.spark_partition_id())
    return materialize(ranged)


def ordered_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    bucket: Column | None = None,
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` within ``by``.

    ``bucket`` must be non-decreasing along ``order``; without it, range
    buckets are made.  Rows with equal order keys get distinct positions in
    an unspecified order, so callers pass a unique order.
    """
    by = list(by)
    staged = df.withColumn(BUCKET, bucket) if bucket is not None else range_buckets(df, order)
    counts = staged.groupBy(*by, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*by, BUCKET).orderBy(*_cols(order))
    return (
        staged.join(offsets, [*by, BUCKET])
        .withColumn(name, F.col("_offset") + F.row_number().over(inner) - 1)
        .drop(BUCKET, "_offset")
    )


def totals_before(
    df: DataFrame,
    value: str,
    order: str,
    by: Sequence[str] = (),
    bucket: Column | None = None,
    name: str = "before",
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows strictly earlier in ``order``.

    ``order`` must be unique within ``by`` (for example one row per distinct
    score).  ``bucket`` is as in :func:`ordered_positions`.
    """
    by = list(by)
    staged = df.withColumn(BUCKET, bucket) if bucket is not None else range_buckets(df, [order])
    totals = staged.groupBy(*by, BUCKET).agg(F.sum(value).alias("_t"))
    before = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, BUCKET, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*by, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        staged.join(offsets, [*by, BUCKET])
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(inner), F.lit(0)))
        .drop(BUCKET, "_offset")
    )


def unit_interval_bucket(score: Column, bins: int = 1 << 16) -> Column:
    """Monotone bucket of a score in [0, 1]: ``bins`` equal-width bins."""
    return F.least(F.greatest(F.floor(score * bins), F.lit(0)), F.lit(bins - 1)).cast("int")


def quantile_buckets(df: DataFrame, order: str, name: str = "quantile_bucket", levels: int = 10) -> DataFrame:
    """Add ``name``: a monotone bucket of ``order`` that holds about one of ``2 ** levels`` equal shares of the rows.

    The borders are approximate quantiles of all rows, so crowded values spread
    over as many buckets as even ones.  Equal values share a bucket; nulls are
    in the first one.
    """
    n = 1 << levels
    shares = F.array(*[F.lit(i / n) for i in range(1, n)])
    borders = df.select(F.percentile_approx(order, shares, 10 * n)).scalar()
    # Binary search for the number of borders that are not above the value.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(levels))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get("_borders", at + step - 1) <= F.col(order), at + step).otherwise(at))
    return df.withColumn("_borders", borders).withColumn(name, found).drop("_borders")


def hex_prefix_bucket(hex_digest: Column, digits: int = 4) -> Column:
    """Monotone bucket of a lower-case hex digest: the value of its first digits."""
    return F.conv(F.substring(hex_digest, 1, digits), 16, 10).cast("int")
