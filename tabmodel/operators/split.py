"""Reproducible holdout splits and stratified folds.

Both are defined by an order over a unique row key, never by physical row
order, so they do not change with partitioning or input order.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmodel.functions.ranking import hex_prefix_bucket, ordered_positions
from tabmodel.session import materialize


def holdout_split(df: DataFrame, key: Column, test_size: float = 0.2, seed: int = 42,
                  name: str = "is_test") -> DataFrame:
    """Add boolean ``name``: true for exactly ``ceil(test_size * n)`` rows.

    Rows are ordered by the hex MD5 of ``'<seed>:' || key`` and then by key;
    the first rows of that order form the test set.  Positions are computed
    per MD5-prefix bucket with bucket offsets, so no single task orders the
    whole table.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    staged = df.withColumn("_digest", digest).withColumn("_key", key)
    n = staged.count()
    n_test = math.ceil(Fraction(str(test_size)) * n)
    ranked = ordered_positions(staged, ["_digest", "_key"], bucket=hex_prefix_bucket(F.col("_digest")),
                               name="_position")
    return ranked.withColumn(name, F.col("_position") < F.lit(n_test)).drop("_digest", "_key", "_position")


def fold_sizes(offset: int, size: int, k: int) -> list[int]:
    """Rows that fold f takes from a class of ``size`` rows after ``offset`` earlier rows.

    Fold f gets one row for each j in [offset, offset + size) with j mod k = f.
    """
    sizes = []
    for f in range(k):
        first = offset + ((f - offset) % k)
        sizes.append(0 if first >= offset + size else (offset + size - 1 - first) // k + 1)
    return sizes


def stratified_folds(df: DataFrame, key: Column, label: str, k: int, name: str = "fold") -> DataFrame:
    """Add int ``name``: k unshuffled folds that keep each class's share.

    Rows are sorted by key.  Classes are taken in order of their first row;
    each class's rows, in key order, fill fold 0 first, then fold 1, and so
    on, with the fold sizes of :func:`fold_sizes`.  Positions within a class
    come from range buckets, so no task holds a whole class.
    """
    staged = materialize(df.withColumn("_key", key))
    classes = (staged.groupBy(label).agg(F.min("_key").alias("_first"), F.count(F.lit(1)).alias("_m"))
               .orderBy("_first").collect())
    ranked = ordered_positions(staged, ["_key"], by=[label], name="_position")
    fold = None
    offset = 0
    for row in classes:
        bounds = []
        start = 0
        for f, size in enumerate(fold_sizes(offset, row["_m"], k)):
            start += size
            bounds.append((start, f))
        offset += row["_m"]
        within = None
        for end, f in bounds:
            cond = F.col("_position") < F.lit(end)
            within = F.when(cond, F.lit(f)) if within is None else within.when(cond, F.lit(f))
        in_class = F.col(label).eqNullSafe(F.lit(row[label]))
        fold = F.when(in_class, within) if fold is None else fold.when(in_class, within)
    if fold is None:
        return staged.drop("_key").withColumn(name, F.lit(None).cast("int"))
    return ranked.withColumn(name, fold.cast("int")).drop("_key", "_position")
