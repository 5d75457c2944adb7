"""Row and column cleaning operators.

Column pruning depends on cell values, so each table is profiled by one
aggregate job whose single result row tells which columns to keep; the rest
is an ordinary ``select`` that Catalyst prunes down to the scan.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabmodel.functions.ranking import BUCKET, range_buckets
from tabmodel.functions.text import SUPPRESSION_MARKER, missing_cell, missing_value

# Rows by position up to here are found by a top-k in one task.
NEAR_START = 100_000


def qcol(name: str) -> Column:
    """Column by exact name, safe for names holding dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def column_flags(df: DataFrame, checks: Mapping[str, Column]) -> dict[str, object]:
    """Evaluate named aggregate expressions in one job; return name -> value."""
    names = list(checks)
    row = df.agg(*[checks[n].alias(f"c{i}") for i, n in enumerate(names)]).first()
    return {n: row[f"c{i}"] for i, n in enumerate(names)}


def null_columns(df: DataFrame, text_tokens: Sequence[str] | None = None) -> list[str]:
    """Names of columns holding at least one missing cell, in column order.

    Null counts as missing, and so does NaN in a float column.  With
    ``text_tokens``, string cells equal to a token count as missing too.
    """
    checks = {}
    for f in df.schema.fields:
        c = qcol(f.name)
        if text_tokens is not None and isinstance(f.dataType, T.StringType):
            miss = missing_cell(c, text_tokens)
        else:
            miss = missing_value(c, is_float_type(f.dataType))
        checks[f.name] = F.bool_or(miss)
    flags = column_flags(df, checks) if checks else {}
    return [n for n in df.columns if flags.get(n)]


def marker_columns(df: DataFrame, markers: Iterable[str] = (SUPPRESSION_MARKER,)) -> list[str]:
    """Names of string columns in which some cell equals a marker exactly."""
    markers = list(markers)
    checks = {
        f.name: F.bool_or(qcol(f.name).isin(*markers))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    flags = column_flags(df, checks) if checks else {}
    return [n for n in df.columns if flags.get(n)]


def drop_null_columns(df: DataFrame, text_tokens: Sequence[str] | None = None) -> DataFrame:
    """Drop every column with at least one missing cell; keep all rows.

    An empty table keeps all its columns.
    """
    gone = set(null_columns(df, text_tokens))
    return df.select(*[qcol(c) for c in df.columns if c not in gone])


def drop_marker_columns(df: DataFrame, markers: Iterable[str] = (SUPPRESSION_MARKER,)) -> DataFrame:
    """Drop every column in which some cell equals a marker (whole cell, exact case)."""
    gone = set(marker_columns(df, markers))
    return df.select(*[qcol(c) for c in df.columns if c not in gone])


def drop_named_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns; fail naming any column the table lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot drop columns the table lacks: {missing}")
    gone = set(names)
    return df.select(*[qcol(c) for c in df.columns if c not in gone])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; fail on an unknown source or a clash with an existing name."""
    missing = [old for old in mapping if old not in df.columns]
    if missing:
        raise ValueError(f"cannot rename columns the table lacks: {missing}")
    kept = [c for c in df.columns if c not in mapping]
    clash = [new for new in mapping.values() if new in kept]
    if clash:
        raise ValueError(f"renaming onto existing columns: {clash}")
    return df.select(*[qcol(c).alias(mapping.get(c, c)) for c in df.columns])


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep the integer, decimal and floating columns, in order."""
    return df.select(*[qcol(f.name) for f in df.schema.fields if is_numeric_type(f.dataType)])


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of numeric columns, in order, leaving out ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in skip]


def threshold_label(df: DataFrame, column: str, threshold: float, name: str) -> DataFrame:
    """Add int ``name``: 1 where ``column`` >= threshold, else 0; null or NaN gives 0."""
    c = qcol(column)
    hit = ~F.isnan(c.cast("double")) & (c >= F.lit(threshold))
    return df.withColumn(name, F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int"))


def drop_descriptive_rows(df: DataFrame, column: str = "GEO_ID", value: str = "Geography") -> DataFrame:
    """Remove rows whose ``column`` equals ``value`` exactly; keep every other row."""
    return df.filter(~qcol(column).eqNullSafe(F.lit(value)))


def _null_safe_match(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [qcol(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(columns)])


def _drop_within_ranges(df: DataFrame, positions: Sequence[int], order: Sequence[Column]) -> DataFrame:
    """Remove rows by sorted position; only key ranges that hold one are sorted."""
    ranged = range_buckets(df, order)
    sizes = ranged.groupBy(BUCKET).count().orderBy(BUCKET).collect()  # one row per range
    starts = [0, *accumulate(r["count"] for r in sizes)]
    within: dict[int, list[int]] = {}
    for p in positions:
        if p < starts[-1]:
            i = bisect_right(starts, p) - 1
            within.setdefault(sizes[i][BUCKET], []).append(p - starts[i])
    if not within:
        return df
    at = F.row_number().over(Window.partitionBy(BUCKET).orderBy(*order)) - 1
    touched = ranged.filter(F.col(BUCKET).isin(list(within))).withColumn("_position", at)
    chosen = reduce(lambda a, b: a | b, [(F.col(BUCKET) == b) & F.col("_position").isin(found) for b, found in within.items()])
    left = touched.filter(~chosen).drop("_position")
    return ranged.filter(~F.col(BUCKET).isin(list(within))).unionByName(left).drop(BUCKET)


def drop_rows_by_position(df: DataFrame, positions: Iterable[int], order: Sequence[str]) -> DataFrame:
    """Remove the rows at 0-based ``positions`` of ``order``; keep the rest.

    Positions near the start take a bounded top-k, whose chosen rows are removed
    as a multiset.  For deeper ones the table is dealt into key ranges, whose sizes
    tell where each position lies, and only those ranges are sorted.  Dropping one
    of two identical rows leaves the other.  Positions past the end remove nothing.
    """
    wanted = sorted({int(p) for p in positions if int(p) >= 0})
    if not wanted:
        return df
    names = df.columns
    tie_break = [qcol(c).asc_nulls_first() for c in names]
    order_cols = [qcol(c).asc_nulls_first() for c in order] + tie_break
    if wanted[-1] >= NEAR_START:
        return _drop_within_ranges(df, wanted, order_cols)
    head = df.orderBy(*order_cols).limit(wanted[-1] + 1)
    at = F.row_number().over(Window.orderBy(*order_cols)) - 1
    chosen = head.withColumn("_position", at).filter(F.col("_position").isin(wanted)).drop("_position")
    # At most max(positions) + 1 rows: a proven bound, so broadcasting is safe.
    keys = F.broadcast(chosen.distinct().select(*[qcol(c).alias(f"_k{i}") for i, c in enumerate(names)]))
    touched = df.join(keys, _null_safe_match(names), "left_semi")
    untouched = df.join(keys, _null_safe_match(names), "left_anti")
    return untouched.unionByName(touched.exceptAll(chosen))
