"""Roll-ups, joins and revision handling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabmodel.operators.clean import is_float_type, qcol


def _present(df: DataFrame, name: str):
    c = qcol(name)
    return F.when(~F.isnan(c), c) if is_float_type(df.schema[name].dataType) else c


def group_aggregate(df: DataFrame, key: str, sums: Sequence[str] = (), means: Sequence[str] = (),
                    missing: str | None = None) -> DataFrame:
    """Roll rows up by ``key``: named sums and plain (unweighted) means.

    Rows with a null key are dropped and missing cells (null or NaN) are
    skipped; an all-missing group sums to 0 and has a null mean.  Spark's
    partial aggregation combines rows map-side, so a key holding a large
    share of rows costs no more shuffle than any other.  ``missing`` names an
    added struct that counts the missing cells of each rolled-up column.
    """
    aggs = []
    for name in sums:
        total = F.sum(_present(df, name))
        integral = isinstance(df.schema[name].dataType, T.IntegralType)
        aggs.append(F.coalesce(total, F.lit(0)).cast("bigint" if integral else "double").alias(name))
    for name in means:
        v = _present(df, name)
        aggs.append((F.sum(v).cast("double") / F.count(v)).alias(name))
    if missing is not None:
        absent = [(F.count(F.lit(1)) - F.count(_present(df, name))).alias(name) for name in [*sums, *means]]
        aggs.append(F.struct(*absent).alias(missing))
    return df.filter(qcol(key).isNotNull()).groupBy(qcol(key).alias(key)).agg(*aggs)


def merge_tables(tables: Sequence[DataFrame], on: str, null_safe: bool = False,
                 suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Chain inner equi-joins of ``tables`` on the shared column ``on``.

    Unmatched rows vanish and repeated keys multiply.  Non-key columns on
    both sides get the suffixes.  Null keys match only with ``null_safe``.
    The join strategy is Spark's: broadcast when a side is small at run
    time, sort-merge otherwise.
    """
    out = tables[0]
    for right in tables[1:]:
        clash = [c for c in out.columns if c in right.columns and c != on]
        left = out.select(*[qcol(c).alias(c + suffixes[0] if c in clash else c) for c in out.columns])
        other = right.select(*[qcol(c).alias(c + suffixes[1] if c in clash else c) for c in right.columns])
        if not null_safe:
            out = left.join(other, on, "inner")
        else:
            r = other.withColumnRenamed(on, "_right_key")
            out = left.join(r, qcol(on).eqNullSafe(F.col("_right_key")), "inner").drop("_right_key")
    return out


def latest_revision(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the whole row with the greatest ``version``.

    Rows equal in key and version must be copies.  ``max_by`` aggregates
    partially before the shuffle, so repeated rows are combined map-side.
    """
    others = [c for c in df.columns]
    latest = df.groupBy(qcol(key).alias("_key")).agg(
        F.max_by(F.struct(*[qcol(c) for c in others]), qcol(version)).alias("_row"))
    return latest.select("_row.*")


def name_mismatches(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Names present in one source but absent, byte for byte, from another.

    ``sources`` maps a source name to a one-column DataFrame of names.  One
    row per source and distinct name: source, name, n_rows and one
    ``in_<source>`` flag per source.
    """
    counted = {
        s: d.groupBy(F.col(d.columns[0]).alias("name")).agg(F.count(F.lit(1)).alias(f"n_{s}"))
        for s, d in sources.items()
    }
    names = list(counted)
    allnames = counted[names[0]]
    for s in names[1:]:
        allnames = allnames.join(counted[s], "name", "full_outer")
    flags = {s: F.col(f"n_{s}").isNotNull() for s in names}
    parts = []
    for s in names:
        others_missing = [~flags[o] for o in names if o != s]
        anyx = others_missing[0]
        for m in others_missing[1:]:
            anyx = anyx | m
        parts.append(
            allnames.filter(flags[s] & anyx).select(
                F.lit(s).alias("source"), "name", F.col(f"n_{s}").cast("bigint").alias("n_rows"),
                *[flags[o].alias(f"in_{o}") for o in names]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
