"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmodel.session import scratch_dir, write_table


def least_linked(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For nodes on both sides of a link matrix, the least node that a chain of its links leads to.

    Ties between thousands of nodes shrink to one link per node this way.
    """
    left, right = left.copy(), right.copy()
    row, col = np.nonzero(linked)
    before = None
    while len(row) and before != (state := (int(left.sum()), int(right.sum()))):
        before = state
        np.minimum.at(left, row, right[col])
        np.minimum.at(right, col, left[row])
    return left, right


def _both_ways(links: DataFrame) -> DataFrame:
    ends = F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v"))))
    return links.select(ends.alias("e")).select("e.u", "e.v")


def _hooked(pairs: DataFrame) -> DataFrame:
    """Hang the far end ``v`` of every pair, and its near end ``u``, on the least node seen from ``u``."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    joined = pairs.join(least, "u").withColumn("root", F.least("u", "least"))
    hung = F.explode(F.array("u", "v"))
    return joined.select(hung.alias("a"), F.col("root").alias("b")).filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (columns ``a`` and ``b``), as ``node`` and ``component``.

    A component is named by its least node.  Each round hangs larger neighbours,
    then smaller ones, on the least node in sight, until every component is a
    star.  The links of a round are a written table, so a lost executor costs
    one round at most.
    """
    spark = links.sparkSession

    def written(df: DataFrame) -> tuple[DataFrame, tuple]:
        table = write_table(df, scratch_dir(spark, "links"))
        state = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return table, tuple(state)

    current, state = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while state[0]:
        seen = _both_ways(current)
        least = seen.groupBy("u").agg(F.min("v").alias("least"))
        larger = seen.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        current, now = written(_hooked(larger.distinct()))
        if now == state:
            break
        state = now
    roots = current.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("component")), F.struct(F.col("b").alias("node"), F.col("b").alias("component")))).alias("r"))
    return roots.select("r.*").distinct()
