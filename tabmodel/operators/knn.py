"""Exact k-nearest-neighbour search and votes.

MLlib has no exact nearest-neighbour join.  Comparing all pairs grows with the
square of the table, so the search compares a query row only with training rows
that can be among its nearest:

1. Some training rows serve as pivots, about as many as the square root of the
   table's size.  Every training row belongs to the cell of its nearest pivot.
2. Of each cell the least, the k least and the greatest distance to its pivot are
   known, and how many rows of each group (the folds of cross-validation) it holds.
3. By the triangle inequality, a query row at distance ``p`` from a pivot has k
   neighbours within ``p`` plus the cell's k-th distance, counting rows of other
   groups only, and within the greatest ``p + greatest`` of any cells that hold k
   such rows together.  The least of these bounds is the row's reach.  A cell whose
   rows are all farther away (``p - greatest`` or ``least - p``) is never visited.
4. Each cell meets its visitors in one ``cogroup().applyInPandas`` group, which
   emits its k best per query row; a window keeps the k best of all.

Large cells are split, and so are the visitors of a cell, so no group grows with
the table.  Of equal training rows only the k that win ties are compared.

Distances are Euclidean, summed over the features in their given order, so
the same pair gets the same distance in any cell.  Equal distances go to
the smaller training key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabmodel.operators.clean import qcol
from tabmodel.session import scratch_dir, ship_package, write_table

# Largest block of rows on either side of one distance matrix, and the distances
# that one matrix holds at most (4 MiB; a search step needs about ten of them).
MAX_BLOCK_ROWS = 2048
MATRIX_CELLS = 1 << 19
# Query rows that one group holds, rows of a cell in small tables, and pivots, which every task knows.
MAX_VISITORS = 4 * MAX_BLOCK_ROWS
CELL_ROWS = 256
MAX_PIVOTS = 8192
# Candidates that one task ranks, and rows of a large table that one task compares with the pivots.
CANDIDATE_ROWS = 1_000_000
PIVOT_TASK_ROWS = 50_000

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("query_key", T.StringType()),
    T.StructField("neighbour_key", T.StringType()),
    T.StructField("neighbour_label", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
])


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` from all rows of ``y``."""
    dist = np.zeros((len(x), len(y)))
    for j in range(x.shape[1]):
        diff = x[:, j, None] - y[None, :, j]
        dist += diff * diff
    return dist


def _rows_at_once(others: int) -> int:
    """How many rows may meet ``others`` rows in one distance matrix."""
    return max(1, min(MAX_BLOCK_ROWS, MATRIX_CELLS // max(1, others)))


def _local_best(k: int, d: int, grouped: bool):
    fcols = [f"_f{j}" for j in range(d)]

    def best(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if q.empty or t.empty:
            return pd.DataFrame({f.name: pd.Series(dtype="object") for f in CANDIDATE_SCHEMA.fields})
        qx = q[fcols].to_numpy(dtype=np.float64)
        t = t.sort_values("_tk", kind="stable")
        tx = t[fcols].to_numpy(dtype=np.float64)
        if np.isnan(qx).any() or np.isnan(tx).any():
            raise ValueError("nearest-neighbour features must not be null")
        keep = min(k, len(t))
        found = []
        at_once = _rows_at_once(len(t))
        for start in range(0, len(q), at_once):
            dist = _distances(qx[start:start + at_once], tx)
            if grouped:
                dist[q["_qg"].to_numpy()[start:start + at_once, None] == t["_tg"].to_numpy()[None, :]] = np.inf
            # All columns up to the k-th distance, in key order; ties beyond k go after sorting.
            row, col = np.nonzero(dist <= np.partition(dist, keep - 1, axis=1)[:, keep - 1:keep])
            order = np.lexsort((dist[row, col], row))
            row, col = row[order], col[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            row, col = row[rank < keep], col[rank < keep]
            found.append((row + start, col, dist[row, col]))
        rows, cols, vals = (np.concatenate(x) for x in zip(*found))
        ok = np.isfinite(vals)
        tk = t["_tk"].to_numpy()
        tl = t["_tl"].to_numpy()
        return pd.DataFrame({
            "query_key": q["_qk"].to_numpy()[rows[ok]],
            "neighbour_key": tk[cols[ok]],
            "neighbour_label": tl[cols[ok]].astype("int32"),
            "distance": np.sqrt(vals[ok]),
        })

    return best


class Cells:
    """Training rows grouped around pivots: what a query row needs to know to choose the cells it visits."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots

    def learn(self, stats: pd.DataFrame, k: int) -> None:
        """``stats`` has one row per cell and group: rows ``n``, the range ``least`` to ``greatest`` of distances, the k ``nearest``."""
        n_cells = len(self.pivots)
        self.groups = {g: i for i, g in enumerate(sorted(stats["group"].unique()))}
        self.rows = np.zeros((n_cells, len(self.groups)), dtype=np.int64)
        self.rows[stats["cell"], stats["group"].map(self.groups)] = stats["n"]
        self.least, self.greatest = np.full(n_cells, np.inf), np.full(n_cells, -np.inf)
        np.minimum.at(self.least, stats["cell"], stats["least"])
        np.maximum.at(self.greatest, stats["cell"], stats["greatest"])
        # The k-th distance without each group, and in the last row with all groups.
        self.kth = np.full((len(self.groups) + 1, n_cells), np.inf)
        for cell, rows in stats.groupby("cell"):
            nearest, owner = np.concatenate(rows["nearest"].to_list()), np.repeat(rows["group"].map(self.groups), rows["nearest"].map(len))
            for g in range(len(self.groups) + 1):
                others = np.sort(nearest[owner != g])
                if len(others) >= k:
                    self.kth[g, cell] = others[k - 1]
        self.parts = np.maximum(1, -(-self.rows.sum(axis=1) // MAX_BLOCK_ROWS))
        self.first_part = np.cumsum(self.parts) - self.parts

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each row and its distance from the pivot."""
        dist = _distances(x, self.pivots)
        cell = dist.argmin(axis=1)
        return cell, np.sqrt(dist[np.arange(len(x)), cell])

    def visited(self, x: np.ndarray, groups: Sequence | None, k: int) -> np.ndarray:
        """Which cells (columns) can hold one of the k nearest training rows of each row of ``x``."""
        to_pivot = np.sqrt(_distances(x, self.pivots))
        rows = np.broadcast_to(self.rows.sum(axis=1), to_pivot.shape)
        own = np.full(len(x), -1)
        if groups is not None:
            own = np.array([self.groups.get(g, -1) for g in groups])
            rows = rows - np.where(own[:, None] >= 0, self.rows.T[own], 0)
        # Rounding may move a bound by far less than this.
        slack = 1e-12 * (to_pivot + np.maximum(self.greatest, 0))
        upper = np.where(rows > 0, to_pivot + self.greatest + slack, np.inf)
        order = np.argsort(upper, axis=1)
        enough = (np.take_along_axis(rows, order, axis=1).cumsum(axis=1) >= k).argmax(axis=1)
        reach = np.take_along_axis(upper, np.take_along_axis(order, enough[:, None], axis=1), axis=1)
        reach = np.minimum(reach, (to_pivot + self.kth[own] + slack).min(axis=1, keepdims=True))
        lower = np.maximum(to_pivot - self.greatest, self.least - to_pivot) - slack
        return (rows > 0) & (lower <= reach)


def _with_matrix(features: Sequence[str], cells: Cells, add):
    """Pass each batch and its features to ``add``, in slices whose distances to all pivots are few enough."""
    rows = _rows_at_once(len(cells.pivots))

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), rows):
                part = pdf.iloc[start:start + rows].copy()
                x = part[list(features)].to_numpy(dtype=np.float64)
                if np.isnan(x).any():
                    raise ValueError("nearest-neighbour features must not be null")
                yield add(part, x)
    return run


def _spread(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` in as many tasks as its distances to the pivots need; a large table may come in few partitions."""
    if rows <= MAX_VISITORS:
        return df
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / PIVOT_TASK_ROWS)), key)


def _added(df: DataFrame, *fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([*df.schema.fields, *[T.StructField(name, kind) for name, kind in fields]])


def _cells(train: DataFrame, features: Sequence[str], n_train: int, k: int, cell_rows: int) -> Cells:
    """Pivots and what is known of their cells; both are bounded, whatever the table's size."""
    n_pivots = max(1, min(math.ceil(math.sqrt(n_train)), math.ceil(n_train / cell_rows), MAX_PIVOTS))
    chosen = train.orderBy(F.xxhash64("_tk"), "_tk").select(*features).limit(n_pivots).toPandas()
    cells = Cells(np.unique(chosen.to_numpy(dtype=np.float64), axis=0))

    def place(part: pd.DataFrame, x: np.ndarray) -> pd.DataFrame:
        cell, distance = cells.nearest(x)
        return pd.DataFrame({"cell": cell, "group": part["_tg"].to_numpy(), "distance": distance})

    def summarise(batches):
        """One row per cell and group of a whole partition."""
        by = ["cell", "group"]
        sizes, near = [], None
        for placed in _with_matrix(features, cells, place)(batches):
            sizes.append(placed.groupby(by)["distance"].agg(["size", "min", "max"]))
            sizes = [pd.concat(sizes).groupby(level=by).agg({"size": "sum", "min": "min", "max": "max"})]
            near = pd.concat([near, placed]).sort_values("distance").groupby(by).head(k)
        if sizes:
            found = sizes[0].set_axis(["n", "least", "greatest"], axis=1)
            yield found.join(near.groupby(by)["distance"].agg(list).rename("nearest")).reset_index()

    schema = T.StructType([
        T.StructField("cell", T.IntegerType()), T.StructField("group", train.schema["_tg"].dataType), T.StructField("n", T.LongType()),
        T.StructField("least", T.DoubleType()), T.StructField("greatest", T.DoubleType()), T.StructField("nearest", T.ArrayType(T.DoubleType()))])
    cells.learn(_spread(train, "_tk", n_train).select("_tg", *features).mapInPandas(summarise, schema).groupBy("cell", "group").agg(
        F.sum("n").alias("n"), F.min("least").alias("least"), F.max("greatest").alias("greatest"),
        F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))), 1, k).alias("nearest")).toPandas(), k)
    return cells


def _visits(query: DataFrame, features: Sequence[str], cells: Cells, k: int, grouped: bool) -> DataFrame:
    """``query`` with the parts of cells that each row has to meet, as ``_parts``."""
    def choose(part: pd.DataFrame, x: np.ndarray) -> pd.DataFrame:
        visited = cells.visited(x, part["_qg"] if grouped else None, k)
        each = [np.concatenate([np.arange(cells.parts[c]) + cells.first_part[c] for c in np.flatnonzero(row)]) for row in visited]
        return part.assign(_parts=each)

    return query.mapInPandas(_with_matrix(features, cells, choose), _added(query, ("_parts", T.ArrayType(T.IntegerType()))))


def nearest_neighbours(query: DataFrame, train: DataFrame, key: str, features: Sequence[str],
                       label: str, k: int, group: str | None = None,
                       cell_rows: int = CELL_ROWS) -> DataFrame:
    """The k nearest training rows of every query row, exactly.

    ``key`` is a unique string column on both sides and ``label`` an int
    column of ``train``.  With ``group``, a column of few values, a query row
    only meets training rows of another group (the folds of cross-validation).
    Returns query_key, rank (1 is nearest), neighbour_key, neighbour_label,
    distance.  A null feature, or k above the training rows a query row may
    meet, is an error.  Cells hold at least about ``cell_rows`` rows.
    """
    spark = query.sparkSession
    ship_package(spark)
    fcols = [f"_f{j}" for j in range(len(features))]
    values = [qcol(f).cast("double").alias(c) for f, c in zip(features, fcols)]
    q = query.select(qcol(key).alias("_qk"), *values, *([qcol(group).alias("_qg")] if group else []))
    t = train.select(qcol(key).alias("_tk"), qcol(label).cast("int").alias("_tl"), *values,
                     (qcol(group) if group else F.lit(0)).alias("_tg"))
    sizes = [r["count"] for r in t.groupBy("_tg").count().collect()]
    n_train = sum(sizes)
    reachable = n_train - (max(sizes, default=0) if group else 0)
    if k > reachable:
        raise ValueError(f"k={k} exceeds the {reachable} training rows available to a query row")

    cells = _cells(t, fcols, n_train, k, cell_rows)
    if cells.parts.max() > 1:
        copies = Window.partitionBy(*fcols, "_tg").orderBy("_tk")
        t = t.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") <= k).drop("_copy")

    def part_of(part: pd.DataFrame, x: np.ndarray) -> pd.DataFrame:
        cell, _ = cells.nearest(x)
        return part.assign(_part=cells.first_part[cell] + part["_spread"].to_numpy() % cells.parts[cell]).drop(columns="_spread")

    spread = _spread(t, "_tk", n_train).withColumn("_spread", F.pmod(F.xxhash64("_tk"), F.lit(1 << 30)))
    t = spread.mapInPandas(_with_matrix(fcols, cells, part_of), _added(t, ("_part", T.IntegerType())))
    n_query = query.count()
    visits = _visits(_spread(q, "_qk", n_query), fcols, cells, k, group is not None)
    if n_query > MAX_VISITORS:
        visits = write_table(visits, scratch_dir(spark, "visits"))
        q = visits.withColumn("_part", F.explode("_parts")).drop("_parts")
        shares = q.groupBy("_part").agg(F.count(F.lit(1)).alias("_visitors"))
        shares = shares.withColumn("_shares", F.ceil(F.col("_visitors") / MAX_VISITORS).cast("int"))
        shares = write_table(shares, scratch_dir(spark, "shares"))
        found = k * shares.agg(F.sum("_visitors")).first()[0]
        shares = shares.drop("_visitors")
        q = q.join(F.broadcast(shares), "_part").withColumn("_share", F.pmod(F.xxhash64("_qk"), F.col("_shares")).cast("int")).drop("_shares")
        t = t.join(F.broadcast(shares), "_part").withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))).drop("_shares")
        # Cells differ in their visitors, so each core gets several lots of them.
        lots = max(4 * spark.sparkContext.defaultParallelism, math.ceil(found / CANDIDATE_ROWS))
        q, t = (side.repartition(lots, "_part", "_share") for side in (q, t))
    else:
        q = visits.withColumn("_part", F.explode("_parts")).drop("_parts").withColumn("_share", F.lit(0))
        t = t.withColumn("_share", F.lit(0))
        found = 0
    candidates = (q.groupBy("_part", "_share").cogroup(t.groupBy("_part", "_share"))
                  .applyInPandas(_local_best(k, len(fcols), group is not None), CANDIDATE_SCHEMA))
    if found > CANDIDATE_ROWS:
        # As many tasks as the candidates need, whatever the session's number of shuffle partitions.
        tasks = max(spark.sparkContext.defaultParallelism, math.ceil(found / CANDIDATE_ROWS))
        candidates = candidates.repartition(tasks, "query_key")
    nearest = Window.partitionBy("query_key").orderBy("distance", "neighbour_key")
    return (candidates.withColumn("rank", F.row_number().over(nearest))
            .filter(F.col("rank") <= k)
            .select("query_key", F.col("rank").cast("int"), "neighbour_key", "neighbour_label", "distance"))


def _votes(neighbours: DataFrame) -> DataFrame:
    """Running vote totals per query row over ranks 1..r."""
    upto = Window.partitionBy("query_key").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    y = F.col("neighbour_label").cast("double")
    dist = F.col("distance")
    zero = (dist == 0).cast("double")
    inv = F.when(dist > 0, 1.0 / dist).otherwise(F.lit(0.0))
    return neighbours.select(
        "query_key", "rank",
        F.sum(y).over(upto).alias("_hits"),
        F.sum(zero).over(upto).alias("_zeros"),
        F.sum(zero * y).over(upto).alias("_zero_hits"),
        F.sum(inv).over(upto).alias("_weight"),
        F.sum(inv * y).over(upto).alias("_weight_hits"),
    )


def _uniform(v: DataFrame) -> Column:
    return v["_hits"] / v["rank"]


def _distance(v: DataFrame) -> Column:
    return F.when(v["_zeros"] > 0, v["_zero_hits"] / v["_zeros"]).otherwise(v["_weight_hits"] / v["_weight"])


def _predict(p: Column) -> Column:
    return F.when(p > 0.5, F.lit(1)).otherwise(F.lit(0)).cast("int")


def vote(neighbours: DataFrame, k: int, weights: str = "uniform") -> DataFrame:
    """Class-1 probability and prediction from the k nearest neighbours.

    uniform: the share of neighbours with label 1.  distance: weights
    1 / distance, or, when some neighbour is at distance 0, equal weights
    for those at distance 0 only.  prediction is 1 only when probability
    exceeds 0.5, so a tied vote gives 0.
    """
    # The search guarantees exactly k neighbours per query row.
    last = _votes(neighbours.filter(F.col("rank") <= k)).filter(F.col("rank") == k)
    p = _uniform(last) if weights == "uniform" else _distance(last)
    return last.select("query_key", p.alias("probability"), _predict(p).alias("prediction"))


def grid_votes(neighbours: DataFrame, max_k: int, weightings: Sequence[str] = ("uniform", "distance")) -> DataFrame:
    """Votes of every candidate n_neighbors 1..max_k under each weighting.

    One neighbour search at max_k serves all candidates: the votes of k
    neighbours are running totals up to rank k.
    """
    v = _votes(neighbours.filter(F.col("rank") <= max_k))
    parts = []
    for weights in weightings:
        p = _uniform(v) if weights == "uniform" else _distance(v)
        parts.append(v.select("query_key", F.col("rank").cast("int").alias("n_neighbors"),
                              F.lit(weights).alias("weights"), p.alias("probability"),
                              _predict(p).alias("prediction")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
