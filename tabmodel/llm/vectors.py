"""Near-duplicate vectors by an inverted multi-index.

Each half of the unit vectors has a codebook of its own, and pairs of codes form
the cells of a grid.  A vector visits the grid's cells in order of how far it
would have to move to fall into them, until the cells visited hold the target
share of all vectors at the similarity threshold.  What it meets there is
compared in double precision.

Copies of a vector are searched once and counted as often as they occur.  Vectors
of each length have a grid of their own and link only with each other.  Vectors
that are null, zero, or hold null or non-finite components link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmodel.llm.components import connected_components, least_linked
from tabmodel.session import scratch_dir, ship_package, write_table

# The codebooks are fitted on so many vectors at most, drawn by hash.
SAMPLE = 20_000
VECTORS_PER_CELL = 500
MAX_CODES = 256
# Vectors on either side of one comparison task.
BLOCK = 2048
TARGET_RECALL = 0.9995


def _codebook(points: np.ndarray, n_codes: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``n_codes`` clusters, by alternating assignment and averaging."""
    rng = np.random.default_rng(0)
    centres = points[rng.choice(len(points), size=min(n_codes, len(points)), replace=False)]
    for _ in range(rounds):
        code = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        filled, inverse, sizes = np.unique(code, return_inverse=True, return_counts=True)
        order = np.argsort(inverse, kind="stable")
        centres[filled] = np.add.reduceat(points[order], np.cumsum(sizes) - sizes) / sizes[:, None]
    return centres


class Grid:
    """The product of two codebooks, and the effort after which a search may stop."""

    def __init__(self, sample: np.ndarray, n_codes: int, similarity: float, recall: float) -> None:
        self.cut = sample.shape[1] // 2
        self.books = [_codebook(half, n_codes) for half in self._halves(sample)]
        rng = np.random.default_rng(1)
        step = rng.standard_normal(sample.shape)
        step -= (step * sample).sum(axis=1, keepdims=True) * sample
        step /= np.maximum(np.linalg.norm(step, axis=1, keepdims=True), 1e-12)
        neighbours = similarity * sample + math.sqrt(1 - similarity**2) * step
        rows = np.arange(len(sample))
        efforts = [e[rows, np.argmin(f, axis=1)] for e, f in zip(self._efforts(sample), self._efforts(neighbours), strict=True)]
        self.limit = float(np.quantile(sum(efforts), recall))

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, : self.cut], x[:, self.cut :]

    def _efforts(self, x: np.ndarray) -> list[np.ndarray]:
        """Squared distance of each half to the border of each code's region; 0 for its own code."""
        out = []
        for half, book in zip(self._halves(x), self.books, strict=True):
            far = (half**2).sum(axis=1, keepdims=True) + (book**2).sum(axis=1) - 2 * half @ book.T
            own = np.argmin(far, axis=1)
            apart = np.sqrt(np.maximum(((book[:, None] - book[None]) ** 2).sum(axis=2), 1e-24))[own]
            effort = ((far - far[np.arange(len(far)), own][:, None]) / (2 * apart)) ** 2
            effort[np.arange(len(far)), own] = -1e-12
            out.append(effort)
        return out

    def visits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, cell and whether it is the row's own cell, for all cells that the rows visit."""
        first, second = self._efforts(x)
        order = [np.argsort(e, axis=1) for e in (first, second)]
        ranked = [np.take_along_axis(e, o, axis=1) for e, o in zip((first, second), order, strict=True)]
        rows, cells, own = [], [], []
        for i in range(first.shape[1]):
            for j in range(second.shape[1]):
                within = np.flatnonzero(ranked[0][:, i] + ranked[1][:, j] <= max(self.limit, 0.0))
                if not len(within):
                    break
                rows.append(within)
                cells.append(order[0][within, i] * second.shape[1] + order[1][within, j])
                own.append(np.full(len(within), i == 0 and j == 0))
            if j == 0 and not len(within):
                break
        return np.concatenate(rows), np.concatenate(cells), np.concatenate(own)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision from a column of float lists of equal length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors that have a direction."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return vectors.filter(F.coalesce(sound, F.lit(False)))


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """Count the links from visitors to residents of a cell, and tie linked vectors to the least of their cluster."""
    ids, weight, home = (table[c].to_numpy() for c in ("first", "weight", "home"))
    x = _matrix(table["embedding"])
    guest, host = np.flatnonzero(~home), np.flatnonzero(home)
    near = x[guest] @ x[host].T >= similarity
    near |= ids[guest][:, None] == ids[host][None]
    links = near @ weight[host]
    root_guest, root_host = least_linked(ids[guest], ids[host], near)
    return pa.table({
        "first": np.concatenate((ids[guest], ids[host])), "n": np.concatenate((links, np.zeros(len(host), dtype=np.int64))).astype(np.int64),
        "root": np.concatenate((root_guest, root_host)),
    })


def _linked(usable: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``of`` (a vector), ``n_links`` and ``component_id``, for vectors of one length."""
    spark = usable.sparkSession
    distinct = write_table(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("weight")), scratch_dir(spark, "vectors")
    )
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("first"), "first").limit(SAMPLE).select("embedding").toArrow()
    n_codes = min(MAX_CODES, max(1, round(math.sqrt(n / VECTORS_PER_CELL))))
    grid = spark.sparkContext.broadcast(Grid(_matrix(sample["embedding"]), n_codes, similarity, recall))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                row, cell, own = grid.value.visits(_matrix(part["embedding"]))
                found = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [found["first"], found["weight"], found["embedding"], pa.array(cell.astype(np.int32)), pa.array(own)],
                    names=["first", "weight", "embedding", "cell", "own"],
                )

    visits = distinct.select("first", "weight", "embedding").mapInArrow(
        visit, "first long, weight long, embedding array<double>, cell int, own boolean"
    )
    visits = write_table(visits, scratch_dir(spark, "visits"))
    # A cell's visitors and residents are dealt into blocks, and every block of one side meets every block of the other.
    blocks = visits.groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).alias("guests"), F.ceil(F.greatest(F.sum(F.col("own").cast("long")), F.lit(1)) / BLOCK).alias("hosts")
    )
    sized = visits.join(F.broadcast(blocks), "cell")
    all_of = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    one_of = lambda n: F.pmod(F.xxhash64("first"), F.col(n))
    kept = ["cell", "first", "weight", "embedding"]
    guests = sized.select(*kept, F.lit(False).alias("home"), one_of("guests").alias("guest"), all_of("hosts").alias("host"))
    hosts = sized.filter("own").select(*kept, F.lit(True).alias("home"), all_of("guests").alias("guest"), one_of("hosts").alias("host"))
    met = guests.unionByName(hosts).groupBy("cell", "guest", "host").applyInArrow(
        lambda table: _compare(table, similarity), "first long, n long, root long"
    )
    met = write_table(met, scratch_dir(spark, "met"))
    links = met.groupBy("first").agg(F.sum("n").alias("n"))
    classes = connected_components(met.filter("first != root").select(F.col("first").alias("a"), F.col("root").alias("b")))
    found = distinct.join(links, "first").join(classes.withColumnRenamed("node", "first"), "first", "left")
    found = found.select(F.col("embedding"), (F.col("n") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    return usable.select("vec_id", "embedding").join(found, "embedding").select(F.col("vec_id").alias("of"), "n_links", "component_id")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95, recall: float = TARGET_RECALL) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors at least so similar), ``component_id`` and ``kept``."""
    ship_package(vectors.sparkSession)
    rows = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].cast("array<double>").alias("embedding"))
    usable = _usable(rows)
    lengths = [r["length"] for r in usable.select(F.size("embedding").alias("length")).distinct().orderBy("length").collect()]
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    members = reduce(DataFrame.unionByName, [_linked(usable.filter(F.size("embedding") == n), similarity, recall) for n in lengths])
    out = rows.select("vec_id").join(members, F.col("vec_id") == F.col("of"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
