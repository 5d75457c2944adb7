"""How far the sources of each language differ in their use of words.

Terms are runs of letters and non-ASCII characters, with A-Z lower-cased.  A
language keeps the terms that at least three of its documents hold.  A group (a
language's source) gives a term that it holds ``count`` times the smoothed share
``p = 1 + floor(10^9 (count + 1) / (N + V))``: N counts the group's kept terms, V
the language's.  Group p diverges from q by ``floor((p - q)^2 / q)`` at each term.

A share depends on the count alone, so two groups need no term-by-term comparison,
only a joint table: how many terms does the first hold a times and the second b
times?  Each block of terms is a 0/1 matrix with a column for every (group, count)
that occurs, zero included.  Its product with its own transpose holds the joint
tables of all pairs of groups at once; pricing them gives the block's part of each
divergence.  All arithmetic is exact.

Null texts, languages and sources count as empty strings.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmodel.session import scratch_dir, ship_package, write_table

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Distinct terms of all groups that a task holds before it passes its counts on.
HELD_TERMS = 400_000
# Bytes of text whose terms are merged in one part.
PART_BYTES = 8_000_000
# Terms times groups in a block of the product, groups on one side of it, and columns of one matrix.
BLOCK_CELLS = 200_000
BLOCK_GROUPS = 256
BLOCK_COLUMNS = 2048

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def kept_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` there and ``all_n`` in the language, for terms in enough documents.

    ``first`` is 1 in one row of each of a language's terms and 0 in its others.
    Tasks pass their counts on in packed rows, one for each language and part of
    the vocabulary; all counts of a term meet in one part.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil((size + 1) / PART_BYTES)

    def packed(held: dict) -> Iterator[pa.RecordBatch]:
        for lang in {lang for lang, _ in held}:
            groups = {source: counts for (la, source), counts in held.items() if la == lang}
            terms = [term for total, _ in groups.values() for term in total]
            part = np.fromiter(map(zlib.crc32, terms), np.int64, len(terms)) % parts
            order = np.argsort(part, kind="stable")
            found, starts = np.unique(part[order], return_index=True)
            bounds = pa.array(np.append(starts, len(order)).astype(np.int32))
            columns = [
                pa.array(list(groups), pa.string()).take(pa.array(np.repeat(np.arange(len(groups)), [len(t) for t, _ in groups.values()]))),
                pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array(np.fromiter(chain.from_iterable(t.values() for t, _ in groups.values()), np.int64, len(terms))),
                pa.array(np.fromiter(chain.from_iterable(map(seen.__getitem__, t) for t, seen in groups.values()), np.int64, len(terms))),
            ]
            lists = [pa.ListArray.from_arrays(bounds, c.take(pa.array(order))) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), *lists], names=["lang", "part", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
                total, seen = held.setdefault((lang, source), (Counter(), Counter()))
                terms = text.as_buffer().to_pybytes().translate(_LETTERS).split() if text.is_valid else []
                size -= len(total)
                total.update(terms)
                seen.update(set(terms))
                size += len(total)
                if size > HELD_TERMS:
                    yield from packed(held)
                    held, size = {}, 0
        yield from packed(held)

    def merge(table: pa.Table) -> pa.Table:
        flat = pa.table({c: pa.compute.list_flatten(table[c]) for c in ("source", "term", "n", "docs")})
        counts = flat.group_by(["source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
        totals = counts.group_by("term").aggregate([("n_sum", "sum"), ("docs_sum", "sum")])
        kept = totals.filter(pa.compute.field("docs_sum_sum") >= MIN_DOCUMENTS)
        at = pa.compute.index_in(counts["term"], value_set=kept["term"].combine_chunks())
        found = counts.filter(at.is_valid())
        at = at.drop_null()
        first = np.zeros(len(found), dtype=np.int64)
        first[np.unique(np.asarray(at), return_index=True)[1]] = 1
        lang = pa.array([table["lang"][0].as_py()] * len(found), pa.string())
        return pa.table({"lang": lang, "source": found["source"], "term": found["term"], "n": found["n_sum"], "all_n": kept["n_sum_sum"].take(at), "first": first})

    keys = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    counts = docs.select(*keys, "text").mapInArrow(count, "lang string, part long, source array<string>, term array<string>, n array<long>, docs array<long>")
    return counts.groupBy("lang", "part").applyInArrow(merge, "lang string, source string, term string, n long, all_n long, first long")


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, in billionths and at least 1; exact in 64 bits up to 10^13 words."""
    whole = total + terms
    first = (count + 1) * 100_000
    rest = (first % whole) * 10_000
    return F.call_function("div", first, whole) * 10_000 + F.call_function("div", rest, whole) + 1


def priced_products(levels: np.ndarray, shares: np.ndarray, wanted: int) -> np.ndarray:
    """Divergence of the first ``wanted`` groups from every group, summed over the terms.

    ``levels`` holds a number for each term (row) and group (column) that tells the
    group's counts apart, and ``shares`` the share that goes with it.
    """
    terms, groups = levels.shape
    out = np.zeros((wanted, groups), dtype=np.int64)
    start = 0
    while start < terms:
        step = min(1 << 14, terms - start)
        while True:  # Frequent terms have counts of their own, so their matrices take fewer rows.
            part = levels[start : start + step]
            ordered = np.sort(part, axis=0)
            columns = groups + int((np.diff(ordered, axis=0) != 0).sum())
            if columns <= max(BLOCK_COLUMNS, 2 * groups) or step == 1:
                break
            step = max(1, step // 2)
        hot = np.zeros((step, columns), dtype=np.float32)
        owner, price = np.empty(columns, dtype=np.int64), np.empty(columns, dtype=np.int64)
        at = 0
        for g in range(groups):
            _, first, inverse = np.unique(part[:, g], return_index=True, return_inverse=True)
            hot[np.arange(step), at + inverse] = 1
            owner[at : at + len(first)] = g
            price[at : at + len(first)] = shares[start + first, g]
            at += len(first)
        rows = int(np.searchsorted(owner, wanted))
        for a in range(0, rows, BLOCK_COLUMNS):
            b = min(a + BLOCK_COLUMNS, rows)
            joint = hot[:, a:b].T @ hot  # Counts up to 2^14 are exact in single precision.
            i, j = np.nonzero(joint)
            p, q = price[a + i], price[j]
            np.add.at(out, (owner[a + i], owner[j]), joint[i, j].astype(np.int64) * ((p - q) * (p - q) // q))
        start += step
    return out


def _block_divergence(table: pa.Table) -> pa.Table:
    """One block of terms: what it adds to the divergence of the wanted groups from all groups."""
    is_group = np.asarray(table["term"].is_null())
    order = np.argsort(~np.asarray(table["wanted"])[is_group], kind="stable")
    groups = table.filter(pa.array(is_group)).take(pa.array(order))
    wanted = int(np.asarray(groups["wanted"]).sum())
    names = groups["source"].combine_chunks()
    entries = table.filter(pa.array(~is_group))
    column = np.asarray(pa.compute.index_in(entries["source"].combine_chunks(), value_set=names))
    terms = entries["term"].combine_chunks().dictionary_encode()
    row = np.asarray(terms.indices)
    n = len(terms.dictionary)
    total = np.zeros(n, dtype=np.int64)
    count = np.asarray(entries["n"])
    total[row] = np.maximum(total[row], np.asarray(entries["all_n"]))
    rank = np.empty(n, dtype=np.int64)
    rank[np.argsort(total, kind="stable")] = np.arange(n)
    levels = np.zeros((n, len(names)), dtype=np.int64)
    shares = np.repeat(np.asarray(groups["p"])[None, :], n, axis=0)
    levels[rank[row], column] = count
    shares[rank[row], column] = np.asarray(entries["p"])
    value = priced_products(levels, shares, wanted)
    i, j = np.nonzero(np.arange(wanted)[:, None] != np.arange(len(names))[None, :])
    lang = pa.array([table["lang"][0].as_py()] * len(i), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(i)), "item": names.take(pa.array(j)), "value": value[i, j]})


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence of every source from every other of its language, and the terms that set it apart.

    Rows of part ``pair`` give the divergence from the source ``item``; rows of part
    ``term`` give a term that the source uses more than its language does.
    """
    spark = docs.sparkSession
    entries = write_table(kept_terms(docs), scratch_dir(spark, "terms"))

    # One row per group and one per language: few, whatever the size of the corpus.
    sizes = entries.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    whole = entries.groupBy("lang").agg(F.sum("n").alias("lang_size"), F.sum("first").alias("terms"))
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = groups.join(sizes, ["lang", "source"], "left").join(whole, "lang", "left").fillna(0, ["size", "lang_size", "terms"])
    tile = F.floor((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) / BLOCK_GROUPS)
    cells = F.col("terms") * F.count(F.lit(1)).over(Window.partitionBy("lang"))
    groups = groups.withColumn("tile", tile.cast("int")).withColumn("blocks", F.ceil((cells + 1) / BLOCK_CELLS).cast("int"))
    groups = groups.withColumn("tiles", F.max("tile").over(Window.partitionBy("lang")))
    groups = write_table(groups, scratch_dir(spark, "groups"))

    priced = entries.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("size"), F.col("terms")))
    sides = F.explode(F.sequence(F.lit(0), F.col("tiles"))).alias("side")
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")
    cells = priced.select("lang", "source", "term", "n", "all_n", "p", F.lit(False).alias("wanted"), block, sides)
    empty = F.when(F.col("terms") > 0, share(F.lit(0).cast("long"), F.col("size"), F.col("terms"))).otherwise(1)
    heads = groups.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("all_n"),
        empty.alias("p"), "tile", "block", sides)
    heads = heads.withColumn("wanted", F.col("tile") == F.col("side")).select(cells.columns)
    pairs = cells.unionAll(heads).groupBy("lang", "block", "side").applyInArrow(_block_divergence, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    q = share(F.col("all_n"), F.col("lang_size"), F.col("terms"))
    above = priced.withColumn("q", q).filter("p > q").selectExpr("lang", "source", "term AS item", "(p - q) * (p - q) div q AS value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = [df.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part)) for df, part in ((pairs, "pair"), (above, "term"))]
    return ranked[0].select(columns).unionAll(ranked[1].filter(F.col("rank") <= top_terms).select(columns))
