"""Mix the sources of a corpus to target weights, measured in words.

Every document gets a hash-random key.  Within each source the documents stand
in key order, running totals of their sizes are computed range by range, and
the source is cut where its budget ends.  What a source's budget holds beyond
its own size is filled by whole repetitions first.  The cuts are one row per
source, so applying them moves no text.

Texts without words and null texts have size 0 and are never taken.  A null
source is a source of its own.  Rows that are equal in id, source and text
share one key and split what falls to that key evenly.  An empty table gives
an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmodel.functions.ranking import totals_before
from tabmodel.llm.words import word_count
from tabmodel.session import scratch_dir, write_table

# Rows per key range; ranges of one source are summed and sorted in parallel.
ROWS_PER_RANGE = 50_000
LEAST_RANGE_BITS = 8
# Above this many sources the cuts are joined by a shuffle, not sent to every executor.
MAX_BROADCAST_SOURCES = 10_000


def _group(source: Column) -> Column:
    """The source as a value that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc`` (the whole row), its ``size`` in words, its source and its random key."""
    return docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
        _group(docs["source"]).alias("mix_source"),
        word_count(docs["text"]).alias("size"),
        F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]).alias("mix_key"),
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Words to take from each source: ``mix_source``, ``source_size``, ``target``.

    Sources in code-point order, null last, take the weights in turn.  Together
    they get ``share`` times all words.  No target passes ``max_epochs`` times
    the source's size; what is cut off goes to the other sources by weight.
    The level that all uncapped sources share follows from the sources in the
    order in which they reach their caps.
    """
    totals = sizes.groupBy("mix_source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("mix_source") == "null", "mix_source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    capped = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_epochs))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "mix_source")
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = (
        capped.withColumn("level", left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("place", F.row_number().over(order))
        .withColumn("open", F.col("cap") / F.col("weight") > F.col("level"))
    )
    level = F.min(F.when(F.col("open"), F.struct("place", "level"))).over(every)["level"]
    return levels.withColumn("level", level).select(
        "mix_source", "source_size",
        F.when(F.col("level").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("level") * F.col("weight"))).alias("target"),
    )


def source_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's budget ends: whole ``epochs``, then all keys below ``cut_key``, then ``cut_words`` at it."""
    spark = sizes.sparkSession
    units = sizes.filter("size > 0").groupBy("mix_source", "mix_key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    bits = max(LEAST_RANGE_BITS, math.ceil(math.log2(max(1, sizes.count()) / ROWS_PER_RANGE)))
    running = totals_before(units, "words", "mix_key", by=["mix_source"], bucket=F.shiftright("mix_key", 64 - bits), name="start")
    budgets = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    budgets = budgets.withColumn("rest", F.floor(F.col("target") - F.col("epochs") * F.col("source_size")))
    budgets = write_table(budgets, scratch_dir(spark, "mix-budgets"))
    small = budgets.count() <= MAX_BROADCAST_SOURCES
    cut = (
        running.join(F.broadcast(budgets) if small else budgets, "mix_source")
        .filter((F.col("start") < F.col("rest")) & (F.col("rest") <= F.col("start") + F.col("words")))
        .select("mix_source", F.col("mix_key").alias("cut_key"), F.floor((F.col("rest") - F.col("start")) / F.col("rows")).alias("cut_words"))
    )
    return write_table(budgets.join(cut, "mix_source", "left"), scratch_dir(spark, "mix-cuts"))


def apply_cuts(sizes: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``: the words the mix takes of each document, repeats counted."""
    small = cuts.count() <= MAX_BROADCAST_SOURCES
    part = (
        F.when(F.col("mix_key") < F.col("cut_key"), F.col("size"))
        .when(F.col("mix_key") == F.col("cut_key"), F.least("size", "cut_words"))
        .otherwise(0)
    )
    joined = sizes.join(F.broadcast(cuts) if small else cuts, "mix_source")
    return joined.withColumn("taken", (F.col("epochs") * F.col("size") + part).cast("long"))


def mix_shares(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2, seed: int = 0
) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of the document's
    source) and ``taken``.  The same rows and seed always give the same mix.
    """
    slim = document_sizes(docs, seed).select(F.col("doc.doc_id").alias("doc_id"), "mix_source", "size", "mix_key")
    slim = write_table(slim, scratch_dir(docs.sparkSession, "mix-sizes"))
    cuts = source_cuts(slim, source_targets(slim, weights, share, max_epochs))
    return apply_cuts(slim, cuts).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2, seed: int = 0,
    repetition: str | None = None,
) -> DataFrame:
    """The mixed corpus: whole documents with the columns of ``docs``, one row per repetition.

    A document that a cut goes through is taken whole if at least half of it
    falls within the budget.  ``repetition`` names a further column that numbers
    a document's repetitions from 0.
    """
    sizes = document_sizes(docs, seed)
    slim = write_table(sizes.select("mix_source", "size", "mix_key"), scratch_dir(docs.sparkSession, "mix-sizes"))
    cuts = source_cuts(slim, source_targets(slim, weights, share, max_epochs))
    taken = apply_cuts(sizes, cuts).filter("taken > 0")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    repeated = taken.select("doc", F.posexplode(F.array_repeat(F.lit(1), copies)).alias("number", "one"))
    return repeated.select("doc.*", *[F.col("number").alias(c) for c in [repetition] if c])
