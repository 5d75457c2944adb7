"""Find and remove passages of benchmark items in training documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
Every item is cut into phrases of ten consecutive words; an item with fewer words
is one phrase.  The phrases form a hash set that every task holds.  Each document's
windows are looked up in it by hash, and a hit counts once its words are equal.

The set goes out in blocks of bounded size, so a large benchmark costs more passes
over the documents and not more memory.

A null text has no words.  Rows are told apart by ``doc_id`` and text, so repeated
rows, texts under one id and rows without an id each get their own result.  Items
without an id mark words but are not listed.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmodel.llm.words import bind

PHRASE = 10
# Bytes of phrases that one pass over the documents takes along to every task.
BLOCK_BYTES = 32_000_000

# Characters of a word, as they stand in a text and between words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
OTHER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def normalised_words(text: Column) -> Column:
    """The words that count for a comparison with benchmark items."""
    return F.array_remove(F.split(normalised(F.coalesce(text, F.lit(""))), OTHER + "+"), "")


def item_phrases(items: DataFrame, size: int = PHRASE) -> DataFrame:
    """Each distinct phrase of the items with its number of ``words``, its hash ``code`` and its items' ids."""
    words = items.select(F.col("item_id").cast("string").alias("item"), normalised_words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    phrases = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("phrase"))
    found = phrases.groupBy("phrase").agg(F.sort_array(F.collect_set("item")).alias("items")).withColumn("words", F.size("phrase"))
    return found.withColumn("code", _code(F.col("phrase"), F.lit(0), size))


def _code(words: Column, start: Column, size: int) -> Column:
    """Hash of ``size`` consecutive words, or of those that are left."""
    return F.xxhash64(*[F.get(words, start + i) for i in range(size)])


def phrase_hits(docs: DataFrame, items: DataFrame, size: int = PHRASE) -> DataFrame:
    """Where phrases of the items occur: ``doc_id``, ``digest`` of the text, ``start``, ``end`` (word numbers) and ``items``."""
    phrases = item_phrases(items, size)
    weight = F.sum(F.octet_length(F.array_join("phrase", " ")) + 16 * F.size("items") + 100)
    lengths = phrases.groupBy("words").agg(weight.alias("bytes")).collect()  # one row per phrase length, ten at most
    blocks = max(1, math.ceil(sum(r["bytes"] for r in lengths) / BLOCK_BYTES))

    words = docs.select("doc_id", F.md5("text").alias("digest"), normalised_words(F.col("text")).alias("w"))
    placed = words.select("*", F.posexplode_outer("w").alias("start", "first")).drop("first")
    codes = [F.struct(F.lit(r["words"]).alias("size"), _code(F.col("w"), F.col("start"), r["words"]).alias("window")) for r in lengths]
    if len(codes) == 1:
        windows = placed.select("*", codes[0]["size"].alias("size"), codes[0]["window"].alias("window"))
    else:
        windows = placed.select("*", F.inline(F.array(*codes) if codes else F.array().cast("array<struct<size:int,window:bigint>>")))

    def hits(block: int) -> DataFrame:
        part = phrases.filter(F.pmod("code", F.lit(blocks)) == block)
        same = (F.col("window") == F.col("code")) & (F.col("size") == F.col("words"))
        found = windows.join(F.broadcast(part), same).filter(F.slice("w", F.col("start") + 1, F.col("size")) == F.col("phrase"))
        return found.select("doc_id", "digest", "start", (F.col("start") + F.col("size")).alias("end"), "items")

    return reduce(DataFrame.unionAll, map(hits, range(blocks)))


def _merged(spans: Column) -> Column:
    """Sorted spans without their overlaps: each starts where the ones before it have ended."""
    def step(done: Column, span: Column) -> Column:
        start = F.greatest(span["start"], done["end"])
        fresh = F.struct(start.alias("start"), span["end"].alias("end"))
        return F.when(span["end"] > done["end"], F.struct(span["end"].alias("end"), F.concat(done["spans"], F.array(fresh)).alias("spans"))).otherwise(done)

    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(spans, none, step, lambda done: done["spans"])


def contaminated_documents(docs: DataFrame, items: DataFrame, size: int = PHRASE) -> DataFrame:
    """``doc`` (the input row), ``n_words``, ``spans`` of word numbers that items cover, and the ``items`` found."""
    hits = phrase_hits(docs, items, size).groupBy("doc_id", "digest").agg(
        _merged(F.sort_array(F.collect_set(F.struct("start", "end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    ).select(F.struct("doc_id", "digest").alias("hit"), "spans", "items")
    text = docs["text"]
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), F.md5(text).alias("digest"),
        F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), OTHER + "+"), "")).cast("long").alias("n_words"),
    )
    same = F.col("doc.doc_id").eqNullSafe(F.col("hit.doc_id")) & (F.col("digest") == F.col("hit.digest"))
    return rows.join(hits, same, "left").select(
        "doc", "n_words", F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items"),
    )


def covered_words(spans: Column) -> Column:
    """How many words the spans of :func:`contaminated_documents` hold."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _without_spans(text: Column, spans: Column) -> Column:
    """The text without the words in ``spans`` and what follows each of them up to the next word."""
    pieces = F.regexp_extract_all(text, F.lit(f"{WORD}+{OTHER}*"), F.lit(0))

    def left(pieces: Column) -> Column:
        bounds = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.size(pieces)))
        gaps = F.transform(bounds, lambda end, i: F.slice(
            pieces, F.when(i == 0, 1).otherwise(F.get(spans, i - 1)["end"] + 1),
            end - F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["end"])))
        return F.array_join(F.flatten(gaps), "")

    return F.concat(F.regexp_extract(text, f"^{OTHER}*", 0), bind(pieces, left))


def decontaminate(docs: DataFrame, items: DataFrame, remove: str = "spans", size: int = PHRASE) -> DataFrame:
    """The documents without benchmark passages: ``remove`` is ``spans`` or whole ``documents``."""
    if remove not in ("spans", "documents"):
        raise ValueError(f"remove must be 'spans' or 'documents', not {remove!r}")
    found = contaminated_documents(docs, items, size)
    clean = F.size("spans") == 0
    if remove == "documents":
        return found.filter(clean).select("doc.*")
    text = F.when(clean, F.col("doc.text")).otherwise(_without_spans(F.col("doc.text"), F.col("spans")))
    return found.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
