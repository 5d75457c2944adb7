"""Remove passages that occur more than once in a corpus.

A window is a fixed number of consecutive words.  Every word covered by a window
whose word sequence also starts anywhere else, in the same text or another, goes.

Windows are too many to shuffle all of them, so short phrases stand in first:
each window elects its phrase with the least hash, and two equal windows elect
the same one.  Only windows whose phrase recurs are counted.  Their 64-bit hashes
decide which windows recur.  Runs of recurring windows are the repeated passages.
Each batch of documents compiles its passages into an Aho-Corasick automaton over
words, which marks every word that lies in one of them.

Repeated rows count as copies of each other, rows without an id as any others.
Nothing is removed from null texts and texts shorter than a window.  Blanks
between the words that stay are left as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabmodel.llm.words import WORD, WordHasher, encoded, phrase_hashes, small_batches
from tabmodel.session import scratch_dir, ship_package, write_table

WINDOW = 35
# Words in the phrase that stands in for a window; any length up to the window's is right, this one keeps them rare.
PHRASE = 12


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``size`` neighbours, by doubling."""
    reach, out = 1, values
    while 2 * reach <= size:
        out = pick(out[:-reach], out[reach:])
        reach *= 2
    rest = size - reach
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def _elected(words: np.ndarray, window: int) -> np.ndarray:
    """For each window the least hash of its phrases."""
    return _sliding(phrase_hashes(words, PHRASE), window - PHRASE + 1, np.minimum)


def _batches_of_words(batch: pa.RecordBatch, hasher: WordHasher, window: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of each text that is long enough for a window."""
    words, offsets = hasher(encoded(batch["text"].to_pylist()))
    for i in np.flatnonzero(np.diff(offsets) >= window).tolist():
        yield i, words[offsets[i] : offsets[i + 1]]


def _ragged(rows: list[int], parts: list[np.ndarray], batch: pa.RecordBatch, names: list[str], more: list[pa.Array] | None = None) -> pa.RecordBatch:
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    bounds = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
    values = np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)
    columns = [batch["key"].take(pa.array(rows, type=pa.int64())), pa.ListArray.from_arrays(bounds, pa.array(values.view(np.int64)))]
    return pa.RecordBatch.from_arrays(columns + [pa.ListArray.from_arrays(bounds, x) for x in more or []], names=names)


def row_key(docs: DataFrame) -> Column:
    """A number for each row's id and text, so that rows without an id and texts that share one are told apart."""
    return F.xxhash64(docs["doc_id"], docs["text"]).alias("key")


def elected_phrases(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key`` and ``phrases``: the hash of each occurrence of an elected phrase."""
    ship_package(docs.sparkSession)

    def elect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches):
            rows, parts = [], []
            for row, words in _batches_of_words(batch, hasher, window):
                phrases = phrase_hashes(words, PHRASE)
                least = _sliding(phrases, window - PHRASE + 1, np.minimum)
                # A phrase is elected if it is the least of some window around it.
                padded = np.concatenate((np.zeros(window - PHRASE, np.uint64), least, np.zeros(window - PHRASE, np.uint64)))
                rows.append(row)
                parts.append(phrases[_sliding(padded, window - PHRASE + 1, np.maximum) == phrases])
            yield _ragged(rows, parts, batch, ["key", "phrases"])

    return docs.select(row_key(docs), "text").mapInArrow(elect, "key long, phrases array<long>")


def recurring_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key`` and ``starts``: the positions of windows that occur at least twice in the corpus."""
    spark = docs.sparkSession

    phrases = write_table(elected_phrases(docs, window), scratch_dir(spark, "phrases"))
    single = phrases.select("key", F.explode("phrases").alias("phrase"))
    recurring = single.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("phrase")
    hints = single.distinct().join(recurring, "phrase").groupBy("key").agg(F.collect_list("phrase").alias("phrases"))

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches):
            hinted = batch["phrases"]
            rows, parts, starts = [], [], [np.empty(0, dtype=np.int32)]
            for row, words in _batches_of_words(batch, hasher, window):
                known = np.asarray(hinted[row].values).view(np.uint64)
                at = np.flatnonzero(np.isin(_elected(words, window), known))
                rows.append(row)
                parts.append(phrase_hashes(words, window)[at])
                starts.append(at.astype(np.int32))
            yield _ragged(rows, parts, batch, ["key", "windows", "starts"], [pa.array(np.concatenate(starts))])

    hinted = docs.select(row_key(docs), "text").join(hints, "key")
    windows = hinted.mapInArrow(windows_of, "key long, windows array<long>, starts array<int>")
    windows = write_table(windows, scratch_dir(spark, "windows"))
    counted = windows.select(F.explode("windows").alias("window")).groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    placed = windows.select("key", F.explode(F.arrays_zip("windows", "starts")).alias("w")).select("key", F.col("w.windows").alias("window"), F.col("w.starts").alias("start"))
    return placed.join(counted.select("window"), "window").groupBy("key").agg(F.collect_list("start").alias("starts"))


def _located(texts: list[list[bytes]], starts: list[np.ndarray], window: int) -> list[np.ndarray]:
    """Which words of each text lie in a repeated passage, found by one automaton over all passages."""
    numbers: dict[bytes, int] = {}
    spelled = [tuple([numbers.setdefault(w, len(numbers)) for w in words]) for words in texts]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for words, at in zip(spelled, starts, strict=True):
        breaks = np.flatnonzero(np.diff(at) != 1) + 1
        for run in np.split(at, breaks):
            passage = words[run[0] : run[-1] + window]
            automaton.add_word(passage, len(passage))
    automaton.make_automaton()
    covered = []
    for words in spelled:
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for end, length in automaton.iter(words):
            change[end - length + 1] += 1
            change[end + 1] -= 1
        covered.append(np.cumsum(change[:-1]) > 0)
    return covered


def _without(text: str, covered: np.ndarray) -> str:
    """The text without its covered words; a removed run takes the blanks behind it along."""
    spans = [m.span() for m in re.finditer(WORD, text)]
    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2).tolist()
    kept, at = [], 0
    for first, after in edges:
        kept.append(text[at : spans[first][0]])
        at = spans[after][0] if after < len(spans) else spans[-1][1]
    return "".join(kept) + text[at:]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc`` (the input row with the passages removed from its text), ``n_words`` before, and ``n_removed``."""
    ship_package(docs.sparkSession)
    text_at = docs.columns.index("text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, lambda batch: batch["doc"].field(text_at)):
            rows = batch["doc"]
            fields = rows.flatten()
            texts = fields[text_at].to_pylist()
            n_words, n_removed = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
            words = [t.split() for t in encoded(texts)]
            n_words[:] = list(map(len, words))
            hit = [i for i in range(len(texts)) if batch["starts"][i].is_valid]
            starts = [np.unique(np.asarray(batch["starts"][i].values)) for i in hit]
            for i, covered in zip(hit, _located([words[i] for i in hit], starts, window) if hit else [], strict=True):
                n_removed[i] = covered.sum()
                texts[i] = _without(texts[i], covered)
            fields[text_at] = pa.array(texts, type=fields[text_at].type)
            cleaned = pa.StructArray.from_arrays(fields, fields=list(rows.type))
            yield pa.RecordBatch.from_arrays([cleaned, pa.array(n_words), pa.array(n_removed)], names=["doc", "n_words", "n_removed"])

    starts = recurring_windows(docs, window).withColumnRenamed("key", "starts_of")
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), row_key(docs))
    joined = rows.join(starts, F.col("key") == F.col("starts_of"), "left").select("doc", "starts")
    schema = T.StructType([
        T.StructField("doc", joined.schema["doc"].dataType), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
    ])
    return joined.mapInArrow(remove, schema)
