"""Phrases of two and three words that occur together more often than their parts suggest.

Texts are cut at punctuation and line ends, and phrases never cross a cut.  Every
language is counted on its own; a null language counts as ``und``, a null text as
empty.  Repeated rows all count.

Each task counts in a trie over word numbers: the first word leads to a hash table
of what follows.  A table that grows large bursts, and its phrases move to tables one
word deeper.  When the trie holds too many phrases, its subtrees leave as sorted
runs.  Runs are dealt out by the phrases' first two words and merged there, so the
number of words after a frequent first word is no problem.

Words travel as 64-bit numbers.  Their spellings are counted first, which also
shows whether two words share a number; if so, all numbers are drawn anew.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmodel.llm.words import mix64
from tabmodel.session import scratch_dir, ship_package, write_table

MIN_COUNT = 10
TOP_PHRASES = 2000
# A longer phrase with at least this share (in percent) of a phrase's occurrences replaces it.
CONTAINED_SHARE = 50
# Phrases in one table before it bursts, in a trie before it is spilled, and in one merge.
BURST = 4096
HELD_PHRASES = 500_000
MERGED_PHRASES = 1_000_000
HELD_WORDS = 200_000

_CUT = b"."
_BYTES = bytes(ord(_CUT) if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def piece_words(text: pa.Scalar) -> list[bytes]:
    """The words of a text, with a ``.`` wherever a phrase may not go on."""
    if not text.is_valid:
        return []
    return text.as_buffer().to_pybytes().translate(_BYTES).replace(_CUT, b" . ").split()


def word_counts(docs: DataFrame, seed: int) -> DataFrame:
    """``lang``, ``word``, its number ``id`` under a seed, and its occurrences ``n``."""
    def table(held: dict[str, Counter]) -> pa.RecordBatch:
        words = [w for counts in held.values() for w in counts]
        langs = np.repeat(np.array(list(held), dtype=object), [len(c) for c in held.values()])
        ids = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))
        totals = np.fromiter(chain.from_iterable(c.values() for c in held.values()), np.int64, len(words))
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(ids.view(np.int64)), pa.array(totals)],
            names=["lang", "word", "id", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                held[lang].update(piece_words(text))
                if sum(map(len, held.values())) > HELD_WORDS:
                    yield table(held)
                    held.clear()
        yield table(held)

    parts = docs.mapInArrow(counted, "lang string, word string, id long, n long")
    return parts.filter(F.col("word") != _CUT.decode()).groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


class PhraseTrie:
    """Counts of (first, second, third) word numbers; the third is 0 where a piece ends."""

    def __init__(self) -> None:
        self.tables: dict = defaultdict(lambda: defaultdict(int))
        self.burst: set[int] = set()

    def add(self, words: np.ndarray) -> None:
        """Count every phrase of consecutive ``words`` below 2^31; 0 separates pieces."""
        padded = np.concatenate((words, [0, 0]))
        first, second, third = padded[:-2], padded[1:-1], padded[2:]
        at = np.flatnonzero((first != 0) & (second != 0))
        prefixes, rest = first[at], second[at] << 32 | third[at]
        if self.burst:
            deep = np.isin(prefixes, np.fromiter(self.burst, np.int64, len(self.burst)))
            prefixes = np.where(deep, prefixes << 32 | second[at], prefixes)
        tables = self.tables
        for prefix, phrase in zip(prefixes.tolist(), rest.tolist(), strict=True):
            tables[prefix][phrase] += 1
        for prefix in [p for p, table in tables.items() if len(table) > BURST and p < 1 << 32]:
            self.burst.add(prefix)
            for phrase, n in tables.pop(prefix).items():
                tables[prefix << 32 | phrase >> 32][phrase] = n

    def __len__(self) -> int:
        return sum(map(len, self.tables.values()))

    def spill(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Empty the trie: first, second and third words of all phrases, and their counts."""
        size = len(self)
        prefixes = np.fromiter(self.tables, np.int64, len(self.tables))
        first = np.repeat(np.where(prefixes >> 32, prefixes >> 32, prefixes), [len(t) for t in self.tables.values()])
        rest = np.fromiter(chain.from_iterable(self.tables.values()), np.int64, size)
        n = np.fromiter(chain.from_iterable(t.values() for t in self.tables.values()), np.int64, size)
        self.__init__()
        return first, rest >> 32, rest & 0xFFFFFFFF, n


class _Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _runs(lang: str, trie: PhraseTrie, ids: np.ndarray, parts: int) -> pa.RecordBatch:
    """The phrases of a trie as one sorted run for each part of the merge."""
    *words, n = trie.spill()
    a, b, c = (ids[w] for w in words)
    part = (mix64(a.view(np.uint64) * np.uint64(3) + b.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((c, b, a, part))
    found, starts = np.unique(part[order], return_index=True)
    bounds = pa.array(np.append(starts, len(order)).astype(np.int32))
    columns = [pa.ListArray.from_arrays(bounds, pa.array(x[order])) for x in (a, b, c, n.astype(np.int32))]
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int32)), *columns], names=["lang", "part", "a", "b", "c", "n"])


def phrase_runs(docs: DataFrame, seed: int, parts: int) -> DataFrame:
    """Sorted runs of phrase counts, each for one part of the merge."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, tries = _Numbers({_CUT: 0}), defaultdict(PhraseTrie)

        def runs() -> Iterator[pa.RecordBatch]:
            ids = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in numbers), np.uint64, len(numbers)).view(np.int64)
            ids[0] = 0
            for lang, trie in tries.items():
                yield _runs(lang, trie, ids, parts)
            tries.clear()
            numbers.clear()
            numbers[_CUT] = 0

        waiting: dict[str, list[np.ndarray]] = defaultdict(list)
        size = 0

        def counted_now() -> int:
            for lang, texts in waiting.items():
                tries[lang].add(np.concatenate(texts))
            waiting.clear()
            return sum(map(len, tries.values()))

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                words = piece_words(text)
                words.append(_CUT)
                waiting[lang].append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                size += len(words)
                if size > HELD_PHRASES // 10:
                    size = 0
                    if counted_now() > HELD_PHRASES:
                        yield from runs()
        counted_now()
        yield from runs()

    return docs.mapInArrow(counted, "lang string, part int, a array<long>, b array<long>, c array<long>, n array<int>")


def merged_phrases(runs: DataFrame, min_count: int) -> DataFrame:
    """Phrases with at least ``min_count`` occurrences: word numbers ``a``, ``b``, ``c`` (0: two words) and ``n``."""
    def merge(table: pa.Table) -> pa.Table:
        a, b, c, n = (np.asarray(pa.compute.list_flatten(table[x])).astype(np.int64) for x in "abcn")
        order = np.lexsort((c, b, a))
        a, b, c, n = a[order], b[order], c[order], n[order]
        pair = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        pairs, triples = np.flatnonzero(pair), np.flatnonzero(pair | np.append(True, c[1:] != c[:-1]))
        found = []
        for starts, third in ((pairs, np.zeros_like(c)), (triples, c)):
            total = np.add.reduceat(n, starts)
            keep = total >= min_count
            if third is c:
                keep &= c[starts] != 0
            at = starts[keep]
            found.append((a[at], b[at], third[at], total[keep]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)]
        lang = pa.array([table["lang"][0].as_py()] * len(columns[0]), pa.string())
        return pa.table([lang, *map(pa.array, columns)], names=["lang", "a", "b", "c", "n"])

    return runs.groupBy("lang", "part").applyInArrow(merge, "lang string, a long, b long, c long, n long")


def _score(n: Column, left: Column, right: Column) -> Column:
    whole, left, right = (x.cast("decimal(16,0)") for x in (n, left, right))
    return F.call_function("div", whole * whole * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The best phrases of every language: ``rank``, ``phrase``, occurrences ``a`` of the phrase,
    ``l`` and ``r`` of its parts and ``n`` of all words, and ``score``.

    The score is the squared count over the counts of the two parts, in millionths,
    at the cut where it is least.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    for seed in count():
        words = write_table(word_counts(texts, seed), scratch_dir(spark, "words"))
        if words.groupBy("lang", "id").count().filter("count > 1 OR id = 0").isEmpty():
            break
    sizes = words.groupBy("lang").agg(F.sum("n").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    runs = phrase_runs(texts, seed, math.ceil((total + 1) / MERGED_PHRASES))
    phrases = write_table(merged_phrases(runs, min_count), scratch_dir(spark, "phrases"))

    known = words.filter(F.col("n") >= min_count)
    single = {x: known.select("lang", F.col("id").alias(x), F.col("word").alias(f"word_{x}"), F.col("n").alias(f"n_{x}")) for x in "abc"}
    pairs = phrases.filter("c = 0").drop("c")
    triples = phrases.filter("c != 0")
    inner = {
        "ab": pairs.withColumnRenamed("n", "n_ab"),
        "bc": pairs.select("lang", F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc")),
    }
    spelled = triples.join(inner["ab"], ["lang", "a", "b"]).join(inner["bc"], ["lang", "b", "c"])
    for x in "abc":
        spelled = spelled.join(single[x], ["lang", x])
    cuts = [F.struct(_score(F.col("n"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r"))
            for k, (left, right) in enumerate((("n_a", "n_bc"), ("n_ab", "n_c")))]
    long = spelled.select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"), F.least(*cuts).alias("cut"))

    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("pair")
    longest = triples.select("lang", "n", ends).groupBy("lang", "pair.a", "pair.b").agg(F.max("n").alias("longer"))
    free = pairs.join(longest, ["lang", "a", "b"], "left").filter(F.coalesce(100 * F.col("longer") < CONTAINED_SHARE * F.col("n"), F.lit(True)))
    short = free.join(single["a"], ["lang", "a"]).join(single["b"], ["lang", "b"]).select(
        "lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("n").alias("a"),
        F.struct(_score(F.col("n"), F.col("n_a"), F.col("n_b")).alias("score"), F.lit(0).alias("cut"), F.col("n_a").alias("l"), F.col("n_b").alias("r")).alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = long.unionAll(short).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("size").alias("n"), "score")
