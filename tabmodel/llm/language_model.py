"""Log-likelihood of whole documents under a recurrent language model and corpus word counts.

Tokens are the words of a text, ASCII letters in lower case, and one end.  Word
counts come from all training documents.  The recurrent network covers the most
frequent words and the end; every other word is one of its tokens too, followed
by the word's smoothed share among the words that the network lacks.  So each
text has a proper probability, however rare its words.

The network reads every training document once.  The documents are dealt into
rounds, and each round into shards of about ``SHARD_TOKENS`` tokens.  A round's
shards all start from the same weights and are learned from in parallel; the mean
of what they arrive at starts the next round.  Counts of at most ``HEAD_WORDS``
frequent words travel to every task.  Rarer words meet their counts in a shuffle.

A null or empty text is an end alone.  Words are compared by 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmodel.llm.gru import RecurrentModel
from tabmodel.llm.words import SLICE_BYTES, WordHasher, encoded, slices_by_bytes, small_batches
from tabmodel.session import scratch_dir, ship_package, write_table

HEAD_WORDS = 1 << 19
# Tokens of the network, and the classes they are sorted into.
TOKENS = 4096
CLASSES = 48
HIDDEN = 24
# The network's first two tokens; words follow by falling frequency.
OTHER, END = 0, 1
SMOOTHING = 0.1
# Tokens that one task learns from between two averages, and how often a large corpus is averaged.
SHARD_TOKENS = 1_000_000
ROUNDS = 8
# Weights are averaged in so many slices side by side.
SLICES = 16


def _word_hashes(batch: pa.RecordBatch, hasher: WordHasher, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    texts = [t.lower() for t in encoded(batch["text"].to_pylist())]
    for a, b in slices_by_bytes(texts, limit):
        hashes, offsets = hasher(texts[a:b])
        yield a, b, hashes.view(np.int64), offsets


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n``: how often it occurs in all texts."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches, limit=8 * SLICE_BYTES):
            for _, _, hashes, _ in _word_hashes(batch, hasher, 8 * SLICE_BYTES):
                words, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n.astype(np.int64))], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words with their counts, sorted by hash, and the totals of the training tokens."""

    words: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    n_ends: int
    n_tokens: int
    n_distinct: int

    def log_share(self, counts: np.ndarray | int) -> np.ndarray:
        """Log10 of the smoothed share of a token with these counts; all unseen words share one token's."""
        return np.log10((counts + SMOOTHING) / (self.n_tokens + SMOOTHING * (self.n_distinct + 1)))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each word, and whether it is a frequent one."""
        if not len(self.words):
            return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes


def frequent_words(counts: DataFrame, n_documents: int) -> Vocabulary:
    """The most frequent words, at most ``HEAD_WORDS``, cut where a whole level of frequency fits."""
    levels = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).limit(HEAD_WORDS).toPandas()
    fits = levels["n"][levels["words"].cumsum() <= HEAD_WORDS]
    least = int(fits.min()) if len(fits) else 1 << 62
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    head = counts.filter(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    tokens = np.full(len(head), OTHER, dtype=np.int64)
    covered = min(len(head), TOKENS - 2)
    tokens[:covered] = np.arange(covered) + 2
    order = np.argsort(head["word"].to_numpy())
    return Vocabulary(
        head["word"].to_numpy()[order], head["n"].to_numpy()[order], tokens[order],
        n_documents, int(totals[0]) + n_documents, int(totals[1]) + (n_documents > 0),
    )


def _token_runs(hashes: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Each text as the network's tokens, closed with an end."""
    at, known = vocabulary.find(hashes)
    tokens = np.where(known, vocabulary.tokens[at] if len(vocabulary.tokens) else OTHER, OTHER)
    closed = np.insert(tokens.astype(np.int32), offsets[1:], END)
    return np.split(closed, (offsets[1:] + np.arange(1, len(offsets)))[:-1])


def training_shards(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All documents as the network's tokens: ``key``, ``tokens``, ``shard`` and ``round``, written by round."""
    spark = docs.sparkSession
    rounds = min(ROUNDS, math.ceil(vocabulary.n_tokens / SHARD_TOKENS))
    shards = math.ceil(vocabulary.n_tokens / (rounds * SHARD_TOKENS))
    known = spark.sparkContext.broadcast(vocabulary)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches):
            for a, b, hashes, offsets in _word_hashes(batch, hasher):
                tokens = np.concatenate(_token_runs(hashes, offsets, known.value)).astype(np.int16)
                bounds = (offsets + np.arange(len(offsets))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(a, b - a), pa.ListArray.from_arrays(pa.array(bounds), pa.array(tokens))], names=["key", "tokens"]
                )

    keyed = docs.select(F.xxhash64(F.lit("order"), "doc_id", "text").alias("key"), "text")
    place = F.pmod("key", F.lit(rounds * shards))
    dealt = keyed.mapInArrow(tokenize, "key long, tokens array<short>").select(
        "key", "tokens", F.floor(place / rounds).cast("int").alias("shard"), (place % rounds).cast("int").alias("round")
    )
    path = scratch_dir(spark, "training-tokens")
    dealt.write.partitionBy("round").parquet(path)
    return spark.read.parquet(path)


def _mean_state(table: pa.Table) -> pa.Table:
    """One slice of the weights, averaged over all shards by their numbers of tokens."""
    table = table.sort_by("shard")
    read = table["n_read"].to_numpy()
    total = np.zeros(len(table["state"][0].as_py()) // 4)
    for n, state in zip(read, table["state"], strict=True):
        total += n * np.frombuffer(state.as_buffer(), dtype=np.float32)
    mean = (total / read.sum()).astype(np.float32).tobytes()
    return pa.table({"slice": table["slice"][:1], "n_read": [int(read.sum())], "state": pa.array([mean], type=pa.binary())})


def fit_network(docs: DataFrame, vocabulary: Vocabulary) -> tuple[bytes, int]:
    """Weights of a network that has read all documents once, and the number of tokens it read."""
    model, n_read = _network(vocabulary), 0
    if not vocabulary.n_tokens:
        return model.packed(), n_read
    spark = docs.sparkSession
    shards = training_shards(docs, vocabulary)
    known = spark.sparkContext.broadcast(vocabulary)

    def trainer(start: Broadcast) -> Callable[[pa.Table], pa.Table]:
        def train(table: pa.Table) -> pa.Table:
            stream = table.sort_by("key")["tokens"].combine_chunks().flatten().to_numpy().astype(np.int32)
            learner = _network(known.value)
            learner.unpack(start.value)
            learner.train(stream, END)
            state = np.array_split(np.frombuffer(learner.packed(training=True), dtype=np.float32), SLICES)
            return pa.table({
                "shard": pa.array([table["shard"][0].as_py()] * SLICES, type=pa.int32()), "slice": pa.array(range(SLICES), type=pa.int32()),
                "n_read": pa.array([len(stream)] * SLICES, type=pa.int64()), "state": pa.array([s.tobytes() for s in state], type=pa.binary()),
            })

        return train

    for number in range(ROUNDS):
        start = spark.sparkContext.broadcast(model.packed(training=True))
        learned = shards.filter(F.col("round") == number).select("key", "tokens", "shard").groupBy("shard").applyInArrow(
            trainer(start), "shard int, slice int, n_read long, state binary"
        )
        means = learned.groupBy("slice").applyInArrow(_mean_state, "slice int, n_read long, state binary").collect()
        if means:
            model.unpack(b"".join(bytes(m["state"]) for m in sorted(means, key=lambda m: m["slice"])))
            n_read += means[0]["n_read"]
    return model.packed(), n_read


def _network(vocabulary: Vocabulary) -> RecurrentModel:
    frequencies = np.zeros(TOKENS)
    inside = vocabulary.tokens != OTHER
    frequencies[vocabulary.tokens[inside]] = vocabulary.counts[inside]
    frequencies[END] = vocabulary.n_ends
    frequencies[OTHER] = vocabulary.n_tokens - frequencies.sum()
    return RecurrentModel(frequencies, HIDDEN, CLASSES)


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every document; those with crc32(doc_id as text) mod 10 = 0 are held out of all learning.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    counts alone) and ``score`` (log10 probability by the model).
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    training = rows.filter(~held_out)
    counts = write_table(word_counts(training), scratch_dir(spark, "word-counts"))
    vocabulary = frequent_words(counts, training.count())
    weights = spark.sparkContext.broadcast(fit_network(training, vocabulary)[0])
    known = spark.sparkContext.broadcast(vocabulary)
    names = ["doc_id", "n_tokens", "n_known", "n_other", "head_base", "other_base", "rare", "network"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, words = WordHasher(), known.value
        model = _network(words)
        model.unpack(weights.value)
        end_base, ends_known = float(words.log_share(words.n_ends)), int(words.n_ends > 0)
        for batch in batches:
            # Texts are hashed in slices, but scored together: the more side by side, the faster.
            parts, runs = [], []
            for a, b, hashes, offsets in _word_hashes(batch, hasher):
                n = b - a
                owner = np.repeat(np.arange(n), np.diff(offsets))
                at, frequent = words.find(hashes)
                share = np.where(frequent, words.log_share(words.counts[at]) if len(words.counts) else 0.0, 0.0)
                other = ~frequent if not len(words.tokens) else ~frequent | (words.tokens[at] == OTHER)

                def per_text(x: np.ndarray) -> np.ndarray:
                    return np.bincount(owner, weights=x, minlength=n)

                bounds = np.concatenate(([0], np.cumsum(np.bincount(owner[~frequent], minlength=n)))).astype(np.int32)
                runs += _token_runs(hashes, offsets, words)
                parts.append(pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(a, n), pa.array(np.diff(offsets) + 1),
                    pa.array(per_text(frequent).astype(np.int64) + ends_known), pa.array(per_text(other).astype(np.int64)),
                    pa.array(per_text(share) + end_base), pa.array(per_text(share * other)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes[~frequent])),
                ], names=names[:-1]))
            if parts:
                table = pa.Table.from_batches(parts).append_column("network", pa.array(model.score(runs, END)))
                yield from table.combine_chunks().to_batches()

    scored = rows.mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, n_other long, head_base double, other_base double, rare array<long>, network double"
    )
    # Numbered once and written, so that rows with one id keep their rare words apart.
    scored = write_table(scored.withColumn("row", F.monotonically_increasing_id()), scratch_dir(spark, "scored"))

    # Rare words meet their counts, and each document gets the sum over its own.
    n = F.coalesce("n", F.lit(0))
    share = F.log10((n + SMOOTHING) / (vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)))
    rare = (
        scored.select(F.col("row").alias("of"), F.explode("rare").alias("word")).join(counts, "word", "left")
        .groupBy("of").agg(F.sum(share).alias("rare_base"), F.count("n").alias("rare_known"))
    )
    inside = vocabulary.tokens != OTHER
    shares = 10.0 ** vocabulary.log_share(vocabulary.counts[inside])
    outside = float(np.log10(max(1e-300, 1.0 - shares.sum() - 10.0 ** vocabulary.log_share(vocabulary.n_ends))))
    rare_base = F.coalesce("rare_base", F.lit(0.0))
    return scored.join(rare, F.col("row") == F.col("of"), "left").select(
        "doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False)).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("head_base") + rare_base).alias("base_score"),
        (F.col("network") + F.col("other_base") + rare_base - F.col("n_other") * outside).alias("score"),
    )
