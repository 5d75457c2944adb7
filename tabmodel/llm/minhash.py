"""Near-duplicate documents by weighted MinHash over word phrases.

A document is the multiset of its phrases of five words, ASCII letters in lower
case.  Its signature comes from Poisson processes over the phrases' weights:
the weight axis of each phrase is cut into intervals of doubling width, every
interval has a process of its own, and a point counts for a document if it lies
below the phrase's weight there.  The first point of each signature component
agrees between two documents with a probability equal to their weighted Jaccard
similarity.  Bands of components propose pairs, and the multisets decide.

Documents with equal multisets are one class from the start.  Within a band's
bucket every document is compared with the bucket's first one.  Buckets that
this leaves in several classes are compared in full: small ones pair by pair,
large ones in blocks, where matrix products count the common phrases and only
one link per document leaves the task.

A text of fewer than five words is one phrase.  Null texts and texts without
words are alike only to themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmodel.llm.components import connected_components, least_linked
from tabmodel.llm.words import WordHasher, encoded, mix64, phrase_hashes, slices_by_bytes, small_batches
from tabmodel.session import scratch_dir, ship_package, write_table

PHRASE = 5
BANDS = 25
BAND_ROWS = 5
COMPONENTS = BANDS * BAND_ROWS
# Buckets of more documents are compared by matrix products, in blocks of so many documents.
PAIRED_BUCKET = 16
BLOCK = 1024
# Up to so many candidates, 16 bytes each, the candidates' phrases are picked without a shuffle.
MAX_BROADCAST_IDS = 2_000_000
# Expected points per component in the first pass; a component without any gets a second one.
_REACH = 8.0


def _unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1]."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


def _processes(phrases: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """One Poisson process per phrase and weight interval that the phrase reaches into.

    The intervals are [0, 1), [1, 2), [2, 4), [4, 8) and so on.  Returns the
    phrase's index, the process's key, the interval's start and its width.
    """
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1
    index = np.repeat(np.arange(len(phrases)), levels)
    level = np.arange(len(index)) - np.repeat(np.cumsum(levels) - levels, levels)
    start = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    key = mix64(phrases[index] + mix64(level.astype(np.uint64)))
    return index, key, start, np.maximum(start, 1.0)


def weighted_signatures(doc: np.ndarray, phrases: np.ndarray, weights: np.ndarray, n_docs: int) -> np.ndarray:
    """Signatures of ``n_docs`` documents as 32-bit values, one row each.

    ``doc``, ``phrases`` and ``weights`` list the distinct phrases of all documents.
    """
    # A point is its time and its identity in one integer, so the least integer is the first point.
    first = np.full(n_docs * COMPONENTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    total = np.bincount(doc, weights=weights, minlength=n_docs)
    index, key, start, width = _processes(phrases, weights)
    owner, weight = doc[index], weights[index]
    # Times are measured in units of 1 / (weight of the document), so that one reach fits all.
    horizon, time = np.full(n_docs, _REACH), np.zeros(len(key))
    while len(key):
        key = mix64(key + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_unit(key)) / (COMPONENTS * width)
        alive = time * total[owner] <= horizon[owner]
        key, time, owner, weight, start, width = (x[alive] for x in (key, time, owner, weight, start, width))
        drawn = mix64(~key)
        level = start + width * _unit(drawn)
        valid = level <= weight
        slot = owner * COMPONENTS + (drawn & np.uint64(0xFFFFFFFF)).astype(np.int64) % COMPONENTS
        when = np.minimum(time * 2.0**24, 2.0**31).astype(np.uint64)
        np.minimum.at(first, slot[valid], (when << np.uint64(32) | mix64(drawn) >> np.uint64(32))[valid])
    first = first.reshape(n_docs, COMPONENTS)
    missing = np.flatnonzero((first == np.iinfo(np.uint64).max).any(axis=1) & (total > 0))
    if len(missing):
        rows = np.flatnonzero(np.isin(doc, missing))
        first[missing] = _patient_points(np.searchsorted(missing, doc[rows]), phrases[rows], weights[rows], total[missing])
    return (first & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _patient_points(doc: np.ndarray, phrases: np.ndarray, weights: np.ndarray, total: np.ndarray) -> np.ndarray:
    """First points of documents that need a longer reach: every process runs until all components are hit."""
    first = np.full(len(total) * COMPONENTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    index, key, start, width = _processes(phrases, weights)
    owner, weight, time = doc[index], weights[index], np.zeros(len(index))
    while len(key):
        key = mix64(key + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_unit(key)) / (COMPONENTS * width)
        drawn = mix64(~key)
        valid = start + width * _unit(drawn) <= weight
        slot = owner * COMPONENTS + (drawn & np.uint64(0xFFFFFFFF)).astype(np.int64) % COMPONENTS
        when = np.minimum(time * 2.0**24, 2.0**31).astype(np.uint64)
        np.minimum.at(first, slot[valid], (when << np.uint64(32) | mix64(drawn) >> np.uint64(32))[valid])
        last = first.reshape(len(total), COMPONENTS).max(axis=1) >> np.uint64(32)
        alive = when <= last[owner]
        key, time, owner, weight, start, width = (x[alive] for x in (key, time, owner, weight, start, width))
    return first.reshape(len(total), COMPONENTS)


def document_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the phrase multiset (null without words), ``bands`` and ``phrases``.

    ``phrases`` holds one 32-bit value per occurrence of a phrase: equal
    phrases are told apart by their number, so the overlap of two arrays is the
    overlap of the multisets.
    """
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        band_salt = mix64(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in small_batches(batches):
            ids, texts = batch["doc_id"], [t.lower() for t in encoded(batch["text"].to_pylist())]
            for a, b in slices_by_bytes(texts):
                words, offsets = hasher(texts[a:b])
                counts = np.diff(offsets)
                n = b - a
                # Phrases that run over the end of a text are dropped; a shorter text is one phrase of its own.
                sizes = np.maximum(counts - (PHRASE - 1), 0)
                keep = np.repeat(offsets[:-1], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                found = phrase_hashes(words, PHRASE)[keep]
                short = np.flatnonzero((counts > 0) & (counts < PHRASE))
                whole = [phrase_hashes(words[offsets[i] : offsets[i + 1]], int(counts[i]))[0] for i in short]
                doc = np.concatenate((np.repeat(np.arange(n), sizes), short)).astype(np.uint64)
                found = np.concatenate((found, np.array(whole, dtype=np.uint64)))
                # 40 bits of the phrase sort within 24 bits of the document.
                packed = np.sort(doc << np.uint64(40) | found >> np.uint64(24))
                opens = np.flatnonzero(np.concatenate(([True], packed[1:] != packed[:-1])[: len(packed) + 1])) if len(packed) else np.empty(0, dtype=np.int64)
                weights = np.diff(opens, append=len(packed))
                owner = (packed >> np.uint64(40)).astype(np.int64)
                phrase = packed & np.uint64((1 << 40) - 1)
                number = np.arange(len(packed)) - np.repeat(opens, weights)
                values = (mix64(phrase + (number.astype(np.uint64) << np.uint64(40))) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                signature = weighted_signatures(owner[opens], phrase[opens], weights.astype(np.float64), n)
                rows = signature.reshape(n, BANDS, BAND_ROWS).astype(np.uint64)
                bands = np.broadcast_to(band_salt, (n, BANDS)).copy()
                for i in range(BAND_ROWS):
                    bands = mix64(bands * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
                bounds = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=n)))).astype(np.int32)
                digests = [hashlib.blake2b(values[s:e].tobytes(), digest_size=16).digest() if e > s else None for s, e in zip(bounds[:-1], bounds[1:], strict=True)]
                band_bounds = np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(a, n), pa.array(digests, type=pa.binary()),
                        pa.ListArray.from_arrays(pa.array(band_bounds), pa.array(bands.ravel().view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(values)),
                    ],
                    names=["doc_id", "digest", "bands", "phrases"],
                )

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(sign, "doc_id long, digest binary, bands array<long>, phrases array<int>")


def _compared(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add the weighted Jaccard similarity of each pair ``a``, ``b``."""
    phrases = {c: signatures.select(F.col("doc_id").alias(c), F.col("phrases").alias(f"of_{c}")) for c in "ab"}
    joined = pairs.join(phrases["a"], "a").join(phrases["b"], "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return joined.withColumn("common", common).select("a", "b", (F.col("common") / (F.size("of_a") + F.size("of_b") - F.col("common"))).alias("similarity"))


def _linked_block(table: pa.Table, threshold: float) -> pa.Table:
    """Compare the two sides of a block by exact overlap; each linked document with the least one of its cluster."""
    sides = []
    for home in (False, True):
        part = table.filter(pa.compute.equal(table["home"], home)).combine_chunks()
        phrases = part["phrases"].combine_chunks()
        sizes = np.diff(phrases.offsets.to_numpy())
        sides.append((part["doc_id"].to_numpy(), sizes, np.repeat(np.arange(len(sizes)), sizes), phrases.flatten().to_numpy()))
    (a, size_a, row_a, phrase_a), (b, size_b, row_b, phrase_b) = sides
    shared = np.intersect1d(phrase_a, phrase_b)
    common = np.zeros((len(a), len(b)), dtype=np.float32)
    for start in range(0, len(shared), 2048):
        part = shared[start : start + 2048]
        found = []
        for n, rows, phrases in ((len(a), row_a, phrase_a), (len(b), row_b, phrase_b)):
            at = np.minimum(np.searchsorted(part, phrases), len(part) - 1)
            hit = part[at] == phrases
            has = np.zeros((n, len(part)), dtype=np.float32)
            has[rows[hit], at[hit]] = 1
            found.append(has)
        common += found[0] @ found[1].T
    root_a, root_b = least_linked(a, b, common >= threshold * (size_a[:, None] + size_b[None] - common))
    return pa.table({"a": np.concatenate((a, b)), "b": np.concatenate((root_a, root_b))})


def _links_in_large_buckets(buckets: DataFrame, phrases: DataFrame, threshold: float) -> DataFrame:
    """Links of buckets that are too large to list their pairs: every block of a bucket meets itself and each later one."""
    dealt = buckets.withColumn("blocks", F.ceil(F.col("n") / BLOCK)).withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    sides = F.explode(F.concat(
        F.transform(F.sequence("own", F.col("blocks") - 1), lambda k: F.struct(F.lit(False).alias("home"), F.col("own").alias("i"), k.alias("j"))),
        F.transform(F.sequence(F.lit(0).cast("long"), "own"), lambda k: F.struct(F.lit(True).alias("home"), k.alias("i"), F.col("own").alias("j"))),
    ))
    blocks = dealt.select("band", "doc_id", sides.alias("side")).select("band", "doc_id", "side.*").join(phrases, "doc_id")
    return blocks.groupBy("band", "i", "j").applyInArrow(lambda table: _linked_block(table, threshold), "a long, b long").filter("a != b").distinct()


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id`` (its least document) and ``kept`` (is it that one).

    Two documents share a class if a chain of pairs with at least the
    threshold's similarity connects them.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, scratch_dir(spark, name))

    signatures = written(document_signatures(docs), "signatures")
    firsts = signatures.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    members = written(
        signatures.select("doc_id", "digest").join(firsts, "digest", "left").select("doc_id", F.coalesce("first", "doc_id").alias("first")), "members"
    )
    distinct = firsts.select(F.col("first").alias("doc_id"))
    buckets = signatures.select("doc_id", "bands").join(distinct, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    buckets = written(buckets.join(leaders, "band"), "buckets")
    candidates = written(buckets.select("doc_id").distinct(), "candidates")
    picked = F.broadcast(candidates) if candidates.count() <= MAX_BROADCAST_IDS else candidates
    phrases = written(signatures.select("doc_id", "phrases").join(picked, "doc_id", "left_semi"), "candidate-phrases")

    to_leader = buckets.filter("doc_id != leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    links = _compared(to_leader, phrases).filter(F.col("similarity") >= threshold).select("a", "b")
    classes = written(connected_components(links), "classes")

    placed = buckets.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    left_open = written(placed.join(mixed.select("band"), "band").filter("n > 2"), "open-buckets")
    if not left_open.isEmpty():
        small, large = left_open.filter(F.col("n") <= PAIRED_BUCKET), left_open.filter(F.col("n") > PAIRED_BUCKET)
        other = small.select("band", F.col("doc_id").alias("b"), F.col("component").alias("of_b"))
        pairs = small.filter("doc_id != leader").join(other, "band").filter("component < of_b and b != leader")
        more = _compared(pairs.select(F.col("doc_id").alias("a"), "b").distinct(), phrases).filter(F.col("similarity") >= threshold)
        known = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
        links = known.unionByName(more.select("a", "b")).unionByName(_links_in_large_buckets(large, phrases, threshold))
        classes = connected_components(links)
    found = members.join(classes.withColumnRenamed("node", "first"), "first", "left")
    found = found.select("doc_id", F.coalesce("component", "first").alias("class_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents with one of each class of near duplicates, columns unchanged.

    Of rows that are equal in ``doc_id`` and text, one is left.
    """
    found = write_table(near_duplicates(docs, threshold), scratch_dir(docs.sparkSession, "duplicates"))
    dropped = write_table(found.filter("not kept").select("doc_id"), scratch_dir(docs.sparkSession, "dropped"))
    left = docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
    repeated = found.filter("kept").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    repeated = write_table(repeated, scratch_dir(docs.sparkSession, "repeated-rows"))
    if repeated.isEmpty():
        return left
    # Only texts of repeated rows are shuffled.
    same = left["doc_id"] == repeated["doc_id"]
    return left.join(repeated, same, "left_anti").unionByName(left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
