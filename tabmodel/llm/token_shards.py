"""Token ids of a corpus as raw binary shards with a constant-time key index.

Shards hold nothing but ids, one document after the other in ascending key
order, as unsigned 16-bit or 32-bit little-endian integers.  Keys are spread by
hash over index files.  Each holds a minimal perfect hash: a key's slot gives
its shard, offset and length, and a stored fingerprint tells keys that were
never indexed.  A lookup reads one slot, whatever the size of the corpus.

A task writes under a name of its own, and only names that reach the written
table of places count, so a task that runs twice leaves no trace.  A null text
is an empty document: it holds the end id alone.  Repeated keys are numbered
and found by key and number; a null key is a key of its own.
"""

from __future__ import annotations

import io
import math
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabmodel.llm.files import file_system, make_folder, read_bytes, write_bytes
from tabmodel.llm.words import mix64
from tabmodel.session import scratch_dir, ship_package, write_table

KEYS_PER_INDEX_FILE = 250_000
# Ids of text chunks that a worker remembers; its memory is cleared when it is full.
REMEMBERED_CHUNKS = 800_000

_BITS_PER_KEY = 2


def _byte_letters() -> dict[int, str]:
    """The letter that a byte-level vocabulary writes for each byte that is not printable."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(256 + i) for i, b in enumerate(others)}


class ChunkEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct chunk only once.

    The tokenizer's splitting pattern always cuts before a single space or line
    feed between two visible characters, and between letters and punctuation.
    So a text with no other blanks is the chain of its chunks' ids, and a word
    that ends in a comma or full stop is the chain of two pieces.  Other texts
    are encoded whole.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # A text that spells out a control token gets that token's id, which no chain of chunks would give.
        self._control = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._ends = {c: self._whole(c) for c in ".,"}
        self._known: dict[str, bytes] = {}

    def _packed(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def _whole(self, text: str) -> bytes:
        return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _learn(self, chunk: str) -> bytes:
        """Ids of a chunk: a line feed and what follows it, or a word after a space."""
        known = self._known
        if chunk.isalpha():
            spelled = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(self._letters)
            ids = self._packed([t.id for t in self._model.tokenize("Ġ" + spelled)])
        elif chunk[-1] in ".," and chunk[:-1].isalpha():
            ids = (known.get(chunk[:-1]) or self._learn(chunk[:-1])) + self._ends[chunk[-1]]
        else:
            ids = self._whole(chunk if chunk[0] == "\n" else " " + chunk)
        if len(known) >= REMEMBERED_CHUNKS:
            known.clear()
        known[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed integers."""
        if any(control in text for control in self._control):
            return self._whole(text)
        words = text.split()
        blanks = text.count(" ") + text.count("\n")
        if not words or blanks != len(words) - 1 or sum(map(len, words)) + blanks != len(text):
            return self._whole(text)
        chunks = text.replace("\n", " \n").split(" ")
        found = list(map(self._known.get, chunks))
        found[0] = self._whole(chunks[0])
        if None in found:
            found = [ids or self._learn(chunk) for ids, chunk in zip(found, chunks, strict=True)]
        return b"".join(found)


def write_token_shards(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``text`` and write the shards into ``folder``.

    Returns the table of places: ``doc_id``, ``copy`` (0 for a key's first
    document; documents without an id have id 0 and count down from -1), ``shard``, ``file``, ``position`` (first id within the shard),
    ``n_tokens`` and ``width`` (bytes an id takes).
    """
    spark = docs.sparkSession
    ship_package(spark)
    make_folder(folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ChunkEncoder(tokenizer_file)
        task = TaskContext.get()
        name = f"{folder}/ids-{task.partitionId():05d}-{task.taskAttemptId()}.bin"
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        width, position, last, copy = encoder.dtype.itemsize, 0, None, 0
        system, inner = file_system(name)
        with system.open_output_stream(inner) as out:
            for batch in batches:
                texts = ["" if t is None else t for t in batch["text"]]
                lengths = []
                for text in texts:
                    ids = encoder.encode(text) + end
                    lengths.append(len(ids) // width)
                    out.write(ids)
                copies = []
                for key in zip(batch["named"], batch["doc_id"]):
                    copy = copy + 1 if key == last else 0
                    last = key
                    copies.append(copy if key[0] else -1 - copy)
                ends = position + np.cumsum(lengths)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"], "copy": copies, "shard": task.partitionId(), "file": name,
                    "position": ends - lengths, "n_tokens": lengths, "width": width,
                })
                position = int(ends[-1]) if len(ends) else position

    rows = docs.select(docs["doc_id"].isNotNull().alias("named"), F.coalesce(docs["doc_id"].cast("long"), F.lit(0)).alias("doc_id"), docs["text"])
    ordered = rows.repartitionByRange("named", "doc_id").sortWithinPartitions("named", "doc_id")
    places = ordered.mapInPandas(write, "doc_id long, copy long, shard int, file string, position long, n_tokens long, width int")
    return write_table(places, f"{folder}/places")


def _key_hash(keys: pd.Series, copies: pd.Series) -> np.ndarray:
    plain, number = (x.to_numpy(dtype=np.int64).view(np.uint64) for x in (keys, copies))
    return mix64(plain ^ mix64(number))


class PerfectHash:
    """Maps n known 64-bit hashes to the slots 0 to n - 1, one key each.

    Each level hashes the keys left over into a bit array.  Keys alone on their
    bit stay there, the others go on to the next level.  A key's slot is the
    number of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray) -> None:
        self.sizes, self.words = sizes, words
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    @staticmethod
    def _bit(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return mix64(hashes + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(size)

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        sizes, parts = [], []
        while len(hashes):
            if len(sizes) > 200:
                raise ValueError("two keys have the same hash")
            size = 64 * math.ceil(_BITS_PER_KEY * len(hashes) / 64)
            bit = cls._bit(hashes, len(sizes), size)
            alone = np.bincount(bit.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            parts.append(np.packbits(alone, bitorder="little").view("<u8"))
            hashes = hashes[~alone[bit]]
        return cls(np.array(sizes, dtype=np.int64), np.concatenate(parts) if parts else np.empty(0, dtype="<u8"))

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash; -1 where no level has it."""
        slots = np.full(len(hashes), -1, dtype=np.int64)
        left, start = np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes):
            bit = start + self._bit(hashes[left], level, size).astype(np.int64)
            word, within = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            there = (word >> within & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << within) - np.uint64(1)))
            slots[left[there]] = (self.before[bit >> 6] + below)[there]
            left, start = left[~there], start + size
        return slots


_FIELDS = ("shard", "position", "n_tokens", "width", "start")


def build_key_index(places: DataFrame, folder: str) -> int:
    """Write the index files of a table of places; returns their number.

    A slot also holds ``start``, the number of ids in all documents before it.
    """
    ship_package(places.sparkSession)
    make_folder(folder)
    shards = places.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    n_files = max(1, math.ceil(places.count() / KEYS_PER_INDEX_FILE))

    def write(part: pd.DataFrame) -> pd.DataFrame:
        hashes = _key_hash(part["doc_id"], part["copy"])
        table = PerfectHash.build(hashes)
        slots = table(hashes)
        names, file_number = np.unique(part["file"].to_numpy(dtype=str), return_inverse=True)
        fields = {f: part[f].to_numpy() for f in _FIELDS}
        fields |= {"name": file_number, "fingerprint": (mix64(~hashes) >> np.uint64(32)).astype(np.uint32)}
        placed = {}
        for name, values in fields.items():
            placed[name] = np.empty_like(values)
            placed[name][slots] = values
        data = io.BytesIO()
        np.savez(data, sizes=table.sizes, words=table.words, names=names, **placed)
        number = int(part["index_file"].iloc[0])
        write_bytes(f"{folder}/index-{number:05d}.npz", data.getvalue())
        return pd.DataFrame({"index_file": [number], "n_keys": [len(part)]})

    keyed = places.join(bases, "shard").withColumn("start", F.col("base") + F.col("position")).withColumn("index_file", _index_file(n_files))
    built = keyed.groupBy("index_file").applyInPandas(write, "index_file int, n_keys long")
    write_table(built, f"{folder}/index-files")
    return n_files


def _index_file(n_files: int):
    return F.pmod(F.xxhash64("doc_id", F.col("copy").cast("long")), F.lit(n_files)).cast("int")


def find_documents(keys: DataFrame, folder: str, n_files: int) -> DataFrame:
    """Look up ``doc_id`` and ``copy`` in the index; keys that it lacks are left out."""
    ship_package(keys.sparkSession)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, index, table = None, None, None
        for batch in batches:
            for number, part in batch.groupby("index_file"):
                if number != current:
                    index = dict(np.load(io.BytesIO(read_bytes(f"{folder}/index-{number:05d}.npz"))))
                    current, table = number, PerfectHash(index["sizes"], index["words"])
                hashes = _key_hash(part["doc_id"], part["copy"])
                slots = table(hashes)
                prints = (mix64(~hashes) >> np.uint64(32)).astype(np.uint32)
                known = (slots >= 0) & (index["fingerprint"][slots] == prints)
                found = {f: index[f][slots[known]] for f in _FIELDS}
                found["file"] = index["names"][index["name"][slots[known]]]
                yield part.loc[known, ["doc_id", "copy"]].reset_index(drop=True).assign(**found)

    routed = keys.select(F.col("doc_id").cast("long").alias("doc_id"), "copy").withColumn("index_file", _index_file(n_files))
    routed = routed.repartition("index_file").sortWithinPartitions("index_file")
    return routed.mapInPandas(find, "doc_id long, copy long, shard int, position long, n_tokens long, width int, start long, file string")


def read_checksums(found: DataFrame) -> DataFrame:
    """Read the ids of found documents from their shards: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    The checksum is taken over the ids as unsigned 32-bit little-endian integers.
    """
    ship_package(found.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, source = None, None
        for batch in batches:
            sums = []
            for file, position, n, width in zip(batch["file"], batch["position"], batch["n_tokens"], batch["width"], strict=True):
                if file != name:
                    system, inner = file_system(file)
                    name, source = file, system.open_input_file(inner)
                ids = np.frombuffer(source.read_at(n * width, position * width), dtype=f"<u{width}")
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield batch[["doc_id", "copy", "start", "n_tokens"]].assign(ids_crc32=np.array(sums, dtype=np.int64))

    spread = found.repartition("shard", F.floor(F.col("position") / (1 << 22))).sortWithinPartitions("shard", "position")
    sums = spread.mapInPandas(read, "doc_id long, copy long, start long, n_tokens long, ids_crc32 long")
    return sums.withColumn("doc_id", F.when(F.col("copy") >= 0, F.col("doc_id"))).drop("copy")


def token_checksums(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the corpus as token shards, index it, and read every document back by key."""
    folder = scratch_dir(docs.sparkSession, "token-shards")
    places = write_token_shards(docs, tokenizer_file, end_id, folder)
    n_files = build_key_index(places, folder)
    counts = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1))
    keys = counts.select("doc_id", copies.alias("copy")).select(
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.when(F.col("doc_id").isNull(), -1 - F.col("copy")).otherwise(F.col("copy")).alias("copy"))
    return read_checksums(find_documents(keys, folder, n_files))
