"""SentencePiece BPE encoding with seeded merge-dropout, and its exact inverse.

Pieces are merged by rank as the model prescribes, but each candidate merge is
skipped if a keyed hash says so.  The hash takes in the seed, the document's key,
the number of its repetition and the word's place in the text, so every occurrence
of a word is cut by draws of its own.  The same seed gives the same segmentation on
any cluster, another seed another one, and every segmentation decodes to the text
it came from.  With dropout 0 the result is the model's own.

A word's candidates are numbered as they come up.  An occurrence that skips none of
them has the word's plain segmentation, which is kept.  All others are merged anew,
side by side in whole-array steps.

A null text is encoded as empty.  An empty text has no ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmodel.llm.words import SLICE_BYTES, mix64, small_batches
from tabmodel.session import ship_package

REMEMBERED_WORDS = 300_000

# Spaces stay with the word that follows; no piece holds a line feed.
_CHUNK = re.compile(r" +[^ \n]*|\n|[^ \n]+")
_SPACE = "▁"
_NONE = np.int64(1 << 40)


class PieceModel:
    """The merge table and piece bytes of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        normal = {p: i for i, p in enumerate(pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.n = n
        self.data = [p.replace(_SPACE, " ").encode() for p in pieces]
        self.byte = np.zeros(256, dtype=np.int64)
        for i in range(n):
            if model.is_byte(i):
                value = int(pieces[i][3:-1], 16)
                self.byte[value], self.data[i] = i, bytes([value])
        self.char = np.full(0x110000, -1, dtype=np.int64)
        for p, i in normal.items():
            if len(p) == 1:
                self.char[ord(p)] = i
        # A space is written as the marker; a marker in the text itself has no piece, so it keeps its bytes.
        self.char[ord(" ")], self.char[ord(_SPACE)] = self.char[ord(_SPACE)], -1
        order = {i: rank for rank, i in enumerate(sorted(normal.values(), key=lambda i: (-model.get_score(i), i)))}
        pairs = sorted(
            (normal[p[:k]] * n + normal[p[k:]], i) for p, i in normal.items() for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal
        )
        self.pairs = np.array([k for k, _ in pairs] + [1 << 62], dtype=np.int64)
        self.merged = np.array([i for _, i in pairs] + [0], dtype=np.int64)
        self.rank = np.array([order[i] for _, i in pairs] + [0], dtype=np.int64)

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The first symbols of all words, and the word that each belongs to."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        ids = self.char[points]
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return ids, owner
        spelled = [self.byte[np.frombuffer(chr(c).encode(), dtype=np.uint8)] for c in points[unknown]]
        sizes = np.ones(len(ids), dtype=np.int64)
        sizes[unknown] = [len(s) for s in spelled]
        out = np.repeat(ids, sizes)
        out[out < 0] = np.concatenate(spelled)
        return out, np.repeat(owner, sizes)

    def segment(self, words: list[str], skipped: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[list[bytes], np.ndarray]:
        """The piece ids of each word as packed 16-bit or 32-bit integers, and how many candidate merges came up.

        ``skipped`` tells from a word's index and a candidate's number in it whether that merge is skipped.
        """
        symbol, owner = self.symbols(words)
        numbered = np.zeros(len(words), dtype=np.int64)

        def candidates(left: np.ndarray, right: np.ndarray, word: np.ndarray) -> np.ndarray:
            """Index of each pair in the merge table; -1 if it has none or is skipped."""
            pair = left * self.n + right
            found = np.searchsorted(self.pairs, pair)
            found[self.pairs[found] != pair] = -1
            some = np.flatnonzero(found >= 0)
            if len(some):
                of = word[some]
                opens = np.flatnonzero(np.diff(of, prepend=-1))
                sizes = np.diff(opens, append=len(of))
                number = np.arange(len(of)) + np.repeat(numbered[of[opens]] - opens, sizes)
                numbered[of[opens]] += sizes
                found[some[skipped(of, number)]] = -1
            return found

        done: list[tuple[np.ndarray, np.ndarray]] = []
        pair = np.full(len(symbol), -1, dtype=np.int64)
        if len(symbol) > 1:
            inside = np.flatnonzero(owner[1:] == owner[:-1])
            pair[inside] = candidates(symbol[inside], symbol[inside + 1], owner[inside])
        while len(symbol):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            rank = np.where(pair >= 0, self.rank[pair], _NONE)
            best = np.minimum.reduceat(rank, starts)
            lengths = np.diff(starts, append=len(symbol))
            least = np.repeat(best, lengths)
            active = least < _NONE
            done.append((symbol[~active], owner[~active]))
            hit = np.flatnonzero((rank == least) & active)
            # Of pairs that overlap in a row, every other one is merged, from the left.
            opens = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            offset = np.arange(len(hit)) - np.repeat(opens, np.diff(opens, append=len(hit)))
            hit = hit[offset % 2 == 0]
            symbol[hit] = self.merged[pair[hit]]
            keep = active.copy()
            keep[hit + 1] = False
            changed = np.zeros(len(symbol), dtype=bool)
            changed[hit] = True
            symbol, owner, pair, changed = symbol[keep], owner[keep], pair[keep], changed[keep]
            touched = changed.copy()
            touched[:-1] |= changed[1:]
            again = np.flatnonzero(touched)
            pair[again] = -1
            again = again[again + 1 < len(symbol)]
            again = again[owner[again] == owner[again + 1]]
            pair[again] = candidates(symbol[again], symbol[again + 1], owner[again])
        ids = np.concatenate([d[0] for d in done]) if done else symbol
        words_of = np.concatenate([d[1] for d in done]) if done else owner
        order = np.argsort(words_of, kind="stable")
        data = ids[order].astype(self.dtype).tobytes()
        bounds = np.concatenate(([0], np.cumsum(np.bincount(words_of, minlength=len(words))))) * self.dtype.itemsize
        bounds = bounds.tolist()
        return [data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], numbered

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.n <= 1 << 16 else "<u4")

    def decode(self, ids: list[int]) -> str:
        """The text that the ids were made from."""
        return b"".join(map(self.data.__getitem__, ids))[1:].decode()


def _drawn(keys: np.ndarray, number: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 for each pair of a key and a number."""
    return (mix64(keys ^ mix64(number.astype(np.uint64) + np.uint64(1))) >> np.uint64(11)) * 2.0**-53


class PieceEncoder:
    """Encodes texts with fresh draws for every word, keeping the plain segmentations of words it has seen."""

    def __init__(self, model: PieceModel, dropout: float) -> None:
        self.model, self.dropout = model, dropout
        self.known: dict[str, tuple[bytes, int]] = {}

    def __call__(self, texts: list[str], keys: np.ndarray) -> list[bytes]:
        """The packed piece ids of each text; ``keys`` are the texts' own 64-bit keys."""
        chunks = [_CHUNK.findall(" " + t) if t else [] for t in texts]
        needed = set().union(*chunks)
        new = list(needed.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = list(needed)
        for start in range(0, len(new), 50_000):
            part = new[start : start + 50_000]
            plain, candidates = self.model.segment(part, lambda word, number: np.zeros(len(word), dtype=bool))
            self.known.update(zip(part, zip(plain, candidates.tolist(), strict=True), strict=True))
        words = list(chain.from_iterable(chunks))
        found = list(map(self.known.__getitem__, words))
        packed = [ids for ids, _ in found]
        sizes = np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks))
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        if self.dropout > 0:
            place = np.arange(len(words)) - np.repeat(bounds[:-1], sizes)
            keys = mix64(np.repeat(keys, sizes) ^ mix64(place.astype(np.uint64) + np.uint64(1)))
            # The run of candidates before the first skipped one has a geometric length.
            with np.errstate(divide="ignore"):
                run = np.log1p(-_drawn(keys, np.zeros(len(keys)))) / np.log1p(-self.dropout)
            first = np.minimum(run, 1 << 40).astype(np.int64)
            varied = np.flatnonzero(first < np.fromiter((n for _, n in found), dtype=np.int64, count=len(found)))
            for start in range(0, len(varied), 50_000):
                part = varied[start : start + 50_000]
                self._vary(words, packed, part, keys[part], first[part])
        return [b"".join(packed[a:b]) for a, b in pairwise(bounds.tolist())]

    def _vary(self, words: list[str], packed: list[bytes], part: np.ndarray, keys: np.ndarray, first: np.ndarray) -> None:
        """Cut the words at ``part`` anew; ``first`` is the first candidate that each skips."""

        def skipped(word: np.ndarray, number: np.ndarray) -> np.ndarray:
            return (number == first[word]) | ((number > first[word]) & (_drawn(keys[word], number + 1) < self.dropout))

        at = part.tolist()
        for i, ids in zip(at, self.model.segment([words[i] for i in at], skipped)[0], strict=True):
            packed[i] = ids


def encode_pieces(docs: DataFrame, model_file: str, seed: int = 0, dropout: float = 0.1, repetition: str | None = None) -> DataFrame:
    """Encode every text and decode it again.

    ``repetition`` names the column that numbers the repetitions of a document, if there are any.
    Returns ``doc_id``, ``n_pieces``, ``piece_ids`` and ``restored``: whether the
    ids decode to exactly the text (always true unless the model is damaged).
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        encoder = PieceEncoder(model, dropout)
        for batch in small_batches(batches, limit=4 * SLICE_BYTES):
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = part["text"].to_pylist()
                packed = encoder(texts, part["key"].to_numpy().view(np.uint64))
                restored = [model.decode(np.frombuffer(p, dtype=model.dtype).tolist()) == t for p, t in zip(packed, texts, strict=True)]
                sizes = np.array([len(p) // model.dtype.itemsize for p in packed], dtype=np.int64)
                ids = np.frombuffer(b"".join(packed), dtype=model.dtype).astype(np.int32)
                bounds = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes), pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids)), pa.array(restored)],
                    names=["doc_id", "n_pieces", "piece_ids", "restored"],
                )

    rows = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"),
        F.xxhash64(F.lit(seed), docs["doc_id"], *[docs[c] for c in [repetition] if c]).alias("key"),
    )
    return rows.mapInArrow(encode, "doc_id long, n_pieces long, piece_ids array<int>, restored boolean")
