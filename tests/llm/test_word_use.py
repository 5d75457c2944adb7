"""Benchmark passages, collocations and source divergence against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tabmodel.llm import collocations, contamination, divergence

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in several languages and sources, with nulls, repeated rows and ids, and a very long text."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeÉ7", k=rng.randint(1, 3))) for _ in range(40)]

    def text(n):
        return "".join(w.title() + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "\t", "' "]) for w in rng.choices(vocabulary, k=n))

    made = [(i, text(rng.randint(0, 200)), [None, "en", "en", "fr"][i % 4], [None, "a", "b", "c", "d"][i % 5]) for i in range(60)]
    return made + [made[5], made[5], (5, text(50), "en", "a"), (None, text(80), "en", "b"), (None, None, "en", "b"), (70, "", "de", "a"), (71, "x " * 3, "de", None), (72, text(20_000), "en", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    table = [(*r, "clash", 1) for r in rows]
    return spark.createDataFrame(table, "doc_id long, text string, lang string, source string, `a.b` string, items int").repartition(5)


@pytest.fixture(scope="module")
def items(spark, rows):
    cut = [rows[i][1][40:200] for i in (1, 2, 3, 9)]
    table = [*enumerate(cut), (10, cut[0]), (11, None), (12, " ,. "), (13, "Zebra"), (14, "b7 c"), (None, rows[12][1][:90]), (3, cut[3])]
    return spark.createDataFrame(table, "item_id long, text string")


def _hits(words, items):
    hit, found = set(), set()
    for item, text in items:
        w = re.findall(contamination.WORD + "+", (text or "").translate(ASCII_LOWER))
        for size, start in [(min(10, len(w)), s) for s in range(max(1, len(w) - 9))] if w else []:
            for i in range(len(words) - size + 1):
                if words[i : i + size] == w[start : start + size]:
                    hit.update(range(i, i + size))
                    found |= {str(item)} - {"None"}
    return hit, found


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 2000])
def test_benchmark_passages_match_a_search_for_every_phrase(docs, items, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    known = [tuple(r) for r in items.collect()]
    found = contamination.contaminated_documents(docs, items).withColumn("n_hit", contamination.covered_words(contamination.F.col("spans"))).collect()
    assert Counter((r.doc.doc_id, r.doc.text) for r in found) == Counter(r[:2] for r in rows)
    for r in {(r.doc.doc_id, r.doc.text): r for r in found if len(r.doc.text or "") < 5000}.values():
        words = re.findall(contamination.WORD + "+", (r.doc.text or "").translate(ASCII_LOWER))
        hit, ids = _hits(words, known)
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(ids))
        assert {i for s in r.spans for i in range(s.start, s.end)} == hit


def test_decontamination_removes_spans_or_documents(spark, docs, items):
    item = "one two three four five six seven eight nine ten"
    table = [(1, f"- Keep, {item.upper()}! stay."), (2, item), (3, "clean"), (4, None), (5, f"{item} mid {item}")]
    df = spark.createDataFrame(table, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert dict(contamination.decontaminate(df, bench).collect()) == {1: "- Keep, stay.", 2: "", 3: "clean", 4: None, 5: "mid "}
    assert sorted(r.doc_id for r in contamination.decontaminate(df, bench, remove="documents").collect()) == [3, 4]
    assert contamination.decontaminate(docs, items).columns == docs.columns
    assert contamination.decontaminate(df, bench.limit(0)).count() == contamination.contaminated_documents(df, bench.limit(0)).count() == 5


def _best_phrases(rows, top):
    counts, size = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        for p, a in common.items():
            if not any(p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in common.items() if len(q) == 3):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, size[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_collocations_match_plain_counts(docs, rows, monkeypatch):
    for name, value in (("BURST", 5), ("HELD_PHRASES", 500), ("MERGED_PHRASES", 3000), ("HELD_WORDS", 50)):
        monkeypatch.setattr(collocations, name, value)
    for top in (2000, 7):
        expected = _best_phrases(rows, top)
        assert len(expected) > 7 and sorted(map(tuple, collocations.collocations(docs, top=top).collect())) == expected


def test_trie_counts_before_and_after_tables_burst(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 3)
    words = np.random.default_rng(1).integers(0, 5, 2000)
    trie = collocations.PhraseTrie()
    for part in np.split(words, [500, 501, 1200]):
        trie.add(np.append(part, 0))
    assert trie.burst
    expected: Counter = Counter()
    for part in np.split(words, [500, 501, 1200]):
        p = [*part.tolist(), 0, 0]
        expected.update((a, b, c) for (a, b), c in zip(pairwise(p), p[2:], strict=False) if a and b)
    assert {(a, b, c): n for a, b, c, n in zip(*(x.tolist() for x in trie.spill()), strict=True)} == expected
    assert len(trie) == 0


def _divergence(rows, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [t.translate(ASCII_LOWER) for t in terms]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang, seen in held.items():
        kept = [t for t, n in seen.items() if n >= 3]
        groups = {s: c for (la, s), c in counts.items() if la == lang}

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in groups if o != s]
            terms = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found = sorted(found, key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, v, i) for i, (item, v) in enumerate(found, 1) if part == "pair" or i <= top]
    return sorted(out)


@pytest.mark.parametrize(("cells", "groups", "columns"), [(divergence.BLOCK_CELLS, divergence.BLOCK_GROUPS, divergence.BLOCK_COLUMNS), (40, 2, 8)])
def test_source_divergence_matches_term_by_term_sums(docs, rows, monkeypatch, cells, groups, columns):
    for name, value in (("BLOCK_CELLS", cells), ("BLOCK_GROUPS", groups), ("BLOCK_COLUMNS", columns), ("HELD_TERMS", 30)):
        monkeypatch.setattr(divergence, name, value)
    assert sorted(map(tuple, divergence.source_divergence(docs, 5).collect())) == _divergence(rows, 5)


def test_empty_tables(spark, docs, items):
    assert contamination.contaminated_documents(docs.limit(0), items).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == divergence.source_divergence(docs.limit(0)).count() == 0
