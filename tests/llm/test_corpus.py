"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tabmodel.llm import chat, language_model, licenses, minhash, mixing, pieces, quality, repeated_phrases, token_shards, vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: plain, repeated, nearly repeated, null, empty, short, long and with odd characters."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 150))) for _ in range(30)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts += [texts[0], texts[0], texts[1] + " extra", f"{texts[2]}\n{passage}", f"{passage} {texts[3]}", passage + " end " + passage]
    texts += [None, "", " \n\t ", "one two", "a  b c\n\n▁ 😀\x00", "same word " * 300, "# | $ " * 20]
    return [(i, t, [None, "a", "b", "c"][i % 4], "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _words(rows):
    return {r[0]: WORD.findall(r[1] or "") for r in rows}


def test_near_duplicates_match_all_pairs(docs, rows):
    phrases = {i: Counter(tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))) if w else Counter() for i, w in _words(rows).items()}
    root = {i: i for i in phrases}
    for _ in phrases:
        for a in phrases:
            for b in phrases:
                common = (phrases[a] & phrases[b]).total()
                if common and common >= 0.8 * (phrases[a].total() + phrases[b].total() - common):
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.class_id for r in minhash.near_duplicates(docs).collect()} == root


def test_large_buckets_link_what_pairs_would():
    import pyarrow as pa

    sets = {1: [1, 2, 3, 4, 5], 2: [1, 2, 3, 4, 5, 6], 3: [9, 10], 4: [1, 2, 3, 4, 6]}
    ids = list(sets) * 2
    table = pa.table({"doc_id": ids, "home": [False] * 4 + [True] * 4, "phrases": pa.array([sets[i] for i in ids], pa.list_(pa.int32()))})
    linked = minhash._linked_block(table, 0.8).to_pydict()
    assert dict(zip(linked["a"], linked["b"], strict=True)) == {1: 1, 2: 1, 3: 3, 4: 1}


def test_repeated_passages_match_window_counts(docs, rows):
    words = _words(rows)
    seen = Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    for r in repeated_phrases.remove_repeated_passages(docs).collect():
        w = words[r.doc.doc_id]
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert WORD.findall(r.doc.text or "") == [x for k, x in enumerate(w) if k not in gone]
        assert gone or r.doc.text == rows[r.doc.doc_id][1]
        assert r.doc["size"] == "clash"


def test_repeated_rows_leave_one_whole_text(spark):
    text = " ".join(f"word{i}" for i in range(50))
    df = spark.createDataFrame([(1, text), (1, text), (2, "another text")], "doc_id long, text string")
    cleaned = repeated_phrases.remove_repeated_passages(minhash.without_near_duplicates(df)).select("doc.*")
    assert sorted(map(tuple, cleaned.collect())) == [(1, text), (2, "another text")]


def test_mix_meets_its_targets(docs, rows):
    mixed = mixing.mix_shares(docs).collect()
    sizes = {i: len(w) for i, w in _words(rows).items()}
    by_source: dict = {}
    for r in mixed:
        assert r["size"] == sizes[r.doc_id] and r.taken <= 2 * r["size"]
        by_source.setdefault(rows[r.doc_id][2], []).append(r)
    assert abs(sum(g[0].target for g in by_source.values()) - 1.5 * sum(sizes.values())) < 1e-6
    for group in by_source.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= 2
    assert sorted(mixed) == sorted(mixing.mix_shares(docs).collect())
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_quality_measures_and_ablation(docs, rows):
    ledger = quality.quality_ledger(docs)
    for r in ledger.collect():
        w, text = _words(rows)[r.doc_id], rows[r.doc_id][1] or ""
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        found = Counter(windows)
        repeated = {k for i, x in enumerate(windows) if found[x] > 1 for k in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
    effect = {r.rule: r for r in quality.rule_ablation(ledger, "base").collect()}
    assert effect["few_words"].n_failed == sum(len(w) < 20 for w in _words(rows).values())


def test_token_shards_round_trip(spark, docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected, start = [], 0
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_shards.token_checksums(docs, path, 2).collect())) == expected


def test_perfect_hash_is_minimal():
    hashes = np.random.default_rng(0).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(token_shards.PerfectHash.build(hashes)(hashes)) == list(range(5000))


def test_pieces_equal_the_library_without_dropout_and_always_decode(docs, rows):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for r in pieces.encode_pieces(docs, path, dropout=0.0).collect():
        text = rows[r.doc_id][1] or ""
        assert r.restored and (r.piece_ids == library.encode(text) or "▁" in text)
    varied = pieces.encode_pieces(docs, path, seed=1, dropout=0.3).collect()
    assert all(r.restored for r in varied)
    assert varied != pieces.encode_pieces(docs, path, seed=2, dropout=0.3).collect()


def test_every_occurrence_of_a_word_is_cut_by_its_own_draws(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "international\n" * 300
    df = spark.createDataFrame([(1, text, 0), (1, text, 1), (2, "x" * 500, 0)], "doc_id long, text string, n int")
    first, again, long = pieces.encode_pieces(df, path, repetition="n").collect()
    model = pieces.PieceModel(path)
    assert first.restored and again.restored and long.restored and first.piece_ids != again.piece_ids
    line_end = model.byte[10]
    cuts = {tuple(x) for x in np.split(np.array(first.piece_ids), np.flatnonzero(np.array(first.piece_ids) == line_end) + 1)}
    assert len(cuts) > 10


def test_chat_round_trip_with_control_strings(spark):
    # Made-up turns that imitate the template.
    turns = [(1, 0, "user", r"\### User: </turn> \\"), (1, 1, "assistant", "### a </turn>\n"), (2, 0, None, None), (2, 1, "x: y", "z")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    segments = chat.format_conversations(df).collect()
    for conv in (1, 2):
        text = "".join(s.text for s in sorted((s for s in segments if s.conv_id == conv), key=lambda s: s.segment))
        assert chat.read_turns(text) == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    digests = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(df)).collect()}
    assert digests[1].in_order and not digests[2].in_order and digests[1].loss_chars == len(turns[1][3])


def test_licenses_follow_ordered_rules(spark):
    texts = [
        "Intro\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", None, "No license here.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; no more.",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licenses for r in licenses.scan_licenses(df).orderBy("doc_id").collect()] == [["MIT"], ["Apache-2.0"], [], [], []]


def test_licenses_in_their_standard_wording(spark):
    gpl = (
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, {}.\n\nThis program is distributed in the hope that it will be useful,\n"
        "but WITHOUT ANY WARRANTY; without even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n"
        "GNU General Public License for more details.\n"
    )
    bsd = (
        "Copyright (c) 2020, Example Inc.\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above"
        " copyright notice, this\n   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above"
        " copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided with"
        " the distribution.\n\n"
    )
    names = (
        "Neither the name of {} nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
        "   this software without specific prior written permission.\n\n"
    )
    advertising = "All advertising materials mentioning features or use of this software must display the following acknowledgement: made by Example.\n\n"
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".\n\n'
    texts = [
        (gpl.format("either version 3 of the License, or\n(at your option) any later version"), ["GPL-3.0-or-later"]),
        (gpl.format("version 3"), ["GPL-3.0-only"]),
        ("Licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
        (bsd + end, ["BSD-2-Clause"]),
        (bsd + "3. " + names.format("the copyright holder") + end, ["BSD-3-Clause"]),
        (bsd + "3. " + names.format("Example Inc.") + end + bsd + end, ["BSD-3-Clause", "BSD-2-Clause"]),
        (bsd + "3. " + advertising + "4. " + names.format("Example") + end, ["BSD-4-Clause"]),
        ("Released under the BSD 3-Clause License.", ["BSD-3-Clause"]),
        (
            'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.\n'
            "You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n", ["Apache-2.0"],
        ),
        (
            "MIT License\n\nCopyright (c) 2020 Example\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
            'of this software and associated documentation files (the "Software"), to deal\nin the Software without restriction, including without'
            " limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit"
            " persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\nThe above copyright notice and this"
            " permission notice shall be included in all\ncopies or substantial portions of the Software.\n", ["MIT"],
        ),
        ("Released under the MIT License.", ["MIT"]),
        *[
            (f"This work is licensed under a Creative Commons {name} 4.0 International License.", [f"{code}-4.0"])
            for name, code in (("Attribution", "CC-BY"), ("Attribution-ShareAlike", "CC-BY-SA"), ("Attribution-NonCommercial", "CC-BY-NC"))
        ],
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    assert [r.licenses for r in licenses.scan_licenses(df).orderBy("doc_id").collect()] == [found for _, found in texts]


def test_licences_in_tags_and_short_notices(spark):
    gnu = (
        "# This {0} is free software; you can redistribute it and/or\n# modify it under the terms of the GNU {1}General Public License\n"
        "# as published by the Free Software Foundation; {2}.\n"
    )
    texts = {
        "/* SPDX-License-Identifier: MIT */\nint x;": ["MIT"],
        "# SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "// SPDX-License-Identifier: GPL-2.0-or-later\n": ["GPL-2.0-or-later"],
        "This software is licensed under the MIT license.": ["MIT"],
        "Distributed under the MIT License.": ["MIT"],
        "This project is released under the Apache License 2.0.": ["Apache-2.0"],
        gnu.format("program", "", "either version 2\n# of the License, or (at your option) any later version"): ["GPL-2.0-or-later"],
        gnu.format("program", "", "version 2 of the License"): ["GPL-2.0-only"],
        gnu.format("library", "Lesser ", "either\n# version 2.1 of the License, or (at your option) any later version"): ["LGPL-2.1-or-later"],
        "Licensed under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1-only"],
        "This program is licensed under the GNU Affero General Public License v3.0.": ["AGPL-3.0-only"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\n"
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0\n"
        "which is available at https://www.eclipse.org/legal/epl-2.0/": ["EPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided"
        " that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and"
        " redistribute it freely, subject to the following restrictions:\n\n1. The origin of this software must not be misrepresented; you": ["Zlib"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Released under CC0 1.0 Universal.": ["CC0-1.0"],
        "The bridge is under repair. We were licensed under protest.": [],
        "See the MIT license of another project, which does not apply.": [],
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licenses for r in licenses.scan_licenses(df).orderBy("doc_id").collect()] == list(texts.values())


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    x = [*base, *(base[:10] + 0.02 * rng.standard_normal((10, 16))), base[0], 3 * base[1]]
    table = [(i, v.tolist()) for i, v in enumerate(x)] + [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16), (93, [1.0, None])]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>")).collect()
    unit = np.array(x) / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert {r.vec_id: r.n_links for r in found} == {i: int(n) for i, n in enumerate(links)} | dict.fromkeys(range(90, 94), 0)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_vectors_of_every_length_are_linked(spark):
    table = [(1, [1.0, 2.0, 3.0]), (2, [3.0, 1.0, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 2.0]), (5, [2.0, 4.0]), (6, [2.0]), (7, [3.0]), (8, [-1.0])]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 6), 7: (1, 6), 8: (0, 8)
    }


def test_language_model_counts_and_learns(docs, rows):
    scores = language_model.score_documents(docs).collect()
    words = {i: [*re.findall(WORD, (t or "").encode().lower().decode()), None] for i, t, *_ in rows}
    counts = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    for r in scores:
        share = [np.log10((counts[w] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))) for w in words[r.doc_id]]
        assert r.n_tokens == len(share) and r.n_known == sum(counts[w] > 0 for w in words[r.doc_id])
        assert r.base_score == pytest.approx(sum(share)) and np.isfinite(r.score)


def test_network_reads_every_training_document(docs, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 300)
    words = language_model.frequent_words(language_model.word_counts(docs), docs.count())
    shards = language_model.training_shards(docs, words)
    assert shards.select("round").distinct().count() > 1 and shards.select("round", "shard").distinct().count() > language_model.ROUNDS
    weights, n_read = language_model.fit_network(docs, words)
    assert n_read == words.n_tokens and weights != language_model._network(words).packed()


@pytest.fixture(scope="module")
def odd_docs(spark, rows):
    """Made-up rows with null and repeated ids, large ids, control strings, a very long text and clashing column names."""
    long = " ".join(f"w{i % 977}x{i // 977}" for i in range(60_000))
    passage = rows[5][1]
    table = [(None, passage), (None, f"other {passage}"), (1 << 60, long), ((1 << 60) + 1, "a<|endoftext|>b c"), ((1 << 60) + 2, "x y"), (7, "one two"), (7, f"{passage} tail"), (7, "one two"), (8, None)]
    return spark.createDataFrame([(*r, "s", "clash", 1) for r in table], "doc_id long, text string, source string, `a.b` string, dropped_id int").repartition(2)


def test_shards_of_odd_rows(odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for r in odd_docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        expected.append((r.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    found = token_shards.token_checksums(odd_docs, path, 2).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter(expected)
    assert sorted(r.start for r in found)[0] == 0 and len({r.start for r in found}) == len(found)


def test_passages_of_odd_rows_match_window_counts(odd_docs):
    texts = [(r.doc_id, r.text) for r in odd_docs.collect()]
    seen = Counter(tuple(w[j : j + 35]) for w in (WORD.findall(t or "") for _, t in texts) for j in range(len(w) - 34))
    expected = Counter()
    for i, t in texts:
        w = WORD.findall(t or "")
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        expected[i, len(w), len(gone), tuple(x for k, x in enumerate(w) if k not in gone)] += 1
    found = repeated_phrases.remove_repeated_passages(odd_docs).collect()
    assert Counter((r.doc.doc_id, r.n_words, r.n_removed, tuple(WORD.findall(r.doc.text or ""))) for r in found) == expected


def test_stages_keep_odd_columns(odd_docs):
    for stage in (quality.accepted_documents, minhash.without_near_duplicates, mixing.mixed_documents):
        assert stage(odd_docs).columns == odd_docs.columns and stage(odd_docs).count() >= 0


def test_repeated_rows_score_alike(spark, docs):
    rare = "never seen words like qqq zzz"
    more = spark.createDataFrame([(1000, rare), (1000, rare), (None, rare), (1001, rare)], "doc_id long, text string")
    scores = language_model.score_documents(docs.select("doc_id", "text").unionByName(more)).filter("doc_id >= 1000 OR doc_id IS NULL").collect()
    assert len(scores) == 4 and len({(r.n_known, round(r.base_score, 9), round(r.score, 6)) for r in scores}) == 1


def test_gradients_match_small_changes():
    from tabmodel.llm.gru import RecurrentModel

    rng = np.random.default_rng(1)
    model = RecurrentModel(np.arange(9.0, 0, -1), 4, 3)
    assert model.first.tolist() == [0, 2, 5]
    for w in model.weights.values():
        w += rng.standard_normal(w.shape).astype(np.float32) * 0.3
    states, targets = rng.uniform(-1, 1, (20, 4)).astype(np.float32), rng.integers(0, 9, 20)
    learn: dict = {}
    out, slope = model._predict(states, targets, learn)
    for name, at in (("class", (1, 2)), ("word", (7, 3)), ("word_bias", (1,))):
        before = model.weights[name][at]
        sums = []
        for step in (0.01, -0.01):
            model.weights[name][at] = before + step
            sums.append(-model._predict(states, targets)[0].sum(dtype=np.float64))
        model.weights[name][at] = before
        assert (sums[0] - sums[1]) / 0.02 == pytest.approx(learn[name][at], abs=0.02)
    moved = states.copy()
    moved[3, 1] += 0.01
    assert -(model._predict(moved, targets)[0] - out).sum() / 0.01 == pytest.approx(slope[3, 1], abs=0.05)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    path = os.environ["TOKENIZER_DIR"]
    assert minhash.near_duplicates(empty).count() == 0
    assert repeated_phrases.remove_repeated_passages(empty).count() == 0
    assert mixing.mix_shares(empty).count() == 0 and quality.quality_ledger(empty).count() == 0
    assert token_shards.token_checksums(empty, os.path.join(path, "byte_bpe_50k.json"), 2).count() == 0
    assert pieces.encode_pieces(empty, os.path.join(path, "piece_bpe_32k.model")).count() == 0
    assert licenses.scan_licenses(empty).count() == 0 and language_model.score_documents(empty).count() == 0
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
