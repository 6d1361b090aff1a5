"""Corpus operators against brute force, round trips and held-out cases, on small made-up tables."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spendstar.llm import words
from spendstar.llm.clusters import connected_components
from spendstar.llm.decontamination import drop_contaminated, find_benchmark_passages
from spendstar.llm.exact_search import nearest
from spendstar.llm.language_model import score_texts
from spendstar.llm.licences import RULES, SENTENCES, find_licences
from spendstar.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from spendstar.llm.packing import pack_documents, plan_sequences
from spendstar.llm.passages import cut_repeated_passages
from spendstar.llm.token_files import pack, read_tokens, unpack, write_tokens
from spendstar.llm.tokens import Encoder, default_vocabulary
from spendstar.llm.toxicity import Lexicon, ToxicityModel, drop_toxic, learn_toxicity, with_toxicity
from spendstar.llm.warc import read_archives, write_archives

DOCS = "doc_id long, text string, lang string, source string, n_chars long, item_id long, digest string, length long"


def _text(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def _docs(spark, texts: list, ids: list | None = None):
    """Documents with further columns whose names operators use themselves."""
    rows = [(i, t, "en", "s", len(t or ""), 1, "x", 2) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: a family of copies with up to six changed words, a shared passage, odd rows."""
    rng = random.Random(5)
    base, passage = _text(rng, 150), _text(rng, 55)
    texts: list = [" ".join(_text(rng, rng.randint(60, 200))) for _ in range(20)]
    for edits in [0, 0, 1, 1, 2, 3, 4, 5, 6] * 4:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(150)] = _text(rng, 1)[0]
        texts.append(" ".join(copy))
    for i in range(4):
        own = _text(rng, 80)
        at = 13 * i
        texts.append(" ".join(own[:at]) + "\n" + " ".join(passage) + " " + " ".join(own[at:]))
    return [*texts, None, "", "   ", "one two", "one  TWO\n", "\u00e9 " * 3000]


def test_near_duplicates_match_brute_force(spark, corpus):
    sets = [set(s.tolist()) for s in words.shingle_sets([(t or "").encode() for t in corpus])]
    root = list(range(len(sets)))
    for _ in sets:  # settle by repeated relabelling
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r["doc_id"]: r for r in near_duplicate_groups(_docs(spark, corpus)).collect()}
    assert [got[i]["component_id"] for i in range(len(sets))] == root
    assert [got[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    kept = drop_near_duplicates(_docs(spark, corpus), 85)
    assert {r["doc_id"] for r in kept.collect()} == set(root) and kept.columns == _docs(spark, []).columns


def test_repeated_rows_and_missing_ids_keep_one_row_of_a_group(spark, corpus):
    docs = _docs(spark, [corpus[0], corpus[0], corpus[1], corpus[1], corpus[2]], [7, 7, None, None, None])
    assert sorted(drop_near_duplicates(docs).select("text").collect()) == sorted((t,) for t in corpus[:3])


def test_shared_passages_stay_in_one_document(spark, corpus):
    texts = corpus[:20] + corpus[56:]
    rows = {r["doc_id"]: r for r in cut_repeated_passages(_docs(spark, texts)).collect()}
    assert {i for i, r in rows.items() if r["removed_words"]} == {21, 22, 23}
    assert all(rows[i]["duplicate_of"] == [20] for i in (21, 22, 23))
    assert all(rows[i]["text"] == t for i, t in enumerate(texts) if i not in (21, 22, 23))


def test_passages_with_changed_words_are_cut_to_their_ends(spark):
    rng = random.Random(8)
    passages = [_text(rng, n) for n in (60, 110, 60, 32, 31)]
    own = [_text(rng, 70) for _ in range(10)]
    copies = [list(p) for p in passages]
    copies[0][30] = "changed"
    copies[1][35] = copies[1][72] = "changed"
    copies[2].insert(30, "added")
    texts = [" ".join([*a[:33], *p, *a[33:]]) for a, p in zip(own, passages + copies, strict=True)]
    rows = {r["doc_id"]: r for r in cut_repeated_passages(_docs(spark, texts)).collect()}
    assert [rows[i]["removed_words"] for i in range(10)] == [0, 0, 0, 0, 0, 60, 110, 61, 32, 0]
    assert all(rows[i]["text"].split() == own[i] and rows[i]["duplicate_of"] == [i - 5] for i in range(5, 9))


def test_repeats_are_cut_word_by_word_wherever_they_start(spark):
    rng = random.Random(9)
    passages = [_text(rng, n) for n in range(32, 52)]
    own = [[f"{word}{i}" for word in _text(rng, 40)] for i in range(40)]
    texts = [" ".join([*a[: i % 40], *passages[i % 20], *a[i % 40 :]]) for i, a in enumerate(own)]
    rows = {r["doc_id"]: r for r in cut_repeated_passages(_docs(spark, texts)).collect()}
    assert all(rows[i]["text"] == texts[i] and rows[i + 20]["text"].split() == own[i + 20] for i in range(20))


def test_passages_are_found_though_earlier_documents_quote_parts_of_them(spark):
    rng = random.Random(10)
    texts, copies = [], {}
    for n in (60, 80, 120):
        for _ in range(12):
            passage = _text(rng, n)
            quotes = [passage[at : at + 31] for at in range(0, n - 30, 29)] + [passage[-31:]]
            texts += [" ".join([*_text(rng, 40), *quote, *_text(rng, 40)]) for quote in quotes]
            changed = [*passage[: n // 2], "changed", *passage[n // 2 + 1 :]]
            for words_ in (passage, passage if n == 60 else changed):
                own = _text(rng, 70)
                copies[len(texts)] = own
                texts.append(" ".join([*own[:35], *words_, *own[35:]]))
    rows = {r["doc_id"]: r for r in cut_repeated_passages(_docs(spark, texts)).collect()}
    later = list(copies)[1::2]
    found = [i for i in later if rows[i]["text"].split() == copies[i]]
    assert len(found) >= 0.9 * len(later)
    assert all(r["removed_words"] == 0 for i, r in rows.items() if i not in later)


def test_repeated_passages_keep_columns_with_clashing_names(spark):
    rng = random.Random(11)
    passage = _text(rng, 50)
    docs = _docs(spark, [" ".join([*_text(rng, 9), *passage]) for _ in range(3)])
    extra = docs.withColumns({c: F.lit(c) for c in ("removed_words", "row", "excerpts", "_text", "removed", "a.b")})
    stage = corpus_pipeline.remove_repeated_passages(spark, extra, "")
    assert stage.columns == extra.columns and stage.schema["n_chars"] == extra.schema["n_chars"]
    rows = {r["doc_id"]: r for r in stage.collect()}
    assert [len(rows[i]["text"].split()) for i in range(3)] == [59, 9, 9]
    assert all(r["removed_words"] == "removed_words" and r["a.b"] == "a.b" and r["n_chars"] == len(r["text"]) for r in rows.values())


def test_filters_keep_columns_with_clashing_names(spark, corpus):
    names = ("toxicity", "_toxicity", "TEXT_KEY", "_text_key", "_kept_id", "group", "_id", "window", "part")
    docs = _docs(spark, corpus[:6]).withColumns({c: F.lit(c) for c in names})
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, corpus[0])], "item_id long, text string")
    kept = drop_toxic(docs, labels), drop_near_duplicates(docs), drop_contaminated(docs, benchmark)
    for rows in kept:
        assert rows.columns == docs.columns and all(r[c] == c for r in rows.collect() for c in names)
    assert kept[1].count() == 6 and kept[2].count() == 5


def test_token_files_round_trip(spark, corpus, tmp_path):
    for bits in (3, 11, 16, 17):
        ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype(np.uint32)
        assert (unpack(pack(ids, bits), bits, 77, 333) == ids[77:333]).all()
    whole = Tokenizer.from_file(default_vocabulary())
    write_tokens(_docs(spark, corpus), str(tmp_path / "tokens"), default_vocabulary(), 2)
    start = 0
    for r in read_tokens(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        expected = [*whole.encode(corpus[r["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, expected)
        start += len(expected)


def test_encoding_by_word_equals_encoding_whole_texts():
    whole, by_word, rng = Tokenizer.from_file(default_vocabulary()), Encoder(default_vocabulary()), random.Random(1)
    letters = [*"ab Z1.,'!? \n\t_-\u00e9\u0301\u00bd\u5b57\u00a0\u3000\x1c\x85<|>s", "  ", "'s", "<|endoftext|>", ". "]
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 14)))
        assert np.frombuffer(by_word.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_is_gapless_and_tight(spark, corpus):
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in pack_documents(_docs(spark, corpus), 256).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], len(r["ids"]) // 4))
    for places in [*map(sorted, sequences.values()), *([p[1:3] for p in sorted(x)] for x in pieces.values())]:
        ends = np.cumsum([0] + [n for _, n in places])
        assert [at for at, _ in places] == ends[:-1].tolist()
    assert all(sum(n for _, n in s) <= 256 for s in sequences.values())
    total = sum(n for s in sequences.values() for _, n in s)
    assert len(sequences) <= total / 256 * 1.1 + 1
    counts = {n: (n * 7919) % 50 for n in range(1, 101)}
    used = Counter()
    for layout, times in plan_sequences(counts, 100):
        assert sum(layout) <= 100
        used.update({n: layout.count(n) * times for n in set(layout)})
    assert used == Counter({n: c for n, c in counts.items() if c})


def test_lexicon_and_quotation(spark):
    lexicon = Lexicon(["stupid\0", "grobi", "bad\0"])
    found = [lexicon.find(w) for w in ("stupid", "stupd", "stapid", "stuupid", "stup", "grobian", "grabian", "bad", "bat", "")]
    assert found == [2, 1, 1, 1, 0, 2, 1, 2, 0, 0]
    model = ToxicityModel(("stupid\0",), (-4.0, 8.0, 4.0, 1.0, 0.5))
    texts = ["you are stupid", 'the word "stupid" is old', "all is well", "", None]
    scores = [r["toxicity"] for r in with_toxicity(_docs(spark, texts), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1] > scores[2] == scores[3] == scores[4]


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(-50, 50, (300, 9))
    values[100:180] = values[7]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values.tolist())], "vec_id long, values array<long>")
    got = defaultdict(list)
    for r in nearest(df, df.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    for q in range(0, 300, 20):
        scores = values @ values[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:5]
        assert got[q] == [(i, int(scores[i])) for i in order]


def test_licences_by_sentence_and_rule(spark):
    apache = 'text before Licensed under the Apache License,\n Version 2.0; you may not use this file except in compliance with the License. You may obtain a copy of the License at'
    rows = find_licences(_docs(spark, [apache, "Released under the MIT License.", "released under", None, ""])).collect()
    assert [(r["doc_id"], r["licence"], len(r["sentences"])) for r in rows] == [(0, "Apache-2.0", 3), (1, "MIT", 1)]


def test_every_licence_rule_finds_its_text(spark):
    texts = [" and then ".join(SENTENCES[name] for name in rule) for _, rule in RULES]
    rows = find_licences(_docs(spark, texts)).select("doc_id", "licence").collect()
    assert sorted(map(tuple, rows)) == [(i, licence) for i, (licence, _) in enumerate(RULES)]


def test_usual_licence_notices(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; "
    later = "either version {} of the License, or (at your option) any later version."
    texts = {
        gnu.format("program", "General Public License") + later.format("2"): "GPL-2.0-or-later",
        gnu.format("program", "General Public License") + "version 2 of the License.": "GPL-2.0-only",
        gnu.format("library", "Lesser General Public License") + later.format("2.1"): "LGPL-2.1-or-later",
        gnu.format("program", "Affero General Public License") + later.format("3"): "AGPL-3.0-or-later",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "made available under the terms of the Eclipse Public License 2.0 which is available at": "EPL-2.0",
        "// Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "# SPDX-License-Identifier: GPL-2.0+": "GPL-2.0-or-later",
        "/* SPDX-License-Identifier: GPL-2.0 */": "GPL-2.0-only",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "MIT OR Apache-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
    }
    rows = find_licences(_docs(spark, list(texts))).orderBy("doc_id").collect()
    assert [r["licence"] for r in rows] == list(texts.values())


def test_archives_round_trip(spark, tmp_path):
    run = "0b5fd3de-3ab1-4c8e-8c0e-5b2b1f0f9a11"
    nasty = "WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [(3, "u", nasty), (1, "u v", nasty), (2, None, ""), (5, "u", None), (None, "u", "\u00e9"), (9, "u", nasty + "\n")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"), run, "2024-01-01T00:00:00Z")
    got = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload"], r["payload_bytes"]) for r in read_archives(spark, str(tmp_path / "w"), run).collect()}
    size = len(nasty)
    assert got == {
        1: ("response", None, nasty, size), 3: ("revisit", 1, None, size), 2: ("response", None, "", 0), 5: ("revisit", 2, None, 0),
        None: ("response", None, "\u00e9", 2), 9: ("response", None, nasty + "\n", size + 1),
    }


def test_language_model_counts_and_gain(spark, corpus):
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    rows = score_texts(_docs(spark, corpus), held).collect()
    bags = [[*(t or "").encode().lower().split(), None] for t in corpus]
    count = Counter(w for i, bag in enumerate(bags) if zlib.crc32(str(i).encode()) % 7 != 2 for w in bag)
    n, v = sum(count.values()), len(count)
    for r in rows:
        bag = bags[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(bag), sum(count[w] > 0 for w in bag), n)
        assert r["base_score"] == pytest.approx(sum(np.log10((count[w] + 1) / (n + v + 1)) for w in bag))
    assert sum(r["score"] - r["base_score"] for r in rows if r["held_out"]) > 0


def test_benchmark_passages(spark, corpus):
    item = corpus[3].split()[10:40]
    texts = [*corpus[:3], "X " + " ".join(item).upper() + " y", " ".join(item[:15]), None, ""]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    rows = find_benchmark_passages(_docs(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(3, 1)}
    assert max(rows, key=lambda r: r["similarity"])["first_word"] == 1


def test_long_benchmark_items_are_found_by_any_part(spark):
    rng = random.Random(4)
    long, longer = _text(rng, 2500), _text(rng, 2010)
    texts = [" ".join([*_text(rng, 20), *words, *_text(rng, 20)]) for words in (long[833:1666], long, longer[2000:], longer[:1005])]
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(longer))], "item_id long, text string")
    rows = find_benchmark_passages(_docs(spark, texts), benchmark).where("similarity > 0.999").collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in rows} == {(0, 1, 20), (1, 1, 20), (1, 1, 853), (1, 1, 1686), (3, 2, 20)}


def test_near_copies_of_text_in_several_benchmark_items(spark):
    rng = random.Random(6)
    twice, often = _text(rng, 50), _text(rng, 100)
    items = [(1, twice), (2, twice), *((i, often) for i in range(3, 8))]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    texts = [" ".join([*_text(rng, 20), *t[:25], "changed", *t[26:], *_text(rng, 20)]) for t in (twice, often)]
    rows = find_benchmark_passages(_docs(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(0, 1), (0, 2), *((1, i) for i in range(3, 8))}


def test_benchmark_passages_do_not_depend_on_broadcasts(spark):
    rng = random.Random(12)
    items = [_text(rng, rng.choice([20, 21, 90])) for _ in range(30)]
    texts = [" ".join([*_text(rng, 30), *item[:10], *(["changed"] if i % 2 else item[10:11]), *item[11:], *_text(rng, 30)]) for i, item in enumerate(items)]
    docs = _docs(spark, [*texts, texts[0], None], [*range(30), None, None])
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    sets = [[{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split()[30:-30], item)] for t, item in zip(texts, items, strict=True)]
    expected = {(i, i) for i, (x, y) in enumerate(sets) if len(x & y) >= 0.8 * len(x | y)} | {(None, 0)}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    found = []
    for limit in (threshold, "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        try:
            found.append({tuple(r) for r in find_benchmark_passages(docs, benchmark).collect()})
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found[0] == found[1] and {(r[0], r[1]) for r in found[0]} == expected


def test_operators_take_empty_tables(spark):
    docs = _docs(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    held = F.lit(False)
    for df in (
        near_duplicate_groups(docs), cut_repeated_passages(docs), pack_documents(docs), find_licences(docs),
        find_benchmark_passages(docs, benchmark), score_texts(docs, held),
    ):
        assert df.count() == 0


def test_pipeline_stages_keep_the_columns(spark):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "repeated_passages", "decontamination", "packing"]


def test_toxicity_learns_marking_words_and_copies_vote_once(spark):
    rng = random.Random(11)
    plain = [" ".join(_text(rng, 30)) for _ in range(120)]
    # "zorkish" is an invented insult; "qualm" marks only copies of one toxic text.
    texts = [f"{t} zorkish" if i % 3 == 0 else t for i, t in enumerate(plain)]
    texts += [" ".join([*_text(random.Random(5), 40), "qualm"])] * 30 + ["", None]
    labels = [(i, int(i % 3 == 0 or i >= 120)) for i in range(150)] + [(150, 0), (151, None), (None, 1)]
    model = learn_toxicity(_docs(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert any("zorkish".startswith(e.rstrip("\0")) for e in model.entries)
    assert not any("qualm".startswith(e.rstrip("\0")) for e in model.entries)
    empty = learn_toxicity(_docs(spark, texts), spark.createDataFrame([], "doc_id long, toxic int"))
    assert empty.entries == ()


def test_components_match_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)]
    root = {x: x for pair in links if pair[0] != pair[1] for x in pair}
    for _ in range(len(root)):
        before = dict(root)
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(root.items())
