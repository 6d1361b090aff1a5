"""Spelling variants, URL rules and hard negatives against brute force, on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from spendstar.llm.hard_negatives import hard_negatives, labelled_vectors, spanning_tree
from spendstar.llm.spelling import rarest_grams, spelling_variants, variable_grams
from spendstar.llm.url_rules import RULES_SCHEMA, judge_urls

DOCS = "doc_id long, text string, word string, n long, form string, list long"


def _is_near(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _expected_variants(texts: list, ratio: int = 10) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if _is_near(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    found = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        found.add((w, root, form.get(w), n, len(near[w]), counts.get(form.get(w))))
    return found


def test_spelling_variants_match_brute_force(spark):
    # Made-up words of few letters with made-up typos, so that many are near each other.
    rng = random.Random(3)
    texts: list = [None, "", " \n", "short", "é" * 40_000 + " " + "é" * 40_000, "x" * 9 + " Straße_STRASSE-straßes Straßes"]
    for i in range(60):
        word = "".join(rng.choice("abÉ") for _ in range(rng.randint(7, 12)))
        texts.append(f"{word} " * rng.choice([2, 25, 300]))
        for _ in range(3):
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + "z" + word[at:], word[:at] + "b" + word[at + 1 :]])
            texts.append(f"{word},{word.upper()} " * rng.choice([1, 2]))
    docs = spark.createDataFrame([(i, t, "w", 1, "f", 2) for i, t in enumerate(texts)], DOCS)
    assert {tuple(r) for r in spelling_variants(docs).collect()} == _expected_variants(texts)


def test_spelling_follows_forms_to_the_last(spark):
    # Made-up misspellings of misspellings.
    chain = [("aaaaaaa", 2), ("aaaaaab", 20), ("aaaaabb", 200), ("aaaabbb", 2000), ("aaabbbb", 20_000)]
    docs = spark.createDataFrame([(i, f"{w} " * n, "w", 1, "f", 2) for i, (w, n) in enumerate(chain)], DOCS)
    assert {r.word: r.root for r in spelling_variants(docs).collect()} == {w: "aaabbbb" for w, _ in chain}
    assert spelling_variants(docs.limit(0)).collect() == []


@pytest.mark.parametrize("word", ["abcabca", "aaaaaaaa", "abababababab"])
def test_one_letter_leaves_a_looked_up_gram_alone(word):
    frequent = {g: 9 for g in ("abc", "bca", "bcab", "aaa", "aaaa", "aba", "abab", "ababa")}
    grams = variable_grams(word, frequent, 5)
    chosen = rarest_grams(grams, frequent)
    for i in range(len(word)):
        assert any(not at <= i < at + len(gram) for at, gram in chosen)


def _expected_verdicts(rows: list, rules: list) -> list[tuple]:
    found = []
    for page, url in rows:
        host = path = ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
            host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, _, verdict, rule = max(fits, default=(0, 0, "allow", None))
        found.append((page, host, path, rule, verdict))
    return sorted(found)


def test_url_rules_match_brute_force(spark):
    rng = random.Random(4)
    labels, parts = ["a", "b", "net", "org", "a-b", ""], ["", "/", "/x", "/x/", "/x/y", "/xy", "/é"]
    host = lambda: ".".join(rng.choice(labels) for _ in range(rng.randint(1, 4)))
    rules = [(host(), rng.choice(parts[1:]), rng.choice(["allow", "block"])) for _ in range(40)]
    rules += [(h, p, "block") for h, p, _ in rules[:5]]
    urls = [f"http{rng.choice(['', 's'])}://{host().upper()}{rng.choice(parts)}{rng.choice(['', '?q=/x', '#://a/x'])}" for _ in range(600)]
    # One address holds a third of the rows.
    urls += ["https://b.a.net/x/y"] * 300 + [None, "", "a.net/x", "://", "http://\n/x", "x://" + "a." * 5000 + "net/x"]
    rows = list(enumerate(urls))
    pages = spark.createDataFrame([(i, u, "h", "k", 1) for i, u in rows], "page_id long, url string, host string, key string, slice int")
    table = spark.createDataFrame([*rules, (None, "/", "block"), ("a", None, "block")], RULES_SCHEMA)
    assert sorted(map(tuple, judge_urls(pages, table).collect()), key=lambda r: r[0]) == _expected_verdicts(rows, rules)
    assert judge_urls(pages.limit(0), table).collect() == []
    assert {r.verdict for r in judge_urls(pages, table.limit(0), "block").collect()} == {"block"}


def _expected_negatives(rows: list) -> list[tuple]:
    rows = sorted(set(rows))
    score = lambda a, b: int(np.dot(a, b))
    found = []
    for anchor, label, vector in (r for r in rows if r[0] % 10 == 0):
        others = sorted((-score(v, vector), i, other) for i, other, v in rows if i != anchor)
        for s, positive, _ in [o for o in others if o[2] == label][:5]:
            below = [o for o in others if o[2] != label and 80 * -s <= 100 * -o[0] <= 100 * -s][:5]
            found += [(anchor, positive, k, i, -s, -t) for k, (t, i, _) in enumerate(below, 1)]
    return sorted(found)


def test_hard_negatives_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-40, 40, (4, 6))
    vectors = [tuple(int(x) for x in centres[i % 4] + rng.integers(-6, 7, 6)) for i in range(400)]
    vectors[::3] = [vectors[0]] * len(vectors[::3])  # one vector holds a third of the rows
    rows = [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(vectors)]
    rows += [(1000, 7, vectors[1]), (1001, 8, (0,) * 6), (1010, 8, (0,) * 6), *rows[:20]]
    table = spark.createDataFrame([(i, n, list(v), 1, "p") for i, n, v in rows], "vec_id long, label long, values array<long>, cell int, positive_id string")
    anchors = table.where("vec_id % 10 = 0")
    assert sorted(map(tuple, hard_negatives(table, anchors).collect())) == _expected_negatives(rows)
    assert hard_negatives(table.limit(0), anchors.limit(0)).collect() == []
    assert hard_negatives(table, anchors.limit(0)).collect() == []


def test_hard_negatives_broadcast_no_anchors(spark):
    table = spark.createDataFrame([(i, i % 3, [i, 1]) for i in range(40)], "vec_id long, label long, values array<long>")
    plan = hard_negatives(table, table.where("vec_id % 10 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, 1, [0.5, -0.001]), (2, None, [1.0, 1.0]), (3, 1, None), (4, 1, [1.0, None]), (5, 1, [float("nan"), 1.0]), (6, 1, [float("inf"), 1.0])]
    found = labelled_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()
    assert [tuple(r) for r in found] == [(1, 1, [128, -1])]


def test_spanning_tree_is_shortest():
    points = np.random.default_rng(6).normal(size=(40, 3))
    order, parents, edges = spanning_tree(points)
    away = np.linalg.norm(points[:, None] - points[None], axis=2)
    group, total = list(range(40)), 0.0
    for d, i, j in sorted((away[i, j], i, j) for i in range(40) for j in range(i)):
        if group[i] != group[j]:
            total += d
            group = [group[i] if g == group[j] else g for g in group]
    assert sorted(order) == list(range(40)) and all(p < i for i, p in enumerate(parents))
    assert np.isclose(edges.sum(), total)
