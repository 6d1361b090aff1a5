"""Toxicity scores from a learned lexicon, tolerant of misspelling and aware of quotation.

The lexicon holds words and word stems that mark labelled toxic documents, in a trie. A
Levenshtein automaton runs over the trie, so a word is looked up letter by letter, with one
wrong, missing or extra letter allowed in longer entries; its states are worked out when first
reached and kept. The words around each hit tell quotation from abuse, and a logistic model
turns the counts of either kind into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.llm.store import free_name, stored
from spendstar.llm.words import long_lists, shingle_sets

FIT_ROWS = 12_000
FIT_BYTES = 50_000
CACHED_WORDS = 1_000_000
HELD_STEMS = 500_000
WINDOW = 6
_FUZZY_FROM = 5
_END = "\0"
_MINHASH_FACTORS = np.array([1, 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)
_EDGES = ".,;:!?()[]{}<>*_~-\"'`«»“”„‘’…"
_QUOTES = frozenset("\"«»“”„")
# Words that announce or attribute a quotation, in English, German, French and Spanish.
_REPORTING = frozenset(
    "said says called calls wrote quote quoted word term sagte nannte schrieb zitat wort dit appelle écrit mot citation dijo llamó escribió palabra cita".split()
)


class Lexicon:
    """Looks words up in a trie of entries, exactly or with one edit.

    An entry that ends in a null character is a whole word, any other is a stem: the word may go
    on after it. ``find`` returns 2 for an exact hit, 1 for one with an edit and 0 for none.
    """

    def __init__(self, entries: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.accepts, self.fuzzy = [False], [False]
        for entry in entries:
            node, lenient = 0, len(entry.rstrip(_END)) >= _FUZZY_FROM
            for letter in entry:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.accepts.append(False)
                    self.fuzzy.append(False)
                node = self.children[node][letter]
                self.fuzzy[node] |= lenient
            self.accepts[node] = True
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.verdicts: list[int] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The number of a set of (node, edits), with all places that a left-out letter leads to."""
        for node, edits in list(places):
            if edits == 0:
                places |= {(n, 1) for letter, n in self.children[node].items() if self.fuzzy[n] and letter != _END}
        best = max((2 - edits for node, edits in places if self.accepts[node] and (not edits or self.fuzzy[node])), default=0)
        key = frozenset(places)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            self.verdicts.append(best)
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if not edits and letter != _END:
                places.add((node, 1))
                places |= {(n, 1) for other, n in self.children[node].items() if self.fuzzy[n] and other != _END}
        self.moves[state][letter] = found = self._state(places)
        return found

    def find(self, word: str) -> int:
        state, best = self.start, 0
        for letter in word + _END:
            state = self.moves[state][letter] if letter in self.moves[state] else self._step(state, letter)
            best = max(best, self.verdicts[state])
            if best == 2 or not self.members[state]:
                break
        return best


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon's entries and the weights of ``features``."""

    entries: tuple[str, ...]
    weights: tuple[float, ...]


class Scorer:
    """Scores texts by a model; keeps what it found out about up to ``CACHED_WORDS`` words."""

    def __init__(self, model: ToxicityModel):
        self.lexicon, self.weights = Lexicon(list(model.entries)), np.array(model.weights)
        self.known: dict[str, int] = {}

    def features(self, text: str | None) -> list[float]:
        """A constant and, on a log scale, exact and misspelled hits, each as abuse and as quotation."""
        words = (text or "").lower().split()
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = self.lexicon.find(w.strip(_EDGES))
        counts = [0.0] * 4
        for at in [i for i, w in enumerate(words) if known[w]]:
            before, after = words[max(0, at - WINDOW) : at + 1], words[at : at + WINDOW + 1]
            marked = any(w[0] in _QUOTES for w in before) and any(_QUOTES & set(w[-3:]) for w in after)
            quoted = 0.8 * marked + 0.2 * any(w.strip(_EDGES) in _REPORTING for w in before + after)
            kind = 0 if known[words[at]] == 2 else 1
            counts[kind] += 1 - quoted
            counts[2 + kind] += quoted
        return [1.0, *map(math.log1p, counts)]

    def score(self, texts: list[str | None]) -> np.ndarray:
        found = np.array([self.features(t) for t in texts]).reshape(-1, 5)
        return 1 / (1 + np.exp(-np.clip(found @ self.weights, -30, 30)))


def _least_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            sets = shingle_sets(part.column("text").cast(pa.binary()).to_pylist())
            least = [np.array([(hashes * factor).min() for factor in _MINHASH_FACTORS] if len(hashes) else [], np.uint64) for hashes in sets]
            yield pa.RecordBatch.from_arrays([part.column("text_id"), long_lists(least)], ["text_id", "least"])


def _without_copies(texts: DataFrame) -> DataFrame:
    """The ``texts`` that aren't near copies of one with a smaller ``text_id``, so copies can't vote together."""
    least = texts.mapInArrow(_least_hashes, "text_id long, least array<long>").select("text_id", F.posexplode("least").alias("k", "value"))
    first = least.groupBy("k", "value").agg(F.min("text_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = least.join(first, ["k", "value"]).where("text_id <> first_id").select("text_id")
    return texts.join(copies, "text_id", "left_anti")


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts each word and stem occurs, in parts that Spark adds up."""
    counts = (Counter(), Counter())

    def flush() -> Iterator[pa.RecordBatch]:
        for toxic, found in enumerate(counts):
            stems, numbers = pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())
            yield pa.RecordBatch.from_arrays([stems, pa.array(np.full(len(found), toxic, np.int32)), numbers], ["stem", "toxic", "n"])
            found.clear()

    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            words = {w.strip(_EDGES) + _END for w in text.as_py().lower().split()}
            counts[toxic].update({w[:n] for w in words for n in range(3, min(len(w), 24) + 1)})
            if len(counts[0]) + len(counts[1]) > HELD_STEMS:
                yield from flush()
    yield from flush()


def learn_entries(texts: DataFrame, least: float = 18.0) -> list[str]:
    """Words and stems that mark toxic texts, the most telling first.

    ``texts`` has ``text_id``, ``text`` and ``toxic`` (0 or 1). An entry must tell toxic texts
    from clean ones by a log-likelihood of ``least``, well over what chance gives among all
    words, and four in five texts that have it must be toxic. Of stems that mark the same texts
    the longest is taken, and none that extends another.
    """
    kept = stored(_without_copies(texts), "distinct_texts")
    base = kept.agg(F.avg("toxic")).first()[0]
    if not base:
        return []
    counts = kept.mapInArrow(_stem_counts, "stem string, toxic int, n long").groupBy("stem")
    counts = counts.agg(F.sum(F.col("n") * F.col("toxic")).alias("t"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("c"))
    share = F.col("t") / (F.col("t") + F.col("c"))
    against = F.when(F.col("c") > 0, F.col("c") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    telling = counts.where((F.col("t") >= 5) & (share > max(0.8, base))).select("stem", (F.col("t") * F.log(share / base) + against).alias("gain"))
    entries: list[str] = []
    for _, _, stem in sorted(((r["gain"], len(r["stem"]), r["stem"]) for r in telling.where(F.col("gain") >= least).collect()), reverse=True):
        if not any(stem.startswith(e) or e.startswith(stem) for e in entries):
            entries.append(stem)
    return entries


def _fit_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held near weights under which quotation counts little."""
    prior = np.array([-4.0, 8.0, 4.0, 1.0, 0.5])
    weights = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - p) - (weights - prior)
        bend = (features * (p * (1 - p))[:, None]).T @ features + np.eye(5)
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from at most ``fit_rows`` labelled documents of up to ``FIT_BYTES`` bytes each.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows in which either is null are ignored.
    Without labels, or with none of one kind, the lexicon is empty and every score is low.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    fitting = docs.select("doc_id", "text").where(F.octet_length("text") <= FIT_BYTES).join(chosen, "doc_id")
    texts = fitting.groupBy("text").agg(F.max("toxic").alias("toxic")).select(F.xxhash64("text").alias("text_id"), "text", "toxic")
    texts = stored(texts, "labelled_texts")
    entries = tuple(learn_entries(texts))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(ToxicityModel(entries, (0.0,) * 5))
        for batch in batches:
            found = [scorer.features(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column("toxic")], ["features", "toxic"])

    rows = sorted(texts.mapInArrow(examples, "features array<double>, toxic int").limit(fit_rows).collect())
    features = np.array([r["features"] for r in rows]).reshape(-1, 5)
    return ToxicityModel(entries, tuple(_fit_weights(features, np.array([r["toxic"] for r in rows], float)).tolist()))


def with_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, from the whole ``text`` alone (null: empty)."""

    @F.arrow_udf("double")
    def rate(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for batch in texts:
            parts = [scorer.score(batch.slice(at, 256).to_pylist()) for at in range(0, len(batch), 256)]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0))

    return docs.withColumn(score, rate("text"))


def toxicity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents outside a held-out fifth."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    scored = with_toxicity(docs.select("doc_id", "text"), learn_toxicity(docs, labels), "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose toxicity is under 0.5, learned from ``labels``."""
    score = free_name(docs, "toxicity")
    return with_toxicity(docs, learn_toxicity(docs, labels), score).where(F.col(score) < 0.5).drop(score)
