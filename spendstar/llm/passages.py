"""Passages that several documents share, exactly or nearly, cut from all but one.

Copied passages seldom keep their line breaks, so a passage is any stretch of 32 words or more
that shares at least 80% of its five-word shingles with a stretch of another document. Every
such stretch gets a MinHash signature of three minima: that of its twelve-word runs, the anchor,
and those of the shingles in the 20 words before and after the anchor. The bands are the anchor
alone, and the anchor with either side.

The anchor band misses no candidate: similar stretches hold a run of 22 equal words, however
their changed words are spread, and the smallest of any 11 consecutive runs is an anchor. Each
document meets the first one in each of its bands, so copies are never paired with each other.
Where unrelated documents merely quote a part, the bands with a side still bring together those
that share the rest. Documents that meet are compared outwards from the anchor, word by word and
over changed words, and stretches with the wanted exact similarity are removed. The removals link
documents to clusters, which are the links' connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from spendstar.llm.clusters import connected_components
from spendstar.llm.store import stored
from spendstar.llm.words import combine, hash_words, mix

WIDTH = 5
ANCHOR = 12
SPACING = 11
LENGTH = 32
SIDE = LENGTH - ANCHOR
# Different text of more than this many shingles (12 words) ends a passage.
GAP = 16
# Words around anchors that are compared, and how far apart the anchors of one excerpt can be.
MARGIN = 64
EXCERPT = 512


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of each run of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _anchor_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each run of ``ANCHOR`` words, made from three of its shingles."""
    runs = combine(words, WIDTH)
    n = max(len(words) - ANCHOR + 1, 0)
    total = runs[:n]
    for shift in (WIDTH, ANCHOR - WIDTH):
        total = mix(total + runs[shift : shift + n])
    return total


def anchors(words: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where anchors start in ``words`` and the hash of each.

    ``borders`` says where each text's words begin; no anchor runs over a border.
    """
    hashes = _anchor_hashes(words)
    if not len(hashes):
        return np.empty(0, np.int64), hashes
    edge = np.full(SPACING - 1, 2**64 - 1, np.uint64)
    least = _sliding(np.concatenate([edge, hashes, edge]), SPACING, np.minimum)
    starts = np.flatnonzero(_sliding(least, SPACING, np.maximum) == hashes)
    starts = starts[starts + ANCHOR <= borders[np.searchsorted(borders, starts, side="right")]]
    return starts, hashes[starts]


def sides(words: np.ndarray, borders: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The smallest shingle hash (32 bits) in the words before and after each anchor; null where the text has too few."""
    least = _sliding(mix(~combine(words, WIDTH)) >> np.uint64(32), SIDE - WIDTH + 1, np.minimum).astype(np.uint32).view(np.int32)
    text = np.searchsorted(borders, starts, side="right")
    found = []
    for first in (starts - SIDE, starts + ANCHOR):
        outside = (first < borders[text - 1]) | (first + SIDE > borders[text])
        values = np.zeros(len(starts), np.int32)
        values[~outside] = least[first[~outside]]
        found.append(pa.array(values, mask=outside))
    return found[0], found[1]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            words, _, borders = hash_words(part.column("text").to_pylist())
            starts, hashes = anchors(words, borders)
            row = np.searchsorted(borders, starts, side="right") - 1
            new = np.ones(len(row), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
            before, after = sides(words, borders, starts[new])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row[new])), pa.array(hashes[new].view(np.int64)), before, after],
                ["doc_id", "anchor", "before", "after"],
            )


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around the wanted anchors of each text, as 32-bit hashes."""
    for batch in batches:
        rows, held, excerpts = [], [], []
        for row, (text, wanted) in enumerate(zip(batch.column("text"), batch.column("wanted"), strict=True)):
            words = hash_words([text.as_py()])[0]
            hashes = _anchor_hashes(words)
            places = np.flatnonzero(np.isin(hashes, wanted.values.to_numpy().view(np.uint64)))
            places = np.sort(places[np.unique(hashes[places], return_index=True)[1]])
            groups: list[list[int]] = []
            for place in places.tolist():
                if groups and place - groups[-1][-1] <= MARGIN and place - groups[-1][0] < EXCERPT:
                    groups[-1].append(place)
                else:
                    groups.append([place])
            for group in groups:
                rows.append(row)
                held.append(hashes[group].view(np.int64))
                excerpts.append(words[max(group[0] - MARGIN, 0) : group[-1] + ANCHOR + MARGIN].astype("<u4").tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("first_id").take(pa.array(rows, pa.int64())), pa.array(held, pa.list_(pa.int64())), pa.array(excerpts, pa.binary())],
            ["first_id", "anchors", "words"],
        )


class Passages:
    """Finds the passages that a text shares with excerpts of others."""

    def __init__(self, words: np.ndarray, percent: int):
        self.runs = combine(words.astype(np.uint32).astype(np.uint64), WIDTH)
        self.order = np.argsort(self.runs, kind="stable")
        self.ranked = self.runs[self.order]
        self.percent = percent

    def _equal_runs(self, other: np.ndarray) -> np.ndarray:
        """Runs of shingles that ``other`` has too: first place here and there, and length."""
        order = np.argsort(other, kind="stable")
        ranked = other[order]
        distinct = np.unique(other)
        low, high = (np.searchsorted(self.ranked, distinct, side=side) for side in ("left", "right"))
        n = high - low
        hits = np.sort(self.order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())])
        found, at, expected = [], 0, 0
        while at < len(hits):
            here = int(hits[at])
            fits = []
            for there in order[slice(*(np.searchsorted(ranked, self.runs[here], side=side) for side in ("left", "right")))].tolist():
                size = min(len(self.runs) - here, len(other) - there)
                differs = np.flatnonzero(self.runs[here : here + size] != other[there : there + size])
                fits.append((int(differs[0]) if len(differs) else size, -abs(there - expected), there))
            length, _, there = max(fits)
            found.append((here, there, length))
            expected = there + length
            at = int(np.searchsorted(hits, here + length))
        return np.array(found, np.int64).reshape(-1, 3)

    def find(self, excerpt: np.ndarray) -> list[tuple[int, int]]:
        """First word and end of each passage shared with ``excerpt``; they may overlap."""
        here, there, length = self._equal_runs(combine(excerpt.astype(np.uint64), WIDTH)).T
        if not len(here):
            return []
        # Shared shingles count for a stretch and others against it, so that a sum of 0 is the wanted similarity.
        gaps = [x[1:] - x[:-1] - length[:-1] for x in (here, there)]
        cost = np.where((gaps[1] < 0) | (np.maximum(*gaps) > GAP), 10**12, self.percent * (gaps[0] + gaps[1]))
        gain = (100 - self.percent) * length
        after = np.cumsum(gain) - np.cumsum(np.append(0, cost))
        best = np.maximum.accumulate(after[::-1])
        last = len(after) - 1 - np.searchsorted(best, after - gain)
        ends = here[last] + length[last] + WIDTH - 1
        return [(a, b) for a, b in zip(here.tolist(), ends.tolist(), strict=True) if b - a >= LENGTH]


def cut(text: bytes, excerpts: list[bytes], percent: int = 80) -> tuple[bytes, int, list[int]]:
    """``text`` without the passages it shares with ``excerpts``, how many words went, and for which excerpts."""
    words, where, _ = hash_words([text])
    passages = Passages(words, percent)
    gone = np.zeros(len(words) + 1, np.int64)
    used = []
    for i, excerpt in enumerate(excerpts):
        before = gone.sum()
        for start, end in passages.find(np.frombuffer(excerpt, "<u4")):
            gone[start:end] = 1
        if gone.sum() > before:
            used.append(i)
    edges = np.diff(gone, prepend=0)
    ends = np.append(where, len(text))
    kept, at = [], 0
    for start, end in zip(ends[edges == 1].tolist(), ends[edges == -1].tolist(), strict=True):
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), int(gone.sum()), used


def meetings(rows: DataFrame) -> DataFrame:
    """Which documents to compare where: ``doc_id``, ``anchor`` and ``first_id``, an earlier document with that anchor.

    ``rows`` has ``doc_id``, ``anchor``, ``before`` and ``after``. Each document meets the first
    one of every band that it is in.
    """
    shared = rows.groupBy("anchor").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.max(F.col("doc_id").isNull()).alias("unnamed"), F.count(F.lit(1)).alias("n")
    ).where("first_id < last_id or (unnamed and first_id is not null)")
    members = stored(rows.join(shared.select("anchor", "first_id", "n"), "anchor"), "anchor_bands")
    # With two documents in it, the anchor's band has already compared them.
    side = F.posexplode(F.array("before", "after")).alias("side", "least")
    narrow = members.where("n > 2").select("doc_id", "anchor", "first_id", side).where("least is not null")
    band = ["anchor", "side", "least"]
    leaders = narrow.groupBy(band).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last_id"), F.max(F.col("doc_id").isNull()).alias("unnamed"), F.first("first_id").alias("first_id")
    ).where("leader <> first_id and (leader < last_id or unnamed)")
    closer = narrow.drop("first_id").join(leaders.select(*band, F.col("leader").alias("first_id")), band)
    met = members.select("doc_id", "anchor", "first_id").unionAll(closer.select("doc_id", "anchor", "first_id"))
    return met.where("not doc_id <=> first_id")


def shared_excerpts(docs: DataFrame) -> DataFrame:
    """For each document, the excerpts of earlier ones (by doc_id) with which it may share a passage.

    Returns ``doc_id`` and ``excerpts``, an array of ``first_id`` and ``words`` in order of
    first_id. Rows with one doc_id count as one document, and so do all rows without one, which
    come last. Repeats within a document don't count.
    """
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(source.mapInArrow(_anchor_rows, f"doc_id {id_type}, anchor long, before int, after int"), "anchors")
    met = stored(meetings(rows), "meetings")
    wanted = met.groupBy("first_id").agg(F.collect_set("anchor").alias("wanted"))
    texts = source.join(wanted, source.doc_id == wanted.first_id).select("first_id", "text", "wanted")
    excerpts = texts.mapInArrow(_excerpts, f"first_id {id_type}, anchors array<long>, words binary")
    excerpts = stored(excerpts.withColumn("excerpt", F.xxhash64("first_id", "words")).dropDuplicates(["excerpt"]), "excerpts")
    places = excerpts.select("first_id", "excerpt", F.explode("anchors").alias("anchor"))
    pairs = met.join(places, ["first_id", "anchor"]).select("doc_id", "excerpt").distinct()
    found = pairs.join(excerpts.select("excerpt", "first_id", "words"), "excerpt")
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("first_id", "words"))).alias("excerpts"))


def with_cut_texts(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Each row of ``docs`` as ``row``, its ``text`` without repeated passages, and what was removed.

    ``removed`` counts the words; ``firsts`` are the earlier documents that have the passages.
    """
    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, firsts, sizes = [], [], [], [0]
            column = batch.column("excerpts")
            offsets = column.offsets.to_pylist()
            for row, text in enumerate(batch.column("text")):
                new, n, used = text.as_py(), 0, []
                if column[row].is_valid and new is not None:
                    new, n, used = cut(new, column[row].values.field("words").to_pylist(), percent)
                texts.append(new)
                counts.append(n)
                firsts += [offsets[row] + i for i in used]
                sizes.append(len(firsts))
            ids = column.values.field("first_id").take(pa.array(firsts, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.binary()), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), ids)],
                ["row", "text", "removed", "firsts"],
            )

    found = shared_excerpts(docs).withColumnRenamed("doc_id", "id")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), F.col("text").cast("binary").alias("text"))
    joined = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("id")), "left").select("row", "text", "excerpts")
    made = [StructField("text", BinaryType()), StructField("removed", LongType()), StructField("firsts", ArrayType(docs.schema["doc_id"].dataType))]
    new = joined.mapInArrow(rewritten, StructType([joined.schema["row"], *made]))
    return new.withColumns({"text": F.col("text").cast("string"), "firsts": F.when(F.col("removed") > 0, F.array_distinct("firsts"))})


def cut_repeated_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Remove every passage from all documents but the first (by doc_id) that has it.

    Returns the columns of ``docs`` with the new ``text``, and ``removed_words`` and
    ``duplicate_of``, the earlier documents that have the passages; columns of ``docs`` with these
    two names are left out. With a ``percent`` under 80, passages with many changes can be missed.
    Null and empty texts stay as they are.
    """
    made = {"removed_words": F.col("removed"), "duplicate_of": F.col("firsts")}
    rest = (F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in made)
    return with_cut_texts(docs, percent).select(*rest, *(value.alias(name) for name, value in made.items()))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that repeat passages of others: which ones, how many words go, and the text without them.

    ``cluster_id`` is the smallest doc_id among all documents that removals link, directly or not.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = stored(cut_repeated_passages(docs).where("removed_words > 0"), "repeated_passages")
    links = found.select(F.col("doc_id").alias("a"), F.explode("duplicate_of").alias("b"))
    clusters = connected_components(links).select(F.col("item").alias("doc_id"), F.col("component").alias("cluster_id"))
    return found.join(clusters, "doc_id", "left").select("doc_id", "duplicate_of", "removed_words", "text", "cluster_id")
