"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Scores are inner products of whole numbers. Anchors are kept in groups of similar ones, each group
with a spanning tree of short edges. An anchor's score with a row lies within (edge length) times
(length of the row's vector) of the score of its parent in the tree. So once an anchor's positives
are known, only rows whose bounds reach the window below them are scored for it.

Groups of anchors meet blocks of rows in a grid of tasks: each block goes to every row of the grid,
each group to every column. Neither labels nor repeated vectors decide where a row goes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendstar.llm.store import stored

ANCHORS_IN_GROUP = 512
ROWS_IN_BLOCK = 4096
_BLOCK = "ids binary, labels binary, vectors binary"
_GROUP = "anchor_ids binary, anchor_labels binary, anchors binary, parents binary, edges binary, n_positives binary, positive_ids binary, positive_scores binary"


def labelled_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``values``, each component x as floor(256 * x).

    Rows with a null id, label or vector, or with a null or non-finite component, are left out.
    """
    good = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = embeddings.where(good & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), values.alias("values"))


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A spanning tree of least total length: an order of the rows, their parents' places in it, and edge lengths.

    Parents come before their children; the first row has none (-1).
    """
    n = len(vectors)
    squares = (vectors * vectors).sum(axis=1)
    order, parents, edges = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    away, nearest = np.full(n, np.inf), np.zeros(n, np.int64)
    left = np.ones(n, bool)
    at = 0
    for i in range(n):
        order[i], left[at] = at, False
        if i:
            parents[i], edges[i] = nearest[at], np.linalg.norm(vectors[at] - vectors[order[nearest[at]]])
        squared = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = left & (squared < away)
        away[closer], nearest[closer] = squared[closer], i
        at = int(np.argmin(np.where(left, away, np.inf)))
    return order, parents, edges


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: by floating point where no sum can pass 2**53."""
    if x.size and y.size and float(np.abs(x).max()) * float(np.abs(y).max()) * x.shape[-1] < 2**53:
        return (x.astype(np.float64) @ y.astype(np.float64).T).astype(np.int64)
    return x @ y.T


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores in order, earlier places first among equal ones."""
    if len(scores) > k:
        last = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > last)
        at = np.concatenate([above, np.flatnonzero(scores == last)[: k - len(above)]])
    else:
        at = np.arange(len(scores))
    return at[np.argsort(-scores[at], kind="stable")]


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a batch whose vectors all have one length."""
    values = batch.column("values").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), values.reshape(batch.num_rows, -1)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows to blocks, in order of their ids within each."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_IN_BLOCK):
            ids, labels, vectors = _columns(batch.slice(at, ROWS_IN_BLOCK))
            order = np.argsort(ids)
            parts = [np.ascontiguousarray(c[order]).tobytes() for c in (ids, labels, vectors)]
            yield pa.RecordBatch.from_arrays([pa.array([p]) for p in parts], ["ids", "labels", "vectors"])


def _to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors to groups, each in the order of its spanning tree."""
    names = [c.split()[0] for c in _GROUP.split(", ")]
    for batch in batches:
        for at in range(0, batch.num_rows, ANCHORS_IN_GROUP):
            part = batch.slice(at, ANCHORS_IN_GROUP)
            ids, labels, vectors = _columns(part)
            order, parents, edges = spanning_tree(vectors.astype(np.float64))
            part = part.take(pa.array(order))
            counts = part.column("positive_ids").value_lengths().to_numpy().astype(np.int64)
            positives = [part.column(c).flatten().to_numpy() for c in ("positive_ids", "positive_scores")]
            parts = [ids[order], labels[order], vectors[order], parents, edges, counts, *positives]
            yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(p).tobytes()]) for p in parts], names)


def _pairs_of_blocks(scan: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Calls ``scan`` with the arrays of each group of anchors and block of rows that meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: np.frombuffer(batch.column(c)[i].as_buffer(), np.float64 if c == "edges" else np.int64) for c in batch.schema.names}
                for many, one in (("vectors", "ids"), ("anchors", "anchor_ids")):
                    row[many] = row[many].reshape(len(row[one]), -1)
                found = list(scan(**row))
                if found:
                    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"][: len(columns)])

    return run


def _same_label(k: int) -> Callable:
    """Lists, for each anchor, the best ``k`` other rows of its label in a block."""

    def scan(ids, labels, vectors, anchor_ids, anchor_labels, anchors, **_):
        for label in np.unique(anchor_labels):
            rows, of = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
            scores = _products(anchors[of], vectors[rows])
            for anchor, found in zip(anchor_ids[of], scores, strict=True):
                others = ids[rows] != anchor
                at = _best(found[others], k)
                yield np.full(len(at), anchor), ids[rows][others][at], found[others][at]

    return scan


def _just_below(k: int, percent: int) -> Callable:
    """Lists, for each anchor and positive, the best ``k`` rows of another label that score up to the positive."""

    def scan(ids, labels, vectors, anchor_ids, anchor_labels, anchors, parents, edges, n_positives, positive_ids, positive_scores):
        norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        low, high = np.zeros((2, len(anchor_ids), len(ids)))
        ends = np.cumsum(n_positives)
        for i, anchor in enumerate(anchor_ids):
            own = slice(ends[i] - n_positives[i], ends[i])
            tops = positive_scores[own]
            if parents[i] < 0:
                near = np.ones(len(ids), bool)
            else:
                # A little more than the edge allows, for rounding.
                reach = edges[i] * norms * (1 + 1e-9) + 1
                low[i], high[i] = low[parents[i]] - reach, high[parents[i]] + reach
                windows = tops[tops >= 0]
                if not len(windows):
                    continue
                near = (100 * high[i] >= percent * windows.min()) & (low[i] <= windows.max()) & (labels != anchor_labels[i])
            at = np.flatnonzero(near)
            scores = _products(anchors[i], vectors[at])
            low[i, at] = high[i, at] = scores
            other = labels[at] != anchor_labels[i]
            at, scores = at[other], scores[other]
            order = np.argsort(-scores, kind="stable")
            at, scores = at[order], scores[order]
            for positive, top in zip(positive_ids[own], tops, strict=True):
                start = np.searchsorted(-scores, -top)
                found = scores[start : start + k]
                found = found[100 * found >= percent * top]
                n = len(found)
                yield np.full(n, anchor), np.full(n, positive), np.full(n, top), ids[at[start : start + n]], found

    return scan


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label that score up to the positive.

    Both tables have ``vec_id``, ``label`` and ``values`` without nulls, as
    :func:`labelled_vectors` returns them; further columns are ignored, repeated rows count once and
    missing components as 0. An anchor's positives are the ``positives`` other rows of its label with
    the largest inner product. Negatives score at least ``percent`` percent of the positive, and no
    more than it. Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    vectors, anchors = (stored(df.select("vec_id", "label", "values").distinct(), "vectors") for df in (vectors, anchors))
    n, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("values"))).first()
    n_anchors, anchor_width = anchors.agg(F.count(F.lit(1)), F.max(F.size("values"))).first()
    width = max(1, width or 0, anchor_width or 0)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    across = max(1, round((tasks * n_anchors / max(n, 1)) ** 0.5))
    down = -(-tasks // across)

    filled = F.concat("values", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("values"))).alias("values")
    place = F.spark_partition_id() + F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    blocks = vectors.select("vec_id", "label", filled).mapInArrow(_to_blocks, _BLOCK).withColumn("place", place)
    cells = F.transform(F.sequence(F.lit(0), F.lit(across - 1)), lambda row: row * down + F.col("place") % down)
    blocks = stored(blocks, "blocks").withColumn("cell", F.explode(cells))

    def scores(anchors: DataFrame, scan: Callable, schema: str) -> DataFrame:
        """What ``scan`` finds for all anchors in all blocks."""
        signs = F.transform(F.slice("values", 1, 16), lambda x: x > 0)
        alike = anchors.select("vec_id", "label", filled, "positive_ids", "positive_scores").repartitionByRange(-(-n_anchors // ANCHORS_IN_GROUP) or 1, signs, "vec_id")
        groups = stored(alike.sortWithinPartitions(signs, "vec_id").mapInArrow(_to_groups, _GROUP).withColumn("place", place), "anchor_groups")
        cells = F.transform(F.sequence(F.lit(0), F.lit(down - 1)), lambda column: F.col("place") % across * down + column)
        groups = groups.withColumn("cell", F.explode(cells))
        # Groups are small as files, but not once they are read and copied to every column: never broadcast them.
        pairs = blocks.drop("place").join(groups.drop("place").hint("merge"), "cell")
        return pairs.drop("cell").mapInArrow(_pairs_of_blocks(scan), schema)

    none = F.array().cast("array<long>")
    listed = scores(anchors.select("*", none.alias("positive_ids"), none.alias("positive_scores")), _same_label(positives), "vec_id long, positive_id long, score long")
    best = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("score"), "positive_id"))
    chosen = listed.withColumn("rank", best).where(F.col("rank") <= positives).groupBy("vec_id")
    chosen = chosen.agg(F.sort_array(F.collect_list(F.struct("positive_id", "score"))).alias("found"))
    ready = anchors.join(chosen.hint("merge"), "vec_id").select(
        *anchors.columns, F.col("found.positive_id").alias("positive_ids"), F.col("found.score").alias("positive_scores")
    )
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    below = scores(ready, _just_below(negatives, percent), schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    found = below.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
