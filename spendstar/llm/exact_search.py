"""Exact nearest vectors by inner product, in three phases with a uniform threshold.

Vectors are stored by halves of their components, in blocks, so no task sees a whole score.
First every block lists its best half scores for each query; exact scores of those few
candidates give a cutoff that the answer cannot fall below. A vector that reaches the cutoff
has at least one half score of half the cutoff, so in the second phase blocks return just the
entries that do. The third phase scores those exactly. Equal vectors are searched for once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendstar.llm.store import stored

HALVES = 2
QUERY_BLOCK = 2048


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Each distinct vector (``values``) with its ``key`` and its ``k`` + 1 smallest ids."""
    rank = F.row_number().over(Window.partitionBy("values").orderBy("vec_id"))
    first = vectors.distinct().withColumn("rank", rank).where(F.col("rank") <= k + 1)
    found = first.groupBy("values").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    return found.select(F.xxhash64("values", F.lit(1)).alias("key"), "values", "ids")


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact integer inner products: by floating point where no sum can pass 2**53."""
    if len(x) and len(y) and float(np.abs(x).max()) * float(np.abs(y).max()) * x.shape[1] < 2**53:
        return (x.astype(np.float64) @ y.T.astype(np.float64)).astype(np.int64)
    return x @ y.T


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones end in zeros."""
    out = np.zeros((len(values), width), np.int64)
    for i, row in enumerate(values):
        out[i, : len(row.values)] = row.values.to_numpy()
    return out


def _halves(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of ``key`` and ``values`` into one row per half: keys and components as bytes."""
    cuts = np.linspace(0, width, HALVES + 1).astype(int)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, matrix = batch.column("key").to_numpy(), _matrix(batch.column("values"), width)
            for at in range(0, len(keys), QUERY_BLOCK):
                parts = [np.ascontiguousarray(matrix[at : at + QUERY_BLOCK, a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                own = keys[at : at + QUERY_BLOCK].tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(range(HALVES), pa.int32()), pa.array([own] * HALVES), pa.array(parts)], ["half", "keys", "parts"])

    return split


def _half_scores(choose: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns pairs of blocks into (``query``, ``key``) rows for the scores that ``choose`` marks."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                queries, keys = (np.frombuffer(row[c], np.int64) for c in ("query_keys", "keys"))
                x, y = (np.frombuffer(row[c], np.int64).reshape(n, -1) for c, n in (("query_parts", len(queries)), ("parts", len(keys))))
                at, which = choose(_products(x, y), row)
                yield pa.RecordBatch.from_arrays([pa.array(queries[at]), pa.array(keys[which])], ["query", "key"])

    return scan


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries``.

    Both have ``vec_id`` and ``values``, whole numbers as longs; missing components count as 0.
    Rows with the query's own id are left out, repeated rows count once, and ties go to the
    smaller id. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    targets = stored(distinct_vectors(vectors, k), "vectors")
    asked = stored(queries.distinct().withColumn("query", F.xxhash64("values", F.lit(1))), "queries")
    wanted = stored(asked.select(F.col("query").alias("key"), "values").dropDuplicates(["key"]), "query_vectors")
    width = max(1, targets.agg(F.max(F.size("values"))).first()[0] or 1, wanted.agg(F.max(F.size("values"))).first()[0] or 1)

    split = "half int, keys binary, parts binary"
    blocks = stored(targets.select("key", "values").mapInArrow(_halves(width), split).withColumn("block", F.monotonically_increasing_id()), "blocks")

    def block_pairs(query_blocks: DataFrame) -> DataFrame:
        """Every block of queries next to every block of vectors of the same half."""
        places = blocks.select("half", "block").join(query_blocks.withColumnsRenamed({"keys": "query_keys", "parts": "query_parts"}), "half")
        return places.join(blocks, ["half", "block"])

    def totals(pairs: DataFrame) -> DataFrame:
        x = wanted.select(F.col("key").alias("query"), F.col("values").alias("x"))
        y = targets.select("key", F.col("values").alias("y"))
        both = pairs.distinct().join(x, "query").join(y, "key")
        products = F.zip_with("x", "y", lambda a, b: F.coalesce(a * b, F.lit(0)))
        return both.select("query", "key", F.aggregate(products, F.lit(0).cast("long"), lambda a, b: a + b).alias("score"))

    def best(scores: np.ndarray, row: dict) -> tuple[np.ndarray, np.ndarray]:
        n = min(k + 1, scores.shape[1])
        top = np.argpartition(-scores, n - 1, axis=1)[:, :n]
        return np.repeat(np.arange(len(scores)), n), top.ravel()

    query_blocks = stored(wanted.mapInArrow(_halves(width), split), "query_blocks")
    listed = totals(block_pairs(query_blocks).mapInArrow(_half_scores(best), "query long, key long"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    cutoffs = listed.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("query").agg(F.min("score").alias("cutoff"), F.count(F.lit(1)).alias("n"))
    cutoffs = stored(cutoffs.select("query", F.when(F.col("n") > k, F.col("cutoff")).otherwise(F.lit(-(2**62))).alias("cutoff")), "cutoffs")

    def sufficient(scores: np.ndarray, row: dict) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(scores * HALVES >= np.frombuffer(row["cutoffs"], np.int64)[:, None])

    def with_cutoffs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(at, QUERY_BLOCK)
                limits = part.column("cutoff").to_numpy().tobytes()
                for halves in _halves(width)(iter([part])):
                    yield halves.append_column("cutoffs", pa.array([limits] * HALVES))

    safe = wanted.join(cutoffs.withColumnRenamed("query", "key"), "key").mapInArrow(with_cutoffs, f"{split}, cutoffs binary")
    enough = totals(block_pairs(safe).mapInArrow(_half_scores(sufficient), "query long, key long"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0]))
    short = enough.join(targets.select("key", "ids"), "key").withColumn("place", place).where(F.col("place") <= k + 1)
    rows = asked.select(F.col("vec_id").alias("query_id"), "query").join(short.select("query", "score", F.explode("ids").alias("vec_id")), "query")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    found = rows.where("not vec_id <=> query_id").withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``values``, each component x as floor(256 * x); rows with a null or non-finite one are left out."""
    good = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return embeddings.where(good & F.col("vec_id").isNotNull()).select("vec_id", values.alias("values"))


def nearest_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, by exact integer inner product."""
    vectors = stored(whole_numbers(spark.read.parquet(f"{source_dir}/embeddings.parquet")), "whole_vectors")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)
