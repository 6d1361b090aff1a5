"""Near-duplicate documents by HyperMinHash.

Each document's set of word shingles is summed up in 64 small registers: the hash space is
cut into 64 buckets, and a bucket's register holds the smallest hash in it as a count of
leading zeros and the ten bits after them, 16 bits in all. Two sets agree in a register about
as often as their similarity. Bands of four registers bring similar documents together, the
share of equal registers, corrected for chance agreement, screens the pairs, and the full
shingle sets confirm them. Documents with equal sets are one item throughout, so copies cost
one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.llm.clusters import similar_components
from spendstar.llm.store import free_name, stored
from spendstar.llm.words import long_lists, shingle_sets

BUCKETS = 64
BAND = 4
_MANTISSA_BITS = 10
_probes = np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)), axis=1)
_probes = np.concatenate([np.arange(BUCKETS)[:, None], _probes], axis=1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The 64 registers (uint16) of a non-empty sorted array of distinct hashes.

    An empty bucket takes the register of the first filled one in its own fixed random order,
    so sets with few elements agree as often as others.
    """
    first = np.searchsorted(hashes, np.arange(BUCKETS, dtype=np.uint64) << np.uint64(58))
    filled = np.diff(np.append(first, len(hashes))) > 0
    rest = (hashes[np.minimum(first, len(hashes) - 1)] << np.uint64(6)) | np.uint64(63)
    spread = rest.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        spread |= spread >> np.uint64(shift)
    zeros = 64 - np.bitwise_count(spread).astype(np.uint64)
    mantissa = (rest << zeros << np.uint64(1)) >> np.uint64(64 - _MANTISSA_BITS)
    values = (zeros << np.uint64(_MANTISSA_BITS) | mantissa).astype(np.uint16)
    if not filled.all():
        values = values[_probes[np.arange(BUCKETS), filled[_probes].argmax(axis=1)]]
    return values


def chance_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How often a register of two disjoint sets of ``n`` and ``m`` elements agrees by chance."""
    a, b = (np.maximum(np.asarray(x, float), 1)[:, None] / BUCKETS for x in (n, m))
    high = 2.0 ** -np.arange(48)[None, :]
    mass = np.exp(-(a + b) * high / 2) - np.exp(-(a + b) * high)
    return np.minimum((high / 2 / 2**_MANTISSA_BITS * a * b / (a + b) * mass).sum(axis=1), 0.5)


def estimated_similarity(x: np.ndarray, y: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity estimated from rows of registers and set sizes, chance agreement taken out."""
    chance = chance_agreement(n, m)
    return ((x == y).mean(axis=1) - chance) / (1 - chance)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sizes, digests, rows = [], [], []
            for hashes in shingle_sets(part.column("text").to_pylist()):
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
                rows.append(registers(hashes).tobytes() if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(rows, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "digest", "registers"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            sets = [s for s in shingle_sets(batch.column("text").slice(at, 1000).to_pylist()) if len(s)]
            digests = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([digests, long_lists(sets)], ["item", "hashes"])


def _text_key() -> Column:
    return F.xxhash64("text")


def _screen(classes: DataFrame, percent: int):
    """Drops pairs whose estimated similarity is over five standard errors below the limit."""
    share = percent / 100
    lowest = share - 5 * (share * (1 - share) / BUCKETS) ** 0.5

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, BUCKETS) for c in ("x", "y"))
                n, m = (batch.column(c).to_numpy() for c in ("n", "m"))
                yield batch.select(["a", "b"]).filter(pa.array(estimated_similarity(x, y, n, m) >= lowest))

    def screen(pairs: DataFrame) -> DataFrame:
        a = classes.select(F.col("digest").alias("a"), F.col("registers").alias("x"), F.col("n_shingles").alias("n"))
        b = classes.select(F.col("digest").alias("b"), F.col("registers").alias("y"), F.col("n_shingles").alias("m"))
        both = pairs.join(b, "b").join(a, "a").select("a", "b", "x", "y", "n", "m")
        return both.mapInArrow(likely, "a binary, b binary")

    return screen


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word shingles share at least ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles``, ``component_id`` (the
    smallest doc_id reachable over links), ``kept`` (whether that is the row's own id) and
    ``group``, equal for the rows of a group. Texts without words, null ones included, are
    linked with nothing and have a null ``group``. Rows with a null doc_id take part; their
    group's id is null only if all its ids are.
    """
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"), _text_key().alias("text_key"))
    profile = stored(
        source.mapInArrow(_profiles, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, digest binary, registers binary"),
        "profiles",
    )
    classes = stored(
        profile.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("copies")),
        "classes",
    )
    bands = [F.xxhash64(F.lit(i), F.substring("registers", 1 + 2 * BAND * i, 2 * BAND)) for i in range(BUCKETS // BAND)]
    members = classes.select(F.explode(F.array(*bands)).alias("bucket"), F.col("digest").alias("item"))

    def load_sets(items: DataFrame) -> DataFrame:
        wanted = classes.join(items.withColumnRenamed("item", "digest"), "digest", "left_semi").select("first_id")
        chosen = source.join(wanted.distinct(), source.doc_id.eqNullSafe(wanted.first_id), "left_semi").select("text")
        return chosen.mapInArrow(_sets, "item binary, hashes array<long>").join(items, "item", "left_semi").dropDuplicates(["item"])

    found = similar_components(members, load_sets, percent, _screen(classes, percent))
    groups = classes.where("copies > 1").select("digest", "first_id", F.col("digest").alias("group"))
    if found is not None:
        linked = classes.select(F.col("digest").alias("item"), "first_id").join(found, "item")
        ids = linked.groupBy("component").agg(F.min("first_id").alias("first_id"))
        linked = linked.select(F.col("item").alias("digest"), "component").join(ids, "component")
        linked = linked.select("digest", "first_id", F.col("component").alias("group"))
        groups = groups.join(linked, "digest", "left_anti").unionAll(linked)
    return (
        profile.select("doc_id", "text_key", "n_shingles", "digest")
        .join(groups.withColumn("grouped", F.lit(True)), "digest", "left")
        .withColumn("component_id", F.when(F.col("grouped"), F.col("first_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "text_key", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), F.coalesce("group", "digest").alias("group"))
    )


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the group of near copies it belongs to and whether it is the one to keep."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest doc_id.

    Of several such rows, that with the smallest text hash stays, once. Texts without words stay,
    but only once for each doc_id. All columns of ``docs`` are returned as they are.
    """
    rows = near_duplicate_groups(docs, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    grouped = rows.where("group is not null").groupBy("group").agg(first).select("first.doc_id", "first.text_key")
    keep = grouped.unionAll(rows.where("group is null").select("doc_id", "text_key")).distinct()
    keep = keep.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_text"))
    key = free_name(docs, "text_key")
    named = docs.withColumn(key, _text_key())
    same = named["doc_id"].eqNullSafe(keep["_kept_id"]) & (named[key] == keep["_kept_text"])
    return named.join(keep, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)
