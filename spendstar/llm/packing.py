"""Packing of tokenised documents into sequences of a fixed length, by best-two-fit.

A sequence is filled greedily with the longest documents that still fit. Then its shortest
document gives way to two unpacked ones if they fill the gap better. Which document goes where
depends on lengths alone, so the plan is made for counts per length, at most one row per
length whatever the corpus, and each sequence layout is repeated as often as the counts allow.
Tasks then look up their documents' places by length and number within the length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendstar.llm.store import stored
from spendstar.llm.tokens import default_vocabulary, encoder


def _best_two(lengths: list[int], left: Counter, room: int, over: int) -> tuple[int, int] | None:
    """Two available lengths with the largest sum from ``over`` + 1 to ``room``."""
    best, found = over, None
    low, high = 0, bisect_right(lengths, room) - 1
    while low <= high and best < room:
        a, b = lengths[low], lengths[high]
        if a + b > room or (a == b and left[a] < 2) or not left[b]:
            high -= 1
        elif not left[a]:
            low += 1
        else:
            if a + b > best:
                best, found = a + b, (a, b)
            low += 1
    return found


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Layouts (lengths that fill one sequence) and how many sequences have each.

    ``counts`` says how many documents have each length from 1 to ``size``. Every layout uses up
    at least one length's documents or all but a few of them, so there are few.
    """
    left = Counter({k: n for k, n in counts.items() if n > 0})
    layouts = []
    while left:
        lengths = sorted(left)
        room, layout, spare = size, [], Counter(left)
        while (at := bisect_right(lengths, room)) and room:
            while at and not spare[lengths[at - 1]]:
                at -= 1
            if not at:
                break
            take = min(spare[lengths[at - 1]], room // lengths[at - 1])
            layout += [lengths[at - 1]] * take
            spare[lengths[at - 1]] -= take
            room -= take * lengths[at - 1]
        if room and len(layout) > 1 and (pair := _best_two(lengths, spare, room + layout[-1], layout[-1])):
            layout[-1:] = sorted(pair, reverse=True)
        need = Counter(layout)
        times = min(left[k] // n for k, n in need.items())
        layouts.append((layout, times))
        for k, n in need.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return layouts


def _slots(layouts: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """For each place in a layout: length and first document number as one key, first sequence, offset."""
    used, rows, sequence = Counter(), [], 0
    for layout, times in layouts:
        offset = 0
        for length in layout:
            rows.append(((length << 40) + used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    rows.sort()
    return tuple(np.array(c, np.int64) for c in zip(*rows, strict=True)) if rows else (np.zeros(1, np.int64),) * 3


def token_pieces(docs: DataFrame, size: int, vocabulary: str, end_id: int) -> DataFrame:
    """Each document's ids with ``end_id`` behind, in pieces of ``size``; only the first may be shorter.

    Adds ``task`` and ``number``, the piece's number among those of its length in the task.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = encoder(vocabulary).encode, Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = encode(text) + end
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append((row, k, a, b - a, seen[b - a], ids[4 * a : 4 * b]))
                        seen[b - a] += 1
                source, *columns = zip(*rows, strict=True)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                picked = [part.column(c).take(pa.array(source)) for c in ("doc_id", "task")]
                yield pa.RecordBatch.from_arrays([*picked, *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], names)

    names = ["doc_id", "task", "piece", "start", "length", "number", "ids"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.spark_partition_id().alias("task"))
    return rows.mapInArrow(pieces, f"doc_id {id_type}, task int, piece int, start long, length long, number long, ids binary")


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces that have ``task``, ``length`` and ``number``."""
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(per_task.select("task", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")), "piece_counts")
    counts = {r["length"]: r["n"] for r in bases.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    keys, sequences, offsets = _slots(plan_sequences(counts, size))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << 40) + number.to_numpy(np.int64)
        slot = np.searchsorted(keys, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[slot] + key - keys[slot], "offset": offsets[slot]})

    numbered = pieces.join(bases.select("task", "length", "base"), ["task", "length"])
    placed = numbered.withColumn("place", place("length", F.col("number") + F.col("base")))
    return placed.select(*(c for c in pieces.columns if c not in ("task", "number")), "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, size: int = 1024, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Place all documents' token ids in as few sequences of at most ``size`` ids as it can.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset``, its place there. A null text is an empty document, which still has its end id.
    """
    return place_pieces(stored(token_pieces(docs, size, vocabulary or default_vocabulary(), end_id), "token_pieces"), size)


def packing_report(spark: SparkSession, source_dir: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each document lies when the corpus is packed into 1,024-token sequences.

    A checksum stands for each piece's ids, so the ids themselves aren't moved.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    pieces = token_pieces(docs, size, default_vocabulary(), end_id).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(stored(pieces, "token_pieces"), size)
