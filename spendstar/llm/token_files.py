"""Token ids of a corpus in files of fixed-width bit-packed blocks.

Each id takes the fewest bits that hold the vocabulary's largest id. A file is Parquet, which
Spark writes to any storage and commits once per task; a row is a block: the documents in it,
where each one's ids end, and the packed ids. Blocks hold whole documents, about 65,536 ids in
all, so numpy unpacks a block at once, and one document is read without those before it. Files
and blocks follow ascending doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendstar.llm.tokens import default_vocabulary, encoder, id_bits
from spendstar.sources.tables import work_dir

BLOCK_IDS = 1 << 16


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    shifts = np.arange(bits, dtype=np.uint32)
    parts = [((ids[at : at + 65536, None] >> shifts) & 1).astype(np.uint8).ravel() for at in range(0, len(ids), 65536)]
    return np.packbits(np.concatenate(parts), bitorder="little").tobytes() if parts else b""


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids number ``start`` to ``end`` of a packed block, without reading those before."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", end - start, start * bits // 8).astype(np.uint32)
    first = start * bits // 8
    flags = np.unpackbits(np.frombuffer(packed, np.uint8)[first : (end * bits + 7) // 8], bitorder="little")
    flags = flags[start * bits - first * 8 :][: (end - start) * bits].reshape(-1, bits)
    return (flags.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every text and write the ids, each document's followed by ``end_id``, to ``path``.

    Null texts count as empty. Documents without an id come first; of rows with one doc_id, the
    order follows a hash of the text.
    """
    bits = max(id_bits(vocabulary), end_id.bit_length())
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        file, before, block, doc_ids, ends, parts = None, 0, 0, [], [], []

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            rows = [[file], [block], [before], [doc_ids], [ends], [bits], [pack(ids, bits)]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows, types, strict=True)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc_id, text, file in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "file")), strict=True):
                    parts.append(encode(text) + end)
                    doc_ids.append(doc_id)
                    ends.append((ends[-1] if ends else 0) + len(parts[-1]) // 4)
                    if ends[-1] >= BLOCK_IDS:
                        yield flush()
                        before, block, doc_ids, ends, parts = before + ends[-1], block + 1, [], [], []
        if ends:
            yield flush()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["file", "block", "before", "doc_ids", "ends", "bits", "ids"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64() if id_type == "bigint" else pa.int32()), pa.list_(pa.int64()), pa.int32(), pa.binary()]
    order = ["doc_id", "_tie"]
    ranged = docs.select("doc_id", "text", F.xxhash64("text").alias("_tie")).repartitionByRange(*order).sortWithinPartitions(*order)
    (
        ranged.select("doc_id", "text", F.spark_partition_id().alias("file"))
        .mapInArrow(blocks, f"file int, block long, before long, doc_ids array<{id_type}>, ends array<long>, bits int, ids binary")
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start`` (ids before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    schema = "file int, block long, before long, doc_ids array<long>, ends array<long>, bits int, ids binary"
    blocks = spark.read.schema(schema).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                ends = row["ends"].values.to_numpy()
                starts = np.append(0, ends[:-1])
                ids = unpack(row["ids"].as_py(), row["bits"].as_py(), 0, int(ends[-1])).astype("<u4").tobytes()
                texts = [ids[4 * s : 4 * e] for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
                file = pa.array(np.full(len(ends), row["file"].as_py(), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [file, row["doc_ids"].values, pa.array(starts + row["before"].as_py()), pa.array(texts, pa.binary())], ["file", "doc_id", "start", "ids"]
                )

    # One row per file: how many ids the files before it hold.
    sizes = blocks.groupBy("file").agg(F.max(F.col("before") + F.element_at("ends", -1)).alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    found = blocks.mapInArrow(documents, "file int, doc_id long, start long, ids binary")
    return found.join(bases, "file").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "ids")


def token_file_report(spark: SparkSession, source_dir: str, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents' token ids to files and report, from the files, each one's place, length and checksum."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    path = work_dir(spark, "token_files")
    write_tokens(docs, path, vocabulary or default_vocabulary(), end_id)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
