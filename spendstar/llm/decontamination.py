"""Benchmark passages in documents, by SimHash over windows as long as the benchmark items.

Every five-word shingle of every document is looked up among those of the benchmark. Each hit
says where in the document an item-sized window could begin; windows without a hit have
nothing in common with any item. The windows' 64-bit SimHash fingerprints are compared with the
items' through an index of bit blocks: of fingerprints that differ in at most 18 bits, at least
one of 19 blocks is equal. The shingles of the pairs found are then compared exactly, both
plainly and each weighted by how few items have it; the higher similarity counts, so that text
which many items share is found too. All steps are DataFrame operations.

The joins that look for candidates carry hashes and positions only; words and shingles are
fetched for what they find. Spark broadcasts a side if its stored size is under the session's
threshold and shuffles both otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.llm.store import stored

WIDTH = 5
RADIUS = 18
SEGMENT_WORDS = 1000
_LANES = 0x0001000100010001
_CUTS = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]


def words_of(text: Column) -> Column:
    """The words of ``text`` (runs without ASCII white space), A-Z as a-z; an empty text has one empty word."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.split(F.btrim(lower, F.lit(" \t\n\x0b\f\r")), "[ \t-\r]+")


def _shingle(words: Column, at: Column) -> Column:
    return F.xxhash64(*(F.get(words, at + i) for i in range(WIDTH)))


def _shingles(words: str) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(words) - WIDTH), lambda i: _shingle(F.col(words), i))


def _counts_from(shingles: str, bit: int) -> Column:
    """How many hashes have a 1 in ``bit`` and each 16th one after it, in 16 bits each."""
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda n, x: n + F.shiftrightunsigned(x, bit).bitwiseAND(F.lit(_LANES)))


def with_fingerprint(df: DataFrame, shingles: str) -> DataFrame:
    """Add ``fingerprint``: each bit is 1 if it is in most of the hashes in ``shingles`` (up to 65,535)."""
    ones = {f"_ones{k}": _counts_from(shingles, k) for k in range(16)}
    total = F.lit(0).cast("long")
    for bit in range(64):
        count = F.shiftrightunsigned(f"_ones{bit % 16}", 16 * (bit // 16)).bitwiseAND(F.lit(0xFFFF))
        value = F.shiftleft(F.lit(1).cast("long"), bit)
        total = total.bitwiseOR(F.when(count * 2 > F.size(shingles), value).otherwise(F.lit(0).cast("long")))
    return df.withColumns(ones).withColumn("fingerprint", total).drop(*ones)


def _blocks(fingerprint: str) -> Column:
    """The fingerprint's bit blocks, each with its number."""
    values = [F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(_CUTS[:-1], _CUTS[1:], strict=True)]
    return F.explode(F.array(*(F.struct(F.lit(i).alias("number"), v.alias("value")) for i, v in enumerate(values))))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Where documents hold text of which at least ``percent`` is that of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Items of over
    1,000 words are looked for in parts of equal length, up to 1,000 words each. Items of under five words, null and empty
    texts match nothing. Returns ``doc_id``, ``item_id``, ``first_word`` (from 0), ``n_words`` and
    ``similarity``, a row for each window that matches. Windows are moved to lie within the text.
    """
    whole = benchmark.select("item_id", words_of(F.col("text")).alias("all")).where(F.size("all") >= WIDTH)
    whole = whole.withColumn("n", F.ceil(F.size("all") / SEGMENT_WORDS).cast("int"))
    parts = whole.select("item_id", "all", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k"))
    parts = parts.select("item_id", F.expr("slice(all, int(k * size(all) div n) + 1, int((k + 1) * size(all) div n - k * size(all) div n))").alias("words"))
    parts = parts.select("item_id", F.monotonically_increasing_id().alias("part"), F.size("words").alias("n_words"), _shingles("words").alias("shingles"))
    items = stored(parts, "benchmark_items")
    each = items.select("item_id", "part", "n_words", F.posexplode("shingles").alias("place", "shingle"))
    places = stored(each.select("shingle", "place", "n_words").distinct(), "benchmark_shingles")

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words")).where(F.size("words") >= WIDTH)
    runs = texts.select("doc_id", "text_key", "words", F.explode(F.sequence(F.lit(0), F.size("words") - WIDTH)).alias("at"))
    runs = runs.select("doc_id", "text_key", F.size("words").alias("size"), "at", _shingle(F.col("words"), F.col("at")).alias("shingle"))
    first_word = F.expr("greatest(0, least(at - place, size - n_words))").alias("first_word")
    hits = stored(runs.join(places, "shingle").select("doc_id", "text_key", first_word, "n_words").distinct(), "benchmark_hits")
    same = texts["doc_id"].eqNullSafe(hits["doc_id"]) & (texts["text_key"] == hits["text_key"])
    window = F.slice("words", F.col("first_word") + 1, F.col("n_words")).alias("window")
    windows = texts.join(hits, same).select(hits["doc_id"], "first_word", "n_words", window).withColumn("found", _shingles("window"))
    windows = stored(with_fingerprint(windows.drop("window"), "found"), "benchmark_windows")

    shared = each.groupBy("shingle").agg((1 / F.count_distinct("item_id")).alias("weight"))
    weights = each.select("part", "shingle").distinct().join(shared, "shingle")
    weights = weights.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias("weights"), F.sum("weight").alias("weight"))
    index = with_fingerprint(items, "shingles").select("part", "n_words", F.col("fingerprint").alias("item_fingerprint"), _blocks("fingerprint").alias("block"))
    index = stored(index, "benchmark_index")
    seen = windows.select("n_words", "fingerprint").distinct().withColumn("block", _blocks("fingerprint"))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS
    pairs = seen.join(index, ["n_words", "block"]).where(close).select("n_words", "fingerprint", "part").distinct()
    known = stored(items.select("part", "item_id", "shingles").join(weights, "part"), "benchmark_weights")
    near = windows.join(pairs, ["n_words", "fingerprint"]).join(known, "part")

    common = F.aggregate(F.array_intersect("found", "shingles"), F.lit(0.0), lambda total, x: total + F.col("weights")[x])
    weighted = common / (F.col("weight") + F.size(F.array_except("found", "shingles")))
    plain = F.size(F.array_intersect("found", "shingles")) / F.size(F.array_union("found", "shingles"))
    similarity = F.greatest(weighted, plain)
    scored = near.select("doc_id", "item_id", "first_word", "n_words", similarity.alias("similarity"))
    return scored.where(F.col("similarity") >= percent / 100 - 1e-9).distinct()


def benchmark_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage in the documents: which item, where, and how similar."""
    docs, benchmark = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark_passages(docs, benchmark)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark passage is found; rows that share a doc_id go together."""
    found = stored(find_benchmark_passages(docs, benchmark).select(F.col("doc_id").alias("_id")).distinct(), "contaminated")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]), "left_anti")
