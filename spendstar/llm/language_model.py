"""A word language model by deleted interpolation, learned from and applied to a whole corpus.

A word's probability mixes how often it follows the word before it, how often it occurs at
all, and a uniform share. The weights depend on how frequent the context is: there is one set
for each power of two. They are learned by expectation-maximisation on deleted counts: the
corpus is cut into blocks, and each block is predicted from the counts of all others.

Counting moves no row per word. A block sends each of its distinct words and word pairs once,
as sorted 64-bit hashes with counts, to the shard that owns that hash range; the shard adds
the blocks up and answers each with the totals in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.llm.store import stored
from spendstar.llm.words import hash_words, mix

BLOCK_BYTES = 8 << 20
LEAST_BLOCKS = 12
_END = np.uint64(0x5851F42D4C957F2D)
_ONE = np.uint64(1)


class BlockCounts:
    """The words of one block's texts as numbers of distinct words and pairs.

    ``keys`` are the distinct hashes, sorted; the lowest bit is 0 for words and 1 for pairs.
    For each token (all words, and one end per text) ``word``, ``before`` and ``pair`` are
    places in ``keys``; the end of a text also stands for what comes before its first word.
    """

    def __init__(self, texts: list[bytes | None], train: np.ndarray):
        words, _, borders = hash_words(texts)
        tokens = np.insert(words, borders[1:], _END)
        del words
        self.ends = borders[1:] + np.arange(1, len(texts) + 1)
        self.starts = np.append(0, self.ends[:-1]).astype(np.int64)
        before = np.roll(tokens, 1)
        before[self.starts] = _END
        pairs, self.pair = self._distinct(mix(mix(before) + tokens) | _ONE)
        del before
        distinct, self.word = self._distinct(mix(tokens) & ~_ONE)
        del tokens
        self.keys = np.concatenate([distinct, pairs])
        self.pair += len(distinct)
        order = np.argsort(self.keys)
        self.keys, place = self.keys[order], np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        self.word, self.pair = place[self.word], place[self.pair]
        self.before = np.roll(self.word, 1)
        self.before[self.starts] = self.word[self.ends - 1]
        self.train = np.repeat(train, self.ends - self.starts)
        self.counts = sum(np.bincount(part[self.train], minlength=len(self.keys)) for part in (self.word, self.pair))

    @staticmethod
    def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct hashes, sorted, and each one's place among them as a 32-bit number."""
        found, place = np.unique(hashes, return_inverse=True)
        return found, place.astype(np.int32)

    def shares(self, totals: np.ndarray, tokens: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token its context's count, its share among what follows that, and among all tokens."""
        context = totals[self.before]
        return context, totals[self.pair] / np.maximum(context, 1), totals[self.word] / max(tokens, 1)


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else 1 + the whole part of the base-2 logarithm of its count."""
    return np.frexp(context.astype(float))[1]


def learn_weights(bucket: np.ndarray, shares: np.ndarray, n: np.ndarray, steps: int = 60) -> np.ndarray:
    """Mixture weights for each context bucket, by expectation-maximisation.

    ``shares`` has a row of component probabilities for each group of ``n`` held-out tokens. Each
    component starts with one token's worth of belief, but unseen contexts predict nothing.
    """
    weights = np.full((64, shares.shape[1]), 1 / shares.shape[1])
    weights[0] = [0, *[1 / (shares.shape[1] - 1)] * (shares.shape[1] - 1)]
    for _ in range(steps):
        part = weights[bucket] * shares
        part *= (n / np.maximum(part.sum(axis=1), 1e-300))[:, None]
        new = (weights > 0).astype(float)
        np.add.at(new, bucket, part)
        weights = new / new.sum(axis=1, keepdims=True)
    return weights


def _packed(docs: DataFrame, held_out: Column) -> tuple[DataFrame, int]:
    """Documents with compressed texts, dealt out to blocks of about ``BLOCK_BYTES`` of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, size // BLOCK_BYTES + 1)

    @F.arrow_udf("binary")
    def packed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        squeeze = zstandard.ZstdCompressor().compress
        for batch in texts:
            yield pa.array([squeeze(t) for t in batch.to_pylist()], pa.binary())

    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    text = packed(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    rows = docs.select("doc_id", held_out.alias("held_out"), text.alias("text"), block.alias("block"))
    return rows.repartition(blocks, "block").persist(StorageLevel.DISK_ONLY), blocks


def _counts(table: pa.Table) -> BlockCounts:
    unpack = zstandard.ZstdDecompressor().decompress
    return BlockCounts([unpack(t) for t in table.column("text").to_pylist()], ~table.column("held_out").to_numpy())


def _totals(answers: pa.Table) -> np.ndarray:
    order = np.argsort(answers.column("shard").to_numpy())
    rows = answers.column("totals").to_pylist()
    return np.concatenate([np.frombuffer(rows[i], np.int64) for i in order])


def _count_everywhere(packed: DataFrame, shards: int) -> DataFrame:
    """Training counts over the whole corpus of all words and pairs of each block.

    A row per block and shard with ``totals`` for the block's keys in that shard, and one per
    shard without a block, with the number of distinct training words and of training tokens.
    """
    width = (2**64 - 1) // shards + 1

    def ask(table: pa.Table) -> pa.Table:
        own, block = _counts(table), table.column("block")[0].as_py()
        cuts = np.searchsorted(own.keys, np.array([i * width for i in range(1, shards)], np.uint64))
        keys, counts = np.split(own.keys, cuts), np.split(own.counts.astype(np.int64), cuts)
        columns = [pa.array([block] * shards, pa.int32()), pa.array(range(shards), pa.int32()), pa.array([k.tobytes() for k in keys]), pa.array([c.tobytes() for c in counts])]
        return pa.table(columns, ["block", "shard", "keys", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist()])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, place, counts)
        answers = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
        seen = total[(distinct & _ONE) == 0]
        n = len(keys)
        columns = [
            pa.array([*table.column("block").to_pylist(), None], pa.int32()),
            pa.array([table.column("shard")[0].as_py()] * (n + 1), pa.int32()),
            pa.array([*(a.tobytes() for a in answers), None], pa.binary()),
            pa.array([None] * n + [int((seen > 0).sum())], pa.int64()),
            pa.array([None] * n + [int(seen.sum())], pa.int64()),
        ]
        return pa.table(columns, ["block", "shard", "totals", "words", "tokens"])

    asked = packed.groupBy("block").applyInArrow(ask, "block int, shard int, keys binary, counts binary")
    return asked.groupBy("shard").applyInArrow(answer, "block int, shard int, totals binary, words long, tokens long")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a model learned from the rows for which ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability by single words with
    one added to each count) and ``score``, that of the interpolated model. A null text is empty.
    Without training rows all probabilities are uniform.
    """
    packed, blocks = _packed(docs, held_out)
    try:
        answers = stored(_count_everywhere(packed, blocks), "word_counts")
        sizes = answers.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
        n_words, n_tokens = int(sizes[0]), int(sizes[1])
        replies = answers.where("block is not null").select("block", "shard", "totals")

        def evidence(table: pa.Table, answer: pa.Table) -> pa.Table:
            """How many training tokens have each context bucket and shares, to a quarter of a power of two."""
            own = _counts(table)
            context, pair, word = own.shares(_totals(answer) - own.counts, n_tokens - int(own.train.sum()), n_words)
            with np.errstate(divide="ignore"):
                steps = [np.where(p > 0, np.round(4 * np.log2(p)), -999).astype(np.int64)[own.train] for p in (pair, word)]
            cells, n = np.unique(np.stack([_bucket(context)[own.train], *steps]), axis=1, return_counts=True)
            return pa.table([*map(pa.array, cells), pa.array(n)], ["bucket", "pair", "word", "n"])

        both = packed.groupBy("block").cogroup(replies.groupBy("block"))
        cells = both.applyInArrow(evidence, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
        shares = np.stack([*(np.where(cells[c] > -999, 2.0 ** (cells[c] / 4), 0) for c in ("pair", "word")), np.full(len(cells), 1 / (n_words + 1))], axis=1)
        weights = learn_weights(cells["bucket"].to_numpy(np.int64), shares, cells["n"].to_numpy(float))

        def score(table: pa.Table, answer: pa.Table) -> pa.Table:
            own, totals = _counts(table), _totals(answer)
            context, pair, word = own.shares(totals, n_tokens, n_words)
            mixed = weights[_bucket(context)]
            chance = mixed[:, 0] * pair + mixed[:, 1] * word + mixed[:, 2] / (n_words + 1)
            count = totals[own.word]
            base = np.log10((count + 1) / (n_tokens + n_words + 1))
            sums = [np.add.reduceat(x, own.starts) for x in ((count > 0).astype(np.int64), base, np.log10(chance))]
            lengths = pa.array(own.ends - own.starts)
            return pa.table(
                [table.column("doc_id"), table.column("held_out"), lengths, pa.array(sums[0]), pa.array(np.full(len(lengths), n_tokens)), pa.array(sums[1]), pa.array(sums[2])],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

        id_type = docs.schema["doc_id"].dataType.simpleString()
        scores = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        return stored(both.applyInArrow(score, scores), "text_scores")
    finally:
        packed.unpersist()


def text_score_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probabilities of all documents under a model learned from six sevenths of them."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, F.coalesce(remainder == 2, F.lit(False)))
