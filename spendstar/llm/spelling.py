"""Groups spelling variants: words one letter apart, found through grams of variable length.

The gram dictionary is pruned by frequency: a gram of three letters that many words hold is
replaced by longer ones. Each position of a word gives the shortest gram there that is not
frequent. Whether a gram is chosen depends on its own letters alone, so one changed letter affects
only grams that cover it. If at most ``a`` grams of a word cover any one letter, a variant shares all
but ``a`` of them, and two variants meet in the ``a`` + 1 rarest grams of each. Only these lists are
merged, by word length and place in the word; the pairs found are then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.llm.store import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "[A-Za-zÀ-ÿ]+"
SHORTEST_GRAM = 3
# Grams of one length count as frequent from this share of all places on, so there are no more of them than its inverse.
FREQUENT_SHARE = 1 / 100_000
_END = "$"


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of the runs of letters in ``text``, with A-Z in lower case, that are long and common enough."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    words = docs.select(F.explode(F.filter(runs, lambda w: F.length(w) >= min_length)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """How often each frequent gram of up to ``longest`` letters occurs in the distinct ``words``.

    Holds at most ``1 / FREQUENT_SHARE`` grams of each length, however many words there are.
    """
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    ended = F.concat("word", F.lit(_END))
    # A look-ahead matches at every place, so the grams of a word overlap.
    grams = [F.regexp_extract_all(ended, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1)) for size in range(SHORTEST_GRAM, longest + 1)]
    counts = words.select(F.explode(F.concat(*grams)).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    return dict(counts.where(F.col("n") > places * FREQUENT_SHARE).toLocalIterator())


def variable_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, str]]:
    """The place and text of the gram at each place of ``word``; a mark stands for the word's end."""
    word += _END
    found = []
    for at in range(len(word) - SHORTEST_GRAM + 1):
        end = at + SHORTEST_GRAM
        while end < len(word) and end - at < longest and word[at:end] in frequent:
            end += 1
        found.append((at, word[at:end]))
    return found


def rarest_grams(grams: list[tuple[int, str]], frequent: dict[str, int]) -> list[tuple[int, str]]:
    """The rarest grams, one more than a single changed letter can affect."""
    covering = [0] * (len(grams) + SHORTEST_GRAM)
    for at, gram in grams:
        for i in range(at, at + len(gram)):
            covering[i] += 1
    return sorted(grams, key=lambda g: (frequent.get(g[1], 0), g[1], g[0]))[: max(covering) + 1]


def _decompose(frequent, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns words into one row per gram that is looked up; ``frequent`` is a broadcast dictionary."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (word, n, at, gram)
                for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True)
                for at, gram in rarest_grams(variable_grams(word, frequent.value, longest), frequent.value)
            ]
            if rows:
                columns = zip(zip(*rows, strict=True), (pa.string(), pa.int64(), pa.int32(), pa.string()), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["word", "n", "at", "gram"])

    return split


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """Pairs of distinct ``words`` with one letter inserted, deleted or replaced, each pair both ways.

    ``words`` has ``word``, of at least ``min_length`` letters (5 or more), and ``n``. Returns
    ``word``, ``near`` and the other word's ``near_n``.
    """
    # Shorter than a word has grams, so that no change of one letter affects all of them.
    longest = min_length - SHORTEST_GRAM + 1
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest))
    grams = words.select("word", "n").mapInArrow(_decompose(frequent, longest), "word string, n long, at int, gram string")
    grams = stored(grams.withColumn("length", F.length("word")), "word_grams")

    def listed(*keys: tuple[int, int, int]) -> DataFrame:
        """Each gram under the lengths of the shorter and the longer word and its place in the shorter one."""
        lists = [F.xxhash64("gram", F.col("length") + a, F.col("length") + b, F.col("at") + c) for a, b, c in keys]
        return grams.select("word", "n", F.explode(F.array(*lists)).alias("list"))

    longer = listed((0, 0, 0), (-1, 0, 0), (-1, 0, -1)).withColumnsRenamed({"word": "near", "n": "near_n"})
    shorter = listed((0, 0, 0), (0, 1, 0))
    one_way = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    found = shorter.join(longer, "list").where(one_way & (F.levenshtein("word", "near", 1) == 1))
    pairs = stored(found.select("word", "n", "near", "near_n").distinct(), "near_words")
    back = pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select("word", "near", "near_n").unionByName(back)


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it by following ``form``.

    Each round doubles the steps taken. Forms lead to ever more frequent words, so they end.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(further, "root", "left"), "roots")
        if step.where("next is not null").isEmpty():
            return reached
        reached = step.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word of ``docs`` with the word it is probably a misspelling of.

    Words are those of :func:`count_words`, over the whole ``text`` of all rows; null texts have
    none, and repeated rows count each time. ``form`` is the most frequent word one letter away
    (ties: the first in code-point order) if it is at least ``ratio`` (2 or more) times as frequent, else null.
    ``root`` is where following ``form`` ends, the word itself without one. Also returns ``n``,
    ``n_near`` (the words one letter away) and ``form_n``.
    """
    words = stored(count_words(docs, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.order")).alias("form_n"),
    )
    forms = stored(forms, "forms")
    roots = last_forms(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", F.coalesce("root", "word").alias("root"), "form", "n", "n_near", "form_n")


def spelling_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return spelling_variants(spark.read.parquet(f"{source_dir}/documents.parquet"))
