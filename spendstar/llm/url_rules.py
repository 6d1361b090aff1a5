"""Judging web addresses by block and allow rules on hosts and paths, as a sort-merge range join.

A host's labels are reversed (``www.example.net`` becomes ``net.example.www.``), so a rule's host
and all its subdomains are one interval of the sorted keys. Addresses are dealt into slices of that
order, and each rule goes to the slices that its interval meets. A sorted sweep through a slice then
keeps a stack of the rules whose intervals are open: those of the host at hand and of its parent
domains. Slices are cut by row counts, so one host may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.llm.store import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"^(?s).*?://([^/?#]*)([^?#]*)"
# No host key sorts after this one within its interval: '/' follows '.' in byte order.
_BEHIND = "/"
HOST_LENGTH = 254

RULES_SCHEMA = "host string, path string, verdict string"
# Sections of the example sites, by language: English pages stay although their domain is blocked.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
_ROWS = "id long, host string, path string, rule string, verdict string"


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _HOST_AND_PATH, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each with a dot behind it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class _OpenHost(NamedTuple):
    """The rules of one host whose interval the sweep is in."""

    key: str
    paths: dict[str, tuple[str, str]]
    lengths: list[int]


def _longest(open_hosts: list[_OpenHost], path: str) -> tuple[str | None, str | None]:
    """The longest rule that fits ``path`` among the open hosts; of equally long ones that of the longer host."""
    best, found = 0, (None, None)
    for host in reversed(open_hosts):
        for n in host.lengths:
            if len(host.key) + n <= best:
                break
            if n <= len(path) and path[:n] in host.paths:
                best, found = len(host.key) + n, host.paths[path[:n]]
                break
    return found


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by slice and key, rules before addresses, to one judged row per address."""
    at, open_hosts, last, found = None, [], None, (None, None)
    for batch in batches:
        judged = []
        columns = [batch.column(c).to_pylist() for c in ("slice", "key", "id", "host", "path", "verdict")]
        for part, key, page, host, path, verdict in zip(*columns, strict=True):
            if part != at:
                at, open_hosts, last = part, [], None
            while open_hosts and not key.startswith(open_hosts[-1].key):
                open_hosts.pop()
                last = None
            if verdict is not None:
                if not open_hosts or open_hosts[-1].key != key:
                    open_hosts.append(_OpenHost(key, {}, []))
                top = open_hosts[-1]
                top.paths[path] = (host + path, verdict)
                if len(path) not in top.lengths:
                    top.lengths.append(len(path))
                    top.lengths.sort(reverse=True)
                last = None
                continue
            if path != last:
                last, found = path, _longest(open_hosts, path)
            judged.append((page, host, path, *found))
        if judged:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*judged, strict=True), (pa.int64(), *[pa.string()] * 4), strict=True)],
                ["id", "host", "path", "rule", "verdict"],
            )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each row of ``pages`` by its ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains, if
    the address's path starts with the rule's. The longest one (host and path) decides, of equally
    long ones that of the longer host. Without a fitting rule, ``rule`` is null and the verdict
    ``default``. A null ``url``, or one without ``://``, has an empty host and path. Repeated rows
    are judged each on its own; rules with a null are left out; where a host and path are both
    blocked and allowed, ``block`` holds.

    A task holds the rules of one host and its parent domains, and no more than a batch of rows.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col("page_id").cast("long").alias("id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The path and the id split the rows of one host over several slices.
    dealt = urls.repartitionByRange(slices, "key", "path", "id").withColumn("slice", F.spark_partition_id())
    urls = stored(dealt, "urls_by_host")

    known = rules.where("host is not null and path is not null and verdict is not null")
    known = known.groupBy(F.translate("host", _UPPER, _LOWER).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
    known = known.withColumn("key", host_key(F.col("host")))
    # The first and last key of each slice, cut to the length of a valid host, which keeps their order.
    ends = urls.groupBy("slice").agg(*[f(F.left("key", F.lit(HOST_LENGTH))).alias(n) for f, n in ((F.min, "first"), (F.max, "last"))])
    spans = known.withColumn("spans", ends.agg(F.collect_list(F.struct("slice", "first", "last"))).scalar())
    behind = F.concat(F.left("key", F.length("key") - 1), F.lit(_BEHIND))
    met = F.filter("spans", lambda s: (s["first"] < behind) & (s["last"] >= F.left("key", F.lit(HOST_LENGTH))))
    dealt_rules = spans.select(F.explode(F.transform(met, lambda s: s["slice"])).alias("slice"), F.lit(None).cast("long").alias("id"), "host", "path", "key", "verdict")

    both = urls.withColumn("verdict", F.lit(None).cast("string")).unionByName(dealt_rules)
    order = both.repartitionById(slices, "slice").sortWithinPartitions("slice", "key", F.col("verdict").isNull(), "path")
    judged = order.mapInArrow(_sweep, _ROWS)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict of :data:`SITE_RULES` on the address of every page; what no rule names is allowed."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), spark.createDataFrame(SITE_RULES, RULES_SCHEMA))
