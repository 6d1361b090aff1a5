"""WARC archives of crawled pages in which repeated payloads are stored once.

Headers are grouped by payload digest to find each payload's original page, and every other
page with it becomes a revisit record that refers to the original. Archives are written by
Spark's text writer, which commits whole files to any storage: a record always ends in a line
feed, so a record without it is a line. Every record names the run's warcinfo id right after
its version line, which no payload can contain, and reading splits the files there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.sources.tables import work_dir

_SALTS = 16


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of ``payload`` in upper-case base32, as WARC digests are written."""
    sha = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(run: str, page: Column, digest: Column) -> Column:
    return F.regexp_replace(F.md5(F.concat_ws("|", F.lit(run), page.cast("string"), digest)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def _start(run: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{run}>\r\n"


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Name for each page the one whose record its payload goes to.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    page_id is the original; ``refers_to`` is its id on the others and null on all the rest. A
    null ``html`` is an empty payload. Rows that repeat a page_id and its payload are all
    originals, as are pages with equal payloads of which none has an id.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("payload").cast("binary")), "bytes": F.octet_length("payload").cast("long")})
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(_SALTS)).cast("int"))
    headers = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    originals = headers.where("n > 1 and original is not null").select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    refers = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    return rows.join(originals, ["digest", "salt"], "left").select("page_id", "url", "payload", "digest", "bytes", refers.alias("refers_to"))


def write_archives(pages: DataFrame, path: str, run: str, date: str) -> None:
    """Write a gzip-compressed WARC/1.1 record for each page to files under ``path``.

    ``run`` is a UUID new to this crawl; ``date`` (ISO 8601, UTC) stamps the fresh headers.
    """
    page = resolve_revisits(pages)
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    target = F.coalesce(F.regexp_replace("url", r"[\x00-\x20]+", "%20"), F.lit("urn:page:unknown"))
    record = F.concat(
        F.lit(f"{_start(run)}WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:uuid:"), _record_id(run, F.col("page_id"), F.col("digest")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), target,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.coalesce(F.concat(F.lit("\r\nPage-ID: "), F.col("page_id")), F.lit("")),
        F.coalesce(
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:uuid:"),
                _record_id(run, F.col("refers_to"), F.col("digest")), F.lit(">\r\nRefers-To-Page-ID: "), F.col("refers_to"),
            ),
            F.lit(""),
        ),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"),
        block, F.lit("\r\n\r"),
    )
    page.select(record.alias("value")).write.option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str, run: str) -> DataFrame:
    """The records of the archives under ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` (both of
    the full payload, on revisits too), ``refers_to`` and ``payload`` (null on revisits).
    """
    lines = spark.read.option("lineSep", _start(run)).text(path).where("value <> ''")
    parts = F.split("value", "\r\n\r\n", 3)
    rows = lines.select(parts[0].alias("warc"), parts[1].alias("http"), parts[2].alias("rest"))

    def field(source: str, name: str) -> Column:
        return F.nullif(F.regexp_extract(source, f"(?:^|\n){name}: ([^\r]*)", 1), F.lit(""))

    kind = field("warc", "WARC-Type")
    payload = F.when(kind == "response", F.expr("substring(rest, 1, length(rest) - 4)"))
    return rows.select(
        field("warc", "Page-ID").cast("long").alias("page_id"),
        field("warc", "WARC-Target-URI").alias("url"),
        kind.alias("record_type"),
        F.coalesce(F.octet_length(payload).cast("long"), field("http", "Content-Length").cast("long")).alias("payload_bytes"),
        F.coalesce(base32_sha1(payload.cast("binary")), F.substring(field("warc", "WARC-Payload-Digest"), 6, 32)).alias("payload_digest"),
        field("warc", "Refers-To-Page-ID").cast("long").alias("refers_to"),
        payload.alias("payload"),
    )


def archive_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then list from the archives what was stored for each."""
    run, path = str(uuid.uuid4()), work_dir(spark, "archives")
    date = spark.sql("select date_format(to_utc_timestamp(now(), current_timezone()), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), path, run, date)
    return read_archives(spark, path, run).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
