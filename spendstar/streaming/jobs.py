"""Continuously maintained results over the raw tables read as streams.

* :func:`start_platform_daily_spend`: spend per platform and spend date with no lateness
  limit. The aggregation state (one row per platform and date) lives in the query's
  checkpoint, so a row landing months late still updates its day, and a restarted query
  neither loses nor double-counts rows. Each micro-batch writes the complete, small
  result to its own ``epoch=<id>`` folder and then records that epoch in ``_latest``;
  readers follow the marker, so a reader never sees a half-written result and never
  lists all epochs.
* :func:`start_raw_quarantine`: appends every unreadable raw row, once per fault, to a
  Parquet quarantine table through the exactly-once file sink.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendstar.operators.monitoring import payload_faults
from spendstar.operators.staging import normalize
from spendstar.operators.unions import staged_union
from spendstar.platforms import PLATFORMS
from spendstar.sources.raw import RAW_SCHEMA, raw_stream
from spendstar.sources.tables import read_log


_FILE = "path string, changed timestamp"


def run_folder(spark: SparkSession, source_dir: str, base_dir: str) -> str:
    """The folder under ``base_dir`` in which a stream over the raw tables keeps its progress and results.

    The next run goes on in the same folder, unless a file listed by an earlier run is gone or was
    written anew. Then a raw table was replaced, and a new folder makes the stream read all of it.
    """
    tables = [f"{source_dir.rstrip('/')}/{s.raw_table}.parquet" for s in PLATFORMS]
    listed = [
        spark.read.schema(RAW_SCHEMA).parquet(t).select("_metadata.file_path", "_metadata.file_modification_time").distinct() for t in tables
    ]
    files = reduce(DataFrame.unionByName, listed).toDF("path", "changed")
    log = read_log(spark, "number bigint", f"{base_dir}/_runs")
    number = (log.agg(F.max("number")).first()[0] if log is not None else None) or 0
    if number:
        seen = spark.read.schema(_FILE).parquet(f"{base_dir}/run-{number}/_files")
        if seen.join(files, ["path", "changed"], "left_anti").isEmpty():
            files.join(seen, ["path", "changed"], "left_anti").write.mode("append").parquet(f"{base_dir}/run-{number}/_files")
            return f"{base_dir}/run-{number}"
    number += 1
    files.write.mode("append").parquet(f"{base_dir}/run-{number}/_files")
    spark.createDataFrame([(number,)], "number bigint").coalesce(1).write.mode("append").json(f"{base_dir}/_runs")
    return f"{base_dir}/run-{number}"


def start_platform_daily_spend(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming (platform, ad_date) spend aggregate."""
    staged = [normalize(raw_stream(spark, source_dir, s.raw_table, max_files_per_trigger), s) for s in PLATFORMS]
    spend = staged_union(*staged).groupBy("platform", "ad_date").agg(
        F.sum("ad_cost").alias("total_ad_cost"), F.count(F.lit(1)).alias("number_of_records")
    )
    sink = sink_dir.rstrip("/")

    def write_epoch(result: DataFrame, epoch_id: int) -> None:
        # The complete result is small (platforms x dates); rewriting one epoch's folder
        # on a retried micro-batch is idempotent. The marker moves only after the folder
        # is complete. Only finished rows meet in one task: coalesce(1) would have that task
        # keep the aggregation state of every partition too.
        result.where(F.col("ad_date").isNotNull()).repartition(1).write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")
        marker = result.sparkSession.createDataFrame([(epoch_id,)], "epoch bigint")
        marker.coalesce(1).write.mode("overwrite").json(f"{sink}/_latest")

    writer = spend.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(write_epoch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


SPEND_SCHEMA = "platform string, ad_date date, total_ad_cost decimal(20,2), number_of_records bigint"


def read_platform_daily_spend(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest complete result written by :func:`start_platform_daily_spend` (empty before the first)."""
    sink = sink_dir.rstrip("/")
    latest = read_log(spark, "epoch bigint", f"{sink}/_latest")
    newest = latest.first() if latest is not None else None
    if newest is None:
        return spark.createDataFrame([], SPEND_SCHEMA)
    return spark.read.parquet(f"{sink}/epoch={newest['epoch']}").select("platform", "ad_date", "total_ad_cost", "number_of_records")


def start_raw_quarantine(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending unreadable raw rows (one row per fault) to the quarantine at ``sink_dir``."""
    faults = [payload_faults(raw_stream(spark, source_dir, s.raw_table, max_files_per_trigger), s) for s in PLATFORMS]
    rows = reduce(DataFrame.unionByName, faults)
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_raw_quarantine(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The quarantine rows committed so far by :func:`start_raw_quarantine`."""
    return spark.read.parquet(sink_dir).select("source_table", "id", "synced_timestamp", "reason")
