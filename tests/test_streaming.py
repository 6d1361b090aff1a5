"""Streaming jobs give the batch answer, also when files arrive in several batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from spendstar.operators.monitoring import validate_raw_payloads
from spendstar.operators.marts import stage_all
from spendstar.operators.unions import staged_union
from spendstar.sources.raw import read_raw_tables
from spendstar.streaming.jobs import (
    read_platform_daily_spend,
    read_raw_quarantine,
    run_folder,
    start_platform_daily_spend,
    start_raw_quarantine,
)

from .compare import assert_same_rows
from .conftest import data_dir


def _land(spark, root: str, half: int) -> None:
    """Add every other row of each raw table to ``root``, as further part files."""
    for table, df in read_raw_tables(spark, data_dir("odd")).items():
        rows = df.where(F.coalesce(F.col("id"), F.lit(0)) % 2 == half)
        rows.repartition(2).write.mode("append").parquet(os.path.join(root, f"{table}.parquet"))


def _batch_spend(spark, source: str):
    staged = staged_union(*stage_all(read_raw_tables(spark, source)).values())
    return (
        staged.groupBy("platform", "ad_date")
        .agg(F.sum("ad_cost").alias("total_ad_cost"), F.count(F.lit(1)).alias("number_of_records"))
        .where(F.col("ad_date").isNotNull())
    )


def test_streaming_spend_goes_on_where_the_last_run_ended(spark):
    source, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    for half in (0, 1):
        _land(spark, source, half)
        start_platform_daily_spend(spark, source, f"{work}/sink", f"{work}/ck", max_files_per_trigger=1).awaitTermination()
        got = read_platform_daily_spend(spark, f"{work}/sink")
        assert_same_rows(got.collect(), _batch_spend(spark, source).collect(), f"streaming spend after landing {half + 1}")


def test_a_replaced_table_is_streamed_anew(spark):
    source, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    folders = []
    for halves, mode in (((0,), "append"), ((1,), "append"), ((1,), "overwrite")):
        for table, df in read_raw_tables(spark, data_dir("odd")).items():
            rows = df.where((F.coalesce(F.col("id"), F.lit(0)) % 2).isin(*halves))
            rows.coalesce(1).write.mode(mode).parquet(os.path.join(source, f"{table}.parquet"))
        folders.append(run_folder(spark, source, work))
        start_platform_daily_spend(spark, source, f"{folders[-1]}/sink", f"{folders[-1]}/ck").awaitTermination()
        got = read_platform_daily_spend(spark, f"{folders[-1]}/sink")
        assert_same_rows(got.collect(), _batch_spend(spark, source).collect(), f"streaming spend after {mode}")
    assert folders[0] == folders[1] != folders[2]


def test_streams_read_single_files(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    start_platform_daily_spend(spark, data_dir("odd"), f"{work}/sink", f"{work}/ck").awaitTermination()
    got = read_platform_daily_spend(spark, f"{work}/sink")
    assert_same_rows(got.collect(), _batch_spend(spark, data_dir("odd")).collect(), "streaming spend")


def test_spend_is_added_up_in_all_partitions(spark):
    work, tracker = tempfile.mkdtemp(prefix="stream-"), spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    query = start_platform_daily_spend(spark, data_dir("odd"), f"{work}/sink", f"{work}/ck")
    query.awaitTermination()
    jobs = {*tracker.getJobIdsForGroup(), *tracker.getJobIdsForGroup(str(query.runId))} - before
    tasks = [tracker.getStageInfo(s).numTasks for j in jobs for s in tracker.getJobInfo(j).stageIds]
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in tasks


def test_a_missing_table_is_an_error(spark):
    empty = tempfile.mkdtemp(prefix="landing-")
    with pytest.raises(AnalysisException):
        start_raw_quarantine(spark, empty, f"{empty}/sink", f"{empty}/ck")


def test_streaming_quarantine_equals_batch_validation(spark):
    source, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    for half in (0, 1):
        _land(spark, source, half)
        start_raw_quarantine(spark, source, f"{work}/sink", f"{work}/ck", max_files_per_trigger=2).awaitTermination()
        expected = validate_raw_payloads(read_raw_tables(spark, source))
        assert_same_rows(read_raw_quarantine(spark, f"{work}/sink").collect(), expected.collect(), "quarantine")
