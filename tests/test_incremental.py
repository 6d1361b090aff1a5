"""Incremental upkeep equals a full build, whatever the batches and restarts."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from spendstar.operators.marts import build_mart_frames
from spendstar.plans.incremental import IncrementalMarts, merge_campaign_days, run_incremental, sync_boundaries
from spendstar.sources.raw import read_raw_tables

from .compare import assert_same_rows
from .conftest import data_dir
from .fixtures import golden_rows, raw_frames

KEYS = ["campaign_sk", "date_sk", "platform_sk", "total_ad_cost", "number_of_records"]
DIM = ["campaign_sk", "campaign_id", "campaign_name", "platform"]


def test_incremental_equals_full_build_after_a_restart(spark):
    raws = read_raw_tables(spark, data_dir("odd"))
    full = build_mart_frames(spark, raws, datetime(2026, 1, 2, tzinfo=timezone.utc))
    state_dir = tempfile.mkdtemp(prefix="incremental-")
    points = sync_boundaries(raws, 5)
    first = IncrementalMarts(spark, state_dir)
    for p in points[:2]:
        assert first.apply(raws, p)
    assert not first.apply(raws, points[1])  # nothing new up to an already processed point
    # A new process resumes from the committed progress log.
    resumed = IncrementalMarts(spark, state_dir)
    assert resumed.progress()["version"] == 2
    for p in points[2:]:
        resumed.apply(raws, p)
    fact = resumed.fct_campaign_performance(resumed.dim_dates())
    assert_same_rows(fact.select(KEYS).collect(), full.fct_campaign_performance.select(KEYS).collect(), "fact")
    assert_same_rows(resumed.dim_campaigns().select(DIM).collect(), full.dim_campaigns.select(DIM).collect(), "dim")


def test_run_incremental_publishes_tables(spark):
    raws = read_raw_tables(spark, data_dir("sf0.001"))
    marts = run_incremental(spark, raws, tempfile.mkdtemp(prefix="incremental-"), batches=3, database="incremental_test")
    full = build_mart_frames(spark, raws, datetime(2026, 1, 2, tzinfo=timezone.utc))
    stored = spark.table("incremental_test.fct_campaign_performance")
    assert_same_rows(stored.select(KEYS).collect(), full.fct_campaign_performance.select(KEYS).collect(), "stored fact")
    assert marts.progress()["version"] == 3


def test_incremental_keeps_the_fact_types(spark):
    raws = read_raw_tables(spark, data_dir("sf0.001"))
    marts = run_incremental(spark, raws, tempfile.mkdtemp(prefix="incremental-"), batches=3)
    fact = marts.fct_campaign_performance(marts.dim_dates())
    full = build_mart_frames(spark, raws, datetime(2026, 1, 2, tzinfo=timezone.utc)).fct_campaign_performance
    assert fact.dtypes == full.dtypes


def test_rows_of_a_lagging_loader_are_counted_and_a_stopped_run_is_published(spark):
    rows = golden_rows()
    late = {**rows, "raw_tiktok_ads": rows["raw_tiktok_ads"][:1]}
    state_dir = tempfile.mkdtemp(prefix="incremental-")
    stopped = IncrementalMarts(spark, state_dir, "lagging_test")
    # The other tables are merged up to the second day, one row of this one up to the first.
    assert stopped.apply(raw_frames(spark, late), datetime(2023, 10, 9, tzinfo=timezone.utc))
    assert not stopped.is_published()
    run_incremental(spark, raw_frames(spark, late), state_dir, batches=2, database="lagging_test")
    assert spark.table("lagging_test.fct_campaign_performance").count() == 17
    rest = [r for r in rows["raw_tiktok_ads"] if r[1] > rows["raw_tiktok_ads"][0][1]]
    landed = late["raw_tiktok_ads"] + rest
    run_incremental(spark, raw_frames(spark, {**rows, "raw_tiktok_ads": landed}), state_dir, batches=2, database="lagging_test")
    assert spark.table("lagging_test.fct_campaign_performance").count() == 17 + len(rest)


def _spend(spark, database: str) -> int:
    return spark.table(f"{database}.fct_campaign_performance").agg({"number_of_records": "sum"}).first()[0]


def test_rows_that_land_with_the_last_sync_time_are_counted_once(spark):
    rows = golden_rows()
    # All rows landed at one time, and each was delivered twice.
    same_time = {t: [(i, datetime(2023, 10, 2), p) for i, _, p in r] * 2 for t, r in rows.items()}
    state_dir = tempfile.mkdtemp(prefix="incremental-")
    for n in (5, 9, 9, 16):
        landed = {t: r[:n] for t, r in same_time.items()}
        run_incremental(spark, raw_frames(spark, landed), state_dir, batches=2, database="same_time_test")
        assert _spend(spark, "same_time_test") == 3 * n


def test_a_replaced_source_is_read_again(spark):
    rows, state_dir = golden_rows(), tempfile.mkdtemp(prefix="incremental-")
    run_incremental(spark, raw_frames(spark, rows), state_dir, batches=2, database="replaced_test")
    for replaced in ({**rows, "raw_google_ads": rows["raw_google_ads"][:3]}, {t: r[2:6] for t, r in rows.items()}, rows):
        run_incremental(spark, raw_frames(spark, replaced), state_dir, batches=2, database="replaced_test")
        assert _spend(spark, "replaced_test") == sum(map(len, replaced.values()))


def test_sources_that_share_tables_replace_each_other(spark):
    rows = golden_rows()
    other = {t: r[:2] for t, r in rows.items()}
    dirs = [tempfile.mkdtemp(prefix="incremental-") for _ in range(2)]
    for source, state_dir in ((rows, dirs[0]), (other, dirs[1]), (rows, dirs[0])):
        run_incremental(spark, raw_frames(spark, source), state_dir, batches=2, database="shared_test")
        assert _spend(spark, "shared_test") == sum(map(len, source.values()))


def test_a_batch_rewrites_only_the_months_it_touches(spark):
    raws = read_raw_tables(spark, data_dir("odd"))
    marts = IncrementalMarts(spark, tempfile.mkdtemp(prefix="incremental-"))
    marts.apply(raws, datetime(2025, 6, 1, tzinfo=timezone.utc))
    before = marts.store.parts("campaign_days")
    marts.apply(raws, datetime(2025, 6, 3, tzinfo=timezone.utc))
    after = marts.store.parts("campaign_days")
    assert after["2025-06"] != before.get("2025-06") and after["2024-02"] == before["2024-02"]


def test_a_batch_is_merged_with_one_shuffle(spark):
    raws = raw_frames(spark, golden_rows())
    marts = IncrementalMarts(spark, tempfile.mkdtemp(prefix="incremental-"))
    marts.apply(raws, datetime(2026, 1, 1, tzinfo=timezone.utc))
    stored = marts.store.read("campaign_days")
    merged = merge_campaign_days(stored, stored)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange ") == 1
    once, twice = (df.agg({"number_of_records": "sum", "*": "count"}).first().asDict() for df in (stored, merged))
    assert twice == {**once, "sum(number_of_records)": 2 * once["sum(number_of_records)"]}
