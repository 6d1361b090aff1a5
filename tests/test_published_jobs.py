"""Jobs leave behind the views and tables that they promise, and read values exactly."""

from __future__ import annotations

from datetime import datetime

import pytest

from spendstar.operators.marts import stage_all
from spendstar.plans import jobs

from .conftest import data_dir
from .fixtures import golden_rows, raw_frames


def test_staging_views_are_published(spark):
    for name in ("stg_google_ads", "stg_facebook_ads", "stg_tiktok_ads"):
        rows = getattr(jobs, name)(spark, data_dir("sf0.001"))
        assert spark.table(name).count() == rows.count()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.dim_campaigns, "spend_marts.dim_campaigns"),
        (jobs.dim_dates_iso, "spend_marts.dim_dates"),
        (jobs.fct_campaign_performance, "spend_marts.fct_campaign_performance"),
        (jobs.validate_raw_payloads, "spend_landing.rejected_payloads"),
    ],
)
def test_tables_are_written_and_replaced(spark, job, table):
    job(spark, data_dir("sf0.001"))
    rows = job(spark, data_dir("sf0.001")).count()
    assert rows > 0 and spark.table(table).count() == rows


def test_numbers_as_text_ids_and_dates_with_a_line_feed(spark):
    # Made-up payloads with odd values.
    odd = ['{"camp_id": 1e20}', '{"camp_id": "1E20"}', '{"camp_id": 17}', '{"camp_id": "a", "stat_time": "2024-05-01\\n"}']
    rows = {**golden_rows(), "raw_tiktok_ads": [(i, datetime(2024, 5, 1), p) for i, p in enumerate(odd)]}
    got = stage_all(raw_frames(spark, rows))["stg_tiktok_ads"].orderBy("raw_id").collect()
    assert [r["campaign_id"] for r in got] == ["1" + "0" * 20, "1E20", "17", "a"]
    assert got[3]["ad_date"] is None
