"""Each staging, mart and dashboard job agrees with its reference SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from spendstar.plans import jobs
from spendstar.plans import reference_sql as R
from spendstar.platforms import PLATFORMS

from .compare import assert_same_rows
from .conftest import data_dir

CASES = {
    "stg_google_ads": (jobs.stg_google_ads, R.STG_GOOGLE_ADS_SQL),
    "stg_facebook_ads": (jobs.stg_facebook_ads, R.STG_FACEBOOK_ADS_SQL),
    "stg_tiktok_ads": (jobs.stg_tiktok_ads, R.STG_TIKTOK_ADS_SQL),
    "int_all_ads_campaigns": (jobs.int_all_ads_campaigns, R.INT_ALL_ADS_CAMPAIGNS_SQL),
    "int_all_campaign_costs": (jobs.int_all_campaign_costs_job, R.INT_ALL_CAMPAIGN_COSTS_SQL),
    "dim_campaigns": (jobs.dim_campaigns, R.DIM_CAMPAIGNS_SQL),
    "dim_platforms": (jobs.dim_platforms, R.DIM_PLATFORMS_SQL),
    "dim_dates": (jobs.dim_dates_iso, R.DIM_DATES_SQL),
    "dim_dates_sunday0": (jobs.dim_dates_sunday0, R.DIM_DATES_SUNDAY0_SQL),
    "fct_campaign_performance": (jobs.fct_campaign_performance, R.FCT_CAMPAIGN_PERFORMANCE_SQL),
    "spend_by_platform_day": (jobs.spend_by_platform_day, R.SPEND_BY_PLATFORM_DAY_SQL),
    "spend_by_platform": (jobs.spend_by_platform, R.SPEND_BY_PLATFORM_SQL),
    "spend_by_campaign": (jobs.spend_by_campaign, R.SPEND_BY_CAMPAIGN_SQL),
    "spend_by_month": (jobs.spend_by_month, R.SPEND_BY_MONTH_SQL),
    "spend_by_week": (jobs.spend_by_week, R.SPEND_BY_WEEK_SQL),
    "spend_by_day_of_week": (jobs.spend_by_day_of_week, R.SPEND_BY_DAY_OF_WEEK_SQL),
    "spend_weekend_vs_weekday": (jobs.spend_weekend_vs_weekday, R.SPEND_WEEKEND_VS_WEEKDAY_SQL),
    "top_campaigns_by_platform": (jobs.top_campaigns_by_platform, R.TOP_CAMPAIGNS_BY_PLATFORM_SQL),
    "spend_by_campaign_month": (jobs.spend_by_campaign_month, R.SPEND_BY_CAMPAIGN_MONTH_SQL),
    "campaign_spend_in_period": (jobs.facebook_spend_late_2024, R.CAMPAIGN_SPEND_IN_PERIOD_SQL),
    "campaign_running_spend": (jobs.campaign_running_spend, R.CAMPAIGN_RUNNING_SPEND_SQL),
    "new_campaigns_by_month": (jobs.new_campaigns_by_month, R.NEW_CAMPAIGNS_BY_MONTH_SQL),
    "platform_spend_share_by_month": (jobs.platform_spend_share_by_month, R.PLATFORM_SPEND_SHARE_BY_MONTH_SQL),
    "platform_day_over_day_change": (jobs.platform_day_over_day_change, R.PLATFORM_DAY_OVER_DAY_CHANGE_SQL),
    "platform_rolling_7day_spend": (jobs.platform_rolling_7day_spend, R.PLATFORM_ROLLING_7DAY_SPEND_SQL),
    "campaign_spend_share_within_platform": (
        jobs.campaign_spend_share_within_platform,
        R.CAMPAIGN_SPEND_SHARE_WITHIN_PLATFORM_SQL,
    ),
    "spend_reconciliation": (jobs.spend_reconciliation, R.SPEND_RECONCILIATION_SQL),
    "calendar_dropped_rows": (jobs.calendar_dropped_rows, R.CALENDAR_DROPPED_ROWS_SQL),
    "campaigns_without_fact_spend": (jobs.campaigns_without_fact_spend, R.CAMPAIGNS_WITHOUT_FACT_SPEND_SQL),
    "sync_latency_by_platform": (jobs.sync_latency_by_platform, R.SYNC_LATENCY_BY_PLATFORM_SQL),
    "campaign_renames": (jobs.campaign_renames, R.CAMPAIGN_RENAMES_SQL),
    "campaign_name_history": (jobs.campaign_name_history, R.CAMPAIGN_NAME_HISTORY_SQL),
    "check_cross_platform_id_collisions": (
        jobs.check_cross_platform_id_collisions,
        R.CHECK_CROSS_PLATFORM_ID_COLLISIONS_SQL,
    ),
    "check_negative_costs": (jobs.check_negative_costs, R.CHECK_NEGATIVE_COSTS_SQL),
    "check_future_dates": (jobs.check_future_dates, R.CHECK_FUTURE_DATES_SQL),
    "check_raw_unique_id": (jobs.check_raw_unique_id, R.CHECK_RAW_UNIQUE_ID_SQL),
    "check_raw_redeliveries": (jobs.check_raw_redeliveries, R.CHECK_RAW_REDELIVERIES_SQL),
    "landing_volume_by_day": (jobs.landing_volume_by_day, R.LANDING_VOLUME_BY_DAY_SQL),
    "check_non_usd_currency": (jobs.check_non_usd_currency, R.CHECK_NON_USD_CURRENCY_SQL),
    "check_raw_not_null": (jobs.check_raw_not_null, R.CHECK_RAW_NOT_NULL_SQL),
    "check_staging_not_null": (jobs.check_staging_not_null, R.CHECK_STAGING_NOT_NULL_SQL),
    "check_staging_unique_raw_id": (jobs.check_staging_unique_raw_id, R.CHECK_STAGING_UNIQUE_RAW_ID_SQL),
    "check_staging_accepted_platform": (jobs.check_staging_accepted_platform, R.CHECK_STAGING_ACCEPTED_PLATFORM_SQL),
    "check_marts_not_null": (jobs.check_marts_not_null, R.CHECK_MARTS_NOT_NULL_SQL),
    "check_marts_unique": (jobs.check_marts_unique, R.CHECK_MARTS_UNIQUE_SQL),
    "check_marts_accepted_platforms": (jobs.check_marts_accepted_platforms, R.CHECK_MARTS_ACCEPTED_PLATFORMS_SQL),
    "check_fact_relationships": (jobs.check_fact_relationships, R.CHECK_FACT_RELATIONSHIPS_SQL),
    "check_fact_cost_not_null_proportion": (jobs.check_fact_cost_not_null_proportion, R.CHECK_FACT_COST_NOT_NULL_PROPORTION_SQL),
    "check_fact_recency": (jobs.check_fact_recency, R.CHECK_FACT_RECENCY_SQL),
    "check_fct_no_duplicates": (jobs.check_fct_no_duplicates, R.CHECK_FCT_NO_DUPLICATES_SQL),
    "check_fct_foreign_keys_integrity": (jobs.check_fct_foreign_keys_integrity, R.CHECK_FCT_FOREIGN_KEYS_INTEGRITY_SQL),
    "check_expected_platforms": (jobs.check_expected_platforms, R.CHECK_EXPECTED_PLATFORMS_SQL),
    "validate_raw_payloads": (jobs.validate_raw_payloads, R.VALIDATE_RAW_PAYLOADS_SQL),
    "check_payload_schema_drift": (jobs.check_payload_schema_drift, R.CHECK_PAYLOAD_SCHEMA_DRIFT_SQL),
    "check_source_freshness": (jobs.check_source_freshness, R.CHECK_SOURCE_FRESHNESS_SQL),
    "streaming_platform_daily_spend": (jobs.streaming_platform_daily_spend, R.STREAMING_PLATFORM_DAILY_SPEND_SQL),
    "streaming_raw_quarantine": (jobs.streaming_raw_quarantine, R.STREAMING_RAW_QUARANTINE_SQL),
    "build_marts": (jobs.build_marts, R.BUILD_MARTS_SQL),
    "quality_report": (jobs.quality_report, R.QUALITY_REPORT_SQL),
    "fct_campaign_performance_usd": (jobs.fct_campaign_performance_usd, R.FCT_CAMPAIGN_PERFORMANCE_USD_SQL),
    "deduplicate_raw_tables": (jobs.deduplicate_raw_tables, R.DEDUPLICATE_RAW_TABLES_SQL),
    "campaign_spend_spikes": (jobs.campaign_spend_spikes, R.CAMPAIGN_SPEND_SPIKES_SQL),
    "campaign_flights": (jobs.campaign_flights, R.CAMPAIGN_FLIGHTS_SQL),
    "spend_by_platform_month_reconciled": (jobs.spend_by_platform_month_reconciled, R.SPEND_BY_PLATFORM_MONTH_RECONCILED_SQL),
    "spend_restatement_by_month": (jobs.spend_restatement_by_month, R.SPEND_RESTATEMENT_BY_MONTH_SQL),
    "spend_by": (jobs.spend_by, R.SPEND_BY_SQL),
    "publish_marts_version": (jobs.publish_marts_version, R.PUBLISH_MARTS_VERSION_SQL),
    "backfill_fact_months": (jobs.backfill_fact_months, R.BACKFILL_FACT_MONTHS_SQL),
}


def _duck(scale: str):
    con = duckdb.connect()
    for table in (*[s.raw_table for s in PLATFORMS], "exchange_rates"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir(scale)}/{table}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    actual = job(spark, data_dir(scale))
    expected = _duck(scale).sql(sql)
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.fetchall(), f"{name} at {scale}")


@pytest.mark.parametrize("name", ["campaign_spend_share_within_platform", "campaign_name_history"])
def test_ordered_scans_match_at_larger_scale(spark, name):
    # Range-slice tagging must stay consistent when inputs come out of shuffles.
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir("sf0.1")).collect(), _duck("sf0.1").sql(sql).fetchall(), f"{name} at sf0.1")
