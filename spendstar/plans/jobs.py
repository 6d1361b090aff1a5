"""Scheduled jobs: each reads the raw tables under a source folder and returns its result.

Every job takes ``(spark, source_dir)`` where ``source_dir`` holds
``raw_google_ads.parquet``, ``raw_facebook_ads.parquet`` and ``raw_tiktok_ads.parquet``,
builds what it needs with :mod:`spendstar.operators`, and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spendstar.operators import analytics as A
from spendstar.operators import checks as C
from spendstar.operators import currency, initiatives
from spendstar.operators import history as H
from spendstar.operators import monitoring as M
from spendstar.operators import suite as S
from spendstar.operators.marts import daily_campaign_spend, dim_dates
from spendstar.operators.unions import int_all_campaign_costs
from spendstar.plans import build as B
from spendstar.plans import catalog, published, versions
from spendstar.plans.context import BUILD_AS_OF, CHECKED_AT, load_inputs, load_marts
from spendstar.plans.incremental import run_incremental
from spendstar.sources.tables import materialize, publish_view, work_dir, write_table
from spendstar.sources.versions import VersionedTables
from spendstar.streaming import jobs as streaming


def _replace_table(df: DataFrame, database: str, name: str, *sort_by: str) -> DataFrame:
    """Replace the table in full and return a reader of what is stored."""
    df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return write_table(df, f"{database}.{name}", sort_by)


def _state_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """The folder in which a job keeps its progress over one source, found again by its next run."""
    return work_dir(spark, job, hashlib.md5(source_dir.rstrip("/").encode()).hexdigest())


# -- staging and unions ------------------------------------------------------------------


def stg_google_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Google Ads staging: typed campaign id (whole number), name, cost and date per raw row."""
    return publish_view(load_inputs(spark, source_dir).staged["stg_google_ads"], "stg_google_ads")


def stg_facebook_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facebook Ads staging: text campaign id, name, cost and date per raw row."""
    return publish_view(load_inputs(spark, source_dir).staged["stg_facebook_ads"], "stg_facebook_ads")


def stg_tiktok_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """TikTok Ads staging: text campaign id, name, cost and date per raw row."""
    return publish_view(load_inputs(spark, source_dir).staged["stg_tiktok_ads"], "stg_tiktok_ads")


def int_all_ads_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """All staged rows of the three platforms with text ids and the platform-aware campaign key."""
    return load_inputs(spark, source_dir).ads()


def int_all_campaign_costs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The second union, keyed platform-first and NULL for NULL ids; it does not join to the marts."""
    return int_all_campaign_costs(*load_inputs(spark, source_dir).staged.values())


# -- marts -----------------------------------------------------------------------------


def dim_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per campaign key with its latest synced name."""
    return _replace_table(load_marts(spark, source_dir).dim_campaigns, MARTS_DATABASE, "dim_campaigns", "campaign_sk")


def dim_platforms(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three known platforms with their keys and descriptions."""
    return load_marts(spark, source_dir).dim_platforms


def dim_dates_iso(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 730-day calendar from the earliest spend date, Monday-first weekdays."""
    return _replace_table(load_marts(spark, source_dir).dim_dates, MARTS_DATABASE, "dim_dates", "full_date")


def dim_dates_sunday0(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar under the Sunday = 0 reading, with three-letter day names and Saturday-only weekends."""
    inputs = load_inputs(spark, source_dir)
    return dim_dates(daily_campaign_spend(inputs.union()), BUILD_AS_OF, convention="sunday0")


def fct_campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summed cost and record count per campaign, calendar day and platform."""
    fact = load_marts(spark, source_dir).fct_campaign_performance
    return _replace_table(fact, MARTS_DATABASE, "fct_campaign_performance", "campaign_sk", "date_sk")


# -- dashboards ------------------------------------------------------------------------


def spend_by_platform_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per platform and calendar day: the headline dashboard series."""
    m = load_marts(spark, source_dir)
    return A.spend_by_platform_day(m.fct_campaign_performance, m.dim_dates, m.dim_platforms)


def spend_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total spend, campaigns, active days and records per platform."""
    m = load_marts(spark, source_dir)
    return A.spend_by_platform(m.fct_campaign_performance, m.dim_platforms)


def spend_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime spend per campaign with its current name and platform."""
    m = load_marts(spark, source_dir)
    return A.spend_by_campaign(m.fct_campaign_performance, m.dim_dates, m.dim_campaigns)


def spend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly spend, campaigns and records per platform."""
    m = load_marts(spark, source_dir)
    return A.spend_by_month(m.fct_campaign_performance, m.dim_dates, m.dim_platforms)


def spend_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly spend per platform by calendar year and ISO week."""
    m = load_marts(spark, source_dir)
    return A.spend_by_week(m.fct_campaign_performance, m.dim_dates, m.dim_platforms)


def spend_by_day_of_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per weekday and platform with the average per day of spend."""
    m = load_marts(spark, source_dir)
    return A.spend_by_day_of_week(m.fct_campaign_performance, m.dim_dates, m.dim_platforms)


def spend_weekend_vs_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average daily spend on weekends against weekdays, per platform."""
    m = load_marts(spark, source_dir)
    return A.spend_weekend_vs_weekday(m.fct_campaign_performance, m.dim_dates, m.dim_platforms)


def top_campaigns_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-spending campaigns of each platform."""
    m = load_marts(spark, source_dir)
    by_campaign = A.spend_by_campaign(m.fct_campaign_performance, m.dim_dates, m.dim_campaigns)
    return A.top_campaigns_by_platform(by_campaign, k=10)


def platform_spend_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each platform's share of each month's spend."""
    m = load_marts(spark, source_dir)
    return A.platform_spend_share_by_month(A.spend_by_month(m.fct_campaign_performance, m.dim_dates, m.dim_platforms))


def platform_day_over_day_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-over-day change of each platform's spend."""
    m = load_marts(spark, source_dir)
    by_day = A.spend_by_platform_day(m.fct_campaign_performance, m.dim_dates, m.dim_platforms)
    return A.platform_day_over_day_change(by_day)


def platform_rolling_7day_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day rolling spend per platform over every calendar day."""
    m = load_marts(spark, source_dir)
    by_day = A.spend_by_platform_day(m.fct_campaign_performance, m.dim_dates, m.dim_platforms)
    return A.platform_rolling_7day_spend(m.dim_dates, by_day)


def campaign_spend_share_within_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each campaign's share of its platform's spend, with the running share down the ranking."""
    m = load_marts(spark, source_dir)
    by_campaign = A.spend_by_campaign(m.fct_campaign_performance, m.dim_dates, m.dim_campaigns)
    return A.campaign_spend_share_within_platform(by_campaign)


def facebook_spend_late_2024(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facebook Ads spend per campaign from 2024-11-01 to 2024-12-31."""
    m = load_marts(spark, source_dir)
    return A.campaign_spend_in_period(
        m.fct_campaign_performance,
        m.dim_dates,
        m.dim_platforms,
        m.dim_campaigns,
        platform="Facebook Ads",
        start=date(2024, 11, 1),
        end=date(2024, 12, 31),
    )


def spend_by_campaign_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly spend, active days and records per campaign."""
    m = load_marts(spark, source_dir)
    return A.spend_by_campaign_month(m.fct_campaign_performance, m.dim_dates)


def new_campaigns_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns whose first spend day falls in each month, and their spend that month."""
    m = load_marts(spark, source_dir)
    return A.new_campaigns_by_month(m.fct_campaign_performance, m.dim_dates, m.dim_platforms)


def campaign_running_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative spend of each campaign through each of its spend days."""
    m = load_marts(spark, source_dir)
    return A.campaign_running_spend(m.fct_campaign_performance, m.dim_dates)


def campaign_spend_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign days that cost over three times the mean of the campaign's last four weeks."""
    m = load_marts(spark, source_dir)
    return A.campaign_spend_spikes(m.fct_campaign_performance, m.dim_dates, m.dim_campaigns)


def campaign_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each campaign's runs of spend days between pauses of over a week."""
    m = load_marts(spark, source_dir)
    return A.campaign_flights(m.fct_campaign_performance, m.dim_dates, m.dim_campaigns)


def cross_platform_campaign_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend of campaigns that share a name, on each platform and in all."""
    return initiatives.cross_platform_campaign_spend(spend_by_campaign(spark, source_dir))


def spend_by(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend by campaign name on weekends and weekdays, answered from marts published from the source."""
    build_marts(spark, source_dir)
    return published.spend_by(spark, MARTS_DATABASE, ["campaign_name", "is_weekend"])


def fct_campaign_performance_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spend fact with costs in other currencies converted to dollars at the rate of their day."""
    inputs = load_inputs(spark, source_dir)
    m = load_marts(spark, source_dir, inputs=inputs)
    rates = spark.read.parquet(f"{source_dir.rstrip('/')}/exchange_rates.parquet")
    fact = currency.fct_campaign_performance_usd(inputs.raws, rates, m.dim_dates, m.dim_platforms)
    return _replace_table(fact, MARTS_DATABASE, "fct_campaign_performance_usd", "campaign_sk", "date_sk")


def approx_campaign_day_cost_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily campaign spend per platform."""
    m = load_marts(spark, source_dir)
    return A.approx_campaign_day_cost_quantiles(m.fct_campaign_performance, m.dim_platforms)


def preview_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten unordered rows of the spend fact, for eyeballing the mart."""
    return A.preview_table(load_marts(spark, source_dir).fct_campaign_performance, 10)


# -- declared data checks --------------------------------------------------------------


def check_raw_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Envelope columns of the raw tables that hold NULLs, with counts."""
    return S.raw_not_null(load_inputs(spark, source_dir).raws)


def check_raw_unique_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loader ids delivered more than once, per raw table."""
    return S.raw_unique_id(load_inputs(spark, source_dir).raws)


def check_staging_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging columns that hold NULLs, with counts."""
    return S.staging_not_null(load_inputs(spark, source_dir).staged)


def check_staging_unique_raw_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ids staged more than once, per staging view."""
    return S.staging_unique_raw_id(load_inputs(spark, source_dir).staged)


def check_staging_accepted_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform values other than a staging view's own."""
    return S.staging_accepted_platform(load_inputs(spark, source_dir).staged)


def check_negative_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging views with costs below zero, and how many."""
    return C.check_negative_costs(load_inputs(spark, source_dir).staged)


def check_future_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging views with spend dates after the build day, the latest and how many."""
    return C.check_future_dates(load_inputs(spark, source_dir).staged, BUILD_AS_OF)


def check_marts_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-audit mart columns that hold NULLs, with counts."""
    return S.marts_not_null(load_marts(spark, source_dir))


def check_marts_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension key values held by more than one row."""
    return S.marts_unique(load_marts(spark, source_dir))


def check_marts_accepted_platforms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign platforms or platform names outside the three known platforms."""
    return S.marts_accepted_platforms(load_marts(spark, source_dir))


def check_fact_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys without a row in their dimension."""
    return S.fact_relationships(load_marts(spark, source_dir))


def check_fact_cost_not_null_proportion(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of fact rows with a cost, when it is below 99%."""
    return S.fact_cost_not_null_proportion(load_marts(spark, source_dir))


def check_fact_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """A warning row when the fact's newest update is older than a week at check time."""
    return S.fact_recency(load_marts(spark, source_dir), CHECKED_AT)


def check_fct_no_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact key triples that occur more than once."""
    return S.fct_no_duplicates(load_marts(spark, source_dir))


def check_fct_foreign_keys_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The count of fact rows with a key NOT IN its dimension, when positive."""
    return S.fct_foreign_keys_integrity(load_marts(spark, source_dir))


def check_expected_platforms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known platforms missing from dim_platforms, and names there that are not known."""
    return S.expected_platforms(load_marts(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 77 declared checks over raw tables, staging and marts, one status row each."""
    inputs = load_inputs(spark, source_dir)
    marts = load_marts(spark, source_dir, inputs=inputs)
    return S.quality_report(inputs.raws, inputs.staged, marts, BUILD_AS_OF, CHECKED_AT)


# -- ingestion monitoring and reconciliation -------------------------------------------


def validate_raw_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row a strict build would reject, once per reason."""
    faults = M.validate_raw_payloads(load_inputs(spark, source_dir).raws)
    return _replace_table(faults, LANDING_DATABASE, "rejected_payloads", "source_table", "id")


def landing_volume_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows landed per raw table and day, with NULL and unparseable payloads and distinct ids."""
    return M.landing_volume_by_day(load_inputs(spark, source_dir).raws)


def check_raw_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids landed more than once, telling exact copies from changed replays."""
    return M.raw_redeliveries(load_inputs(spark, source_dir).raws)


def check_payload_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level payload fields per raw table, flagging unexpected and missing ones."""
    return M.payload_schema_drift(load_inputs(spark, source_dir).raws)


def check_source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest landing and spend date per raw table, and whether landing has stalled."""
    return M.source_freshness(load_inputs(spark, source_dir).staged, BUILD_AS_OF)


def sync_latency_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many days after their spend date rows land, per platform."""
    return M.sync_latency_by_platform(load_inputs(spark, source_dir).union())


def check_cross_platform_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign ids used on more than one platform."""
    return M.cross_platform_id_collisions(load_marts(spark, source_dir).dim_campaigns)


def spend_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged spend against spend in the fact, and what the calendar cut dropped, per platform."""
    m = load_marts(spark, source_dir)
    return M.spend_reconciliation(m.daily, m.dim_dates)


def spend_by_platform_month_reconciled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend in the fact and spend that the calendar cut dropped, per platform and month."""
    m = load_marts(spark, source_dir)
    return M.monthly_reconciliation(m.daily, m.dim_dates)


def spend_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How complete each month's spend was after each month in which reports landed."""
    landed = materialize(M.landed_spend(load_inputs(spark, source_dir).union()), "landed_spend")
    return M.spend_restatement_by_month(landed, dim_dates(landed, BUILD_AS_OF))


def calendar_dropped_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged row the fact drops, with the reason."""
    inputs = load_inputs(spark, source_dir)
    m = load_marts(spark, source_dir, inputs=inputs)
    return M.calendar_dropped_rows(inputs.ads(), m.dim_dates)


def campaigns_without_fact_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns with no fact row, with their staged rows and cost."""
    m = load_marts(spark, source_dir)
    return M.campaigns_without_fact_spend(m.dim_campaigns, m.fct_campaign_performance, m.daily)


def approx_active_campaigns_by_platform_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct campaigns and exact rows per platform and spend day."""
    return M.approx_active_campaigns_by_platform_day(load_inputs(spark, source_dir).union())


# -- campaign names --------------------------------------------------------------------


def campaign_renames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns seen under several names, with the first and latest."""
    return H.campaign_renames(load_inputs(spark, source_dir).ads())


def campaign_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 versions of campaign names in sync order."""
    return H.campaign_name_history(load_inputs(spark, source_dir).ads())


# -- publishing ------------------------------------------------------------------------

MARTS_DATABASE = "spend_marts"
LANDING_DATABASE = "spend_landing"
CLEAN_DATABASE = "spend_clean"
# Where the catalog build finds the loader's tables, and where it publishes.
CATALOG_SOURCE = "raw_marketing"
CATALOG_TARGET = "analytics_dev"


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staging views and replace the four mart tables; one row per relation with its row count."""
    return B.build_marts(spark, load_inputs(spark, source_dir).raws, BUILD_AS_OF, MARTS_DATABASE)


def build_marts_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily build that fails, replacing nothing, on any unreadable payload value."""
    return B.build_marts(spark, load_inputs(spark, source_dir).raws, BUILD_AS_OF, MARTS_DATABASE, strict=True)


def build_and_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, run the 77 checks, and publish only relations whose upstream error checks pass."""
    return B.build_and_test(spark, load_inputs(spark, source_dir).raws, BUILD_AS_OF, CHECKED_AT, MARTS_DATABASE)


def land_raw_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw tables with parsed VARIANT payloads, quarantining unparseable ones."""
    return B.land_raw_ads(spark, load_inputs(spark, source_dir).raws, LANDING_DATABASE)


def deduplicate_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the raw tables with one row per loader id, and the superseded deliveries apart."""
    return B.deduplicate_raw_tables(spark, load_inputs(spark, source_dir).raws, CLEAN_DATABASE)


def build_marts_in_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily build over catalog tables; one row per relation as a later session finds it."""
    catalog.register_raw_tables(spark, source_dir, CATALOG_SOURCE)
    return catalog.build_marts_in_catalog(spark, CATALOG_SOURCE, CATALOG_TARGET, BUILD_AS_OF)


def publish_marts_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the builds of two successive days as versions, and list what the second changed in the fact."""
    store = VersionedTables(spark, _state_dir(spark, "marts_versions", source_dir))
    raws = load_inputs(spark, source_dir).raws
    before, after = (versions.publish_marts(store, raws, day) for day in (BUILD_AS_OF - timedelta(days=1), BUILD_AS_OF))
    return versions.changed_spend(store.read(versions.FACT, before), store.read(versions.FACT, after))


def backfill_fact_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact published in mid-2025, with two months rebuilt from all that has landed since."""
    store = VersionedTables(spark, _state_dir(spark, "backfilled_marts", source_dir))
    raws = load_inputs(spark, source_dir).raws
    versions.publish_marts(store, raws, datetime(2025, 7, 1))
    fact = versions.backfill_months(store, raws, ["2024-11", "2025-03"], BUILD_AS_OF)
    return fact.select(*versions.FACT_KEYS, "total_ad_cost", "number_of_records")


# -- incremental and streaming upkeep --------------------------------------------------


def _incremental(spark: SparkSession, source_dir: str):
    return run_incremental(spark, load_inputs(spark, source_dir).raws, _state_dir(spark, "incremental_state", source_dir), 3, MARTS_DATABASE)


def incremental_fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact kept current from sync-time batches, re-summing only touched campaign days."""
    marts = _incremental(spark, source_dir)
    return marts.fct_campaign_performance(marts.dim_dates())


def incremental_dim_campaigns_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The campaign dimension kept current from sync-time batches."""
    return _incremental(spark, source_dir).dim_campaigns()


def streaming_platform_daily_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per platform and spend date maintained by a streaming query over the raw tables."""
    base = streaming.run_folder(spark, source_dir, _state_dir(spark, "platform_daily_spend_stream", source_dir))
    streaming.start_platform_daily_spend(spark, source_dir, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
    return streaming.read_platform_daily_spend(spark, f"{base}/sink")


def streaming_raw_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unreadable raw rows routed by a streaming query to a quarantine table."""
    base = streaming.run_folder(spark, source_dir, _state_dir(spark, "raw_quarantine_stream", source_dir))
    streaming.start_raw_quarantine(spark, source_dir, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
    return streaming.read_raw_quarantine(spark, f"{base}/sink")


def check_non_usd_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows declaring a currency other than USD, whose costs the marts add up as USD."""
    return M.non_usd_costs(load_inputs(spark, source_dir).raws)
