"""The generic spend_by operator against the dedicated dashboard queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from spendstar.operators import analytics as A
from spendstar.plans.context import load_marts

from .compare import assert_same_rows
from .conftest import data_dir


def test_spend_by_matches_dedicated_queries(spark):
    m = load_marts(spark, data_dir("odd"))
    fct, dates, plats, camps = m.fct_campaign_performance, m.dim_dates, m.dim_platforms, m.dim_campaigns
    by_day = A.spend_by(fct, dates, plats, camps, ["platform_name", "full_date"]).drop("fact_rows")
    assert_same_rows(by_day.collect(), A.spend_by_platform_day(fct, dates, plats).collect(), "platform-day")

    by_campaign = A.spend_by(fct, dates, plats, camps, ["campaign_sk", "campaign_id", "campaign_name", "platform"])
    expected = A.spend_by_campaign(fct, dates, camps).select(
        "campaign_sk", "campaign_id", "campaign_name", "platform", "total_ad_cost", "number_of_records", "active_days"
    )
    assert_same_rows(by_campaign.collect(), expected.collect(), "campaign")

    window = F.col("full_date").between(F.lit(date(2024, 11, 1)), F.lit(date(2024, 12, 31))) & (
        F.col("platform") == "Facebook Ads"
    )
    period = A.spend_by(
        fct, dates, plats, camps, ["campaign_sk", "campaign_name"], window, where_columns=("full_date", "platform")
    ).select("campaign_sk", "campaign_name", "total_ad_cost", F.col("fact_rows").alias("active_days"))
    dedicated = A.campaign_spend_in_period(fct, dates, plats, camps, "Facebook Ads", date(2024, 11, 1), date(2024, 12, 31))
    assert_same_rows(period.collect(), dedicated.collect(), "period")

    monthly = A.spend_by(fct, dates, plats, camps, ["year", "month", "platform_name"], F.col("is_weekend"), ("is_weekend",))
    weekend = A.spend_weekend_vs_weekday(fct, dates, plats).where("is_weekend").agg(F.sum("total_ad_cost")).first()[0]
    assert monthly.agg(F.sum("total_ad_cost")).first()[0] == weekend
