"""The golden 24-row fixture and edge cases of staging, keys and the marts."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from spendstar.operators.analytics import spend_by_platform_day
from spendstar.operators.marts import build_mart_frames, daily_campaign_spend, dim_dates, stage_all
from spendstar.operators.unions import int_all_ads_campaigns, int_all_campaign_costs

from .fixtures import golden_rows, payload, raw_frames

AS_OF = datetime(2026, 1, 2)


def _marts(spark, rows):
    return build_mart_frames(spark, raw_frames(spark, rows), AS_OF)


def test_golden_totals(spark):
    m = _marts(spark, golden_rows())
    assert m.dim_campaigns.count() == 12
    assert m.dim_platforms.count() == 3
    assert m.dim_dates.count() == 730
    fct = m.fct_campaign_performance
    assert fct.count() == 24
    assert fct.where("number_of_records != 1").count() == 0
    by_day = {
        (r["platform_name"], r["full_date"]): r["total_ad_cost"]
        for r in spend_by_platform_day(fct, m.dim_dates, m.dim_platforms).collect()
    }
    assert by_day[("Google Ads", date(2023, 10, 1))] == Decimal("105.60")
    assert by_day[("Facebook Ads", date(2023, 10, 2))] == Decimal("117.80")
    assert by_day[("TikTok Ads", date(2023, 10, 1))] == Decimal("101.50")
    assert sum(by_day.values()) == Decimal("669.80")


def test_golden_keys(spark):
    m = _marts(spark, golden_rows())
    keys = {(r["campaign_id"], r["platform"]): r["campaign_sk"] for r in m.dim_campaigns.collect()}
    assert keys[("101", "Google Ads")] == "e884547c24debe8912bbb4e0c2532c00"
    assert keys[("A1", "Facebook Ads")] == "cbc7fbb82ad2ded6d6936b69b302b693"
    assert keys[("T1", "TikTok Ads")] == "a9372510889d9c5ad8e7822c2431fa23"
    platforms = {r["platform_name"]: r["platform_sk"] for r in m.dim_platforms.collect()}
    assert platforms["Google Ads"] == "d323dff6f7de41c0b9af4c35e21dc032"
    assert platforms["Facebook Ads"] == "0a1068d4187d880068c65be6c5b16158"
    assert platforms["TikTok Ads"] == "f9a1e64d407be115dd6ce655c87b1e9f"
    first = m.dim_dates.where(F.col("full_date") == date(2023, 10, 1)).first()
    assert first["date_sk"] == "8cdeb809416e01b5677ac137ff03458c"
    assert (first["week"], first["day_of_week"], first["day_name"], first["is_weekend"]) == (39, 7, "Sunday", True)
    assert m.dim_dates.agg(F.max("full_date")).first()[0] == date(2025, 9, 29)
    assert m.dim_dates.where("is_weekend").count() == 209


def test_sunday0_calendar(spark):
    staged = stage_all(raw_frames(spark, golden_rows()))
    union = int_all_ads_campaigns(*staged.values())
    cal = dim_dates(daily_campaign_spend(union), AS_OF, convention="sunday0")
    first = cal.where(F.col("full_date") == date(2023, 10, 1)).first()
    assert (first["day_of_week"], first["day_name"], first["is_weekend"]) == (0, "Sun", False)
    assert cal.where("is_weekend").count() == 104


def _edit(rows, table, new_rows):
    out = {k: list(v) for k, v in rows.items()}
    out[table] = out[table] + new_rows
    return out


def test_same_digits_on_two_platforms_get_two_keys(spark):
    extra = [(100, datetime(2023, 10, 1, 10), payload("raw_facebook_ads", "101", "FB 101", 1.0, "2023-10-01"))]
    m = _marts(spark, _edit(golden_rows(), "raw_facebook_ads", extra))
    assert m.dim_campaigns.where(F.col("campaign_id") == "101").select("campaign_sk").distinct().count() == 2


def test_later_sync_renames_campaign(spark):
    extra = [(100, datetime(2023, 10, 3, 10), payload("raw_google_ads", 101, "Alpine Boots v2", 1.0, "2023-10-02"))]
    m = _marts(spark, _edit(golden_rows(), "raw_google_ads", extra))
    names = m.dim_campaigns.where(F.col("campaign_id") == "101").collect()
    assert [r["campaign_name"] for r in names] == ["Alpine Boots v2"]


def test_repeated_rows_are_summed(spark):
    rows = golden_rows()
    extra = [rows["raw_tiktok_ads"][0], (100, datetime(2023, 10, 1, 11), rows["raw_tiktok_ads"][0][2])]
    m = _marts(spark, _edit(rows, "raw_tiktok_ads", extra))
    fct = m.fct_campaign_performance.join(m.dim_campaigns, "campaign_sk").where(F.col("campaign_id") == "T1")
    day1 = fct.orderBy(F.col("number_of_records").desc()).first()
    assert day1["number_of_records"] == 3
    assert day1["total_ad_cost"] == Decimal("30.00")


def test_lenient_value_reading(spark):
    # Made-up payloads with odd spellings of each field.
    odd = [
        (201, datetime(2023, 10, 5), '{"campaign_id": "007", "campaign_name": " x ", "cost": 1.005, "date": "2023-10-02T05:00:00Z"}'),
        (202, datetime(2023, 10, 5), '{"campaign_id": 12345678901, "campaign_name": "y", "cost": -1.005, "date": "2023-02-30"}'),
        (203, datetime(2023, 10, 5), '{"campaign_id": 101.7, "campaign_name": "z", "cost": "12.50", "date": "02/10/2023"}'),
        (204, datetime(2023, 10, 5), '{"campaign_id": true, "campaign_name": null, "cost": "N/A", "date": "2023-10-02"}'),
        (205, datetime(2023, 10, 5), '{"campaign_id": 5, "Cost": 3, "cost": 100000000, "date": "2023-10-02"}'),
        (206, datetime(2023, 10, 5), '{"campaign_id": 5, "cost": 1, "cost": 2}'),
        (207, datetime(2023, 10, 5), '{"campaign_id": 5, "cost": 1'),
        (208, datetime(2023, 10, 5), None),
        (209, datetime(2023, 10, 5), "[1, 2]"),
    ]
    staged = stage_all(raw_frames(spark, {**golden_rows(), "raw_google_ads": odd}))["stg_google_ads"]
    got = {r["raw_id"]: r for r in staged.collect()}
    assert got[201]["campaign_id"] == Decimal(7) and got[201]["campaign_name"] == " x "
    assert got[201]["ad_cost"] == Decimal("1.01") and got[201]["ad_date"] == date(2023, 10, 2)
    assert got[202]["campaign_id"] == Decimal(12345678901) and got[202]["ad_cost"] == Decimal("-1.01")
    assert got[202]["ad_date"] is None
    assert got[203]["campaign_id"] == Decimal(102) and got[203]["ad_cost"] == Decimal("12.50")
    assert got[203]["ad_date"] is None
    assert got[204]["campaign_id"] is None and got[204]["campaign_name"] is None and got[204]["ad_cost"] is None
    assert got[205]["ad_cost"] is None
    for rid in (206, 207, 208, 209):
        assert [got[rid][c] for c in ("campaign_id", "campaign_name", "ad_cost", "ad_date")] == [None] * 4
        assert got[rid]["platform"] == "Google Ads"


def test_null_ids_share_a_key_in_one_union_and_none_in_the_other(spark):
    extra = [(100, datetime(2023, 10, 1, 10), '{"campaign_name": "no id", "cost": 1, "date": "2023-10-01"}')]
    staged = stage_all(raw_frames(spark, _edit(golden_rows(), "raw_google_ads", extra)))
    key = int_all_ads_campaigns(*staged.values()).where(F.col("campaign_id").isNull()).first()["campaign_sk"]
    assert key == "1019b754b73bc927c4a784d234270d2c"
    costs = int_all_campaign_costs(*staged.values())
    assert costs.where(F.col("campaign_id").isNull()).first()["campaign_sk"] is None
    assert costs.where(F.col("campaign_id") == "101").first()["campaign_sk"] == "3ecabaf462e592eaf1cd892743369547"


def test_calendar_cut_drops_late_and_undated_spend(spark):
    extra = [
        (100, datetime(2025, 9, 29, 10), payload("raw_google_ads", 101, "Alpine Boots", 1.0, "2025-09-29")),
        (101, datetime(2025, 9, 30, 10), payload("raw_google_ads", 101, "Alpine Boots", 2.0, "2025-09-30")),
        (102, datetime(2023, 10, 1, 10), '{"campaign_id": 999, "campaign_name": "undated", "cost": 5}'),
    ]
    m = _marts(spark, _edit(golden_rows(), "raw_google_ads", extra))
    assert m.fct_campaign_performance.count() == 25
    total = m.fct_campaign_performance.agg(F.sum("total_ad_cost")).first()[0]
    assert total == Decimal("670.80")
    assert m.dim_campaigns.where(F.col("campaign_id") == "999").count() == 1


def test_missing_cost_gives_null_total(spark):
    rows = golden_rows()
    table = rows["raw_google_ads"]
    table[0] = (1, table[0][1], '{"campaign_id": 101, "campaign_name": "Alpine Boots", "date": "2023-10-01"}')
    m = _marts(spark, rows)
    nulls = m.fct_campaign_performance.where(F.col("total_ad_cost").isNull()).collect()
    assert len(nulls) == 1 and nulls[0]["number_of_records"] == 1


def test_empty_sources(spark):
    m = _marts(spark, {t: [] for t in golden_rows()})
    assert m.dim_platforms.count() == 3
    assert m.dim_dates.count() == 0
    assert m.dim_campaigns.count() == 0
    assert m.fct_campaign_performance.count() == 0
