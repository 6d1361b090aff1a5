"""Currency conversion, deliveries, spikes, initiatives and questions to the stored marts, on made-up rows."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendstar.operators import analytics as A
from spendstar.operators.currency import daily_rates, fct_campaign_performance_usd
from spendstar.operators.deliveries import rank_deliveries
from spendstar.operators.initiatives import cross_platform_campaign_spend, match_name
from spendstar.operators.marts import build_mart_frames
from spendstar.plans.published import spend_by
from spendstar.sources.raw import RAW_SCHEMA

from .compare import assert_same_rows
from .fixtures import golden_rows, raw_frames

AS_OF = datetime(2026, 1, 2)
RATES = "rate_id long, currency string, rate_date date, usd_rate decimal(18,8), published_at timestamp_ntz"


def _rates(spark):
    day, t = date(2023, 9, 29), datetime(2023, 9, 29)
    rows = [
        (1, "EUR", day, D("1.05"), t),
        (2, "EUR", day, D("1.5"), t + timedelta(hours=1)),  # corrected
        (3, "EUR", day, D("1.25"), t + timedelta(hours=1)),  # published at the same time, larger id
        (4, "EUR", day + timedelta(2), None, t),  # withdrawn
        (5, "EUR", day + timedelta(3), D("-2"), t),
        (6, "BRL", date(2023, 10, 2), D("0.2"), t),
    ]
    return spark.createDataFrame(rows, RATES)


def test_a_day_without_a_rate_has_the_latest_before_it(spark):
    until = spark.createDataFrame([(date(2023, 10, 3),)], "d date")
    found = {(r.currency, r.ad_date.isoformat()): r.usd_rate for r in daily_rates(_rates(spark), until).collect()}
    days = ["2023-09-29", "2023-09-30", "2023-10-01", "2023-10-02", "2023-10-03"]
    assert found == {**{("EUR", d): D("1.25") for d in days}, ("BRL", days[3]): D("0.2"), ("BRL", days[4]): D("0.2")}


def test_costs_are_converted_row_by_row_and_missing_rates_counted(spark):
    rows = golden_rows()

    def spend(cost, currency, day="2023-10-01"):
        return json.dumps({"campaign_id": "M", "campaign_name": "Mixed", "amount_spent": cost, "spending_date": day, **currency})

    mixed = [
        spend(10, {}),
        spend(0.02, {"currency": "EUR"}),  # 0.025 is rounded up, row by row
        spend(0.02, {"currency": "EUR"}),
        spend(-0.02, {"currency": "EUR"}),
        spend(5, {"currency": "BRL"}),  # before its first rate
        spend(5, {"currency": "eur"}),
        spend(None, {"currency": "XXX"}),
        spend(7, {"currency": None}),
        spend(5, {"currency": "BRL"}, "2023-10-02"),
        spend(5, {"currency": ""}, "2023-10-03"),
    ]
    rows["raw_facebook_ads"] += [(100 + i, AS_OF, p) for i, p in enumerate(mixed)]
    raws = raw_frames(spark, rows)
    m = build_mart_frames(spark, raws, AS_OF)
    fact = fct_campaign_performance_usd(raws, _rates(spark), m.dim_dates, m.dim_platforms)
    dollars = m.fct_campaign_performance.select("campaign_sk", "date_sk", "platform_sk", F.col("total_ad_cost").cast("decimal(30,2)"), "number_of_records", F.lit(0))
    mixed_sk = m.dim_campaigns.where("campaign_id = 'M'").first().campaign_sk
    only_usd = F.col("campaign_sk") != mixed_sk
    assert_same_rows(fact.where(only_usd).collect(), dollars.where(only_usd).collect(), "groups in dollars")
    found = fact.where(~only_usd).join(m.dim_dates, "date_sk").orderBy("full_date")
    assert [tuple(r) for r in found.select("total_ad_cost_usd", "number_of_records", "unconverted_records").collect()] == [
        (D("17.03"), 8, 2),
        (D("1.00"), 1, 0),
        (None, 1, 1),
    ]


def test_each_id_keeps_its_latest_delivery(spark):
    t = datetime(2024, 1, 1)
    hot = [(7, t, f'{{"n": {i % 50}}}') for i in range(400)] + [(7, t, None)]
    rows = [(1, t, "a"), (1, t + timedelta(1), None), (2, t, "é"), (2, t, "z"), (2, t, "z"), (3, t, None), (3, t, ""), (4, t, "x"), *hot]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    ranked = rank_deliveries(raw).collect()
    assert {(r.id, r.synced_timestamp, r.raw_payload, r.deliveries) for r in ranked if not r.superseded} == {
        (1, t + timedelta(1), None, 2), (2, t, "é", 3), (3, t, "", 2), (4, t, "x", 1), (7, t, '{"n": 9}', 401),
    }
    assert_same_rows([r[:3] for r in ranked], raw.collect(), "no row is lost")


def test_spikes_compare_with_calendar_days(spark):
    def fact(days: dict[int, str | None]):
        return [("c", str(i), None if cost is None else D(cost)) for i, cost in days.items()]

    dates = spark.createDataFrame([(str(i), date(2024, 1, 1) + timedelta(i)) for i in range(80)], "date_sk string, full_date date")
    campaigns = spark.createDataFrame([("c", "Campaign", "Google Ads")], "campaign_sk string, campaign_name string, platform string")

    def spikes(days):
        fct = spark.createDataFrame(fact(days), "campaign_sk string, date_sk string, total_ad_cost decimal(20,2)")
        found = A.campaign_spend_spikes(fct, dates, campaigns).collect()
        return {(r.full_date - date(2024, 1, 1)).days: (r.baseline_days, r.baseline_cost) for r in found}

    week = {i: "10" for i in range(7)}
    assert spikes({**week, 7: "30"}) == {}  # exactly three times the mean
    assert spikes({**week, 7: "30.01"}) == {7: (7, D("70.00"))}
    assert spikes({**week, 28: "30.01"}) == {28: (7, D("70.00"))}
    assert spikes({**week, 29: "99"}) == {}  # the first day is too long ago
    assert spikes({**week, 3: None, 7: "25.72"}) == {7: (7, D("60.00"))}
    assert spikes({**{i: "0" for i in range(7)}, 7: "0", 8: "-5", 9: "0.01"}) == {9: (9, D("-5.00"))}


def test_flights_end_with_pauses_of_over_a_week(spark):
    dates = spark.createDataFrame([(str(i), date(2024, 1, 1) + timedelta(i)) for i in range(40)], "date_sk string, full_date date")
    campaigns = spark.createDataFrame([("c", "Campaign", "Google Ads")], "campaign_sk string, campaign_name string, platform string")
    days = {0: "1", 7: "2", 15: "4", 16: "0", 17: None, 18: "-3", 23: "8", 31: "0.01"}
    rows = [(sk, str(i), None if cost is None else D(cost)) for sk in ("c", "unnamed") for i, cost in days.items()]
    fct = spark.createDataFrame([*rows, ("idle", "3", D("0"))], "campaign_sk string, date_sk string, total_ad_cost decimal(20,2)")
    found = A.campaign_flights(fct, dates, campaigns).where("campaign_sk <> 'unnamed'").orderBy("flight_no").collect()
    starts = [((r.first_date - date(2024, 1, 1)).days, (r.last_date - r.first_date).days, r.spend_days, r.total_ad_cost, r.pause_days) for r in found]
    assert starts == [(0, 7, 2, D("3.00"), None), (15, 0, 1, D("4.00"), 8), (23, 0, 1, D("8.00"), 8), (31, 0, 1, D("0.01"), 8)]
    assert A.campaign_flights(fct.limit(0), dates, campaigns).isEmpty()


def test_preview_shows_rows_of_the_table(spark):
    table = spark.range(50).repartition(7)
    assert len({r.id for r in A.preview_table(table).collect()} & set(range(50))) == 10
    assert A.preview_table(table.where("id < 3")).count() == 3


def test_names_match_whatever_their_case_spacing_and_accents_composition():
    assert match_name("BR | Brand Search | LAL 1% | 24Q3") == match_name("BR_BrandSearch_LAL1%_24Q3") == "brbrandsearchlal124q3"
    assert match_name("Café ① STRASSE") == match_name("café1straße") == "café1strasse"
    assert match_name("Cafe") != match_name("Café")
    assert match_name("🎉 -") is match_name(None) is match_name("") is None


def test_initiatives_add_up_platforms(spark):
    rows = [("a", "Tea", "Google Ads", "1"), ("b", "TEA!", "TikTok Ads", "2"), ("c", "tea", "TikTok Ads", None), ("d", None, "Facebook Ads", "4"), ("e", "-", "Google Ads", "-1")]
    table = spark.createDataFrame([(a, b, c, d and D(d)) for a, b, c, d in rows], "campaign_sk string, campaign_name string, platform string, total_ad_cost decimal(30,2)")
    assert_same_rows(
        cross_platform_campaign_spend(table).collect(),
        [("tea", 2, 3, D(1), D(0), D(2), D(3)), (None, 2, 2, D(-1), D(4), D(0), D(3))],
        "initiatives",
    )


def test_a_preview_holds_rows_of_the_table(spark):
    table = spark.range(25)
    rows = [r.id for r in A.preview_table(table, 10).collect()]
    assert len(set(rows)) == 10 and set(rows) <= set(range(25))
    assert A.preview_table(table.limit(3), 10).count() == 3
