"""Data-quality checks: passing and failing inputs, NOT IN semantics and the 77-check report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from spendstar.operators import checks as C
from spendstar.operators.marts import build_mart_frames, stage_all
from spendstar.operators.suite import quality_report

from .fixtures import golden_rows, payload, raw_frames

AS_OF = datetime(2026, 1, 2)
CHECKED = datetime(2026, 1, 3)


def _report(spark, rows, checked=CHECKED):
    raws = raw_frames(spark, rows)
    staged = stage_all(raws)
    marts = build_mart_frames(spark, raws, AS_OF)
    return {r["check_name"]: r for r in quality_report(raws, staged, marts, AS_OF, checked).collect()}


def test_clean_build_passes_all_77_checks(spark):
    report = _report(spark, golden_rows())
    assert len(report) == 77
    assert {r["status"] for r in report.values()} == {"pass"}
    assert report["recency_fct_campaign_performance"]["severity"] == "warn"
    assert report["test_fct_foreign_keys_integrity"]["severity"] == "warn"


def test_dirty_input_trips_the_expected_checks(spark):
    rows = golden_rows()
    g = rows["raw_google_ads"]
    rows["raw_google_ads"] = g + [
        g[0],  # same id twice
        (50, datetime(2023, 10, 1, 12), payload("raw_google_ads", 105, "Refund", -3.5, "2023-10-01")),
        (51, datetime(2023, 10, 1, 12), payload("raw_google_ads", 106, "Typo", 1.0, "2999-01-01")),
        (52, datetime(2023, 10, 1, 12), None),
    ]
    report = _report(spark, rows, checked=datetime(2026, 1, 11))
    assert report["unique_raw_google_ads_id"]["failures"] == 1
    assert report["unique_stg_google_ads_raw_id"]["failures"] == 1
    assert report["not_null_raw_google_ads_raw_payload"]["failures"] == 1
    assert report["not_null_stg_google_ads_ad_cost"]["failures"] == 1
    assert report["test_negative_costs"]["failures"] == 1
    assert report["test_future_dates"]["failures"] == 1
    assert report["not_null_dim_campaigns_campaign_id"]["failures"] == 1
    assert report["recency_fct_campaign_performance"]["status"] == "warn"
    assert report["unique_raw_facebook_ads_id"]["status"] == "pass"


def test_negative_and_future_checks(spark):
    rows = golden_rows()
    rows["raw_tiktok_ads"] = rows["raw_tiktok_ads"] + [
        (60, datetime(2026, 1, 1), payload("raw_tiktok_ads", "T9", "n", -1.005, "2026-01-02")),
        (61, datetime(2026, 1, 1), payload("raw_tiktok_ads", "T9", "n", -0.004, "2026-01-03")),
    ]
    staged = stage_all(raw_frames(spark, rows))
    neg = C.check_negative_costs(staged).collect()
    assert [(r["tbl"], r["count_negative"]) for r in neg] == [("stg_tiktok_ads", 1)]
    fut = C.check_future_dates(staged, AS_OF).collect()
    assert [(r["tbl"], str(r["max_future_date"]), r["count_future_records"]) for r in fut] == [
        ("stg_tiktok_ads", "2026-01-03", 1)
    ]


def test_foreign_keys_follow_not_in_semantics(spark):
    marts = build_mart_frames(spark, raw_frames(spark, golden_rows()), AS_OF)
    fct = marts.fct_campaign_performance
    gone = marts.dim_campaigns.where(F.col("campaign_id") != "101")
    refs = {"campaign_sk": (gone, "campaign_sk"), "date_sk": (marts.dim_dates, "date_sk")}
    assert C.check_foreign_keys(fct, refs).first()["invalid_foreign_keys"] == 2
    assert C.check_relationships(fct, "campaign_sk", gone, "campaign_sk").count() == 2
    with_null = gone.unionByName(gone.limit(1).withColumn("campaign_sk", F.lit(None).cast("string")))
    refs_null = {"campaign_sk": (with_null, "campaign_sk")}
    assert C.check_foreign_keys(fct, refs_null).count() == 0
    assert C.check_relationships(fct, "campaign_sk", with_null, "campaign_sk").count() == 2
    empty = gone.limit(0)
    assert C.check_foreign_keys(fct, {"campaign_sk": (empty, "campaign_sk")}).first()["invalid_foreign_keys"] == 24


def test_unique_duplicates_and_accepted_values(spark):
    marts = build_mart_frames(spark, raw_frames(spark, golden_rows()), AS_OF)
    fct = marts.fct_campaign_performance
    doubled = fct.unionByName(fct.limit(1))
    dup = C.check_no_duplicates(doubled, ["campaign_sk", "date_sk", "platform_sk"]).collect()
    assert len(dup) == 1 and dup[0]["num_records"] == 2
    renamed = marts.dim_platforms.withColumn(
        "platform_name", F.when(F.col("platform_name") == "TikTok Ads", "Tiktok").otherwise(F.col("platform_name"))
    )
    rows = sorted((r["validation_type"], r["platform_name"]) for r in C.check_expected_platforms(renamed, ["Google Ads", "Facebook Ads", "TikTok Ads"]).collect())
    assert rows == [("extra", "Tiktok"), ("missing", "TikTok Ads")]
    bad = C.check_accepted_values(renamed, "platform_name", ["Google Ads", "Facebook Ads", "TikTok Ads"]).collect()
    assert [(r["value_field"], r["n_records"]) for r in bad] == [("Tiktok", 1)]


def test_proportion_and_recency(spark):
    marts = build_mart_frames(spark, raw_frames(spark, golden_rows()), AS_OF)
    fct = marts.fct_campaign_performance
    assert C.check_not_null_proportion(fct, "total_ad_cost", 0.99).count() == 0
    one_null = fct.withColumn(
        "total_ad_cost", F.when(F.col("date_sk") == "8cdeb809416e01b5677ac137ff03458c", None).otherwise(F.col("total_ad_cost"))
    )
    assert C.check_not_null_proportion(one_null, "total_ad_cost", 0.99).first()[0] == 0.5
    assert C.check_not_null_proportion(fct.limit(0), "total_ad_cost", 0.99).count() == 0
    assert C.check_recency(fct, "dbt_updated_at", 7, datetime(2026, 1, 9)).count() == 0
    late = C.check_recency(fct, "dbt_updated_at", 7, datetime(2026, 1, 10)).collect()
    assert [(r["most_recent"], r["threshold"]) for r in late] == [(datetime(2026, 1, 2), datetime(2026, 1, 3))]


def test_reference_counts_agree_with_the_separate_checks(spark):
    marts = build_mart_frames(spark, raw_frames(spark, golden_rows()), AS_OF)
    fct = marts.fct_campaign_performance
    gone = marts.dim_campaigns.where(F.col("campaign_id") != "101")
    with_null = gone.unionByName(gone.limit(1).withColumn("campaign_sk", F.lit(None).cast("string")))
    for dim in (marts.dim_campaigns, gone, with_null, gone.limit(0)):
        refs = {"campaign_sk": (dim, "campaign_sk"), "platform_sk": (marts.dim_platforms, "platform_sk")}
        counts = C.reference_counts(fct, refs).first()
        assert counts["campaign_sk"] == C.check_relationships(fct, "campaign_sk", dim, "campaign_sk").count()
        fk = C.check_foreign_keys(fct, refs).collect()
        assert counts["invalid_foreign_keys"] == (fk[0]["invalid_foreign_keys"] if fk else 0)


def test_uniqueness_is_checked_in_all_partitions(spark):
    ids = spark.range(100).unionByName(spark.range(5))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for repeated in (C.check_unique(ids, "id"), C.check_no_duplicates(ids, ["id"])):
        assert repeated.count() == 5
        assert repeated.rdd.getNumPartitions() == partitions


def test_references_are_looked_up_once_per_key(spark):
    rows = [(c, d) for c in ("a", "b", "gone", None) for d in ("1", "2", "gone", None)] * 3
    fct = spark.createDataFrame(rows, "campaign string, day string")
    days = spark.createDataFrame([("1",), ("2",)], "day string")
    campaigns = spark.createDataFrame([("a",), ("b",), ("b",)], "campaign string")
    with_null = campaigns.unionByName(spark.createDataFrame([(None,)], "campaign string"))
    for dim, expected in ((campaigns, (12, 12, 21)), (with_null, (12, 12, 12)), (campaigns.limit(0), (12, 36, 48))):
        counts = C.reference_counts(fct, {"day": (days, "day"), "campaign": (dim, "campaign")})
        assert tuple(counts.first()) == expected
    assert tuple(C.reference_counts(fct.limit(0), {"day": (days, "day"), "campaign": (campaigns, "campaign")}).first()) == (0, 0, 0)

    plan = C.reference_counts(fct, {"campaign": (campaigns, "campaign")})._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Join") :].splitlines()
    assert "Aggregate [campaign" in below[1]
