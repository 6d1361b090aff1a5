"""The build over catalog tables, seen from a second session."""

from __future__ import annotations

from datetime import datetime

import pytest

from spendstar.operators.marts import build_mart_frames, stage_all
from spendstar.plans.catalog import MissingSourceError, build_marts_in_catalog, publish_staging_views, register_raw_tables
from spendstar.sources.raw import read_raw_tables
from spendstar.sources.tables import write_table

from .compare import assert_same_rows
from .conftest import data_dir
from .fixtures import golden_rows, raw_frames

AS_OF = datetime(2026, 1, 2)


def _store(spark, rows: dict, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df in raw_frames(spark, rows).items():
        write_table(df, f"{database}.{name}")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_views_stage_like_the_dataframe_code(spark, scale):
    register_raw_tables(spark, data_dir(scale), "catalog_views_raw")
    views = publish_staging_views(spark, "catalog_views_raw", "catalog_views")
    for name, expected in stage_all(read_raw_tables(spark, data_dir(scale))).items():
        assert views[name].dtypes == expected.dtypes
        assert_same_rows(views[name].collect(), expected.collect(), name)


def test_text_ids_read_alike_in_views(spark):
    # Made-up ids of every JSON kind, for platforms with text ids and with numeric ones.
    ids = ["1", '"1"', "1.50", "1e20", '"1e20"', "1e-7", "-2.5E3", "123456789012345678901234", "true", "null", "{}", '{"a": 1}', "[1]", '"{x"', '"[1]"', '"\\n7"', '" 7 "', '""']
    texts = [f'{{"{field}": {value}, "cost": 1.005, "spend": "7", "date": "2024-02-30", "stat_time": "2024-02-29T10:00:00Z"}}' for field in ("campaign_id", "camp_id") for value in ids]
    rows = [(i, AS_OF, t) for i, t in enumerate([*texts, None, "[]", "{", "7", '{"cost": 1, "cost": 2}'])]
    names = ("raw_google_ads", "raw_facebook_ads", "raw_tiktok_ads")
    _store(spark, dict.fromkeys(names, rows), "catalog_ids_raw")
    views = publish_staging_views(spark, "catalog_ids_raw", "catalog_ids")
    for name, expected in stage_all(raw_frames(spark, dict.fromkeys(names, rows))).items():
        assert_same_rows(views[name].collect(), expected.collect(), name)


def test_a_later_session_finds_all_relations_and_newly_landed_rows(spark):
    rows = golden_rows()
    _store(spark, rows, "catalog_raw")
    built = {r.relation: (r.kind, r.row_count) for r in build_marts_in_catalog(spark, "catalog_raw", "catalog_marts", AS_OF).collect()}
    assert built == {
        "stg_google_ads": ("view", 8),
        "stg_facebook_ads": ("view", 8),
        "stg_tiktok_ads": ("view", 8),
        "dim_campaigns": ("table", 12),
        "dim_platforms": ("table", 3),
        "dim_dates": ("table", 730),
        "fct_campaign_performance": ("table", 24),
    }
    later = spark.newSession()
    expected = build_mart_frames(spark, raw_frames(spark, rows), AS_OF).tables()
    for name, df in expected.items():
        assert_same_rows(later.table(f"catalog_marts.{name}").collect(), df.collect(), name)

    more = {**rows, "raw_google_ads": rows["raw_google_ads"] + [(9, AS_OF, rows["raw_google_ads"][0][2])]}
    _store(spark, more, "catalog_raw")
    assert spark.newSession().table("catalog_marts.stg_google_ads").count() == 9
    assert later.table("catalog_marts.fct_campaign_performance").agg({"number_of_records": "sum"}).first()[0] == 24
    build_marts_in_catalog(spark, "catalog_raw", "catalog_marts", AS_OF)
    assert spark.newSession().table("catalog_marts.fct_campaign_performance").agg({"number_of_records": "sum"}).first()[0] == 25


def test_a_missing_source_changes_nothing(spark):
    _store(spark, golden_rows(), "catalog_part_raw")
    build_marts_in_catalog(spark, "catalog_part_raw", "catalog_part", AS_OF)
    before = spark.table("catalog_part.fct_campaign_performance").collect()
    spark.sql("DROP TABLE catalog_part_raw.raw_tiktok_ads")
    with pytest.raises(MissingSourceError, match="raw_tiktok_ads"):
        build_marts_in_catalog(spark, "catalog_part_raw", "catalog_part", datetime(2026, 1, 3))
    assert_same_rows(spark.table("catalog_part.fct_campaign_performance").collect(), before, "after the failed run")
