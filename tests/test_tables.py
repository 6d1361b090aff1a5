"""Publishing helpers: tables replaced in full, also when the catalog has forgotten them."""

from __future__ import annotations

from spendstar.sources.tables import publish_view, write_table


def test_write_table_replaces_after_the_catalog_forgets_it(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS tables_test")
    first = write_table(spark.range(5), "tables_test.numbers", ("id",))
    assert first.count() == 5
    # A new application starts with an empty in-memory catalog but the files remain.
    spark.sql("DROP TABLE tables_test.numbers")
    second = write_table(spark.range(3), "tables_test.numbers")
    assert sorted(r.id for r in second.collect()) == [0, 1, 2]


def test_publish_view_recomputes_on_read(spark):
    base = spark.range(4)
    view = publish_view(base.where("id % 2 = 0"), "even_numbers")
    assert view.count() == 2
    assert spark.table("even_numbers").count() == 2


def test_to_raw_envelope_wraps_any_frame(spark):
    from datetime import datetime

    from spendstar.operators.staging import stg_google_ads
    from spendstar.sources.raw import to_raw_envelope

    # A made-up loader extract with its own column names.
    extract = spark.createDataFrame(
        [(7, "2024-01-02 03:04:05", '{"campaign_id": 101, "campaign_name": "n", "cost": 1.5, "date": "2024-01-01"}')],
        "row_no int, landed string, body string",
    )
    raw = to_raw_envelope(extract, "row_no", "landed", "body")
    assert raw.dtypes == [("id", "bigint"), ("synced_timestamp", "timestamp_ntz"), ("raw_payload", "string")]
    row = stg_google_ads(raw).first()
    assert (row["raw_id"], row["synced_timestamp"], str(row["ad_cost"])) == (7, datetime(2024, 1, 2, 3, 4, 5), "1.50")
