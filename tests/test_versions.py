"""Published versions: one switch for all marts, changes between builds, and months mended alone."""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendstar.operators.marts import build_mart_frames
from spendstar.plans.versions import FACT, FACT_KEYS, backfill_months, changed_spend, publish_marts
from spendstar.sources.raw import read_raw_tables
from spendstar.sources.versions import VersionedTables, month_of

from .compare import assert_same_rows
from .conftest import data_dir
from .fixtures import golden_rows, raw_frames

VALUES = [*FACT_KEYS, "total_ad_cost", "number_of_records"]


def _store(spark) -> VersionedTables:
    return VersionedTables(spark, tempfile.mkdtemp(prefix="versions-"))


def test_readers_switch_to_all_tables_at_once(spark):
    store = _store(spark)
    with pytest.raises(LookupError):
        store.read(FACT)
    store.commit({"a": store.write("a", spark.range(3)), "b": store.write("b", spark.range(3))})
    reader = VersionedTables(spark, store.root)
    before = reader.read("a")
    new = {"a": store.write("a", spark.range(5)), "b": store.write("b", spark.range(5))}
    # Both tables are written, but nothing is published: new and old readers see the first version.
    assert VersionedTables(spark, store.root).read("a").count() == before.count() == 3
    assert store.commit(new) == 2
    later = VersionedTables(spark, store.root)
    assert (later.read("a").count(), later.read("b").count()) == (5, 5)
    assert (before.count(), later.read("b", version=1).count()) == (3, 3)


def test_a_version_holds_the_marts_of_its_time_and_lists_what_changed(spark):
    raws, store = read_raw_tables(spark, data_dir("odd")), _store(spark)
    times = (datetime(2025, 7, 1), datetime(2026, 1, 2))
    old, new = (publish_marts(store, raws, t) for t in times)
    facts = []
    for version, time in zip((old, new), times, strict=True):
        landed = {n: r.where(F.col("synced_timestamp") < F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")) for n, r in raws.items()}
        for name, df in build_mart_frames(spark, landed, time).tables().items():
            assert_same_rows(store.read(name, version).collect(), df.collect(), f"{name} of version {version}")
        facts.append({tuple(r)[:3]: tuple(r)[3:5] for r in store.read(FACT, version).select(VALUES).collect()})
    expected = set()
    for key in facts[0].keys() | facts[1].keys():
        (old_cost, old_n), (new_cost, new_n) = (f.get(key, (None, None)) for f in facts)
        if (old_cost, old_n) != (new_cost, new_n):
            change = "added" if old_n is None else "removed" if new_n is None else "restated"
            expected.add((*key, change, old_cost, new_cost, (new_cost or Decimal(0)) - (old_cost or Decimal(0)), old_n, new_n))
    assert_same_rows(changed_spend(store.read(FACT, old), store.read(FACT, new)).collect(), expected, "changes")
    again = publish_marts(store, raws, times[1])
    assert changed_spend(store.read(FACT, new), store.read(FACT, again)).isEmpty()


def test_only_the_chosen_months_are_written_anew(spark):
    raws, store = read_raw_tables(spark, data_dir("odd")), _store(spark)
    publish_marts(store, raws, datetime(2025, 7, 1))
    before, stored = store.parts(FACT), store.read(FACT)
    full = build_mart_frames(spark, raws, datetime(2026, 1, 2))
    months = ["2025-03", "2024-11"]

    def of_months(fact, dates, chosen):
        month = month_of(F.col("full_date")).isin(months)
        return fact.join(dates, "date_sk").where(month if chosen else ~month).select(VALUES).collect()

    expected = of_months(stored, store.read("dim_dates"), False) + of_months(full.fct_campaign_performance, full.dim_dates, True)
    for _ in range(2):  # a second run changes nothing
        fact = backfill_months(store, raws, months, datetime(2026, 1, 2))
        assert_same_rows(fact.select(VALUES).collect(), expected, "backfilled fact")
        after = store.parts(FACT)
        assert {m for m in after if after[m] != before.get(m)} == set(months)
        for key, dim in (("campaign_sk", "dim_campaigns"), ("date_sk", "dim_dates"), ("platform_sk", "dim_platforms")):
            assert fact.join(store.read(dim), key, "left_anti").isEmpty()
    every = {*after, *[r[0] for r in full.dim_dates.select(month_of(F.col("full_date"))).distinct().collect()]}
    assert_same_rows(backfill_months(store, raws, every).select(VALUES).collect(), full.fct_campaign_performance.select(VALUES).collect(), "all months")


def test_a_month_without_rows_disappears(spark):
    rows, store = golden_rows(), _store(spark)
    publish_marts(store, raw_frames(spark, rows))
    assert backfill_months(store, raw_frames(spark, {**rows, "raw_google_ads": []}), ["2023-10"]).count() == 16
    assert store.read("dim_campaigns").count() == 12
    assert backfill_months(store, raw_frames(spark, dict.fromkeys(rows, [])), ["2023-10"]).count() == 0
