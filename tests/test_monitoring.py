"""Monitoring jobs against brute-force Python over the odd tables, and approximate
queries against their stated error bounds."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from spendstar.plans import jobs
from spendstar.platforms import PLATFORMS

from .compare import assert_same_rows
from .conftest import data_dir

DATE_RE = re.compile(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?")


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _parse(text):
    try:
        obj = json.loads(text, object_pairs_hook=_no_dups, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _number(value, places):
    if isinstance(value, bool) or not isinstance(value, (Decimal, str)):
        return None
    try:
        d = Decimal(value.strip()) if isinstance(value, str) else value
        q = d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None
    if not q.is_finite():
        return None
    return q


def _date_ok(value):
    if not isinstance(value, str) or not DATE_RE.fullmatch(value):
        return False
    try:
        dt.date.fromisoformat(value[:10])
    except ValueError:
        return False
    return True


def _rows(table):
    return pq.read_table(f"{data_dir('odd')}/{table}.parquet").to_pylist()


def test_validate_raw_payloads_matches_python(spark):
    expected = []
    for spec in PLATFORMS:
        for r in _rows(spec.raw_table):
            key = (spec.raw_table, r["id"], r["synced_timestamp"])
            text = r["raw_payload"]
            if text is None:
                expected.append((*key, "null_payload"))
                continue
            obj = _parse(text)
            if obj is None:
                expected.append((*key, "invalid_json"))
                continue
            cid = obj.get(spec.id_field)
            if spec.numeric_id:
                if cid is not None and _number(cid, 0) is None:
                    expected.append((*key, "bad_campaign_id"))
            elif isinstance(cid, (dict, list)):
                expected.append((*key, "bad_campaign_id"))
            cost = obj.get(spec.cost_field)
            money = _number(cost, 2)
            if cost is not None and (money is None or abs(money) >= Decimal(100_000_000)):
                expected.append((*key, "bad_cost"))
            day = obj.get(spec.date_field)
            if day is not None and not _date_ok(day):
                expected.append((*key, "bad_date"))
    actual = jobs.validate_raw_payloads(spark, data_dir("odd")).collect()
    assert_same_rows(actual, expected, "validate_raw_payloads")


def test_payload_schema_drift_matches_python(spark):
    expected = []
    for spec in PLATFORMS:
        seen = Counter()
        parsed = 0
        for r in _rows(spec.raw_table):
            obj = _parse(r["raw_payload"]) if r["raw_payload"] is not None else None
            if obj is None:
                continue
            parsed += 1
            seen.update(obj.keys())
        for f in spec.fields:
            seen.setdefault(f, 0)
        expected += [(spec.raw_table, f, n, parsed, f in spec.fields) for f, n in seen.items()]
    actual = jobs.check_payload_schema_drift(spark, data_dir("odd")).collect()
    assert_same_rows(actual, expected, "payload drift")


def test_source_freshness(spark):
    rows = {r["source_table"]: r for r in jobs.check_source_freshness(spark, data_dir("odd")).collect()}
    assert set(rows) == {s.raw_table for s in PLATFORMS}
    for spec in PLATFORMS:
        last = max(r["synced_timestamp"] for r in _rows(spec.raw_table))
        got = rows[spec.raw_table]
        assert got["last_synced"] == last
        hours = math.floor((dt.datetime(2026, 1, 2) - last).total_seconds() / 3600)
        assert got["lag_hours"] == hours and got["is_stale"] == (hours >= 24)
        assert got["last_ad_date"] <= dt.date(2026, 1, 2)


def test_approx_active_campaigns_within_five_percent(spark):
    got = jobs.approx_active_campaigns_by_platform_day(spark, data_dir("sf0.01"))
    exact = (
        jobs.int_all_ads_campaigns(spark, data_dir("sf0.01"))
        .where(F.col("ad_date").isNotNull())
        .groupBy("platform", "ad_date")
        .agg(F.count_distinct("campaign_sk").alias("exact"), F.count(F.lit(1)).alias("exact_rows"))
    )
    joined = got.join(exact, ["platform", "ad_date"], "full_outer").collect()
    assert all(r["rows"] == r["exact_rows"] for r in joined)
    assert all(abs(r["active_campaigns"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


def test_approx_quantiles_within_rank_bound(spark):
    got = {r["platform_name"]: r for r in jobs.approx_campaign_day_cost_quantiles(spark, data_dir("sf0.01")).collect()}
    fact = jobs.fct_campaign_performance(spark, data_dir("sf0.01")).where(F.col("total_ad_cost").isNotNull())
    plats = jobs.dim_platforms(spark, data_dir("sf0.01")).select("platform_sk", "platform_name")
    values: dict[str, list[float]] = {}
    for r in fact.join(plats, "platform_sk").select("platform_name", "total_ad_cost").collect():
        values.setdefault(r["platform_name"], []).append(float(r["total_ad_cost"]))
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[name]["n"] == n
        for q, col in ((0.5, "p50_cost"), (0.9, "p90_cost")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[name][col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_redeliveries_with_one_id_holding_a_third_of_the_rows(spark):
    from spendstar.operators.monitoring import raw_redeliveries
    from spendstar.sources.raw import RAW_SCHEMA

    # Made-up loader rows: id 1 is delivered 3,000 times (1,500 exact copies and 1,500
    # replays with changed content); ids 2..6,001 once each, except id 2 twice.
    base = dt.datetime(2024, 1, 1)
    rows = [(1, base, '{"cost": 1}')] * 1500
    rows += [(1, base + dt.timedelta(seconds=i), f'{{"cost": {i}}}') for i in range(1, 1501)]
    rows += [(i, base, '{"cost": 2}') for i in range(2, 6002)]
    rows += [(2, base + dt.timedelta(days=1), None)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(7)
    got = {r["id"]: (r["copies"], r["distinct_versions"], r["first_synced"], r["last_synced"]) for r in raw_redeliveries({"raw_google_ads": raw}).collect()}
    assert got == {
        1: (3000, 1501, base, base + dt.timedelta(seconds=1500)),
        2: (2, 2, base, base + dt.timedelta(days=1)),
    }
