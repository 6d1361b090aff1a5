"""Laws the marts obey, and properties of every job's physical plan."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from spendstar.operators.marts import build_mart_frames
from spendstar.plans import jobs
from spendstar.sources.raw import read_raw_tables

from .compare import assert_same_rows
from .conftest import data_dir

AS_OF = datetime(2026, 1, 2, tzinfo=timezone.utc)
FACT = ["campaign_sk", "date_sk", "platform_sk", "total_ad_cost", "number_of_records"]


def test_staged_cost_is_kept_plus_dropped(spark):
    rec = jobs.spend_reconciliation(spark, data_dir("sf0.01")).collect()
    for r in rec:
        assert r["staged_rows"] == r["kept_rows"] + r["dropped_rows"]
        assert r["staged_cost"] == r["kept_cost"] + r["dropped_cost"]
    fact_total = jobs.fct_campaign_performance(spark, data_dir("sf0.01")).agg(
        F.sum("total_ad_cost"), F.sum("number_of_records")
    ).first()
    assert fact_total[0] == sum(r["kept_cost"] for r in rec)
    assert fact_total[1] == sum(r["kept_rows"] for r in rec)


def test_fact_does_not_depend_on_partitioning_or_row_order(spark):
    raws = read_raw_tables(spark, data_dir("odd"))
    base = build_mart_frames(spark, raws, AS_OF).fct_campaign_performance.select(FACT).collect()
    shuffled = {
        name: df.repartition(13).orderBy(F.rand(seed=3)).repartition(5) for name, df in raws.items()
    }
    again = build_mart_frames(spark, shuffled, AS_OF).fct_campaign_performance.select(FACT).collect()
    assert_same_rows(again, base, "reordered input")


PLAN_JOBS = [
    "spend_by_platform_day",
    "spend_by_campaign",
    "top_campaigns_by_platform",
    "campaign_spend_share_within_platform",
    "platform_rolling_7day_spend",
    "quality_report",
    "check_fct_foreign_keys_integrity",
    "check_expected_platforms",
    "validate_raw_payloads",
    "check_payload_schema_drift",
    "calendar_dropped_rows",
    "campaign_name_history",
    "check_raw_redeliveries",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm_without_nested_loops(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert operator not in plan, f"{name} plans {operator}"


def test_raw_rows_are_aggregated_by_hash(spark):
    raws = read_raw_tables(spark, data_dir("sf0.001"))
    plan = build_mart_frames(spark, raws, AS_OF).daily._jdf.queryExecution().executedPlan().toString()
    # The operator just above the stacked platforms is the one that sees every raw row.
    above = plan[: plan.index("Union")].splitlines()
    assert "HashAggregate" in [line for line in above if "Aggregate" in line][-1]
