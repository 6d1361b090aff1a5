"""Loading a build's inputs once per job: raw tables, staging, and the materialized marts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from spendstar.operators.marts import CALENDAR_DAYS, Marts, daily_campaign_spend, marts_from_daily, stage_all
from spendstar.operators.unions import int_all_ads_campaigns, staged_union
from spendstar.platforms import PLATFORMS
from spendstar.sources.raw import read_raw_tables
from spendstar.sources.tables import materialize

# The build stamp and check time the scheduled jobs use, so that reruns over the same
# input give the same tables. Pass ``as_of`` / ``checked_at`` to override.
BUILD_AS_OF = datetime(2026, 1, 2, tzinfo=timezone.utc)
CHECKED_AT = datetime(2026, 1, 10, tzinfo=timezone.utc)


@dataclass
class BuildInputs:
    """Raw tables and staging views of one build, keyed by their relation names."""

    spark: SparkSession
    raws: dict[str, DataFrame]
    staged: dict[str, DataFrame]

    def union(self) -> DataFrame:
        """The staged union without the campaign key."""
        return staged_union(*self.staged.values())

    def ads(self) -> DataFrame:
        """``int_all_ads_campaigns``: the staged union with the campaign key."""
        return int_all_ads_campaigns(*self.staged.values())


def load_inputs(spark: SparkSession, source_dir: str) -> BuildInputs:
    """The raw tables under ``source_dir`` and their (lazy) staging views."""
    raws = read_raw_tables(spark, source_dir)
    return BuildInputs(spark, raws, stage_all(raws, PLATFORMS))


def load_marts(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime | str | None = BUILD_AS_OF,
    days: int = CALENDAR_DAYS,
    convention: str = "iso",
    inputs: BuildInputs | None = None,
) -> Marts:
    """The marts built from ``source_dir`` with the campaign-day pre-aggregate materialized.

    Raw payloads are parsed once; every mart and every query over them reads the
    materialized pre-aggregate, which is far smaller than the raw rows.
    """
    inputs = inputs or load_inputs(spark, source_dir)
    daily = materialize(daily_campaign_spend(inputs.union()), "campaign_days")
    return marts_from_daily(spark, daily, as_of, days, convention)
