"""Questions answered from the stored marts, without touching the raw data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendstar.operators import analytics as A
from spendstar.plans.build import MART_TABLES
from spendstar.sources.tables import read_table


def published_marts(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The four stored marts of ``database``, by name."""
    return {name: read_table(spark, f"{database}.{name}") for name in MART_TABLES}


def spend_by(spark: SparkSession, database: str, by: Sequence[str], where: str | None = None) -> DataFrame:
    """Total spend and records by any attributes of campaigns, platforms and the calendar.

    ``where`` is an SQL condition on such attributes, for example
    ``"year = 2024 and platform_name <> 'TikTok Ads'"``.
    """
    if not by:
        raise ValueError("choose at least one attribute")
    marts = published_marts(spark, database)
    totals = A.spend_by(
        marts["fct_campaign_performance"], marts["dim_dates"], marts["dim_platforms"], marts["dim_campaigns"], list(by), where
    )
    return totals.drop("fact_rows")
