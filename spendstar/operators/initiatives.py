"""Campaigns that run under one name on several platforms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.platforms import PLATFORMS


def match_name(name: str | None) -> str | None:
    """The letters and digits of ``name`` in compatibility form without case; None if there are none.

    Case, spaces, punctuation and the way accents are composed make no difference; accents do.
    """
    folded = unicodedata.normalize("NFKC", name or "").casefold()
    return "".join(c for c in folded if unicodedata.category(c)[0] in "LN") or None


def _match_names(names: pd.Series) -> pd.Series:
    return names.map(match_name)


def cross_platform_campaign_spend(by_campaign: DataFrame) -> DataFrame:
    """Lifetime spend per campaign name on each platform and in all, however the name is written.

    ``by_campaign`` is :func:`spendstar.operators.analytics.spend_by_campaign`. Campaigns are added
    up by their exact name first, so each distinct name is folded once. Campaigns without a
    name, or without a letter or digit in it, form one group.
    """

    def columns(p) -> tuple[str, str]:
        key = p.staging_view.removeprefix("stg_")
        return f"{key}_cost", f"{key}_campaigns"

    own = [F.col("platform") == p.name for p in PLATFORMS]
    per_name = by_campaign.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("campaigns"),
        *[F.sum(F.when(o, F.col("total_ad_cost"))).alias(columns(p)[0]) for o, p in zip(own, PLATFORMS, strict=True)],
        *[F.count_if(o).alias(columns(p)[1]) for o, p in zip(own, PLATFORMS, strict=True)],
    )
    groups = per_name.groupBy(F.pandas_udf(_match_names, "string")("campaign_name").alias("match_name")).agg(
        F.sum("campaigns").alias("campaigns"),
        *[F.coalesce(F.sum(columns(p)[0]), F.lit(0)).cast("decimal(30,2)").alias(columns(p)[0]) for p in PLATFORMS],
        *[F.sum(columns(p)[1]).alias(columns(p)[1]) for p in PLATFORMS],
    )
    present = [F.when(F.col(columns(p)[1]) > 0, 1).otherwise(0) for p in PLATFORMS]
    costs = [F.col(columns(p)[0]) for p in PLATFORMS]
    return groups.select(
        "match_name",
        sum(present[1:], present[0]).cast("int").alias("platform_count"),
        "campaigns",
        *costs,
        sum(costs[1:], costs[0]).cast("decimal(38,2)").alias("total_ad_cost"),
    )
