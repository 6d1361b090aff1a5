"""The star schema: campaign, platform and calendar dimensions around a daily spend fact.

All four marts derive from one campaign-day pre-aggregate (:func:`daily_campaign_spend`)
of the staged union. Its partial aggregation runs before the shuffle, so a campaign that
holds a large share of the rows never lands in one task, and the raw payloads are parsed
once per build however many marts read them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendstar.functions.clock import as_of_timestamp
from spendstar.functions.keys import surrogate_key
from spendstar.operators.staging import normalize
from spendstar.operators.unions import staged_union
from spendstar.platforms import PLATFORMS, PlatformSpec

CALENDAR_DAYS = 730
SPEND_TYPE = "decimal(20,2)"

DAILY_KEYS = ("platform", "campaign_id", "ad_date")
# Row counters of the pre-aggregate; they add up across batches and levels of grouping.
DAILY_COUNTERS = ("number_of_records", "null_cost_records", "null_name_records", "negative_cost_records")


def _audit(df: DataFrame, as_of: datetime | str | None) -> DataFrame:
    stamp = as_of_timestamp(as_of)
    return df.withColumn("dbt_created_at", stamp).withColumn("dbt_updated_at", stamp)


def _sync_order() -> Column:
    """One number that orders rows by ``synced_timestamp``, then ``raw_id``; NULLs come first.

    Unlike a struct of the two, its maximum can be kept in a hash aggregation.
    """
    time, raw_id = F.col("synced_timestamp"), F.col("raw_id")
    seconds = F.unix_date(time.cast("date")).cast("long") * 86_400 + F.hour(time) * 3_600 + F.minute(time) * 60
    # The seconds part is a decimal with the microseconds.
    micros = seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")
    earliest, ids = F.lit(-(10**18)), F.lit(Decimal(2 * 10**19))
    return F.coalesce(micros, earliest).cast("decimal(19,0)") * ids + F.coalesce(raw_id, F.lit(-(2**63 - 1))).cast("decimal(19,0)")


def daily_campaign_spend(ads: DataFrame) -> DataFrame:
    """One row per (platform, campaign_id, ad_date) of a staged union, NULL dates included.

    Columns: the keys, ``campaign_sk``, ``total_ad_cost`` (exact sum, NULL when every cost
    is NULL), the row counters ``number_of_records``, ``null_cost_records``,
    ``null_name_records`` and ``negative_cost_records``, and ``latest_name``, a struct whose
    maximum picks the name on the latest synced row (ties: larger raw_id, then a non-NULL
    and larger name). The counters let data checks over the staged rows read this small
    aggregate instead of parsing the payloads again.

    The raw rows are aggregated by name as well. That keeps text out of the aggregated values,
    so they are combined by hash; only the few rows per campaign day and name are sorted.
    """
    by_name = ads.groupBy(*DAILY_KEYS, "campaign_name").agg(
        F.sum("ad_cost").alias("total_ad_cost"),
        F.count(F.lit(1)).alias("number_of_records"),
        F.count_if(F.col("ad_cost").isNull()).alias("null_cost_records"),
        F.count_if(F.col("campaign_name").isNull()).alias("null_name_records"),
        F.count_if(F.col("ad_cost") < 0).alias("negative_cost_records"),
        F.max(_sync_order()).alias("synced"),
    )
    latest = F.struct("synced", F.col("campaign_name").isNotNull().alias("has_name"), "campaign_name")
    daily = by_name.groupBy(*DAILY_KEYS).agg(
        F.sum("total_ad_cost").cast(SPEND_TYPE).alias("total_ad_cost"),
        *[F.sum(c).alias(c) for c in DAILY_COUNTERS],
        F.max(latest).alias("latest_name"),
    )
    return daily.withColumn("campaign_sk", surrogate_key("campaign_id", "platform"))


def dim_campaigns(daily: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """One row per campaign key with its id, platform and latest synced name (type 1)."""
    campaigns = daily.groupBy("platform", "campaign_id").agg(F.max("latest_name").alias("latest_name"))
    out = campaigns.select(
        surrogate_key("campaign_id", "platform").alias("campaign_sk"),
        "campaign_id",
        F.col("latest_name.campaign_name").alias("campaign_name"),
        "platform",
    )
    return _audit(out, as_of)


def dim_platforms(
    spark: SparkSession, specs: tuple[PlatformSpec, ...] = PLATFORMS, as_of: datetime | str | None = None
) -> DataFrame:
    """The fixed platform dimension, keyed on the MD5 of the platform name."""
    schema = StructType([StructField("platform_name", StringType()), StructField("platform_description", StringType())])
    rows = spark.createDataFrame([(s.name, s.description) for s in specs], schema)
    out = rows.select(surrogate_key("platform_name").alias("platform_sk"), "platform_name", "platform_description")
    return _audit(out, as_of)


def dim_dates(
    ads: DataFrame,
    as_of: datetime | str | None = None,
    days: int = CALENDAR_DAYS,
    convention: str = "iso",
) -> DataFrame:
    """``days`` consecutive days from the earliest non-NULL ``ad_date`` of ``ads``.

    ``convention='iso'``: Monday = 1 to Sunday = 7, full English day names, Saturday and
    Sunday are weekend. ``convention='sunday0'``: Sunday = 0 to Saturday = 6, three-letter
    names, and only Saturday (day 6) counts as weekend. Empty when no date exists.
    """
    if days < 1:
        raise ValueError("days must be positive")
    start = ads.agg(F.min("ad_date").alias("start"))
    dates = start.select(F.explode(F.sequence("start", F.date_add("start", days - 1))).alias("full_date"))
    d = F.col("full_date")
    if convention == "iso":
        day_of_week = F.weekday(d) + 1
        day_name = F.date_format(d, "EEEE")
    elif convention == "sunday0":
        day_of_week = F.dayofweek(d) - 1
        day_name = F.date_format(d, "EEE")
    else:
        raise ValueError(f"unknown weekday convention {convention!r}")
    out = dates.select(
        surrogate_key(d).alias("date_sk"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        day_of_week.cast("int").alias("day_of_week"),
        day_name.alias("day_name"),
        (day_of_week >= 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )
    return _audit(out, as_of)


def fct_from_daily(
    daily: DataFrame,
    dates: DataFrame,
    platforms: DataFrame,
    as_of: datetime | str | None = None,
) -> DataFrame:
    """The daily spend fact from the campaign-day pre-aggregate.

    Rows whose date is NULL or outside the calendar are dropped; an unknown platform keeps
    its rows with a NULL ``platform_sk``. Both dimensions are broadcast: the platform table
    is fixed and the calendar holds one row per day it spans, however large the data.
    """
    cal = F.broadcast(dates.select("date_sk", "full_date"))
    plat = F.broadcast(platforms.select("platform_sk", "platform_name"))
    # Null-safe equality: the calendar holds no NULL, so NULL dates still find no match,
    # but no NOT NULL filter is inferred and pushed below the pre-aggregate, where it would
    # parse every raw payload a second time when ``daily`` is not materialized.
    joined = daily.join(cal, daily["ad_date"].eqNullSafe(cal["full_date"]), "inner").join(
        plat, daily["platform"] == plat["platform_name"], "left"
    )
    out = joined.select("campaign_sk", "date_sk", "platform_sk", "total_ad_cost", "number_of_records")
    return _audit(out, as_of)


def fct_campaign_performance(
    ads: DataFrame,
    dates: DataFrame,
    platforms: DataFrame,
    as_of: datetime | str | None = None,
) -> DataFrame:
    """Summed cost and record count per campaign, calendar day and platform key.

    ``ads`` is the staged union (with or without ``campaign_sk``). Re-reported and repeated
    raw rows are all added, never deduplicated.
    """
    return fct_from_daily(daily_campaign_spend(ads), dates, platforms, as_of)


@dataclass
class Marts:
    """The four marts of one build, plus the campaign-day pre-aggregate they share."""

    daily: DataFrame
    dim_campaigns: DataFrame
    dim_platforms: DataFrame
    dim_dates: DataFrame
    fct_campaign_performance: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The four marts keyed by table name."""
        return {
            "dim_campaigns": self.dim_campaigns,
            "dim_platforms": self.dim_platforms,
            "dim_dates": self.dim_dates,
            "fct_campaign_performance": self.fct_campaign_performance,
        }


def stage_all(raws: Mapping[str, DataFrame], specs: tuple[PlatformSpec, ...] = PLATFORMS, strict: bool = False) -> dict[str, DataFrame]:
    """Staging views keyed by view name, from raw tables keyed by raw table name."""
    return {s.staging_view: normalize(raws[s.raw_table], s, strict) for s in specs}


def marts_from_daily(
    spark: SparkSession,
    daily: DataFrame,
    as_of: datetime | str | None = None,
    days: int = CALENDAR_DAYS,
    convention: str = "iso",
    specs: tuple[PlatformSpec, ...] = PLATFORMS,
) -> Marts:
    """All marts from a campaign-day pre-aggregate."""
    dates = dim_dates(daily, as_of, days, convention)
    platforms = dim_platforms(spark, specs, as_of)
    return Marts(
        daily=daily,
        dim_campaigns=dim_campaigns(daily, as_of),
        dim_platforms=platforms,
        dim_dates=dates,
        fct_campaign_performance=fct_from_daily(daily, dates, platforms, as_of),
    )


def build_mart_frames(
    spark: SparkSession,
    raws: Mapping[str, DataFrame],
    as_of: datetime | str | None = None,
    days: int = CALENDAR_DAYS,
    convention: str = "iso",
    specs: tuple[PlatformSpec, ...] = PLATFORMS,
) -> Marts:
    """Raw tables through staging to the four marts, as lazy DataFrames."""
    staged = stage_all(raws, specs)
    daily = daily_campaign_spend(staged_union(*staged.values()))
    return marts_from_daily(spark, daily, as_of, days, convention, specs)
