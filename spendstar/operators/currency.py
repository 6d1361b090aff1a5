"""Spend in US dollars: costs declared in another currency, converted at the rate of their day."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendstar.functions.keys import surrogate_key
from spendstar.operators.staging import normalize
from spendstar.platforms import PLATFORMS, PlatformSpec

HOME_CURRENCY = "USD"
CURRENCY_FIELD = "currency"


def daily_rates(rates: DataFrame, until: DataFrame) -> DataFrame:
    """``usd_rate`` of each ``currency`` for every ``ad_date`` from its first rate to the only date in ``until``.

    A day without a rate has that of the latest day before it. Withdrawn (NULL) and non-positive
    rates don't count; of several for one day the last published does, then the one with the
    larger ``rate_id``.
    """
    usable = rates.where("usd_rate > 0").groupBy("currency", "rate_date")
    latest = usable.agg(F.max(F.struct("published_at", "rate_id", "usd_rate")).alias("rate"))
    by_day = Window.partitionBy("currency").orderBy("rate_date")
    last = F.coalesce(F.date_sub(F.lead("rate_date").over(by_day), 1), until.scalar())
    spans = latest.withColumn("last", last).where(F.col("last") >= F.col("rate_date"))
    return spans.select("currency", F.explode(F.sequence("rate_date", "last")).alias("ad_date"), "rate.usd_rate")


def fct_campaign_performance_usd(
    raws: Mapping[str, DataFrame],
    rates: DataFrame,
    dates: DataFrame,
    platforms: DataFrame,
    specs: tuple[PlatformSpec, ...] = PLATFORMS,
) -> DataFrame:
    """The daily spend fact with every cost in US dollars.

    A cost in another currency is multiplied by the latest rate on or before its day and rounded half
    away from zero to cents, row by row. ``unconverted_records`` counts costs without a usable
    rate, which are left out of ``total_ad_cost_usd``. Other keys and counts are those of the fact.

    Dollars are added up before anything is joined, and other costs counted by amount, so a campaign
    holding many of the rows meets the rates as a few rows per day.
    """
    staged = [normalize(raws[s.raw_table], s, further_fields={"currency": CURRENCY_FIELD}) for s in specs]
    rows = reduce(DataFrame.unionByName, [s.withColumn("campaign_id", F.col("campaign_id").cast("string")) for s in staged])
    rows = rows.withColumn("currency", F.coalesce("currency", F.lit(HOME_CURRENCY)))
    home = F.col("currency") == HOME_CURRENCY
    amounts = rows.groupBy(
        "platform", "campaign_id", "ad_date", "currency", F.when(~home, F.col("ad_cost")).alias("foreign_cost")
    ).agg(F.sum(F.when(home, F.col("ad_cost"))).alias("usd"), F.count(F.lit(1)).alias("records"))

    priced = daily_rates(rates, dates.agg(F.max("full_date")))
    converted = F.round(F.col("foreign_cost") * F.col("usd_rate"), 2).cast("decimal(20,2)") * F.col("records")
    spend = amounts.join(priced, ["currency", "ad_date"], "left").groupBy("platform", "campaign_id", "ad_date").agg(
        F.sum(F.coalesce("usd", converted)).cast("decimal(30,2)").alias("total_ad_cost_usd"),
        F.sum("records").alias("number_of_records"),
        F.sum(F.when(F.col("foreign_cost").isNotNull() & F.col("usd_rate").isNull(), F.col("records")).otherwise(0)).alias("unconverted_records"),
    )
    calendar = F.broadcast(dates.select("date_sk", "full_date"))
    names = F.broadcast(platforms.select("platform_sk", F.col("platform_name").alias("platform")))
    # Null-safe, so that no filter on the date is pushed below the payload parse.
    dated = spend.join(calendar, spend["ad_date"].eqNullSafe(calendar["full_date"]))
    return dated.join(names, "platform", "left").select(
        surrogate_key("campaign_id", "platform").alias("campaign_sk"),
        "date_sk",
        "platform_sk",
        "total_ad_cost_usd",
        "number_of_records",
        "unconverted_records",
    )
