"""Dashboard queries over the star schema.

Every function takes mart DataFrames and returns a DataFrame. The calendar and platform
dimensions have a fixed size bound (calendar days, known platforms), so they are
broadcast; the campaign dimension grows with the data and is joined by key, leaving the
strategy to adaptive execution. Costs stay exact decimals throughout.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstar.operators.ordered_scan import ordered_scan
from spendstar.platforms import PLATFORM_NAMES


def _cost_sum(col: str = "total_ad_cost") -> Column:
    return F.sum(col).cast("decimal(30,2)").alias("total_ad_cost")


def _with_dates(fct: DataFrame, dates: DataFrame, *cols: str) -> DataFrame:
    cal = F.broadcast(dates.select("date_sk", *cols))
    return fct.join(cal, "date_sk")


def _with_platforms(fct: DataFrame, platforms: DataFrame) -> DataFrame:
    plat = F.broadcast(platforms.select("platform_sk", "platform_name"))
    return fct.join(plat, "platform_sk")


def spend_by_platform_day(fct: DataFrame, dates: DataFrame, platforms: DataFrame) -> DataFrame:
    """Spend per platform and calendar day; fact rows without a known platform are left out."""
    rows = _with_platforms(_with_dates(fct, dates, "full_date"), platforms)
    return rows.groupBy("platform_name", "full_date").agg(
        _cost_sum(), F.sum("number_of_records").alias("number_of_records")
    )


def spend_by_platform(fct: DataFrame, platforms: DataFrame) -> DataFrame:
    """Total spend, distinct campaigns, active days and records per platform."""
    rows = _with_platforms(fct, platforms)
    return rows.groupBy("platform_name").agg(
        _cost_sum(),
        F.count_distinct("campaign_sk").alias("campaigns"),
        F.count_distinct("date_sk").alias("active_days"),
        F.sum("number_of_records").alias("number_of_records"),
    )


def spend_by_campaign(fct: DataFrame, dates: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Lifetime spend per campaign with its current name and platform.

    The fact is aggregated to one row per campaign before the join with the campaign
    dimension, so the join moves one row per campaign instead of one per campaign-day.
    """
    per_campaign = _with_dates(fct, dates, "full_date").groupBy("campaign_sk").agg(
        _cost_sum(),
        F.count(F.lit(1)).alias("active_days"),
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.sum("number_of_records").alias("number_of_records"),
    )
    dim = campaigns.select("campaign_sk", "campaign_id", "campaign_name", "platform")
    return per_campaign.join(dim, "campaign_sk", "left").select(
        "campaign_sk",
        "campaign_id",
        "campaign_name",
        "platform",
        "total_ad_cost",
        "active_days",
        "first_date",
        "last_date",
        "number_of_records",
    )


def spend_by_month(fct: DataFrame, dates: DataFrame, platforms: DataFrame) -> DataFrame:
    """Monthly spend, distinct campaigns and records per platform."""
    rows = _with_platforms(_with_dates(fct, dates, "year", "month"), platforms)
    return rows.groupBy("year", "month", "platform_name").agg(
        _cost_sum(),
        F.count_distinct("campaign_sk").alias("campaigns"),
        F.sum("number_of_records").alias("number_of_records"),
    )


def spend_by_week(fct: DataFrame, dates: DataFrame, platforms: DataFrame) -> DataFrame:
    """Weekly spend per platform by calendar year and ISO week, as stored in the calendar."""
    rows = _with_platforms(_with_dates(fct, dates, "year", "week", "full_date"), platforms)
    return rows.groupBy("year", "week", "platform_name").agg(
        _cost_sum(),
        F.count_distinct("full_date").alias("days"),
        F.sum("number_of_records").alias("number_of_records"),
    )


def _avg_daily(total: str = "total_ad_cost", days: str = "days") -> Column:
    return (F.col(total).cast("double") / F.col(days)).alias("avg_daily_cost")


def spend_by_day_of_week(fct: DataFrame, dates: DataFrame, platforms: DataFrame) -> DataFrame:
    """Spend per weekday and platform, with days of spend and the average per day."""
    rows = _with_platforms(_with_dates(fct, dates, "day_of_week", "day_name", "full_date"), platforms)
    out = rows.groupBy("day_of_week", "day_name", "platform_name").agg(
        _cost_sum(), F.count_distinct("full_date").alias("days")
    )
    return out.select("day_of_week", "day_name", "platform_name", "total_ad_cost", "days", _avg_daily())


def spend_weekend_vs_weekday(fct: DataFrame, dates: DataFrame, platforms: DataFrame) -> DataFrame:
    """Average daily spend on weekend days against weekdays, per platform."""
    rows = _with_platforms(_with_dates(fct, dates, "is_weekend", "full_date"), platforms)
    out = rows.groupBy("platform_name", "is_weekend").agg(_cost_sum(), F.count_distinct("full_date").alias("days"))
    return out.select("platform_name", "is_weekend", "total_ad_cost", "days", _avg_daily())


def top_campaigns_by_platform(by_campaign: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with the highest total spend on each platform.

    Ranked by spend descending, then campaign key ascending. The ``rank <= k`` filter over
    ``row_number`` lets Spark keep only the top ``k`` per platform in each task before the
    shuffle, so a platform with many campaigns does not move them all to one task.
    """
    w = Window.partitionBy("platform").orderBy(F.col("total_ad_cost").desc(), F.col("campaign_sk").asc())
    ranked = by_campaign.where(F.col("total_ad_cost").isNotNull()).withColumn("spend_rank", F.row_number().over(w))
    return ranked.where(F.col("spend_rank") <= k).select(
        "platform", "spend_rank", "campaign_sk", "campaign_id", "campaign_name", "total_ad_cost"
    )


def platform_spend_share_by_month(by_month: DataFrame) -> DataFrame:
    """Each platform's share of the month's spend across platforms."""
    platform_cost = F.coalesce(F.col("total_ad_cost"), F.lit(0)).cast("decimal(30,2)")
    rows = by_month.select("year", "month", "platform_name", platform_cost.alias("platform_cost"))
    totals = rows.groupBy("year", "month").agg(F.sum("platform_cost").cast("decimal(30,2)").alias("month_cost"))
    out = rows.join(totals, ["year", "month"])
    share = F.when(F.col("month_cost") != 0, F.col("platform_cost").cast("double") / F.col("month_cost").cast("double"))
    return out.select("year", "month", "platform_name", "platform_cost", "month_cost", share.alias("share"))


def platform_day_over_day_change(by_platform_day: DataFrame) -> DataFrame:
    """Day-over-day change of each platform's spend; the previous day must be the calendar day before."""
    day_cost = F.coalesce(F.col("total_ad_cost"), F.lit(0)).cast("decimal(30,2)")
    today = by_platform_day.select("platform_name", "full_date", day_cost.alias("day_cost"))
    yesterday = today.select(
        "platform_name",
        F.date_add("full_date", 1).alias("full_date"),
        F.col("day_cost").alias("prev_day_cost"),
    )
    out = today.join(yesterday, ["platform_name", "full_date"], "left")
    change = (F.col("day_cost") - F.col("prev_day_cost")).cast("decimal(31,2)")
    ratio = F.when(F.col("prev_day_cost") != 0, change.cast("double") / F.col("prev_day_cost").cast("double"))
    return out.select(
        "platform_name", "full_date", "day_cost", "prev_day_cost", change.alias("change"), ratio.alias("change_ratio")
    )


def platform_rolling_7day_spend(
    dates: DataFrame, by_platform_day: DataFrame, platform_names: tuple[str, ...] = PLATFORM_NAMES
) -> DataFrame:
    """Seven-day rolling spend per platform over every calendar day, days without spend as 0.

    The grid is the calendar times the known platforms (both bounded); the window is
    partitioned by platform and ordered by day, so each partition holds at most one row
    per calendar day.
    """
    names = F.array(*[F.lit(n) for n in platform_names])
    grid = dates.select("full_date", F.explode(names).alias("platform_name"))
    spend = by_platform_day.select("platform_name", "full_date", "total_ad_cost")
    rows = grid.join(spend, ["platform_name", "full_date"], "left").withColumn(
        "day_cost", F.coalesce(F.col("total_ad_cost"), F.lit(0)).cast("decimal(30,2)")
    )
    # The calendar has one row per day, so the six preceding rows are the six preceding days.
    w = Window.partitionBy("platform_name").orderBy("full_date").rowsBetween(-6, Window.currentRow)
    rolling = F.sum("day_cost").over(w).cast("decimal(38,2)")
    days = F.count(F.lit(1)).over(w)
    return rows.select(
        "platform_name",
        "full_date",
        "day_cost",
        rolling.alias("rolling_7d_cost"),
        (rolling.cast("double") / days).alias("rolling_7d_avg"),
    )


def campaign_spend_share_within_platform(by_campaign: DataFrame) -> DataFrame:
    """Each campaign's share of its platform's spend and the running share down the ranking.

    Platform totals are an aggregate joined back (one row per platform). The running share
    uses :func:`ordered_scan`, which splits each platform's ranking into key ranges across
    tasks instead of sorting a whole platform in one task.
    """
    cost = F.coalesce(F.col("total_ad_cost"), F.lit(0)).cast("decimal(30,2)")
    rows = by_campaign.select("campaign_sk", "platform", cost.alias("campaign_cost"))
    totals = rows.groupBy("platform").agg(F.sum("campaign_cost").cast("decimal(38,2)").alias("platform_cost"))
    shared = rows.join(F.broadcast(totals), "platform").withColumn(
        "share",
        F.when(
            F.col("platform_cost") != 0, F.col("campaign_cost").cast("double") / F.col("platform_cost").cast("double")
        ),
    )
    scanned = ordered_scan(
        shared,
        keys=["platform"],
        order=[F.col("campaign_cost").desc(), F.col("campaign_sk").asc()],
        sums={"cumulative_share": "share"},
    )
    return scanned.select("campaign_sk", "platform", "campaign_cost", "platform_cost", "share", "cumulative_share")


def campaign_spend_in_period(
    fct: DataFrame,
    dates: DataFrame,
    platforms: DataFrame,
    campaigns: DataFrame,
    platform: str,
    start: date,
    end: date,
) -> DataFrame:
    """Spend per campaign of one platform between two dates, both inclusive."""
    cal = F.broadcast(dates.where(F.col("full_date").between(F.lit(start), F.lit(end))).select("date_sk"))
    plat = F.broadcast(platforms.where(F.col("platform_name") == platform).select("platform_sk"))
    per_campaign = (
        fct.join(cal, "date_sk")
        .join(plat, "platform_sk")
        .groupBy("campaign_sk")
        .agg(_cost_sum(), F.count(F.lit(1)).alias("active_days"))
    )
    names = campaigns.select("campaign_sk", "campaign_name")
    return per_campaign.join(names, "campaign_sk", "left").select(
        "campaign_sk", "campaign_name", "total_ad_cost", "active_days"
    )


def spend_by_campaign_month(fct: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly spend, active days and records per campaign."""
    rows = _with_dates(fct, dates, "year", "month")
    return rows.groupBy("campaign_sk", "year", "month").agg(
        _cost_sum(),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("number_of_records").alias("number_of_records"),
    )


def new_campaigns_by_month(fct: DataFrame, dates: DataFrame, platforms: DataFrame) -> DataFrame:
    """Campaigns whose first fact day falls in each month, and their spend in that month."""
    rows = _with_platforms(_with_dates(fct, dates, "year", "month", "full_date"), platforms)
    months = rows.groupBy("campaign_sk", "platform_name", "year", "month").agg(
        F.min("full_date").alias("first_day"), F.sum("total_ad_cost").alias("month_cost")
    )
    # The earliest month of each campaign: the minimum over (first_day, ...) structs.
    first = months.groupBy("campaign_sk", "platform_name").agg(
        F.min(F.struct("first_day", "year", "month", "month_cost")).alias("start")
    )
    return first.groupBy(
        F.col("start.year").alias("year"), F.col("start.month").alias("month"), "platform_name"
    ).agg(
        F.count(F.lit(1)).alias("new_campaigns"),
        F.coalesce(F.sum("start.month_cost"), F.lit(0)).cast("decimal(30,2)").alias("first_month_cost"),
    )


def campaign_running_spend(fct: DataFrame, dates: DataFrame) -> DataFrame:
    """Cumulative spend of each campaign through each of its fact days.

    The window is partitioned by campaign; a campaign has at most one fact row per
    calendar day, so no partition outgrows the calendar.
    """
    rows = _with_dates(fct, dates, "full_date").select(
        "campaign_sk", "full_date", F.coalesce(F.col("total_ad_cost"), F.lit(0)).cast("decimal(20,2)").alias("day_cost")
    )
    w = Window.partitionBy("campaign_sk").orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "campaign_sk",
        "full_date",
        "day_cost",
        F.sum("day_cost").over(w).cast("decimal(30,2)").alias("cumulative_cost"),
        F.row_number().over(w).cast("int").alias("day_number"),
    )


def campaign_spend_spikes(
    fct: DataFrame, dates: DataFrame, campaigns: DataFrame, days: int = 28, min_days: int = 7, factor: int = 3
) -> DataFrame:
    """Campaign days that cost more than ``factor`` times the mean of the campaign's recent spend days.

    Recent are fact rows dated 1 to ``days`` calendar days earlier; there must be ``min_days`` of
    them. The window is framed by dates, so days without spend take no part. Means are compared as
    exact products. A campaign has one fact row per calendar day at most, which bounds its window.
    """
    rows = _with_dates(fct, dates, "full_date").select(
        "campaign_sk", "full_date", F.coalesce(F.col("total_ad_cost"), F.lit(0)).cast("decimal(20,2)").alias("day_cost")
    )
    recent = Window.partitionBy("campaign_sk").orderBy(F.unix_date("full_date")).rangeBetween(-days, -1)
    compared = rows.select(
        "*", F.count(F.lit(1)).over(recent).alias("baseline_days"), F.sum("day_cost").over(recent).cast("decimal(30,2)").alias("baseline_cost")
    )
    spikes = compared.where(
        (F.col("baseline_days") >= min_days)
        & (F.col("day_cost") > 0)
        & (F.col("day_cost") * F.col("baseline_days") > factor * F.col("baseline_cost"))
    )
    return spikes.join(campaigns.select("campaign_sk", "campaign_name", "platform"), "campaign_sk", "left").select(
        "campaign_sk", "full_date", "campaign_name", "platform", "day_cost", "baseline_days", "baseline_cost"
    )


def campaign_flights(fct: DataFrame, dates: DataFrame, campaigns: DataFrame, longest_pause: int = 7) -> DataFrame:
    """When each campaign was on air: runs of spend days at most ``longest_pause`` days apart.

    Spend days have a cost above 0. ``pause_days`` counts from the last day of the flight before
    to the first of this one. A campaign has one fact row per calendar day at most, which bounds
    its window.
    """
    rows = _with_dates(fct, dates, "full_date").where("total_ad_cost > 0")
    by_date = Window.partitionBy("campaign_sk").orderBy("full_date")
    gap = F.date_diff("full_date", F.lag("full_date").over(by_date))
    rows = rows.select("campaign_sk", "full_date", "total_ad_cost", F.when(gap > longest_pause, gap).alias("pause"))
    flights = rows.withColumn("flight_no", (F.count("pause").over(by_date) + 1).cast("int")).groupBy("campaign_sk", "flight_no").agg(
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.count(F.lit(1)).alias("spend_days"),
        _cost_sum(),
        F.max("pause").alias("pause_days"),
    )
    return flights.join(campaigns.select("campaign_sk", "campaign_name", "platform"), "campaign_sk", "left").select(
        "campaign_sk", "flight_no", "campaign_name", "platform", "first_date", "last_date", "spend_days", "total_ad_cost", "pause_days"
    )


def approx_campaign_day_cost_quantiles(fct: DataFrame, platforms: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily campaign spend per platform.

    ``percentile_approx`` keeps a bounded sketch per platform and task; with the default
    accuracy its rank error is at most n / accuracy.
    """
    rows = _with_platforms(fct.where(F.col("total_ad_cost").isNotNull()), platforms)
    out = rows.groupBy("platform_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("total_ad_cost").cast("double"), [0.5, 0.9], accuracy).alias("q"),
    )
    return out.select("platform_name", "n", F.col("q")[0].alias("p50_cost"), F.col("q")[1].alias("p90_cost"))


def preview_table(df: DataFrame, n: int = 10) -> DataFrame:
    """An unordered preview of ``n`` rows."""
    return df.limit(n)


_DATE_ATTRIBUTES = ("full_date", "year", "month", "week", "day_of_week", "day_name", "is_weekend", "is_holiday")
_PLATFORM_ATTRIBUTES = ("platform_name", "platform_description")
_CAMPAIGN_ATTRIBUTES = ("campaign_id", "campaign_name", "platform")


def spend_by(
    fct: DataFrame,
    dates: DataFrame,
    platforms: DataFrame,
    campaigns: DataFrame,
    by: list[str],
    where: Column | str | None = None,
    where_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Total spend, records and fact rows grouped by campaign, platform or calendar attributes.

    ``where`` filters the joined rows before grouping: SQL text, or a column whose attributes
    ``where_columns`` names. An unknown attribute is an error. Only the dimensions that ``by`` and ``where_columns`` need are
    joined: calendar and platform by broadcast (both bounded), campaigns by key. When the
    filter does not read campaign attributes, the fact is first aggregated to one row per
    campaign and group, so the campaign join moves one row per campaign and group.
    """
    if isinstance(where, str):
        attributes = _DATE_ATTRIBUTES + _PLATFORM_ATTRIBUTES + _CAMPAIGN_ATTRIBUTES
        # A word that only looks like an attribute costs a join, nothing else.
        where_columns = tuple(a for a in attributes if re.search(rf"\b{a}\b", where, re.IGNORECASE))
        where = F.expr(where)
    needed = set(by) | set(where_columns)
    unknown = needed - set(_DATE_ATTRIBUTES + _PLATFORM_ATTRIBUTES + _CAMPAIGN_ATTRIBUTES + ("campaign_sk",))
    if unknown:
        raise ValueError(f"unknown attributes {sorted(unknown)}")
    rows = fct
    date_cols = [c for c in _DATE_ATTRIBUTES if c in needed]
    if date_cols:
        rows = _with_dates(rows, dates, *date_cols)
    plat_cols = [c for c in _PLATFORM_ATTRIBUTES if c in needed]
    if plat_cols:
        rows = rows.join(F.broadcast(platforms.select("platform_sk", *plat_cols)), "platform_sk")
    campaign_cols = [c for c in _CAMPAIGN_ATTRIBUTES if c in needed]
    dim = campaigns.select("campaign_sk", *campaign_cols)
    metrics = [F.sum("total_ad_cost"), F.sum("number_of_records"), F.count(F.lit(1))]
    if campaign_cols and set(where_columns) & set(campaign_cols):
        rows = rows.join(dim, "campaign_sk", "left").where(where)
        grouped = rows.groupBy(*by).agg(*metrics)
    else:
        if where is not None:
            rows = rows.where(where)
        if campaign_cols:
            keys = [c for c in by if c not in campaign_cols and c != "campaign_sk"]
            per_campaign = rows.groupBy("campaign_sk", *keys).agg(
                F.sum("total_ad_cost").alias("c"), F.sum("number_of_records").alias("r"), F.count(F.lit(1)).alias("n")
            )
            rows = per_campaign.join(dim, "campaign_sk", "left")
            metrics = [F.sum("c"), F.sum("r"), F.sum("n")]
        grouped = rows.groupBy(*by).agg(*metrics)
    cost, records, fact_rows = grouped.columns[len(by):]
    return grouped.select(
        *by,
        F.col(cost).cast("decimal(30,2)").alias("total_ad_cost"),
        F.col(records).cast("bigint").alias("number_of_records"),
        F.col(fact_rows).cast("bigint").alias("fact_rows"),
    )
