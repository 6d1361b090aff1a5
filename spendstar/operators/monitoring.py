"""Ingestion monitoring and reconciliation: payload faults, landing volume, redeliveries,
schema drift, source freshness, sync latency, id collisions and where spend is dropped.

Row-level outputs that keep only some rows are written as an ``explode`` of the reasons
that apply, rather than a filter on parsed values. A filter would be pushed below the
payload parse and parse every payload twice; the generator keeps one parse per row.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from spendstar.functions.clock import as_of_date, as_of_timestamp_ntz
from spendstar.functions.keys import NULL_KEY_PART
from spendstar.functions.payload import (
    field_text,
    is_container,
    to_money,
    to_spend_date,
    to_whole_number,
)
from spendstar.platforms import PLATFORMS, PlatformSpec, spec_for_table

FAULT_REASONS = ("null_payload", "invalid_json", "bad_campaign_id", "bad_cost", "bad_date")
STALE_AFTER_HOURS = 24
LATE_AFTER_DAYS = 7


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _explode_reasons(reasons: list[Column]) -> Column:
    return F.explode(F.array_compact(F.array(*reasons)))


def _parsed(raw: DataFrame) -> tuple[DataFrame, Column, Column]:
    """``raw`` with a ``_payload`` VARIANT column; returns (frame, is_null, is_invalid)."""
    payload = F.col("raw_payload")
    if isinstance(raw.schema["raw_payload"].dataType, VariantType):
        frame = raw.withColumn("_payload", payload)
        invalid = payload.isNotNull() & ~F.schema_of_variant(payload).startswith("OBJECT")
    else:
        frame = raw.withColumn("_payload", F.try_parse_json(payload))
        invalid = payload.isNotNull() & (F.col("_payload").isNull() | ~payload.rlike(r"^\s*\{"))
    return frame, payload.isNull(), invalid


def payload_faults(raw: DataFrame, spec: PlatformSpec) -> DataFrame:
    """(source_table, id, synced_timestamp, reason) for each fault of each raw row.

    Reasons: 'null_payload'; 'invalid_json' (not one JSON object, or a repeated key); and
    for parsed payloads 'bad_campaign_id', 'bad_cost', 'bad_date' when the field is present,
    not JSON null and cannot be read as its type. Missing fields and JSON nulls are not
    faults. A row with several faults appears once per fault.
    """
    frame, is_null, invalid = _parsed(raw)
    v = F.col("_payload")
    id_text = field_text(v, spec.id_field)
    cost_text = field_text(v, spec.cost_field)
    date_text = field_text(v, spec.date_field)
    if spec.numeric_id:
        bad_id = id_text.isNotNull() & to_whole_number(id_text).isNull()
    else:
        bad_id = (id_text.startswith("{") | id_text.startswith("[")) & is_container(v, spec.id_field)
    ok = ~is_null & ~invalid
    reasons = [
        F.when(is_null, F.lit("null_payload")),
        F.when(invalid, F.lit("invalid_json")),
        F.when(ok & bad_id, F.lit("bad_campaign_id")),
        F.when(ok & cost_text.isNotNull() & to_money(cost_text).isNull(), F.lit("bad_cost")),
        F.when(ok & date_text.isNotNull() & to_spend_date(date_text).isNull(), F.lit("bad_date")),
    ]
    return frame.select(
        F.lit(spec.raw_table).alias("source_table"), "id", "synced_timestamp", _explode_reasons(reasons).alias("reason")
    )


def validate_raw_payloads(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw row a strict build would reject, once per reason, across all raw tables."""
    return _union([payload_faults(df, spec_for_table(name)) for name, df in raws.items()])


def landing_volume_by_day(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Rows landed per raw table and landing day, with NULL and unparseable payloads and distinct ids."""
    frames = []
    for name, raw in raws.items():
        frame, is_null, invalid = _parsed(raw)
        frames.append(
            frame.groupBy(F.to_date("synced_timestamp").alias("landed_on")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(is_null).alias("null_payloads"),
                F.count_if(invalid).alias("invalid_payloads"),
                F.count_distinct("id").alias("distinct_ids"),
            ).select(F.lit(name).alias("source_table"), "*")
        )
    return _union(frames)


def raw_redeliveries(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Ids landed more than once per raw table: copies, distinct (sync time, payload) versions, first and last sync.

    Payloads are compared as exact text. Only rows of ids that occur more than once are
    needed for that, so the ids are counted first (moving ids and sync times, not
    payloads), and the payload text of the few repeated ids is reached through a semi
    join: broadcast when the repeated ids are few, otherwise a shuffle join that Spark can
    front with a runtime Bloom filter, so the bulk of the payload text never moves. An id
    delivered a very large number of times makes that join skewed; adaptive execution's
    skew-join handling (on by default) splits it. The version count then groups by
    (id, version) first, which spreads such an id over many tasks.
    """
    frames = []
    for name, raw in raws.items():
        payload = F.col("raw_payload")
        if isinstance(raw.schema["raw_payload"].dataType, VariantType):
            payload = F.to_json(payload)
        repeated = (
            raw.groupBy("id")
            .agg(
                F.count(F.lit(1)).alias("copies"),
                F.min("synced_timestamp").alias("first_synced"),
                F.max("synced_timestamp").alias("last_synced"),
            )
            .where(F.col("copies") > 1)
        )
        version = F.struct(F.col("synced_timestamp"), payload.alias("payload"))
        versions = (
            raw.join(repeated.select("id"), "id", "left_semi")
            .groupBy("id")
            .agg(F.count_distinct(version).alias("distinct_versions"))
        )
        frames.append(
            repeated.join(versions, "id").select(
                F.lit(name).alias("source_table"), "id", "copies", "distinct_versions", "first_synced", "last_synced"
            )
        )
    return _union(frames)


def payload_schema_drift(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Top-level payload fields per raw table with how many parsed payloads hold them.

    Includes the platform's four mapped fields even when never seen (rows 0);
    ``expected`` marks those four. Keys are read from the parsed VARIANT with
    ``variant_explode``; arrays yield no named keys and scalars no rows, so counting the
    non-NULL keys counts fields of object payloads only, without a row filter that would
    be pushed below the parse.
    """
    frames = []
    for name, raw in raws.items():
        spec = spec_for_table(name)
        spark = raw.sparkSession
        frame, is_null, invalid = _parsed(raw)
        parsed_rows = frame.agg(F.count_if(~is_null & ~invalid)).scalar()
        keys = frame.select("_payload").lateralJoin(spark.tvf.variant_explode(F.col("_payload").outer()))
        seen = keys.groupBy(F.col("key").alias("field_name")).agg(F.count(F.lit(1)).alias("rows")).where(
            F.col("field_name").isNotNull()
        )
        mapped = spark.createDataFrame([(f,) for f in dict.fromkeys(spec.fields)], "field_name string")
        fields = seen.join(mapped, "field_name", "full_outer").select(
            "field_name", F.coalesce("rows", F.lit(0)).alias("rows")
        )
        frames.append(
            fields.select(
                F.lit(name).alias("source_table"),
                "field_name",
                "rows",
                parsed_rows.alias("parsed_rows"),
                F.col("field_name").isin(*spec.fields).alias("expected"),
            )
        )
    return _union(frames)


def source_freshness(
    staged: Mapping[str, DataFrame], as_of: datetime | str | None, stale_after_hours: int = STALE_AFTER_HOURS
) -> DataFrame:
    """Per raw table: latest landing, latest spend date not after the as-of day, lag and staleness.

    One row per table even when it is empty. Read from the staging views, which keep one
    row per raw row, so landing times and dates come from one scan.
    """
    today = F.lit(as_of_date(as_of))
    now = as_of_timestamp_ntz(as_of)
    frames = []
    for view, df in staged.items():
        table = next(s.raw_table for s in PLATFORMS if s.staging_view == view)
        agg = df.agg(
            F.max("synced_timestamp").alias("last_synced"),
            F.max(F.when(F.col("ad_date") <= today, F.col("ad_date"))).alias("last_ad_date"),
        )
        micros = F.timestamp_diff("MICROSECOND", F.col("last_synced"), now)
        lag = F.floor(micros / F.lit(3_600_000_000)).cast("bigint")
        frames.append(
            agg.select(F.lit(table).alias("source_table"), "last_synced", "last_ad_date", lag.alias("lag_hours")).withColumn(
                "is_stale", F.col("last_synced").isNull() | (F.col("lag_hours") >= stale_after_hours)
            )
        )
    return _union(frames)


def sync_latency_by_platform(ads: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """How many days after their spend date rows land, per platform.

    Only rows with a date not after their landing day count. Conditions sit inside the
    aggregates, so no filter on parsed values is pushed below the payload parse.
    """
    landed = F.to_date("synced_timestamp")
    dated = F.col("ad_date").isNotNull() & (F.col("ad_date") <= landed)
    lag = F.datediff(landed, F.col("ad_date"))
    return (
        ads.groupBy("platform")
        .agg(
            F.count_if(dated).alias("rows"),
            F.count_if(dated & (lag > late_after_days)).alias("late_rows"),
            F.max(F.when(dated, lag)).cast("int").alias("max_lag_days"),
            F.avg(F.when(dated, lag)).cast("double").alias("avg_lag_days"),
        )
        .where(F.col("rows") > 0)
    )


def cross_platform_id_collisions(campaigns: DataFrame) -> DataFrame:
    """Campaign ids found on two or more platforms, from the campaign dimension (one row per key)."""
    return (
        campaigns.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.count_distinct("platform").cast("int").alias("platform_count"),
            F.array_sort(F.collect_set("platform")).alias("platforms"),
            F.count_distinct("campaign_sk").alias("campaign_keys"),
        )
        .where(F.col("platform_count") >= 2)
    )


def _in_calendar(daily: DataFrame, dates: DataFrame) -> DataFrame:
    cal = F.broadcast(dates.select(F.col("full_date"), F.lit(True).alias("_in_calendar")))
    return daily.join(cal, daily["ad_date"] == cal["full_date"], "left").withColumn(
        "_in_calendar", F.coalesce("_in_calendar", F.lit(False))
    )


def _money(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(30,2)")


def _kept_and_dropped() -> list[Column]:
    """Rows and cost inside the calendar, and outside it or without a date."""
    kept = F.col("_in_calendar")
    return [
        F.sum(F.when(kept, F.col("number_of_records")).otherwise(0)).cast("bigint").alias("kept_rows"),
        _money(F.when(kept, F.col("total_ad_cost"))).alias("kept_cost"),
        F.sum(F.when(~kept, F.col("number_of_records")).otherwise(0)).cast("bigint").alias("dropped_rows"),
        _money(F.when(~kept, F.col("total_ad_cost"))).alias("dropped_cost"),
    ]


def spend_reconciliation(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Per platform: staged rows and cost against what reached the fact and what the calendar dropped."""
    rows = _in_calendar(daily, dates)
    return rows.groupBy("platform").agg(
        F.sum("number_of_records").cast("bigint").alias("staged_rows"),
        _money(F.col("total_ad_cost")).alias("staged_cost"),
        *_kept_and_dropped(),
        F.sum("null_cost_records").cast("bigint").alias("null_cost_rows"),
    )


def monthly_reconciliation(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Per platform and month of spend, also months outside the calendar: what was kept and what was dropped.

    Rows without a date form one row per platform, with a NULL year and month.
    """
    month = (F.year("ad_date").alias("year"), F.month("ad_date").alias("month"))
    return _in_calendar(daily, dates).groupBy("platform", *month).agg(*_kept_and_dropped())


def landed_spend(ads: DataFrame) -> DataFrame:
    """Rows and cost per platform, spend date and month of landing: all that restatements need of the staged rows."""
    return ads.groupBy("platform", "ad_date", F.trunc(F.col("synced_timestamp").cast("date"), "month").alias("landed_month")).agg(
        F.count(F.lit(1)).alias("landed_rows"), _money(F.col("ad_cost")).alias("landed_cost")
    )


def spend_restatement_by_month(landed: DataFrame, dates: DataFrame) -> DataFrame:
    """How each month's spend grew with each month of landing, and the share of its final total known by then.

    ``landed`` comes from :func:`landed_spend`. Windows hold one row per month of landing.
    """
    spend_month = F.trunc("ad_date", "month").alias("spend_month")
    rows = landed.join(F.broadcast(dates.select("full_date")), F.col("ad_date") == F.col("full_date"))
    months = rows.groupBy("platform", spend_month, "landed_month").agg(
        F.sum("landed_rows").alias("landed_rows"), F.sum("landed_cost").cast("decimal(30,2)").alias("landed_cost")
    )
    month = Window.partitionBy("platform", "spend_month")
    known = F.sum("landed_cost").over(month.orderBy("landed_month")).cast("decimal(38,2)")
    total = F.sum("landed_cost").over(month).cast("double")
    return months.select("*", known.alias("known_cost"), (known.cast("double") / F.nullif(total, F.lit(0.0))).alias("known_share"))


def calendar_dropped_rows(ads: DataFrame, dates: DataFrame) -> DataFrame:
    """Every staged row the fact drops, with reason 'null_date', 'before_calendar' or 'after_calendar'."""
    first_day = dates.agg(F.min("full_date")).scalar()
    last_day = dates.agg(F.max("full_date")).scalar()
    d = F.col("ad_date")
    reasons = [
        F.when(d.isNull(), F.lit("null_date")),
        F.when(d < first_day, F.lit("before_calendar")),
        F.when(d > last_day, F.lit("after_calendar")),
    ]
    return ads.select(
        "platform",
        "raw_id",
        "synced_timestamp",
        "campaign_sk",
        "campaign_id",
        "ad_cost",
        "ad_date",
        _explode_reasons(reasons).alias("reason"),
    )


def campaigns_without_fact_spend(campaigns: DataFrame, fct: DataFrame, daily: DataFrame) -> DataFrame:
    """Campaigns of the dimension with no fact row, with their staged rows, cost and NULL-date rows."""
    missing = campaigns.join(fct.select("campaign_sk").distinct(), "campaign_sk", "left_anti")
    staged = daily.groupBy("campaign_sk").agg(
        F.sum("number_of_records").cast("bigint").alias("staged_rows"),
        F.coalesce(F.sum("total_ad_cost"), F.lit(0)).cast("decimal(30,2)").alias("staged_cost"),
        F.sum(F.when(F.col("ad_date").isNull(), F.col("number_of_records")).otherwise(0))
        .cast("bigint")
        .alias("null_date_rows"),
    )
    return missing.join(staged, "campaign_sk", "left").select(
        "campaign_sk", "campaign_id", "campaign_name", "platform", "staged_rows", "staged_cost", "null_date_rows"
    )


def approx_active_campaigns_by_platform_day(union: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct campaigns and exact staged rows per platform and spend day.

    HyperLogLog sketches are merged per (platform, day), so no campaign-level shuffle is
    needed. Within one platform a campaign is its id, with all NULL ids as one campaign.
    """
    campaign = F.coalesce(F.col("campaign_id"), F.lit(NULL_KEY_PART))
    return (
        union.groupBy("platform", "ad_date")
        .agg(
            F.approx_count_distinct(campaign, relative_sd).alias("active_campaigns"),
            F.count(F.lit(1)).alias("rows"),
            F.count("ad_date").alias("_dated"),
        )
        .where(F.col("_dated") > 0)
        .drop("_dated")
    )


def non_usd_costs(raws: Mapping[str, DataFrame], currency_field: str = "currency") -> DataFrame:
    """Per raw table and declared currency other than USD: rows and their cost.

    The marts add every cost as USD, so these rows mix currencies into the totals. Rows
    without a currency field count as USD. The condition sits inside the aggregates so it
    is not pushed below the payload parse.
    """
    frames = []
    for name, raw in raws.items():
        spec = spec_for_table(name)
        frame, _, _ = _parsed(raw)
        v = F.col("_payload")
        currency = field_text(v, currency_field)
        foreign = currency.isNotNull() & (currency != "USD")
        frames.append(
            frame.groupBy(currency.alias("currency"))
            .agg(
                F.count_if(foreign).alias("rows"),
                F.sum(F.when(foreign, to_money(field_text(v, spec.cost_field)))).cast("decimal(30,2)").alias("total_cost"),
            )
            .where(F.col("rows") > 0)
            .select(F.lit(name).alias("source_table"), "currency", "rows", "total_cost")
        )
    return _union(frames)
