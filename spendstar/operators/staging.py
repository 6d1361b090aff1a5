"""Staging: unpack each platform's raw JSON payload into typed, platform-tagged rows.

One output row per raw row, repeats included; nothing is filtered or deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstar.functions.payload import (
    field_text,
    parse_payload,
    to_id_text,
    to_money,
    to_spend_date,
    to_whole_number,
)
from spendstar.platforms import FACEBOOK_ADS, GOOGLE_ADS, TIKTOK_ADS, PlatformSpec
from spendstar.sources.raw import check_raw_schema

STAGING_COLUMNS = ("raw_id", "synced_timestamp", "campaign_id", "campaign_name", "ad_cost", "ad_date", "platform")


def _strict(value: Column, present: Column, message: str) -> Column:
    """``value``, but fail the task when the source is present and the value unreadable."""
    return F.when(present & value.isNull(), F.raise_error(F.lit(message))).otherwise(value)


def normalize(raw: DataFrame, spec: PlatformSpec, strict: bool = False, further_fields: Mapping[str, str] | None = None) -> DataFrame:
    """Stage one platform's raw rows.

    ``further_fields`` maps more columns to payload fields, which are kept as text.

    Lenient (default): a NULL, unparseable or non-object payload, a repeated key, a missing
    field or JSON null, and any value that cannot be read as its type give NULL.
    Strict: a non-NULL payload that is not one JSON object, or a present, non-null value that cannot
    be read, fails the job with an error naming the platform and field.
    """
    raw = check_raw_schema(raw, spec.raw_table)
    payload_type = raw.schema["raw_payload"].dataType
    payload = parse_payload(F.col("raw_payload"), payload_type)
    parsed = raw.select("id", "synced_timestamp", "raw_payload", payload.alias("_payload"))
    v = F.col("_payload")

    id_text = field_text(v, spec.id_field)
    name_text = field_text(v, spec.name_field)
    cost_text = field_text(v, spec.cost_field)
    date_text = field_text(v, spec.date_field)
    campaign_id = to_whole_number(id_text) if spec.numeric_id else to_id_text(v, spec.id_field)
    ad_cost = to_money(cost_text)
    ad_date = to_spend_date(date_text)

    if strict:
        payload_ok = F.col("raw_payload").isNull() | F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
        gate = F.when(payload_ok, F.lit(True)).otherwise(
            F.raise_error(F.lit(f"{spec.raw_table}: payload is not one valid JSON object"))
        )
        campaign_id = F.when(gate, _strict(campaign_id, id_text.isNotNull(), f"{spec.raw_table}: unreadable {spec.id_field}"))
        ad_cost = _strict(ad_cost, cost_text.isNotNull(), f"{spec.raw_table}: unreadable {spec.cost_field}")
        ad_date = _strict(ad_date, date_text.isNotNull(), f"{spec.raw_table}: unreadable {spec.date_field}")

    return parsed.select(
        F.col("id").alias("raw_id"),
        "synced_timestamp",
        campaign_id.alias("campaign_id"),
        name_text.alias("campaign_name"),
        ad_cost.alias("ad_cost"),
        ad_date.alias("ad_date"),
        F.lit(spec.name).alias("platform"),
        *[field_text(v, field).alias(column) for column, field in (further_fields or {}).items()],
    )


def stg_google_ads(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Google Ads staging; ``campaign_id`` is a whole number (decimal(38,0))."""
    return normalize(raw, GOOGLE_ADS, strict)


def stg_facebook_ads(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Facebook Ads staging; ``campaign_id`` is text as sent."""
    return normalize(raw, FACEBOOK_ADS, strict)


def stg_tiktok_ads(raw: DataFrame, strict: bool = False) -> DataFrame:
    """TikTok Ads staging; ``campaign_id`` is text as sent."""
    return normalize(raw, TIKTOK_ADS, strict)
