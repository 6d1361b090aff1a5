"""Stacking the staged platforms into one relation with a platform-aware campaign key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.functions.keys import surrogate_key
from spendstar.operators.staging import STAGING_COLUMNS


def _text_ids(stg: DataFrame) -> DataFrame:
    # Whole-number ids become plain digits; text ids pass through unchanged.
    return stg.select(*[F.col(c).cast("string").alias(c) if c == "campaign_id" else F.col(c) for c in STAGING_COLUMNS])


def staged_union(*staged: DataFrame) -> DataFrame:
    """Bag union of staged platforms with text campaign ids (no key column)."""
    return reduce(DataFrame.unionByName, [_text_ids(s) for s in staged])


def int_all_ads_campaigns(*staged: DataFrame) -> DataFrame:
    """All staged rows with ``campaign_sk`` = MD5 of ``campaign_id-platform`` (NULL-safe).

    Equal ids on different platforms get different keys; all NULL ids of a platform share
    one key.
    """
    union = staged_union(*staged)
    return union.select(surrogate_key("campaign_id", "platform").alias("campaign_sk"), *STAGING_COLUMNS)


def int_all_campaign_costs(*staged: DataFrame) -> DataFrame:
    """All staged rows with a platform-first key, NULL when the campaign id is NULL.

    These keys differ from :func:`int_all_ads_campaigns` keys and do not join to the marts.
    """
    union = staged_union(*staged)
    key = F.md5(F.concat(F.col("platform"), F.lit("-"), F.col("campaign_id")))
    return union.select(key.alias("campaign_sk"), *STAGING_COLUMNS)
