"""Daily builds of the marts as versions: published in one switch, compared, and mended by month."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.functions.clock import as_of_timestamp_ntz, to_utc
from spendstar.operators.marts import Marts, daily_campaign_spend, marts_from_daily, stage_all
from spendstar.operators.unions import staged_union
from spendstar.sources.tables import materialize
from spendstar.sources.versions import VersionedTables, month_of

FACT = "fct_campaign_performance"
FACT_KEYS = ("campaign_sk", "date_sk", "platform_sk")


def _marts_landed_before(store: VersionedTables, raws: Mapping[str, DataFrame], moment: datetime | str | None, as_of: datetime | str | None) -> Marts:
    """The marts of the raw rows that landed before ``moment``, or of all without one."""
    if moment is not None:
        raws = {name: raw.where(F.col("synced_timestamp") < as_of_timestamp_ntz(moment)) for name, raw in raws.items()}
    daily = materialize(daily_campaign_spend(staged_union(*stage_all(raws).values())), "campaign_days")
    return marts_from_daily(store.spark, daily, as_of)


def _write_fact(store: VersionedTables, fact: DataFrame, dates: DataFrame) -> dict:
    """Write fact rows by the month of their day."""
    days = F.broadcast(dates.select("date_sk", "full_date"))
    dated = fact.join(days, "date_sk").select(fact.columns + [month_of(F.col("full_date")).alias("month")])
    return store.write(FACT, dated, "month")


def publish_marts(store: VersionedTables, raws: Mapping[str, DataFrame], built_at: datetime | str | None = None) -> int:
    """Publish the marts of all raw rows that landed before ``built_at`` (default: now) as one new version.

    Readers see the version before until all four tables are complete.
    """
    built_at = to_utc(built_at)
    marts = _marts_landed_before(store, raws, built_at, built_at)
    written = {name: store.write(name, df) for name, df in marts.tables().items() if name != FACT}
    written[FACT] = _write_fact(store, marts.fct_campaign_performance, marts.dim_dates)
    return store.commit(written, {"built_at": built_at.isoformat()})


def changed_spend(old: DataFrame, new: DataFrame) -> DataFrame:
    """The fact rows that two builds don't share: ``added``, ``removed`` or ``restated``, with both values.

    Keys are unique in each build, so one aggregation over both stands in for an outer join.
    """
    is_new = F.col("is_new")
    both = old.select(*FACT_KEYS, "total_ad_cost", "number_of_records", F.lit(False).alias("is_new")).unionByName(
        new.select(*FACT_KEYS, "total_ad_cost", "number_of_records", F.lit(True).alias("is_new"))
    )
    sides = both.groupBy(*FACT_KEYS).agg(
        *[
            F.max(F.when(of, F.col(column))).alias(f"{side}_{name}")
            for column, name in (("total_ad_cost", "cost"), ("number_of_records", "records"))
            for side, of in (("old", ~is_new), ("new", is_new))
        ]
    )
    change = (
        F.when(F.col("old_records").isNull(), "added")
        .when(F.col("new_records").isNull(), "removed")
        .when(~F.col("old_cost").eqNullSafe(F.col("new_cost")) | (F.col("old_records") != F.col("new_records")), "restated")
    )
    cost_change = F.coalesce("new_cost", F.lit(0)) - F.coalesce("old_cost", F.lit(0))
    return sides.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *FACT_KEYS, "change", "old_cost", "new_cost", cost_change.cast("decimal(30,2)").alias("cost_change"), "old_records", "new_records"
    )


def _with_earlier_keys(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """The rows of ``new``, and those of ``old`` whose key it lacks."""
    return new.unionByName(old.join(new.select(key), key, "left_anti").select(new.columns))


def backfill_months(store: VersionedTables, raws: Mapping[str, DataFrame], months: Iterable[str], as_of: datetime | str | None = None) -> DataFrame:
    """Rebuild the stored fact of some ``months`` (YYYY-MM) from all raw rows, and return the fact.

    The folders of all other months stay as they were published. The dimensions take in the
    keys of the new rows and keep those of the old ones.
    """
    months = sorted(set(months))
    full = _marts_landed_before(store, raws, None, to_utc(as_of))
    chosen = full.dim_dates.where(month_of(F.col("full_date")).isin(months))
    written = _write_fact(store, full.fct_campaign_performance, chosen)
    store.commit(
        {
            FACT: store.with_parts(FACT, written, months),
            "dim_campaigns": store.write("dim_campaigns", _with_earlier_keys(full.dim_campaigns, store.read("dim_campaigns"), "campaign_sk")),
            "dim_dates": store.write("dim_dates", _with_earlier_keys(full.dim_dates, store.read("dim_dates"), "date_sk")),
        },
        {**store.notes(), "backfilled": months},
    )
    return store.read(FACT)
