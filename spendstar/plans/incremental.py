"""Incremental upkeep of the campaign dimension and the daily spend fact.

Raw rows are taken in batches by ``synced_timestamp``. A state table at campaign-day
grain (the pre-aggregate the full build uses, over every row landed so far) is merged
with each batch's pre-aggregate; the dimension, calendar and fact are then republished
from it. Because sums and record counts add across batches, and the latest name is a
maximum, the result after any sequence of batches equals a full build over the same
rows.

The state is kept by month (see :mod:`spendstar.sources.versions`). A batch reads and
rewrites only the months that it touches, and one record then switches to the new folders
and says how far each raw table was read. A run that stops part-way leaves folders that
nothing refers to, and the next run resumes after the last complete batch.

Each raw row is counted once. Rows of the last instant read are remembered, since more may
land with the same time. If rows before it have changed, because the table was replaced or
rows came late, the next run starts over with all of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from spendstar.functions.clock import as_of_timestamp, as_of_timestamp_ntz
from spendstar.functions.keys import surrogate_key
from spendstar.operators.marts import (
    CALENDAR_DAYS,
    DAILY_COUNTERS,
    DAILY_KEYS,
    daily_campaign_spend,
    dim_dates,
    dim_platforms,
    stage_all,
)
from spendstar.operators.unions import staged_union
from spendstar.platforms import PLATFORMS
from spendstar.sources.raw import check_raw_schema
from spendstar.sources.tables import table_exists, write_table
from spendstar.sources.versions import VersionedTables, month_of

STATE = "campaign_days"
LAST_ROWS = "rows_of_the_last_instant"
PUBLISHED_TABLES = ("dim_campaigns", "dim_dates", "fct_campaign_performance")
# The table property that says which state a published table was made from.
STATE_PROPERTY = "spendstar.state"


def _with_text(raw: DataFrame, name: str) -> DataFrame:
    """The envelope with its payload as text, so that rows can be compared."""
    raw = check_raw_schema(raw, name)
    if isinstance(raw.schema["raw_payload"].dataType, VariantType):
        return raw.withColumn("raw_payload", F.to_json("raw_payload"))
    return raw


def _readings(tables: Mapping[str, DataFrame]) -> dict[str, dict]:
    """For each table with rows: how many, a sum over their ids and times, and the newest time."""
    if not tables:
        return {}
    envelopes = [df.select(F.lit(name).alias("name"), "id", "synced_timestamp") for name, df in tables.items()]
    number = F.pmod(F.xxhash64("id", "synced_timestamp"), F.lit(1_000_003))
    found = reduce(DataFrame.unionByName, envelopes).groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(number).alias("sum"), F.max("synced_timestamp").alias("through")
    )
    return {r["name"]: {"rows": r["rows"], "sum": r["sum"], "through": r["through"].isoformat()} for r in found.collect()}


class IncrementalMarts:
    """The campaign-day state under ``state_dir`` and the marts published from it."""

    def __init__(self, spark: SparkSession, state_dir: str, database: str | None = None, days: int = CALENDAR_DAYS):
        self.spark = spark
        self.store = VersionedTables(spark, state_dir)
        self.database = database
        self.days = days
        self._start_over = False

    def progress(self) -> dict | None:
        """The ``version`` of the state and what was ``read`` of each raw table, or None before the first batch."""
        version = self.store.latest()
        return None if version is None else {"version": version, **self.store.notes()}

    def state(self) -> DataFrame | None:
        """The committed campaign-day state, or None before the first batch."""
        # The key is longer than the rest of a row and follows from it, so it is not stored.
        return self.store.read(STATE).withColumn("campaign_sk", surrogate_key("campaign_id", "platform")) if self.progress() else None

    # -- one batch --------------------------------------------------------------------------

    def check_sources(self, raws: Mapping[str, DataFrame]) -> bool:
        """Whether the rows counted so far are still those of the raw tables; if not, the next batch starts over.

        Reads the ids and times of all rows, no payloads.
        """
        read = (self.progress() or {"read": {}})["read"]
        counted = {n: raws[n].where(F.col("synced_timestamp") <= self._moment(seen)) for n, seen in read.items() if n in raws}
        self._start_over = _readings(counted) != read
        return not self._start_over

    @staticmethod
    def _moment(seen: Mapping):
        return as_of_timestamp_ntz(datetime.fromisoformat(seen["through"]))

    def apply(self, raws: Mapping[str, DataFrame], through: datetime | str) -> bool:
        """Merge raw rows that were not counted yet and landed up to ``through``.

        Each table is read on from its own newest row, so a loader may lag behind the others.
        Returns False (and changes nothing) when no table has new rows. The filter on
        ``synced_timestamp`` reaches the Parquet scan.
        """
        progress = None if self._start_over else self.progress()
        read = dict(progress["read"]) if progress else {}
        upper = F.col("synced_timestamp") <= as_of_timestamp_ntz(through)
        raws = {name: _with_text(df, name) for name, df in raws.items()}
        batch = {}
        for name, df in raws.items():
            batch[name] = df.where(upper)
            if name in read:
                at = self._moment(read[name])
                counted = self.store.read(LAST_ROWS).where(F.col("source_table") == name).select(df.columns)
                same_time = df.where(upper & (F.col("synced_timestamp") == at)).exceptAll(counted)
                batch[name] = df.where(upper & (F.col("synced_timestamp") > at)).unionByName(same_time)
        new = _readings(batch)
        if not new:
            return False
        for name, found in new.items():
            seen = read.get(name, {"rows": 0, "sum": 0})
            read[name] = {**found, "rows": seen["rows"] + found["rows"], "sum": seen["sum"] + found["sum"]}

        stamp = as_of_timestamp(through)
        delta = daily_campaign_spend(staged_union(*stage_all(batch, PLATFORMS).values()))
        delta = delta.drop("campaign_sk").select("*", stamp.alias("first_loaded_at"), stamp.alias("last_changed_at"), month_of(F.col("ad_date")).alias("month"))
        written = self.store.write(STATE, delta, "month")
        months = list(written["parts"])
        if set(months) & set(self.store.parts(STATE) if progress else ()):
            merged = merge_campaign_days(self.store.read(STATE, parts=months), self.store.read_written(written))
            written = self.store.write(STATE, merged.withColumn("month", month_of(F.col("ad_date"))), "month")
        last = [
            df.where(upper & (F.col("synced_timestamp") == self._moment(read[name]))).select(F.lit(name).alias("source_table"), "*")
            for name, df in raws.items()
            if name in read
        ]
        tables = {
            STATE: self.store.with_parts(STATE, written, months) if progress else written,
            LAST_ROWS: self.store.write(LAST_ROWS, reduce(DataFrame.unionByName, last)),
        }
        self.store.commit(tables, {"read": read})
        self._start_over = False
        return True

    # -- publishing -------------------------------------------------------------------------

    def _name(self, table: str) -> str:
        return f"{self.database}.{table}" if self.database else table

    def dim_campaigns(self) -> DataFrame:
        """The campaign dimension from the committed state, with first-seen and last-changed stamps."""
        state = self.state()
        per_campaign = state.groupBy("platform", "campaign_id", "campaign_sk").agg(
            F.max("latest_name").alias("latest_name"),
            F.min("first_loaded_at").alias("dbt_created_at"),
            F.max("last_changed_at").alias("dbt_updated_at"),
        )
        return per_campaign.select(
            "campaign_sk", "campaign_id", F.col("latest_name.campaign_name").alias("campaign_name"), "platform",
            "dbt_created_at", "dbt_updated_at",
        )

    def dim_dates(self, as_of: datetime | str | None = None) -> DataFrame:
        """The calendar from the earliest spend date seen so far."""
        return dim_dates(self.state(), as_of, self.days)

    def fct_campaign_performance(self, dates: DataFrame) -> DataFrame:
        """Fact rows from the state; audit columns say when a campaign-day first appeared and last changed."""
        state = self.state()
        cal = F.broadcast(dates.select("date_sk", "full_date"))
        plat = F.broadcast(dim_platforms(self.spark).select("platform_sk", "platform_name"))
        joined = state.join(cal, state["ad_date"].eqNullSafe(cal["full_date"])).join(
            plat, state["platform"] == plat["platform_name"], "left"
        )
        return joined.select(
            "campaign_sk", "date_sk", "platform_sk", "total_ad_cost", "number_of_records",
            F.col("first_loaded_at").alias("dbt_created_at"), F.col("last_changed_at").alias("dbt_updated_at"),
        )

    def _published_as(self) -> str:
        return f"{self.store.root} version {self.store.latest()}"

    def publish(self, as_of: datetime | str | None = None) -> dict[str, DataFrame]:
        """Replace dim_campaigns, dim_dates and fct_campaign_performance from the committed state."""
        if self.database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        campaigns = write_table(self.dim_campaigns(), self._name("dim_campaigns"), ("campaign_sk",))
        dates = write_table(self.dim_dates(as_of), self._name("dim_dates"), ("full_date",))
        fact = write_table(self.fct_campaign_performance(dates), self._name("fct_campaign_performance"), ("campaign_sk", "date_sk"))
        for table in PUBLISHED_TABLES:
            self.spark.sql(f"ALTER TABLE {self._name(table)} SET TBLPROPERTIES ('{STATE_PROPERTY}' = '{self._published_as()}')")
        return dict(zip(PUBLISHED_TABLES, (campaigns, dates, fact), strict=True))

    def is_published(self) -> bool:
        """Whether the stored tables, which other jobs may replace too, hold the committed state."""

        def made_from(table: str) -> str | None:
            if not table_exists(self.spark, self._name(table)):
                return None
            found = self.spark.sql(f"SHOW TBLPROPERTIES {self._name(table)}").where(F.col("key") == STATE_PROPERTY).first()
            return found["value"] if found else None

        return all(made_from(t) == self._published_as() for t in PUBLISHED_TABLES)


_SUMS = ("total_ad_cost", *DAILY_COUNTERS)


def merge_campaign_days(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold a batch's campaign-day pre-aggregate into the state.

    Both sides hold a campaign day at most once. They are dealt by campaign day and shuffled
    once: a day that the batch does not touch stays as it is, any other is the sum of two
    rows. NULL ids and dates are keys like any other.
    """
    columns = [c for c in delta.columns if c != "month"]
    both = state.select(*columns).unionByName(delta.select(*columns)).repartition(*DAILY_KEYS)
    return both.groupBy(*DAILY_KEYS).agg(
        # Sums keep the stored types (summing sums would widen them every batch).
        *[F.sum(c).cast(delta.schema[c].dataType).alias(c) for c in _SUMS],
        F.max("latest_name").alias("latest_name"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_changed_at").alias("last_changed_at"),
    )


def sync_boundaries(raws: Mapping[str, DataFrame], batches: int) -> list[datetime]:
    """``batches`` sync points splitting the landed time range evenly; the last is the newest landing."""
    bounds = [
        df.agg(F.min("synced_timestamp").alias("lo"), F.max("synced_timestamp").alias("hi")).first() for df in raws.values()
    ]
    lows = [b["lo"] for b in bounds if b["lo"] is not None]
    highs = [b["hi"] for b in bounds if b["hi"] is not None]
    if not highs:
        return []
    lo, hi = min(lows), max(highs)
    step = (hi - lo) / batches
    points = [lo + step * (i + 1) for i in range(batches - 1)] + [hi]
    return [p.replace(tzinfo=timezone.utc) for p in points]


def run_incremental(
    spark: SparkSession,
    raws: Mapping[str, DataFrame],
    state_dir: str,
    batches: int = 6,
    database: str | None = None,
) -> IncrementalMarts:
    """One run: fold the landed rows into the state in ``batches`` sync-time batches.

    The state is committed after every batch, so a run that stops resumes after the last
    committed batch. The tables are published once, after the run's last batch, whenever they
    don't hold the committed state, so also if an earlier run stopped before that.
    """
    marts = IncrementalMarts(spark, state_dir, database)
    marts.check_sources(raws)
    points = sync_boundaries(raws, batches)
    for point in points:
        marts.apply(raws, point)
    if marts.progress() is not None and not marts.is_published():
        marts.publish(points[-1] if points else None)
    return marts
