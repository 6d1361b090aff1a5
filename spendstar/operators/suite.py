"""The project's declared checks over raw tables, staging views and marts, and the
77-check quality report.

Checks are fused: all not-null counts of a relation come from one aggregation, checks on
staged payload values read the counters of the marts' campaign-day pre-aggregate (so
payloads are parsed once), and every check's failures meet in one final aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.functions.clock import as_of_date, as_of_timestamp
from spendstar.operators.checks import (
    check_accepted_values,
    check_expected_platforms,
    check_foreign_keys,
    check_no_duplicates,
    check_not_null_proportion,
    check_recency,
    check_relationships,
    check_unique,
    null_counts,
    reference_counts,
)
from spendstar.operators.marts import Marts
from spendstar.operators.staging import STAGING_COLUMNS
from spendstar.platforms import PLATFORM_NAMES, PLATFORMS
from spendstar.sources.raw import RAW_COLUMNS

# Declared not-null columns of each mart (all non-audit columns).
MART_NOT_NULL = {
    "dim_campaigns": ("campaign_sk", "campaign_id", "campaign_name", "platform"),
    "dim_platforms": ("platform_sk", "platform_name", "platform_description"),
    "dim_dates": (
        "date_sk",
        "full_date",
        "year",
        "month",
        "week",
        "day_of_week",
        "day_name",
        "is_weekend",
        "is_holiday",
    ),
    "fct_campaign_performance": ("campaign_sk", "date_sk", "platform_sk", "total_ad_cost", "number_of_records"),
}
# Declared unique columns of the dimensions.
MART_UNIQUE = (
    ("dim_campaigns", "campaign_sk"),
    ("dim_platforms", "platform_sk"),
    ("dim_platforms", "platform_name"),
    ("dim_dates", "date_sk"),
    ("dim_dates", "full_date"),
)
# Columns that may only hold a known platform name.
MART_ACCEPTED_PLATFORMS = (("dim_campaigns", "platform"), ("dim_platforms", "platform_name"))
# Fact column -> (dimension, dimension column). Campaigns grow with the data, so they come last.
FACT_REFERENCES = {
    "date_sk": ("dim_dates", "date_sk"),
    "platform_sk": ("dim_platforms", "platform_sk"),
    "campaign_sk": ("dim_campaigns", "campaign_sk"),
}
FACT_KEYS = ("campaign_sk", "date_sk", "platform_sk")
COST_NOT_NULL_AT_LEAST = 0.99
RECENCY_DAYS = 7

REPORT_COLUMNS = ("check_name", "relation", "severity", "failures", "status")


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _nonzero_nulls(frames) -> DataFrame:
    return _union(frames).where(F.col("null_rows") > 0)


# -- declared checks as violation listings ------------------------------------------------


def raw_not_null(raws: Mapping[str, DataFrame]) -> DataFrame:
    """(relation, column_name, null_rows) for envelope columns holding NULLs."""
    return _nonzero_nulls([null_counts(df, name, RAW_COLUMNS) for name, df in raws.items()])


def raw_unique_id(raws: Mapping[str, DataFrame], column: str = "id") -> DataFrame:
    """(relation, unique_field, n_records) for ids delivered more than once, per table."""
    return _union(
        [check_unique(df, column).select(F.lit(name).alias("relation"), "unique_field", "n_records") for name, df in raws.items()]
    )


def staging_not_null(staged: Mapping[str, DataFrame]) -> DataFrame:
    """(relation, column_name, null_rows) for staging columns holding NULLs."""
    return _nonzero_nulls([null_counts(df, name, STAGING_COLUMNS) for name, df in staged.items()])


def staging_unique_raw_id(staged: Mapping[str, DataFrame]) -> DataFrame:
    """(relation, unique_field, n_records) for raw ids staged more than once, per view."""
    return raw_unique_id(staged, "raw_id")


def _accepted_platform(view: str) -> str:
    for spec in PLATFORMS:
        if spec.staging_view == view:
            return spec.name
    raise KeyError(view)


def staging_accepted_platform(staged: Mapping[str, DataFrame]) -> DataFrame:
    """(relation, value_field, n_records) for platform values other than the view's own."""
    return _union(
        [
            check_accepted_values(df, "platform", [_accepted_platform(name)]).select(
                F.lit(name).alias("relation"), "value_field", "n_records"
            )
            for name, df in staged.items()
        ]
    )


def marts_not_null(marts: Marts) -> DataFrame:
    """(relation, column_name, null_rows) for non-audit mart columns holding NULLs."""
    tables = marts.tables()
    return _nonzero_nulls([null_counts(tables[name], name, cols) for name, cols in MART_NOT_NULL.items()])


def marts_unique(marts: Marts) -> DataFrame:
    """(relation, column_name, unique_field, n_records); values as text, dates as YYYY-MM-DD."""
    tables = marts.tables()
    return _union(
        [
            check_unique(tables[rel], col).select(
                F.lit(rel).alias("relation"),
                F.lit(col).alias("column_name"),
                F.col("unique_field").cast("string").alias("unique_field"),
                "n_records",
            )
            for rel, col in MART_UNIQUE
        ]
    )


def marts_accepted_platforms(marts: Marts, accepted=PLATFORM_NAMES) -> DataFrame:
    """(relation, column_name, value_field, n_records) for platform values outside ``accepted``."""
    tables = marts.tables()
    return _union(
        [
            check_accepted_values(tables[rel], col, accepted).select(
                F.lit(rel).alias("relation"), F.lit(col).alias("column_name"), "value_field", "n_records"
            )
            for rel, col in MART_ACCEPTED_PLATFORMS
        ]
    )


def fact_relationships(marts: Marts) -> DataFrame:
    """(column_name, from_field) per fact row and key without a parent row."""
    tables = marts.tables()
    fct = marts.fct_campaign_performance
    return _union(
        [
            check_relationships(fct, col, tables[dim], dim_col).select(F.lit(col).alias("column_name"), "from_field")
            for col, (dim, dim_col) in FACT_REFERENCES.items()
        ]
    )


def fact_cost_not_null_proportion(marts: Marts) -> DataFrame:
    """One row with the share of fact rows that have a cost, when it is below 99%."""
    return check_not_null_proportion(marts.fct_campaign_performance, "total_ad_cost", COST_NOT_NULL_AT_LEAST)


def fact_recency(marts: Marts, checked_at: datetime | str | None) -> DataFrame:
    """One row when the fact's newest update is more than a week before ``checked_at``."""
    return check_recency(marts.fct_campaign_performance, "dbt_updated_at", RECENCY_DAYS, checked_at)


def fct_no_duplicates(marts: Marts) -> DataFrame:
    """Fact key triples held by two or more rows."""
    return check_no_duplicates(marts.fct_campaign_performance, FACT_KEYS)


def fct_foreign_keys_integrity(marts: Marts) -> DataFrame:
    """One row counting fact rows with a key NOT IN its dimension, when any."""
    tables = marts.tables()
    refs = {col: (tables[dim], dim_col) for col, (dim, dim_col) in FACT_REFERENCES.items()}
    return check_foreign_keys(marts.fct_campaign_performance, refs)


def expected_platforms(marts: Marts) -> DataFrame:
    """Known platforms missing from the platform dimension, and unknown names in it."""
    return check_expected_platforms(marts.dim_platforms, PLATFORM_NAMES)


# -- the 77-check report ------------------------------------------------------------------


class _Report:
    """Collects the report's checks: their metadata, and their failures as rows of
    (check_name, failures) that one final aggregation adds up.

    Violation listings contribute one row per violation; precomputed counts contribute
    their count. Everything meets in a single union and ``groupBy``, so the report runs as
    a few stages instead of one global aggregation per check.
    """

    def __init__(self) -> None:
        self.meta: list[tuple[str, str, str]] = []
        self.parts: list[DataFrame] = []

    def declare(self, name: str, relation: str, severity: str = "error") -> str:
        """Register a check whose failures arrive through :meth:`counts`."""
        self.meta.append((name, relation, severity))
        return name

    def violations(self, name: str, relation: str, rows: DataFrame, severity: str = "error") -> None:
        """Register a check whose failures are the rows of ``rows``."""
        self.declare(name, relation, severity)
        self.parts.append(rows.select(F.lit(name).alias("check_name"), F.lit(1).cast("bigint").alias("failures")))

    def counts(self, frame: DataFrame) -> None:
        """Rows of (check_name, failures) whose checks were declared separately."""
        self.parts.append(frame.select("check_name", F.col("failures").cast("bigint").alias("failures")))

    def build(self, spark) -> DataFrame:
        """One status row per registered check; checks without failures pass."""
        totals = _union(self.parts).groupBy("check_name").agg(F.sum("failures").alias("failures"))
        meta = spark.createDataFrame(self.meta, "check_name string, relation string, severity string")
        report = F.broadcast(meta).join(totals, "check_name", "left").withColumn(
            "failures", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
        )
        status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
        return report.withColumn("status", status).select(*REPORT_COLUMNS)


def _null_count_rows(report: _Report, counts: DataFrame, relation: str, columns) -> None:
    for c in columns:
        report.declare(f"not_null_{relation}_{c}", relation)
    name = F.concat(F.lit("not_null_"), F.col("relation"), F.lit("_"), F.col("column_name"))
    report.counts(counts.select(name.alias("check_name"), F.col("null_rows").alias("failures")))


def quality_report(
    raws: Mapping[str, DataFrame],
    staged: Mapping[str, DataFrame],
    marts: Marts,
    as_of: datetime | str | None,
    checked_at: datetime | str | None,
) -> DataFrame:
    """One row per declared check: (check_name, relation, severity, failures, status).

    ``failures`` counts NULL rows for not-null checks, repeated values for uniqueness,
    distinct bad values for accepted values, orphan rows for relationships, and the rows a
    check returns otherwise. ``status`` is 'pass' at zero failures, else the severity.
    ``marts`` must be built from ``staged``: checks on the staged payload values read its
    campaign-day pre-aggregate.
    """
    report = _Report()
    # Raw tables: envelope not-null and id uniqueness.
    for name, df in raws.items():
        _null_count_rows(report, null_counts(df, name, RAW_COLUMNS), name, RAW_COLUMNS)
        report.violations(f"unique_{name}_id", name, check_unique(df, "id"))

    # Staging views. Checks on payload-derived columns read the marts' campaign-day
    # pre-aggregate, whose counters already hold them, so payloads are not parsed again;
    # checks on envelope columns and the platform tag read the views, where Spark prunes
    # the parse away.
    today = F.lit(as_of_date(as_of))
    views = ",".join(staged)
    view_of = F.create_map(*[x for s in PLATFORMS for x in (F.lit(s.name), F.lit(s.staging_view))])
    daily = marts.daily
    undated = F.col("ad_date").isNull()
    from_daily = daily.groupBy(view_of[F.col("platform")].alias("view")).agg(
        F.sum(F.when(F.col("campaign_id").isNull(), F.col("number_of_records")).otherwise(0)).alias("campaign_id"),
        F.sum("null_name_records").alias("campaign_name"),
        F.sum("null_cost_records").alias("ad_cost"),
        F.sum(F.when(undated, F.col("number_of_records")).otherwise(0)).alias("ad_date"),
        F.sum("negative_cost_records").alias("negative_costs"),
        F.sum(F.when(F.col("ad_date") > today, F.col("number_of_records")).otherwise(0)).alias("future_dates"),
    )
    parsed_checks = [
        (F.concat(F.lit("not_null_"), F.col("view"), F.lit(f"_{c}")), F.col(c))
        for c in ("campaign_id", "campaign_name", "ad_cost", "ad_date")
    ]
    parsed_checks.append((F.lit("test_negative_costs"), (F.col("negative_costs") > 0).cast("bigint")))
    parsed_checks.append((F.lit("test_future_dates"), (F.col("future_dates") > 0).cast("bigint")))
    rows = from_daily.where(F.col("view").isNotNull()).select(
        F.explode(F.array(*[F.struct(n.alias("check_name"), v.cast("bigint").alias("failures")) for n, v in parsed_checks])).alias("r")
    )
    report.counts(rows.select("r.*"))
    for name, df in staged.items():
        accepted = _accepted_platform(name)
        bad_platform = F.col("platform").isNotNull() & (F.col("platform") != accepted)
        envelope = ("raw_id", "synced_timestamp", "platform")
        profile = df.agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in envelope],
            F.count_distinct(F.when(bad_platform, F.col("platform"))).alias("bad_platforms"),
        )
        checks = [(f"not_null_{name}_{c}", F.col(c)) for c in envelope]
        checks.append((f"accepted_values_{name}_platform", F.col("bad_platforms")))
        for c in STAGING_COLUMNS:
            report.declare(f"not_null_{name}_{c}", name)
        report.declare(f"accepted_values_{name}_platform", name)
        rows = profile.select(
            F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), v.cast("bigint").alias("failures")) for n, v in checks])).alias("r")
        )
        report.counts(rows.select("r.*"))
        report.violations(f"unique_{name}_raw_id", name, check_unique(df, "raw_id"))
    report.declare("test_negative_costs", views)
    report.declare("test_future_dates", views)

    # Marts. The fact's not-null, cost-proportion and recency checks share one scan.
    tables = marts.tables()
    fct_name = "fct_campaign_performance"
    fct = marts.fct_campaign_performance
    for name, cols in MART_NOT_NULL.items():
        if name != fct_name:
            _null_count_rows(report, null_counts(tables[name], name, cols), name, cols)
    threshold = F.timestamp_add("DAY", F.lit(-RECENCY_DAYS), as_of_timestamp(checked_at))
    fact_profile = fct.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in MART_NOT_NULL[fct_name]],
        F.count(F.lit(1)).alias("_rows"),
        F.count("total_ad_cost").alias("_costed"),
        F.max("dbt_updated_at").alias("_most_recent"),
    )
    proportion = F.try_divide(F.col("_costed").cast("double"), F.col("_rows").cast("double"))
    fact_checks = [(F.lit(f"not_null_{fct_name}_{c}"), F.col(c)) for c in MART_NOT_NULL[fct_name]]
    fact_checks.append(
        (F.lit(f"not_null_proportion_{fct_name}_total_ad_cost"), F.coalesce(proportion < COST_NOT_NULL_AT_LEAST, F.lit(False)).cast("bigint"))
    )
    fact_checks.append((F.lit(f"recency_{fct_name}"), F.coalesce(F.col("_most_recent") < threshold, F.lit(False)).cast("bigint")))
    for c in MART_NOT_NULL[fct_name]:
        report.declare(f"not_null_{fct_name}_{c}", fct_name)
    report.declare(f"not_null_proportion_{fct_name}_total_ad_cost", fct_name)
    report.declare(f"recency_{fct_name}", fct_name, "warn")
    report.counts(
        fact_profile.select(
            F.explode(F.array(*[F.struct(n.alias("check_name"), v.cast("bigint").alias("failures")) for n, v in fact_checks])).alias("r")
        ).select("r.*")
    )
    for rel, col in MART_UNIQUE:
        report.violations(f"unique_{rel}_{col}", rel, check_unique(tables[rel], col))
    for rel, col in MART_ACCEPTED_PLATFORMS:
        report.violations(f"accepted_values_{rel}_{col}", rel, check_accepted_values(tables[rel], col, PLATFORM_NAMES))
    # Relationship and foreign-key checks share one join of the fact per dimension.
    refs = {col: (tables[dim], dim_col) for col, (dim, dim_col) in FACT_REFERENCES.items()}
    ref_counts = reference_counts(fct, refs)
    ref_checks = [(F.lit(f"relationships_{fct_name}_{col}"), F.col(col)) for col in FACT_REFERENCES]
    ref_checks.append((F.lit("test_fct_foreign_keys_integrity"), (F.col("invalid_foreign_keys") > 0).cast("bigint")))
    for col in FACT_REFERENCES:
        report.declare(f"relationships_{fct_name}_{col}", fct_name)
    report.declare("test_fct_foreign_keys_integrity", fct_name, "warn")
    report.counts(
        ref_counts.select(
            F.explode(F.array(*[F.struct(n.alias("check_name"), v.cast("bigint").alias("failures")) for n, v in ref_checks])).alias("r")
        ).select("r.*")
    )
    report.violations("test_fct_no_duplicates", fct_name, fct_no_duplicates(marts))
    report.violations("test_expected_platforms", "dim_platforms", expected_platforms(marts))
    return report.build(marts.dim_platforms.sparkSession)
