"""Data-quality checks. Each returns a DataFrame of violations: empty means the check passes.

Row-level checks over one relation are fused into a single aggregation where possible
(:func:`null_counts`), so checking many columns costs one scan, not one per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstar.functions.clock import as_of_date, as_of_timestamp


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``keys`` of all rows, dealt by them to as many tasks as the session shuffles to.

    Keys that hardly repeat fill a task's memory with one entry each, though they shuffle to few
    bytes. Going by those bytes, Spark would merge the partitions into a few large tasks.
    """
    return df.select(*keys).repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def null_counts(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    """(relation, column_name, null_rows) for every column, from one aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_rows").select(
        F.lit(relation).alias("relation"), "column_name", "null_rows"
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """(unique_field, n_records) for each non-NULL value held by two or more rows."""
    return (
        _dealt(df.where(F.col(column).isNotNull()), column)
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """(value_field, n_records) for each non-NULL value outside ``values``; NULL passes."""
    return (
        df.where(~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """(from_field) for each child row whose non-NULL key has no parent row."""
    keys = child.where(F.col(column).isNotNull()).select(F.col(column).alias("from_field"))
    parents = parent.select(F.col(field).alias("from_field"))
    return keys.join(parents, "from_field", "left_anti")


def check_not_null_proportion(df: DataFrame, column: str, at_least: float) -> DataFrame:
    """One row (not_null_proportion) when the non-NULL share is below ``at_least``; none on empty input."""
    share = F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double"))
    return df.agg(share.alias("not_null_proportion")).where(F.col("not_null_proportion") < at_least)


def check_recency(df: DataFrame, column: str, days: int, checked_at: datetime | str | None) -> DataFrame:
    """One row (most_recent, threshold) when the newest ``column`` is older than ``days`` before the check."""
    threshold = F.timestamp_add("DAY", F.lit(-days), as_of_timestamp(checked_at))
    return (
        df.agg(F.max(column).alias("most_recent"))
        .select("most_recent", threshold.alias("threshold"))
        .where(F.col("most_recent") < F.col("threshold"))
    )


def check_no_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(*keys, num_records) for key combinations held by two or more rows; NULL keys group together."""
    return _dealt(df, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("num_records")).where(F.col("num_records") > 1)


def check_negative_costs(named_staging: Mapping[str, DataFrame], column: str = "ad_cost") -> DataFrame:
    """(tbl, count_negative) per staged relation with costs below zero."""
    frames = [
        df.agg(F.count_if(F.col(column) < 0).alias("count_negative")).select(
            F.lit(name).alias("tbl"), "count_negative"
        )
        for name, df in named_staging.items()
    ]
    return _union(frames).where(F.col("count_negative") > 0)


def check_future_dates(
    named_staging: Mapping[str, DataFrame], as_of: datetime | str | None, column: str = "ad_date"
) -> DataFrame:
    """(tbl, max_future_date, count_future_records) per staged relation with dates after the as-of day."""
    today = F.lit(as_of_date(as_of))
    future = F.col(column) > today
    frames = [
        df.agg(
            F.max(F.when(future, F.col(column))).alias("max_future_date"),
            F.count_if(future).alias("count_future_records"),
        ).select(F.lit(name).alias("tbl"), "max_future_date", "count_future_records")
        for name, df in named_staging.items()
    ]
    return _union(frames).where(F.col("count_future_records") > 0)


def _not_in_flag(
    fact: DataFrame, column: str, dim: DataFrame, dim_column: str, idx: int
) -> tuple[DataFrame, Column, Column]:
    """Left-join the distinct dimension keys; return the joined rows, the SQL
    ``column NOT IN (dim)`` truth value, and whether a non-NULL key has no parent."""
    summary = dim.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(dim_column).isNull()).alias("nulls")
    )
    rows, nulls = summary.select("rows").scalar(), summary.select("nulls").scalar()
    match = f"_match_{idx}"
    keys = dim.where(F.col(dim_column).isNotNull()).select(F.col(dim_column).alias(match)).distinct()
    joined = fact.join(keys, fact[column] == keys[match], "left")
    orphan = F.col(column).isNotNull() & F.col(match).isNull()
    not_in = F.when(rows == 0, F.lit(True)).otherwise(orphan & (nulls == 0))
    return joined, not_in, orphan


def reference_counts(fact: DataFrame, references: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row: per fact column, the rows whose non-NULL key has no parent, and
    ``invalid_foreign_keys``, the rows with any key ``NOT IN`` its dimension.

    Answers :func:`check_relationships` (as counts) and :func:`check_foreign_keys` with
    one join per dimension. Fact rows are counted per key of the last column before its
    join, so name the largest dimension last: that join sorts one row per key, not all facts.
    """
    *others, last = references
    joined = fact
    not_ins, counts = [], []
    for idx, column in enumerate(others):
        joined, not_in, orphan = _not_in_flag(joined, column, *references[column], idx)
        not_ins.append(not_in)
        counts.append(F.count_if(orphan).alias(column))
    invalid = reduce(lambda a, b: a | b, not_ins, F.lit(False))
    per_key = joined.groupBy(last).agg(*counts, F.count(F.lit(1)).alias("_rows"), F.count_if(invalid).alias("_invalid"))
    joined, not_in, orphan = _not_in_flag(per_key, last, *references[last], len(others))
    totals = {column: F.sum(column) for column in others}
    totals[last] = F.sum(F.when(orphan, F.col("_rows")))
    totals["invalid_foreign_keys"] = F.sum(F.when(not_in, F.col("_rows")).otherwise(F.col("_invalid")))
    return joined.agg(*[F.coalesce(total, F.lit(0)).alias(name) for name, total in totals.items()])


def check_foreign_keys(fact: DataFrame, references: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row (invalid_foreign_keys) counting fact rows with a key ``NOT IN`` its dimension, if any.

    ``references`` maps a fact column to (dimension, dimension column), the largest dimension
    last. ``NOT IN`` follows SQL three-valued logic: true against an empty dimension; otherwise
    only for a non-NULL key without a match in a dimension column holding no NULL. A row counts
    once however many of its keys fail. The semantics are computed with equi-joins on distinct
    keys, not a nested-loop subquery.
    """
    return reference_counts(fact, references).select("invalid_foreign_keys").where(F.col("invalid_foreign_keys") > 0)


def check_expected_platforms(dim: DataFrame, expected: Sequence[str], column: str = "platform_name") -> DataFrame:
    """(validation_type, platform_name): expected names missing from ``dim`` and extra names in it.

    Both directions follow SQL ``NOT IN``: a NULL name in the dimension makes every
    expected name's test unknown, so no name is reported missing; a NULL name is never
    reported as extra.
    """
    spark = dim.sparkSession
    wanted = spark.createDataFrame([(v,) for v in expected], f"{column} string")
    actual = dim.select(column).distinct()
    actual_nulls = actual.agg(F.count_if(F.col(column).isNull()).alias("n")).select("n").scalar()
    missing = (
        wanted.join(actual.where(F.col(column).isNotNull()), column, "left_anti")
        .where(actual_nulls == 0)
        .select(F.lit("missing").alias("validation_type"), column)
    )
    extra = actual.where(F.col(column).isNotNull() & ~F.col(column).isin(*expected)).select(
        F.lit("extra").alias("validation_type"), column
    )
    return missing.unionByName(extra)
