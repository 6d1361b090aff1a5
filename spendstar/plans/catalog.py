"""The daily build over catalog tables: sources found by name, views and marts that outlive the session.

A staging view is defined by SQL text over its raw table, so every later session sees the rows
landed since. :func:`staging_query` states in SQL what :func:`spendstar.operators.staging.normalize`
does with DataFrames.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from spendstar.functions.clock import to_utc
from spendstar.functions.payload import DATE_PATTERN, MONEY_TYPE, WHOLE_NUMBER_TYPE
from spendstar.operators.marts import CALENDAR_DAYS
from spendstar.plans.build import MART_TABLES, replace_marts
from spendstar.platforms import PLATFORMS, PlatformSpec
from spendstar.sources.raw import check_raw_schema

CATALOG_BUILD_SCHEMA = "relation string, kind string, row_count bigint, column_names array<string>"


class MissingSourceError(LookupError):
    """A raw table is not in the catalog; nothing was published."""


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _field(name: str, kind: str = "string") -> str:
    path = "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"
    return f"try_variant_get(payload, {_text(path)}, '{kind}')"


def _id_text(field: str) -> str:
    """A text id as sent; a JSON number as its digits, an object or array as NULL."""
    text, kind = _field(field), f"schema_of_variant({_field(field, 'variant')})"
    return f"""CASE
    WHEN {text} RLIKE r'^[{{\\[]' AND {kind} RLIKE '^(OBJECT|ARRAY)' THEN NULL
    WHEN {text} RLIKE r'^-?[0-9.]+E-?[0-9]+\\z' AND NOT {kind} <=> 'STRING' THEN coalesce(
      if(abs(try_cast({text} AS double)) >= 1e15, CAST(try_cast({text} AS {WHOLE_NUMBER_TYPE}) AS string), NULL),
      regexp_replace(CAST(try_cast({text} AS decimal(38,18)) AS string), r'\\.?0+\\z', ''),
      {text})
    ELSE {text}
  END"""


def staging_query(spec: PlatformSpec, raw_table: str, parsed: bool = False) -> str:
    """SQL that stages ``raw_table``; ``parsed`` says that its payload is a VARIANT already."""
    campaign_id = f"try_cast({_field(spec.id_field)} AS {WHOLE_NUMBER_TYPE})" if spec.numeric_id else _id_text(spec.id_field)
    day = _field(spec.date_field)
    return f"""SELECT
  id AS raw_id,
  synced_timestamp,
  {campaign_id} AS campaign_id,
  {_field(spec.name_field)} AS campaign_name,
  try_cast({_field(spec.cost_field)} AS {MONEY_TYPE}) AS ad_cost,
  if({day} RLIKE r'{DATE_PATTERN}', try_cast(substring({day}, 1, 10) AS date), NULL) AS ad_date,
  {_text(spec.name)} AS platform
FROM (SELECT id, synced_timestamp, {'raw_payload' if parsed else 'try_parse_json(raw_payload)'} AS payload FROM {raw_table})"""


def register_raw_tables(
    spark: SparkSession, source_dir: str, database: str, platforms: tuple[PlatformSpec, ...] = PLATFORMS
) -> None:
    """Make the raw files under ``source_dir`` known to the catalog in ``database``, under their own names.

    A table that the catalog already has under such a name stays, and is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for spec in platforms:
        path = f"{source_dir.rstrip('/')}/{spec.raw_table}.parquet"
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{spec.raw_table} AS SELECT * FROM parquet.`{path}`")


def publish_staging_views(
    spark: SparkSession, source_database: str, target_database: str, platforms: tuple[PlatformSpec, ...] = PLATFORMS
) -> dict[str, DataFrame]:
    """Define the staging views of ``target_database`` over the raw tables of ``source_database``.

    Raises :class:`MissingSourceError` before it defines any, if a raw table is missing.
    """
    missing = [s.raw_table for s in platforms if not spark.catalog.tableExists(f"{source_database}.{s.raw_table}")]
    if missing:
        raise MissingSourceError(f"{source_database} has no table {', '.join(missing)}")
    queries = {}
    for spec in platforms:
        source = f"{source_database}.{spec.raw_table}"
        raw = check_raw_schema(spark.table(source), source)
        queries[spec.staging_view] = staging_query(spec, source, isinstance(raw.schema["raw_payload"].dataType, VariantType))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target_database}")
    for view, query in queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {target_database}.{view} AS {query}")
    return {view: spark.table(f"{target_database}.{view}") for view in queries}


def published_relations(spark: SparkSession, database: str, platforms: tuple[PlatformSpec, ...] = PLATFORMS) -> DataFrame:
    """The staging views and marts of ``database`` as a newly opened session finds them, with their rows and columns."""
    later = spark.newSession()
    rows = []
    for kind, names in (("view", [s.staging_view for s in platforms]), ("table", MART_TABLES)):
        for name in names:
            found = later.table(f"{database}.{name}")
            rows.append((name, kind, found.agg(F.count(F.lit(1))).first()[0], found.columns))
    return spark.createDataFrame(rows, CATALOG_BUILD_SCHEMA)


def build_marts_in_catalog(
    spark: SparkSession,
    source_database: str,
    target_database: str,
    as_of: datetime | str | None = None,
    days: int = CALENDAR_DAYS,
    platforms: tuple[PlatformSpec, ...] = PLATFORMS,
) -> DataFrame:
    """Build the marts from the raw tables of one database into another, and list what is there afterwards.

    Publishes the staging views and replaces the four mart tables in full. All audit columns carry
    ``as_of``, by default the start of the run. Rows that land later show in the views at once and in
    the marts after the next run. Returns one row per relation: ``relation``, ``kind``,
    ``row_count`` and ``column_names``.
    """
    as_of = to_utc(as_of)
    staged = publish_staging_views(spark, source_database, target_database, platforms)
    replace_marts(spark, staged, as_of, target_database, days, platforms)
    return published_relations(spark, target_database, platforms)
