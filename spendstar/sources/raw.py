"""Scans of the raw envelope tables that the loader lands, one per ad platform."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType, VariantType

from spendstar.platforms import PLATFORMS, PlatformSpec

RAW_COLUMNS = ("id", "synced_timestamp", "raw_payload")

# The envelope as the loader writes it: payload as JSON text.
RAW_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("synced_timestamp", TimestampNTZType()),
        StructField("raw_payload", StringType()),
    ]
)


def check_raw_schema(raw: DataFrame, name: str = "raw table") -> DataFrame:
    """Fail fast unless ``raw`` has the envelope columns with their types.

    The payload may be JSON text or an already parsed VARIANT. Returns the envelope
    columns only, in order.
    """
    fields = {f.name: f.dataType for f in raw.schema.fields}
    missing = [c for c in RAW_COLUMNS if c not in fields]
    if missing:
        raise ValueError(f"{name}: missing envelope columns {missing}")
    if not isinstance(fields["id"], LongType):
        raise ValueError(f"{name}: id must be bigint, not {fields['id'].simpleString()}")
    if not isinstance(fields["synced_timestamp"], TimestampNTZType):
        raise ValueError(
            f"{name}: synced_timestamp must be timestamp_ntz, not {fields['synced_timestamp'].simpleString()}"
        )
    if not isinstance(fields["raw_payload"], (StringType, VariantType)):
        raise ValueError(f"{name}: raw_payload must be text or variant, not {fields['raw_payload'].simpleString()}")
    return raw.select(*RAW_COLUMNS)


def read_raw(spark: SparkSession, table_or_path: str) -> DataFrame:
    """A raw table by catalog name, or by Parquet path when the name contains a path separator."""
    if os.sep in table_or_path or "://" in table_or_path or table_or_path.endswith(".parquet"):
        df = spark.read.parquet(table_or_path)
    else:
        df = spark.table(table_or_path)
    return check_raw_schema(df, table_or_path)


def read_raw_tables(
    spark: SparkSession, source_dir: str, platforms: tuple[PlatformSpec, ...] = PLATFORMS
) -> dict[str, DataFrame]:
    """The raw tables stored as ``<source_dir>/<raw_table>.parquet``, keyed by table name."""
    base = source_dir.rstrip("/")
    return {p.raw_table: read_raw(spark, f"{base}/{p.raw_table}.parquet") for p in platforms}


def raw_stream(spark: SparkSession, source_dir: str, raw_table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream of newly landed Parquet files under ``source_dir``.

    ``<raw_table>.parquet`` may be one file or a folder of part files, which are picked up as
    they appear; it must exist. Progress is tracked by the streaming query's checkpoint.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table = f"{source_dir.rstrip('/')}/{raw_table}.parquet"
    spark.read.schema(RAW_SCHEMA).parquet(table)  # fails if there is no such table
    # A pattern, unlike a plain path, takes a single file too.
    return reader.parquet(f"{table[:-1]}[t]")


def to_raw_envelope(df: DataFrame, id_col: str, synced_col: str, json_col: str) -> DataFrame:
    """Wrap any DataFrame's id, landing time and JSON text columns in the raw envelope.

    ``id`` becomes bigint, ``synced_timestamp`` a timestamp without zone (text is parsed,
    an instant keeps its session-zone wall clock) and ``raw_payload`` stays JSON text, to
    be parsed by staging or landed as VARIANT by :func:`spendstar.plans.build.land_raw`.
    """
    return df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(synced_col).cast("timestamp_ntz").alias("synced_timestamp"),
        F.col(json_col).cast("string").alias("raw_payload"),
    )
