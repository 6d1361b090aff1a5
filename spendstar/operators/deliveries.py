"""Telling the report to keep from its superseded deliveries, per loader id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.operators.ordered_scan import ordered_scan
from spendstar.sources.raw import RAW_COLUMNS, check_raw_schema


def rank_deliveries(raw: DataFrame, name: str = "raw table") -> DataFrame:
    """The rows of a raw table with ``deliveries`` (this one's place among those of its id) and ``superseded``.

    The delivery to keep comes last: the one landed last, at equal times the one with the larger
    payload text by code points, any text being larger than NULL. Its ``deliveries`` counts
    all of its id. Rows are scanned in order over many tasks, also those of one id: copies are told
    apart by a number of their own.
    """
    numbered = check_raw_schema(raw, name).withColumn("copy", F.monotonically_increasing_id())
    order = [F.col("synced_timestamp").asc_nulls_first(), F.col("raw_payload").asc_nulls_first(), "copy"]
    ranked = ordered_scan(numbered, ["id"], order, row_number="deliveries", leads={"next_copy": "copy"})
    return ranked.select(*RAW_COLUMNS, F.col("deliveries").cast("bigint").alias("deliveries"), F.col("next_copy").isNotNull().alias("superseded"))
