"""Publishing relations: views that recompute on read, and tables replaced in full."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_log(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """The JSON records under ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` as a temporary view, recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the session's catalog knows table ``name``."""
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    """Where table ``name`` keeps its files: its catalog location, else the warehouse default."""
    if spark.catalog.tableExists(name):
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        if rows:
            return rows[0]["data_type"]
    database, _, table = name.rpartition(".")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{database}.db/{table}" if database else f"{warehouse}/{table}"


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Stored table ``name``, also when this application's catalog does not know it yet."""
    return spark.table(name) if table_exists(spark, name) else spark.read.parquet(table_location(spark, name))


def write_table(df: DataFrame, name: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Replace table ``name`` in full with ``df`` and return a reader of the stored table.

    The table keeps its files at a fixed location (see :func:`table_location`), so a later
    job, in this or another application, replaces the same table even when its catalog
    does not persist between applications. ``sort_by`` sorts rows within each output file
    so Parquet min/max statistics can skip files on those columns. The replacement is an
    overwrite of the table's files, not an atomic swap: readers during the write may see a
    partial table.
    """
    spark = df.sparkSession
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").format("parquet").option("path", table_location(spark, name)).saveAsTable(name)
    return spark.table(name)


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a SparkContext handle (Spark Connect)
        return None


def work_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for a job's state and checkpoints inside the shared checkpoint folder.

    The folder is ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder) as the
    cluster configures it; without either, the warehouse folder is used. ``run`` names a
    folder to reuse across restarts; by default each call gets a new one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir") + "/_spendstar_state"
    return f"{base.rstrip('/')}/{job}/{run or uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str = "materialized") -> DataFrame:
    """Compute ``df`` once and cut its lineage, so several readers share one computation.

    Uses a reliable ``checkpoint()`` into the cluster's checkpoint folder; without one
    configured, writes Parquet under :func:`work_dir` and reads it back. Either way the data
    survives the loss of executors, unlike a cache.
    """
    spark = df.sparkSession
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = _context_checkpoint_dir(spark)
    if not current and configured:
        try:
            spark.sparkContext.setCheckpointDir(configured)
            current = configured
        except Exception:  # no SparkContext handle: the server applies the setting itself
            current = configured
    if current:
        return df.checkpoint(eager=True)
    path = work_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
