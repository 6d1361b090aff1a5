"""Intermediate tables kept as Parquet in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendstar.sources.tables import work_dir


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, job: str) -> DataFrame:
    """Compute ``df`` once and read it back from a new folder under ``spark.checkpoint.dir``.

    The files outlive lost executors, and readers load only the columns they use.
    """
    path = work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
