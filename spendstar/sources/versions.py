"""Tables kept as versions: a version lists the folders that each table is made of.

New data always goes to new folders. Only when all of them are complete is one record added to the
log, and that switches readers to the new version of all its tables at once. A version can take over
folders of the one before, so a change to a few parts of a table writes only these. Earlier versions
stay readable; nothing deletes their folders. One job at a time may publish to a store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendstar.sources.tables import read_log

LOG_SCHEMA = "version bigint, tables string, notes string, committed_at string"
WHOLE = ""  # the one part of a table that is kept whole
_PART = "stored_part"

Parts = dict[str, str]


class VersionedTables:
    """The tables under one folder, by version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: dict[int, dict] | None = None

    def _versions(self) -> dict[int, dict]:
        """All records of the log, read once; afterwards this object, their writer, keeps them."""
        if self._log is None:
            log = read_log(self.spark, LOG_SCHEMA, f"{self.root}/_versions")
            rows = log.collect() if log is not None else []
            self._log = {r.version: {"tables": json.loads(r.tables), "notes": json.loads(r.notes)} for r in rows}
        return self._log

    def latest(self) -> int | None:
        """The newest version, or None before the first."""
        return max(self._versions(), default=None)

    def notes(self, version: int | None = None) -> dict:
        """What was noted with a version, by default the newest."""
        version = self.latest() if version is None else version
        return self._versions()[version]["notes"] if version is not None else {}

    def parts(self, name: str, version: int | None = None) -> Parts:
        """The current folder of each part of a table."""
        version = self.latest() if version is None else version
        if version is None or name not in self._versions()[version]["tables"]:
            return {}
        return self._versions()[version]["tables"][name]["parts"]

    def read(self, name: str, version: int | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """A table as of a version, by default the newest; ``parts`` limits it to some of its parts."""
        version = self.latest() if version is None else version
        if version is None or name not in self._versions()[version]["tables"]:
            raise LookupError(f"no version of {name} under {self.root}")
        schema = StructType.fromJson(self._versions()[version]["tables"][name]["schema"])
        found = self.parts(name, version)
        return self._read([found[p] for p in (found if parts is None else parts) if p in found], schema)

    def read_written(self, written: Mapping) -> DataFrame:
        """What :meth:`write` has written, before it is part of a version."""
        return self._read(list(written["parts"].values()), StructType.fromJson(written["schema"]))

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, name: str, df: DataFrame, part: str | None = None) -> dict:
        """Write a table, or some parts of one, to new folders that no version lists yet.

        ``part`` is a text column that tells the parts apart; it is not stored with the rows.
        Returns what :meth:`commit` needs.
        """
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        if part is None:
            df.write.parquet(path)
            return {"schema": df.schema.jsonValue(), "parts": {WHOLE: path}}
        # Rebalancing splits a part with many rows over several files.
        df.withColumnRenamed(part, _PART).hint("rebalance", _PART).write.partitionBy(_PART).parquet(path)
        found = self.spark.read.schema(f"{_PART} string").parquet(path).distinct().collect()
        return {"schema": df.drop(part).schema.jsonValue(), "parts": {r[0]: f"{path}/{_PART}={r[0]}" for r in found}}

    def commit(self, tables: Mapping[str, dict], notes: Mapping | None = None) -> int:
        """Switch readers to a new version made of ``tables``; other tables stay as they are."""
        last = self.latest()
        version = (last or 0) + 1
        merged = {**(self._versions()[last]["tables"] if last is not None else {}), **tables}
        record = (version, json.dumps(merged), json.dumps(dict(notes or {})), datetime.now(timezone.utc).isoformat())
        self.spark.createDataFrame([record], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_versions")
        self._versions()[version] = {"tables": merged, "notes": dict(notes or {})}
        return version

    def with_parts(self, name: str, written: dict, replaced: Iterable[str]) -> dict:
        """The newest version of a table with the ``replaced`` parts exchanged for those in ``written``."""
        kept = {p: f for p, f in self.parts(name).items() if p not in set(replaced)}
        return {**written, "parts": {**kept, **written["parts"]}}


def month_of(day: Column) -> Column:
    """The part that holds a day: its month as YYYY-MM, or ``none`` for NULL."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))
