"""Reading raw ad tables and publishing results."""

from spendstar.sources.raw import (
    RAW_COLUMNS,
    RAW_SCHEMA,
    check_raw_schema,
    raw_stream,
    read_raw,
    read_raw_tables,
    to_raw_envelope,
)
from spendstar.sources.tables import materialize, publish_view, table_exists, work_dir, write_table

__all__ = [
    "RAW_COLUMNS",
    "RAW_SCHEMA",
    "check_raw_schema",
    "materialize",
    "publish_view",
    "raw_stream",
    "read_raw",
    "read_raw_tables",
    "table_exists",
    "to_raw_envelope",
    "work_dir",
    "write_table",
]
