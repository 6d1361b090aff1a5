"""Surrogate keys: MD5 hex digests of natural keys, NULL-safe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL part of a natural key before hashing, so that
# NULL ids still produce a (shared) key instead of a NULL key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts cast to text and joined by '-'.

    Each NULL part is replaced by :data:`NULL_KEY_PART`, so the key itself is never NULL.
    Dates hash as 'YYYY-MM-DD'.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
