"""Build and check times as Spark literals that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc(moment: datetime | str | None) -> datetime:
    """An aware UTC datetime. Naive values and ISO strings are read as UTC; None is now."""
    if moment is None:
        return datetime.now(timezone.utc)
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def _epoch_micros(moment: datetime) -> int:
    delta = to_utc(moment) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_of_timestamp(moment: datetime | str | None) -> Column:
    """The instant as a TIMESTAMP (with local time zone semantics) literal."""
    return F.timestamp_micros(F.lit(_epoch_micros(to_utc(moment))))


def as_of_timestamp_ntz(moment: datetime | str | None) -> Column:
    """The instant's UTC wall-clock time as a TIMESTAMP_NTZ literal (text cast: no zone involved)."""
    return F.lit(to_utc(moment).replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_date(moment: datetime | str | None) -> date:
    """The UTC calendar date of the instant."""
    return to_utc(moment).date()
