"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return str(value.quantize(Decimal(1)) if value == value.to_integral() and value.as_tuple().exponent >= 0 else value.normalize())
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = normalize_rows(actual), normalize_rows(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{context}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
            f"  expected but missing: {missing}\n  unexpected: {extra}"
        )
