"""Staging against a plain-Python reading of the payload rules, on generated payloads.

Every payload below is made up for the test: random mixes of numbers, numeric and other
strings, booleans, nulls, nested values, missing fields, repeated keys and broken JSON.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from spendstar.operators.staging import normalize
from spendstar.platforms import FACEBOOK_ADS, GOOGLE_ADS
from spendstar.sources.raw import RAW_SCHEMA

DATE_RE = re.compile(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?")
MISSING = object()


def _json_number(rng: random.Random) -> str:
    whole = str(rng.choice([0, 1, 7, 12, 99, 101, 12345, 99_999_999, 100_000_000, 150_000_000_055]))
    sign = rng.choice(["", "", "-"])
    frac = rng.choice(["", ".0", ".5", ".05", ".005", ".995", ".125", ".4999"])
    return f"{sign}{whole}{frac}"


def _value(rng: random.Random, kind: str) -> str | object:
    choice = rng.randrange(12)
    if choice == 0:
        return MISSING
    if choice == 1:
        return "null"
    if choice == 2:
        return rng.choice(["true", "false"])
    if choice == 3:
        return rng.choice(['{"x": 1}', "[1, 2]", "[]", "{}"])
    if kind == "date":
        day = rng.choice(["2024-01-01", "2024-02-29", "2023-02-29", "2024-02-30", "2024-13-01", "2025-12-31"])
        text = rng.choice([day, day + "T00:00:00", day + "T12:30:00Z", day + "T01:02:03.5+02:00", "01/05/2024", day + " x", ""])
        return json.dumps(text) if choice < 10 else _json_number(rng)
    if choice < 8:
        return _json_number(rng)
    return json.dumps(rng.choice([_json_number(rng), "007", "N/A", "", "abc", "1e3", "12.50", "-0.004"]))


def _payload(rng: random.Random, fields: tuple[str, ...]) -> str:
    form = rng.randrange(20)
    if form == 0:
        return '{"' + fields[2] + '": 1, "' + fields[2] + '": 2}'
    parts = []
    for field, kind in zip(fields, ("id", "name", "cost", "date")):
        v = _value(rng, kind) if kind != "name" else rng.choice([MISSING, "null", '"Brand \\u00e9 "', '"  x\\t"', "42"])
        if v is not MISSING:
            parts.append(f'"{field}": {v}')
    rng.shuffle(parts)
    text = "{" + ", ".join(parts) + "}"
    return text[: len(text) // 2] if form == 1 else text


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _number(value, places):
    if isinstance(value, bool) or not isinstance(value, (Decimal, str)):
        return None
    try:
        q = Decimal(value).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None
    return q if q.is_finite() else None


def expected_row(text: str, spec):
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None, None, None, None)
    raw_id, name, cost, day = (obj.get(f) for f in spec.fields)
    if spec.numeric_id:
        n = _number(raw_id, 0)
        campaign_id = None if n is None or len(n.as_tuple().digits) > 38 else n
    elif raw_id is None or isinstance(raw_id, (dict, list)):
        campaign_id = None
    elif isinstance(raw_id, bool):
        campaign_id = "true" if raw_id else "false"
    elif isinstance(raw_id, Decimal):
        # A JSON number reads as its plain digits, without trailing fractional zeros.
        campaign_id = "0" if raw_id == 0 else format(raw_id.normalize(), "f")
    else:
        campaign_id = raw_id
    money = _number(cost, 2)
    if money is not None and abs(money) >= Decimal(100_000_000):
        money = None
    spend_date = None
    if isinstance(day, str) and DATE_RE.fullmatch(day):
        try:
            spend_date = dt.date.fromisoformat(day[:10])
        except ValueError:
            spend_date = None
    name_text = name if isinstance(name, str) else (str(name) if isinstance(name, Decimal) else None)
    return (campaign_id, name_text, money, spend_date)


def test_staging_matches_python_reading(spark):
    rng = random.Random(20240101)
    for spec in (GOOGLE_ADS, FACEBOOK_ADS):
        payloads = [_payload(rng, spec.fields) for _ in range(3000)]
        rows = [(i, dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)]
        staged = normalize(spark.createDataFrame(rows, RAW_SCHEMA), spec).collect()
        got = {r["raw_id"]: (r["campaign_id"], r["campaign_name"], r["ad_cost"], r["ad_date"]) for r in staged}
        mismatches = [
            (payloads[i], got[i], expected_row(payloads[i], spec))
            for i in range(len(payloads))
            if got[i] != expected_row(payloads[i], spec)
        ]
        assert not mismatches, mismatches[:5]
