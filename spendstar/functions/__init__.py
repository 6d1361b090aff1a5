"""Column-level building blocks: keys, payload readers and clock helpers."""

from spendstar.functions.clock import as_of_date, as_of_timestamp, as_of_timestamp_ntz, to_utc
from spendstar.functions.keys import NULL_KEY_PART, surrogate_key
from spendstar.functions.payload import (
    DATE_PATTERN,
    field_text,
    is_container,
    is_json_object,
    parse_payload,
    to_id_text,
    to_money,
    to_spend_date,
    to_whole_number,
)

__all__ = [
    "DATE_PATTERN",
    "NULL_KEY_PART",
    "as_of_date",
    "as_of_timestamp",
    "as_of_timestamp_ntz",
    "field_text",
    "is_container",
    "is_json_object",
    "parse_payload",
    "surrogate_key",
    "to_id_text",
    "to_money",
    "to_spend_date",
    "to_utc",
    "to_whole_number",
]
