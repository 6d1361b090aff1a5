"""Reading typed values out of JSON ad payloads.

Payloads arrive as JSON text (or as an already parsed VARIANT). Every reader here is
lenient: a value that cannot be read becomes NULL instead of failing the job. Values are
read through their JSON text form and then cast, which keeps number spellings exact
(``1.005`` rounds to ``1.01``) and rejects booleans where numbers are expected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

# A spend date: 'YYYY-MM-DD', optionally followed by 'T', a time and an optional zone.
DATE_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"
)

# Costs are money with two decimals; anything that does not fit (magnitude of
# 100,000,000 or more after rounding) is unreadable.
MONEY_TYPE = "decimal(10,2)"
WHOLE_NUMBER_TYPE = "decimal(38,0)"


def parse_payload(payload: Column, data_type=None) -> Column:
    """A VARIANT holding the payload, NULL when it is NULL, not valid JSON or repeats a key.

    ``data_type`` is the payload column's type; text is parsed, a VARIANT is kept.
    """
    if isinstance(data_type, VariantType):
        return payload
    if data_type is not None and not isinstance(data_type, StringType):
        raise TypeError(f"payload must be text or variant, not {data_type.simpleString()}")
    return F.try_parse_json(payload)


def is_json_object(payload_text: Column) -> Column:
    """True when the text is one valid JSON object without repeated keys."""
    return F.try_parse_json(payload_text).isNotNull() & payload_text.rlike(r"^\s*\{")


def field_text(payload: Column, field: str) -> Column:
    """The top-level field as text: strings unquoted, other values as JSON.

    NULL when the payload is not an object, the field is missing or holds JSON null.
    Field names are matched exactly (case-sensitive).
    """
    escaped = field.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(payload, f"$['{escaped}']", "string")


def field_value(payload: Column, field: str) -> Column:
    """The top-level field as a VARIANT."""
    escaped = field.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(payload, f"$['{escaped}']", "variant")


def is_container(payload: Column, field: str) -> Column:
    """True when the field holds a JSON object or array."""
    kind = F.schema_of_variant(field_value(payload, field))
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def to_money(text: Column) -> Column:
    """A number or numeric string rounded half away from zero to cents; else NULL."""
    return text.try_cast(MONEY_TYPE)


def to_whole_number(text: Column) -> Column:
    """A number or numeric string rounded half away from zero to a whole number; else NULL."""
    return text.try_cast(WHOLE_NUMBER_TYPE)


def to_id_text(payload: Column, field: str) -> Column:
    """A text campaign id: strings exactly as sent, numbers as their digits, containers NULL."""
    text = field_text(payload, field)
    looks_like_container = text.startswith("{") | text.startswith("[")
    # Large and small JSON numbers read as 1.0E20; a string such as '1E20' stays as it is.
    scientific = text.rlike(r"^-?[0-9.]+E-?[0-9]+\z") & ~F.schema_of_variant(field_value(payload, field)).eqNullSafe("STRING")
    digits = F.coalesce(
        F.when(F.abs(text.try_cast("double")) >= 1e15, text.try_cast("decimal(38,0)").cast("string")),
        F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+\z", ""),
        text,
    )
    return (
        F.when(looks_like_container & is_container(payload, field), F.lit(None)).when(scientific, digits).otherwise(text)
    )


def to_spend_date(text: Column) -> Column:
    """A DATE from 'YYYY-MM-DD' (optionally with a time and zone, both ignored).

    Other spellings and impossible dates give NULL.
    """
    # The pattern fixes the layout; the cast then rejects impossible days and months.
    return F.when(text.rlike(DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))
