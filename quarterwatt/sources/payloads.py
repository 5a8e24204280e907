"""Strict parsing of JSON messages with string ``key`` fields and numeric ``values`` arrays."""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import first_matching_label, is_true
from quarterwatt.functions.frames import with_columns_evaluated_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Matches the start of a number, array, object or boolean that ``from_json`` coerced to a string.
_AMBIGUOUS_TYPE_PATTERN = r'\A(?:[-\d"\[{]|true|false)'
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"

# Randomized so that message producers cannot forge it.
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def parse_messages(
    messages: DataFrame, key_fields: Sequence[str], arrays: Sequence[str] = ()
) -> DataFrame:
    """Parse ``key_fields`` and the leading ``values`` arrays, named by ``arrays``, into columns.

    ``is_readable`` is true if the payload is exactly one JSON object in which, where present,
    ``key`` is an object and ``values`` holds ``array_count`` numeric arrays. ``mistyped_field``
    names the first key field that is present but not a string. Other fields are ignored, as is
    ``values`` when ``arrays`` is empty.
    """
    key_ddl = ", ".join(f"{field} string" for field in key_fields)
    values_ddl = ", values array<array<double>>" if arrays else ""
    body_schema = f"struct<key struct<{key_ddl}>{values_ddl}, {_SENTINEL} boolean>"
    parsed = with_columns_evaluated_once(
        messages, envelope=_parse_with_envelope(body_schema, f'{{"{_SENTINEL}":true}}')
    )

    envelope = F.col("envelope")
    body = F.get(envelope[_SENTINEL], 0)
    columns = {field: body["key"][field] for field in key_fields}
    type_mismatches = {
        field: _is_coerced_string(value, field) for field, value in columns.items()
    }
    # A projection containing ``from_json`` runs interpreted, so add the other columns separately.
    parsed = with_columns_evaluated_once(
        parsed, mistyped_field=first_matching_label(type_mismatches)
    )
    columns["is_readable"] = (
        _is_intact(envelope, lambda element: element[_SENTINEL]) & body.isNotNull()
    )
    if arrays:
        columns["array_count"] = F.zeroifnull(F.array_size(body["values"]))
        columns |= {
            name: F.get(body["values"], index) for index, name in enumerate(arrays)
        }
    return with_columns_evaluated_once(parsed, **columns).drop("envelope")


def explode_json_arrays(messages: DataFrame) -> DataFrame:
    """Return only the ``payload`` column, exploding JSON arrays into one row per object."""
    envelope, marked_envelope = (
        _parse_with_envelope("array<string>", f'["{_SENTINEL}"]', payload)
        for payload in (F.col("payload"), _with_marked_strings())
    )
    is_intact = _is_intact(envelope, lambda element: F.get(element, 0) == _SENTINEL)
    objects = F.zip_with(
        F.get(envelope[_SENTINEL], 0),
        F.get(marked_envelope[_SENTINEL], 0),
        lambda value, marked_value: F.when(marked_value.startswith("{"), value),
    )
    elements = F.when(F.col("payload").rlike(r"\A\s*\[") & is_intact, objects)
    return messages.select(
        F.explode(F.coalesce(elements, F.array("payload"))).alias("payload")
    )


def is_well_formed() -> Column:
    """Return whether the payload parsed successfully and has no non-string key fields."""
    return F.col("is_readable") & F.isnull("mistyped_field")


def first_non_empty(*key_fields: str) -> Column:
    """Return the value of the first key field that is neither null nor empty."""
    return F.coalesce(*(F.when(value != "", value) for value in map(F.col, key_fields)))


def length(col_name: str) -> Column:
    """Return the size of an array column, or 0 if it is null."""
    return F.zeroifnull(F.array_size(col_name))


def _parse_with_envelope(
    body_schema: str, sentinel_json: str, payload: Column | None = None
) -> Column:
    """Parse the payload in an envelope used to verify it is exactly one ``body_schema`` value.

    ``from_json`` ignores trailing content and returns partial results on type mismatches, so the
    payload is wrapped in an array with ``sentinel_json`` as its second element. A payload that
    closes the array early can neither forge the sentinel nor reopen an array with the same name.
    """
    payload = F.col("payload") if payload is None else payload
    envelope_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), payload, F.lit(f",{sentinel_json}]}}")
    )
    return F.from_json(
        envelope_json,
        f"{_SENTINEL} array<{body_schema}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _is_intact(envelope: Column, is_sentinel: Callable[[Column], Column]) -> Column:
    elements = envelope[_SENTINEL]
    has_sentinel = (F.array_size(elements) == 2) & is_sentinel(F.get(elements, 1))
    return is_true(has_sentinel & envelope["corrupt"].isNull())


def _with_marked_strings() -> Column:
    """Prefix every JSON string in the payload, including field names, with a marker.

    ``from_json`` coerces any value to a string if the schema requires one. Only actual strings
    start with the marker, and duplicate field names resolve as they do in the original payload.
    """
    return F.regexp_replace("payload", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"')


def _is_coerced_string(value: Column, field: str) -> Column:
    """Return whether a key field's ``value`` was coerced from a non-string JSON type.

    Checking the original type doubles the parsing cost, so only ambiguous values are reparsed.
    """
    key = _STRING_MARKER + "key"
    field = _STRING_MARKER + field
    marked_value = F.from_json(_with_marked_strings(), f"{key} struct<{field} string>")[
        key
    ][field]
    return F.when(
        value.rlike(_AMBIGUOUS_TYPE_PATTERN),
        ~is_true(marked_value.startswith(_STRING_MARKER)),
    )
