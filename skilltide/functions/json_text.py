"""Strict, lossless JSON parsing built on ``from_json``.

On its own, ``from_json`` ignores trailing content after the first value, tolerates errors inside a
field and reformats numbers (``1.10`` as ``1.1``). Raw data must be stored as received and malformed
lines must be detected, so these functions work around all three behaviours.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    map_filter,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from skilltide.functions.columns import any_of, let

_STRING_TYPE = StringType()
_STRING_ARRAY_TYPE = ArrayType(_STRING_TYPE)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Numbers that the parser would reformat are passed through as strings prefixed with this marker.
# It starts with a noncharacter that Unicode reserves for internal use.
_NUMBER_MARKER = chr(0xFDD0) + "number "
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*+[,\]}])"
_LOSSY_NUMBER_PATTERN = r"\d(?:[.eE][-+\deE]++|\d{38}|(?<=-0))\s*+[,\]}]"

# Fast path: nearly all tag lists match this and are read several times faster without the parser.
_PLAIN_STRING_ARRAY_PATTERN = r'\A\[(?:"[^"\\\x00-\x1f]*"(?:, ?(?=")|(?=\])))*+\]\z'


def json_array(text: Column) -> Column:
    """Parse a JSON array into an array of strings; null unless ``text`` is one valid array.

    Strings are decoded, nulls are preserved, and other values are returned as JSON strings.
    """
    plain_strings = regexp_extract_all(text, lit('"([^"]*)"'), 1)
    parsed = _parse_preserving_numbers(
        text, lambda safe_text: _parse_strict(safe_text, _STRING_ARRAY_TYPE)
    )
    return when(text.rlike(_PLAIN_STRING_ARRAY_PATTERN), plain_strings).otherwise(
        parsed
    )


def extract_json_fields(text: Column, names: Sequence[str]) -> Column:
    """Extract the named top-level fields as a string array; null unless ``text`` is one object.

    Names must match exactly. Null or missing fields yield null; duplicate keys use the last value.
    """
    if not names:
        return when(is_json_object(text), array().cast(_STRING_ARRAY_TYPE))
    schema = StructType([StructField(name, _STRING_TYPE) for name in names])
    positional_schema = StructType(
        [StructField(str(index), _STRING_TYPE) for index in range(len(names))]
    )

    def struct_to_array(record: Column) -> Column:
        return when(
            record.isNotNull(),
            array(*(record[name] for name in positional_schema.names)),
        )

    return _parse_preserving_numbers(
        text,
        lambda safe_text: let(
            _parse_strict(safe_text, schema).cast(positional_schema), struct_to_array
        ),
    )


def extract_json_keys(text: Column) -> Column:
    """Extract the top-level keys; null unless ``text`` is one valid JSON object."""
    return map_keys(_parse_strict(text, MapType(_STRING_TYPE, _STRING_TYPE)))


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON object."""
    return _parse_strict(text, StructType()).isNotNull()


def extract_json_objects(text: Column, field: str | None = None) -> Column:
    """Extract the objects in a JSON array as JSON strings, replacing other elements with null.

    The array is ``text`` itself or, if given, its top-level ``field``. Return null if there is none.
    """

    def parse_elements(source: Column) -> Column:
        if field is None:
            return _parse_strict(source, _STRING_ARRAY_TYPE)
        return _parse_strict(
            source, StructType([StructField(field, _STRING_ARRAY_TYPE)])
        )[field]

    def nullify_non_objects(values: Column) -> Column:
        # A decoded string containing JSON looks like an object unless it is space-padded first.
        padded = regexp_replace(text, r'"(?=\{|\\u007[bB])', '" ')
        is_ambiguous = text.contains('"{') | text.contains('"\\u007')
        type_probes = when(is_ambiguous, parse_elements(padded)).otherwise(values)
        return zip_with(
            values, type_probes, lambda value, probe: when(probe.startswith("{"), value)
        )

    return let(_parse_preserving_numbers(text, parse_elements), nullify_non_objects)


def with_json_fields(record: Column, fields: Mapping[str, Column]) -> Column:
    """Set top-level fields in an object from :func:`extract_json_objects`, preserving the rest."""
    members = from_json(_quote_numbers(record), "map<string, variant>")
    other_fields_json = to_json(
        map_filter(members, lambda name, _: ~name.isin(*fields))
    )
    may_conflict = any_of(record.contains(f'"{name}":') for name in fields)
    new_fields_json = to_json(
        struct(*(value.alias(name) for name, value in fields.items()))
    )

    def append_fields(base_json: Column) -> Column:
        prefix = left(base_json, length(base_json) - 1)
        merged_json = concat(prefix, lit(","), substr(new_fields_json, lit(2)))
        return when(base_json == "{}", new_fields_json).otherwise(merged_json)

    return let(
        coalesce(when(may_conflict, _unquote_numbers(other_fields_json)), record),
        append_fields,
    )


def _parse_strict(text: Column, schema: DataType) -> Column:
    """Parse ``text`` inside a JSON envelope; null unless it is exactly one valid value."""
    envelope_schema = (
        StructType()
        .add("values", ArrayType(schema))
        .add("end", _STRING_TYPE)
        .add("broken", _STRING_TYPE)
    )
    wrapped = concat(lit('{"values":['), text, lit(',null],"end":""}'))

    def unwrap(parsed: Column) -> Column:
        values = parsed["values"]
        is_well_formed = parsed["broken"].isNull() & parsed["end"].isNotNull()
        return when(
            is_well_formed & (size(values) == 2) & get(values, 1).isNull(),
            get(values, 0),
        )

    return let(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap)


def _parse_preserving_numbers(
    text: Column, parse: Callable[[Column], Column]
) -> Column:
    """Apply ``parse``, which returns a string array, preserving the original number formatting."""
    safe_text = when(text.rlike(_LOSSY_NUMBER_PATTERN), _quote_numbers(text)).otherwise(
        text
    )
    return transform(parse(safe_text), _unquote_numbers)


def _quote_numbers(text: Column) -> Column:
    next_number_pattern = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})'
    return regexp_replace(text, next_number_pattern, f'$1"{_NUMBER_MARKER}$2"')


def _unquote_numbers(text: Column) -> Column:
    restored = regexp_replace(
        text, rf'\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
    )
    return when(text.contains(_NUMBER_MARKER), restored).otherwise(text)
