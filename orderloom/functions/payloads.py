"""Expressions for parsing and serializing JSON message payloads. They never raise on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    date_format,
    from_json,
    get,
    get_json_object,
    lit,
    map_entries,
    overlay,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\dIN-])*+)([\w.+-]++)'
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)?\z"


def parse_json_object(payload: Column, schema: StructType | MapType) -> Column:
    """Parse bytes containing exactly one UTF-8 JSON object. Any other input parses to null.

    ``from_json`` ignores trailing content after the first object. To detect it, the payload is parsed
    as the first element of an array and is valid only if a sentinel immediately follows. The sentinel
    contains a hash of the payload, so the payload cannot forge it.

    Returns a single-element array to be unpacked by a generator such as ``explode``. This ensures the JSON
    is parsed once, whereas Spark would inline a projection into every downstream filter on a field.
    """
    sentinel = xxhash64(payload).cast("string")
    wrapped_json = concat(
        lit("["),
        try_validate_utf8(payload.cast("string")),
        lit(',{"_end":"'),
        sentinel,
        lit('"}]'),
    )
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField("_end", StringType())])

    def extract_single_object(items: Column) -> Column:
        return when(
            (size(items) == 2) & (get(items, 1)["_end"] == sentinel), get(items, 0)
        )

    return transform(
        array(
            from_json(wrapped_json, ArrayType(schema), {"allowSingleQuotes": "false"})
        ),
        extract_single_object,
    )


def restore_number_precision(field_name: str, payload: Column) -> Column:
    """Return a parsed string field, restoring a fractional number to its exact text in the payload.

    Spark parses such numbers as doubles, which can lose precision. The few values that look fractional are
    therefore re-parsed from a copy of the payload with every number quoted.
    """
    quoted_json = regexp_replace(payload.cast("string"), _NEXT_NUMBER_PATTERN, '$1"$2"')
    may_be_double = col(field_name).contains(".") & col(field_name).rlike(
        r"\A-?\d+\.\d"
    )
    return coalesce(
        when(may_be_double, get_json_object(quoted_json, f"$.{field_name}")), field_name
    )


def parse_schemaless_object(payload: Column) -> Column:
    """Parse like :func:`parse_json_object` without a schema, representing the object as a map for :func:`object_shape`.

    A string map cannot distinguish "2" from 2, so every JSON string is first prefixed with ``s``.
    """
    prefixed_json = regexp_replace(
        try_validate_utf8(payload.cast("string")), _JSON_STRING, '"s$1"'
    )
    return parse_json_object(prefixed_json, MapType(StringType(), StringType()))


def object_shape(json_map: Column) -> Column:
    """Return an array of each top-level ``name`` and ``lead``, the value's first character, which identifies its type."""

    def to_field_struct(entry: Column) -> Column:
        return struct(
            entry.key.alias("name"), substring(entry.value, 1, 1).alias("lead")
        )

    return transform(map_entries(json_map), to_field_struct)


def field_types(shape: Column) -> Column:
    """Return an array of each ``field_name`` and ``json_type`` in a shape, keeping the last of any duplicate names."""
    reversed_fields = reverse(shape)
    deduplicated_fields = F.filter(
        reversed_fields,
        lambda field, index: array_position(reversed_fields["name"], field["name"])
        == index + 1,
    )
    has_duplicates = size(array_distinct(shape["name"])) < size(shape)
    return transform(
        when(has_duplicates, deduplicated_fields).otherwise(shape), _infer_field_type
    )


def _infer_field_type(field: Column) -> Column:
    first_char = field["lead"]
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return struct(
        substr(field["name"], lit(2)).alias("field_name"), json_type.alias("json_type")
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time, fractional seconds and offset to a timestamp, or null if invalid.

    The patterns reject inputs that a plain cast would accept, such as a bare year or a time without a date.
    """
    date_or_full_time_pattern = (
        rf"{_ISO_DATE}(?:\z|[T ]\d\d:\d\d:\d\d(?:[.,]\d+)?{_ISO_ZONE})"
    )
    normalized = (
        when(text.rlike(date_or_full_time_pattern), replace(text, lit(","), lit(".")))
        .when(
            text.rlike(rf"{_ISO_DATE}[T ]\d\d:\d\d{_ISO_ZONE}"),
            overlay(text, lit(":00"), 17, 0),
        )
        .when(
            text.rlike(rf"{_ISO_DATE}[T ]\d\d{_ISO_ZONE}"),
            overlay(text, lit(":00:00"), 14, 0),
        )
    )
    return normalized.try_cast("timestamp")


def format_iso_time(timestamp: Column) -> Column:
    """Format a timestamp as an ISO 8601 UTC string with six fractional digits, omitted if all are zero."""
    return replace(
        date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), lit(".000000"), lit("")
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    return when(F.abs(number) < float("inf"), number)
