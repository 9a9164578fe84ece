"""Serialization and parsing for the wire format: one JSON object per tick.

Spark's JSON parser is permissive. It coerces numbers to strings for string fields, ignores content
after the first value, and keeps the leading fields of a malformed record. Silver requires strict
parsing, where values are parsed as variants and accepted only if they have the expected JSON type.
That is several times slower, so it is used only as a fallback when the fast path is inconclusive.
"""

import math
import secrets
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, VariantType

from ticklake import schemas

# ISO-8601 in UTC. Spark's default format would truncate microseconds.
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Randomized to prevent JSON injection: a payload cannot close its envelope and forge a new one.
_SENTINEL = f"s{secrets.token_hex(8)}"

_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)

# Matches strings that the permissive parser may have coerced from a non-string value.
_STRINGIFIED_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?\d[\d.eE+-]*)\z)'

# Matches a simple scalar member directly after the previous match. The groups preserve its type.
_SIMPLE_MEMBER_PATTERN = (
    r'\G([{,] ?"\w+": ?)'
    r'(?:(")[^"\\\x00-\x1f]*+"|(null)|(-?(?:0(?!\d)|[1-9]))\d{0,17}(?:\.\d{1,17})?(?=[,}]))'
)


def encode_tick() -> Column:
    """Serialize the nine tick columns to JSON, omitting null fields."""
    return F.to_json(F.struct(*schemas.TICK.names), _WRITE_OPTIONS)


def parse_tick(payload: Column) -> Column:
    """Parse a payload into a tick struct, or return null if it is not a single JSON object.

    Missing fields, type mismatches and unparseable timestamps become null.
    """
    data_types = {field.name: field.dataType for field in schemas.TICK}
    plain_schema = schemas.schema(**data_types | {"event_time": schemas.STRING})
    variant_schema = schemas.schema(**dict.fromkeys(data_types, VariantType()))
    return F.coalesce(
        _parse_json_object(payload, plain_schema, _fast_path_tick),
        _parse_json_object(payload, variant_schema, _tick_from_variants),
    )


def infer_field_types(payload: Column) -> Column:
    """Return an array of top-level (`field_name`, `json_type`) structs, or null for non-objects.

    Duplicate keys resolve to their last value.
    """

    def to_field_types(fields: Column) -> Column:
        names = F.map_keys(fields)
        deduplicated_entries = F.filter(
            F.map_entries(fields),
            lambda field, index: ~F.array_contains(
                F.slice(names, index + 2, F.size(names)), field.key
            ),
        )
        return F.transform(
            deduplicated_entries,
            lambda field: _field_type(field.key, _json_type(field.value)),
        )

    return _parse_json_object(
        payload, MapType(schemas.STRING, VariantType()), to_field_types
    )


def stub_payload_values(payload: Column) -> Column:
    """Replace leading simple values with stubs, preserving the result of `infer_field_types`."""
    return F.regexp_replace(payload, _SIMPLE_MEMBER_PATTERN, "$1$2$2$3$4")


def is_missing_event_time(payload: Column) -> Column:
    """Check whether a JSON object's event time parses to null, far faster than `parse_tick`."""
    return _as_timestamp(
        F.from_json(payload, "event_time string")["event_time"]
    ).isNull()


def _parse_json_object(
    payload: Column, schema: DataType, convert: Callable[[Column], Column]
) -> Column:
    """Parse as `[payload, sentinel]`, requiring the sentinel second to reject trailing content."""
    envelope_schema = schemas.schema(
        **{_SENTINEL: ArrayType(schema)}, damaged=schemas.STRING
    )
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), payload, F.lit(f',{{"symbol":"{_SENTINEL}"}}]}}')
    )

    def extract_object(parsed: Column) -> Column:
        first = F.get(parsed[_SENTINEL], 0)
        second = F.get(parsed[_SENTINEL], 1)
        is_well_formed = parsed["damaged"].isNull() & (
            second["symbol"].try_cast("string") == _SENTINEL
        )
        return F.when(is_well_formed & first.isNotNull(), convert(first))

    # Bind the parsed envelope to a lambda variable to avoid re-parsing it on every reference.
    return F.transform(
        F.array(F.from_json(envelope, envelope_schema, _STRICT_OPTIONS)), extract_object
    )[0]


def _fast_path_tick(plain: Column) -> Column:
    """Return the tick from a successful permissive parse, or null if strict parsing may differ."""
    fields = {name: plain[name] for name in schemas.TICK.names}
    fallback_conditions = [
        _may_be_stringified(fields[name]) for name in (*schemas.LISTING.names, "side")
    ]
    fallback_conditions += [
        F.abs(fields[name]) == math.inf for name in ("ltp", "bid", "ask")
    ]
    fields["event_time"] = _as_timestamp(fields["event_time"])
    tick = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.when(reduce(or_, fallback_conditions), None).otherwise(tick)


def _may_be_stringified(text: Column) -> Column:
    """Detect possible string coercion. Most values start in uppercase and skip the slow regex."""
    return ((text < "A") | (text >= "[")) & text.rlike(_STRINGIFIED_PATTERN)


def _tick_from_variants(variants: Column) -> Column:
    converters = {
        schemas.STRING: _as_string,
        schemas.DOUBLE: _as_number,
        schemas.LONG: _as_integer,
        schemas.TIMESTAMP: _as_timestamp,
    }
    return F.struct(
        *(
            converters[field.dataType](variants[field.name]).alias(field.name)
            for field in schemas.TICK
        )
    )


def _as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _as_number(value: Column) -> Column:
    number = value.try_cast("double")
    is_number = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(is_number & (F.abs(number) < math.inf), number)


def _as_integer(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def _as_timestamp(value: Column) -> Column:
    text = value.try_cast("string")
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def _json_type(value: Column) -> Column:
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "STRING", "string")
        .when(value.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def _field_type(name: Column, json_type: Column) -> Column:
    return F.struct(name.alias("field_name"), json_type.alias("json_type"))
