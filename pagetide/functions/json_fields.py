"""Field extraction for schemaless JSON events.

The `field_*` expressions read two columns provided by `operators.decoding`: `event_json`, the raw
event text, and `parsed`, the result of `parse_with_checksum`. A path is a sequence of literal,
case-sensitive keys; the empty path refers to the whole event.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pagetide.functions.dates import parse_utc_timestamp

EVENT_COLUMNS = ["event_json", "parsed"]
OBJECT_AS_MAP = "map<string, variant>"
_ANY_OBJECT = "struct<any_key: variant>"

# The primary parser (`try_parse_json`) is limited to 1,000 digits or nesting levels and strings of
# 20 million characters. The fallback (`from_json`) allows higher limits with equally strict syntax
# checks. Number length is still capped because converting a number takes quadratic time.
_PRIMARY_PARSER_LIMIT = 1_000
_FALLBACK_PARSER_OPTIONS = {
    "maxNumLen": "1000000",
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_UNLIMITED_DEPTH_OPTIONS = {
    **_FALLBACK_PARSER_OPTIONS,
    "maxNestingDepth": str(2**31 - 1),
}
_STRING_CHARACTER = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_OVERLONG_KEY = rf"""(?<=[{{,\s])"{_STRING_CHARACTER}{{25000,}}+"(?=\s*+:)"""
_STANDARD_FIELDS = (
    "meta struct<id: string, dt: string>, id string, type string, wiki string, title string, "
    "user string, comment string, length struct<old: bigint, new: bigint>"
)


def _replace_overlong_keys(text: Column) -> Column:
    """Replace overlong keys with a placeholder. Both parsers reject keys of 50,000 UTF-16 units."""
    return F.regexp_replace(text, _OVERLONG_KEY, '"(overlong key)"')


def _project_standard_fields(text: Column, checksum: Column) -> Column:
    """Select only the standard fields from valid JSON that is too deeply nested for a variant.

    Building a variant is recursive, but skipping a value validates its syntax at any depth. The text
    is embedded both in an array and after a key, since only a single value is valid in both places.
    """
    wrapped = F.format_string(
        '{"in": [%1$s], "after": %1$s, "seal": %2$s}', text, checksum
    )
    is_valid = (
        F.from_json(wrapped, "seal string", _UNLIMITED_DEPTH_OPTIONS)["seal"]
        == checksum
    )
    fields_json = F.to_json(
        F.from_json(text, _STANDARD_FIELDS, _UNLIMITED_DEPTH_OPTIONS)
    )
    return F.when(is_valid, F.when(text.rlike(r"^\s*\{"), fields_json).otherwise("[]"))


def parse_with_checksum(text: Column) -> Column:
    """Parse `[text, checksum]` into a variant, where the checksum is a hash of the text.

    Spark's parser ignores anything after the first value, so it would otherwise accept two
    concatenated events. The checksum is the second element only if there is no trailing content.
    Rejected input that may have exceeded the primary parser's limits is retried with the fallback.
    """
    checksum = F.xxhash64(text).cast("string")
    sanitized = _replace_overlong_keys(text)

    def wrap_with_checksum(value: Column) -> Column:
        return F.concat(F.lit("["), value, F.lit(","), checksum, F.lit("]"))

    fallbacks = [
        F.from_json(wrap_with_checksum(value), "variant", _FALLBACK_PARSER_OPTIONS)
        for value in (sanitized, _project_standard_fields(sanitized, checksum))
    ]
    is_large = F.octet_length(text) > _PRIMARY_PARSER_LIMIT
    return F.coalesce(
        F.try_parse_json(wrap_with_checksum(text)),
        F.when(is_large, F.coalesce(*fallbacks)),
    )


def has_valid_checksum(parsed: Column, text: Column) -> Column:
    """Check whether the checksum matches, meaning the text was exactly one JSON value."""
    return F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)


def object_as_map(value: Column) -> Column:
    """Cast a JSON object to a map, returning null for any other value."""
    return value.try_cast(OBJECT_AS_MAP)


def variant_type(value: Column) -> Column:
    """Return the top-level Spark type name of a variant, omitting nested types.

    Objects and arrays are detected by casting, as inferring a deeply nested schema overflows the stack.
    """
    return (
        F.when(value.try_cast(_ANY_OBJECT).isNotNull(), "OBJECT")
        .when(value.try_cast("array<variant>").isNotNull(), "ARRAY")
        .otherwise(F.schema_of_variant(value))
    )


def json_type(type_name: Column) -> Column:
    """Map a variant type to its JSON type: string, number, boolean, null, object or array."""
    return (
        F.when(
            type_name.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(type_name)
        )
        .when(type_name == "VOID", "null")
        .otherwise("number")
    )


def field_value(*path: str, as_type: str = "variant") -> Column:
    """Return a field, or SQL null if it is missing or the cast fails. Variants keep JSON nulls."""
    if all(key.isidentifier() for key in path):
        return F.try_variant_get("parsed", ".".join(["$[0]", *path]), as_type)
    # Spark's path syntax cannot express every key, so fall back to a map lookup.
    return field_value(*path[:-1], as_type=OBJECT_AS_MAP)[F.lit(path[-1])].try_cast(
        as_type
    )


def field_exists(*path: str) -> Column:
    """Check whether the field exists, even if its value is a JSON null."""
    return field_value(*path).isNotNull()


def field_is_object(*path: str) -> Column:
    """Check whether the field exists and is a JSON object."""
    return field_value(*path, as_type=_ANY_OBJECT).isNotNull()


def field_as_map(*path: str) -> Column:
    """Return the field as a map; see `object_as_map`."""
    return field_value(*path, as_type=OBJECT_AS_MAP)


def _compact_json(path: tuple[str, ...]) -> Column:
    schema = reduce(
        lambda inner_type, key: StructType().add(key, inner_type),
        reversed(path),
        StringType(),
    )
    event = F.from_json(
        _replace_overlong_keys(F.col("event_json")), schema, _FALLBACK_PARSER_OPTIONS
    )
    return reduce(lambda value, key: value.getField(key), path, event)


def field_text(*path: str, if_missing: str | None = None) -> Column:
    """Return a field as text: strings unquoted, JSON null as null, other values as compact JSON.

    Variants sort keys and normalize 5.0 to 5, so such values are read from the raw event text.
    """
    value = field_value(*path)
    is_simple_type = variant_type(value).isin("STRING", "BIGINT", "BOOLEAN", "VOID")
    return (
        F.when(is_simple_type, field_value(*path, as_type="string"))
        .when(value.isNotNull(), _compact_json(path))
        .otherwise(F.lit(if_missing))
    )


def _field_of_type(type_name: str, path: tuple[str, ...]) -> Column:
    has_type = variant_type(field_value(*path)) == type_name
    return F.when(has_type, field_value(*path, as_type=type_name))


def field_string(*path: str) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    return _field_of_type("STRING", path)


def field_integer(*path: str) -> Column:
    """Return the field if it is a JSON integer that fits in 64 bits, otherwise null."""
    return _field_of_type("BIGINT", path)


def field_instant(*path: str) -> Column:
    """Parse the field as a YYYY-MM-DDTHH:MM:SSZ timestamp, returning null if invalid."""
    return parse_utc_timestamp(field_string(*path))


def is_edit() -> Column:
    """Check whether the event is an object whose `type` is exactly `edit`. Never returns null."""
    return field_value("type", as_type="string").eqNullSafe("edit")


def to_single_line(valid_json: Column) -> Column:
    """Replace line breaks with spaces. This is safe, as valid JSON only has them between tokens."""
    has_line_break = valid_json.contains("\n") | valid_json.contains("\r")
    single_line = F.regexp_replace(valid_json, r"[\r\n]", " ")
    return F.trim(F.when(has_line_break, single_line).otherwise(valid_json))
