"""Strict parsing of lines that must each contain exactly one JSON object."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    crc32,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# JSON token patterns, as defined by RFC 8259.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

_NEXT_BARE_NUMBER = (
    rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)({JSON_NUMBER})(?=\s*[,}}\]])'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "_end_of_line"

# Maps a value's first character to its JSON type, after strings are prefixed with 's'. Anything else is a number.
_TYPE_BY_FIRST_CHARACTER = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def _parse_object(
    line: Column,
    json_text: Column,
    schema: DataType,
    extract: Callable[[Column], Column],
) -> Column:
    """Parse `json_text`, a rewritten form of `line`, and apply `extract`; null unless it is exactly one JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped in an array
    whose second element is a sentinel holding the line's checksum, and that element is checked after parsing.
    """
    checksum = crc32(line).cast("string")
    wrapped = concat(
        lit("["), json_text, lit(f',{{"{_SENTINEL_KEY}":'), checksum, lit("}]")
    )

    def extract_if_valid(elements: Column) -> Column:
        parsed = get(elements, 0)
        sentinel = get(elements, 1)
        return when(
            parsed.isNotNull() & (sentinel[_SENTINEL_KEY] == checksum), extract(parsed)
        )

    # Transforming a single-element array binds the result to a lambda variable, so the JSON is parsed only once.
    return transform(
        array(from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)),
        extract_if_valid,
    )[0]


def values_as_text(line: Column, keys: Iterable[str]) -> Column:
    """Extract the top-level `keys` into a struct of strings; null unless the line is exactly one JSON object.

    Numeric literals are quoted first, because Spark would otherwise parse them as doubles and lose precision.
    """
    quoted = regexp_replace(line, _NEXT_BARE_NUMBER, '$1"$2"')
    fields = [StructField(key, StringType()) for key in (*keys, _SENTINEL_KEY)]
    return _parse_object(
        line,
        quoted,
        StructType(fields),
        lambda parsed: parsed.dropFields(_SENTINEL_KEY),
    )


def key_types(line: Column) -> Column:
    """Return an array of (json_key, value_type) for the top-level keys; null unless the line is one JSON object."""
    prefixed = regexp_replace(line, f'"({_STRING_BODY})"', '"s$1"')
    entries = _parse_object(
        line, prefixed, MapType(StringType(), StringType()), map_entries
    )

    def infer_entry_type(entry: Column) -> Column:
        value_type = when(entry["value"].isNull(), "null")
        for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
            value_type = value_type.when(
                entry["value"].startswith(first_char), type_name
            )
        key = substr(entry["key"], lit(2))
        return struct(
            key.alias("json_key"), value_type.otherwise("number").alias("value_type")
        )

    return transform(entries, infer_entry_type)
