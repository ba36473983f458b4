"""Parse CSV and JSON tick lines into typed events.

Each format only has to split a `line` into `FIELDS`, a struct of raw strings named after the event columns.
Casting, validation and quarantine are shared, so a tick gets the same validation result in either format.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    nullif,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.types import NumericType

from afterbell.functions.json_text import JSON_NUMBER, values_as_text
from afterbell.functions.text import strict_cast
from afterbell.schemas import (
    BAD,
    COLUMN_TYPES,
    HEADER_FIELDS,
    QUOTE_VALUE_COLUMNS,
    TRADE_VALUE_COLUMNS,
    VALUE_COLUMNS_BY_RECORD_TYPE,
)
from afterbell.sources.tables import read_csv_lines, read_json_lines

FIELDS = "fields"
FIELD_NAMES = [*HEADER_FIELDS, *TRADE_VALUE_COLUMNS, *QUOTE_VALUE_COLUMNS]

# Maps each event column to its key in the JSON feed.
JSON_KEYS = {name: name for name in FIELD_NAMES} | {
    "arrival_tm": "file_tm",
    "rec_type": "event_type",
    "trade_pr": "price",
    "trade_size": "size",
}


def expected_json_type(name: str) -> str:
    """Return a field's type in the JSON feed: 'number' or 'string'."""
    return "number" if isinstance(COLUMN_TYPES[name], NumericType) else "string"


def _json_members_pattern(names: Sequence[str]) -> str:
    value_patterns = {"number": f"({JSON_NUMBER})", "string": r'"([\w .:-]+)"'}
    return ", ?".join(
        f'"{JSON_KEYS[name]}": ?{value_patterns[expected_json_type(name)]}'
        for name in names
    )


# Matches the feed's canonical JSON layout: known keys in order, no escapes. One capture group per field.
CANONICAL_JSON_PATTERN = rf"\A\{{{_json_members_pattern(HEADER_FIELDS)}, ?(?:{_json_members_pattern(TRADE_VALUE_COLUMNS)}|{_json_members_pattern(QUOTE_VALUE_COLUMNS)})\}}\z"


def _build_fields_struct(field_exprs: Iterable[str]) -> Column:
    """Build the `FIELDS` struct from one SQL expression per field."""
    aliased_exprs = [
        f"{expr} AS {name}" for expr, name in zip(field_exprs, FIELD_NAMES, strict=True)
    ]
    return F.expr(f"struct({', '.join(aliased_exprs)})")


def _with_fields(lines: DataFrame, parts: Column, fields: Column) -> DataFrame:
    """Add the `fields` struct, whose expression may reference `parts` as `_parts`.

    The `explode` blocks predicate pushdown. Without it, a downstream filter would split each line dozens of times.
    """
    return lines.withColumn("_parts", parts).select(
        *lines.columns, explode(array(fields)).alias(FIELDS)
    )


def split_csv(lines: DataFrame) -> DataFrame:
    """Split comma-separated lines into `FIELDS`. Quoting is not supported, and extra fields are ignored."""
    positions = {
        name: position
        for value_columns in VALUE_COLUMNS_BY_RECORD_TYPE.values()
        for position, name in enumerate([*HEADER_FIELDS, *value_columns])
    }
    fields = _build_fields_struct(
        f"get(_parts, {positions[name]})" for name in FIELD_NAMES
    )
    return _with_fields(lines, split("line", ","), fields)


def split_json(lines: DataFrame) -> DataFrame:
    """Split JSON lines into `FIELDS`, which is null if the line is not a single JSON object.

    Nearly all lines have the canonical layout, which a regex parses several times faster than the JSON parser.
    """
    group_refs = ",".join(f"${index + 1}" for index in range(len(FIELD_NAMES)))
    canonical_values = nullif(
        regexp_replace("line", CANONICAL_JSON_PATTERN, group_refs), col("line")
    )
    regex_fields = _build_fields_struct(
        f"nullif(_parts[{index}], '')" for index in range(len(FIELD_NAMES))
    )
    fields_type = f"struct<{', '.join(f'{name}: string' for name in FIELD_NAMES)}>"
    fallback_fields = values_as_text(col("line"), JSON_KEYS.values()).cast(fields_type)
    fields = when(isnull("_parts"), fallback_fields).otherwise(regex_fields)
    return _with_fields(lines, split(canonical_values, ","), fields)


def with_typed_fields(split_lines: DataFrame) -> DataFrame:
    """Add one typed column per field, null where the field is missing or malformed."""
    return split_lines.withColumns(
        {
            name: strict_cast(f"{FIELDS}.{name}", COLUMN_TYPES[name])
            for name in FIELD_NAMES
        }
    )


def first_null_field(prefix: str = "") -> Column:
    """Return the name of the first null column under `prefix` that the line's record type requires."""
    header_cases = [
        f"WHEN {prefix}{name} IS NULL THEN '{name}'" for name in HEADER_FIELDS
    ]
    value_cases = [
        f"WHEN rec_type = '{record_type}' AND {prefix}{name} IS NULL THEN '{name}'"
        for record_type, names in VALUE_COLUMNS_BY_RECORD_TYPE.items()
        for name in names
    ]
    return F.expr(f"CASE {' '.join(header_cases + value_cases)} END")


def to_events(split_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each line to an event, with the pass-through columns in `keep` first.

    A valid line has its record type in `partition` and 0 in the other record type's prices and sizes. An invalid
    line is quarantined unchanged in `bad_rec`, with partition 'B' and nulls in the other event columns.
    """
    is_valid = (
        col("rec_type").isin(*VALUE_COLUMNS_BY_RECORD_TYPE)
        & first_null_field().isNull()
    )
    partition = when(is_valid, col("rec_type")).otherwise(BAD)
    classified_df = with_typed_fields(split_lines).withColumn("partition", partition)

    header_exprs = [
        f"IF(partition = '{BAD}', NULL, {name}) AS {name}" for name in HEADER_FIELDS
    ]
    value_exprs = [
        f"CASE partition WHEN '{record_type}' THEN {name} WHEN '{BAD}' THEN NULL"
        f" ELSE CAST(0 AS {COLUMN_TYPES[name].simpleString()}) END AS {name}"
        for record_type, names in VALUE_COLUMNS_BY_RECORD_TYPE.items()
        for name in names
    ]
    bad_rec_expr = f"IF(partition = '{BAD}', line, '') AS bad_rec"
    return classified_df.selectExpr(
        *keep, *header_exprs, *value_exprs, "partition", bad_rec_expr
    )


def parse_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every CSV line into a typed event, quarantining malformed lines."""
    return to_events(split_csv(read_csv_lines(spark, data_dir)))


def parse_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every JSON line into a typed event, quarantining malformed lines."""
    return to_events(split_json(read_json_lines(spark, data_dir)))
