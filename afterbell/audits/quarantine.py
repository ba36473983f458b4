"""Reporting, diagnosis and replay of quarantined records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnull,
    length,
    lit,
    struct,
    translate,
    trim,
    upper,
    when,
)

from afterbell.functions.text import first_non_space_character
from afterbell.schemas import VALUE_COLUMNS_BY_RECORD_TYPE
from afterbell.scratch import new_scratch_dir
from afterbell.sources.landing import read_split_lines
from afterbell.sources.parsing import (
    FIELD_NAMES,
    FIELDS,
    first_null_field,
    split_csv,
    split_json,
    to_events,
    with_typed_fields,
)
from afterbell.sources.staging import bad_records, read_staged_events
from afterbell.sources.tables import read_staged_table


def count_bad_records(events: DataFrame) -> DataFrame:
    """Return each distinct quarantined line in full, with its occurrence count, length and inferred format."""
    first_char = first_non_space_character(col("bad_rec"))
    inferred_format = (
        when(first_char == "", "blank")
        .when(first_char.isin("{", "["), "json")
        .otherwise("text")
    )
    return (
        bad_records(events)
        .groupBy("bad_rec")
        .agg(count("*").alias("occurrences"))
        .withColumns({"char_count": length("bad_rec"), "looks_like": inferred_format})
    )


def explain_rejections(lines: DataFrame) -> DataFrame:
    """Return the split lines that the extract would reject, with the `reason` and the first invalid `field_name`."""

    def build_error(reason: str, field_name: Column) -> Column:
        return array(
            struct(
                lit(reason).alias("reason"),
                field_name.cast("string").alias("field_name"),
            )
        )

    missing_field = first_null_field(f"{FIELDS}.")
    malformed_field = first_null_field()
    is_known_type = coalesce(
        col("rec_type").isin(*VALUE_COLUMNS_BY_RECORD_TYPE), lit(False)
    )
    errors = (
        when(isnull(FIELDS), build_error("not_object", lit(None)))
        .when(~is_known_type, build_error("unknown_kind", lit(None)))
        .when(missing_field.isNotNull(), build_error("missing_field", missing_field))
        .when(malformed_field.isNotNull(), build_error("bad_value", malformed_field))
    )
    # `inline` drops valid lines, whose error array is null. A filter would be pushed down and cast each field twice.
    return with_typed_fields(lines).select(*lines.drop(FIELDS).columns, inline(errors))


def _repaired_fields() -> Column:
    """Normalize `FIELDS`: fix padding, lowercase record types, slashed dates and ISO or whole-second timestamps."""
    fields = {name: trim(col(FIELDS)[name]) for name in FIELD_NAMES}
    fields["rec_type"] = upper(fields["rec_type"])
    fields["trade_dt"] = translate(fields["trade_dt"], "/", "-")
    for name in ("arrival_tm", "event_tm"):
        timestamp = translate(fields[name], "T", " ")
        fields[name] = when(timestamp.contains("."), timestamp).otherwise(
            concat(timestamp, lit(".0"))
        )
    return struct(*[value.alias(name) for name, value in fields.items()])


def replay_bad_records(events: DataFrame) -> DataFrame:
    """Revalidate each quarantined line after normalizing its formatting. Values are never imputed."""
    lines = bad_records(events).toDF("line")
    is_json = first_non_space_character(col("line")) == "{"
    split_lines = split_json(lines.filter(is_json)).unionByName(
        split_csv(lines.filter(~is_json))
    )
    return to_events(split_lines.withColumn(FIELDS, _repaired_fields()))


def run_replay(events: DataFrame, path: str) -> DataFrame:
    """Write the recovered events and remaining bad records to a new staging table partitioned by record type."""
    replay_bad_records(events).write.parquet(path, partitionBy="partition")
    return read_staged_events(events.sparkSession, path).drop("source_label")


def bad_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quarantined records in the staging table."""
    return count_bad_records(read_staged_table(spark, data_dir))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejection reason, file and field of each rejected line, for the feed owner."""
    rejections = explain_rejections(read_split_lines(spark, data_dir))
    return rejections.select(
        "source_format", "line_id", "file_path", "reason", "field_name"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined lines that have only formatting errors, and keep the rest in quarantine."""
    return run_replay(
        read_staged_table(spark, data_dir), new_scratch_dir(spark, "replay")
    )
