"""Reconciliation, duplicate and schema drift checks for files in the landing area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from afterbell.functions.json_text import key_types
from afterbell.functions.text import path_segment
from afterbell.operators.joins import broadcast_if_small
from afterbell.operators.unions import union_all
from afterbell.schemas import (
    BAD,
    HEADER_FIELDS,
    QUOTE,
    QUOTE_VALUE_COLUMNS,
    TRADE,
    TRADE_VALUE_COLUMNS,
)
from afterbell.scratch import checkpoint
from afterbell.sources.landing import (
    FEEDS,
    get_delivery_files,
    read_feed_lines,
    read_split_lines,
)
from afterbell.sources.parsing import (
    JSON_KEYS,
    CANONICAL_JSON_PATTERN,
    to_events,
    expected_json_type,
)
from afterbell.sources.tables import read_json_lines, read_listing


def summarize_deliveries(listing: DataFrame) -> DataFrame:
    """Return the file count and latest modification time of each delivery folder in a landing listing."""
    return (
        get_delivery_files(listing)
        .groupBy("source_label", "source_format", "folder_date")
        .agg(
            count("*").alias("file_count"),
            F.max("modified_tm").alias("last_modified_tm"),
        )
    )


def reconcile_files(listing: DataFrame, events: DataFrame) -> DataFrame:
    """Count lines by record type for each file in `listing` or `events`, and flag whether the extract reads it."""
    path = col("file_path")
    record_type = col("partition")
    matches_folder_date = (
        col("trade_dt").cast("string").eqNullSafe(path_segment(path, 1))
    )
    conditions = {
        "line_count": record_type.isNotNull(),
        "trade_count": record_type == TRADE,
        "quote_count": record_type == QUOTE,
        "bad_count": record_type == BAD,
        "off_date_count": (record_type != BAD) & ~matches_folder_date,
    }
    counts = [
        F.sum(when(cond, col("count")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    matches_feed = greatest(*[feed.owns(path) for feed in FEEDS])
    return (
        union_all(
            [
                events.groupBy("file_path", "partition", "trade_dt").count(),
                listing.select("file_path"),
            ]
        )
        .groupBy("file_path")
        .agg(
            bool_or(record_type.isNull()).alias("listed"),
            matches_feed.alias("picked_up"),
            *counts,
        )
    )


def count_resent_lines(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Count each file's total lines, duplicates within the file, and lines already delivered in an earlier file.

    Files are ordered by `modified_tm`, unlisted ones last, and then by path. Only line hashes are shuffled.
    """
    hash_counts = lines.groupBy(
        "file_path", unhex(sha2("line", 256)).alias("digest")
    ).count()
    hash_counts = checkpoint(
        hash_counts.join(broadcast_if_small(listing), "file_path", "left")
    )
    first_delivery = F.min(
        struct(isnull("modified_tm"), "modified_tm", "file_path", "count")
    ).alias("first")
    first_seen = (
        hash_counts.groupBy("digest")
        .agg(first_delivery)
        .selectExpr("first.file_path", "first.count AS new_count")
    )
    return (
        union_all([hash_counts.select("file_path", "count"), first_seen])
        .groupBy("file_path")
        .agg(
            expr("sum(count) AS line_count"),
            expr("sum(count - 1) AS repeated_count"),
            expr("sum(count) - coalesce(sum(new_count), 0) AS resent_count"),
        )
    )


def _expected_key_types_sql(values: Sequence[str]) -> str:
    """Build SQL for the `key_types` result of a canonical JSON line that ends with the fields in `values`."""
    entries = [
        f"struct('{JSON_KEYS[name]}' AS json_key, '{expected_json_type(name)}' AS value_type)"
        for name in (*HEADER_FIELDS, *values)
    ]
    return f"array({', '.join(entries)})"


def count_json_keys(lines: DataFrame) -> DataFrame:
    """Count JSON objects per delivery date, top-level key and value type.

    A feed has few distinct schemas, so lines are aggregated by schema before the keys are exploded. Lines in the
    canonical layout skip JSON parsing. A duplicate key within an object is counted once, using its first value.
    """
    line = col("line")
    folder_date = coalesce(path_segment(col("file_path"), 1), lit(""))
    has_price = when(
        line.rlike(CANONICAL_JSON_PATTERN), line.contains(f'"{JSON_KEYS["trade_pr"]}":')
    )
    key_types_sql = f"""CASE has_price WHEN true THEN {_expected_key_types_sql(TRADE_VALUE_COLUMNS)}
        WHEN false THEN {_expected_key_types_sql(QUOTE_VALUE_COLUMNS)} ELSE parsed END"""
    distinct_keys_sql = "filter(shape, (entry, i) -> array_position(shape.json_key, entry.json_key) = i + 1)"
    return (
        lines.withColumns({"folder_date": folder_date, "has_price": has_price})
        .groupBy(
            "folder_date",
            "has_price",
            when(isnull("has_price"), key_types(line)).alias("parsed"),
        )
        .count()
        .withColumn("shape", expr(key_types_sql))
        .selectExpr("folder_date", "count", f"inline({distinct_keys_sql})")
        .groupBy("folder_date", "json_key", "value_type")
        .agg(F.sum("count").alias("line_count"))
        .withColumn("expected", col("json_key").isin(*JSON_KEYS.values()))
    )


def source_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deliveries in the landing area by the source labels used to track extract runs."""
    return summarize_deliveries(read_listing(spark, data_dir))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's counts of trades, quotes, bad records and records not matching the folder date."""
    events = to_events(read_split_lines(spark, data_dir), keep=["file_path"])
    return reconcile_files(read_listing(spark, data_dir), events)


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report previously delivered lines per extracted file. Duplicate trades distort the moving average."""
    feed_lines = [
        df.filter(feed.owns(col("file_path")))
        for feed, df in read_feed_lines(spark, data_dir).items()
    ]
    return count_resent_lines(union_all(feed_lines), read_listing(spark, data_dir))


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON feed's keys and value types by delivery date to detect schema drift."""
    return count_json_keys(read_json_lines(spark, data_dir))
