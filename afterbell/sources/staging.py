"""The staging table: events partitioned by record type, then by delivery."""

from collections import Counter
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_set, count_if

from afterbell.schemas import BAD, EVENT_KEY, EVENT_SCHEMA
from afterbell.sources.files import StoragePath, parse_partition_values
from afterbell.sources.landing import FEEDS, LABELLED_EVENT_SCHEMA
from afterbell.sources.tables import create_empty_df

PARTITION_COLUMNS = ["partition", "source_label"]


def read_staged_events(spark: SparkSession, path: str) -> DataFrame:
    """Read all staged events. `source_label` is null if they were not staged by delivery."""
    return (
        spark.read.schema(LABELLED_EVENT_SCHEMA)
        .parquet(path)
        .selectExpr("source_label", *EVENT_SCHEMA.names)
    )


def _list_partition_dirs(spark: SparkSession, path: str) -> dict[tuple[str, ...], str]:
    """Return the table's partition directories, keyed by record type and delivery label."""
    relative_dirs = StoragePath(spark, path).glob("partition=*/source_label=*")
    return {
        parse_partition_values(relative_dir): f"{path}/{relative_dir}"
        for relative_dir in relative_dirs
    }


def has_streaming_metadata(spark: SparkSession, path: str) -> bool:
    """Check whether the streaming extract owns the table. If so, readers see only the files in its commit log."""
    return (StoragePath(spark, path) / "_spark_metadata").exists()


def list_staged_deliveries(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the label of each staged delivery, keyed by a version id, without opening any data files.

    A streamed delivery can grow, so its version id includes its file count as well as its label.
    """
    if not has_streaming_metadata(spark, path):
        return {label: label for _, label in _list_partition_dirs(spark, path)}
    delivery_dirs = (
        unquote(file.split("/")[-2])
        for file in read_staged_events(spark, path).inputFiles()
    )
    file_counts = Counter(
        parse_partition_values(delivery_dir)[0] for delivery_dir in delivery_dirs
    )
    return {
        f"{label}#{file_count}": label
        for label, file_count in sorted(file_counts.items())
    }


def stage(
    events: DataFrame, path: str, only: Collection[str] | None = None
) -> dict[str, int]:
    """Overwrite the staging table with `events`, or just the deliveries whose labels are in `only`.

    Existing rows remain until the new ones are written. Returns the staged row count per format. Raises if the
    table is owned by a stream or is not partitioned by delivery, because readers would not see the new rows.
    """
    spark = events.sparkSession
    if has_streaming_metadata(spark, path) or StoragePath(spark, path).has_match(
        "{*.parquet,partition=*/*.parquet}"
    ):
        raise ValueError(
            f"{path} belongs to a stream or is not stored by delivery; stage into another folder"
        )
    observation = Observation()
    counts = [
        count_if(col("source_label").startswith(feed.format)).alias(feed.format)
        for feed in FEEDS
    ]
    observed_df = events.observe(
        observation, collect_set(array(*PARTITION_COLUMNS)).alias("folders"), *counts
    )
    existing_dirs = _list_partition_dirs(spark, path)
    writer = observed_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=PARTITION_COLUMNS)

    metrics = observation.get
    stale_partitions = existing_dirs.keys() - map(tuple, metrics["folders"])
    _vacate(
        spark,
        [
            existing_dirs[record_type, label]
            for record_type, label in stale_partitions
            if only is None or label in only
        ],
    )
    return {feed.format: metrics[feed.format] for feed in FEEDS}


def clear_staged_delivery(spark: SparkSession, path: str, label: str) -> None:
    """Truncate a delivery's partitions, including its bad records. The table must not be owned by a stream."""
    _vacate(
        spark,
        [
            partition_dir
            for (_, dir_label), partition_dir in _list_partition_dirs(
                spark, path
            ).items()
            if dir_label == label
        ],
    )


def _vacate(spark: SparkSession, partition_dirs: Collection[str]) -> None:
    for partition_dir in partition_dirs:
        create_empty_df(spark, EVENT_SCHEMA).drop("partition").write.parquet(
            partition_dir, mode="overwrite"
        )


def filter_by_record_type(events: DataFrame, *record_types: str) -> DataFrame:
    """Return the events of `record_types`. All other partitions are pruned."""
    return events.filter(col("partition").isin(*record_types))


def filter_identifiable_events(events: DataFrame, *record_types: str) -> DataFrame:
    """Return the events of `record_types` with a complete key and an arrival time, which corrections require."""
    return filter_by_record_type(events, *record_types).dropna(
        subset=[*EVENT_KEY, "arrival_tm"]
    )


def bad_records(events: DataFrame) -> DataFrame:
    """Return the quarantined lines."""
    return filter_by_record_type(events, BAD).select("bad_rec")
