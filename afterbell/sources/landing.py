"""Readers for the landing area: `<format>/<delivery date>/<exchange>/*.txt`, one tick per line."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StringType
from pyspark.sql.streaming import DataStreamReader

from afterbell.functions.text import path_segment
from afterbell.operators.unions import union_all
from afterbell.schemas import EVENT_COLUMNS, build_schema
from afterbell.sources.files import StoragePath, escape_glob
from afterbell.sources.parsing import split_csv, split_json, to_events
from afterbell.sources.tables import create_empty_df, read_csv_lines, read_json_lines

LABELLED_EVENT_SCHEMA = build_schema(EVENT_COLUMNS, source_label=StringType())


@dataclass(frozen=True)
class Feed:
    """A data feed from one exchange, delivered in a single file format."""

    format: str
    exchange: str
    split: Callable[[DataFrame], DataFrame]

    def pattern(self, folder: str = "*") -> str:
        """Return the glob pattern for the feed's files, relative to the landing area."""
        return f"{self.format}/{folder}/{self.exchange}/*.txt"

    def owns(self, file_path: Column) -> Column:
        """Check whether a path relative to the landing area matches the feed's pattern."""
        return file_path.rlike(rf"\A{self.format}/[^/]*/{self.exchange}/[^/]*\.txt\z")

    def read(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        """Parse the feed's files at `paths` into events, each tagged with its delivery's `source_label`."""

        def path_segment_from_end(position: int) -> Column:
            return substring_index(
                substring_index("_metadata.file_path", "/", -position), "/", 1
            )

        # Split on line feeds only, so a malformed line containing a carriage return is quarantined as one record.
        without_last_byte = "string(substr(binary(value), 1, octet_length(value) - 1))"
        line = expr(f"IF(endswith(value, chr(13)), {without_last_byte}, value)")
        folder = url_decode(replace(path_segment_from_end(3), lit("+"), lit("%2B")))
        lines = (
            reader.text(paths, lineSep="\n")
            .filter(path_segment_from_end(2) == self.exchange)
            .select(
                line.alias("line"),
                concat(lit(f"{self.format}_"), folder).alias("source_label"),
            )
        )
        return to_events(self.split(lines), keep=["source_label"])


CSV_FEED = Feed("csv", "NYSE", split_csv)
JSON_FEED = Feed("json", "NASDAQ", split_json)
FEEDS = (CSV_FEED, JSON_FEED)


@dataclass(frozen=True)
class Delivery:
    """One date folder of a feed; the unit of work that the extract job tracks and retries."""

    feed: Feed
    folder: str

    @property
    def label(self) -> str:
        return f"{self.feed.format}_{self.folder}"


def list_deliveries(spark: SparkSession, landing_path: str) -> list[Delivery]:
    """List the date folders of all feeds, including those without tick files."""
    root = StoragePath(spark, landing_path)
    if not root.exists():
        raise FileNotFoundError(f"there is no landing area at {landing_path}")
    return [
        Delivery(feed, folder)
        for feed in FEEDS
        for folder in (root / feed.format).glob("*")
    ]


def check_no_hidden_files(
    spark: SparkSession, landing_path: str, patterns: Sequence[str]
) -> None:
    """Raise if a tick file's name starts with `_` or `.`, because Spark silently skips such files."""
    root = StoragePath(spark, landing_path)
    if hidden_files := [
        name
        for pattern in patterns
        for name in root.glob("/[_.]".join(pattern.rsplit("/", 1)))
    ]:
        raise ValueError(
            f"Spark cannot read files whose names start with _ or .; rename {', '.join(hidden_files)}"
        )


def read_deliveries(
    spark: SparkSession, landing_path: str, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Read the labelled events of `deliveries` without scanning any other folder."""
    root = StoragePath(spark, landing_path)
    dfs = [create_empty_df(spark, LABELLED_EVENT_SCHEMA)]
    for feed in FEEDS:
        patterns = [
            feed.pattern(escape_glob(delivery.folder))
            for delivery in deliveries
            if delivery.feed == feed
        ]
        check_no_hidden_files(spark, landing_path, patterns)
        if paths := [
            f"{root.uri}/{pattern}" for pattern in patterns if root.has_match(pattern)
        ]:
            dfs.append(feed.read(spark.read, paths))
    return union_all(dfs)


def read_feed_lines(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read each feed's table of raw lines from a data directory."""
    return {
        CSV_FEED: read_csv_lines(spark, data_dir),
        JSON_FEED: read_json_lines(spark, data_dir),
    }


def read_split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of both feeds, split them into fields and add `source_format`."""
    return union_all(
        feed.split(lines).withColumn("source_format", lit(feed.format))
        for feed, lines in read_feed_lines(spark, data_dir).items()
    )


def get_delivery_files(listing: DataFrame) -> DataFrame:
    """Filter a landing listing to files under a feed's folder, and add columns identifying their delivery."""
    path = col("file_path")
    return (
        listing.withColumns(
            {
                "source_format": path_segment(path, 0),
                "folder_date": path_segment(path, 1),
            }
        )
        .filter(col("source_format").isin([feed.format for feed in FEEDS]))
        .filter(col("folder_date").isNotNull())
        .withColumn("source_label", concat_ws("_", "source_format", "folder_date"))
    )
