"""Streaming exact deduplication with disk-backed keyed state.

Two texts are duplicates if they are byte-identical after ASCII lowercasing. The state has one entry per digest and
no TTL. Each entry holds the ID and locator (file and row index) of the first document seen with that digest. State
is stored in RocksDB and contains no text. When a later document matches a known digest, both texts are fetched by
locator and compared byte by byte, so a hash collision cannot cause a false match.

The state is a streaming aggregation, so Spark partially aggregates before the shuffle: even a text with a billion
duplicates sends only one row per task to its key. Source files must not be moved or modified while the state is in
use.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from afterbell.llm.corpus import TEXT_SCHEMA, ascii_lower, sanitize_text, anti_join
from afterbell.llm.session import with_settings
from afterbell.operators.joins import broadcast_if_small
from afterbell.scratch import checkpoint, new_scratch_dir
from afterbell.sources.files import StoragePath, escape_glob
from afterbell.streaming.runtime import (
    Trigger,
    start_foreach_batch,
    read_parquet_stream,
)

Digest = Callable[[Column], Column]

_ROW_LOCATOR_TYPE = "struct<doc_id: long, file: string, row: long>"
# `collision` is set only on a hash collision: it holds the text that shares a digest with `first` but differs from it.
_DECISION_SCHEMA = f"digest string, own {_ROW_LOCATOR_TYPE}, first {_ROW_LOCATOR_TYPE}, collision string"
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    # Otherwise RocksDB preallocates megabytes of disk for every partition, regardless of its size.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest function."""
    return sha2(text, 256)


def _row_locator_columns(source_df: DataFrame) -> list[Column]:
    metadata = source_df.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row")]


def _select_texts_with_locator(source_df: DataFrame) -> DataFrame:
    locator = struct(
        col("doc_id").cast("long").alias("doc_id"), *_row_locator_columns(source_df)
    )
    return source_df.select(locator.alias("own"), sanitize_text().alias("text"))


def _fetch_texts(locators: DataFrame) -> DataFrame:
    """Return each locator as `own`, with the normalised `text` of the row it points to.

    Only the referenced files are read, and a semi join filters them down to the requested rows.
    """
    spark, locators = locators.sparkSession, locators.toDF("own")
    paths = [
        escape_glob(unquote(file))
        for (file,) in locators.select("own.file").distinct().collect()
    ]
    lookup_keys = broadcast_if_small(
        locators.select(xxhash64("own").alias("key")).distinct()
    )
    texts = _select_texts_with_locator(spark.read.schema(TEXT_SCHEMA).parquet(*paths))
    matched_texts = texts.join(lookup_keys, xxhash64("own") == col("key"), "left_semi")
    return checkpoint(matched_texts.withColumn("text", ascii_lower(col("text"))))


def _compute_dedup_decisions(batch: DataFrame) -> DataFrame:
    """Compute dedup decisions for a micro-batch containing document rows and the state entries for their digests."""
    state_entries = batch.select("digest", "first").dropna()
    docs_with_state = checkpoint(
        batch.select("digest", "own").dropna().join(state_entries, "digest")
    )
    candidates = docs_with_state.filter("own != first")
    texts = _fetch_texts(candidates.select(explode(array("own", "first"))))
    text_pairs = candidates.join(texts, "own").join(
        texts.toDF("first", "first_text"), "first", "left"
    )
    collisions = text_pairs.filter("NOT text <=> first_text").selectExpr(
        "own", "text AS collision"
    )
    return docs_with_state.join(broadcast_if_small(collisions), "own", "left")


def start_dedup(
    spark: SparkSession,
    source: str,
    output: str,
    trigger: Trigger = None,
    digest: Digest = sha256,
    **options: str,
) -> StreamingQuery:
    """Start a streaming query that deduplicates Parquet files as they arrive at `source`.

    `options` are passed to the file source. Decisions and state are stored under `output`, and a restarted query
    resumes from its checkpoint. Writes are idempotent: a replayed micro-batch overwrites its own partition.
    """
    texts = _select_texts_with_locator(
        read_parquet_stream(spark, source, TEXT_SCHEMA, **options)
    )
    # Both branches below reuse this exchange, so each text is read and hashed only once.
    hashed_docs = texts.select(
        digest(ascii_lower(col("text"))).alias("digest"), "own"
    ).repartition("own")
    first_seen = F.min(struct("batch_time", "own"))["own"]
    state = (
        hashed_docs.withColumn("batch_time", current_timestamp())
        .groupBy("digest")
        .agg(first_seen.alias("first"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Stage the batch and reread it in the outer session. AQE is disabled in the streaming session, so its joins
        # would not split partitions skewed by a hot digest.
        staging_dir = new_scratch_dir(spark, "batch")
        batch.write.parquet(staging_dir)
        decisions = _compute_dedup_decisions(
            spark.read.schema(batch.schema).parquet(staging_dir)
        )
        decisions.write.parquet(f"{output}/batch_id={batch_id}", mode="overwrite")

    # A query copies the session config at startup. A self-terminating query should unload its state stores from memory.
    with with_settings(
        spark,
        _ROCKSDB_STATE_CONFIG
        | {f"{_STATE_STORE}.unloadOnCommit": str(trigger is None)},
    ):
        return start_foreach_batch(
            hashed_docs.unionByName(state, allowMissingColumns=True),
            output,
            write_batch,
            trigger,
        )


def read_groups(spark: SparkSession, output: str) -> DataFrame:
    """Return every row processed by the stream at `output`, annotated with its duplicate group.

    Columns: `doc_id`, `keep_id`, `group_size`, `kept`, `digest`, and the locator `file` and `row`. Exactly one row
    per group is `kept`: the one with the largest ID (nulls sort lowest), with ties going to the last file and row.
    """
    decisions = spark.read.schema(_DECISION_SCHEMA).parquet(output)
    members = decisions.select(
        "digest", "own", struct("digest", "collision").alias("group")
    )
    groups = checkpoint(
        members.groupBy("group").agg(
            F.max("own").alias("keeper"), count("*").alias("group_size")
        )
    )
    return members.join(groups, "group").selectExpr(
        "own.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "own = keeper AS kept",
        "digest",
        "own.file",
        "own.row",
    )


def group_exact_duplicates(
    spark: SparkSession, source: str, digest: Digest = sha256
) -> DataFrame:
    """Run the dedup stream with fresh state over the files currently at `source` and return its `read_groups`."""
    output = new_scratch_dir(spark, "copies")
    start_dedup(spark, source, output, digest=digest).awaitTermination()
    return read_groups(spark, output)


def _get_source_dir(docs: DataFrame) -> str | None:
    """Return the source directory if `docs` is a plain, full scan of one Parquet directory, otherwise None."""
    spark = docs.sparkSession
    files = set(docs.inputFiles())
    parent_dirs = {unquote(file).rpartition("/")[0] for file in files}
    if len(parent_dirs) != 1:
        return None
    (source_dir,) = parent_dirs
    # `sameSemantics` only matches scans with identical path strings, so try each equivalent form of the URI.
    for path in dict.fromkeys(
        [
            source_dir,
            source_dir.replace(":///", ":/", 1),
            source_dir.removeprefix("file://"),
        ]
    ):
        if StoragePath(spark, path).exists():
            scan = spark.read.schema(docs.schema).parquet(escape_glob(path))
            if scan.sameSemantics(docs) and set(scan.inputFiles()) == files:
                return escape_glob(path)
    return None


def drop_copies(docs: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping one row per group of equal texts.

    A plain scan of a Parquet directory is streamed in place, so that directory must not change while in use. Any
    other input is first materialised to Parquet, which gives each row a locator.
    """
    spark = docs.sparkSession
    source_dir = _get_source_dir(docs)
    if source_dir is None:
        source_dir = new_scratch_dir(spark, "documents")
        docs.write.parquet(source_dir)
    source_df = spark.read.schema(docs.schema).parquet(source_dir)
    return anti_join(
        source_df,
        _row_locator_columns(source_df),
        group_exact_duplicates(spark, source_dir)
        .filter("NOT kept")
        .select("file", "row"),
    )
