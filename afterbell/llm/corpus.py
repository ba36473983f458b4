"""Corpus table readers and column expressions shared by all text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    transform,
    translate,
    when,
    xxhash64,
)

from afterbell.operators.joins import broadcast_if_small
from afterbell.sources.tables import table_path

DOCUMENTS = "documents"
TEXT_SCHEMA = "doc_id long, text string"
# Composite key that identifies a document even if its id is null or duplicated; see `document_key`.
DOCUMENT_KEY = ["doc", "version"]
NULL_ID_SENTINEL = (1 << 63) - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. Only some documents have a language label."""
    schema = f"{TEXT_SCHEMA}, lang string, source string, n_chars long"
    return spark.read.schema(schema).parquet(table_path(data_dir, DOCUMENTS))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels, which cover only the annotated documents."""
    return spark.read.schema("doc_id long, toxic int").parquet(
        table_path(data_dir, "labels")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return spark.read.schema("page_id long, url string, html string").parquet(
        table_path(data_dir, "pages")
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data."""
    return spark.read.schema("item_id long, text string").parquet(
        table_path(data_dir, "benchmark")
    )


def sanitize_text(column: str | Column = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and the sanitized `text`."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `folds` equals `fold`. Rows with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it for every array element."""
    return transform(array(value), body)[0]


def document_key(docs: DataFrame) -> list[Column]:
    """Build the `DOCUMENT_KEY` columns: the id, with null mapped to the maximum long, and a hash of the text.

    Rows that match on both are the same document. Rows that share only an id are different documents.
    """
    doc_id = coalesce(docs["doc_id"].cast("long"), lit(NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), xxhash64(sanitize_text(docs["text"])).alias("version")]


def anti_join(df: DataFrame, values: list[Column], excluded_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose `values` match no row of `excluded_df`. Adds no columns, so names cannot clash."""
    excluded_df = broadcast_if_small(
        excluded_df.select(*(col(name).alias(name) for name in excluded_df.columns))
    )
    join_conditions = [
        value == excluded_df[name]
        for value, name in zip(values, excluded_df.columns, strict=True)
    ]
    return df.join(excluded_df, join_conditions, "left_anti")
