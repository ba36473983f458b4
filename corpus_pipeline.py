"""Pipeline from raw documents to token ids: language ID, exact dedup, near dedup, decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the data
directory. The four filter stages return rows of `docs` unchanged, including extra columns. The first stage drops null
and empty texts, and the second drops duplicate rows. Nulls in other columns never cause a row to be dropped. Empty
input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from afterbell.llm import decontamination, exact_dedup, language, near_dedup, pieces
from afterbell.llm.corpus import read_benchmark, read_documents
from afterbell.scratch import checkpoint_to_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in `docs`."""
    return language.filter_by_language_score(docs, language.learn_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of documents connected by at least 80% five-word shingle similarity."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 13-gram with a benchmark item, allowing up to two word substitutions."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, token `ids` (including EOS), the `decoded` text and `n_tokens`."""
    encoded_df = pieces.encode(docs, pieces.load_model(), round_trip=True)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents, checkpointing each stage's output to Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
