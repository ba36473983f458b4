"""Queries that run each text operator with its default settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    length,
    sha2,
    size,
    transform,
)

from afterbell.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    language,
    licenses,
    line_dedup,
    near_dedup,
    pieces,
    pii,
    toxicity,
)
from afterbell.llm.corpus import (
    DOCUMENTS,
    in_fold,
    read_benchmark,
    read_documents,
    read_labels,
    read_pages,
)
from afterbell.sources.tables import table_path


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that duplicate earlier ones from every document."""
    return line_dedup.remove_repeated_runs(read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, with its length in code points."""
    pages = read_pages(spark, data_dir)
    texts = html_extraction.extract_main_text(
        pages, html_extraction.learn_weights(pages)
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to its group of exact duplicates, marking the largest id in each group as `kept`."""
    groups = exact_dedup.group_exact_duplicates(spark, table_path(data_dir, DOCUMENTS))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def tokenizer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    return pieces.encode(
        read_documents(spark, data_dir), pieces.load_model(), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained with one of five folds held out."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, folds=5)
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_model(docs, read_labels(spark, data_dir).filter(~held_out))
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices in every document."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per base kind, a digest of those spans, and all spans as `kind:start:end`."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, pii.BASE_KINDS),
        sha2(_format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report which benchmark items it overlaps."""
    return decontamination.find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate component, using four-word shingles and an 80% Jaccard threshold."""
    return near_dedup.group_near_copies(
        read_documents(spark, data_dir), near_dedup.SimilarityConfig(width=4)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document, using profiles trained with one of three folds held out."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, folds=3)
    predictions = language.identify_languages(
        docs, language.learn_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
