from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

from afterbell.llm import queries, sql
from afterbell.llm.exact_dedup import (
    drop_copies,
    group_exact_duplicates,
    read_groups,
    start_dedup,
)
from tests.comparison import assert_matches_sql
from tests.llm.documents import EDGE_CASE_ROWS, documents, count_values


def write_documents(directory, filename, rows):
    directory.mkdir(exist_ok=True)
    ids, texts = zip(*rows)
    pq.write_table(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        ),
        directory / filename,
    )


def groups(df):
    return count_values(df, "doc_id", "keep_id", "group_size", "kept")


def by_length(text):
    """Use the text length as a deliberately weak digest to force hash collisions."""
    return length(text).cast("string")


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir), sql.EXACT_DUPLICATES, sample_dir
    )


def test_state_survives_restart_and_hash_collisions_compare_full_text(spark, tmp_path):
    source = tmp_path / "in box"
    output = str(tmp_path / "out")
    write_documents(
        source,
        "first [1].parquet",
        [(5, "Alpha"), (2, "omega"), (3, "É"), (None, "solitary")],
    )
    start_dedup(spark, str(source), output, digest=by_length).awaitTermination()
    write_documents(
        source,
        "second 50%.parquet",
        [(1, "ALPHA"), (7, "OMEGA"), (8, "gamma"), (4, "é"), (None, "alpha")],
    )
    query = start_dedup(spark, str(source), output, digest=by_length)
    query.awaitTermination()

    alpha_group = [(5, 5, 3, True), (1, 5, 3, False), (None, 5, 3, False)]
    omega_group = [(2, 7, 2, False), (7, 7, 2, True)]
    singletons = [
        (8, 8, 1, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (None, None, 1, True),
    ]
    assert groups(read_groups(spark, output)) == Counter(
        alpha_group + omega_group + singletons
    )
    (progress,) = query.recentProgress
    assert progress.numInputRows == 5
    assert any(
        "rocksdb" in metric for metric in progress.stateOperators[0].customMetrics
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1000, dict(EDGE_CASE_ROWS)[904].upper()),
            (1001, dict(EDGE_CASE_ROWS)[904] + "."),
        ],
    )
    deduped_df = drop_copies(docs)
    assert deduped_df.columns == docs.columns
    assert count_values(deduped_df, "doc_id") == Counter(
        [902, 903, 905, 906, 906, None, -(2**63), 2**63 - 2, 1000, 1001]
    )


def test_streams_stored_table_in_place_only_for_full_scans(spark, tmp_path):
    source = tmp_path / "in box"
    write_documents(source, "first.parquet", [(1, "alpha"), (2, "ALPHA"), (3, "omega")])
    docs = spark.read.parquet(str(source))
    deduped_df = drop_copies(docs)
    assert count_values(deduped_df, "doc_id") == Counter([2, 3])
    assert deduped_df.inputFiles() == docs.inputFiles()
    assert count_values(drop_copies(docs.filter("doc_id != 2")), "doc_id") == Counter(
        [1, 3]
    )
    write_documents(source, "later.parquet", [(4, "omega")])
    assert count_values(drop_copies(docs), "doc_id") == Counter([2, 3])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert drop_copies(documents(spark, [])).isEmpty()
    assert group_exact_duplicates(spark, str(tmp_path)).isEmpty()
