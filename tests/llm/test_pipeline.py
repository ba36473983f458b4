from collections import Counter

import pytest

from afterbell.llm.corpus import read_benchmark, read_documents
from afterbell.scratch import checkpoint_to_parquet
from corpus_pipeline import STAGES, run
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    count_doc_ids,
    generate_text,
    count_values,
)


def test_each_stage_drops_only_expected_rows(spark, sample_dir):
    benchmark_text = read_benchmark(spark, sample_dir).first().text
    blank_rows, non_blank_rows = (
        [row for row in EDGE_CASE_ROWS[:10] if bool((row[1] or "").strip()) == has_text]
        for has_text in (0, 1)
    )
    clean_rows = [
        *((doc_id, generate_text(200, doc_id)) for doc_id in range(10, 20)),
        *set(non_blank_rows),
    ]
    dropped_by_stage = {
        "language_id": [(1, "Это другой язык"), (2, "12 + 30"), *blank_rows],
        "exact_dedup": [
            (3, generate_text(200, 10).upper()),
            (905, dict(EDGE_CASE_ROWS)[905]),
        ],
        "minhash_near_dedup": [(30, generate_text(190, 11))],
        "decontamination": [(31, f"{generate_text(400, 31)} {benchmark_text}")],
        "sentencepiece": [],
    }
    rows = clean_rows + [
        row for stage_rows in dropped_by_stage.values() for row in stage_rows
    ]
    docs = documents(spark, rows, ["xx" if row in clean_rows else None for row in rows])
    expected = count_doc_ids(rows)
    for name, stage in STAGES:
        input_columns = docs.columns
        docs = checkpoint_to_parquet(stage(spark, docs, sample_dir), name)
        expected -= count_doc_ids(dropped_by_stage[name])
        assert count_values(docs, "doc_id") == expected, name
        assert docs.columns == input_columns or name == STAGES[-1][0]
    assert count_values(docs, "doc_id", "decoded") == Counter(clean_rows)


@pytest.mark.parametrize("size", [0, 3])
def test_run_reads_from_data_directory(spark, sample_dir, tmp_path, size):
    docs = documents(
        spark,
        [(doc_id, generate_text(50, doc_id)) for doc_id in range(size)],
        ["xx"] * size,
    )
    docs.select(read_documents(spark, sample_dir).columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    read_benchmark(spark, sample_dir).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert count_values(run(spark, str(tmp_path)), "doc_id") == Counter(range(size))
