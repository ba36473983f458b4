"""Fault tolerance tests: results that depend on intermediate data must survive executor loss."""

import pytest
from pyspark.sql.functions import struct, to_json

from afterbell.llm import exact_dedup, line_dedup, near_dedup, pieces
from tests.llm.documents import documents, generate_text

OPERATORS = {
    "line dedup": line_dedup.remove_repeated_runs,
    "exact dedup": exact_dedup.drop_copies,
    "near dedup": near_dedup.group_near_copies,
    "tokenizer": lambda docs: pieces.encode(
        docs, pieces.load_model(), block_bytes=2000
    ),
}


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached partitions."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_executor_loss(spark, name):
    rows = [
        (
            doc_id,
            f"{generate_text(80, doc_id % 4)}\n{generate_text(2, 100 + doc_id % 8)}",
        )
        for doc_id in range(12)
    ]
    result_df = OPERATORS[name](documents(spark, rows)).select(to_json(struct("*")))
    rows_before = sorted(result_df.collect())
    simulate_executor_loss(spark)
    assert rows_before and sorted(result_df.collect()) == rows_before
