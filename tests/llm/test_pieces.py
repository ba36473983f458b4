import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from afterbell.llm import pieces, queries
from tests.llm.documents import EDGE_CASE_ROWS, documents, count_values


@pytest.fixture(scope="module")
def model():
    return pieces.load_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 2000, "shard_chunks": 5000}])
def test_token_ids_match_sentencepiece_for_varied_whitespace(
    spark, model, library, sizes
):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        " ",
        " " * 19,
        "▁",
        "\n",
        "\t",
        "the",
        "a",
        "1",
        "é",
        "😀",
        "</s>",
        "\xa0",
    ]
    rows = [
        (index, "".join(rng.choices(fragments, k=index % 12))) for index in range(900)
    ] + EDGE_CASE_ROWS
    encoded = pieces.encode(
        documents(spark, rows), model, round_trip=True, **sizes
    ).collect()

    expected = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    assert Counter((row.doc_id, *row.ids, row.decoded) for row in encoded) == Counter(
        (doc_id, *ids, library.decode(ids)) for doc_id, ids in expected
    )


def test_decode_restores_original_text(spark, model):
    rows = [(1, "  Grüße,\n\tworld 😀 "), (2, ""), (None, "twice"), (None, "twice")]
    encoded_df = pieces.encode(documents(spark, rows), model).union(
        spark.sql("VALUES (3, NULL), (4, array(int(NULL)))")
    )
    assert count_values(pieces.decode(encoded_df, model), "doc_id", "text") == Counter(
        [*rows, (3, ""), (4, "")]
    )


def test_sample_digests_match_sentencepiece(spark, sample_dir, library):
    def compute_digests(ids):
        texts = [" ".join(map(str, ids)), library.decode(ids)]
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    result_df = queries.tokenizer_round_trip(spark, sample_dir)
    assert count_values(result_df, *result_df.columns) == Counter(
        (
            doc["doc_id"],
            *compute_digests(library.encode(doc["text"] or "", add_eos=True)),
        )
        for doc in docs
    )


def test_null_text_encodes_to_eos_and_empty_input_returns_no_rows(
    spark, model, library
):
    assert pieces.encode(documents(spark, [(1, None)]), model).collect() == [
        (1, [library.eos_id()])
    ]
    assert pieces.encode(documents(spark, []), model).isEmpty()
