"""Toxicity classifier tests. The insults and obfuscated spellings are synthetic test data."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from afterbell.llm import queries
from afterbell.llm.corpus import read_labels
from afterbell.llm.string_kernel import (
    DECAY,
    SUBSEQUENCE_LENGTHS,
    MAX_GAPS,
    fit_kernel_machine,
    kernel_matrix,
)
from afterbell.llm.toxicity import TrainingConfig, fit_model, score_toxicity
from tests.llm.documents import EDGE_CASE_ROWS, documents, count_doc_ids, count_values

BENIGN_WORDS = """you are such a kind friend the radio studio is open today more closer morning people worth less
study""".split()
TOXIC_WORDS = ["idiot", "stupid", "moron", "worthless"]


def encode_words(words):
    return pa.array([word.encode("utf-32-le") for word in words], pa.large_binary())


def reference_features(word):
    word, features = f" {word} ", Counter()
    for length in SUBSEQUENCE_LENGTHS:
        for indices in combinations(range(len(word)), length):
            if (gaps := indices[-1] - indices[0] + 1 - length) <= MAX_GAPS:
                features["".join(word[index] for index in indices)] += DECAY**gaps
    return {
        feature: value / math.hypot(*features.values())
        for feature, value in features.items()
    }


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    sentences = [
        rng.choices(BENIGN_WORDS, k=8) + rng.choices(TOXIC_WORDS, k=index % 2)
        for index in range(400)
    ]
    docs = documents(
        spark,
        enumerate(
            " ".join(rng.sample(sentence, len(sentence))) for sentence in sentences
        ),
    )
    return fit_model(docs, labels(spark, ((index, index % 2) for index in range(400))))


def test_kernel_matrix_matches_reference_subsequence_features():
    words = ["idiot", "idxiot", "banana", "ananas", "a", "aaaaaaaa", "größe", "笨蛋"]
    features = [reference_features(word) for word in words]
    expected = [
        [sum(left[key] * right.get(key, 0) for key in left) for right in features]
        for left in features
    ]
    np.testing.assert_allclose(
        kernel_matrix(encode_words(words), encode_words(words)), expected, atol=1e-5
    )


def test_kernel_machine_is_exact_when_all_words_are_landmarks():
    words = encode_words(TOXIC_WORDS + BENIGN_WORDS)
    signs = np.repeat([1, -1], [len(TOXIC_WORDS), len(BENIGN_WORDS)])
    margins = fit_kernel_machine(words, signs, np.full(len(words), 5), words).margins(
        words
    )
    # At the optimum, each word's dual coefficient is proportional to its margin violation.
    duals = 5 * signs * np.maximum(1 - signs * margins, 0)
    np.testing.assert_allclose(
        (kernel_matrix(words, words) + 1) @ duals, margins, atol=0.01
    )


def test_detects_obfuscated_insults_and_insults_in_long_text(spark, model):
    toxic = [
        "IDIOT!",
        "i.d.i.o.t",
        "i d i o t",
        "stu-pid",
        "stuupid",
        "idxiot",
        "worthlxess",
        "mor0on",
        "worthles",
    ]
    benign = ["friend", "radio studio", "morning person", "worthy student"]
    texts = [f"you are such {phrase} today" for phrase in toxic + benign]
    texts.append("the radio is open today. " * 100_000 + "you stupid idiot")
    scores = [
        row.score
        for row in sorted(
            score_toxicity(documents(spark, enumerate(texts)), model).collect()
        )
    ]
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        benign
    ) + [True]


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    held_out_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    confusion_matrix = count_values(
        held_out_df.join(read_labels(spark, sample_dir), "doc_id"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0] + confusion_matrix[0, 1]
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.95 * confusion_matrix.total()
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    scores_df = score_toxicity(documents(spark, EDGE_CASE_ROWS), model)
    assert count_values(
        scores_df.filter("score BETWEEN 0 AND 1"), "doc_id"
    ) == count_doc_ids(EDGE_CASE_ROWS)
    assert score_toxicity(documents(spark, [(1, None)]), model).first().score < 0.1
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labelled",
    [
        [],
        [(905, 0)],
        [(901, 1), (905, 0)],
        [(904, 0), (905, 1), (905, 0), (906, 0), (902, None), (None, 1)],
    ],
)
def test_fits_model_with_few_null_or_conflicting_labels(spark, labelled):
    fitted_model = fit_model(
        documents(spark, EDGE_CASE_ROWS),
        labels(spark, labelled),
        TrainingConfig(max_characters=10_000),
    )
    assert (
        0
        < score_toxicity(documents(spark, [(1, "some words")]), fitted_model)
        .first()
        .score
        < 1
    )
