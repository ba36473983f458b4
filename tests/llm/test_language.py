from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr

from afterbell.llm import queries
from afterbell.llm.corpus import read_documents
from afterbell.llm.language import (
    identify_languages,
    filter_by_language_score,
    learn_profiles,
)
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text, count_values

TEXT_BY_LANGUAGE = {
    "de": "Der Hund läuft über die Straße, und die Katze schläft in der Küche.",
    "en": "The dog runs over the street, and the cat is sleeping in the kitchen.",
    "tied": "The dog runs over the street, and the cat is sleeping in the kitchen.",
    "zh": "狗跑过街道,猫在厨房里睡觉。",
}


def reference_profile(text, size):
    counts = Counter()
    for is_word, letters in groupby(text or "", str.isalpha):
        word = f" {''.join(letter.lower()[0] for letter in letters)} " * is_word
        counts.update(
            word[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(word) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def reference_prediction(text, size, document_size):
    ngrams = reference_profile(text, document_size)
    if not ngrams:
        return "und", 0

    def distance(language):
        profile = reference_profile(TEXT_BY_LANGUAGE[language], size)
        return sum(
            abs(profile.index(ngram) - rank) if ngram in profile else size
            for rank, ngram in enumerate(ngrams)
        )

    best_language = min(TEXT_BY_LANGUAGE, key=distance)
    return best_language, round(1 - distance(best_language) / (size * len(ngrams)), 9)


def test_predictions_and_scores_match_reference(spark):
    training_df = documents(
        spark,
        enumerate([*TEXT_BY_LANGUAGE.values(), "unlabelled", None]),
        [*TEXT_BY_LANGUAGE, None, "de"],
    )
    rows = [
        *enumerate(["die Küche", "THE STREET!", "猫在睡觉", "12 ?!", "ΟΔΌΣ", "a"]),
        *EDGE_CASE_ROWS,
    ]
    actual = identify_languages(
        documents(spark, rows), learn_profiles(training_df, size=60), document_size=25
    ).collect()
    assert Counter(
        (row.doc_id, row.lang_pred, round(row.score, 9)) for row in actual
    ) == Counter((doc_id, *reference_prediction(text, 60, 25)) for doc_id, text in rows)


def test_held_out_accuracy_exceeds_99_percent(spark, sample_dir):
    held_out_df = queries.document_languages(spark, sample_dir).filter("held_out")
    accuracy_df = held_out_df.join(read_documents(spark, sample_dir), "doc_id").select(
        expr("avg(int(lang = lang_pred))")
    )
    assert accuracy_df.first()[0] > 0.99


def test_filter_drops_only_documents_matching_no_language_profile(spark, sample_dir):
    sample_df = read_documents(spark, sample_dir)
    noise_df = documents(
        spark,
        [
            (-1, generate_text(200, 1)),
            (-2, "Это другой язык"),
            (-3, "1 + 1"),
            (None, None),
        ],
    )
    filtered_df = filter_by_language_score(
        sample_df.unionByName(noise_df, allowMissingColumns=True),
        learn_profiles(sample_df),
    )
    assert filtered_df.columns == noise_df.columns
    assert count_values(filtered_df, "doc_id") == count_values(
        sample_df.filter(col("text").rlike(r"\p{L}")), "doc_id"
    )


@pytest.mark.parametrize("rows", [[], [(1, "words"), (2, "123")]])
def test_unlabelled_corpus_is_undetermined_and_filter_drops_only_texts_without_letters(
    spark, rows
):
    docs = documents(spark, rows)
    profiles = learn_profiles(docs)
    assert identify_languages(docs, profiles).collect() == [
        (doc_id, "und", 0) for doc_id, _ in rows
    ]
    assert (
        filter_by_language_score(docs, profiles).select("doc_id", "text").collect()
        == rows[:1]
    )
