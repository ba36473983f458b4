import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterbell.llm import queries, sql
from afterbell.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_copies,
)
from afterbell.llm.shingles import CirculantMinHash, ShingleSets
from tests.comparison import assert_matches_sql
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    count_doc_ids,
    generate_text,
    count_values,
    words,
)


def shingles(text, width):
    tokens = re.findall(rb"[^ \t-\r]+", text.encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def brute_force_clusters(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    root_by_id = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            min_root, max_root = sorted([root_by_id[left_id], root_by_id[right_id]])
            root_by_id = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in root_by_id.items()
            }
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in root_by_id.items()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \n\x0b\xa0\x00", max_size=25), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_shingle_sets_have_exact_sizes_and_intersections(texts, width):
    shingle_sets = ShingleSets.of(pa.array(texts), width)
    assert len(set(shingle_sets.hashes())) == len(set(shingle_sets.members))
    for i, j in np.ndindex(len(texts), len(texts)):
        intersection = shingles(texts[i], width) & shingles(texts[j], width)
        assert len(np.intersect1d(shingle_sets[i], shingle_sets[j])) == len(
            intersection
        )


def test_signature_uses_circular_shifts_of_second_permutation():
    minhash = CirculantMinHash(length=40, seed=1, universe=64)
    members = np.array([3, 17, 18, 60], np.uint64)
    expected = [
        np.roll(minhash.second, -shift)[minhash.first[members]].min()
        for shift in range(40)
    ]
    assert minhash.signatures(members, np.array([0, 4])).tolist() == [expected]


def test_signature_agreement_approximates_jaccard_similarity():
    shingle_sets = ShingleSets.of(
        pa.array([generate_text(3000, 1), generate_text(2400, 1)]), 1
    )
    left, right = CirculantMinHash(length=2000, seed=0).signatures(
        shingle_sets.hashes(), shingle_sets.offsets
    )
    assert abs((left == right).mean() - 0.8) < 0.03


def test_sample_near_duplicates_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir), sql.NEAR_DUPLICATES, sample_dir
    )


@pytest.mark.parametrize("max_tiles", [0, 1000], ids=["split", "tiled"])
def test_skewed_groups_chains_and_shared_passages_match_brute_force(
    spark, as_if_large, monkeypatch, max_tiles
):
    monkeypatch.setattr("afterbell.llm.near_dedup._MAX_TILES", max_tiles)
    rng = random.Random(0)
    base_words = words(120, 1)
    chain_words = words(500, 2)
    mutated = [
        [word if rng.random() > rate / 1500 else "x" for word in base_words]
        for rate in range(90)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 400, 10)]
    shared_prefix = [
        words(100, 3) + words(rng.randint(8, 30), seed) for seed in range(100, 160)
    ]
    boundary_cases = [words(103, 4), words(83, 4), words(103, 5), words(82, 5)]
    texts = [
        " ".join(tokens) for tokens in mutated + chain + shared_prefix + boundary_cases
    ]
    texts += ["a b", "A\tB ", "a b c", " ", " "]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))

    clusters_df = group_near_copies(
        documents(spark, rows), SimilarityConfig(width=4, tile_shingles=2000)
    )
    assert count_values(clusters_df, *clusters_df.columns) == brute_force_clusters(
        rows, 4
    )


def test_drops_long_near_duplicate_and_keeps_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1000, LONG_TEXT[5000:]),
            (None, LONG_TEXT),
            (1001, generate_text(29, 907)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_values(deduplicated_df, "doc_id") == count_doc_ids(
        [*EDGE_CASE_ROWS, (None, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
