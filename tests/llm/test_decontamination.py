import random
import re
from collections import Counter
from itertools import combinations

import pytest

from afterbell.llm import queries
from afterbell.llm.corpus import read_benchmark, read_documents
from afterbell.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.comparison import get_physical_plan
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    count_doc_ids,
    generate_text,
    count_values,
    words,
)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def find_overlap_starts(text, item):
    """Return every offset in `text`, including negative ones, where at least 11 words of a 13-gram of `item` match."""
    return {
        start
        for item_start in range(len(item) - 12)
        for start in range(-2, len(text))
        if sum(
            0 <= start + i < len(text) and text[start + i] == item[item_start + i]
            for i in range(13)
        )
        >= 11
    }


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    item = words(13, 1)
    substitutions = [
        positions for count in (2, 3) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join("x" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, [(1, " ".join(item))])
    )
    assert [row.contaminated for row in sorted(result_df.collect())] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_noisy_excerpts_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    items = [rng.choices("abcdefgh", k=25) for _ in range(4)]
    items.append(items[0][:15] + items[1][:10])
    texts = []
    for _ in range(120):
        excerpt = rng.choice(items)[rng.randint(0, 8) : rng.randint(15, 25)]
        noisy_excerpt = [word if rng.random() > 0.15 else "z" for word in excerpt]
        texts.append(rng.choices("abcdefgh", k=rng.choice([0, 30])) + noisy_excerpt)

    doc_rows, item_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    results = sorted(
        find_contamination(
            documents(spark, doc_rows), benchmark(spark, item_rows)
        ).collect()
    )

    expected_starts = [
        [find_overlap_starts(text, item) for item in items] for text in texts
    ]
    assert [row.item_ids for row in results] == [
        [item_id for item_id, starts in enumerate(doc_starts) if starts]
        for doc_starts in expected_starts
    ]
    assert [row.n_windows for row in results] == [
        len(set().union(*doc_starts)) for doc_starts in expected_starts
    ]
    assert 20 < sum(row.contaminated for row in results) < 100


def test_edge_case_documents_and_items(spark):
    passage = generate_text(20, 1)
    short = generate_text(8, 2)
    too_short = generate_text(6, 3)
    items = benchmark(
        spark,
        [(1, passage), (1, passage), (None, short), (3, too_short), (4, None), (5, "")],
    )
    contaminated_rows = [
        (1, f"{LONG_TEXT} {passage}"),
        (None, passage.upper().replace(" ", ",\n")),
        (906, f"see {short} there"),
    ]
    clean_rows = [*EDGE_CASE_ROWS, (2, too_short), (3, generate_text(7, 2) + " x")]
    docs = documents(spark, contaminated_rows + clean_rows)

    results = find_contamination(docs, items).collect()
    contaminated_counts = Counter(
        (row.doc_id, *row.item_ids) for row in results if row.contaminated
    )
    assert contaminated_counts == Counter([(1, 1), (None, 1), (906,)])
    assert Counter(
        row.doc_id for row in results if not row.contaminated
    ) == count_doc_ids(clean_rows)
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert count_values(clean_df, "doc_id") == count_doc_ids(clean_rows)


def test_empty_tables(spark):
    rows, empty_rows = [(1, generate_text(20, 1))], []
    assert find_contamination(
        documents(spark, rows), benchmark(spark, empty_rows)
    ).collect() == [(1, False, 0, [])]
    assert find_contamination(
        documents(spark, empty_rows), benchmark(spark, rows)
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapConfig(masks=("1111111",))


def test_finds_all_verbatim_items_in_sample_without_python_udfs(spark, sample_dir):
    docs, items = (
        read(spark, sample_dir).collect() for read in (read_documents, read_benchmark)
    )
    verbatim_pairs = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    result_df = queries.benchmark_overlaps(spark, sample_dir)
    detected_pairs = {
        (row.doc_id, item_id) for row in result_df.collect() for item_id in row.item_ids
    }
    assert (
        verbatim_pairs
        and verbatim_pairs <= detected_pairs
        and len(detected_pairs) < len(docs) / 10
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
