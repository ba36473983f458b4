import random
from collections import Counter

import pytest

from afterbell.llm.line_dedup import remove_repeated_runs
from afterbell.llm.suffix_array import find_longest_previous_matches
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text, count_values


def common_prefix_length(left, right):
    return next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )


@pytest.mark.parametrize("is_cut", [False, True])
def test_longest_previous_matches_agree_with_brute_force(spark, request, is_cut):
    """Use a small alphabet so repeats nest and overlap. With `is_cut`, ranking is partitioned and block size is 4."""
    if is_cut:
        request.getfixturevalue("as_if_large")
    rng = random.Random(is_cut)
    texts = ["".join(rng.choices("aabbc", k=rng.randint(1, 14))) for _ in range(40)]
    texts += [texts[0], "a" * 16, "abXabYab", texts[3] + "Z" + texts[3], "abababab"]
    rows = [
        (doc, 0, offset, symbol)
        for doc, text in enumerate(texts)
        for offset, symbol in enumerate(text)
    ]
    symbols_df = spark.createDataFrame(
        rows, "doc long, version long, place int, symbol string"
    ).coalesce(2)

    matches = find_longest_previous_matches(
        symbols_df, block_bits=2 if is_cut else 20
    ).collect()

    suffixes = [
        ((doc, offset), text[offset:])
        for doc, text in enumerate(texts)
        for offset in range(len(text))
    ]
    expected = [
        (
            position,
            max(
                (
                    common_prefix_length(suffix, earlier)
                    for _, earlier in suffixes[:index]
                ),
                default=0,
            ),
        )
        for index, (position, suffix) in enumerate(suffixes)
    ]
    assert sorted(((row.doc, row.place), row.length) for row in matches) == [
        entry for entry in expected if entry[1]
    ]
    for row in matches:
        assert (row.source_doc, row.source_place) < (row.doc, row.place)
        assert (
            common_prefix_length(
                texts[row.doc][row.place :], texts[row.source_doc][row.source_place :]
            )
            == row.length
        )


def test_removes_duplicate_runs_meeting_threshold_and_keeps_edge_case_rows(spark):
    long_line = generate_text(10, 1)
    threshold_line = "y" * 50
    cases = [
        (
            1,
            f"a\nb\nc\n{long_line}\n}}\n{threshold_line}\nown\n{threshold_line[1:]}",
            None,
        ),
        (2, "start\na\nb\nc\nend", "start\nend"),
        (3, "a\nb\ntwo short lines are too few", None),
        (
            4,
            f"the brace goes with the long line\n{long_line}\n}}",
            "the brace goes with the long line",
        ),
        (5, "alone it stays\n}", None),
        (
            6,
            f"{threshold_line[1:]}\nfifty go, forty-nine stay\n{threshold_line}",
            f"{threshold_line[1:]}\nfifty go, forty-nine stay",
        ),
        (7, "again\nagain\nagain\nagain", "again"),
        (8, "blank\n\n\n\n\n\nlines", None),
        (9, "a\nb\nc", ""),
        (None, f"{long_line}\nno id comes last", "no id comes last"),
        *((doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS if doc_id != 904),
        (904, dict(EDGE_CASE_ROWS)[904] + f"\n{long_line}", dict(EDGE_CASE_ROWS)[904]),
    ]
    result = remove_repeated_runs(
        documents(spark, [case[:2] for case in reversed(cases)])
    ).collect()

    expected = Counter(
        (doc_id, (text or "") if cleaned is None else cleaned)
        for doc_id, text, cleaned in cases
    )
    assert Counter((row.doc_id, row.text) for row in result) == expected
    second_doc = next(row for row in result if row.doc_id == 2)
    assert (
        second_doc.n_lines,
        second_doc.n_removed_lines,
        second_doc.removed_runs,
    ) == (5, 3, [(1, 3, 1, 0)])


def test_keeps_one_occurrence_of_heavily_repeated_line(spark):
    docs = documents(
        spark, [(doc_id, "\n".join(["again"] * 20_000)) for doc_id in (1, 2)]
    )
    assert count_values(remove_repeated_runs(docs), "doc_id", "text") == Counter(
        [(1, "again"), (2, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert not count_values(remove_repeated_runs(documents(spark, [])), "doc_id")
