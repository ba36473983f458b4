from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterbell.llm import queries
from afterbell.llm.corpus import read_documents
from afterbell.llm.license_templates import TEMPLATES, Template
from afterbell.llm.licenses import scan_licenses
from afterbell.llm.patience import align, longest_increasing_subsequence
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    count_doc_ids,
    generate_text,
    count_values,
)

LICENSE_BY_NOTICE = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def run_license_scan(spark, texts, **options):
    return sorted(
        scan_licenses(documents(spark, enumerate(texts)), **options).collect()
    )


def is_rising(pairs):
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


@settings(deadline=None, database=None)
@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_is_optimal(values):
    pairs = list(enumerate(values))
    longest = longest_increasing_subsequence(pairs)
    assert is_rising(longest) and set(longest) <= set(pairs)
    assert not any(map(is_rising, combinations(pairs, len(longest) + 1)))


@settings(deadline=None, database=None)
@given(st.text("abcde", max_size=12), st.text("abcde", max_size=12))
def test_align_pairs_equal_words_in_order_and_fully_covers_identical_text(
    template, text
):
    pairs = align(template, text, range(len(text)))
    assert is_rising(pairs) and all(
        template[template_idx] == text[text_idx] for template_idx, text_idx in pairs
    )
    assert len(align(template, template, range(len(template)))) == len(template)


def test_align_matches_words_unique_only_within_a_gap():
    assert align("1a2X3a4", "5a6X7a8", range(7)) == [(1, 1), (3, 3), (5, 5)]


def test_each_template_matches_only_its_own_license_with_full_coverage(spark):
    texts = [
        f"😀 the {generate_text(30, 1)} {template.text} {generate_text(30, 2)}"
        for template in TEMPLATES
    ]
    for row, text, template in zip(
        run_license_scan(spark, texts), texts, TEMPLATES, strict=True
    ):
        actual = [
            (match.license, match.coverage, text[match.start : match.end])
            for match in row.matches
        ]
        assert actual == [(template.license, 1.0, template.text.rstrip("."))]


def test_edits_reduce_coverage_and_reordered_words_do_not_match(spark):
    template = Template("Made-Up", generate_text(1, 1), generate_text(100, 1))
    words = template.text.split()
    edited = words[:20] + ["and", "also"] + words[20:50] + words[60:]
    texts = [
        " ".join(variant)
        for variant in (edited, words[:75], words[:74], words[::-1], words + words)
    ]
    coverages = [
        [match.coverage for match in row.matches]
        for row in run_license_scan(spark, texts, templates=[template])
    ]
    assert coverages == [[0.9], [0.75], [], [], [1.0, 1.0]]


def test_detects_notices_at_any_position_and_ignores_incidental_keywords(spark):
    cases = {
        f"{LONG_TEXT}\nunder THE MIT LICENCE": ["MIT"],
        "All rights reserved. " * 3: ["LicenseRef-All-Rights-Reserved"] * 3,
        "SPDX-License-Identifier: CC-BY-SA-4.0": ["CC-BY-SA-4.0"],
        "Er kam mit dem Apache, ohne the driving permit or any license 2.0": [],
        "Rights are not reserved at all": [],
    }
    assert [
        [match.license for match in row.matches]
        for row in run_license_scan(spark, list(cases))
    ] == list(cases.values())


def test_detects_spdx_tags_and_short_license_names(spark):
    cases = {
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: Apache-2.0\nimport os": ["Apache-2.0"],
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": ["LGPL-2.1"],
        "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "SPDX-License-Identifier: Made-Up-1.0": [],
        "Distributed under GPLv3, the server under the AGPLv3.": [
            "GPL-3.0",
            "AGPL-3.0",
        ],
        "GNU Lesser General Public License v3.0": ["LGPL-3.0"],
        "It has the Apache 2.0 licence and a BSD 2-Clause License.": [
            "Apache-2.0",
            "BSD-2-Clause",
        ],
        "The server runs Apache 2.0 on BSD, see clause 3": [],
    }
    assert [
        [match.license for match in row.matches]
        for row in run_license_scan(spark, list(cases))
    ] == list(cases.values())


def test_detects_notices_in_sample_documents(spark, sample_dir):
    actual = {
        row.doc_id: row.licenses
        for row in queries.document_licenses(spark, sample_dir).collect()
    }
    docs = read_documents(spark, sample_dir).collect()
    expected = {
        doc.doc_id: {
            name for notice, name in LICENSE_BY_NOTICE.items() if notice in doc.text
        }
        for doc in docs
    }
    assert all(names <= set(actual[doc_id]) for doc_id, names in expected.items())
    assert 0 < sum(map(len, actual.values())) <= 1.1 * sum(map(len, expected.values()))


def test_handles_edge_cases_and_empty_input_and_rejects_invalid_template(spark):
    assert count_values(
        scan_licenses(documents(spark, EDGE_CASE_ROWS)).filter("size(matches) = 0"),
        "doc_id",
    ) == count_doc_ids(EDGE_CASE_ROWS)
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(
            documents(spark, []), [Template("Made-Up", "absent", "some text")]
        )
