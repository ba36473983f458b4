"""PII detection tests. All addresses and numbers are synthetic or are published examples of their format."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from afterbell.llm import queries
from afterbell.llm.pii import find_pii
from tests.comparison import get_physical_plan
from tests.llm.documents import EDGE_CASE_ROWS, documents

CARD_NUMBER = "4111111111111111"


def extract_digits(span):
    return [int(digit) for digit in re.findall("[0-9]", span)]


def is_card(span):
    luhn_terms = (
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(span)))
    )
    return 14 <= len(extract_digits(span)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda span: all(int(octet) <= 255 for octet in span.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 10 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts):
    rows = sorted(find_pii(documents(spark, enumerate(texts))).collect())
    return [
        [
            (span.kind, texts[row.doc_id][span.start : span.end], span.score)
            for span in row.spans
        ]
        for row in rows
    ]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"@.. -+(a1😀\n",
        "a@b.c",
        "1.2",
        ".255",
        ".256",
        "0007",
        "99999999999",
    ]
    fragments += [CARD_NUMBER, "+1 (017) 555-7713", "+4912345678"]
    rows = [
        (index, "".join(rng.choices(fragments, k=index % 30))) for index in range(900)
    ] + EDGE_CASE_ROWS
    actual = find_pii(documents(spark, rows)).collect()
    assert Counter(
        (row.doc_id, *((s.kind, s.start, s.end) for s in row.spans if s.base))
        for row in actual
    ) == Counter((doc_id, *reference_pii_spans(text)) for doc_id, text in rows)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        f"{CARD_NUMBER}": [("card", CARD_NUMBER, 0.7)],
        f"Visa: {CARD_NUMBER}": [("card", CARD_NUMBER, 1.0)],
        f"tracking code {CARD_NUMBER}": [("card", CARD_NUMBER, 0.4)],
        f"visa{'.' * 40}{CARD_NUMBER}": [("card", CARD_NUMBER, 0.7)],
        "card 4111111111111112": [],
        f"{CARD_NUMBER} 0428": [("pan", CARD_NUMBER, 0.5)],
        f"order {CARD_NUMBER} 0428": [],
        "to DE89 3704 0044 0532 0130 00, my bank": [
            ("iban", "DE89 3704 0044 0532 0130 00", 1.0)
        ],
        "to DE88 3704 0044 0532 0130 00": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.6)],
        "123-45-6789": [],
        "SSN 000-45-6789": [],
        "call (202) 555-0143": [("tel", "(202) 555-0143", 0.6)],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 1.0)],
        "2001:db8::1 at 12:30:45": [("ipv6", "2001:db8::1", 0.6)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.3)],
    }
    assert collect_pii_spans(spark, list(cases)) == list(cases.values())


def test_detects_iban_and_card_numbers_with_trailing_text(spark):
    belgian_iban = "BE68 5390 0754 7034"
    spanish_iban = "ES9121000418450200051332"
    amex_number = "3782 822463 10005"
    cases = {
        f"{belgian_iban} BIC GKCCBEBB": [("iban", belgian_iban, 0.8)],
        f"{spanish_iban} 1500 EUR": [("iban", spanish_iban, 0.8)],
        f"{belgian_iban} {spanish_iban}": [
            ("iban", belgian_iban, 0.8),
            ("iban", spanish_iban, 0.8),
        ],
        f"{CARD_NUMBER} 04/28": [("pan", CARD_NUMBER, 0.5)],
        f"Amex {amex_number} 4/2028": [("pan", amex_number, 0.8)],
        "4111111111111112 04/28": [],
    }
    assert collect_pii_spans(spark, list(cases)) == list(cases.values())


def test_long_runs_and_many_spans_do_not_overflow_stack_or_hang(spark):
    texts = [
        "1" * 500_000 + " @ 1.2",
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
        "é a@b.c" * 20_000,
    ]
    assert [len(spans) for spans in collect_pii_spans(spark, texts)] == [
        0,
        0,
        1,
        20_000,
    ]
    assert set(collect_pii_spans(spark, ["é a@b.c" * 300])[0]) == {
        ("email", "a@b.c", 0.8)
    }


def test_sample_matches_reference_without_python_udfs_or_shuffle(spark, sample_dir):
    def summarize_spans(spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    result_df = queries.document_pii(spark, sample_dir)
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"]: summarize_spans(reference_pii_spans(doc["text"])) for doc in docs
    }
    assert {row[0]: row[1:6] for row in result_df.collect()} == expected
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_empty_input_returns_no_rows(spark):
    assert find_pii(documents(spark, [])).isEmpty()
