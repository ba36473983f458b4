"""Tests for parsing and quarantining feed lines. All input lines, including the corrupted ones, are synthetic."""

import random

import pyarrow as pa
import pytest

from afterbell.audits.deliveries import (
    reconcile_files,
    count_json_keys,
    count_resent_lines,
)
from afterbell.audits.quarantine import explain_rejections, replay_bad_records
from afterbell.schemas import EVENT_SCHEMA, LINE_SCHEMA, LISTING_SCHEMA
from afterbell.sources.landing import CSV_FEED, JSON_FEED
from afterbell.sources.parsing import to_events
from tests.comparison import get_physical_plan
from tests.plain_parser import parse_expected_event
from tests.ticks import (
    at,
    csv_line,
    make_df,
    json_line,
    price,
    quote,
    staged,
    make_trade,
    to_sorted_tuples,
)

TRADE = make_trade("10:00:01.5", "78.93")
QUOTE = quote("10:00:02.25", "78.9", "79.01")

PRICES = [
    *[
        "999.5",
        "1000",
        "-999.99",
        "999.999999999999994",
        "999.999999999999995",
        "0.000000000000005",
    ],
    *[
        "77.1234567890123456",
        "1e2",
        "1E-2",
        "1.5e+1",
        ".5",
        "5.",
        "+3",
        " 7 ",
        "007",
        "-0.0",
    ],
    *[
        "1e-99999",
        "0e99999",
        "1e99999",
        "NaN",
        "Infinity",
        "",
        " ",
        "1_0",
        "0x10",
        "1d",
        "1 0",
        "\t1",
        "١",
    ],
]
INTEGERS = [
    "2147483647",
    "2147483648",
    "-2147483648",
    "-2147483649",
    "100.0",
    "100.7",
    "1e2",
    "+5",
    " 5 ",
    "05",
    "5L",
]
DATES = [
    "2020-8-5",
    "2020-02-29",
    "2020-02-30",
    "2020-13-01",
    "0000-01-01",
    "2020-08",
    "20-08-05",
    " 2020-08-05",
]
TIMES = [
    *[
        "2020-8-5 9:3:1.1",
        "2020-08-05 23:59:59.999999",
        "2020-03-08 02:30:00.0",
        "2020-08-05 10:00:00.1234567",
    ],
    *[
        "2020-08-05 10:00:00",
        "2020-08-05T10:00:00.1",
        "2020-08-05 24:00:00.0",
        "2020-08-05 10:00:60.0",
    ],
    *["2020-08-05 10:00:00.1Z", "2020-08-05 10:00:00.1 ", "2020-08-05"],
]
FORMAT_CASES = {
    "trade_pr": PRICES,
    "trade_size": INTEGERS,
    "trade_dt": DATES,
    "event_tm": TIMES,
}
STRING_CASES = {
    "symbol": ["", " AAA ", "aaa", "株", "null"],
    "rec_type": ["t", "T ", "", "B", "Q"],
}
EDGE_CASE_FIELDS = [
    {name: text}
    for name, texts in (FORMAT_CASES | STRING_CASES).items()
    for text in texts
]


def make_lines_df(spark, lines, path="json/2020-08-05/NASDAQ/a.txt"):
    rows = [
        {"line_id": index, "file_path": path, "line": line}
        for index, line in enumerate(lines)
    ]
    return make_df(spark, rows, LINE_SCHEMA)


def parse_feed_lines(spark, feed, lines):
    """Parse `lines` and return the events in input order.

    The repartition stops the optimizer from evaluating the parsing expressions at planning time.
    """
    events = to_events(
        feed.split(make_lines_df(spark, lines).repartition(2)), keep=["line_id"]
    )
    return events.toArrow().sort_by("line_id").drop_columns("line_id").to_pylist()


def assert_matches_reference_parser(spark, feed, lines):
    events = parse_feed_lines(spark, feed, lines)
    for line, event in zip(lines, events, strict=True):
        assert event == parse_expected_event(line, feed.format), line
    assert {event["partition"] for event in events} == {"T", "Q", "B"}


def corrupt_lines(lines, count):
    """Yield `count` random samples of `lines`, each with up to two characters deleted, replaced or inserted."""
    rng = random.Random(7)
    for _ in range(count):
        line = rng.choice(lines)
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.randrange(len(line) + 1)
            line = (
                line[:index]
                + rng.choice(["", *"019 ,.:-+eE\"\\{}[]'\té"])
                + line[index + rng.randrange(2) :]
            )
        yield line


@pytest.mark.parametrize(
    ("feed", "render"), [(CSV_FEED, csv_line), (JSON_FEED, json_line)]
)
def test_serialized_ticks_round_trip(spark, feed, render):
    ticks = [
        TRADE,
        QUOTE,
        TRADE | {"trade_pr": price("999.12345678901237"), "symbol": "Ä \\"},
    ]
    assert parse_feed_lines(spark, feed, [render(tick) for tick in ticks]) == [
        staged(tick) for tick in ticks
    ]


def test_csv_edge_cases_match_reference_parser(spark):
    valid = csv_line(QUOTE)
    variants = [
        valid,
        f"{valid},extra,",
        valid.rpartition(",")[0],
        f'"{valid}"',
        "",
        ",,,,,,,,,,",
        "trade_dt,arrival_tm",
    ]
    assert_matches_reference_parser(
        spark,
        CSV_FEED,
        variants + [csv_line(TRADE, **case) for case in EDGE_CASE_FIELDS],
    )


def test_json_edge_cases_match_reference_parser(spark):
    valid = json_line(QUOTE)
    variants = [
        *[
            valid,
            f" {valid} ",
            valid.replace('":', '" : '),
            valid.replace('"symbol"', '"\\u0073ymbol"'),
        ],
        *[
            valid[:-1],
            valid + valid,
            f"{valid},{valid}",
            f"{valid} x",
            f"{valid}]",
            f"[{valid}]",
            valid[:-1] + ",}",
        ],
        *[
            valid.replace('"', "'"),
            valid.replace("symbol", "Symbol"),
            csv_line(QUOTE) + ",1,1",
            "",
            "null",
            "{}",
            "1",
        ],
        json_line(QUOTE, rec_type='"T"'),
        json_line(QUOTE, symbol="null"),
        json_line(QUOTE, bid_pr="true"),
        json_line(
            QUOTE, symbol=r'"A\"B\u00e9,1,"', note='{"bid_pr": 1, "list": [1.5, null]}'
        ),
        json_line(QUOTE, note=f'"{"noise " * 20_000}"'),
    ]
    unquoted = [
        json_line(TRADE, **{name: text})
        for name in ("trade_pr", "trade_size")
        for text in FORMAT_CASES[name]
    ]
    quoted = [
        json_line(TRADE, **{name: f'"{text}"'})
        for case in EDGE_CASE_FIELDS
        for name, text in case.items()
    ]
    assert_matches_reference_parser(spark, JSON_FEED, variants + unquoted + quoted)


@pytest.mark.parametrize(
    ("feed", "render"), [(CSV_FEED, csv_line), (JSON_FEED, json_line)]
)
def test_randomly_corrupted_lines_match_reference_parser(spark, feed, render):
    assert_matches_reference_parser(
        spark, feed, list(corrupt_lines([render(TRADE), render(QUOTE)], 10_000))
    )


@pytest.mark.parametrize("feed", [CSV_FEED, JSON_FEED])
def test_parsing_avoids_shuffle_and_splits_each_line_once_when_filtered(spark, feed):
    events = to_events(feed.split(spark.range(3).selectExpr("string(id) AS line")))
    plan = get_physical_plan(events.filter("partition = 'T'"))
    assert "Exchange" not in plan
    assert plan.count("split(") == 1
    assert plan.count("from_json(") <= 1
    assert plan.count("regexp_replace(") <= 2


def test_rejections_report_first_validation_error(spark):
    lines = [
        json_line(TRADE),
        "[]",
        json_line(TRADE, rec_type="null"),
        json_line(TRADE, trade_dt='"never"', trade_pr="null"),
        json_line(QUOTE, arrival_tm='""', ask_size="1.5"),
    ]
    assert to_sorted_tuples(
        explain_rejections(JSON_FEED.split(make_lines_df(spark, lines))),
        "line_id",
        "reason",
        "field_name",
    ) == [
        (1, "not_object", None),
        (2, "unknown_kind", None),
        (3, "missing_field", "trade_pr"),
        (4, "bad_value", "arrival_tm"),
    ]


def test_replay_repairs_formatting_but_not_invalid_values(spark):
    tick = make_trade("10:00:01", "78.93")
    misformatted = {
        "trade_dt": "2020/08/05",
        "rec_type": " t",
        "event_tm": "2020-08-05T10:00:01",
        "symbol": "AAA ",
    }
    invalid_line = csv_line(tick, rec_type="t", trade_pr="NaN")
    lines = [
        csv_line(tick, **misformatted),
        json_line(tick, **{name: f'"{text}"' for name, text in misformatted.items()}),
        invalid_line,
    ]
    replayed = replay_bad_records(
        make_df(
            spark, [{"partition": "B", "bad_rec": line} for line in lines], EVENT_SCHEMA
        )
    )
    bad_record = parse_expected_event(invalid_line, "csv")
    assert replayed.toArrow().sort_by("partition").to_pylist() == [
        bad_record,
        staged(tick),
        staged(tick),
    ]
    assert replay_bad_records(
        make_df(spark, [bad_record], EVENT_SCHEMA)
    ).toArrow().to_pylist() == [bad_record]


def test_key_drift_distinguishes_value_types(spark):
    lines = [
        json_line(TRADE),
        '{"price": "1", "a\\u0062": {"price": 1}, "c": [1], "d": true, "e": null, "f": "{x}"}',
        '{"price": 1} trailing',
        '[{"price": 1}]',
    ]
    counts = count_json_keys(make_lines_df(spark, lines)).filter(
        "json_key = 'price' OR NOT expected"
    )
    assert to_sorted_tuples(counts, "json_key", "value_type", "line_count") == [
        ("ab", "object", 1),
        ("c", "array", 1),
        ("d", "boolean", 1),
        ("e", "null", 1),
        ("f", "string", 1),
        ("price", "number", 1),
        ("price", "string", 1),
    ]


def test_reconciliation_includes_unread_and_unlisted_files(spark):
    listing = make_df(
        spark,
        [{"file_path": "csv/2020-08-06/NYSE/_SUCCESS", "modified_tm": at("20:00")}],
        LISTING_SCHEMA,
    )
    lines = make_lines_df(
        spark,
        [csv_line(TRADE), csv_line(QUOTE), "noise"],
        "csv/2020-08-06/NYSE/late.txt",
    )
    files = reconcile_files(
        listing, to_events(CSV_FEED.split(lines), keep=["file_path"])
    )
    assert to_sorted_tuples(files, *files.columns) == [
        ("csv/2020-08-06/NYSE/_SUCCESS", True, False, 0, 0, 0, 0, 0),
        ("csv/2020-08-06/NYSE/late.txt", False, True, 3, 1, 1, 1, 2),
    ]


def test_line_counts_as_resent_in_all_but_earliest_file(spark):
    files = {"z-early": "aab", "a-late": "aac", "b-unlisted": "cd"}
    lines = pa.Table.from_pylist(
        [{"file_path": path, "line": line} for path in files for line in files[path]]
    )
    listing = [
        {"file_path": "z-early", "modified_tm": at("10:00")},
        {"file_path": "a-late", "modified_tm": at("11:00")},
    ]
    counts = count_resent_lines(
        spark.createDataFrame(lines), make_df(spark, listing, LISTING_SCHEMA)
    )
    assert to_sorted_tuples(
        counts, "file_path", "line_count", "repeated_count", "resent_count"
    ) == [
        ("a-late", 3, 1, 2),
        ("b-unlisted", 2, 0, 1),
        ("z-early", 3, 1, 0),
    ]
