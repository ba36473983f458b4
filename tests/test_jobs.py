"""Tests for the extract, load and end-of-day jobs, from synthetic landing files to the stored report."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from afterbell.plans import load
from afterbell.plans.extract import run_extract
from afterbell.plans.load import LoadMode, run_load, get_tick_tables
from afterbell.plans.nightly import run_end_of_day
from afterbell.plans.report import read_report
from afterbell.plans.tracking import job_status_record, outstanding_jobs
from afterbell.schemas import EVENT_SCHEMA, QUOTE, STATUS_SCHEMA, TRADE
from afterbell.sources.staging import (
    bad_records,
    filter_by_record_type,
    read_staged_events,
)
from afterbell.sources.status import FAILED, LOAD_JOBS, SUCCEEDED, StatusTable
from tests.ticks import (
    FRIDAY,
    THURSDAY,
    WEDNESDAY,
    at,
    column,
    csv_line,
    list_data_files,
    make_df,
    json_line,
    write_landing_file,
    to_prices,
    quote,
    staged,
    make_trade,
    make_trades_df,
    to_sorted_tuples,
    write_tables,
)


def statuses(spark, settings):
    return to_sorted_tuples(
        StatusTable(spark, settings.status).read(), "job_id", "job_status"
    )


def read_staged_prices(spark, settings):
    return column(
        filter_by_record_type(read_staged_events(spark, settings.staging), TRADE),
        "trade_pr",
    )


def test_extract_reads_only_files_matching_feed_patterns(spark, settings):
    write_landing_file(
        settings.landing,
        "csv/2020-08-05/NYSE/a.txt",
        csv_line(make_trade("10:00", 1)) + "\r",
        "",
        "no\rise",
    )
    write_landing_file(
        settings.landing,
        "csv/odd [1] 100%+/NYSE/a.txt",
        csv_line(make_trade("11:00", 2)),
    )
    write_landing_file(
        settings.landing,
        "json/2020-08-05/NASDAQ/a.txt",
        json_line(make_trade("12:00", 3)),
        json_line(quote("12:00")),
    )
    write_landing_file(settings.landing, "json/2020-08-06/NASDAQ/_SUCCESS")
    for ignored_path in (
        "NYSE/a.txt.tmp",
        "NYSE/retry/a.txt",
        "NYSE/folder.txt/a.txt",
        "NASDAQ/a.txt",
        "nyse/a.txt",
    ):
        write_landing_file(
            settings.landing,
            f"csv/2020-08-05/{ignored_path}",
            csv_line(make_trade("13:00", 9)),
        )

    assert run_extract(spark, settings) == {"csv": 4, "json": 2}
    events_df = read_staged_events(spark, settings.staging)
    labels = ["csv_2020-08-05", "csv_odd [1] 100%+", "json_2020-08-05"]
    assert read_staged_prices(spark, settings) == to_prices(1, 2, 3)
    assert column(filter_by_record_type(events_df, TRADE), "source_label") == labels
    assert to_sorted_tuples(bad_records(events_df), "bad_rec") == [("",), ("no\rise",)]
    assert sorted(
        partition_dir.name[-1]
        for partition_dir in Path(settings.staging).glob("partition=*")
    ) == ["B", "Q", "T"]
    assert statuses(spark, settings) == [
        (f"extract__{label}", SUCCEEDED) for label in (*labels, "json_2020-08-06")
    ]


def test_extract_rerun_overwrites_staging_table(spark, settings):
    write_landing_file(
        settings.landing,
        "csv/2020-08-05/NYSE/a.txt",
        csv_line(make_trade("10:00", 1)),
        "noise",
    )
    run_extract(spark, settings)
    write_landing_file(
        settings.landing, "csv/2020-08-05/NYSE/a.txt", csv_line(make_trade("10:00", 2))
    )
    run_extract(spark, settings)
    assert column(read_staged_events(spark, settings.staging), "trade_pr") == to_prices(
        2
    )


@pytest.mark.parametrize("name", ["_b.txt", ".c.txt"])
def test_extract_fails_delivery_with_hidden_tick_file(spark, settings, name):
    for filename in ("a.txt", name):
        write_landing_file(
            settings.landing,
            f"csv/2020-08-05/NYSE/{filename}",
            csv_line(make_trade("10:00", 1)),
        )
    with pytest.raises(ValueError, match=f"rename csv/2020-08-05/NYSE/{name}"):
        run_extract(spark, settings)
    assert statuses(spark, settings) == [("extract__csv_2020-08-05", FAILED)]


def test_resumed_extract_reprocesses_only_unfinished_deliveries(
    spark, settings, monkeypatch
):
    write_landing_file(
        settings.landing, "csv/2020-08-05/NYSE/a.txt", csv_line(make_trade("10:00", 1))
    )
    run_extract(spark, settings)
    write_landing_file(
        settings.landing, "csv/2020-08-05/NYSE/a.txt", csv_line(make_trade("10:00", 9))
    )
    write_landing_file(
        settings.landing, "csv/2020-08-06/NYSE/a.txt", csv_line(make_trade("11:00", 2))
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StatusTable, "record", Mock(side_effect=InterruptedError))
        run_extract(spark, settings, resume=True)

    assert run_extract(spark, settings, resume=True) == {"csv": 1, "json": 0}
    files_before = list_data_files(settings.staging)
    assert run_extract(spark, settings, resume=True) == {"csv": 0, "json": 0}
    assert list_data_files(settings.staging) == files_before
    assert read_staged_prices(spark, settings) == to_prices(1, 2)


@pytest.mark.parametrize(
    ("mode", "once", "twice"),
    [
        (LoadMode.APPEND, [1, 5, 2, 3, 6, 7], [1, 5, 5, 2, 3, 6, 6, 7, 7]),
        (LoadMode.REPLACE, [5, 6, 7], [5, 6, 7]),
        (LoadMode.RESUME, [1, 2, 6, 7], [1, 2, 6, 7]),
        (LoadMode.MERGE, [5, 2, 3, 7], [5, 2, 3, 7]),
    ],
)
def test_load_modes(spark, settings, mode, once, twice):
    trades_table = get_tick_tables(spark, settings)[TRADE]
    trades_table.append(
        make_trades_df(
            spark,
            make_trade("10:00", 1),
            make_trade("11:00", 2),
            make_trade("10:00", 3, day=THURSDAY, delay=9),
        )
    )
    StatusTable(spark, settings.status).record(LOAD_JOBS[TRADE], [WEDNESDAY], SUCCEEDED)
    superseded = make_trade("10:00", 4, delay=2)
    correction = make_trade("10:00", 5, delay=3)
    stale = make_trade("10:00", 6, day=THURSDAY)
    new = make_trade("10:00", 7, day=FRIDAY)
    events = [staged(tick) for tick in (superseded, correction, stale, new)]
    make_df(spark, events, EVENT_SCHEMA).write.parquet(
        settings.staging, partitionBy="partition"
    )

    for expected in (once, twice):
        run_load(spark, settings, mode)
        assert column(trades_table.read(), "trade_pr") == to_prices(*expected)


def test_merge_does_not_rewrite_unchanged_partitions(spark, settings):
    trades_table = get_tick_tables(spark, settings)[TRADE]
    trades_table.append(
        make_trades_df(
            spark, make_trade("10:00", 1), make_trade("10:00", 2, day=THURSDAY)
        )
    )
    wednesday_files = list_data_files(f"{settings.trades}/trade_dt={WEDNESDAY}")
    incoming_df = make_trades_df(
        spark, make_trade("10:00", 1), make_trade("10:00", 3, day=THURSDAY, delay=9)
    )
    load.merge_into(trades_table, incoming_df, [WEDNESDAY, THURSDAY])
    assert column(trades_table.read(), "trade_pr") == to_prices(1, 3)
    assert list_data_files(f"{settings.trades}/trade_dt={WEDNESDAY}") == wednesday_files


def test_end_of_day_stops_on_failure_and_can_be_rerun(spark, settings, monkeypatch):
    wednesday_ticks = [
        make_trade("09:30", 99),
        make_trade("09:30", 10, delay=9),
        make_trade("15:59", 12),
    ]
    thursday_ticks = [
        quote("09:29", 11, day=THURSDAY),
        make_trade("09:30", 15, day=THURSDAY),
        quote("09:30", 14, day=THURSDAY),
    ]
    write_landing_file(
        settings.landing,
        "csv/2020-08-05/NYSE/a.txt",
        *map(csv_line, wednesday_ticks),
        "noise",
    )
    write_landing_file(
        settings.landing, "csv/2020-08-06/NYSE/a.txt", *map(csv_line, thursday_ticks)
    )
    write_landing_file(
        settings.landing,
        "json/2020-08-06/NASDAQ/a.txt",
        json_line(quote("10:00", day=THURSDAY, exchange="NASDAQ")),
    )

    def fail_on_quotes(table, *args, original_merge=load.merge_into):
        if table.path == settings.quotes:
            raise InterruptedError
        original_merge(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, "merge_into", fail_on_quotes)
        run_end_of_day(spark, settings)
    assert [
        job_id for job_id, status in statuses(spark, settings) if status == FAILED
    ] == ["EOD_load_quotes_2020-08-06"]
    assert not Path(settings.report).exists()

    assert run_end_of_day(spark, settings) == 2
    assert {
        record_type: table.read().count()
        for record_type, table in get_tick_tables(spark, settings).items()
    } == {TRADE: 3, QUOTE: 3}
    report_rows = to_sorted_tuples(
        read_report(spark, settings),
        "last_trade_pr",
        "last_moving_avg_pr",
        "bid_pr_movement",
    )
    assert report_rows == [(12, 11, 1), (15, 13.5, 4)]
    assert ("analytical_ETL_report_2020-08-06", SUCCEEDED) in statuses(spark, settings)


def test_resumed_run_loads_only_new_deliveries_including_late_corrections(
    spark, settings
):
    write_landing_file(
        settings.landing, "csv/2020-08-05/NYSE/a.txt", csv_line(make_trade("10:00", 99))
    )
    run_end_of_day(spark, settings, resume=True)
    for file in list_data_files(settings.staging):
        file.write_text(
            "made unreadable for the test, which shows that it is not opened again"
        )
    correction = make_trade("10:00", 8, delay=86_400)
    next_day_quote = quote("10:00", 10, day=THURSDAY)
    write_landing_file(
        settings.landing,
        "csv/2020-08-06/NYSE/a.txt",
        csv_line(correction),
        csv_line(next_day_quote),
    )
    assert run_end_of_day(spark, settings, resume=True, report_date=THURSDAY) == 1
    assert to_sorted_tuples(
        read_report(spark, settings), "last_trade_pr", "bid_pr_movement"
    ) == [(8, 2)]


def test_report_is_empty_without_valid_records(spark, settings):
    write_landing_file(settings.landing, "csv/2020-08-05/NYSE/a.txt", "noise")
    assert run_end_of_day(spark, settings) == 0
    assert read_report(spark, settings).collect() == []


def test_expected_and_outstanding_jobs_for_edge_case_inputs(spark, tmp_path):
    paths = [
        "csv/2020-08-05/NYSE/a.txt",
        "csv/2020-08-05/_SUCCESS",
        "json/README",
        "CSV/2020-08-06/a.txt",
        "csv",
    ]
    status_rows = [
        ("extract__csv_2020-08-05", SUCCEEDED, at("20:00")),
        ("extract__csv_2020-08-05", FAILED, at("21:00")),
    ]
    status_rows += [
        ("EOD_load_trades_2020-08-05", FAILED, None),
        ("EOD_load_trades_2020-08-05", SUCCEEDED, at("20:00")),
    ]
    data_dir = write_tables(
        tmp_path,
        landing_files=[
            {"file_path": path, "modified_tm": at("19:00")} for path in paths
        ],
        staged_events=[
            staged(make_trade("10:00", 1)),
            staged(quote("10:00", trade_dt=None)),
            {"partition": "B"},
        ],
        eod_trades=[make_trade("10:00", None)] * 2,
        eod_quotes=[
            quote("10:00", day=THURSDAY),
            quote("10:00", day=FRIDAY, symbol="aaa"),
        ],
        job_runs=[
            dict(zip(STATUS_SCHEMA.names, row, strict=True)) for row in status_rows
        ],
    )
    never_run_jobs = ["analytical_ETL_report_2020-08-06", "extract__json_README"]
    expected_jobs = sorted(
        [*never_run_jobs, "extract__csv_2020-08-05", "EOD_load_trades_2020-08-05"]
    )
    assert to_sorted_tuples(
        job_status_record(spark, data_dir), "job_id", "job_status"
    ) == [(job_id, SUCCEEDED) for job_id in expected_jobs]
    assert to_sorted_tuples(
        outstanding_jobs(spark, data_dir), "report_count", "job_id", "job_status"
    ) == [
        *((0, job_id, None) for job_id in never_run_jobs),
        (2, "extract__csv_2020-08-05", FAILED),
    ]


def test_missing_landing_directory_raises_and_records_failure(spark, settings):
    with pytest.raises(FileNotFoundError):
        run_end_of_day(spark, settings)
    assert statuses(spark, settings) == [("extract__undated", FAILED)]
