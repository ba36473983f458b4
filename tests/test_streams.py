"""Test that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import random
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from afterbell.operators.skew import ROWS_PER_SLICE_SETTING
from afterbell.plans.extract import run_extract
from afterbell.plans.load import LoadMode, load_new_deliveries, get_tick_tables
from afterbell.plans.nightly import run_end_of_day
from afterbell.schemas import TRADE, TRADE_SCHEMA
from afterbell.scratch import get_checkpoint_dir
from afterbell.sources.staging import read_staged_events
from afterbell.sources.tables import QUOTES, STAGED_EVENTS, TRADES, read_table
from afterbell.streaming import bars, bursts, enrichment, ingest, matches, monitors, sql
from afterbell.streaming.log import BatchLog, MinuteRanges
from afterbell.streaming.runtime import split_kinds, read_table_stream
from tests.awkward import generate_edge_case_tables
from tests.comparison import (
    assert_matches_sql,
    with_row_counter,
    get_physical_plan,
    count_shuffled_rows,
)
from tests.ticks import (
    FRIDAY,
    THURSDAY,
    TUESDAY,
    at,
    csv_line,
    list_data_files,
    json_line,
    write_landing_file,
    quote,
    staged,
    make_trade,
    make_trades_df,
    to_sorted_tuples,
    write_tables,
)


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that reads tables from `<base_dir>/data` and maintains a table at `<base_dir>/result`."""

    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    sql: str
    streamed: tuple[str, ...]
    static: tuple[str, ...] = ()

    def take_in(
        self, spark: SparkSession, base_dir: Path, part: int, **tables: list[dict]
    ) -> None:
        """Append rows to the input tables and run the query until all available data is processed."""
        data_dir = write_tables(base_dir / "data", part, **tables)
        stream_dfs = [
            read_table_stream(spark, data_dir, name) for name in self.streamed
        ]
        static_dfs = [read_table(spark, data_dir, name) for name in self.static]
        self.start(
            *stream_dfs, *static_dfs, str(base_dir / "result")
        ).awaitTermination()

    def feed(
        self, spark: SparkSession, base_dir: Path, part: int, **tables: list[dict]
    ) -> DataFrame:
        """Process additional input rows and return the current result table."""
        self.take_in(spark, base_dir, part, **tables)
        return self.read(spark, str(base_dir / "result"))


STREAMING_JOBS = {
    "latest": StreamingJob(
        ingest.start_latest_trades,
        ingest.read_latest_trades,
        sql.LATEST_TRADES,
        (STAGED_EVENTS,),
    ),
    "enriched": StreamingJob(
        enrichment.start_enrichment,
        enrichment.read_enriched,
        sql.ENRICHED_QUOTES,
        (TRADES, QUOTES),
    ),
    "alerts": StreamingJob(
        monitors.start_movement_alerts,
        monitors.read_alerts,
        sql.MOVEMENT_ALERTS,
        (QUOTES,),
        (TRADES,),
    ),
    "periods": StreamingJob(
        monitors.start_feed_monitor,
        monitors.read_periods,
        sql.FEED_PERIODS,
        (STAGED_EVENTS,),
    ),
    "bars": StreamingJob(
        bars.start_minute_bars, bars.read_bars, sql.MINUTE_BARS, (TRADES,)
    ),
    "bursts": StreamingJob(
        bursts.start_quote_bursts, bursts.read_bursts, sql.QUOTE_BURSTS, (QUOTES,)
    ),
    "matches": StreamingJob(
        matches.start_matching,
        matches.read_matches,
        sql.TRADE_QUOTE_MATCHES,
        (TRADES, QUOTES),
    ),
}


def delete_checkpoint_commit(result_dir: Path, batch_id: int) -> None:
    """Simulate a failure after a micro-batch writes its output but before it commits to the checkpoint."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        (result_dir / "_checkpoint" / "commits" / filename).unlink()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", STREAMING_JOBS.values(), ids=STREAMING_JOBS)
def test_out_of_order_input_with_restarts_matches_batch_result(spark, tmp_path, job):
    tables = generate_edge_case_tables(seed=3)
    rng = random.Random(0)
    shuffled_tables = {
        name: rng.sample(tables[name], len(tables[name])) for name in job.streamed
    }
    write_tables(tmp_path / "data", **{name: tables[name] for name in job.static})
    for part in range(2):
        job.feed(
            spark,
            tmp_path,
            part,
            **{name: rows[part::2] for name, rows in shuffled_tables.items()},
        )
    delete_checkpoint_commit(tmp_path / "result", 1)
    assert_matches_sql(job.feed(spark, tmp_path, 2), job.sql, str(tmp_path / "data"))


def test_late_trade_updates_quotes_on_later_days(spark, tmp_path):
    job = STREAMING_JOBS["enriched"]
    columns = ("last_trade_pr", "last_moving_avg_pr")
    initial_df = job.feed(
        spark,
        tmp_path,
        0,
        eod_trades=[make_trade("10:00", 10)],
        eod_quotes=[quote("10:00", day=FRIDAY)],
    )
    assert to_sorted_tuples(initial_df, *columns) == [(10, 10)]
    assert to_sorted_tuples(
        job.feed(spark, tmp_path, 1, eod_trades=[make_trade("10:00", 20, day=TUESDAY)]),
        *columns,
    ) == [(10, 15)]


def test_enrichment_scans_quotes_once_for_planning_and_once_for_join(
    spark, tmp_path, configure, monkeypatch
):
    configure({ROWS_PER_SLICE_SETTING: "8"})
    row_counter = spark.sparkContext.accumulator(0)
    symbols = [f"S{i}" for i in range(50)]

    def split_with_row_counter(ticks_df):
        trades_df, quotes_df = split_kinds(ticks_df)
        return trades_df, with_row_counter(quotes_df, row_counter)

    monkeypatch.setattr(enrichment, "split_kinds", split_with_row_counter)
    trades = [make_trade("10:00", 10, symbol=symbol) for symbol in symbols]
    quotes = [quote("11:00", symbol=symbol) for symbol in symbols]
    enriched_df = STREAMING_JOBS["enriched"].feed(
        spark, tmp_path, 0, eod_trades=trades, eod_quotes=quotes
    )
    assert to_sorted_tuples(enriched_df, "last_trade_pr") == [(10,)] * len(quotes)
    assert row_counter.value == 2 * len(quotes)


def test_merge_on_read_applies_only_to_days_with_multiple_appends(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    job = STREAMING_JOBS["enriched"]
    columns = ("symbol", "bid_pr", "last_trade_pr")
    trades = [
        make_trade("09:00", 7, symbol=None),
        *[make_trade("09:00", 10)] * 2,
        make_trade("09:30", None),
    ]
    quotes = [
        quote("10:00", symbol=None),
        quote("10:00", None),
        quote("10:00", day=FRIDAY),
    ] * 2
    initial_df = job.feed(spark, tmp_path, 0, eod_trades=trades, eod_quotes=quotes)
    assert "Exchange" not in get_physical_plan(initial_df)
    assert to_sorted_tuples(initial_df, *columns) == [
        (None, 10, 7),
        ("AAA", None, 10),
        ("AAA", 10, 10),
    ]

    job.take_in(spark, tmp_path, 1, eod_quotes=[])
    updated_df = job.feed(
        spark, tmp_path, 2, eod_trades=[make_trade("09:00", 20, day=FRIDAY)]
    )
    assert count_shuffled_rows(updated_df) <= 2
    assert to_sorted_tuples(updated_df, *columns) == [
        (None, 10, 7),
        ("AAA", None, 10),
        ("AAA", 10, 20),
    ]


def test_late_quote_merges_two_bursts_across_midnight(spark, tmp_path):
    job = STREAMING_JOBS["bursts"]
    columns = ("burst_start", "event_count")
    before_midnight = [quote("23:59:57", seq=i) for i in range(5)]
    after_midnight = [quote("00:00:01", day=THURSDAY, seq=i) for i in range(5)]
    initial_df = job.feed(
        spark, tmp_path, 0, eod_quotes=before_midnight + after_midnight
    )
    assert to_sorted_tuples(initial_df, *columns) == [
        (at("23:59:57"), 5),
        (at("00:00:01", THURSDAY), 5),
    ]
    merged_df = job.feed(
        spark, tmp_path, 1, eod_quotes=[quote("23:59:59"), before_midnight[0]]
    )
    assert to_sorted_tuples(merged_df, *columns) == [(at("23:59:57"), 11)]


def test_late_quote_matches_across_midnight_and_duplicate_is_ignored(spark, tmp_path):
    job = STREAMING_JOBS["matches"]
    late_quote = quote("23:59:58", 10, 10)
    assert job.feed(
        spark,
        tmp_path,
        0,
        eod_trades=[make_trade("00:00", 10, day=THURSDAY)],
        eod_quotes=[],
    ).isEmpty()
    for part in (1, 2):
        assert to_sorted_tuples(
            job.feed(spark, tmp_path, part, eod_quotes=[late_quote]), "side"
        ) == [("both",)]


def test_streaming_extract_stages_each_file_exactly_once(spark, settings):
    def extract_and_read_staged():
        ingest.start_extract(
            spark, settings.landing, settings.staging
        ).awaitTermination()
        return to_sorted_tuples(
            read_staged_events(spark, settings.staging), "partition", "trade_pr"
        )

    write_landing_file(
        settings.landing,
        "csv/2020-08-05/NYSE/a.txt",
        csv_line(make_trade("10:00", 1)),
        "noise",
    )
    write_landing_file(
        settings.landing,
        "csv/2020-08-05/NYSE/retry/a.txt",
        csv_line(make_trade("10:00", 9)),
    )
    assert extract_and_read_staged() == [("B", None), ("T", 1)]
    delete_checkpoint_commit(Path(settings.staging), 0)
    write_landing_file(
        settings.landing,
        "json/2020-08-04/NASDAQ/a.txt",
        json_line(make_trade("10:00", 2)),
    )
    assert extract_and_read_staged() == [("B", None), ("T", 1), ("T", 2)]
    with pytest.raises(ValueError, match="belongs to a stream"):
        run_extract(spark, settings)


def test_streamed_delivery_is_reloaded_when_new_files_arrive(spark, settings):
    trades_table = get_tick_tables(spark, settings)[TRADE]
    for expected_count, filename in enumerate(["a.txt", "b.txt"], 1):
        write_landing_file(
            settings.landing,
            f"csv/odd 100%/NYSE/{filename}",
            csv_line(make_trade("10:00", 1)),
        )
        ingest.start_extract(
            spark, settings.landing, settings.staging
        ).awaitTermination()
        load_new_deliveries(spark, settings, LoadMode.REPLACE)
        assert trades_table.read().count() == expected_count
    files_before = list_data_files(settings.trades)
    run_end_of_day(spark, settings, resume=True)
    assert list_data_files(settings.trades) == files_before


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows the Parquet scan outputs for `df`, before Spark applies its own filters."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("name", ["latest", "enriched", "bars", "bursts", "matches"])
def test_late_row_io_is_bounded_regardless_of_daily_volume(
    spark, tmp_path, monkeypatch, name
):
    def make_input_tables(event_times):
        trades = [make_trade(f"{time:%X}", 10) for time in event_times]
        rows_by_table = {
            TRADES: trades,
            QUOTES: [quote(f"{time:%X}") for time in event_times],
            STAGED_EVENTS: map(staged, trades),
        }
        return {
            table: list(rows_by_table[table]) for table in STREAMING_JOBS[name].streamed
        }

    def spy_entries(log, within=None, original_entries=BatchLog.entries):
        scanned_row_counts.append(count_scanned_rows(original_entries(log, within)))
        return original_entries(log, within)

    timestamps = [at("00:00") + timedelta(seconds=3 * i) for i in range(28_000)]
    scanned_row_counts = []
    STREAMING_JOBS[name].feed(
        spark,
        tmp_path,
        0,
        **make_input_tables(random.Random(0).sample(timestamps, len(timestamps))),
    )
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    files_before = list_data_files(tmp_path / "result")
    checkpoints_before = set(checkpoint_dir.iterdir())
    monkeypatch.setattr(BatchLog, "entries", spy_entries)
    STREAMING_JOBS[name].take_in(
        spark, tmp_path, 1, **make_input_tables([at("12:00:01")])
    )

    assert max(scanned_row_counts, default=0) <= 4_000
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in set(list_data_files(tmp_path / "result")) - set(files_before)
        )
        < 50
    )
    assert set(checkpoint_dir.iterdir()) <= checkpoints_before


def test_log_compaction_does_not_lose_or_duplicate_replayed_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("afterbell.streaming.log.MIN_ADDITIONS", 2)
    log = BatchLog(spark, str(tmp_path), TRADE_SCHEMA)
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        log.add(
            make_trades_df(spark, make_trade(f"1{batch_id}:00", batch_id)), batch_id
        )
    assert to_sorted_tuples(log.read(), "trade_pr") == [(i,) for i in range(5)]
    assert len(list_data_files(tmp_path)) <= 3


def test_minute_ranges_cover_input_with_bounded_range_count():
    assert MinuteRanges.covering([(5, 6), (1, 4), (2, 3), (4, 5), (70, 71)]).ranges == [
        (1, 6),
        (70, 71),
    ]
    assert MinuteRanges.covering([(1, 6), (70, 71)]).widened(
        timedelta(minutes=30)
    ).ranges == [(0, 30), (60, 90)]
    minute_ranges = MinuteRanges.covering((i**2, i**2 + 1) for i in range(100))
    assert len(minute_ranges.ranges) == 32
    assert all(
        any(start <= i**2 < end for start, end in minute_ranges.ranges)
        for i in range(100)
    )
