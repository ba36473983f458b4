"""Tests for date-partitioned tables, the job status table and the shared scratch directory."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error

from afterbell.plans.maintenance import compact
from afterbell.plans.report import run_report
from afterbell.schemas import QUOTE_SCHEMA, STATUS_SCHEMA, TRADE_SCHEMA
from afterbell.scratch import new_scratch_dir, get_checkpoint_dir
from afterbell.sources.dated_table import DatePartitionedTable
from afterbell.sources.status import FAILED, SUCCEEDED, StatusTable
from tests.ticks import (
    FRIDAY,
    THURSDAY,
    WEDNESDAY,
    at,
    column,
    list_data_files,
    make_df,
    to_prices,
    quote,
    make_quotes_df,
    make_trade,
    make_trades_df,
    to_sorted_tuples,
)


@pytest.fixture
def trades(spark, settings):
    """Return a table with one trade on Wednesday and one on Thursday."""
    table = DatePartitionedTable(spark, settings.trades, TRADE_SCHEMA)
    table.append(
        make_trades_df(
            spark, make_trade("10:00", 1), make_trade("10:00", 2, day=THURSDAY)
        )
    )
    return table


@pytest.fixture
def status(spark, settings):
    return StatusTable(spark, settings.status)


def test_read_dates_scans_only_requested_partitions(trades):
    wednesday_df = trades.read_dates([WEDNESDAY])
    assert trades.stored_dates() == [WEDNESDAY, THURSDAY]
    assert wednesday_df.schema == TRADE_SCHEMA
    assert [Path(file).parent.name for file in wednesday_df.inputFiles()] == [
        f"trade_dt={WEDNESDAY}"
    ]
    assert trades.read_dates([FRIDAY]).collect() == []


def test_replace_leaves_other_partitions_untouched(spark, trades):
    thursday_files = list_data_files(f"{trades.path}/trade_dt={THURSDAY}")
    trades.replace(make_trades_df(spark, make_trade("11:00", 3)))
    assert column(trades.read(), "trade_pr") == to_prices(3, 2)
    assert list_data_files(f"{trades.path}/trade_dt={THURSDAY}") == thursday_files


@pytest.mark.parametrize(
    "write", [DatePartitionedTable.replace, DatePartitionedTable.rewrite]
)
def test_overwrite_with_no_rows_clears_specified_partition(spark, trades, write):
    write(trades, make_trades_df(spark), [WEDNESDAY])
    assert column(trades.read(), "trade_pr") == to_prices(2)


def test_rewrite_can_read_from_target_table_and_leaves_no_temp_files(trades):
    trades.rewrite(trades.read().withColumn("event_seq_nb", col("event_seq_nb") + 1))
    assert column(trades.read(), "event_seq_nb") == [2, 2]
    assert len(list_data_files(trades.path)) == 2


def test_rewrite_failure_during_computation_leaves_table_unchanged(trades):
    with pytest.raises(Exception, match="no luck"):
        trades.rewrite(
            trades.read().withColumn("symbol", raise_error("no luck").cast("string"))
        )
    assert column(trades.recover().read(), "trade_pr") == to_prices(1, 2)


def test_crash_between_partition_delete_and_move_loses_no_data(
    spark, settings, trades, monkeypatch
):
    def crash_after_delete(table, _df):
        shutil.rmtree(f"{table.path}/trade_dt={WEDNESDAY}")
        raise InterruptedError

    trades.append(make_trades_df(spark, make_trade("10:00", 3, delay=9)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "_overwrite", crash_after_delete)
        compact(trades)

    assert trades.stored_dates() == [WEDNESDAY, THURSDAY]
    assert column(trades.read(), "trade_pr") == to_prices(3, 2)
    assert column(trades.read_dates([WEDNESDAY]), "trade_pr") == to_prices(3)
    DatePartitionedTable(spark, settings.quotes, QUOTE_SCHEMA).append(
        make_quotes_df(spark, quote("10:00"))
    )
    assert run_report(spark, settings) == 1

    trades.append(make_trades_df(spark, make_trade("11:00", 4)))
    compact(trades)
    assert column(trades.read(), "trade_pr") == to_prices(3, 4, 2)


def test_compact_deduplicates_only_requested_partitions(trades):
    trades.append(trades.read())
    compact(trades, [WEDNESDAY])
    assert column(trades.read(), "trade_pr") == to_prices(1, 2, 2)


def test_lookup_returns_latest_status_and_no_rows_for_unknown_job(status):
    assert status.lookup("job_a").collect() == []
    status.record("job_", ["a", "b"], SUCCEEDED)
    status.record("job_", ["a"], FAILED)
    assert to_sorted_tuples(status.lookup("job_a"), "job_id", "job_status") == [
        ("job_a", FAILED)
    ]
    assert status.lookup("job_c").collect() == []
    assert status.unfinished("job_", ["a", "b", "c"]) == ["c"]


def test_insert_new_skips_duplicate_job_ids(spark, status):
    def make_status_df(job_status, *job_ids):
        rows = [
            {"job_id": job_id, "job_status": job_status, "execution_time": at("21:00")}
            for job_id in job_ids
        ]
        return make_df(spark, rows, STATUS_SCHEMA)

    status.insert_new(make_status_df(FAILED, "a", "a"))
    status.insert_new(make_status_df(SUCCEEDED, "a", "b"))
    assert to_sorted_tuples(status.read(), "job_id", "job_status") == [
        ("a", FAILED),
        ("b", SUCCEEDED),
    ]


def test_tracking_records_failure_and_reraises(status):
    with pytest.raises(ZeroDivisionError), status.tracking("dated_") as job_dates:
        job_dates.append(WEDNESDAY)
        raise ZeroDivisionError
    with pytest.raises(ZeroDivisionError), status.tracking("early_"):
        raise ZeroDivisionError
    assert to_sorted_tuples(status.read(), "job_id", "job_status") == [
        ("dated_2020-08-05", FAILED),
        ("early_undated", FAILED),
    ]


def test_status_write_error_does_not_mask_original_exception(status, monkeypatch):
    monkeypatch.setattr(StatusTable, "append", Mock(side_effect=OSError))
    with pytest.raises(ZeroDivisionError), status.tracking("job_"):
        raise ZeroDivisionError


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_dir(spark, "test")
    second = new_scratch_dir(spark, "test")
    assert first != second
    assert spark.conf.get("spark.checkpoint.dir") in first


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
