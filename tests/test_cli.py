"""Tests for settings files and the command-line interface."""

import pytest

from afterbell.cli import build_parser, execute, main
from afterbell.plans.sql import COVERED_JOB_IDS
from afterbell.settings import BasePrice, Settings
from tests.comparison import assert_matches_sql
from tests.ticks import (
    THURSDAY,
    WEDNESDAY,
    csv_line,
    write_landing_file,
    quote,
    make_trade,
    to_sorted_tuples,
)


def write_settings(root_dir, extra_toml=""):
    path = root_dir / "settings.toml"
    path.write_text(f'root = "{root_dir}"\nearlier_date = 2020-08-05\n{extra_toml}')
    return str(path)


def test_loads_settings_with_options_and_folder_override(tmp_path):
    settings = Settings.from_toml(
        write_settings(
            tmp_path, 'base_price = "closing"\n[folders]\nlanding = "/inbox"'
        )
    )
    assert (settings.landing, settings.report) == ("/inbox", f"{tmp_path}/report")
    assert (settings.earlier_date, settings.base_price) == (
        WEDNESDAY,
        BasePrice.CLOSING,
    )


@pytest.mark.parametrize(
    "text",
    ["base_prise = 'first'", "base_price = 'best'", "[folders]\nlandings = '/inbox'"],
)
def test_rejects_unknown_settings_keys_and_values(tmp_path, text):
    with pytest.raises(ValueError, match="base_prise|best|landings"):
        Settings.from_toml(write_settings(tmp_path, text))


def test_queries_command_lists_names_and_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["price_spikes"] == "Stored trades that look mistyped."
    assert "read_trades" not in descriptions


def test_query_command_writes_to_output_path(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "statuses")
    execute(
        spark,
        build_parser().parse_args(
            ["query", "job_status_record", sample_dir, "--output", output_path]
        ),
    )
    status_df = spark.read.parquet(output_path)
    assert_matches_sql(status_df.select("job_id"), COVERED_JOB_IDS, sample_dir)
    assert all(
        row.job_status == "succeeded" and row.execution_time
        for row in status_df.collect()
    )


def test_each_job_runs_standalone_on_upstream_output(spark, settings, tmp_path, capsys):
    def run_command(command, *options):
        execute(
            spark,
            build_parser().parse_args([command, write_settings(tmp_path), *options]),
        )
        return capsys.readouterr().out

    ticks = [make_trade("10:00", 8), quote("10:00", day=THURSDAY)]
    write_landing_file(
        settings.landing,
        "csv/2020-08-06/NYSE/a.txt",
        *map(csv_line, ticks * 2),
        "noise",
    )
    run_command("extract")
    assert "noise" in run_command("show", "bad-records")
    run_command("load", "--mode", "append")
    assert run_command("show", "trades").endswith("2 rows\n")
    run_command("compact", "--date", "2020-08-05")
    assert run_command("show", "trades").endswith("1 rows\n")
    run_command("report", "--date", "2020-08-06")
    assert "succeeded" in run_command("status", "analytical_ETL_report_2020-08-06")
    assert "2.00000000000000" in run_command("preview")
    run_command("export", str(tmp_path / "export"))
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "export")), "row_nb", "ask_pr_movement"
    ) == [(1, 3)]
