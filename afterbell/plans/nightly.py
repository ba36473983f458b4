"""The full end-of-day pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.plans.extract import run_extract
from afterbell.plans.load import LoadMode, load_new_deliveries, run_load
from afterbell.plans.maintenance import create_working_copy
from afterbell.plans.report import read_report, refresh_report, run_report
from afterbell.scratch import new_scratch_dir
from afterbell.settings import DEFAULT_EARLIER_DATE, Settings
from afterbell.sources.staging import has_streaming_metadata
from afterbell.sources.tables import QUOTES, STAGED_EVENTS, TRADES, table_path


def run_end_of_day(
    spark: SparkSession,
    settings: Settings,
    resume: bool = False,
    report_date: date | None = None,
) -> int:
    """Run the extract, load and report jobs, and return the number of report rows written.

    Each job reads the previous job's output and records its own status. The first failure is recorded and
    raised, so downstream jobs do not start. Every job is idempotent, so an interrupted run can simply be rerun.

    With `resume`, each delivery is extracted and loaded only once, and the extract is skipped if a streaming query
    writes the staging table. With `resume` or a `report_date`, the report is refreshed only for that date and the
    dates that the load made stale.
    """
    if not (resume and has_streaming_metadata(spark, settings.staging)):
        run_extract(spark, settings, resume)
    if resume:
        load_new_deliveries(spark, settings)
    else:
        run_load(spark, settings, LoadMode.MERGE)
    if resume or report_date:
        return refresh_report(spark, settings, [report_date] if report_date else [])
    return run_report(spark, settings)


def nightly_catch_up(
    spark: SparkSession, data_dir: str, earlier_date: date = DEFAULT_EARLIER_DATE
) -> DataFrame:
    """Merge the staged events into a working copy of the tick tables, then refresh and return its report."""
    trades_path, quotes_path = (
        create_working_copy(spark, data_dir, name).path for name in (TRADES, QUOTES)
    )
    paths = {
        "staging": table_path(data_dir, STAGED_EVENTS),
        "trades": trades_path,
        "quotes": quotes_path,
    }
    settings = Settings.under(new_scratch_dir(spark, "catch-up"), earlier_date, **paths)
    refresh_report(spark, settings)
    run_load(spark, settings, LoadMode.MERGE)
    refresh_report(spark, settings)
    return read_report(spark, settings)
