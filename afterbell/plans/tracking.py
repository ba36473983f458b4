"""Populate and query the job status table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from afterbell.operators.unions import union_all
from afterbell.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from afterbell.scratch import new_scratch_dir
from afterbell.settings import DEFAULT_EARLIER_DATE
from afterbell.sources.landing import get_delivery_files
from afterbell.sources.staging import filter_by_record_type
from afterbell.sources.status import (
    EXTRACT_JOB,
    LOAD_JOBS,
    REPORT_JOB,
    SUCCEEDED,
    StatusTable,
    job_id,
    get_latest_reports,
)
from afterbell.sources.tables import (
    read_job_runs,
    read_listing,
    read_staged_table,
    read_ticks,
)


def get_covered_job_ids(
    listing: DataFrame,
    staged_events: DataFrame,
    trades: DataFrame,
    quotes: DataFrame,
    earlier_date: date,
) -> DataFrame:
    """Return the job IDs covered by running each job on these inputs, e.g. to rebuild a lost status table."""
    traded_series = (
        trades.filter(col("trade_dt") == earlier_date).select(*SERIES_KEYS).distinct()
    )
    reported_series_days = (
        quotes.select(*SERIES_DAY_KEYS).distinct().join(traded_series, SERIES_KEYS)
    )
    units_by_job = {
        EXTRACT_JOB: get_delivery_files(listing).select("source_label"),
        **{
            job: filter_by_record_type(staged_events, record_type).select("trade_dt")
            for record_type, job in LOAD_JOBS.items()
        },
        REPORT_JOB: reported_series_days.select("trade_dt"),
    }
    return union_all(
        df.toDF("unit").dropna().distinct().select(job_id(job, col("unit")))
        for job, df in units_by_job.items()
    )


def find_outstanding_jobs(job_ids: DataFrame, status_reports: DataFrame) -> DataFrame:
    """Return the `job_ids` whose latest status report is missing or unsuccessful, with it and their `report_count`."""
    report_counts = status_reports.groupBy("job_id").agg(
        count("*").alias("report_count")
    )
    latest_status = job_ids.join(
        get_latest_reports(status_reports).join(report_counts, "job_id"),
        "job_id",
        "left",
    )
    return latest_status.filter(~col("job_status").eqNullSafe(SUCCEEDED)).fillna(
        {"report_count": 0}
    )


def _get_expected_job_ids(
    spark: SparkSession, data_dir: str, earlier_date: date
) -> DataFrame:
    listing = read_listing(spark, data_dir)
    staged_events = read_staged_table(spark, data_dir)
    return get_covered_job_ids(
        listing, staged_events, *read_ticks(spark, data_dir), earlier_date
    )


def job_status_record(
    spark: SparkSession, data_dir: str, earlier_date: date = DEFAULT_EARLIER_DATE
) -> DataFrame:
    """Record one success per job, target and date covered by `data_dir`, and return the new status table."""
    status_table = StatusTable(spark, new_scratch_dir(spark, "status"))
    status_table.record_ids(
        _get_expected_job_ids(spark, data_dir, earlier_date), SUCCEEDED
    )
    return status_table.read()


def outstanding_jobs(
    spark: SparkSession, data_dir: str, earlier_date: date = DEFAULT_EARLIER_DATE
) -> DataFrame:
    """Return the jobs that have input for a date but either never ran for it or did not succeed on their latest run."""
    return find_outstanding_jobs(
        _get_expected_job_ids(spark, data_dir, earlier_date),
        read_job_runs(spark, data_dir),
    )


def job_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a status table keyed by `job_id`, with each job's first status report and a count of rejected later ones."""
    status_table = StatusTable(spark, new_scratch_dir(spark, "status"))
    status_reports = read_job_runs(spark, data_dir)
    status_table.insert_new(status_reports)
    rejected_counts = status_reports.groupBy("job_id").agg(
        (count("*") - 1).alias("refused_count")
    )
    return status_table.read().join(rejected_counts, "job_id")


def job_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of every job. A retry's outcome supersedes the earlier one.

    Use `StatusTable.lookup` for a single job.
    """
    return get_latest_reports(read_job_runs(spark, data_dir))
