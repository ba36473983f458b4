"""The job status table: one status report per job, target and date, appended to Parquet."""

import logging
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    isnull,
    lit,
    localtimestamp,
    struct,
)

from afterbell.schemas import QUOTE, STATUS_SCHEMA, TRADE
from afterbell.sources.files import StoragePath
from afterbell.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

SUCCEEDED, FAILED = "succeeded", "failed"

# A job id is one of these prefixes followed by a scope: a delivery label for the first three, otherwise a date.
EXTRACT_JOB = "extract__"
DELIVERY_LOAD_JOB = "delivery_load_"
WITHDRAWAL_JOB = "withdrawal_"
LOAD_JOBS = {TRADE: "EOD_load_trades_", QUOTE: "EOD_load_quotes_"}
REPORT_JOB = "analytical_ETL_report_"
# Placeholder scope for a job that failed before its dates were determined.
UNDATED = "undated"

JobScope = str | date

# Serialize appends: concurrent writes to the same path would share Spark's temporary directory.
_APPEND_LOCK = threading.Lock()


def job_id(job_prefix: str, scope: Column) -> Column:
    """Build the `job_id` column from a job prefix and a scope column."""
    return concat(lit(job_prefix), scope.cast("string")).alias("job_id")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each job. Null timestamps count as oldest, and ties resolve to success."""
    latest_report = F.max(struct("execution_time", "job_status")).alias("report")
    return (
        reports.groupBy("job_id")
        .agg(latest_report)
        .select("job_id", "report.job_status", "report.execution_time")
    )


def get_earliest_reports(reports: DataFrame) -> DataFrame:
    """Return the earliest report for each job, ordering nulls last."""
    sort_key = struct(
        isnull("execution_time"), "execution_time", isnull("job_status"), "job_status"
    )
    earliest_report = F.min(sort_key).alias("report")
    return (
        reports.groupBy("job_id")
        .agg(earliest_report)
        .select("job_id", "report.job_status", "report.execution_time")
    )


@dataclass(frozen=True)
class StatusTable:
    """The job status table at `path`, created on first write."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all status reports."""
        if not StoragePath(self.spark, self.path).exists():
            return create_empty_df(self.spark, STATUS_SCHEMA)
        return self.spark.read.schema(STATUS_SCHEMA).parquet(self.path)

    def append(self, reports: DataFrame) -> None:
        """Append reports, keeping all existing ones."""
        with _APPEND_LOCK:
            reports.select(*STATUS_SCHEMA.names).write.parquet(self.path, mode="append")

    def insert_new(self, reports: DataFrame) -> None:
        """Treat `job_id` as a primary key: insert the earliest report of each new job and skip the rest."""
        self.append(
            get_earliest_reports(reports).join(self.read(), "job_id", "left_anti")
        )

    def record_ids(self, job_ids: DataFrame, status: str) -> None:
        """Record `status` with the current timestamp for each `job_id` in the DataFrame."""
        self.append(
            job_ids.withColumns(
                {"job_status": lit(status), "execution_time": localtimestamp()}
            )
        )

    def record(self, job_prefix: str, scopes: Iterable[JobScope], status: str) -> None:
        """Record `status` with the current timestamp for each of the job's `scopes`."""
        if job_ids := [f"{job_prefix}{scope}" for scope in scopes]:
            single_row_df = self.spark.range(1, numPartitions=1)
            self.record_ids(
                single_row_df.select(explode(lit(job_ids)).alias("job_id")), status
            )

    def lookup(self, target_job_id: str) -> DataFrame:
        """Return the latest report for one job, or an empty DataFrame if it has none."""
        return get_latest_reports(self.read().filter(col("job_id") == target_job_id))

    def unfinished(self, job_prefix: str, scopes: Iterable[JobScope]) -> list[JobScope]:
        """Return the `scopes` for which the job has never reported success."""
        scopes_by_id = {f"{job_prefix}{scope}": scope for scope in scopes}
        successes = self.read().filter(
            col("job_id").isin(*scopes_by_id) & (col("job_status") == SUCCEEDED)
        )
        succeeded_ids = {
            row.job_id for row in successes.select("job_id").distinct().collect()
        }
        return [
            scope
            for scoped_job_id, scope in scopes_by_id.items()
            if scoped_job_id not in succeeded_ids
        ]

    @contextmanager
    def tracking(self, job_prefix: str) -> Iterator[list[JobScope]]:
        """Record the outcome of the `with` block for each scope it adds to the yielded list.

        Success is recorded only after the block completes. Exceptions are recorded as failures and re-raised.
        """
        scopes: list[JobScope] = []
        try:
            yield scopes
        except Exception:
            try:
                self.record(job_prefix, scopes or [UNDATED], FAILED)
            except Exception:
                logger.exception("could not record the failure of %s", job_prefix)
            raise
        self.record(job_prefix, scopes, SUCCEEDED)
