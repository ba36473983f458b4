"""The extract job: ingest text files from the landing zone into the staging table."""

import logging

from pyspark.sql import SparkSession

from afterbell.settings import Settings
from afterbell.sources.landing import FEEDS, list_deliveries, read_deliveries
from afterbell.sources.staging import stage
from afterbell.sources.status import EXTRACT_JOB, StatusTable

logger = logging.getLogger(__name__)


def run_extract(
    spark: SparkSession, settings: Settings, resume: bool = False
) -> dict[str, int]:
    """Validate every line in the landing zone and stage it as a trade, a quote or a bad record.

    Runs in a single pass with no shuffle. With `resume`, deliveries already recorded as successful are skipped
    and their staged rows are left unchanged. Returns the number of rows staged per format.
    """
    status = StatusTable(spark, settings.status)
    with status.tracking(EXTRACT_JOB) as labels:
        deliveries = {
            delivery.label: delivery
            for delivery in list_deliveries(spark, settings.landing)
        }
        labels += status.unfinished(EXTRACT_JOB, deliveries) if resume else deliveries
        events = read_deliveries(
            spark, settings.landing, [deliveries[label] for label in labels]
        )
        counts = stage(events, settings.staging, only=labels if resume else None)
    for feed in FEEDS:
        logger.info("staged %d %s rows", counts[feed.format], feed.format)
    return counts
