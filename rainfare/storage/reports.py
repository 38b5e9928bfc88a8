"""Small reports stored alongside job outputs, one JSON entry per run."""

import logging

from pyspark.sql import SparkSession

from rainfare.storage.journal import Journal
from rainfare.storage.layout import OutputLayout

log = logging.getLogger(__name__)


def store_report(spark: SparkSession, output_dir: str, name: str, report: dict) -> None:
    """Append this run's report to ``<output_dir>/reports/<name>``."""
    folder = OutputLayout(output_dir).report(name)
    Journal(spark, folder).append(report)
    log.info("stored a report in %s", folder)


def load_latest_report(spark: SparkSession, output_dir: str, name: str) -> dict | None:
    """Return the latest report with the given name, or None if there is none."""
    return Journal(spark, OutputLayout(output_dir).report(name)).latest()
