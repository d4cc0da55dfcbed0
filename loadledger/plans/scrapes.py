"""Jobs over summary tables polled from servers without a statement log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators import scrapes as ops
from loadledger.sources.tables import read_scrapes


def latest_scrape_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each polled server's summary table as last seen."""
    return ops.latest_polls(read_scrapes(spark, tables_dir))


def scrape_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of each polled row since the previous poll showing it."""
    return ops.scrape_deltas(read_scrapes(spark, tables_dir))


def scrape_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls at which a server's component was reloaded."""
    return ops.scrape_resets(read_scrapes(spark, tables_dir))


def scrape_load_increase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per polled server and name, the load added over the polled period."""
    return ops.load_increase(read_scrapes(spark, tables_dir))


def fleet_scrape_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet-wide load per name over the polled period."""
    return ops.fleet_load(ops.load_increase(read_scrapes(spark, tables_dir)))


def scrape_gaps(spark: SparkSession, tables_dir: str, factor: float = 1.5) -> DataFrame:
    """Per polled server, the polls that were missed: intervals longer than
    ``factor`` times the server's usual polling interval, so that the load
    added over such a gap can be read with care."""
    return ops.poll_gaps(read_scrapes(spark, tables_dir), factor)
