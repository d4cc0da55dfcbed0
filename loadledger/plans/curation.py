"""Jobs that curate the raw statement log and publish summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators.summary import capped_summary
from loadledger.plans.common import facts
from loadledger.schema import DEFAULT_CAP
from loadledger.session import work_dir
from loadledger.sources import catalog, curated
from loadledger.sources.tables import read_statement_log as read_log_table

SUMMARY_NAME = "workload_summary"


def ingest_statement_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the raw log into a table partitioned by server and day (one row
    per event of a known kind) and return that table."""
    out = work_dir(spark, "curated")
    curated.ingest_events(read_log_table(spark, tables_dir), f"{out}/curated", f"{out}/quarantine")
    return curated.read_curated(spark, f"{out}/curated")


def quarantine_statement_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events the ingest sets aside because their kind is missing or
    unknown, with the reason."""
    out = work_dir(spark, "curated")
    curated.ingest_events(read_log_table(spark, tables_dir), f"{out}/curated", f"{out}/quarantine")
    return curated.read_quarantine(spark, f"{out}/quarantine")


def publish_summary(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Compute the whole-log summary, publish it under a name and as a
    folder, and return the published rows."""
    path = work_dir(spark, "published") + "/summary"
    return catalog.publish_summary(capped_summary(facts(spark, tables_dir), cap), SUMMARY_NAME, path)


def scan_summary(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Publish the whole-log summary, then read it back by its name."""
    publish_summary(spark, tables_dir, cap)
    return catalog.scan_summary(spark, SUMMARY_NAME)
