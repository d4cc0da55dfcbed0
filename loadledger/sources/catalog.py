"""Publishing a summary so that users query it by name, as they would the
accounting table of a server."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadledger.schema import SUMMARY_COLUMNS


def publish_summary(summary: DataFrame, name: str, path: str, scope: Sequence[str] = ()) -> DataFrame:
    """Write ``summary`` as a Parquet folder at ``path`` (replacing it) and
    register it under ``name`` for SQL, replacing any earlier table of that
    name.  The name reads the written folder, so every query of it sees the
    same snapshot.  The columns are those of ``scope``, if any, and the six of a
    summary.  Returns the published table."""
    return publish_table(summary.select(*scope, *SUMMARY_COLUMNS), name, path)


def publish_table(rows: DataFrame, name: str, path: str) -> DataFrame:
    """As :func:`publish_summary`, for rows with any columns."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(path)
    spark.read.schema(rows.schema).parquet(path).createOrReplaceTempView(name)
    return spark.table(name)


def withdraw_summary(spark: SparkSession, name: str) -> bool:
    """Remove a published name; the folder stays for its readers."""
    return spark.catalog.dropTempView(name)


def scan_summary(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a published summary with the six columns in fixed order."""
    return spark.table(name).select(*SUMMARY_COLUMNS)
