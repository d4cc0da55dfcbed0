"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators.epochs import assign_epochs, counted_epochs
from loadledger.operators.statements import measured_statements
from loadledger.sources.tables import read_lifecycle, read_statement_log

FLEET_SCOPE = ["instance_id", "epoch"]


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured completions of the statement log."""
    return measured_statements(read_statement_log(spark, tables_dir))


def bounds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Epochs of every server from the lifecycle markers, and their number."""
    return counted_epochs(read_lifecycle(spark, tables_dir))


def fleet_facts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """Measured completions inside an epoch, with their epoch; the epochs;
    and the number of epochs."""
    b, n = bounds(spark, tables_dir)
    return assign_epochs(facts(spark, tables_dir), b, bounds_rows=n), b, n
