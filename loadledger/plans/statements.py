"""Statement-level jobs over the statement log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators import statements as ops
from loadledger.sources import tables as _tables


def read_statement_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored log row with the declared schema, nothing dropped."""
    return _tables.read_statement_log(spark, tables_dir)


def completed_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level completions, redeliveries once, columns unchanged."""
    return ops.completed_statements(_tables.read_statement_log(spark, tables_dir))


def statement_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every block comment of each completion, left to right."""
    return ops.statement_comments(_tables.read_statement_log(spark, tables_dir))


def tag_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workload tag of each completion, NULL when it has none."""
    return ops.tag_statements(_tables.read_statement_log(spark, tables_dir))


def default_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workload each completion is charged to before any cap."""
    return ops.default_workload(_tables.read_statement_log(spark, tables_dir))


def statement_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row counters each completion adds to its workload."""
    return ops.statement_row_counts(_tables.read_statement_log(spark, tables_dir))


def statement_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duration in microseconds each completion adds to its workload."""
    return ops.statement_durations(_tables.read_statement_log(spark, tables_dir))


def measured_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-statement fact table: workload and the four measures."""
    return ops.measured_statements(_tables.read_statement_log(spark, tables_dir))
