"""Readers with declared schemas for the tables a fleet's audit feed delivers.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Every reader takes
the folder or a dataset path as an argument.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from loadledger.schema import (
    LIFECYCLE_SCHEMA,
    LOOKUP_SCHEMA,
    SCRAPE_SCHEMA,
    STATEMENT_LOG_SCHEMA,
    SUMMARY_READS_SCHEMA,
)

# Microsecond precision for timestamps written as text (JSON, CSV).
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# How NULL is spelled in CSV files, so that it differs from empty text (the
# convention of many databases' text exports).  A text that reads like the token,
# or like one already escaped, is written with one more backslash in front.
CSV_NULL = "\\N"

_LIKE_CSV_NULL = r"\A\\+N\z"
_ESCAPED_CSV_NULL = r"\A\\{2,}N\z"

#: Rows in a text file at most.  A CSV file with line breaks in its texts can't be
#: split, so one task reads the whole of it.
TEXT_FILE_ROWS = 50_000

#: Column for the text of records that can't be read.
UNREADABLE = "unreadable"

FORMATS = ("parquet", "json", "csv")


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def _text_options(fmt: str) -> dict[str, str]:
    opts = {"timestampNTZFormat": TEXT_TIMESTAMP_FORMAT}
    if fmt == "csv":
        opts.update(
            header="true",
            multiLine="true",
            quote='"',
            escape='"',
            nullValue=CSV_NULL,
            emptyValue="",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            mode="FAILFAST",
        )
    if fmt == "json":
        opts.update(mode="FAILFAST")
    return opts


def _change_texts(log: DataFrame, pattern: str, change: Callable[[Column], Column]) -> DataFrame:
    """Change the values of text columns that match a pattern."""
    texts = [f.name for f in log.schema if f.dataType == T.StringType() and f.name != UNREADABLE]
    return log.withColumns({c: F.when(F.col(c).rlike(pattern), change(F.col(c))).otherwise(F.col(c)) for c in texts})


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a statement log in Parquet, JSON lines or CSV with the declared
    ten-column schema; nothing is inferred, filtered or deduplicated."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown log format {fmt!r}; expected one of {FORMATS}")
    reader = spark.read.schema(STATEMENT_LOG_SCHEMA)
    if fmt == "parquet":
        return reader.parquet(path)
    return _unescaped(reader.options(**_text_options(fmt)).format(fmt).load(path), fmt)


def _unescaped(log: DataFrame, fmt: str) -> DataFrame:
    if fmt != "csv":
        return log
    return _change_texts(log, _ESCAPED_CSV_NULL, lambda text: F.substr(text, F.lit(2)))


def stream_log_files(reader: DataStreamReader, path: str, fmt: str = "parquet") -> DataFrame:
    """Statement log files arriving in a folder, with the declared ten columns.
    Text formats get an eleventh, ``unreadable``: the text of a record that can't
    be read in full, else NULL.  One such record doesn't stop the stream."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown log format {fmt!r}; expected one of {FORMATS}")
    if fmt == "parquet":
        return reader.schema(STATEMENT_LOG_SCHEMA).parquet(path)
    options = {**_text_options(fmt), "mode": "PERMISSIVE", "columnNameOfCorruptRecord": UNREADABLE}
    schema = T.StructType([*STATEMENT_LOG_SCHEMA.fields, T.StructField(UNREADABLE, T.StringType())])
    log = reader.schema(schema).options(**options).format(fmt).load(path)
    return _unescaped(log, fmt)


def write_log(log: DataFrame, path: str, fmt: str, mode: str = "overwrite", compression: str | None = None) -> None:
    """Write a statement log as Parquet, JSON lines or CSV so that
    :func:`read_log` gives back the same rows: NULL apart from empty text,
    control characters kept, timestamps to the microsecond.  Text files have a
    bounded number of rows, and are compressed if ``compression`` names a codec such as gzip."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown log format {fmt!r}; expected one of {FORMATS}")
    log = log.select(*STATEMENT_LOG_SCHEMA.fieldNames())
    if fmt == "csv":
        log = _change_texts(log, _LIKE_CSV_NULL, lambda text: F.concat(F.lit("\\"), text))
    writer = log.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
        return
    opts = _text_options(fmt)
    opts.pop("mode", None)
    opts.pop("multiLine", None)
    if fmt == "csv":
        opts["quoteAll"] = "true"
    if fmt == "json":
        opts["ignoreNullFields"] = "false"
    if compression:
        opts["compression"] = compression
    writer.options(**opts, maxRecordsPerFile=TEXT_FILE_ROWS).format(fmt).save(path)


def read_statement_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, "statement_log"))


def read_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LIFECYCLE_SCHEMA).parquet(table_path(tables_dir, "lifecycle_markers"))


def read_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(SUMMARY_READS_SCHEMA).parquet(table_path(tables_dir, "summary_reads"))


def read_scrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(SCRAPE_SCHEMA).parquet(table_path(tables_dir, "summary_scrapes"))


def read_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LOOKUP_SCHEMA).parquet(table_path(tables_dir, "workload_lookups"))
