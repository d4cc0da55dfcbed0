"""Statement-level operators: from raw log events to measured completions.

Every operator here takes a statement log DataFrame and returns one row per
*completion*: a distinct (instance_id, seq) whose event_kind is exactly
STATUS_END.  The audit feed redelivers some events as exact copies, so a raw
log is deduplicated on (instance_id, seq).  Each operator projects the columns
it needs *before* deduplicating, so the shuffle carries narrow rows rather
than statement texts of up to tens of kilobytes.  A log that is already
deduplicated (the curated log of the ingest job) can skip that shuffle with
``deduplicated=True``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadledger.functions.measures import duration_us, gated_rows_affected, zero_if_null
from loadledger.functions.tags import comments_of, is_completion, tag_of, workload_of
from loadledger.schema import LOG_COLUMNS

KEY = ["instance_id", "seq"]


FIXED_WIDTH = (T.LongType, T.IntegerType, T.BooleanType, T.TimestampNTZType, T.TimestampType, T.DateType)


def distinct_events(rows: DataFrame) -> DataFrame:
    """One row per (instance_id, seq), for rows whose copies are identical.

    Fixed-width columns are carried with ``any_value`` and variable-width ones
    (names, texts, arrays) join the grouping key, which they cannot split
    since copies are equal.  Every aggregation buffer is then fixed-width, so
    Spark plans a hash aggregate with a map-side partial step instead of
    sorting all rows as ``dropDuplicates`` does for string columns.
    """
    fixed = [f.name for f in rows.schema.fields if f.name not in KEY and isinstance(f.dataType, FIXED_WIDTH)]
    keyed = [f.name for f in rows.schema.fields if f.name not in KEY and f.name not in fixed]
    if not fixed:
        return rows.distinct()
    grouped = rows.groupBy(*KEY, *keyed).agg(*[F.any_value(c).alias(c) for c in fixed])
    return grouped.select(*rows.columns)


def _completion_rows(log: DataFrame, columns: list[Column], deduplicated: bool) -> DataFrame:
    rows = log.where(is_completion("event_kind")).select(*columns)
    return rows if deduplicated else distinct_events(rows)


def completed_statements(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Top-level completions with the ten log columns unchanged."""
    return _completion_rows(log, [F.col(c) for c in LOG_COLUMNS], deduplicated)


def statement_comments(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per block comment of each completion: instance_id, seq, pos
    (0-based, left to right) and the comment text including its delimiters."""
    rows = _completion_rows(
        log,
        [F.col("instance_id"), F.col("seq"), comments_of("query_text").alias("comments")],
        deduplicated,
    )
    return rows.select("instance_id", "seq", F.posexplode("comments").alias("pos", "comment"))


def tag_statements(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """instance_id, seq and tag of each completion; tag is NULL when the text
    has none or is NULL."""
    return _completion_rows(
        log, [F.col("instance_id"), F.col("seq"), tag_of("query_text").alias("tag")], deduplicated
    )


def default_workload(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """instance_id, seq and the workload each completion is charged to before
    any cap: its tag, else the reserved unspecified name."""
    return _completion_rows(
        log,
        [F.col("instance_id"), F.col("seq"), workload_of("query_text").alias("workload")],
        deduplicated,
    )


def statement_row_counts(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Row counters a completion adds: examined and sent as logged, affected
    only under status OK; NULL counters become 0."""
    return _completion_rows(
        log,
        [
            F.col("instance_id"),
            F.col("seq"),
            zero_if_null("rows_examined").alias("rows_examined"),
            zero_if_null("rows_sent").alias("rows_sent"),
            gated_rows_affected().alias("rows_affected"),
        ],
        deduplicated,
    )


def statement_durations(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Duration of each completion in whole microseconds, negative kept."""
    return _completion_rows(
        log,
        [F.col("instance_id"), F.col("seq"), duration_us().alias("duration_us")],
        deduplicated,
    )


def measure_columns() -> list[Column]:
    """The workload and the four measures of a completion, as columns."""
    return [
        workload_of("query_text").alias("workload"),
        zero_if_null("rows_examined").alias("rows_examined"),
        zero_if_null("rows_sent").alias("rows_sent"),
        gated_rows_affected().alias("rows_affected"),
        duration_us().alias("duration_us"),
    ]


def measured_statements(
    log: DataFrame, deduplicated: bool = False, keep: tuple[str, ...] | list[str] = ()
) -> DataFrame:
    """The per-statement fact table every summary is built from: instance_id,
    seq, end_ts, workload and the four measures of each completion, plus the
    columns named in ``keep`` (such as an ``epoch`` or ``day`` scope)."""
    extra = [F.col(c) for c in keep if c not in ("instance_id", "seq", "end_ts")]
    return _completion_rows(
        log,
        [F.col("instance_id"), F.col("seq"), F.col("end_ts")] + extra + measure_columns(),
        deduplicated,
    )
