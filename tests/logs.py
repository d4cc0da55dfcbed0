"""Building small statement logs for tests.

Every statement text and row in these logs is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.accumulators import Accumulator
from pyspark.sql import DataFrame, SparkSession

from loadledger.schema import LIFECYCLE_SCHEMA, STATEMENT_LOG_SCHEMA

BASE_TIME = dt.datetime(2026, 3, 2, 0, 0, 0)


def event(
    seq: int,
    text: str | None,
    status: str | None = "OK",
    examined: int | None = 0,
    sent: int | None = 0,
    affected: int | None = 0,
    duration_us: int | None = 1,
    instance_id: str = "db-1",
    kind: str | None = "STATUS_END",
) -> tuple:
    start = BASE_TIME + dt.timedelta(seconds=seq)
    end = None if duration_us is None else start + dt.timedelta(microseconds=duration_us)
    return (seq, instance_id, kind, text, status, examined, sent, affected, start, end)


def tagged(name: str) -> str:
    return f"SELECT price, stock FROM shelf_items WHERE aisle = 7 /* WORKLOAD_NAME={name} */"


def make_log(spark: SparkSession, events: list[tuple]) -> DataFrame:
    return spark.createDataFrame(events, STATEMENT_LOG_SCHEMA)


def make_markers(spark: SparkSession, markers: list[tuple]) -> DataFrame:
    rows = [(i, s, a, BASE_TIME + dt.timedelta(seconds=s)) for i, s, a in markers]
    return spark.createDataFrame(rows, LIFECYCLE_SCHEMA)


def as_dict(df: DataFrame, key: str = "workload") -> dict:
    return {r[key]: tuple(r)[1:] for r in df.collect()}


def counted(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """The same rows, and how many have been computed so far: those of a frame
    that a job reads twice count twice."""
    computed = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), computed
