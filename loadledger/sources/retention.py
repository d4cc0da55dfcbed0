"""Keeping a raw statement log small: the load of old days is recorded for good
before their rows may go.

The log lies in one folder for each day.  :func:`record_old_days` writes the
load of the days that are due and returns their folders; whoever owns the log
deletes them.  The order makes a stop at any point harmless: a day's load counts
as recorded once its write has finished, and from then on the record is read in
place of the day's rows, whether or not they are still there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadledger.operators.joins import broadcast_if_small
from loadledger.operators.statements import measured_statements
from loadledger.operators.summary import workload_totals
from loadledger.schema import COUNTERS, STATEMENT_LOG_SCHEMA
from loadledger.session import list_subfolders, path_exists

SCOPE = ["instance_id", "log_day"]
_DAY = "log_day="
_HISTORY_SCHEMA = T.StructType(
    [T.StructField("instance_id", T.StringType()), T.StructField("log_day", T.DateType()), T.StructField("workload", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
)


def append_by_day(log: DataFrame, log_path: str) -> None:
    """Append raw log rows, copies included, to a log kept by day: the date of
    an event's end or, without one, of its start; rows with neither have no day."""
    day = F.to_date(F.coalesce("end_ts", "start_ts")).alias("log_day")
    log.select(*STATEMENT_LOG_SCHEMA.fieldNames(), day).hint("rebalance", "log_day").write.mode("append").partitionBy("log_day").parquet(log_path)


def read_by_day(spark: SparkSession, log_path: str) -> DataFrame:
    """The raw rows of a log kept by day, with their ``log_day``."""
    schema = T.StructType([*STATEMENT_LOG_SCHEMA.fields, T.StructField("log_day", T.DateType())])
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log_path)


def _recorded(spark: SparkSession, history_path: str) -> DataFrame:
    """The recorded load of old days, from all writes that finished."""
    runs = [f"{history_path}/{name}" for name in list_subfolders(spark, history_path)]
    done = [run for run in runs if path_exists(spark, f"{run}/_SUCCESS")]
    return spark.read.schema(_HISTORY_SCHEMA).parquet(*done) if done else spark.createDataFrame([], _HISTORY_SCHEMA)


def _load(rows: DataFrame) -> DataFrame:
    return workload_totals(measured_statements(rows, keep=("log_day",)), SCOPE).select(*_HISTORY_SCHEMA.fieldNames())


def record_old_days(spark: SparkSession, log_path: str, history_path: str, keep_days: int = 2) -> list[str]:
    """Record the load of every day more than ``keep_days`` before the log's
    latest day, then return the folders of these days: their raw rows are no
    longer needed.  Nothing is deleted here.

    Days that are recorded already are not recorded again, so the job can be
    repeated at any time.  A recorded day is closed: rows that arrive for it
    later are not counted.
    """
    days = sorted(name.removeprefix(_DAY) for name in list_subfolders(spark, log_path) if name.startswith(f"{_DAY}2") or name.startswith(f"{_DAY}1"))
    if not days:
        return []
    due = F.date_sub(F.lit(days[-1]).cast("date"), keep_days)
    known = _recorded(spark, history_path).select("log_day").distinct()
    old = read_by_day(spark, log_path).where(F.col("log_day") < due)
    _load(old.join(broadcast_if_small(known), "log_day", "left_anti")).write.parquet(f"{history_path}/run-{uuid.uuid4().hex}")
    first_kept = spark.range(1).select(due.cast("string")).first()[0]
    return [f"{log_path}/{_DAY}{day}" for day in days if day < first_kept]


def load_history(spark: SparkSession, log_path: str, history_path: str) -> DataFrame:
    """Load per server, day and workload over the whole life of a log: recorded
    days as they were recorded (``retired``), all others from their raw rows."""
    recorded = _recorded(spark, history_path)
    closed = broadcast_if_small(recorded.select("log_day").distinct())
    live = _load(read_by_day(spark, log_path).join(closed, "log_day", "left_anti"))
    both = recorded.withColumn("retired", F.lit(True)).unionByName(live.withColumn("retired", F.lit(False)))
    return both.withColumnRenamed("log_day", "day")
