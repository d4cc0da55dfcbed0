"""Reports built on the summaries: who costs what, how load moves, and what
is still untagged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadledger.functions.tags import is_completion, tag_of
from loadledger.operators.statements import distinct_events, measured_statements
from loadledger.plans.common import facts
from loadledger.plans.summaries import instance_summary
from loadledger.schema import DEFAULT_CAP
from loadledger.sources.tables import read_statement_log

# Quartiles of the latency profile, and the accuracy of their sketch: the
# rank error of each quartile is at most count / LATENCY_ACCURACY.
QUARTILES = [0.25, 0.5, 0.75]
LATENCY_ACCURACY = 10000

# Literal forms replaced by "?" when statements are grouped by shape.  Only
# character classes repeat in these patterns: a repeated group would recurse once
# for every character of a long literal or item of a long list.
QUOTED = r"'[^']*'"
DIGITS = r"[0-9]+"
LISTED = r"\?[ \t\r\n]*,[ \t\r\n]*(?=\?)"  # a placeholder with another one after the comma
BLANKS = r"[ \t\r\n]+"


def _share(part: str, total: str) -> Column:
    return F.when(F.col(total) != 0, F.col(part) / F.col(total)).cast("double")


def workload_cost_share(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per server, each summary row's share of the server's total statement
    time and rows examined (NULL when the server's total is 0)."""
    summary = instance_summary(spark, tables_dir, cap)
    server = Window.partitionBy("instance_id")
    return summary.select(
        "instance_id",
        "workload",
        "count_queries",
        "sum_duration_us",
        "sum_rows_examined",
        F.sum("sum_duration_us").over(server).alias("_dur"),
        F.sum("sum_rows_examined").over(server).alias("_ex"),
    ).select(
        "instance_id",
        "workload",
        "count_queries",
        "sum_duration_us",
        _share("sum_duration_us", "_dur").alias("duration_share"),
        "sum_rows_examined",
        _share("sum_rows_examined", "_ex").alias("rows_examined_share"),
    )


def workload_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workload (uncapped, all servers) and UTC day of end_ts: completions,
    total duration, and the change in duration since the workload's previous
    day with completions (NULL for its first).  Completions without an end
    time are left out."""
    daily = (
        facts(spark, tables_dir)
        .where(F.col("end_ts").isNotNull())
        .groupBy("workload", F.to_date("end_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("completions"), F.sum("duration_us").alias("sum_duration_us"))
    )
    prev = Window.partitionBy("workload").orderBy("day")
    return daily.select(
        "workload",
        "day",
        "completions",
        "sum_duration_us",
        (F.col("sum_duration_us") - F.lag("sum_duration_us").over(prev)).alias("duration_change"),
    )


def workload_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workload (uncapped, all servers), the distribution of statement
    durations: completions, min, max, mean and approximate quartiles, to tell
    a workload of many cheap statements from one of a few slow ones.

    Only completions with both a start and an end time are profiled (the
    summary counts the others at 0 us, which would pull the quartiles down).
    The quartiles come from a mergeable quantile sketch, so each map task
    combines its rows per workload before the shuffle and a workload holding
    most of the log costs no more memory than any other; each quartile is an
    observed duration whose rank is off by at most count / LATENCY_ACCURACY."""
    return latency_profile(read_statement_log(spark, tables_dir))


def latency_profile(log: DataFrame) -> DataFrame:
    """The latency profile per workload of a statement log DataFrame."""
    timed = measured_statements(log, keep=("start_ts",)).where(
        F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    )
    q = F.percentile_approx("duration_us", QUARTILES, LATENCY_ACCURACY)
    return (
        timed.groupBy("workload")
        .agg(
            F.count(F.lit(1)).alias("completions"),
            F.min("duration_us").alias("min_duration_us"),
            F.max("duration_us").alias("max_duration_us"),
            F.avg("duration_us").alias("mean_duration_us"),
            q.alias("_q"),
        )
        .select(
            "workload",
            "completions",
            "min_duration_us",
            F.col("_q")[0].alias("p25_duration_us"),
            F.col("_q")[1].alias("median_duration_us"),
            F.col("_q")[2].alias("p75_duration_us"),
            "max_duration_us",
            "mean_duration_us",
        )
    )


def workload_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workload (uncapped, all servers), how many completions failed: those
    whose status is ERROR in any letter case.  Completions with no status are
    counted apart as unknown and left out of the share, which is NULL when no
    completion of the workload has a status.  One map-side-combined aggregate
    over the fact table."""
    return error_rate(read_statement_log(spark, tables_dir))


def error_rate(log: DataFrame) -> DataFrame:
    """The error rate per workload of a statement log DataFrame."""
    facts = measured_statements(log, keep=("status",))
    failed = F.upper("status") == "ERROR"
    known = F.col("status").isNotNull()
    return (
        facts.groupBy("workload")
        .agg(
            F.count(F.lit(1)).alias("completions"),
            F.count(F.when(failed, 1)).alias("errors"),
            F.count(F.when(~known, 1)).alias("unknown_status"),
            F.count(F.when(known, 1)).alias("_known"),
        )
        .select(
            "workload",
            "completions",
            "errors",
            "unknown_status",
            F.when(F.col("_known") > 0, F.col("errors") / F.col("_known")).cast("double").alias("error_share"),
        )
    )


def statement_shape(text: Column | str = "query_text") -> Column:
    """A statement text with its literals replaced by ``?``, lists of them
    collapsed to ``?+`` and blank runs to one space."""
    c = F.col(text) if isinstance(text, str) else text
    # A literal with doubled quotes inside is a row of quoted parts.
    c = F.regexp_replace(F.regexp_replace(c, QUOTED, "\x01"), "\x01+", "?")
    c = F.regexp_replace(c, DIGITS, "?")
    c = F.regexp_replace(F.regexp_replace(c, LISTED, "\x02"), "\x02+\\?", "?+")
    return F.trim(F.regexp_replace(c, BLANKS, " "))


def untagged_statement_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untagged completions grouped by statement shape: how many, on how many
    servers, and what they cost, so that the heaviest untagged statements can
    be tagged first.  NULL texts form the shape NULL."""
    log = read_statement_log(spark, tables_dir)
    rows = log.where(is_completion() & tag_of("query_text").isNull()).select(
        "instance_id",
        "seq",
        statement_shape("query_text").alias("shape"),
        "rows_examined",
        "start_ts",
        "end_ts",
    )
    return (
        distinct_events(rows).select(
            "shape",
            "instance_id",
            F.coalesce("rows_examined", F.lit(0).cast("bigint")).alias("rows_examined"),
            F.coalesce(F.timestamp_diff("MICROSECOND", "start_ts", "end_ts"), F.lit(0).cast("bigint")).alias("duration_us"),
        )
        .groupBy("shape")
        .agg(
            F.count(F.lit(1)).alias("completions"),
            F.count_distinct("instance_id").alias("servers"),
            F.sum("rows_examined").alias("sum_rows_examined"),
            F.sum("duration_us").alias("sum_duration_us"),
        )
    )
