"""Who was running when: load over time from statements' start and end times.

A statement runs on its server from its start, included, to its end, excluded.
Statements without both times, or that end no later than they start, have no
running time.  Hot servers and workloads are added up by instant or by minute
before anything is sorted, and sums are carried from one stretch of time to the
next, so no task holds all statements of a server.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.measures import checked_sum
from loadledger.operators.joins import broadcast_if_small
from loadledger.operators.statements import measured_statements
from loadledger.session import materialize_table

MINUTE_US = 60_000_000
#: Starts that a stretch of a server's time holds on average when they are matched with running statements.
STARTS_PER_STRETCH = 16
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _micros(ts: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {ts})")


def _minute(us: Column) -> Column:
    """Number of the minute that holds an instant, also before 1970."""
    return ((us - F.pmod(us, F.lit(MINUTE_US))) / MINUTE_US).cast("bigint")


def running_statements(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """The completions that have running time: instance_id, workload, start_ts, end_ts."""
    timed = measured_statements(log, deduplicated, keep=("start_ts",))
    return timed.where("end_ts > start_ts").select("instance_id", "workload", "start_ts", "end_ts")


def load_timeline(running: DataFrame) -> DataFrame:
    """Running time by server, minute and workload: statements (that ran for
    part of the minute), busy_us (added up) and avg_running.

    A statement adds its first and last minute as they are, and of the full
    minutes between only where they begin and end.  These are totalled by minute
    first; a running sum over each workload's minutes then fills in the full ones.
    A statement of many hours thus costs two rows, and rows are only made for
    minutes of the result.
    """
    start, end = _micros("start_ts"), _micros("end_ts")
    spans = running.select(
        "instance_id", "workload", start.alias("s"), end.alias("e"), _minute(start).alias("first"), _minute(end - 1).alias("last")
    )
    one_minute = F.col("first") == F.col("last")
    no, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")

    def touch(minute: Column, busy: Column, full: Column) -> Column:
        return F.struct(minute.alias("minute"), one.alias("touched"), busy.alias("busy"), full.alias("full"))

    # ``full`` is the change in the number of statements that run for the whole minute.
    whole = F.struct((F.col("first") + 1).alias("minute"), no.alias("touched"), no.alias("busy"), one.alias("full"))
    parts = F.when(one_minute, F.array(touch(F.col("first"), F.col("e") - F.col("s"), no))).otherwise(
        F.array(
            touch(F.col("first"), (F.col("first") + 1) * MINUTE_US - F.col("s"), no),
            whole,
            touch(F.col("last"), F.col("e") - F.col("last") * MINUTE_US, -one),
        )
    )
    key = ["instance_id", "workload"]
    by_minute = (
        spans.select(*key, F.explode(parts).alias("p"))
        .groupBy(*key, "p.minute")
        .agg(*[F.sum(f"p.{c}").alias(c) for c in ("touched", "busy", "full")])
    )
    order = Window.partitionBy(*key).orderBy("minute")
    filled = by_minute.select(
        *key, "minute", "touched", "busy",
        F.sum("full").over(order).alias("full"),
        F.coalesce(F.lead("minute").over(order), F.col("minute") + 1).alias("next"),
    )
    # The minutes up to the next change hold the same full-time statements.
    until = F.when(F.col("full") > 0, F.col("next") - 1).otherwise(F.col("minute"))
    each = filled.select("*", F.explode(F.sequence("minute", until)).alias("at"))
    here = F.col("at") == F.col("minute")
    statements = F.col("full") + F.when(here, F.col("touched")).otherwise(0)
    busy = F.col("full") * MINUTE_US + F.when(here, F.col("busy")).otherwise(0)
    return each.where(statements > 0).select(
        "instance_id",
        F.expr(f"timestampadd(MINUTE, at, {_EPOCH})").alias("minute"),
        "workload",
        statements.alias("statements"),
        busy.alias("busy_us"),
        (busy / MINUTE_US).alias("avg_running"),
    )


def concurrency_changes(running: DataFrame) -> DataFrame:
    """How many statements run on each server from each instant on: instance_id,
    at, n_running.  Instants are the starts, the ends, and every midnight during a statement.

    Changes are added up by instant, then by minute.  A window over a server's
    minutes gives each minute the number running before it, and a window within
    the minute does the rest.
    """
    midnights = F.expr("sequence(date_add(to_date(start_ts), 1), to_date(end_ts))")
    crossed = F.when(F.to_date("end_ts") > F.to_date("start_ts"), midnights).otherwise(F.array().cast("array<date>"))

    def change(ts: Column, by: int) -> Column:
        return F.struct(ts.alias("at"), F.lit(by).cast("bigint").alias("by"))

    changes = F.concat(
        F.array(change(F.col("start_ts"), 1), change(F.col("end_ts"), -1)),
        F.transform(crossed, lambda day: change(day.cast("timestamp_ntz"), 0)),
    )
    instants = (
        running.select("instance_id", F.explode(changes).alias("c"))
        .groupBy("instance_id", _minute(_micros("c.at")).alias("minute"), "c.at")
        .agg(F.sum("c.by").alias("by"))
    )
    instants = materialize_table(instants, "concurrency-changes")
    earlier = Window.partitionBy("instance_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        instants.groupBy("instance_id", "minute").agg(F.sum("by").alias("by"))
        .select("instance_id", "minute", F.coalesce(F.sum("by").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("instance_id", "minute").orderBy("at")
    return instants.join(before, ["instance_id", "minute"]).select(
        "instance_id", "at", (F.col("before") + F.sum("by").over(within)).alias("n_running")
    )


def concurrency_peaks(running: DataFrame) -> DataFrame:
    """Per server and UTC day on which some statement ran, the earliest moment
    at which most ran at once (peak_at, peak_running), with one row for each
    workload running then and the number of its statements."""
    running = materialize_table(running, "running-statements")
    day = F.to_date("at").alias("day")
    best = F.min(F.struct((-F.col("n_running")).alias("n"), "at")).alias("best")
    peaks = materialize_table(
        concurrency_changes(running).where("n_running > 0").groupBy("instance_id", day).agg(best)
        .select("instance_id", "day", F.col("best.at").alias("peak_at"), (-F.col("best.n")).alias("peak_running")),
        "concurrency-peaks",
    )
    last_day = F.to_date(F.expr("timestampadd(MICROSECOND, -1, end_ts)"))
    by_day = running.select("*", F.explode(F.sequence(F.to_date("start_ts"), last_day)).alias("day"))
    return (
        by_day.join(broadcast_if_small(peaks), ["instance_id", "day"])
        .where("start_ts <= peak_at and end_ts > peak_at")
        .groupBy("instance_id", "day", "workload", "peak_at", "peak_running")
        .agg(F.count(F.lit(1)).alias("running"))
        .select("instance_id", "day", "workload", "running", "peak_at", "peak_running")
    )


def interference(running: DataFrame) -> DataFrame:
    """Which workloads take longer while another one runs on the same server.

    One row for each server, workload and neighbour of which some statement ran
    when one of the workload started: met and met_duration_us (statements that
    started so, and their durations), apart and apart_duration_us (the workload's
    others there) and slowdown (the average duration of the first by that of the
    others, null without others).

    Time is cut into stretches, as long on each server as suits its number of
    starts.  A workload's statements are merged within a stretch, so that a start
    meets each neighbour once, and starts at one instant are added up before.
    """
    start, end = _micros("start_ts"), _micros("end_ts")
    timed = materialize_table(running.select("instance_id", "workload", start.alias("s"), end.alias("e")), "running-times")
    span = (F.max("s") - F.min("s")) * STARTS_PER_STRETCH / F.count(F.lit(1))
    widths = broadcast_if_small(materialize_table(timed.groupBy("instance_id").agg(F.greatest(span.cast("bigint"), F.lit(1)).alias("width")), "stretches"))
    timed = timed.join(widths, "instance_id")

    def stretch(us: Column) -> Column:
        return ((us - F.pmod(us, F.col("width"))) / F.col("width")).cast("bigint")

    starts = timed.groupBy("instance_id", stretch(F.col("s")).alias("stretch"), "workload", F.col("s").alias("at")).agg(
        F.count(F.lit(1)).alias("n"), checked_sum(F.col("e") - F.col("s"), "duration_us")
    )
    # Each statement's part of every stretch; after the last start nothing can be met.
    last = timed.groupBy("instance_id").agg(F.max("s").alias("last"))
    pieces = (
        timed.join(broadcast_if_small(last), "instance_id")
        .select("*", F.explode(F.sequence(stretch(F.col("s")), stretch(F.least(F.col("e") - 1, "last")))).alias("stretch"))
        .select("instance_id", "stretch", F.col("workload").alias("neighbour"), F.greatest("s", F.col("stretch") * F.col("width")).alias("s"),
                F.least("e", (F.col("stretch") + 1) * F.col("width")).alias("e"))
        .groupBy("instance_id", "stretch", "neighbour", "s").agg(F.max("e").alias("e"))
    )
    place = Window.partitionBy("instance_id", "stretch", "neighbour").orderBy("s")
    before = F.max("e").over(place.rowsBetween(Window.unboundedPreceding, -1))
    # What an earlier piece covers already is cut off, which leaves pieces that don't overlap.
    apart = pieces.withColumn("s", F.greatest("s", F.coalesce(before, F.col("s")))).where("s < e")
    met = (
        starts.join(apart, ["instance_id", "stretch"]).where("at >= s and at < e and workload <> neighbour")
        .groupBy("instance_id", "workload", "neighbour")
        .agg(F.sum("n").alias("met"), checked_sum("duration_us", "met_duration_us"))
    )
    totals = timed.groupBy("instance_id", "workload").agg(F.count(F.lit(1)).alias("n"), checked_sum(F.col("e") - F.col("s"), "duration_us"))
    others, others_us = F.col("n") - F.col("met"), F.col("duration_us") - F.col("met_duration_us")
    slowdown = F.when(others > 0, (F.col("met_duration_us") / F.col("met")) / (others_us / others))
    return met.join(totals, ["instance_id", "workload"]).select(
        "instance_id", "workload", "neighbour", "met", "met_duration_us",
        others.alias("apart"), others_us.alias("apart_duration_us"), slowdown.alias("slowdown"),
    )
