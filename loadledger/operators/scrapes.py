"""Summary tables polled from servers that have no statement log.

A poll is the set of rows of one server taken at one ``scraped_at``.  Counters
are cumulative and only restart when the component is reloaded.  All windows
here are per (server, workload) or per server over its polls, never over
statements, so each group holds at most one row per poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.operators.joins import broadcast_if_small
from loadledger.schema import COUNTERS

POLL = ["instance_id", "scraped_at"]
ROW = ["instance_id", "workload"]

DELTA_NAMES = {
    "count_queries": "delta_count_queries",
    "sum_rows_examined": "delta_rows_examined",
    "sum_rows_sent": "delta_rows_sent",
    "sum_rows_affected": "delta_rows_affected",
    "sum_duration_us": "delta_duration_us",
}
ADDED_NAMES = {
    "count_queries": "added_queries",
    "sum_rows_examined": "added_rows_examined",
    "sum_rows_sent": "added_rows_sent",
    "sum_rows_affected": "added_rows_affected",
    "sum_duration_us": "added_duration_us",
}


def distinct_scrapes(scrapes: DataFrame) -> DataFrame:
    """Scraped rows with repeated copies (same server, poll, name) once."""
    return scrapes.dropDuplicates(["instance_id", "scraped_at", "workload"])


def latest_polls(scrapes: DataFrame) -> DataFrame:
    """Every distinct row of each server's latest poll."""
    rows = distinct_scrapes(scrapes)
    last = rows.groupBy("instance_id").agg(F.max("scraped_at").alias("scraped_at"))
    return rows.join(broadcast_if_small(last), on=POLL, how="inner").select(
        "instance_id", "scraped_at", "workload", *COUNTERS
    )


def scrape_deltas(scrapes: DataFrame) -> DataFrame:
    """Per row, each counter minus the same row's value at its previous poll
    (the value itself for the first); not clamped, so reloads show negative."""
    rows = distinct_scrapes(scrapes)
    prev = Window.partitionBy(*ROW).orderBy("scraped_at")
    return rows.select(
        "instance_id",
        "workload",
        "scraped_at",
        *[(F.col(c) - F.lag(c, 1, 0).over(prev)).alias(d) for c, d in DELTA_NAMES.items()],
    )


def poll_sequence(scrapes: DataFrame) -> DataFrame:
    """Each server's polls with the time of its previous poll."""
    polls = distinct_scrapes(scrapes).select(*POLL).distinct()
    prev = Window.partitionBy("instance_id").orderBy("scraped_at")
    return polls.withColumn("previous_scraped_at", F.lag("scraped_at").over(prev))


def poll_gaps(scrapes: DataFrame, factor: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Intervals (whole seconds, truncated) between a server's successive
    polls that are longer than
    ``factor`` times its usual interval (the median interval, from a quantile
    sketch with rank error at most intervals / ``accuracy``), with the number of
    polls presumably missed: the interval divided by the usual one, rounded,
    minus one, and at least one.  Servers with fewer than two polls have no
    interval and no gaps.  The median is a window aggregate over the same
    per-server partitioning as the window that pairs each poll with the
    previous one, so the polls are read and shuffled once."""
    seconds = F.timestamp_diff("SECOND", "previous_scraped_at", "scraped_at")
    server = Window.partitionBy("instance_id")
    intervals = (
        poll_sequence(scrapes)
        .where(F.col("previous_scraped_at").isNotNull())
        .select("instance_id", "previous_scraped_at", "scraped_at", seconds.alias("interval_s"))
    )
    with_usual = intervals.withColumn(
        "usual_interval_s", F.percentile_approx("interval_s", 0.5, accuracy).over(server)
    )
    missed = F.greatest(F.round(F.col("interval_s") / F.col("usual_interval_s")).cast("long") - 1, F.lit(1))
    return with_usual.where(F.col("interval_s") > F.lit(factor) * F.col("usual_interval_s")).select(
        "instance_id",
        "previous_scraped_at",
        "scraped_at",
        "interval_s",
        "usual_interval_s",
        missed.alias("missed_polls"),
    )


def scrape_resets(scrapes: DataFrame) -> DataFrame:
    """Polls at which a server's component was reloaded: some name present at
    that poll and at the server's previous poll has a smaller count now."""
    rows = distinct_scrapes(scrapes).select(*POLL, "workload", "count_queries")
    polls = poll_sequence(scrapes).where(F.col("previous_scraped_at").isNotNull())
    now = rows.join(polls, on=POLL, how="inner")
    before = rows.select(
        "instance_id",
        F.col("scraped_at").alias("previous_scraped_at"),
        "workload",
        F.col("count_queries").alias("_prev_count"),
    )
    return (
        now.join(before, on=["instance_id", "previous_scraped_at", "workload"], how="inner")
        .where(F.col("count_queries") < F.col("_prev_count"))
        .select("instance_id", "scraped_at", "previous_scraped_at")
        .distinct()
    )


def load_increase(scrapes: DataFrame) -> DataFrame:
    """Per (server, name), the load added over the polled period: each later
    row adds its growth since the name's previous row, or its whole value when
    the server was reloaded in between."""
    rows = distinct_scrapes(scrapes)
    resets = scrape_resets(scrapes).select(*POLL).withColumn("_reset", F.lit(1))
    upto = (
        Window.partitionBy("instance_id")
        .orderBy("scraped_at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reload_count = (
        poll_sequence(scrapes)
        .join(resets, on=POLL, how="left")
        .select(*POLL, F.sum(F.coalesce("_reset", F.lit(0))).over(upto).alias("_reloads"))
    )
    with_reloads = rows.join(reload_count, on=POLL, how="inner")
    prev = Window.partitionBy(*ROW).orderBy("scraped_at")
    first = F.lag("scraped_at").over(prev).isNull()
    reloaded = F.col("_reloads") > F.lag("_reloads").over(prev)
    zero = F.lit(0).cast("bigint")
    added = with_reloads.select(
        *ROW,
        *[
            F.when(first, zero)
            .when(reloaded, F.col(c))
            .otherwise(F.col(c) - F.lag(c).over(prev))
            .alias(c)
            for c in COUNTERS
        ],
    )
    return added.groupBy(*ROW).agg(*[F.sum(c).alias(a) for c, a in ADDED_NAMES.items()])


def fleet_load(increase: DataFrame) -> DataFrame:
    """Fleet-wide load per name from the per-server amounts."""
    return increase.groupBy("workload").agg(
        F.count(F.lit(1)).alias("servers"), *[F.sum(a).alias(a) for a in ADDED_NAMES.values()]
    )
