"""Summary jobs: the accounting table per scope, its parts and its readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadledger.operators import summary as S
from loadledger.operators.joins import broadcast_if_small
from loadledger.plans.common import FLEET_SCOPE, facts, fleet_facts
from loadledger.schema import (
    COUNTERS,
    DEFAULT_CAP,
    DISPLAY_WIDTH,
    RESERVED,
    SUMMARY_COLUMNS,
)
from loadledger.session import materialize, work_dir
from loadledger.sources.catalog import publish_summary
from loadledger.sources.tables import read_lookups, read_statement_log

TOTALS_COLUMNS = [*SUMMARY_COLUMNS, "first_seq"]


# --- uncapped totals and admission -------------------------------------------------


def workload_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncapped totals and first seq per workload over the whole log."""
    return S.workload_totals(facts(spark, tables_dir)).select(*TOTALS_COLUMNS)


def instance_workload_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncapped totals and first seq per server and workload."""
    return S.workload_totals(facts(spark, tables_dir), ["instance_id"]).select(
        "instance_id", *TOTALS_COLUMNS
    )


def admit_workloads(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """The names that keep their own row under the cap, in admission order."""
    totals = S.workload_totals(facts(spark, tables_dir))
    return S.admit_workloads(totals, cap).select("workload", "first_seq", "admit_rank")


def instance_admit_workloads(
    spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Per server, the names admitted under that server's own cap."""
    totals = S.workload_totals(facts(spark, tables_dir), ["instance_id"])
    return S.admit_workloads(totals, cap, ["instance_id"]).select(
        "instance_id", "workload", "first_seq", "admit_rank"
    )


def fold_overflow(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Capped totals without seed rows: admitted names keep their totals, all
    other names are folded into overflow; a reserved row only appears when
    some completion lands in it."""
    totals = materialize(S.workload_totals(facts(spark, tables_dir)))
    admitted = S.admit_workloads(totals, cap)
    folded = S.fold_overflow(totals, admitted, admitted_max_rows=cap)
    return folded.groupBy("workload").agg(*[F.sum(c).alias(c) for c in COUNTERS])


def overflow_names(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Names beyond the cap, with the load each one moved into overflow."""
    totals = materialize(S.workload_totals(facts(spark, tables_dir)))
    admitted = broadcast_if_small(S.admit_workloads(totals, cap).select("workload"), known_max_rows=cap)
    return (
        totals.where(~F.col("workload").isin(*RESERVED))
        .join(admitted, on="workload", how="left_anti")
        .select("workload", "first_seq", *COUNTERS)
    )


# --- capped summaries per scope ----------------------------------------------------


def workload_summary(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """The whole-log summary: all servers as one scope, first ``cap`` names.
    It is published as the table ``workload_summary``."""
    path = work_dir(spark, "published") + "/summary"
    return publish_summary(_whole_log(spark, tables_dir, cap), "workload_summary", path)


def _whole_log(spark: SparkSession, tables_dir: str, cap: int) -> DataFrame:
    return S.capped_summary(facts(spark, tables_dir), cap)


def workload_summary_cap50(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole-log summary with a cap of 50 names."""
    return _whole_log(spark, tables_dir, cap=50)


def first_seen_order(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """The whole-log summary with each row's slot in listing order."""
    out = S.capped_summary(facts(spark, tables_dir), cap, with_slot=True)
    return out.select("slot", *SUMMARY_COLUMNS)


def instance_summary(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Each server's own summary over the whole log; servers whose log holds
    no completion still get both reserved rows."""
    log = read_statement_log(spark, tables_dir)
    servers = log.select("instance_id").distinct()
    return S.capped_summary(facts(spark, tables_dir), cap, ["instance_id"], servers)


def reserved_rows(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per server, its two reserved summary rows."""
    return instance_summary(spark, tables_dir, cap).where(F.col("workload").isin(*RESERVED))


def top_workloads_by_duration(
    spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP, top: int = 10
) -> DataFrame:
    """Per server, the ``top`` summary rows with the most statement time."""
    summary = instance_summary(spark, tables_dir, cap)
    order = Window.partitionBy("instance_id").orderBy(F.desc("sum_duration_us"), F.asc("workload"))
    return (
        summary.withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= top)
        .select("instance_id", "rank", "workload", "sum_duration_us", "count_queries")
    )


def fleet_summary(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Every server's summary for each load of the component, counters and
    cap restarting at each load; epochs without completions get zero rows.
    It is published as the table ``fleet_summary``."""
    path = work_dir(spark, "published") + "/summary"
    return publish_summary(_per_load(spark, tables_dir, cap), "fleet_summary", path, FLEET_SCOPE)


def _per_load(spark: SparkSession, tables_dir: str, cap: int) -> DataFrame:
    f, b, _ = fleet_facts(spark, tables_dir)
    return S.capped_summary(f, cap, FLEET_SCOPE, b.select(*FLEET_SCOPE))


def fleet_summary_cap50(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-server, per-load summary with a cap of 50 names per epoch."""
    return _per_load(spark, tables_dir, cap=50)


def fleet_first_seen_order(
    spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Per-epoch summaries with each row's slot in its own table's order."""
    f, b, _ = fleet_facts(spark, tables_dir)
    out = S.capped_summary(f, cap, FLEET_SCOPE, b.select(*FLEET_SCOPE), with_slot=True)
    return out.select(*FLEET_SCOPE, "slot", *SUMMARY_COLUMNS)


def daily_instance_summary(
    spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Per server and UTC day of end_ts, the summary as if counters restarted
    at midnight; completions without an end time form the day NULL."""
    f = facts(spark, tables_dir).withColumn("day", F.to_date("end_ts"))
    return S.capped_summary(f, cap, ["instance_id", "day"])


# --- readings of a summary -------------------------------------------------------------


def count_workloads(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Number of rows of the whole-log summary, reserved rows included."""
    return S.count_summary_rows(_whole_log(spark, tables_dir, cap))


def fleet_count_workloads(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Number of summary rows per server and epoch."""
    return S.count_summary_rows(_per_load(spark, tables_dir, cap), FLEET_SCOPE)


def summary_grand_totals(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Grand totals of the whole-log summary, reconciled against the totals of
    all completions; the job fails if the cap lost or invented any load.

    The completion totals are summed from the checkpointed per-name totals
    (which partition the completions), so the log is scanned once.  Both
    sides are summed in one aggregate over the union of the summary rows and
    the per-name totals, tagged by side, so the check needs no join.
    """
    totals = materialize(S.workload_totals(facts(spark, tables_dir)))
    summary = S.summary_from_totals(totals, cap)
    both = summary.select(F.lit(1).alias("_side"), *COUNTERS).unionByName(
        totals.select(F.lit(2).alias("_side"), *COUNTERS)
    )
    zero = F.lit(0).cast("bigint")
    aggs = [F.count_if(F.col("_side") == 1).alias("summary_rows")]
    for c in COUNTERS:
        aggs.append(F.coalesce(F.sum(F.when(F.col("_side") == 1, F.col(c))), zero).alias(c))
        aggs.append(F.coalesce(F.sum(F.when(F.col("_side") == 2, F.col(c))), zero).alias(f"_log_{c}"))
    mismatch = F.lit(False)
    for c in COUNTERS:
        mismatch = mismatch | (F.col(c) != F.col(f"_log_{c}"))
    return both.agg(*aggs).select(
        F.col("summary_rows").cast("bigint").alias("summary_rows"),
        *[
            F.when(mismatch, F.raise_error(F.lit("summary totals differ from completion totals")))
            .otherwise(F.col(c))
            .cast("bigint")
            .alias(c)
            for c in COUNTERS
        ],
    )


def simple_lower(column: str) -> F.Column:
    """Lower case letter by letter.  ``lower`` makes two characters of a dotted
    capital I, and a capital sigma depends on what follows it."""
    return F.lower(F.translate(column, "\u0130\u03a3", "i\u03c3"))


def lookup_workload(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Answer workload lookups against the whole-log summary: byte-exact, or
    after lower-casing both sides when the lookup ignores case."""
    summary = broadcast_if_small(_whole_log(spark, tables_dir, cap), known_max_rows=cap + 2)
    lookups = read_lookups(spark, tables_dir)
    exact = lookups.where(~F.col("ignore_case")).join(summary, on="workload", how="inner")
    keyed = summary.withColumn("_folded", simple_lower("workload"))
    folded = (
        lookups.where(F.col("ignore_case"))
        .select("lookup_id", simple_lower("workload").alias("_folded"))
        .join(keyed, on="_folded", how="inner")
    )
    cols = ["lookup_id", *SUMMARY_COLUMNS]
    return exact.select(*cols).unionByName(folded.select(*cols))


def displayed_summary(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """The whole-log summary as the server's table displays it: rows in slot
    order, the name cut to the 50-character column, and counters as unsigned
    64-bit values (a negative total duration shows wrapped around 2^64).
    ``truncated`` marks names that do not fit the column."""
    out = S.capped_summary(facts(spark, tables_dir), cap, with_slot=True)
    wrap = F.lit(str(2**64)).cast("decimal(20,0)")

    def unsigned(c: str) -> F.Column:
        v = F.col(c).cast("decimal(20,0)")
        return F.when(v < 0, v + wrap).otherwise(v).cast("decimal(20,0)").alias(c.upper())

    return out.select(
        "slot",
        F.substring("workload", 1, DISPLAY_WIDTH).alias("WORKLOAD"),
        *[unsigned(c) for c in COUNTERS],
        (F.length("workload") > DISPLAY_WIDTH).alias("truncated"),
    ).orderBy("slot")

