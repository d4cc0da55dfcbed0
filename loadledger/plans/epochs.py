"""Jobs about loads of the accounting component on each server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.operators import summary as S
from loadledger.operators.epochs import assign_epochs as assign, outside_epochs
from loadledger.operators.statements import completed_statements
from loadledger.plans.common import FLEET_SCOPE, bounds, fleet_facts
from loadledger.schema import DEFAULT_CAP, OVERFLOW, RESERVED
from loadledger.session import materialize
from loadledger.sources.tables import read_statement_log


def assign_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct log event (any kind) that ran under a load, with the
    number of that load on its server."""
    events = read_statement_log(spark, tables_dir).select("instance_id", "seq").distinct()
    b, n = bounds(spark, tables_dir)
    return assign(events, b, bounds_rows=n).select("instance_id", "seq", "epoch")


def epoch_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load with where it began and ended and how many completions it
    holds (0 for a load without any)."""
    b, n = bounds(spark, tables_dir)
    comp = completed_statements(read_statement_log(spark, tables_dir)).select("instance_id", "seq")
    counts = assign(comp, b, bounds_rows=n).groupBy("instance_id", "epoch").agg(
        F.count(F.lit(1)).alias("completions")
    )
    return b.join(counts, on=["instance_id", "epoch"], how="left").select(
        "instance_id",
        "epoch",
        "load_seq",
        "end_seq",
        "end_action",
        F.coalesce("completions", F.lit(0).cast("bigint")).alias("completions"),
    )


def statements_outside_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, the completions no summary counts because the component
    was not loaded when they ran."""
    comp = completed_statements(read_statement_log(spark, tables_dir)).select("instance_id", "seq")
    b, n = bounds(spark, tables_dir)
    return (
        outside_epochs(comp, b, bounds_rows=n)
        .groupBy("instance_id")
        .agg(
            F.count(F.lit(1)).alias("outside_completions"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def overflow_pressure(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per epoch, how full the name cap is and how much traffic already lands
    in overflow; epochs without completions give zeros."""
    f, b, _ = fleet_facts(spark, tables_dir)
    totals = materialize(S.workload_totals(f, FLEET_SCOPE))
    admitted = S.admit_workloads(totals, cap, FLEET_SCOPE).select(*FLEET_SCOPE, "workload", "admit_rank")
    labeled = totals.join(admitted, on=[*FLEET_SCOPE, "workload"], how="left")
    name = F.col("workload")
    named = ~name.isin(*RESERVED)
    to_overflow = (name == OVERFLOW) | (named & F.col("admit_rank").isNull())
    zero = F.lit(0).cast("bigint")
    per_epoch = labeled.groupBy(*FLEET_SCOPE).agg(
        F.count_if(named).cast("bigint").alias("distinct_names"),
        F.sum(F.when(to_overflow, F.col("count_queries")).otherwise(zero)).alias("overflow_queries"),
        F.sum("count_queries").alias("total_queries"),
    )
    return b.select(*FLEET_SCOPE).join(per_epoch, on=FLEET_SCOPE, how="left").select(
        *FLEET_SCOPE,
        F.coalesce("distinct_names", zero).alias("distinct_names"),
        F.least(F.coalesce("distinct_names", zero), F.lit(cap).cast("bigint")).alias("admitted_names"),
        F.coalesce("overflow_queries", zero).alias("overflow_queries"),
        F.coalesce("total_queries", zero).alias("total_queries"),
    )
