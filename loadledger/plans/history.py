"""Jobs that replay the summary between statements and at recorded reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.operators import history as H
from loadledger.operators.epochs import assign_epochs
from loadledger.plans.common import FLEET_SCOPE, facts, fleet_facts
from loadledger.schema import COUNTERS, DEFAULT_CAP
from loadledger.sources.tables import read_reads

FACT_COLUMNS = ["instance_id", "seq", "workload", "rows_examined", "rows_sent", "rows_affected", "duration_us"]


def running_totals(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Whole-log scope: each completion's summary-row counters just after it,
    completions ordered by seq, ties by instance_id."""
    charged = H.charge_completions(facts(spark, tables_dir).select(*FACT_COLUMNS), cap)
    return H.running_totals(charged, [], order=("seq", "instance_id")).select(
        "instance_id", "seq", "workload", *COUNTERS
    )


def instance_running_totals(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per server: each completion's summary-row counters just after it."""
    charged = H.charge_completions(facts(spark, tables_dir).select(*FACT_COLUMNS), cap, ["instance_id"])
    return H.running_totals(charged, ["instance_id"], order=("seq",)).select(
        "instance_id", "seq", "workload", *COUNTERS
    )


def fleet_running_totals(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per server and load: counters just after each completion, restarting
    at every load."""
    f, _, _ = fleet_facts(spark, tables_dir)
    charged = H.charge_completions(f.select(*FACT_COLUMNS, "epoch"), cap, FLEET_SCOPE)
    return H.running_totals(charged, FLEET_SCOPE, order=("seq",)).select(
        "instance_id", "epoch", "seq", "workload", *COUNTERS
    )


def summary_as_of(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """The whole-log summary at each distinct recorded read point, counting
    completions strictly before it."""
    charged = H.charge_completions(facts(spark, tables_dir).select(*FACT_COLUMNS), cap)
    cuts = read_reads(spark, tables_dir).select("cut_seq").distinct()
    return H.summaries_as_of(charged, cuts)


def snapshot_deltas(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Growth of each whole-log summary row between successive read points."""
    return H.snapshot_deltas(summary_as_of(spark, tables_dir, cap))


def dashboard_read_results(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """What each recorded dashboard read returned: the summary of the load
    its cut falls in, over that server's completions from the load up to the
    cut.  Reads whose cut lies in no load return nothing."""
    f, b, n = fleet_facts(spark, tables_dir)
    charged = H.charge_completions(f.select(*FACT_COLUMNS, "epoch"), cap, FLEET_SCOPE)
    reads = assign_epochs(
        read_reads(spark, tables_dir).select("read_id", "instance_id", F.col("cut_seq").alias("seq")),
        b,
        bounds_rows=n,
    ).withColumnRenamed("seq", "cut_seq")
    snapshots = H.summaries_as_of(charged, reads.select(*FLEET_SCOPE, "cut_seq"), FLEET_SCOPE)
    return reads.join(snapshots, on=[*FLEET_SCOPE, "cut_seq"], how="inner").select(
        "read_id", "epoch", "workload", *COUNTERS
    )


