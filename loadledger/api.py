"""The accounting operators on DataFrames, for users who hold a statement log
rather than a tables folder.

``log`` is a statement log with the declared columns (see
``loadledger.schema.STATEMENT_LOG_SCHEMA``); ``scope`` lists extra grouping
columns: empty for the whole log, ``["instance_id"]`` per server, or
``["instance_id", "epoch"]`` per load of the component (see
:func:`assign_epochs`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.operators import history as H
from loadledger.operators import summary as S
from loadledger.operators.epochs import assign_epochs as _assign, epoch_bounds
from loadledger.operators.incremental import absorb
from loadledger.operators.statements import (
    completed_statements,
    default_workload,
    measured_statements,
    statement_comments,
    statement_durations,
    statement_row_counts,
    tag_statements,
)
from loadledger.schema import COUNTERS, DEFAULT_CAP, RESERVED, SUMMARY_COLUMNS
from loadledger.sources.catalog import publish_summary, scan_summary, withdraw_summary
from loadledger.sources.tables import read_log, write_log

workload_totals = S.workload_totals
admit_workloads = S.admit_workloads
merge_totals = S.merge_totals
snapshot_deltas = H.snapshot_deltas


def _facts(log: DataFrame, scope: Sequence[str], deduplicated: bool) -> DataFrame:
    return measured_statements(log, deduplicated, keep=[c for c in scope if c != "instance_id"])


def with_reserved_rows(totals: DataFrame, scope: Sequence[str] | None = None, scopes: DataFrame | None = None) -> DataFrame:
    """``totals`` (summary columns per scope and name) with both reserved rows
    guaranteed in every scope, at zero when unused."""
    scope = list(scope or [])
    scope_rows = scopes if scopes is not None else (
        totals.select(*scope).distinct() if scope else totals.sparkSession.range(1)
    )
    seeds = S.reserved_seed_rows(scope_rows, scope).drop("slot")
    both = totals.select(*scope, *SUMMARY_COLUMNS).unionByName(seeds)
    return both.groupBy(*scope, "workload").agg(*[F.sum(c).alias(c) for c in COUNTERS])


def workload_summary(
    log: DataFrame,
    max_workloads: int = DEFAULT_CAP,
    scope: Sequence[str] | None = None,
    deduplicated: bool = False,
) -> DataFrame:
    """The capped summary of a statement log per scope."""
    scope = list(scope or [])
    return S.capped_summary(_facts(log, scope, deduplicated), max_workloads, scope)


def assign_epochs(log: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """The log's events inside a load of the component, with its number."""
    return _assign(log, epoch_bounds(lifecycle))


def fleet_summary(
    log: DataFrame, lifecycle: DataFrame | None = None, max_workloads: int = DEFAULT_CAP
) -> DataFrame:
    """Every server's summary, per load when ``lifecycle`` markers are given
    (empty loads included), else per server over the whole log."""
    if lifecycle is None:
        servers = log.select("instance_id").distinct()
        return S.capped_summary(measured_statements(log), max_workloads, ["instance_id"], servers)
    bounds = epoch_bounds(lifecycle)
    f = _assign(measured_statements(log), bounds)
    scope = ["instance_id", "epoch"]
    return S.capped_summary(f, max_workloads, scope, bounds.select(*scope))


def count_workloads(summary: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Number of summary rows per scope, reserved rows included."""
    return S.count_summary_rows(summary, scope)


def first_seen_order(
    log: DataFrame, max_workloads: int = DEFAULT_CAP, scope: Sequence[str] | None = None
) -> DataFrame:
    """The summary with ``slot``: 0 unspecified, 1 overflow, then admitted
    names in order of first appearance, the order the server lists them."""
    scope = list(scope or [])
    return S.capped_summary(_facts(log, scope, False), max_workloads, scope, with_slot=True)


def fold_overflow(totals: DataFrame, admitted: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Capped totals: admitted names keep their row, every other name's load
    goes to overflow; no zero rows are added."""
    scope = list(scope or [])
    folded = S.fold_overflow(totals, admitted, scope)
    return folded.groupBy(*scope, "workload").agg(*[F.sum(c).alias(c) for c in COUNTERS])


def running_totals(
    log: DataFrame, max_workloads: int = DEFAULT_CAP, scope: Sequence[str] | None = None
) -> DataFrame:
    """For each completion, its summary row's counters just after it."""
    scope = list(scope or [])
    f = _facts(log, scope, False).drop("end_ts")
    charged = H.charge_completions(f, max_workloads, scope)
    order = ("seq", "instance_id") if "instance_id" not in scope else ("seq",)
    return H.running_totals(charged, scope, order=order)


def summary_as_of(
    log: DataFrame, cuts: DataFrame, max_workloads: int = DEFAULT_CAP, scope: Sequence[str] | None = None
) -> DataFrame:
    """The summary a reader saw at each ``cut_seq`` of ``cuts`` (which also
    holds the scope columns): completions with seq strictly below the cut."""
    scope = list(scope or [])
    f = _facts(log, scope, False).drop("end_ts")
    charged = H.charge_completions(f, max_workloads, scope)
    return H.summaries_as_of(charged, cuts, scope)


def lookup_workload(
    summary: DataFrame,
    name: str,
    columns: Sequence[str] | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """The summary rows of one workload: byte-exact, or equal after
    lower-casing both sides when ``ignore_case``; ``columns`` picks the
    counters to return (default: all)."""
    cond = (
        F.lower(F.col("workload")) == F.lower(F.lit(name)) if ignore_case else F.col("workload") == F.lit(name)
    )
    keep = [c for c in summary.columns if c not in SUMMARY_COLUMNS]
    return summary.where(cond).select(*keep, "workload", *(columns or COUNTERS))


__all__ = [
    "RESERVED",
    "absorb",
    "admit_workloads",
    "assign_epochs",
    "completed_statements",
    "count_workloads",
    "default_workload",
    "first_seen_order",
    "fleet_summary",
    "fold_overflow",
    "lookup_workload",
    "measured_statements",
    "merge_totals",
    "publish_summary",
    "read_log",
    "running_totals",
    "scan_summary",
    "snapshot_deltas",
    "statement_comments",
    "statement_durations",
    "statement_row_counts",
    "summary_as_of",
    "tag_statements",
    "with_reserved_rows",
    "withdraw_summary",
    "workload_summary",
    "workload_totals",
    "write_log",
]
