"""From measured completions to the capped workload summary.

The summary of a *scope* (the whole log, one server, one load of the
component on one server, ...) has one row per admitted workload name plus the
two reserved rows.  Names are admitted in order of their first sequence
number (ties by name in binary order) until the cap is reached; the load of
every later name is folded into the overflow row.  Because a name's fate only
depends on its first appearance, ranking the uncapped per-name totals by
``first_seq`` gives exactly the table that sequential processing would build.

Plan shape, per scope:

1. ``workload_totals``: partial and final hash aggregate by (scope, name).
   Hot names (the reserved rows, a dominant workload) are absorbed by the
   map-side partial aggregate, so no task sees more than one row per name and
   map partition.
2. ``admit_workloads``: for the whole log, a top-N that keeps at most
   ``cap`` names per map partition.  Per scope, a two-level top-N: names are
   first ranked within (scope, hash bucket of the name) and only the first
   ``cap`` of each bucket survive; the final rank within the scope then sees
   at most ``buckets * cap`` rows, however many names a scope holds.
3. ``fold_overflow``: totals left-joined to the admitted names (broadcast when
   the admitted set is bounded by the cap), relabelled, and re-aggregated
   together with zero seed rows for the reserved names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.measures import checked_sum
from loadledger.operators.joins import GLOBAL_KEY, broadcast_if_small, join_null_safe, with_scope_key
from loadledger.schema import COUNTERS, DEFAULT_CAP, MEASURES, OVERFLOW, RESERVED, UNSPECIFIED
from loadledger.session import materialize

# Hash buckets of the first ranking level in admit_workloads.
ADMIT_BUCKETS = 16


def _scope(scope: Sequence[str] | None) -> list[str]:
    return list(scope or [])


def workload_totals(facts: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Uncapped totals per (scope, workload): count_queries, the four sums and
    first_seq, the smallest seq among the name's completions."""
    scope = _scope(scope)
    return facts.groupBy(*scope, "workload").agg(
        F.count(F.lit(1)).alias("count_queries"),
        *[checked_sum(m, c) for m, c in zip(MEASURES, COUNTERS[1:])],
        F.min("seq").alias("first_seq"),
    )


def merge_totals(partials: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Merge uncapped totals of disjoint log slices: counts and sums add, the
    first seq is the smallest.  The result does not depend on the slicing."""
    scope = _scope(scope)
    return partials.groupBy(*scope, "workload").agg(
        *[checked_sum(c, c) for c in COUNTERS],
        F.min("first_seq").alias("first_seq"),
    )


def admit_workloads(
    totals: DataFrame,
    cap: int | Column = DEFAULT_CAP,
    scope: Sequence[str] | None = None,
    buckets: int = ADMIT_BUCKETS,
) -> DataFrame:
    """The first ``cap`` non-reserved names of each scope by (first_seq, name):
    scope columns, workload, first_seq and admit_rank (1 for the first seen).

    ``cap`` may be a column of ``totals`` to give each scope its own limit.
    """
    scope = _scope(scope)
    order = [F.col("first_seq"), F.col("workload")]
    if not scope and not isinstance(cap, Column):
        # Whole log, fixed cap: a top-N keeps at most ``cap`` rows per map
        # partition and merges those, so no name is shuffled for a sort.
        first = (
            totals.where(~F.col("workload").isin(*RESERVED))
            .select("workload", "first_seq")
            .orderBy(*order)
            .limit(int(cap))
        )
        return first.withColumn(
            "admit_rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")
        )
    limit = cap if isinstance(cap, Column) else F.lit(cap)
    candidates = totals.where(~F.col("workload").isin(*RESERVED)).select(
        *scope, "workload", "first_seq", limit.alias("_limit")
    )
    if buckets > 1:
        bucketed = candidates.withColumn("_bucket", F.pmod(F.xxhash64("workload"), F.lit(buckets)))
        local = Window.partitionBy(*scope, "_bucket").orderBy(*order)
        candidates = (
            bucketed.withColumn("_local_rank", F.row_number().over(local))
            .where(F.col("_local_rank") <= F.col("_limit"))
            .drop("_bucket", "_local_rank")
        )
    ranking = Window.partitionBy(*scope).orderBy(*order) if scope else Window.orderBy(*order)
    return (
        candidates.withColumn("admit_rank", F.row_number().over(ranking).cast("bigint"))
        .where(F.col("admit_rank") <= F.col("_limit"))
        .drop("_limit")
    )


def reserved_seed_rows(scopes: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Zero rows for both reserved names in every scope of ``scopes``."""
    scope = _scope(scope)
    zero = F.lit(0).cast("bigint")
    return scopes.select(
        *scope,
        F.explode(F.array(F.lit(UNSPECIFIED), F.lit(OVERFLOW))).alias("workload"),
    ).select(
        *scope,
        "workload",
        *[zero.alias(c) for c in COUNTERS],
        F.when(F.col("workload") == UNSPECIFIED, 0).otherwise(1).cast("bigint").alias("slot"),
    )


def fold_overflow(
    totals: DataFrame,
    admitted: DataFrame,
    scope: Sequence[str] | None = None,
    admitted_max_rows: int | None = None,
) -> DataFrame:
    """Relabel uncapped totals: admitted and reserved names keep their row,
    every other name's load goes to the overflow row.  Returns one row per
    (scope, row name) with the five counters and ``slot``, the row's position
    in the table's listing order (0 unspecified, 1 overflow, then 2, 3, ...
    for admitted names in admission order).  No zero rows are added."""
    scope = _scope(scope)
    keys = [*scope, "workload"]
    side = broadcast_if_small(
        admitted.select(*keys, "admit_rank"), known_max_rows=admitted_max_rows
    ) if admitted_max_rows is not None else admitted.select(*keys, "admit_rank")
    joined = join_null_safe(totals, side, keys, "left")
    name = F.col("workload")
    row = (
        F.when(name.isin(*RESERVED), name)
        .when(F.col("admit_rank").isNotNull(), name)
        .otherwise(F.lit(OVERFLOW))
    )
    slot = (
        F.when(name == UNSPECIFIED, F.lit(0))
        .when(name == OVERFLOW, F.lit(1))
        .when(F.col("admit_rank").isNotNull(), F.col("admit_rank") + 1)
        .otherwise(F.lit(1))
        .cast("bigint")
    )
    return joined.select(*scope, row.alias("workload"), *COUNTERS, slot.alias("slot"))


def _collapse(rows: DataFrame, scope: list[str]) -> DataFrame:
    return rows.groupBy(*scope, "workload").agg(
        *[checked_sum(c, c) for c in COUNTERS], F.min("slot").alias("slot")
    )


def capped_summary(
    facts: DataFrame,
    cap: int = DEFAULT_CAP,
    scope: Sequence[str] | None = None,
    scopes: DataFrame | None = None,
    with_slot: bool = False,
) -> DataFrame:
    """The summary with ``cap`` per scope from measured completions.

    ``facts`` holds the scope columns, workload, seq and the four measures
    (see ``measured_statements``).  Every scope in ``scopes`` (default: the
    scopes present in ``facts``) gets both reserved rows, at zero if unused.
    Columns: scope, then workload and the five counters, then ``slot`` when
    ``with_slot``.
    """
    scope = _scope(scope)
    totals = materialize(workload_totals(facts, scope))
    return summary_from_totals(totals, cap, scope, scopes, with_slot)


def summary_from_totals(
    totals: DataFrame,
    cap: int = DEFAULT_CAP,
    scope: Sequence[str] | None = None,
    scopes: DataFrame | None = None,
    with_slot: bool = False,
) -> DataFrame:
    """As :func:`capped_summary`, from uncapped per-name totals."""
    scope = _scope(scope)
    admitted = admit_workloads(totals, cap, scope)
    folded = fold_overflow(
        totals, admitted, scope, admitted_max_rows=None if scope else cap
    )
    if scope:
        scope_rows = scopes if scopes is not None else totals.select(*scope).distinct()
        seeds = reserved_seed_rows(scope_rows.select(*scope).distinct(), scope)
    else:
        seeds = reserved_seed_rows(totals.sparkSession.range(1), [])
    out = _collapse(folded.unionByName(seeds), scope)
    cols = [*scope, "workload", *COUNTERS] + (["slot"] if with_slot else [])
    return out.select(*cols)


def scoped_summary_global(facts: DataFrame, cap: int = DEFAULT_CAP, with_slot: bool = False) -> DataFrame:
    """The whole-log summary (all servers as one scope)."""
    return capped_summary(facts, cap, [], None, with_slot)


def count_summary_rows(summary: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Number of summary rows per scope, reserved rows included."""
    scope = _scope(scope)
    if not scope:
        return summary.agg(F.count(F.lit(1)).alias("workloads"))
    return summary.groupBy(*scope).agg(F.count(F.lit(1)).alias("workloads"))


def name_rollup(totals: DataFrame) -> DataFrame:
    """Load along the parts of workload names, which / : . and \\ separate.

    ``totals`` has one row for each name.  Each beginning of a name that a
    separator follows, and the name itself, is a row: prefix, parent (the next
    shorter one), names (how many have the prefix), own_queries (completions of
    the name that equals it) and the five counters of all names with the prefix.
    """
    parts = F.split("workload", r"[/:.\\]", -1)
    # Separators are one character each, so joining parts by any gives the right length.
    upto = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.substring("workload", F.lit(1), F.length(F.array_join(F.slice(parts, 1, n), "/"))))
    prefixes = totals.select("*", F.filter(upto, lambda p: p != "").alias("prefixes"))
    rows = prefixes.select("workload", "prefixes", *COUNTERS, F.posexplode("prefixes").alias("at", "prefix"))
    parent = F.when(F.col("at") > 0, F.get("prefixes", F.col("at") - 1)).alias("parent")
    own = F.when(F.col("prefix") == F.col("workload"), F.col("count_queries")).otherwise(F.lit(0).cast("bigint"))
    return rows.select("prefix", parent, own.alias("own"), *COUNTERS).groupBy("prefix", "parent").agg(
        F.count(F.lit(1)).alias("names"), checked_sum("own", "own_queries"), *[checked_sum(c, c) for c in COUNTERS]
    )


__all__ = [
    "GLOBAL_KEY",
    "admit_workloads",
    "capped_summary",
    "count_summary_rows",
    "fold_overflow",
    "merge_totals",
    "name_rollup",
    "reserved_seed_rows",
    "summary_from_totals",
    "with_scope_key",
    "workload_totals",
]
