"""The summary as it stood between statements: running totals and readings
at recorded cut points.

Both build on *charged* completions: each completion labelled with the summary
row it adds to (its workload if admitted or reserved, else overflow).  A
name's admission depends only on its first appearance, so the label computed
from the whole scope is also the label at any earlier point: the names seen
before a cut are a prefix of the scope's admission order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.search import entry_at_or_before, search_steps, sorted_entries
from loadledger.operators.joins import broadcast_if_small, join_null_safe, with_scope_key
from loadledger.operators.summary import admit_workloads, workload_totals
from loadledger.schema import COUNTERS, DEFAULT_CAP, MEASURES, OVERFLOW, RESERVED, UNSPECIFIED
from loadledger.session import materialize, materialize_table

# A running total is split into ranges of seq values, so that a hot summary row
# (overflow, unspecified, a dominant workload) is summed by many tasks instead of
# one holding all its statements.  Ranges start this wide ...
RUNNING_RANGE_WIDTH = 1 << 16
# ... and are cut until each holds about this many completions, however many
# servers share the seq values.
RUNNING_RANGE_ROWS = 1 << 18


def _with_ranges(charged: DataFrame, width: int, rows: int) -> DataFrame:
    """Add ``_range``, the seq at which the completion's range starts."""
    wide = charged.withColumn("_wide", F.expr(f"seq div {int(width)}"))
    counts = wide.groupBy("_wide").agg(F.count(F.lit(1)).alias("n"))
    step = F.greatest(F.floor(F.lit(width) / F.ceil(F.col("n") / rows)).cast("bigint"), F.lit(1).cast("bigint"))
    steps = materialize(counts.select("_wide", step.alias("_step")))
    start = F.expr(f"_wide * {int(width)} + ((seq - _wide * {int(width)}) div _step) * _step")
    return wide.join(broadcast_if_small(steps), "_wide").withColumn("_range", start).drop("_wide", "_step")


def charge_completions(
    facts: DataFrame, cap: int = DEFAULT_CAP, scope: Sequence[str] | None = None
) -> DataFrame:
    """Label every completion with the summary row it is charged to, in place
    of its workload.  ``facts`` is written out first because it is read twice:
    for the per-name totals that decide admission and for the labelling."""
    scope = list(scope or [])
    facts = materialize_table(facts, "charged-facts")
    totals = workload_totals(facts, scope)
    admitted = materialize(admit_workloads(totals, cap, scope).select(*scope, "workload", "admit_rank"))
    side = broadcast_if_small(admitted, known_max_rows=None if scope else cap)
    name = F.col("workload")
    row = (
        F.when(name.isin(*RESERVED), name)
        .when(F.col("admit_rank").isNotNull(), name)
        .otherwise(F.lit(OVERFLOW))
    )
    joined = join_null_safe(facts, side, [*scope, "workload"], "left")
    return joined.withColumn("workload", row).drop("admit_rank")


def running_totals(
    charged: DataFrame,
    scope: Sequence[str] | None = None,
    order: Sequence[str] = ("seq", "instance_id"),
    range_width: int = RUNNING_RANGE_WIDTH,
    range_rows: int = RUNNING_RANGE_ROWS,
) -> DataFrame:
    """For each charged completion, its summary row's five counters just after
    it, ordered by ``order`` within (scope, row).

    Two passes keep every task bounded: totals per (row, seq range) give each
    range its offset (a window over ranges, not statements), and the running
    sum inside a range is a window partitioned by (row, range).
    """
    scope = list(scope or [])
    keys = [*scope, "workload"]
    c = _with_ranges(charged, range_width, range_rows)
    per_range = c.groupBy(*keys, "_range").agg(
        F.count(F.lit(1)).alias("_r_count"), *[F.sum(m).alias(f"_r_{m}") for m in MEASURES]
    )
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    offsets = per_range.select(
        *keys,
        "_range",
        F.coalesce(F.sum("_r_count").over(before), zero).alias("_o_count"),
        *[F.coalesce(F.sum(f"_r_{m}").over(before), zero).alias(f"_o_{m}") for m in MEASURES],
    )
    joined = join_null_safe(c, offsets, [*keys, "_range"], "inner")
    upto = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    others = [x for x in ("instance_id", "seq") if x not in keys]
    return joined.select(
        *scope,
        *others,
        "workload",
        (F.col("_o_count") + F.count(F.lit(1)).over(upto)).alias("count_queries"),
        *[
            (F.col(f"_o_{m}") + F.sum(m).over(upto)).alias(c_name)
            for m, c_name in zip(MEASURES, COUNTERS[1:])
        ],
    )


def summaries_as_of(
    charged: DataFrame, cuts: DataFrame, scope: Sequence[str] | None = None
) -> DataFrame:
    """The capped summary of each scope as a reader saw it at each cut: the
    completions with seq strictly below the cut, both reserved rows always
    present, names not yet seen absent.

    ``cuts`` holds the scope columns and ``cut_seq``.  Instead of filtering
    the log once per cut, each completion is assigned to the first cut that
    sees it (a range join on binned seq values), totals are taken per (row,
    cut), and a running sum over the cuts of each row yields every snapshot.
    Output: scope columns, cut_seq, workload and the five counters.
    """
    user_scope = list(scope or [])
    charged, sc = with_scope_key(charged, user_scope)
    cuts, _ = with_scope_key(cuts, user_scope)
    by_cut = Window.partitionBy(*sc).orderBy("cut_seq")
    intervals = materialize(
        cuts.select(*sc, "cut_seq")
        .distinct()
        .select(
            *sc,
            "cut_seq",
            F.row_number().over(by_cut).cast("bigint").alias("k"),
            F.lag("cut_seq").over(by_cut).alias("lo"),
        )
    )
    per_scope = intervals.groupBy(*sc).agg(
        F.min("cut_seq").alias("_first_cut"),
        F.max("cut_seq").alias("_last_cut"),
        F.max("k").alias("_n_cuts"),
    ).withColumn(
        "_width",
        F.greatest(
            F.lit(1).cast("bigint"),
            F.expr("(_last_cut - _first_cut) div (4 * _n_cuts) + 1"),
        ),
    )
    # Both small sides have counted bounds: one row per scope, and at most
    # about six bins per cut given the bin width above.  The whole log is a
    # single scope, so its per-scope row is always broadcast and the join on
    # the constant scope key never becomes a shuffle into one task.
    sizes = intervals.agg(
        F.count(F.lit(1)).alias("cuts"), F.count_distinct(*sc).alias("scopes")
    ).first()
    n_cuts = sizes.cuts
    per_scope = broadcast_if_small(per_scope, known_max_rows=sizes.scopes)
    visible = charged.join(per_scope, on=sc, how="inner").where(F.col("seq") < F.col("_last_cut"))
    early = visible.where(F.col("seq") < F.col("_first_cut")).withColumn("k", F.lit(1).cast("bigint"))
    # One row per (scope, bin) listing the intervals [lo, cut) that overlap
    # the bin, sorted by lo; a completion binary-searches the row of its bin,
    # so cuts crowded into one bin are not each paired with it.
    bins = (
        intervals.where(F.col("k") >= 2)
        .join(per_scope.select(*sc, "_width"), on=sc)
        .select(
            *sc,
            F.struct("lo", F.col("cut_seq").alias("hi"), "k").alias("_interval"),
            F.explode(
                F.sequence(
                    F.expr("lo div _width"), F.expr("(cut_seq - 1) div _width")
                )
            ).alias("_bin"),
        )
        .groupBy(*sc, "_bin")
        .agg(sorted_entries(F.col("_interval")).alias("_intervals"))
        .withColumn("_steps", search_steps("_intervals"))
    )
    seq = F.col("seq")
    found = entry_at_or_before("_intervals", "lo", seq, "_steps")
    later = (
        visible.where(seq >= F.col("_first_cut"))
        .withColumn("_bin", F.expr("seq div _width"))
        .join(broadcast_if_small(bins, known_max_rows=6 * n_cuts + 2), on=[*sc, "_bin"], how="inner")
        .withColumn("_found", found)
        .where(seq < F.col("_found")["hi"])
        .withColumn("k", F.col("_found")["k"])
    )
    assigned = early.unionByName(later.select(*early.columns))
    per_cut = assigned.groupBy(*sc, "workload", "k").agg(
        F.count(F.lit(1)).alias("_d_count"), *[F.sum(m).alias(f"_d_{m}") for m in MEASURES]
    )
    per_cut = materialize(per_cut)
    first_k = per_cut.groupBy(*sc, "workload").agg(F.min("k").alias("_k0"))
    reserved = per_scope.select(
        *sc,
        F.explode(F.array(F.lit(UNSPECIFIED), F.lit(OVERFLOW))).alias("workload"),
        F.lit(1).cast("bigint").alias("_k0"),
    )
    names = first_k.unionByName(reserved).groupBy(*sc, "workload").agg(F.min("_k0").alias("_k0"))
    grid = names.join(per_scope.select(*sc, "_n_cuts"), on=sc).select(
        *sc, "workload", F.explode(F.sequence("_k0", "_n_cuts")).alias("k")
    )
    dense = grid.join(per_cut, on=[*sc, "workload", "k"], how="left")
    upto = (
        Window.partitionBy(*sc, "workload")
        .orderBy("k")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    zero = F.lit(0).cast("bigint")
    running = dense.select(
        *sc,
        "workload",
        "k",
        F.sum(F.coalesce("_d_count", zero)).over(upto).alias("count_queries"),
        *[
            F.sum(F.coalesce(f"_d_{m}", zero)).over(upto).alias(c)
            for m, c in zip(MEASURES, COUNTERS[1:])
        ],
    )
    out = running.join(intervals.select(*sc, "k", "cut_seq"), on=[*sc, "k"])
    return out.select(*user_scope, "cut_seq", "workload", *COUNTERS)


def snapshot_deltas(snapshots: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Growth of each snapshot row's counters since the same row in the
    scope's previous snapshot; a row absent there counts from zero.

    A row present at one cut is present at every later cut, so the previous
    row of the same name is the one at the previous cut, if any.
    """
    scope = list(scope or [])
    prev = Window.partitionBy(*scope, "workload").orderBy("cut_seq")
    names = {
        "count_queries": "delta_count_queries",
        "sum_rows_examined": "delta_rows_examined",
        "sum_rows_sent": "delta_rows_sent",
        "sum_rows_affected": "delta_rows_affected",
        "sum_duration_us": "delta_duration_us",
    }
    return snapshots.select(
        *scope,
        "cut_seq",
        "workload",
        *[(F.col(c) - F.lag(c, 1, 0).over(prev)).alias(d) for c, d in names.items()],
    )
