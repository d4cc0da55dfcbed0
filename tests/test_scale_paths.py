"""The skew-safe paths give the same answers as their plain forms."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from loadledger.operators.history import charge_completions, running_totals, summaries_as_of
from loadledger.operators.summary import admit_workloads, capped_summary, workload_totals
from loadledger.plans.common import facts
from loadledger.schema import COUNTERS, MEASURES

from tests.conftest import assert_same_rows


def test_bucketed_admission_equals_single_ranking(spark, data_root):
    f = facts(spark, str(data_root / "odd"))
    totals = workload_totals(f, ["instance_id"])
    a = admit_workloads(totals, 40, ["instance_id"], buckets=16)
    b = admit_workloads(totals, 40, ["instance_id"], buckets=1)
    assert_same_rows(a.collect(), b.collect(), "admission")


def test_range_split_running_totals_equal_one_window(spark, data_root):
    f = facts(spark, str(data_root / "odd")).drop("end_ts")
    charged = charge_completions(f, 30, ["instance_id"])
    split = running_totals(charged, ["instance_id"], order=("seq",), range_width=97)
    w = (
        Window.partitionBy("instance_id", "workload")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    plain = charged.select(
        "instance_id",
        "seq",
        "workload",
        F.count(F.lit(1)).over(w).alias("count_queries"),
        *[F.sum(m).over(w).alias(c) for m, c in zip(MEASURES, COUNTERS[1:])],
    )
    assert_same_rows(split.collect(), plain.collect(), "running totals")


def test_summaries_as_of_equal_filtered_summaries(spark, data_root):
    f = facts(spark, str(data_root / "odd")).drop("end_ts")
    charged = charge_completions(f, 25, ["instance_id"])
    seqs = [r.seq for r in f.select("seq").distinct().orderBy("seq").collect()]
    picks = [seqs[0], seqs[1], seqs[len(seqs) // 3], seqs[len(seqs) // 2], seqs[-1] + 5]
    cut_rows = [(i, c) for i in ("sqlnode-000-00", "sqlnode-000-01") for c in picks]
    cuts = spark.createDataFrame(cut_rows, "instance_id string, cut_seq long")
    got = summaries_as_of(charged, cuts, ["instance_id"])
    expected = []
    for inst, cut in cut_rows:
        part = f.where((F.col("instance_id") == inst) & (F.col("seq") < cut))
        s = capped_summary(part, 25, ["instance_id"], spark.createDataFrame([(inst,)], "instance_id string"))
        expected += [(inst, cut, *tuple(r)[1:]) for r in s.collect()]
    assert_same_rows(got.collect(), expected, "as of")


def test_summaries_as_of_with_cuts_crowded_into_one_bin(spark, data_root):
    # Twenty cuts on consecutive seq values between two far-apart cuts share a
    # bin, so each reading in that stretch is found by searching the bin's
    # sorted intervals rather than by a range filter.
    f = facts(spark, str(data_root / "odd")).drop("end_ts")
    inst = "sqlnode-000-00"
    charged = charge_completions(f, 25, ["instance_id"])
    seqs = [
        r.seq
        for r in f.where(F.col("instance_id") == inst).select("seq").distinct().orderBy("seq").collect()
    ]
    mid = len(seqs) // 2
    picks = sorted({seqs[0], *range(seqs[mid], seqs[mid] + 20), seqs[-1] + 5})
    cuts = spark.createDataFrame([(inst, c) for c in picks], "instance_id string, cut_seq long")
    got = summaries_as_of(charged, cuts, ["instance_id"])
    expected = []
    for cut in picks:
        part = f.where((F.col("instance_id") == inst) & (F.col("seq") < cut))
        s = capped_summary(part, 25, ["instance_id"], spark.createDataFrame([(inst,)], "instance_id string"))
        expected += [(inst, cut, *tuple(r)[1:]) for r in s.collect()]
    assert_same_rows(got.collect(), expected, "as of, crowded cuts")
