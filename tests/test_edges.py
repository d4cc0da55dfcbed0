"""Small hand-worked logs for each accounting rule.  All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadledger.operators.epochs import assign_epochs, epoch_bounds
from loadledger.operators.statements import measured_statements
from loadledger.operators.summary import capped_summary
from loadledger.plans import summaries

from tests.logs import as_dict, event, make_log, make_markers, tagged


def summary(spark, rows, cap=5000):
    return as_dict(capped_summary(measured_statements(make_log(spark, rows)), cap))


def test_cap_admits_first_seen_not_busiest(spark):
    rows = [event(i, tagged(n)) for i, n in enumerate("abcacc")]
    got = summary(spark, rows, cap=2)
    assert got["a"][0] == 2 and got["b"][0] == 1 and got["__OVERFLOW__"][0] == 3
    assert "c" not in got


def test_empty_log_has_two_zero_rows(spark):
    got = summary(spark, [])
    assert got == {"__UNSPECIFIED__": (0, 0, 0, 0, 0), "__OVERFLOW__": (0, 0, 0, 0, 0)}


def test_explicit_overflow_takes_no_slot(spark):
    got = summary(spark, [event(0, tagged("__OVERFLOW__")), event(1, tagged("a"))], cap=1)
    assert got["__OVERFLOW__"][0] == 1 and got["a"][0] == 1


def test_names_are_case_sensitive_and_whole(spark):
    long_a = "n" * 50 + "a" * 10
    long_b = "n" * 50 + "b" * 10
    got = summary(spark, [event(0, tagged("Api")), event(1, tagged("api")), event(2, tagged(long_a)), event(3, tagged(long_b))])
    assert {"Api", "api", long_a, long_b} <= set(got)


def test_only_top_level_completions_count(spark):
    kinds = ["START", "STATUS_END", "NESTED_START", "NESTED_STATUS_END", None, "status_end"]
    rows = [event(i, tagged("a"), kind=k) for i, k in enumerate(kinds)]
    assert summary(spark, rows)["a"][0] == 1


def test_status_gates_only_rows_affected(spark):
    got = summary(spark, [event(0, tagged("a"), "ERROR", examined=5, affected=3), event(1, tagged("a"), "ok", affected=2)])
    assert got["a"][:4] == (2, 5, 0, 0)


def test_negative_durations_subtract(spark):
    got = summary(spark, [event(0, tagged("a"), duration_us=10), event(1, tagged("a"), duration_us=-3)])
    assert got["a"][4] == 7


def test_sum_out_of_range_fails(spark):
    rows = [event(0, tagged("a"), examined=2**63 - 1), event(1, tagged("a"), examined=1)]
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        summary(spark, rows)


def test_nulls_count_as_zero(spark):
    rows = [event(0, None, None, None, None, None, None)]
    assert summary(spark, rows)["__UNSPECIFIED__"] == (1, 0, 0, 0, 0)


def test_redeliveries_count_once(spark):
    rows = [event(0, tagged("a"), examined=5)] * 3 + [event(1, tagged("a"), examined=1)]
    assert summary(spark, rows)["a"][:2] == (2, 6)


def test_first_seq_ties_go_to_the_smaller_name(spark):
    rows = [event(7, tagged("zeta"), instance_id="db-1"), event(7, tagged("alpha"), instance_id="db-2")]
    assert set(summary(spark, rows, cap=1)) == {"alpha", "__UNSPECIFIED__", "__OVERFLOW__"}


def test_epochs_from_markers(spark):
    markers = make_markers(spark, [("db-1", 0, "LOAD"), ("db-1", 2, "UNLOAD"), ("db-1", 4, "LOAD"), ("db-1", 4, "LOAD")])
    events = make_log(spark, [event(i, tagged("a")) for i in range(6)])
    got = sorted((r.seq, r.epoch) for r in assign_epochs(events, epoch_bounds(markers)).collect())
    assert got == [(0, 1), (1, 1), (4, 2), (5, 2)]


def test_reload_without_unload_and_stray_unload(spark):
    markers = make_markers(spark, [("db-1", 2, "UNLOAD"), ("db-1", 3, "LOAD"), ("db-1", 6, "LOAD"), ("db-1", 8, "UNLOAD"), ("db-1", 9, "UNLOAD")])
    b = {r.epoch: (r.load_seq, r.end_seq, r.end_action) for r in epoch_bounds(markers).collect()}
    assert b == {1: (3, 6, "LOAD"), 2: (6, 8, "UNLOAD")}


def test_summary_is_independent_of_partitioning(spark, data_root):
    d = str(data_root / "odd")
    a = summaries.workload_summary(spark, d, cap=50).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = summaries.workload_summary(spark, d, cap=50).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_cap_conserves_grand_totals(spark, data_root):
    d = str(data_root / "odd")
    s = summaries.workload_summary(spark, d, cap=3).agg(*[F.sum(c) for c in ("count_queries", "sum_duration_us")]).first()
    u = summaries.workload_totals(spark, d).agg(*[F.sum(c) for c in ("count_queries", "sum_duration_us")]).first()
    assert tuple(s) == tuple(u)


def test_error_rate_statuses(spark):
    from loadledger.plans.reports import error_rate

    log = make_log(
        spark,
        [
            event(1, tagged("a"), status="ERROR"),
            event(1, tagged("a"), status="ERROR"),  # a redelivered copy
            event(2, tagged("a"), status="error"),
            event(3, tagged("a"), status="OK"),
            event(4, tagged("a"), status="EOF"),
            event(5, tagged("a"), status=None),
            event(6, tagged("b"), status=None),
            event(7, tagged("b"), status="ERROR", kind="STATUS_START"),
        ],
    )
    got = as_dict(error_rate(log))
    assert got == {"a": (5, 2, 1, 0.5), "b": (1, 0, 1, None)}
