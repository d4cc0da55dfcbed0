"""Latency profiles and polling gaps, checked against plain-Python versions.

Both jobs use a quantile sketch, so they have no exact SQL statement: the
exact parts (counts, extremes, means, which intervals are gaps on data small
enough for the sketch to be exact) are compared with brute force, and the
quartiles are checked to lie within the sketch's rank error.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loadledger.operators.scrapes import poll_gaps
from loadledger.operators.statements import measured_statements
from loadledger.plans import reports, scrapes
from loadledger.plans.reports import LATENCY_ACCURACY, QUARTILES
from loadledger.schema import SCRAPE_SCHEMA
from loadledger.sources.tables import read_scrapes, read_statement_log
from tests.logs import as_dict, event, make_log, tagged

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _within_rank(values: list[int], q: float, got: int) -> bool:
    """True when ``got`` is an observed value whose rank is within the
    sketch's error of the q-th rank of ``values``."""
    n = len(values)
    if got not in values:
        return False
    slack = n / LATENCY_ACCURACY + 1
    target = q * n
    below = sum(v < got for v in values)
    upto = sum(v <= got for v in values)
    return below <= target + slack and upto >= target - slack


def _expected_profile(spark, tables_dir):
    facts = (
        measured_statements(read_statement_log(spark, tables_dir), keep=("start_ts",))
        .where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
        .select("workload", "duration_us")
        .collect()
    )
    by_name: dict[str, list[int]] = {}
    for r in facts:
        by_name.setdefault(r.workload, []).append(r.duration_us)
    return by_name


def _check_profile(spark, tables_dir):
    expected = _expected_profile(spark, tables_dir)
    got = {r.workload: r for r in reports.workload_latency_profile(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    for name, values in expected.items():
        row = got[name]
        assert row.completions == len(values)
        assert row.min_duration_us == min(values)
        assert row.max_duration_us == max(values)
        assert math.isclose(row.mean_duration_us, sum(values) / len(values), rel_tol=1e-9)
        quartiles = [row.p25_duration_us, row.median_duration_us, row.p75_duration_us]
        assert quartiles == sorted(quartiles)
        for q, v in zip(QUARTILES, quartiles):
            assert _within_rank(values, q, v), (name, q, v)


def test_latency_profile_on_odd_rows(spark, data_root):
    _check_profile(spark, str(data_root / "odd"))


def test_latency_profile_on_sample(spark, data_root):
    _check_profile(spark, str(data_root / "sf0.01"))


def _at(polls):
    """Made-up polls (server, seconds after T0, workload) with their times."""
    return [(i, T0 + dt.timedelta(seconds=s), w) for i, s, w in polls]


def _scrape_rows(spark, polls):
    """The polls as scraped rows with every counter 0."""
    rows = [(i, t, w, 0, 0, 0, 0, 0) for i, t, w in _at(polls)]
    return spark.createDataFrame(rows, SCRAPE_SCHEMA)


def _brute_gaps(polls, factor=1.5):
    """Gaps by a direct reading of the rule from (server, time, workload)
    rows: sort each server's distinct poll times, take the lower median of
    the intervals, keep the long ones."""
    times: dict[str, set] = {}
    for i, t, _ in polls:
        times.setdefault(i, set()).add(t)
    out = set()
    for i, ts in times.items():
        ts = sorted(ts)
        iv = [(a, b, int((b - a).total_seconds())) for a, b in zip(ts, ts[1:])]
        if not iv:
            continue
        usual = sorted(d for _, _, d in iv)[math.ceil(len(iv) / 2) - 1]
        for a, b, d in iv:
            if d > factor * usual:
                out.add((i, a, b, d, usual, max(math.floor(d / usual + 0.5) - 1, 1)))
    return out


def test_latency_profile_on_built_rows(spark):
    from loadledger.plans.reports import latency_profile

    # durations 1..8 us for "a"; "b" has one timed completion and one without an end
    rows = [event(k, tagged("a"), duration_us=k) for k in range(1, 9)]
    rows += [event(20, tagged("b"), duration_us=-3), event(21, tagged("b"), duration_us=None)]
    got = as_dict(latency_profile(make_log(spark, rows)))
    assert got == {"a": (8, 1, 2, 4, 6, 8, 4.5), "b": (1, -3, -3, -3, -3, -3, -3.0)}


def test_gaps_on_built_polls(spark):
    every_minute = [60 * k for k in range(20) if k not in (7, 12, 13, 14)]
    polls = [("poll-a", s, w) for s in every_minute for w in ("__UNSPECIFIED__", "x")]
    polls += [("poll-a", 60 * 3, "x")]  # a repeated row
    polls += [("poll-b", 0, "x")]  # one poll: no interval
    polls += [("poll-c", s, "x") for s in (0, 10, 20, 30, 100)]
    df = _scrape_rows(spark, polls)
    got = {tuple(r) for r in poll_gaps(df).collect()}
    assert got == _brute_gaps(_at(polls))
    a_gaps = sorted((r[1], r[5]) for r in got if r[0] == "poll-a")
    assert [m for _, m in a_gaps] == [1, 3]
    assert not any(r[0] == "poll-b" for r in got)


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_gaps_on_given_polls(spark, data_root, tables):
    d = str(data_root / tables)
    raw = read_scrapes(spark, d).select("instance_id", "scraped_at", "workload").collect()
    got = {tuple(r) for r in scrapes.scrape_gaps(spark, d).collect()}
    assert got == _brute_gaps([tuple(r) for r in raw])
