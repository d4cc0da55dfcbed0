"""Load over time and its attribution, on logs small enough to work out by hand.

All statements are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from loadledger.operators import attribution, running
from loadledger.schema import COUNTERS

from tests.logs import event, make_log, tagged


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-03-{text}")


def ran(seq: int, name: str | None, start: str, end: str, server: str = "db-1") -> tuple:
    row = list(event(seq, tagged(name) if name else "SELECT 1", instance_id=server))
    row[8:] = [at(start), at(end)]
    return tuple(row)


def test_statements_add_to_every_minute_they_touch(spark):
    log = make_log(spark, [
        ran(1, "a", "02T10:00:50", "02T10:03:10"),  # 10 s, two full minutes, 10 s
        ran(2, "a", "02T10:01:00", "02T10:02:00"),  # ends at the first instant of 10:02
        ran(3, "a", "02T10:05:59.999999", "02T10:06:00.000001"),
        ran(3, "a", "02T10:05:59.999999", "02T10:06:00.000001"),  # delivered twice
        ran(4, "b", "02T10:01:30", "02T10:01:30"),  # no running time
        ran(5, "b", "02T10:01:30", "02T10:01:00"),
    ])
    got = {(r.minute, r.workload): (r.statements, r.busy_us, r.avg_running) for r in running.load_timeline(running.running_statements(log)).collect()}
    second = 1_000_000
    expected = {"10:00": (1, 10 * second), "10:01": (2, 120 * second), "10:02": (1, 60 * second), "10:03": (1, 10 * second), "10:05": (1, 1), "10:06": (1, 1)}
    assert got == {(at(f"02T{m}"), "a"): (n, busy, busy / 60_000_000) for m, (n, busy) in expected.items()}


def test_peak_is_the_earliest_busiest_moment_of_a_day(spark):
    log = make_log(spark, [
        ran(1, "a", "02T10:00", "02T10:10"),
        ran(2, None, "02T10:05", "02T10:06"),
        ran(3, "a", "02T10:06", "02T10:07"),  # starts as the one before ends: no third one
        ran(4, "b", "02T23:00", "04T00:00"),  # runs through the next day, but not on the 4th
        ran(5, "a", "03T12:00", "03T12:00:01"),
        ran(6, "a", "05T12:00", "05T12:01", server="db-2"),
    ])
    got = sorted(map(tuple, running.concurrency_peaks(running.running_statements(log)).collect()))
    assert got == [
        ("db-1", dt.date(2026, 3, 2), "__UNSPECIFIED__", 1, at("02T10:05"), 2),
        ("db-1", dt.date(2026, 3, 2), "a", 1, at("02T10:05"), 2),
        ("db-1", dt.date(2026, 3, 3), "a", 1, at("03T12:00"), 2),
        ("db-1", dt.date(2026, 3, 3), "b", 1, at("03T12:00"), 2),
        ("db-2", dt.date(2026, 3, 5), "a", 1, at("05T12:00"), 1),
    ]


def test_a_statement_running_since_yesterday_peaks_at_midnight(spark):
    log = make_log(spark, [ran(1, "a", "02T23:00", "04T01:00")])
    got = {r.day.day: r.peak_at for r in running.concurrency_peaks(running.running_statements(log)).collect()}
    assert got == {2: at("02T23:00"), 3: at("03T00:00"), 4: at("04T00:00")}


def test_shapes_ignore_comments_numbers_and_white_space(spark):
    texts = {
        "SELECT 12 /* x */ FROM t1": "SELECT 0 FROM t0",
        "  a/*x*//*y*/b\r\n\tc  ": "a b c",
        "a/* open 7\n/*closed*/b": "a/* open 0 b",
        "a/*x*//* open": "a /* open",
        "5\x006": "0",
        "/* only */": "",
    }
    rows = spark.createDataFrame([(t,) for t in texts], "query_text string")
    assert [r[0] for r in rows.select(attribution.comment_free_shape()).collect()] == list(texts.values())


def test_untagged_statements_follow_the_majority_of_their_shape(spark):
    def shaped(seq, table, name=None, us=10):
        return event(seq, f"SELECT {seq} FROM {table}" + (f" /* WORKLOAD_NAME={name} */" if name else ""), duration_us=us)

    log = make_log(spark, [
        shaped(1, "t", "b"), shaped(2, "t", "b"), shaped(3, "t", "a"), shaped(4, "t", us=500), shaped(4, "t", us=500),
        shaped(5, "u", "d"), shaped(6, "u", "c"), shaped(7, "u", us=70),  # a tie
        shaped(8, "v", "__OVERFLOW__"), shaped(9, "v", us=3), event(10, None), event(11, " /* no name */ "),
    ])
    assert sorted(map(tuple, attribution.untagged_load(log).collect())) == [
        ("__OVERFLOW__", 1, 10, 0, 0), ("__UNSPECIFIED__", 3, 5, 0, 0),
        ("a", 1, 10, 0, 0), ("b", 2, 20, 1, 500), ("c", 1, 10, 1, 70), ("d", 1, 10, 0, 0),
    ]


def test_name_families_count_slots_under_the_cap(spark):
    rows = [("db", 1, 1, "job-17", 5), ("db", 1, 2, "job-9", 5), ("db", 1, 3, "job-9", -2), ("db", 1, 4, "job-100", 1), ("db", 1, 5, "job-x", 1), ("db", 2, 6, "job-1", 1)]
    facts = spark.createDataFrame(rows, "instance_id string, epoch long, seq long, workload string, duration_us long")
    facts = facts.selectExpr("*", "0L as rows_examined", "0L as rows_sent", "0L as rows_affected")
    got = attribution.name_families(facts, ["instance_id", "epoch"], cap=2).collect()
    assert list(map(tuple, got)) == [("db", 1, "job-#", 3, 2, 2, 4, 9, 1)]


def test_polls_of_logged_servers_are_left_out(spark):
    log = make_log(spark, [event(1, tagged("a"), examined=4, instance_id="one"), event(1, None, kind="START", instance_id="two")])
    added = "instance_id string, workload string, " + ", ".join(f"{c} long" for c in attribution.ADDED_NAMES.values())
    polls = [("one", "a", 9, 9, 9, 9, 9), ("two", "a", 9, 9, 9, 9, 9), ("three", "a", 2, 3, 4, 5, 6), ("three", "idle", 0, 0, 0, 0, 0)]
    facts = running.measured_statements(log)
    got = attribution.whole_fleet_load(facts, log.select("instance_id"), spark.createDataFrame(polls, added))
    assert len(COUNTERS) == 5 and sorted(map(tuple, got.collect())) == [("a", 1, 1, 3, 7, 4, 5, 7), ("idle", 0, 1, 0, 0, 0, 0, 0)]
