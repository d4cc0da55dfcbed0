"""Statement shapes and the reports built on them, worked out by hand.

All statements are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from loadledger.operators import running, shapes
from loadledger.operators.statements import measured_statements
from loadledger.operators.summary import name_rollup, workload_totals

from tests.logs import event, make_log, tagged
from tests.test_load import ran


def test_values_and_comments_leave_the_shape(spark):
    cases = {
        "SELECT a1 FROM t /* x */ WHERE b = 12 AND c='it''s'": "SELECT a? FROM t WHERE b = ? AND c=?",
        "IN (1, 2 ,'x')  AND\t\r\n d": "IN (?) AND d",
        "VALUES (1,'a'), (2, 'b') ,(3,4)": "VALUES (?)",
        r"a = 'x\'y' AND b = 'open \' 1": "a = ? AND b = ?",
        "a = 'ends with \\": "a = ?",
        'x = "say \'no\'"7 y': "x = ? y",
        "cut\x00 here 1": "cut",
        "left /* open 5": "left /* open ?",
        " ": "",
        None: None,
        "'" + "ab\\c" * 50_000: "?",
    }
    rows = spark.createDataFrame(list(cases.items()), "text string, expected string")
    got = rows.select("text", "expected", shapes.statement_shape("text").alias("shape")).collect()
    assert [r.shape for r in got] == [r.expected for r in got]


def test_rows_read_in_vain(spark):
    read = "SELECT a FROM t WHERE b = {} /* WORKLOAD_NAME=w */"
    log = make_log(spark, [
        event(1, read.format(1), examined=100, sent=1),
        event(2, read.format(2), examined=100, sent=1, instance_id="db-0"),
        event(2, read.format(2), examined=100, sent=1, instance_id="db-0"),  # delivered twice
        event(3, read.format(3), examined=5, sent=9),  # never below 0
        event(4, "SELECT 1", examined=3, sent=3),
        event(5, None, examined=50),
    ])
    assert [tuple(r) for r in shapes.wasted_reads(log).collect()] == [("w", "SELECT a FROM t WHERE b = ?", 3, 198, 3, "db-0", 2)]


def test_cost_of_a_day_beside_all_earlier_days(spark):
    day = 86_400
    log = make_log(spark, [
        event(1, "SELECT 1", examined=0, duration_us=10),
        event(2, "SELECT 2", examined=0, duration_us=20),
        event(day, "SELECT 3", examined=4, duration_us=60),
        event(3 * day, "SELECT 4", examined=None, duration_us=15),
        event(3 * day + 1, "SELECT 4", duration_us=None),
    ])
    got = sorted((r.day, *tuple(r)[3:]) for r in shapes.statement_regressions(log).collect())
    assert got == [
        (dt.date(2026, 3, 3), 1, 60.0, 4.0, 2, 15.0, 0.0, 4.0, None),
        (dt.date(2026, 3, 5), 1, 15.0, 0.0, 3, 30.0, 4 / 3, 0.5, 0.0),
    ]


def test_tables_read_and_written(spark):
    log = make_log(spark, [
        event(1, "INSERT INTO `shop`.orders SELECT * FROM carts JOIN users u ON 1 /* FROM nowhere */"),
        event(2, "delete from carts where note = 'from space'", instance_id="db-2"),
        event(3, "UPDATE carts SET a = 1"),
        event(4, "SELECT 1"),
    ])
    got = {(r.table_name, r.access): (r.statements, r.servers) for r in shapes.table_access(log).collect()}
    assert got == {("shop.orders", "write"): (1, 1), ("carts", "read"): (1, 1), ("users", "read"): (1, 1), ("carts", "write"): (2, 2)}


def test_slower_beside_a_neighbour(spark):
    log = make_log(spark, [
        ran(1, "a", "02T10:00:00", "02T10:00:10"),
        ran(2, "a", "02T10:00:05", "02T10:00:20"),
        ran(3, "b", "02T10:00:06", "02T10:00:10"),  # meets a, twice running, once
        ran(4, "b", "02T10:00:20", "02T10:00:21"),  # one a has just ended, another begins
        ran(5, "a", "02T10:00:20", "02T10:00:22"),  # starts with b
        ran(6, "b", "02T10:00:07", "02T10:00:08", server="db-2"),
    ])
    second = 1_000_000
    got = sorted(map(tuple, running.interference(running.running_statements(log)).collect()))
    assert got == [
        ("db-1", "a", "b", 1, 2 * second, 2, 25 * second, 2 / 12.5),
        ("db-1", "b", "a", 2, 5 * second, 0, 0, None),
    ]


def test_load_adds_up_along_names(spark):
    log = make_log(spark, [event(i, tagged(n)) for i, n in enumerate(["a/b:c", "a/b", "a.b", "ab", "a//x", "/a", "a/b"])])
    got = {r.prefix: (r.parent, r.names, r.own_queries, r.count_queries) for r in name_rollup(workload_totals(measured_statements(log))).collect()}
    assert got == {
        "a": (None, 4, 0, 5), "a/b": ("a", 2, 2, 3), "a/b:c": ("a/b", 1, 1, 1), "a.b": ("a", 1, 1, 1), "ab": (None, 1, 1, 1),
        "a/": ("a", 1, 0, 1), "a//x": ("a/", 1, 1, 1), "/a": (None, 1, 1, 1),
    }
