"""Random small logs against a sequential model of per-workload accounting:
one completion at a time, in seq order, a slot map with a cap.

Rows are generated for the test; texts are made up.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadledger.operators.statements import measured_statements
from loadledger.operators.summary import capped_summary

from tests.logs import event, make_log, tagged

NAMES = ["a", "b", "B", "c", "__OVERFLOW__", "__UNSPECIFIED__", "x" * 60, "d:e/f"]
KINDS = ["STATUS_END", "STATUS_END", "STATUS_END", "START", "NESTED_STATUS_END", None, "status_end"]
STATUSES = ["OK", "EOF", "ERROR", None, "ok"]


@st.composite
def logs(draw):
    n = draw(st.integers(0, 30))
    rows = []
    for i in range(n):
        name = draw(st.sampled_from(NAMES + [None]))
        text = None if name is None and draw(st.booleans()) else (tagged(name) if name else "SELECT 1")
        rows.append(
            event(
                seq=draw(st.integers(0, 12)) * 2 + (i % 2),
                text=text,
                status=draw(st.sampled_from(STATUSES)),
                examined=draw(st.one_of(st.none(), st.integers(0, 100))),
                sent=draw(st.one_of(st.none(), st.integers(0, 9))),
                affected=draw(st.one_of(st.none(), st.integers(0, 9))),
                duration_us=draw(st.one_of(st.none(), st.integers(-50, 500))),
                instance_id=draw(st.sampled_from(["db-1", "db-2"])),
                kind=draw(st.sampled_from(KINDS)),
            )
        )
    copies = [rows[j] for j in draw(st.lists(st.integers(0, max(n - 1, 0)), max_size=4))] if n else []
    order = draw(st.permutations(range(len(rows) + len(copies))))
    everything = rows + copies
    # Keep one version of each (instance_id, seq): copies must be identical.
    first = {}
    for r in everything:
        first.setdefault((r[1], r[0]), r)
    return [first[(everything[k][1], everything[k][0])] for k in order], draw(st.integers(1, 4))


def sequential_model(rows, cap):
    seen = {}
    for r in rows:
        seen[(r[1], r[0])] = r
    completions = [r for r in seen.values() if r[2] == "STATUS_END"]

    def name_of(r):
        import re

        if r[3] is None:
            return "__UNSPECIFIED__"
        m = re.search(r"/\* WORKLOAD_NAME=([A-Za-z0-9_:./\\-]+) \*/", r[3])
        return m.group(1) if m else "__UNSPECIFIED__"

    completions.sort(key=lambda r: (r[0], name_of(r)))
    table = {"__UNSPECIFIED__": [0] * 5, "__OVERFLOW__": [0] * 5}
    admitted = 0
    for r in completions:
        w = name_of(r)
        if w not in table:
            if admitted >= cap:
                w = "__OVERFLOW__"
            else:
                table[w] = [0] * 5
                admitted += 1
        dur = 0 if r[8] is None or r[9] is None else (r[9] - r[8]) // dt.timedelta(microseconds=1)
        add = [1, r[5] or 0, r[6] or 0, (r[7] or 0) if r[4] == "OK" else 0, dur]
        table[w] = [a + b for a, b in zip(table[w], add)]
    return {k: tuple(v) for k, v in table.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=logs())
def test_summary_equals_sequential_model(spark, data):
    rows, cap = data
    got = capped_summary(measured_statements(make_log(spark, rows)), cap).collect()
    assert {r.workload: tuple(r)[1:] for r in got} == sequential_model(rows, cap)


@st.composite
def lifecycles(draw):
    # Markers are made up: db-1 reloads often and in clusters, db-2 rarely,
    # db-3 has none; repeated markers and stray unloads are included.
    markers = []
    for server, n in (("db-1", draw(st.integers(0, 25))), ("db-2", draw(st.integers(0, 3)))):
        seqs = draw(st.lists(st.integers(0, 400), min_size=n, max_size=n, unique=True))
        for s in seqs:
            markers.append((server, s, draw(st.sampled_from(["LOAD", "LOAD", "UNLOAD"]))))
    markers += draw(st.lists(st.sampled_from(markers), max_size=3)) if markers else []
    events = sorted(
        {(draw(st.sampled_from(["db-1", "db-2", "db-3"])), s) for s in draw(st.lists(st.integers(-5, 420), max_size=40))}
    )
    return markers, events


def epoch_model(markers, events):
    """Each event's epoch by a linear scan of its server's markers."""
    by_server = {}
    for server, s, action in set(markers):
        by_server.setdefault(server, []).append((s, action))
    out = {}
    for server, s in events:
        epoch, loads = None, 0
        for m, action in sorted(by_server.get(server, [])):
            if m > s:
                break
            loads += action == "LOAD"
            epoch = loads if action == "LOAD" else None
        out[(server, s)] = epoch
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=lifecycles())
def test_epochs_equal_a_scan_of_the_markers(spark, data):
    from loadledger.operators.epochs import assign_epochs, epoch_bounds, outside_epochs

    from tests.logs import make_markers

    markers, events = data
    expected = epoch_model(markers, events)
    log = make_log(spark, [event(s, "SELECT 1", instance_id=i) for i, s in events])
    bounds = epoch_bounds(make_markers(spark, markers))
    got = {(r.instance_id, r.seq): r.epoch for r in assign_epochs(log, bounds).collect()}
    assert got == {k: v for k, v in expected.items() if v is not None}
    outside = {(r.instance_id, r.seq) for r in outside_epochs(log, bounds).collect()}
    assert outside == {k for k, v in expected.items() if v is None}


def test_epochs_of_loads_crowded_into_one_bin(spark):
    """Made-up markers: 45 loads and unloads packed at the start of a server's
    seqs and one load far away, so the equal-width bins put the packed ones
    in a single bin that the lookup must search."""
    from loadledger.operators.epochs import assign_epochs, epoch_bounds, outside_epochs

    from tests.logs import make_markers

    markers = [("db-1", s, "UNLOAD" if s % 7 == 3 else "LOAD") for s in range(0, 90, 2)]
    markers += [("db-1", 1_000_000, "LOAD"), ("db-2", 5, "LOAD")]
    events = [("db-1", s) for s in range(-1, 95)] + [("db-1", 1_000_000), ("db-1", 2_000_000), ("db-2", 4), ("db-2", 6)]
    expected = epoch_model(markers, events)
    log = make_log(spark, [event(s, "SELECT 1", instance_id=i) for i, s in events])
    bounds = epoch_bounds(make_markers(spark, markers))
    got = {(r.instance_id, r.seq): r.epoch for r in assign_epochs(log, bounds).collect()}
    assert got == {k: v for k, v in expected.items() if v is not None}
    outside = {(r.instance_id, r.seq) for r in outside_epochs(log, bounds).collect()}
    assert outside == {k for k, v in expected.items() if v is None}
