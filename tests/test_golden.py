"""Golden cases as statement logs: mixed selects with their running totals, a
fill beyond the name cap, and untagged traffic.  All statements are made up
for the tests."""

from __future__ import annotations

from loadledger.operators.history import charge_completions, running_totals
from loadledger.operators.statements import measured_statements
from loadledger.operators.summary import capped_summary

from tests.logs import as_dict, event, make_log, tagged

UNTAGGED = "SELECT price, stock FROM shelf_items WHERE aisle = 7"


def prefix() -> list[tuple]:
    """Install, tagged inserts and one tagged update."""
    rows = [event(0, "LOAD ACCOUNTING")]
    for i in range(14):
        rows.append(event(1 + i, f"INSERT INTO deliveries SELECT * FROM dock_queue LIMIT 1 /* WORKLOAD_NAME=restock/nightly */", affected=1))
    rows.append(event(15, "UPDATE deliveries SET checked = TRUE WHERE pallet IN (31, 32, 33, 34) /* WORKLOAD_NAME=restock/nightly */", examined=4, affected=4))
    return rows


def summary_of(spark, rows, cap=5000):
    return capped_summary(measured_statements(make_log(spark, rows)), cap)


def test_counters_match(spark):
    rows = prefix() + [
        event(16, tagged("shop/aisle_view"), "EOF", 1, 1, 0, 459),
        event(17, tagged("shop/aisle_view").replace("aisle = 7", "aisle < 4"), "EOF", 3, 3, 0, 466),
        event(18, tagged("shop/aisle_view").replace(" WHERE aisle = 7", ""), "EOF", 14, 0, 0, 473),
    ]
    got = as_dict(summary_of(spark, rows))
    assert got["shop/aisle_view"] == (3, 18, 4, 0, 1398)
    assert got["restock/nightly"] == (15, 4, 0, 18, 15)
    assert got["__UNSPECIFIED__"][0] == 1


def test_running_totals_of_one_workload(spark):
    rows = prefix() + [
        event(16, tagged("shop/aisle_view"), "EOF", 1, 1, 0, 459),
        event(17, tagged("shop/aisle_view"), "EOF", 3, 3, 0, 466),
        event(18, tagged("shop/aisle_view"), "EOF", 14, 0, 0, 473),
    ]
    facts = measured_statements(make_log(spark, rows))
    charged = charge_completions(facts, 5000)
    out = running_totals(charged).where("workload = 'shop/aisle_view'").orderBy("seq").collect()
    assert [tuple(r)[3:] for r in out] == [(1, 1, 1, 0, 459), (2, 4, 4, 0, 925), (3, 18, 4, 0, 1398)]


def test_fill_table_capacity(spark):
    rows = prefix() + [event(16 + i, tagged(f"till-{i + 1}"), "EOF", 1, 1, 0) for i in range(5009)]
    out = summary_of(spark, rows)
    got = as_dict(out)
    assert len(got) == 5002
    assert got["__OVERFLOW__"][0] == 10
    assert "till-4999" in got and "till-5000" not in got


def test_unspecified(spark):
    rows = prefix() + [event(16 + i, UNTAGGED, "EOF", 1, 1, 0) for i in range(10)]
    assert as_dict(summary_of(spark, rows))["__UNSPECIFIED__"][0] == 11
