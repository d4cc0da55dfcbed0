"""Reports on polled summaries and on tags, with results worked out by hand.

All polls and statements are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from loadledger.operators import scrapes
from loadledger.plans import reports
from loadledger.schema import SCRAPE_SCHEMA

from .logs import event, make_log, tagged

FIRST, SECOND, THIRD, FOURTH = (dt.datetime(2026, 3, 2, 10, minute) for minute in (0, 10, 20, 30))

# db-1 was reloaded between its second and third poll; its second one is delivered twice.
POLLS = [
    ("db-1", FIRST, "checkout", 5, 50, 5, 1, 500),
    ("db-1", FIRST, "search", 2, 20, 2, 0, 200),
    ("db-1", SECOND, "checkout", 9, 90, 9, 3, 900),
    ("db-1", SECOND, "checkout", 9, 90, 9, 3, 900),
    ("db-1", THIRD, "checkout", 3, 30, 3, 0, 300),
    ("db-1", THIRD, "search", 1, 10, 1, 0, 100),
    ("db-1", FOURTH, "checkout", 4, 45, 4, 0, 350),
    ("db-1", FOURTH, "search", 6, 60, 6, 0, 600),
    ("db-2", FIRST, "checkout", 7, 100, 7, 0, 700),
    ("db-2", SECOND, "checkout", 10, 130, 8, 0, 1000),
    ("db-2", SECOND, "Checkout", 1, 1, 1, 1, 1),
]


@pytest.fixture(scope="module")
def polls(spark):
    return spark.createDataFrame(POLLS, SCRAPE_SCHEMA)


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_latest_polls(polls):
    assert _rows(scrapes.latest_polls(polls)) == {POLLS[6], POLLS[7], POLLS[9], POLLS[10]}


def test_growth_since_the_previous_poll(polls):
    assert _rows(scrapes.scrape_deltas(polls).where("instance_id = 'db-1'")) == {
        ("db-1", "checkout", FIRST, 5, 50, 5, 1, 500),
        ("db-1", "checkout", SECOND, 4, 40, 4, 2, 400),
        ("db-1", "checkout", THIRD, -6, -60, -6, -3, -600),
        ("db-1", "checkout", FOURTH, 1, 15, 1, 0, 50),
        ("db-1", "search", FIRST, 2, 20, 2, 0, 200),
        ("db-1", "search", THIRD, -1, -10, -1, 0, -100),
        ("db-1", "search", FOURTH, 5, 50, 5, 0, 500),
    }


def test_a_smaller_count_shows_a_reload(polls):
    assert _rows(scrapes.scrape_resets(polls)) == {("db-1", THIRD, SECOND)}


def test_load_is_counted_across_a_reload(polls):
    increase = scrapes.load_increase(polls)
    assert _rows(increase) == {
        ("db-1", "checkout", 4 + 3 + 1, 40 + 30 + 15, 4 + 3 + 1, 2, 400 + 300 + 50),
        ("db-1", "search", 1 + 5, 10 + 50, 1 + 5, 0, 100 + 500),
        ("db-2", "checkout", 3, 30, 1, 0, 300),
        ("db-2", "Checkout", 0, 0, 0, 0, 0),
    }
    assert _rows(scrapes.fleet_load(increase)) == {
        ("checkout", 2, 11, 115, 9, 2, 1050),
        ("search", 1, 6, 60, 6, 0, 600),
        ("Checkout", 1, 0, 0, 0, 0, 0),
    }


LOWER_KEY = "SELECT 1 /* workload_name=cart */"
LINE_COMMENT = "SELECT 2 -- WORKLOAD_NAME=cart"


@pytest.fixture(scope="module")
def log_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    events = [
        event(1, tagged("cart"), duration_us=30),
        event(1, tagged("cart"), duration_us=30),  # delivered twice
        event(2, tagged("Cart")),
        event(3, tagged("cart"), duration_us=20),
        event(4, LOWER_KEY),
        event(5, None),
        event(6, LINE_COMMENT, instance_id="db-2"),
        event(7, tagged("n" * 50 + "a"), instance_id="db-2"),
        event(8, tagged("n" * 50), instance_id="db-2"),
        event(9, tagged("m" * 51), instance_id="db-2"),
        event(86401, tagged("cart"), duration_us=15, instance_id="db-2"),  # on the next day
        event(10, tagged("started"), instance_id="db-3", kind="START"),
    ]
    make_log(spark, events).write.parquet(f"{folder}/statement_log.parquet")
    return folder


def test_daily_trend(spark, log_folder):
    trend = reports.workload_daily_trend(spark, log_folder).where("workload = 'cart'")
    assert _rows(trend) == {("cart", dt.date(2026, 3, 2), 2, 50, None), ("cart", dt.date(2026, 3, 3), 1, 15, -35)}
