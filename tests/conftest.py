"""Shared fixtures: one local Spark session, the test tables, a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from loadledger.session import build_session

TABLES = (
    "statement_log",
    "lifecycle_markers",
    "summary_reads",
    "summary_scrapes",
    "workload_lookups",
)


def test_data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        app_name="loadledger-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return test_data_root()


def duckdb_rows(sql: str, tables_dir: str | Path) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got, expected, context: str = "") -> None:
    """Compare two row collections as multisets."""
    g, e = normalized(got), normalized(expected)
    if g != e:
        gs, es = set(g), set(e)
        only_g = sorted(gs - es, key=repr)[:5]
        only_e = sorted(es - gs, key=repr)[:5]
        raise AssertionError(
            f"{context}: {len(g)} rows vs {len(e)} expected\n"
            f"only in result: {only_g}\nonly expected: {only_e}"
        )
