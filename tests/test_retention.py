"""Old days of a log are recorded before their rows go, whenever the job stops."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

from loadledger.sources import retention

from tests.conftest import assert_same_rows
from tests.logs import event, make_log, tagged


def on_day(seq: int, day: int | None, **kwargs) -> tuple:
    row = list(event(seq, tagged("a"), examined=seq, **kwargs))
    row[8:] = [dt.datetime(2026, 3, day, 23, 59), dt.datetime(2026, 3, day, 23, 59, 1)] if day else [None, None]
    return tuple(row)


def test_record_then_delete(spark):
    root = tempfile.mkdtemp(prefix="loadledger-retention-")
    log, history = f"{root}/log", f"{root}/history"

    def rows():
        return retention.load_history(spark, log, history).select("day", "count_queries", "sum_rows_examined", "retired").collect()

    assert retention.record_old_days(spark, log, history) == [] and rows() == []
    events = [on_day(1, 2), on_day(1, 2), on_day(2, 2), on_day(3, 3), on_day(4, 5), on_day(5, None), on_day(6, 1, kind="START")]
    retention.append_by_day(make_log(spark, events), log)
    day = [dt.date(2026, 3, n) for n in range(1, 7)]
    kept = [(day[2], 1, 3, False), (day[4], 1, 4, False), (None, 1, 5, False)]
    assert_same_rows(rows(), [(day[1], 2, 3, False), *kept], "before")
    # The job stops after recording: the rows are still there, and count once.
    folders = retention.record_old_days(spark, log, history)
    assert [f[-2:] for f in folders] == ["01", "02"]
    assert_same_rows(rows(), [(day[1], 2, 3, True), *kept], "recorded")
    assert retention.record_old_days(spark, log, history) == folders
    for folder in folders:
        shutil.rmtree(folder)
    for _ in range(2):
        assert_same_rows(rows(), [(day[1], 2, 3, True), *kept], "deleted")
        assert retention.record_old_days(spark, log, history) == []
    assert retention.read_by_day(spark, log).count() == 3
