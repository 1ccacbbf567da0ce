"""Values through published versions, and breaks in the activity of workspaces as records arrive."""

import datetime as dt

from caseledger.operators.history import version_history
from caseledger.sources.tables import table_path
from caseledger.streaming import inactivity
from caseledger.streaming.feeds import stream_dir
from tests.builders import table


def test_values_that_return_begin_a_new_row(spark):
    days = [dt.date(2026, month, 1) for month in (1, 2, 3, 4)]
    rows = [[(1, "a", None), (2, "x", 1)], [(1, "a", None), (2, "X", 1), (3, "n", 0)], [(1, "b", None), (3, "n", 0)], [(1, "a", None), (2, "X", 1), (3, "n", None)]]
    versions = {day: spark.createDataFrame(r, "id long, name string, n int") for day, r in zip(days, rows)}
    one, two, three, four = days
    assert sorted(map(tuple, version_history(versions, "id").collect())) == [
        (1, one, three, "a", None), (1, three, four, "b", None), (1, four, None, "a", None),
        (2, one, two, "x", 1), (2, two, three, "X", 1), (2, four, None, "X", 1), (3, two, four, "n", 0), (3, four, None, "n", None)]
    assert version_history({one: versions[one]}, "id").filter("valid_to is null").count() == 2


def test_breaks_are_reported_once_and_corrected_by_late_records(spark, tmp_path):
    root = str(tmp_path)

    def found(*records):
        """Breaks after these further records of (workspace, month, day)."""
        rows = [dict(workspace_id=w, record_id=1, ts=dt.datetime(2026, month, day, 12)) for w, month, day in records]
        table(spark, "audit_records", rows).coalesce(1).write.mode("append").parquet(table_path(root, "audit_records"))
        return sorted((r.workspace_id, r.last_active.strftime("%m-%d"), r.active_again and r.active_again.strftime("%m-%d")) for r in inactivity.inactive_workspaces_stream(spark, root).collect())

    assert found((1, 10, 1), (2, 10, 1)) == []
    # Another workspace's record moves the clock; exactly 30 days are a break.
    assert found((2, 10, 31), (2, 10, 31)) == [(1, "10-01", None), (2, "10-01", "10-31")]
    assert found((1, 11, 5), (1, 11, 6)) == [(1, "10-01", "11-05"), (2, "10-01", "10-31")]
    assert found((2, 10, 10), (3, 12, 31)) == [(1, "10-01", "11-05"), (1, "11-06", None), (2, "10-31", None)]
    reports = spark.read.parquet(stream_dir(spark, "inactive_workspaces", root, 30) + "/reports")
    got = [(r.batch_id, r.workspace_id, r.last_active.day, r.active_again and r.active_again.day, r.stands) for r in reports.collect()]
    assert sorted(got, key=str) == sorted([
        (1, 1, 1, None, True), (1, 2, 1, 31, True), (2, 1, 1, None, False), (2, 1, 1, 5, True),
        (3, 1, 6, None, True), (3, 2, 1, 31, False), (3, 2, 31, None, True)], key=str)
