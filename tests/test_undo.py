"""Taking refreshes back and running them again."""

from collections import Counter

import pytest

from flatfold.plans import build as B
from flatfold.plans import jobs
from flatfold.plans import refresh as RF
from flatfold.plans import undo as UN
from flatfold.sources.tables import read_table

RUNS = ["2026-02-02T06:30:00Z", "2026-02-03T06:30:00Z", "2026-02-04T06:30:00Z"]


def contents(spark, layout):
    tables = [layout.source, layout.user_fact, *B.event_tables(spark, layout)]
    return {table: Counter(map(repr, read_table(spark, layout.database, table).collect())) for table in tables}


def test_undone_refreshes_leave_no_trace_and_can_run_again(spark, small, monkeypatch):
    layout, path, rules = B.Layout(database="t_undo"), jobs.raw_path(small), jobs.name_rules(spark, small)
    B.initial_load(spark, path, layout, "20260112", "20260201", "20260126", rules)
    RF.refresh_all(spark, path, layout, RUNS[0], rules)
    before = contents(spark, layout)
    for as_of in RUNS[1:]:
        RF.refresh_all(spark, path, layout, as_of, rules)
    after = contents(spark, layout)
    assert after["user_fact"] != before["user_fact"]

    # A failure while the copies are made changes nothing.
    copy = UN.replace_table

    def fail_on_one(rows, database, table, **options):
        if table.startswith(layout.user_fact):
            raise OSError("disk full")
        copy(rows, database, table, **options)

    monkeypatch.setattr(UN, "replace_table", fail_on_one)
    with pytest.raises(OSError):
        UN.undo_refreshes(spark, layout, RUNS[1])
    monkeypatch.undo()
    assert contents(spark, layout) == after

    # After a failure behind that point refreshes wait until the undo is finished.
    put_back = UN.overwrite_partitions

    def fail_on_another(rows, database, table, *options):
        if table == layout.user_fact:
            raise OSError("disk full")
        put_back(rows, database, table, *options)

    monkeypatch.setattr(UN, "overwrite_partitions", fail_on_another)
    with pytest.raises(OSError):
        UN.undo_refreshes(spark, layout, RUNS[1])
    monkeypatch.undo()
    with pytest.raises(RuntimeError, match="undo"):
        RF.refresh_all(spark, path, layout, RUNS[2], rules)

    found = {r.table_name: r for r in UN.undo_refreshes(spark, layout, RUNS[1]).collect()}
    assert contents(spark, layout) == before
    for table, rows in before.items():
        r = found["source" if table == layout.source else table]
        assert (r.rows_removed, r.row_count) == (after[table].total() - rows.total(), rows.total())
    assert {r.rows_removed for r in UN.undo_refreshes(spark, layout, RUNS[1]).collect()} == {0}

    for as_of in RUNS[1:]:
        RF.refresh_all(spark, path, layout, as_of, rules)
    assert contents(spark, layout) == after
