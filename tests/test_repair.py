"""Repairs of stored tables: rows left out by refreshes, and erased users."""

import datetime as dt
import glob
from collections import Counter

import pyarrow.parquet as pq
import pytest

from flatfold.operators.projection import project_source, project_user_fact
from flatfold.plans import build as B
from flatfold.plans import jobs
from flatfold.plans import refresh as RF
from flatfold.plans import repair as RP
from flatfold.sources.shards import read_raw
from flatfold.sources.tables import read_table
from helpers import source_df, source_row

AS_OF = "2026-02-08T06:30:00Z"
CUTOFF = (dt.date(2026, 2, 8) - dt.date(1970, 1, 1)).days * 86_400_000_000


@pytest.fixture(scope="module")
def gappy(spark, small):
    """Tables with a week of refreshes, of which most were missed."""
    layout = B.Layout(database="t_repair")
    path, rules = jobs.raw_path(small), jobs.name_rules(spark, small)
    B.initial_load(spark, path, layout, "20260112", "20260201", "20260126", rules)
    for as_of in ("2026-02-02T06:30:00Z", AS_OF):
        RF.refresh_all(spark, path, layout, as_of, rules)
    return layout


def counted(rows):
    return Counter(repr(r) for r in rows.collect())


def test_backfill_appends_exactly_what_was_lost(spark, small, gappy):
    path, rules = jobs.raw_path(small), jobs.name_rules(spark, small)
    due = project_source(read_raw(spark, path)).where(f"event_timestamp < {CUTOFF}")
    events = B.event_tables(spark, gappy)
    expected = {
        "source": counted(due),
        "user_fact": counted(RP.project_user_fact(due, "first")),
        **{e: counted(B.event_table_plan(due, e, keys, rules, B.FlattenOptions())) for e, keys in events.items()},
    }

    loss = RP.late_row_loss(spark, path, gappy, AS_OF).collect()
    lost, due_rows = Counter(), Counter()
    for r in loss:
        lost[r.table_name] += r.lost_rows
        due_rows[r.table_name] += r.due_rows
    assert due_rows == {table: sum(rows.values()) for table, rows in expected.items() if rows}
    assert lost["source"] > 0 and lost["user_fact"] == lost["source"]

    filled = {r.table_name: r for r in RP.backfill_missed_runs(spark, path, gappy, AS_OF, rules).collect()}
    assert {table: r.rows_appended for table, r in filled.items()} == {table: lost[table] for table in filled}
    for table, rows in expected.items():
        stored = read_table(spark, gappy.database, gappy.source if table == "source" else table)
        columns = due.columns if table == "source" else RP.project_user_fact(due, "first").columns if table == "user_fact" else None
        columns = columns or B.event_table_plan(due, table, events[table], rules, B.FlattenOptions()).columns
        assert counted(stored.where(f"event_timestamp < {CUTOFF}").select(*columns)) == rows

    assert {r.lost_rows for r in RP.late_row_loss(spark, path, gappy, AS_OF).collect()} == {0}
    again = RP.backfill_missed_runs(spark, path, gappy, AS_OF, rules).collect()
    assert {r.rows_appended for r in again} == {0}


def test_no_stored_file_holds_an_erased_user(spark, small, tmp_path_factory):
    layout = B.Layout(database="t_erase")
    path, rules = jobs.raw_path(small), jobs.name_rules(spark, small)
    before = {r.table_name: r.row_count for r in B.initial_load(spark, path, layout, None, None, "20260126", rules).collect()}
    B.build_user_fact(spark, layout)  # Leaves an earlier version behind.
    users = B.read_source(spark, layout).where("event_name = 'app_remove'").select("user_pseudo_id")
    gone = {r[0] for r in users.distinct().collect()} - {None}
    expected = Counter(r["user_pseudo_id"] in gone for r in B.read_source(spark, layout).select("user_pseudo_id").collect())

    found = {r.table_name: r for r in RP.erase_users(spark, layout, users).collect()}
    assert {table: r.rows_removed + r.rows_left for table, r in found.items()} == before
    assert (found["source"].rows_removed, found["source"].rows_left) == (expected[True], expected[False])
    assert found["user_fact"].rows_removed == expected[True] > 0

    folder = spark.sql("DESCRIBE DATABASE t_erase").where("info_name = 'Location'").first()[1].removeprefix("file:")
    files = [f for f in glob.glob(f"{folder}/**/*.parquet", recursive=True) if "user_pseudo_id" in pq.read_schema(f).names]
    left = {user for f in files for user in pq.ParquetFile(f).read(columns=["user_pseudo_id"])["user_pseudo_id"].to_pylist()}
    assert files and None in left and not left & gone
    requests = spark.createDataFrame([(user,) for user in gone], "user_pseudo_id string")
    assert {r.rows_removed for r in RP.erase_users(spark, layout, requests).collect()} == {0}


def test_only_times_with_a_missing_copy_are_compared(spark):
    due = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", None), (3, None, "c")], "event_timestamp long, x string, y string")
    stored = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "c", None)], due.schema)
    some_due, some_stored = RF.at_incomplete_times(due, stored)
    assert sorted(r[0] for r in some_due.collect()) == [1, 1, 3]
    assert sorted(r[0] for r in some_stored.collect()) == [1, 3]


def test_a_table_with_erased_rows_on_most_dates_is_replaced(spark, monkeypatch):
    monkeypatch.setattr(RP, "event_tables", lambda *_: {})
    monkeypatch.setattr(RP, "rewrite_partitions", None)
    layout = B.Layout(database="t_erase_most")
    rows = [source_row("open", n, [], user=user) for n, user in enumerate(["1.1", "1.1", "2.2"])]
    layout.replace(layout.source, source_df(spark, rows))
    layout.replace(layout.user_fact, project_user_fact(source_df(spark, rows)))
    found = RP.erase_users(spark, layout, spark.createDataFrame([("1.1",)], "user_pseudo_id string"))
    assert {tuple(r) for r in found.collect()} == {("source", 2, 1), ("user_fact", 2, 1)}
