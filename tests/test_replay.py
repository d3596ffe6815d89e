"""The daily refreshes of a whole calendar against a replay in plain Python."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from flatfold.plans import build as B
from flatfold.plans import jobs
from flatfold.plans import refresh as RF
from flatfold.sources.shards import recent_shards

DAY = 86_400_000_000


def replay(folder, events):
    """{table: [event_timestamp, ...]} after the scheduled runs, from (shard, time, name) triples."""
    raw = pq.read_table(f"{folder}/intraday_events.parquet", columns=["shard_suffix", "event_timestamp", "event_name"]).to_pylist()
    rows = [(r["shard_suffix"], r["event_timestamp"], r["event_name"]) for r in raw]
    source = [r for r in rows if "20260112" <= r[0] < jobs.REPLAY_LOAD_END]
    tables = {"user_fact": [r[1] for r in source]} | {e: [r[1] for r in source if r[2] == e] for e in events}
    runs = sorted((r["as_of"], r["run_id"]) for r in pq.read_table(f"{folder}/refresh_schedule.parquet").to_pylist() if r["ran"])
    for as_of, _ in runs:
        today = as_of.date()
        cutoff = (today - dt.date(1970, 1, 1)).days * DAY
        window = {(today - dt.timedelta(days=n)).strftime("%Y%m%d") for n in range(3)}
        mark = max(r[1] for r in source)
        source += [r for r in rows if r[0] in window and mark < r[1] < cutoff]
        for table, times in tables.items():
            mark = max(times, default=-1)
            times += [r[1] for r in source if (table == "user_fact" or r[2] == table) and mark < r[1] < cutoff]
    return tables | {"source": [r[1] for r in source]}


def test_replay_matches_plain_python(spark, small):
    found = {r.table_name: (r.row_count, r.mark) for r in jobs.replay_daily_refreshes(spark, small).collect()}
    expected = replay(small, set(found) - {"source", "user_fact"})
    assert found == {table: (len(times), max(times, default=None)) for table, times in expected.items()}


def test_rows_past_the_cutoff_reach_the_derived_tables_later(spark, small):
    """A source that was built into the day of the run holds rows that only the next run may pass on."""
    layout = B.Layout(database="t_past_cutoff")
    path, rules = jobs.raw_path(small), jobs.name_rules(spark, small)
    B.initial_load(spark, path, layout, "20260112", "20260128", "20260126", rules)
    B.build_source_table(spark, path, "20260112", "20260201", layout)
    for as_of in ("2026-01-30T06:30:00Z", "2026-02-02T06:30:00Z"):
        RF.refresh_all(spark, path, layout, as_of, rules)
    # user_fact takes all source rows above the mark that it had, whichever run brought them into the source.
    first = B.project_source(B.scan_shard_range(spark, path, "20260112", "20260128"))
    mark = first.agg({"event_timestamp": "max"}).first()[0]
    newer = B.read_source(spark, layout).where(f"event_timestamp > {mark}").count()
    assert B.read_user_fact(spark, layout).count() == first.count() + newer


@pytest.mark.parametrize("changed", [False, True])
def test_marks_come_from_the_log_until_something_else_changes_a_table(spark, small, changed):
    layout = B.Layout(database=f"t_marks_{changed}".lower())
    path, rules = jobs.raw_path(small), jobs.name_rules(spark, small)
    B.initial_load(spark, path, layout, "20260112", "20260201", "20260126", rules)
    RF.refresh_all(spark, path, layout, "2026-02-02T06:30:00Z", rules)
    if changed:
        B.build_user_fact(spark, layout)
    run = RF.RunLog(spark, layout, "2026-02-03T06:30:00Z")
    assert (run.state(layout.user_fact) is None) == changed
    assert run.state(layout.source) is not None
    assert RF.start_mark(run, layout.user_fact)[0] == RF.high_water_mark(B.read_user_fact(spark, layout))


def test_each_replayed_run_reads_only_its_own_shards(spark, small, monkeypatch):
    read = []

    class Reads:
        def __init__(self, spark, raw_path, layout, as_of, rules, options, lookback_days, run, exported):
            self.run = None
            read.append(recent_shards(exported, as_of, lookback_days).inputFiles())

        def refresh_all(self, plan):
            pass

    monkeypatch.setattr(RF, "event_tables", lambda *_: {})
    monkeypatch.setattr(RF, "Refresher", Reads)
    layout = B.Layout(database="t_own_shards")
    RF.ensure_database(spark, layout.database)
    RF.replay_daily_refreshes(spark, jobs.raw_path(small), layout, jobs.schedule(spark, small))
    assert len(read) == 30
    assert all(len({file.split("/")[-2] for file in files}) <= 3 for files in read)


def test_shards_are_stored_in_time_order(spark):
    rows = spark.range(2000).selectExpr("cast(id % 3 as string) as shard_suffix", "(id * 7919) % 2000 as event_timestamp")
    tasks = RF.in_time_order_by_shard(rows).rdd.glom().collect()
    assert sorted(r for task in tasks for r in task) == sorted(rows.collect())
    assert all(task == sorted(task) for task in tasks)
