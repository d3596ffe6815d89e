"""Stored tables: swaps, appends by name, partition rewrites and the daily refresh."""

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from flatfold.config import SOURCE_COLUMNS
from flatfold.plans import build as B
from flatfold.plans import jobs
from flatfold.plans import refresh as RF
from flatfold.sources import tables as TB
from helpers import raw_df, raw_row


def multiset(df, cols):
    from collections import Counter

    return Counter(tuple(str(r[c]) for c in cols) for r in df.collect())


def test_replace_then_read_back(spark, small):
    layout = B.Layout(database="t_replace")
    first = B.build_source_table(spark, jobs.raw_path(small), "20260112", "20260120", layout)
    n_first = first.count()
    again = B.build_source_table(spark, jobs.raw_path(small), "20260112", "20260401", layout)
    assert again.columns == SOURCE_COLUMNS
    assert again.count() == jobs.all_source(spark, small).count() > n_first
    B.build_source_table(spark, jobs.raw_path(small), "20260112", "20260401", layout)
    tables = {t.name for t in spark.catalog.listTables("t_replace")}
    assert tables == {"events_source", "events_source__v2", "events_source__v3"}


def test_a_reader_always_finds_a_complete_table(spark):
    def rows(value):
        return spark.range(0, 400, 1, 4).select(F.lit(value).alias("value"), F.expr("date'2026-01-01' + cast(id % 3 as int)").alias("event_date"))

    TB.replace_table(rows(0), "t_polled", "polled")
    seen, done = [], threading.Event()

    def poll():
        while not done.is_set():
            counts = TB.read_table(spark, "t_polled", "polled").groupBy("value").count().collect()
            seen.append([(r["value"], r["count"]) for r in counts])

    with ThreadPoolExecutor(1) as pool:
        reader = pool.submit(poll)
        for value in range(1, 5):
            TB.replace_table(rows(value), "t_polled", "polled")
        done.set()
        reader.result()
    assert len(seen) > 4 and all(len(found) == 1 and found[0][1] == 400 for found in seen)
    assert [found[0][0] for found in seen] == sorted(found[0][0] for found in seen)


def test_a_failed_build_keeps_the_old_table(spark):
    TB.replace_table(spark.range(5), "t_failed", "kept", partition_by=None)
    with pytest.raises(Exception, match="made to fail"):
        TB.replace_table(spark.range(5).where(F.raise_error(F.lit("made to fail")).isNull()), "t_failed", "kept", partition_by=None)
    assert TB.read_table(spark, "t_failed", "kept").count() == 5
    TB.replace_table(spark.range(7), "t_failed", "kept", partition_by=None)
    assert TB.read_table(spark, "t_failed", "kept").count() == 7


def test_one_frequent_key_is_spread_over_tasks(spark):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    rows = spark.range(20_000).select("id", F.lit("same").alias("name"), F.expr("date'2026-01-01'").alias("event_date"))
    sizes = TB.cluster_rows(rows, ["name"]).groupBy(F.spark_partition_id()).count().collect()
    spark.conf.unset(merging)
    assert len(sizes) > 4 and max(r["count"] for r in sizes) < 10_000


def test_a_rewrite_goes_on_from_its_complete_copy(spark, monkeypatch):
    day = dt.date(2026, 1, 1)
    rows = spark.range(10).select("id", F.lit(day).alias("event_date"))
    TB.replace_table(rows, "t_restart", "part")
    overwrite = TB.overwrite_partitions

    def lose_rows(kept, database, table, dates, cluster=None):
        overwrite(kept.where("id < 0"), database, table, dates, cluster)
        raise RuntimeError("stopped after the old rows were deleted")

    monkeypatch.setattr(TB, "overwrite_partitions", lose_rows)
    with pytest.raises(RuntimeError):
        TB.rewrite_partitions(TB.read_table(spark, "t_restart", "part").where("id > 3"), "t_restart", "part", [day])
    monkeypatch.undo()
    TB.rewrite_partitions(TB.read_table(spark, "t_restart", "part").where("id > 3"), "t_restart", "part", [day])
    assert sorted(r.id for r in TB.read_table(spark, "t_restart", "part").collect()) == [4, 5, 6, 7, 8, 9]


def test_all_shards_are_read_whatever_their_day(spark, tmp_path):
    days = ["20251231", "20260126", "20260401"]
    rows = [raw_row("open", 1, [], suffix=day, event_date=day) for day in days]
    raw_df(spark, rows).write.parquet(str(tmp_path / "intraday_events.parquet"))
    folder = str(tmp_path)
    assert jobs.all_source(spark, folder).count() == 3
    assert sum(r.n_rows for r in jobs.daily_event_counts(spark, folder).collect()) == 3
    assert jobs.write_partitioned(spark, folder).count() == 3
    assert jobs.build_source_table(spark, folder).count() == 1


def test_append_matches_by_name(spark, small):
    got = jobs.append_table(spark, small)
    assert got.columns == SOURCE_COLUMNS
    s = F.col("shard_suffix")
    raw = jobs.raw_rows(spark, small).where((s >= "20260112") & (s <= "20260201"))
    from flatfold.operators.projection import project_source

    cols = ["user_pseudo_id", "event_name", "event_date", "event_timestamp", "country", "platform", "advertising_id"]
    assert multiset(got, cols) == multiset(project_source(raw), cols)


def test_cluster_rows_sorts_each_day(spark, small):
    positions = jobs.cluster_rows(spark, small).orderBy("position").collect()
    keys = [tuple("" if v is None else v for v in (r.event_name, r.version, r.country, r.platform)) for r in positions]
    assert [r.position for r in positions] == list(range(1, len(positions) + 1))
    assert keys == sorted(keys)


def test_rebuild_dates_leaves_others(spark, small):
    got = jobs.rebuild_date_partitions(spark, small)
    layout = jobs.layout_for("rebuild_date_partitions", small)
    stored = B.read_user_fact(spark, layout)
    source = B.read_source(spark, layout)
    wanted = [dt.date.fromisoformat(d) for d in jobs.REBUILD_DATES]
    assert got.count() == source.where(F.col("event_date").isin(wanted)).count()
    assert stored.where(~F.col("event_date").isin(wanted)).count() > 0


@pytest.fixture(scope="module")
def loaded(spark, small):
    layout, _ = jobs.load_tables(spark, small, "refresh_test")
    return layout


def test_second_refresh_adds_nothing(spark, small, loaded):
    rules = jobs.name_rules(spark, small)
    first = {r.table_name: r for r in RF.refresh_all(spark, jobs.raw_path(small), loaded, "2026-02-02T06:30:00Z", rules).collect()}
    assert first["source"].rows_appended > 0
    second = RF.refresh_all(spark, jobs.raw_path(small), loaded, "2026-02-02T09:30:00Z", rules).collect()
    assert all(r.rows_appended == 0 for r in second)
    states = {r.table_name: r for r in RF.table_states(spark, loaded).collect()}
    assert states["user_fact"].row_count == states["source"].row_count
    assert states["user_fact"].mark == states["source"].mark == first["source"].mark_after


def test_next_run_takes_back_the_half_append_of_a_stopped_one(spark, small):
    layout, _ = jobs.load_tables(spark, small, "stopped_refresh_test")
    rules = jobs.name_rules(spark, small)
    stopped = RF.Refresher(spark, jobs.raw_path(small), layout, "2026-02-02T06:30:00Z", rules)
    stopped.refresh_source()
    # Only the latest new rows of user_fact get written before this run stops.
    mark, _ = RF.start_mark(stopped.run, layout.user_fact)
    rows = stopped.user_fact_rows(mark)
    top = rows.agg(F.max("event_timestamp")).first()[0]
    dates = [r[0] for r in rows.select("event_date").distinct().collect()]
    stopped.run.write(layout.user_fact, "started", mark, dates=dates)
    TB.append_table(rows.where(F.col("event_timestamp") == top), layout.database, layout.user_fact)

    RF.refresh_all(spark, jobs.raw_path(small), layout, "2026-02-03T06:30:00Z", rules).collect()
    states = {r.table_name: r for r in RF.table_states(spark, layout).collect()}
    assert states["user_fact"].row_count == states["source"].row_count
    by_event = {r.event_name: r["count"] for r in B.read_source(spark, layout).groupBy("event_name").count().collect()}
    assert {t: s.row_count for t, s in states.items() if t in by_event} == {t: by_event[t] for t in states if t in by_event}


def test_single_refresh_repeated_returns_no_rows(spark, small):
    layout, _ = jobs.load_tables(spark, small, "repeated_refresh_test")
    run = (spark, jobs.raw_path(small), layout, "2026-02-02T06:30:00Z")
    assert RF.refresh_source_table(*run).count() > 0
    assert RF.refresh_source_table(*run).count() == 0
    assert RF.refresh_user_fact(*run).count() > 0
    assert RF.refresh_user_fact(*run).count() == 0


def test_failed_rewrite_keeps_the_old_partition(spark):
    rows = spark.sql("select id, date'2026-01-01' + cast(id % 2 as int) as event_date from range(10)")
    TB.replace_table(rows, "t_rewrite", "kept")
    day = dt.date(2026, 1, 1)
    failing = rows.withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made to fail"):
        TB.overwrite_partitions(failing, "t_rewrite", "kept", [day])
    assert TB.read_table(spark, "t_rewrite", "kept").count() == 10
    TB.overwrite_partitions(rows.where("id < 4"), "t_rewrite", "kept", [day])
    assert sorted(r.id for r in TB.read_table(spark, "t_rewrite", "kept").collect()) == [0, 1, 2, 3, 5, 7, 9]
