"""Daily incremental loads of the source table, user_fact and the event tables.

Every target keeps one piece of state, its mark: the greatest ``event_timestamp`` it
holds. A refresh appends the rows strictly above the mark and strictly below the UTC
midnight that starts the run's day, with one ``as_of`` clock for every table. The source
is refreshed first, so the derived tables see the same day's rows.

A small run log holds the marks, so no run scans a table for its mark unless something
else changed it. One grouped pass counts the new rows of all derived tables. Tables that
took part in the run before read only the dates that the source has just gained.

Plain Parquet has no transactions, so appends are bracketed by entries in the log: marks
and touched dates before the write, row counts after it. A run that stopped part way is
resumed by calling it again with the same ``as_of``: finished tables are skipped, and a
table whose append was started but not recorded as finished first has the rows above its
recorded mark removed from the recorded dates, then is appended again. A run with another
``as_of`` first does the same clean-up for every unfinished run, so half an append never
raises a table's mark. Runs of one property must not overlap.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatfold.config import (
    PARTITION_COLUMN,
    SOURCE_COLUMNS,
    USER_FACT_COLUMNS,
    NameRules,
)
from flatfold.functions.dates import as_utc, day_start_micros, suffix_start_micros
from flatfold.operators.incremental import after_high_water_mark, before_day_cutoff, high_water_mark
from flatfold.operators.projection import flatten_event, project_source, project_user_fact, source_columns
from flatfold.plans.build import FlattenOptions, Layout, event_tables, read_source, read_user_fact
from flatfold.sources.shards import read_raw, recent_shard_window, recent_shards, scan_recent_shards, task_count
from flatfold.sources.tables import (
    append_table,
    drop_table,
    ensure_database,
    overwrite_partitions,
    read_table,
    replace_table,
    quote,
    rewrite_partitions,
    stored_table,
    table_exists,
    write_partitioned,
)

log = logging.getLogger(__name__)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("as_of_us", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("stored_in", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("mark_before", T.LongType()),
        T.StructField("rows_appended", T.LongType()),
        T.StructField("mark_after", T.LongType()),
        T.StructField("dates", T.ArrayType(T.DateType())),
    ]
)
RUN_DONE = "*"
DAY_US = 86_400_000_000
PARALLEL_TABLES = 6
STATS_SCHEMA = "table_name string, rows_appended bigint, mark_after bigint"


@dataclass
class TableRefresh:
    table_name: str
    rows_appended: int
    mark_after: int | None
    mark_before: int | None


@dataclass
class NewRows:
    """How many rows a table gets, the greatest event_timestamp among them, and their dates."""

    n: int = 0
    top: int | None = None
    dates: frozenset[dt.date] = frozenset()

    def __add__(self, other: NewRows) -> NewRows:
        tops = [top for top in (self.top, other.top) if top is not None]
        return NewRows(self.n + other.n, max(tops, default=None), self.dates | other.dates)


def to_micros(as_of: dt.datetime | str) -> int:
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (as_utc(as_of) - epoch) // dt.timedelta(microseconds=1)


def log_entries(spark: SparkSession, layout: Layout) -> list[Row]:
    """All entries of the run log in their order; it grows by a few per table and day."""
    if not table_exists(spark, layout.database, layout.run_log):
        return []
    return sorted(read_table(spark, layout.database, layout.run_log).collect(), key=lambda r: r["seq"])


def add_entries(spark: SparkSession, layout: Layout, values: list[tuple]) -> None:
    """Store entries, given without their numbers, in one file."""
    first = time.time_ns() // 1000
    rows = spark.createDataFrame([(first + i, *v) for i, v in enumerate(values)], LOG_SCHEMA).coalesce(1)
    write_partitioned(rows, layout.database, layout.run_log, "append", partition_by=None)


def open_runs(entries: list[Row]) -> set[tuple[int, int]]:
    """(clock, attempt) of the runs that stopped before their end."""
    runs = {(r["as_of_us"], r["attempt"]) for r in entries if r["as_of_us"] is not None}
    return runs - {(r["as_of_us"], r["attempt"]) for r in entries if r["table_name"] == RUN_DONE}


def undo_in_progress(entries: list[Row]) -> list[Row]:
    """The entries of an undo that was decided but not finished."""
    last = {r["table_name"]: r for r in entries if r["status"] in ("undoing", "undone")}
    return [r for r in last.values() if r["status"] == "undoing"]


class RunLog:
    """What was appended to which table, and their marks: one entry per table and step of a run.

    The whole log is read once, since it grows by a few entries per table and day.
    """

    def __init__(self, spark: SparkSession, layout: Layout, as_of: dt.datetime | str):
        self.spark = spark
        self.layout = layout
        ensure_database(spark, layout.database)
        if not table_exists(spark, layout.database, layout.run_log):
            write_partitioned(spark.createDataFrame([], LOG_SCHEMA), layout.database, layout.run_log, "overwrite", None)
        self.entries = log_entries(spark, layout)
        if undo_in_progress(self.entries):
            raise RuntimeError("an undo of refreshes stopped part way; call undo_refreshes again to finish it")
        self.pending: list[Row] = []
        self.start(as_of)

    def start(self, as_of: dt.datetime | str) -> None:
        """Begin a run of this clock, or go on with one that stopped."""
        self.as_of_us = to_micros(as_of)
        self.attempt = 0
        self.versions: dict[str, str] = {}
        for as_of_us, attempt in sorted(self._open_runs(), reverse=True):
            if as_of_us != self.as_of_us:
                self._take_back(as_of_us, attempt)
        attempts = [r["attempt"] for r in self.entries if r["as_of_us"] == self.as_of_us]
        if attempts:
            self.attempt = max(attempts)
            if (self.as_of_us, self.attempt) not in self._open_runs():
                self.attempt += 1

    def _stored_in(self, table: str) -> str:
        """The version of a table, looked up once in a run, since only other jobs replace tables."""
        if table not in self.versions:
            self.versions[table] = stored_table(self.spark, self.layout.database, table)
        return self.versions[table]

    def _open_runs(self) -> set[tuple[int, int]]:
        return open_runs(self.entries)

    def _take_back(self, as_of_us: int, attempt: int) -> None:
        """Remove the half-written appends of a stopped run of another clock, and close the run."""
        own = [r for r in self.entries if (r["as_of_us"], r["attempt"]) == (as_of_us, attempt)]
        done = {r["table_name"] for r in own if r["status"] == "done"}
        for r in own:
            if r["status"] == "started" and r["table_name"] not in done:
                _remove_partial_append(self.spark, self.layout, r["table_name"], r["mark_before"], r["dates"])
                self.note(r["table_name"], "changed", None)
        self.as_of_us, current = as_of_us, self.as_of_us
        self.attempt, own_attempt = attempt, self.attempt
        self.write(RUN_DONE, "done", None)
        self.as_of_us, self.attempt = current, own_attempt

    def _latest(self, table: str, *statuses: str) -> Row | None:
        """The latest entry of this run for a table with one of the statuses."""
        run = (self.as_of_us, self.attempt)
        own = (r for r in reversed(self.entries) if r["table_name"] == table and (r["as_of_us"], r["attempt"]) == run)
        return next((r for r in own if r["status"] in statuses), None)

    def done(self, table: str) -> Row | None:
        return self._latest(table, "done")

    def started(self, table: str) -> Row | None:
        return self._latest(table, "started")

    def state(self, table: str) -> Row | None:
        """The entry that holds a table's mark; None if the table was changed or replaced since, or is new."""
        last = next((r for r in reversed(self.entries) if r["table_name"] == table and r["status"] != "started"), None)
        if last is None or last["status"] in ("changed", "undone"):
            return None
        return last if last["stored_in"] == self._stored_in(table) else None

    def in_step(self, table: str) -> bool:
        """Whether the table has all rows that the source held before this run's append to it."""
        own, gained = self.state(table), self.done(self.layout.source)
        if own is None or gained is None or gained["mark_before"] is None or self.state(self.layout.source) is None:
            return False
        source = [r for r in self.entries if r["table_name"] == self.layout.source and r["status"] != "started"]
        before = [r for r in source if (r["as_of_us"], r["attempt"]) != (self.as_of_us, self.attempt)]
        # A source that was built past the cutoff of the table's last run held rows that the table still lacks.
        cutoff = own["as_of_us"] - own["as_of_us"] % DAY_US
        return bool(before) and own["seq"] > before[-1]["seq"] and gained["mark_before"] < cutoff

    def note(self, table: str, status: str, mark_before, rows=None, mark_after=None, dates=(), of_run: bool = True) -> None:
        """Add an entry that is stored with the next ``write``."""
        seq = max(self.entries[-1]["seq"] + 1 if self.entries else 0, time.time_ns() // 1000)
        stored_in = None if table == RUN_DONE else self._stored_in(table)
        run = (self.as_of_us, self.attempt) if of_run and status != "changed" else (None, None)
        values = (seq, *run, table, stored_in, status, mark_before, rows, mark_after, sorted(dates))
        self.pending.append(Row(**dict(zip(LOG_SCHEMA.names, values))))
        self.entries.append(self.pending[-1])

    def flush(self) -> None:
        if self.pending:
            rows = self.spark.createDataFrame([tuple(r) for r in self.pending], LOG_SCHEMA).coalesce(1)
            write_partitioned(rows, self.layout.database, self.layout.run_log, "append", partition_by=None)
            self.pending = []

    def write(self, table: str, status: str, mark_before, rows=None, mark_after=None, dates=()) -> None:
        self.note(table, status, mark_before, rows, mark_after, dates)
        self.flush()

    def finish_run(self) -> None:
        self.write(RUN_DONE, "done", None)


def note_change(spark: SparkSession, layout: Layout, *tables: str) -> None:
    """Tell later refreshes that something else changed these tables, so that they look up the marks again."""
    if table_exists(spark, layout.database, layout.run_log):
        add_entries(spark, layout, [(None, None, t, None, "changed", None, None, None, []) for t in tables])


def _remove_partial_append(spark: SparkSession, layout: Layout, table: str, mark_before, dates) -> None:
    """Drop the rows above the recorded mark from the recorded dates of a table."""
    if dates:
        rows = read_table(spark, layout.database, table)
        kept = rows.where(F.lit(False) if mark_before is None else F.col("event_timestamp") <= F.lit(mark_before))
        rewrite_partitions(kept, layout.database, table, list(dates))


def start_mark(run: RunLog, table: str) -> tuple[int | None, bool]:
    """The mark a table's append starts from, and whether a partial append must be removed first."""
    partial = run.started(table)
    if partial is not None:
        return partial["mark_before"], True
    state = run.state(table)
    if state is not None:
        return state["mark_after"], False
    return high_water_mark(read_table(run.spark, run.layout.database, table, ["event_timestamp"])), False


def clean_start(run: RunLog, table: str) -> int | None:
    """The mark a table's append starts from, after removing what a stopped attempt left of it."""
    mark, partial = start_mark(run, table)
    if partial:
        _remove_partial_append(run.spark, run.layout, table, mark, run.started(table)["dates"])
    return mark


def new_rows_by_event(rows: DataFrame) -> dict[str | None, NewRows]:
    """New rows of each event name, in one grouped pass."""
    found = rows.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_timestamp").alias("top"), F.collect_set(PARTITION_COLUMN).alias("dates")
    )
    return {r["event_name"]: NewRows(r["n"], r["top"], frozenset(r["dates"])) for r in found.collect()}


def finished(run: RunLog, table: str) -> TableRefresh | None:
    """The outcome of a table that this run has finished already."""
    r = run.done(table)
    return None if r is None else TableRefresh(table, r["rows_appended"], r["mark_after"], r["mark_before"])


def note_done(run: RunLog, table: str, mark: int | None, new: NewRows) -> TableRefresh:
    after = max((top for top in (mark, new.top) if top is not None), default=None)
    run.note(table, "done", mark, new.n, after, new.dates)
    return TableRefresh(table, new.n, after, mark)


def exported_rows(spark: SparkSession, raw_path: str) -> DataFrame:
    """The whole export as source rows, each with its shard."""
    return read_raw(spark, raw_path).select("shard_suffix", *source_columns())


def in_time_order_by_shard(exported: DataFrame) -> DataFrame:
    """The rows with few shards in a task, each shard by time, so that a run can skip stored rows outside its bounds."""
    # The second key splits a large shard among several tasks.
    spread = exported.repartition(task_count(exported), "shard_suffix", F.col("event_timestamp") % 16)
    return spread.sortWithinPartitions("shard_suffix", "event_timestamp")


class Refresher:
    """One daily refresh run at a fixed clock, over one property's tables.

    ``exported`` are the export's rows as ``exported_rows`` gives them, if they are stored already.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_path: str,
        layout: Layout,
        as_of: dt.datetime | str,
        rules: NameRules = NameRules(),
        options: FlattenOptions = FlattenOptions(),
        lookback_days: int = 2,
        run: RunLog | None = None,
        exported: DataFrame | None = None,
    ):
        self.spark = spark
        self.exported = exported_rows(spark, raw_path) if exported is None else exported
        self.layout = layout
        self.as_of = as_utc(as_of)
        self.rules = rules
        self.options = options
        self.lookback_days = lookback_days
        self.cutoff = day_start_micros(self.as_of)
        if run is None:
            run = RunLog(spark, layout, self.as_of)
        else:
            run.start(self.as_of)
        self.run = run

    def _bounded(self, df: DataFrame, mark: int | None) -> DataFrame:
        return before_day_cutoff(after_high_water_mark(df, mark), self.as_of)

    def source_rows(self, mark: int | None) -> DataFrame:
        """New source rows from the recent shards: mark < event_timestamp < cutoff."""
        return self._bounded(recent_shards(self.exported, self.as_of, self.lookback_days), mark).select(*SOURCE_COLUMNS)

    def user_fact_rows(self, mark: int | None) -> DataFrame:
        source = read_source(self.spark, self.layout)
        return project_user_fact(self._bounded(source, mark), self.options.on_duplicate)

    def event_rows(self, name: str, keys: list[tuple[str, str]], source: DataFrame | None = None):
        def rows(mark: int | None) -> DataFrame:
            base = read_source(self.spark, self.layout) if source is None else source
            return flatten_event(
                self._bounded(base, mark),
                name,
                keys,
                self.rules.extras_for(name),
                self.options.on_error,
                self.options.on_duplicate,
            )

        return rows

    def refresh_source(self) -> TableRefresh:
        run, table = self.run, self.layout.source
        if finished(run, table):
            return finished(run, table)
        mark = clean_start(run, table)
        first, _ = recent_shard_window(self.as_of, self.lookback_days)
        if mark is not None and mark < suffix_start_micros(first):
            log.warning("%s: mark %s is older than the first shard read (%s); rows in between are not loaded", table, mark, first)
        rows = self.source_rows(mark)
        new = sum(new_rows_by_event(rows).values(), NewRows())
        if new.n:
            run.write(table, "started", mark, dates=new.dates)
            append_table(rows, self.layout.database, table, cluster=self.layout.cluster_of(table))
        return note_done(run, table, mark, new)

    def _new_rows(self, marks: dict[str, int | None]) -> tuple[DataFrame, dict[str, NewRows]]:
        """Source rows that hold all new rows of these derived tables, and how many each table gets."""
        source = read_source(self.spark, self.layout)
        if all(self.run.in_step(table) for table in marks):
            gained = self.run.done(self.layout.source)
            if not gained["rows_appended"]:
                return source, {table: NewRows() for table in marks}
            # The dates prune the partitions; older rows of the same dates are in the tables already.
            source = source.where(F.col(PARTITION_COLUMN).isin([F.lit(d) for d in gained["dates"]]))
            source = self._bounded(source, gained["mark_before"])
        else:
            source = self._bounded(source, None if None in marks.values() else min(marks.values()))
        counts: dict[str, NewRows] = {}
        if self.layout.user_fact in marks:
            counts[self.layout.user_fact] = sum(new_rows_by_event(after_high_water_mark(source, marks[self.layout.user_fact])).values(), NewRows())
        events = {table: mark for table, mark in marks.items() if table != self.layout.user_fact}
        if events:
            own_mark = F.create_map([F.lit(x) for table, mark in events.items() for x in (table, -1 << 63 if mark is None else mark)])
            above = source.where(F.col("event_name").isin(list(events))).where(F.col("event_timestamp") > own_mark[F.col("event_name")])
            by_event = new_rows_by_event(above)
            counts |= {table: by_event.get(table, NewRows()) for table in events}
        return source, counts

    def refresh_derived(self, plan: dict[str, list[tuple[str, str]] | None]) -> list[TableRefresh]:
        """Append to each table of ``plan`` its new rows: event tables by their keys, user_fact by None."""
        run = self.run
        marks = {table: clean_start(run, table) for table in plan if run.done(table) is None}
        if marks:
            source, counts = self._new_rows(marks)
            growing = [table for table in marks if counts[table].n]
            for table in growing:
                run.note(table, "started", marks[table], dates=counts[table].dates)
            run.flush()

            def append(table: str) -> None:
                if plan[table] is None:
                    rows = project_user_fact(self._bounded(source, marks[table]), self.options.on_duplicate)
                else:
                    rows = self.event_rows(table, plan[table], source)(marks[table])
                append_table(rows, self.layout.database, table, cluster=self.layout.cluster_of(table))

            # A day's rows of one event leave most executors idle, so a few tables are written at once.
            with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
                list(pool.map(append, growing))
            for table, mark in marks.items():
                note_done(run, table, mark, counts[table])
        return [finished(run, table) for table in plan]

    def refresh_user_fact(self) -> TableRefresh:
        return self.refresh_derived({self.layout.user_fact: None})[0]

    def refresh_event_tables(self) -> list[TableRefresh]:
        return self.refresh_derived(event_tables(self.spark, self.layout))

    def refresh_all(self, plan: dict[str, list[tuple[str, str]]] | None = None) -> list[TableRefresh]:
        """Source first, then user_fact and every event table, then the run is marked finished."""
        events = event_tables(self.spark, self.layout) if plan is None else plan
        out = [self.refresh_source(), *self.refresh_derived({self.layout.user_fact: None, **events})]
        self.run.finish_run()
        return out

    def stats(self, results: list[TableRefresh]) -> DataFrame:
        rows = [
            ("source" if r.table_name == self.layout.source else r.table_name, r.rows_appended, r.mark_after)
            for r in results
        ]
        return self.spark.createDataFrame(rows, STATS_SCHEMA)


def refresh_source_table(
    spark: SparkSession, raw_path: str, layout: Layout, as_of, lookback_days: int = 2
) -> DataFrame:
    """Append the new rows of the recent shards to the source table; returns the appended rows."""
    r = Refresher(spark, raw_path, layout, as_of, lookback_days=lookback_days)
    done = r.refresh_source()
    r.run.finish_run()
    return r.source_rows(done.mark_before)


def refresh_user_fact(
    spark: SparkSession,
    raw_path: str,
    layout: Layout,
    as_of,
    options: FlattenOptions = FlattenOptions(),
    lookback_days: int = 2,
) -> DataFrame:
    """Refresh the source, then append to user_fact its new rows; returns the rows appended to user_fact."""
    r = Refresher(spark, raw_path, layout, as_of, options=options, lookback_days=lookback_days)
    r.refresh_source()
    done = r.refresh_user_fact()
    r.run.finish_run()
    return r.user_fact_rows(done.mark_before)


def refresh_event_tables(
    spark: SparkSession,
    raw_path: str,
    layout: Layout,
    as_of,
    rules: NameRules = NameRules(),
    options: FlattenOptions = FlattenOptions(),
    lookback_days: int = 2,
) -> DataFrame:
    """Refresh the source, then each event table from the stored spec, each with its own mark."""
    r = Refresher(spark, raw_path, layout, as_of, rules, options, lookback_days)
    r.refresh_source()
    done = r.refresh_event_tables()
    r.run.finish_run()
    return r.stats(done)


def refresh_all(
    spark: SparkSession,
    raw_path: str,
    layout: Layout,
    as_of,
    rules: NameRules = NameRules(),
    options: FlattenOptions = FlattenOptions(),
    lookback_days: int = 2,
) -> DataFrame:
    """The daily update of every table with one clock; resumes a stopped run of the same as_of."""
    r = Refresher(spark, raw_path, layout, as_of, rules, options, lookback_days)
    return r.stats(r.refresh_all())


def replay_daily_refreshes(
    spark: SparkSession,
    raw_path: str,
    layout: Layout,
    schedule: DataFrame,
    rules: NameRules = NameRules(),
    options: FlattenOptions = FlattenOptions(),
    lookback_days: int = 2,
) -> list[dt.datetime]:
    """Run refresh_all for every schedule row that ran, in as_of order (ties by run_id).

    The shards that the runs read are first stored by shard, so that each run reads its own few shards
    and not the whole export.
    """
    ran = schedule.where(F.col("ran")).select("run_id", F.unix_micros("as_of").alias("as_of_us"))
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    clocks = [
        epoch + dt.timedelta(microseconds=r["as_of_us"])
        for r in ran.orderBy("as_of_us", "run_id").toLocalIterator()
    ]
    if not clocks:
        return clocks
    first, last = recent_shard_window(clocks[0], lookback_days)[0], recent_shard_window(clocks[-1], lookback_days)[1]
    by_shard = f"{layout.source}__by_shard"
    needed = exported_rows(spark, raw_path).where(F.col("shard_suffix").between(F.lit(first), F.lit(last)))
    replace_table(in_time_order_by_shard(needed), layout.database, by_shard, partition_by="shard_suffix")
    exported = read_table(spark, layout.database, by_shard)
    run, plan = None, event_tables(spark, layout)
    for as_of in clocks:
        refresher = Refresher(spark, raw_path, layout, as_of, rules, options, lookback_days, run, exported)
        refresher.refresh_all(plan)
        run = refresher.run
    drop_table(spark, layout.database, by_shard)
    return clocks


def table_states(spark: SparkSession, layout: Layout) -> DataFrame:
    """(table_name, row_count, mark) of the source, user_fact and every event table."""
    names = [layout.source, layout.user_fact, *event_tables(spark, layout)]
    parts = [
        read_table(spark, layout.database, t).agg(
            F.lit("source" if t == layout.source else t).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.max("event_timestamp").alias("mark"),
        )
        for t in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_copies(due: DataFrame, stored: DataFrame) -> DataFrame:
    """Each distinct row of ``due`` as often as it occurs there beyond its copies in ``stored``.

    Rows compare on all columns of ``due``, nulls and NaN as equal. Both sides are tagged and
    grouped once, partially aggregated before the shuffle.
    """
    columns = [quote(c) for c in due.columns]
    tagged = due.withColumn("_copies", F.lit(1)).unionByName(stored.withColumn("_copies", F.lit(-1)))
    needed = tagged.groupBy(*columns).agg(F.sum("_copies").alias("_copies")).where("_copies > 0")
    return needed.select(*columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy")


def at_incomplete_times(due: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides' rows at those times at which ``stored`` lacks a copy of some row of ``due``.

    Found by a hash of each row, so that few whole rows are left to compare.
    """

    def tagged(rows: DataFrame, copies: int) -> DataFrame:
        # As JSON, which tells apart which of two neighbouring columns is null.
        whole = F.xxhash64(F.to_json(F.struct(*[quote(c) for c in due.columns])))
        return rows.select("event_timestamp", whole.alias("row"), F.lit(copies).alias("copies"))

    counts = tagged(due, 1).unionByName(tagged(stored, -1)).groupBy("event_timestamp", "row").agg(F.sum("copies").alias("copies"))
    times = counts.where("copies > 0").select("event_timestamp").distinct()
    return due.join(times, "event_timestamp", "left_semi"), stored.join(times, "event_timestamp", "left_semi")


def recover_late_rows(
    spark: SparkSession, raw_path: str, layout: Layout, as_of, lookback_days: int = 2
) -> DataFrame:
    """Append the window's rows that the table lacks, copy for copy; returns the appended rows.

    Each distinct row gets (copies in window - copies stored) new copies, never fewer than zero.
    """
    window = project_source(scan_recent_shards(spark, raw_path, as_of, lookback_days))
    window = before_day_cutoff(window, as_of).select(*SOURCE_COLUMNS)
    dates = [r[0] for r in window.select(PARTITION_COLUMN).distinct().collect()]
    stored = read_source(spark, layout).where(F.col(PARTITION_COLUMN).isin([F.lit(d) for d in dates]))
    missing = missing_copies(window, stored)
    staging = f"{layout.source}__recovered"
    replace_table(missing, layout.database, staging)
    recovered = read_table(spark, layout.database, staging, SOURCE_COLUMNS)
    if recovered.limit(1).count():
        append_table(recovered, layout.database, layout.source, cluster=layout.cluster_of(layout.source))
        note_change(spark, layout, layout.source)
    return recovered


def rebuild_date_partitions(
    spark: SparkSession, layout: Layout, dates: list[str], options: FlattenOptions = FlattenOptions()
) -> DataFrame:
    """Replace the given event_date partitions of user_fact from the current source."""
    wanted = [F.lit(d).cast("date") for d in dates]
    source = read_source(spark, layout).where(F.col(PARTITION_COLUMN).isin(wanted))
    rows = project_user_fact(source, options.on_duplicate)
    overwrite_partitions(rows, layout.database, layout.user_fact, dates, cluster=layout.cluster_of(layout.user_fact))
    note_change(spark, layout, layout.user_fact)
    return read_user_fact(spark, layout).where(F.col(PARTITION_COLUMN).isin(wanted))
