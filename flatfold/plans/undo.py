"""Taking back daily refreshes, for instance after a bad export.

A refresh appends only rows above a table's mark, so the rows that it and later runs brought are exactly
those above the mark of that time. The run log holds these marks and the dates that got rows, so only
those date partitions are read and written.

All tables go back or none. First every table's remaining rows are copied; until then a failure changes
nothing. One write to the run log then decides the undo. If it stops after that, refreshes refuse to run
until another call has finished it from the copies.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flatfold.config import PARTITION_COLUMN
from flatfold.plans.build import Layout, event_tables
from flatfold.plans.refresh import (
    PARALLEL_TABLES,
    RUN_DONE,
    add_entries,
    log_entries,
    open_runs,
    table_states,
    to_micros,
    undo_in_progress,
)
from flatfold.sources.tables import drop_table, overwrite_partitions, read_table, replace_table, table_exists


def _copy_of(table: str) -> str:
    return f"{table}__remaining"


def appends_in_effect(entries: list[Row], table: str) -> list[Row]:
    """The log entries of a table's appends that no undo has taken back, oldest first.

    An append that was only started counts as well, since it may have left rows.
    """
    kept: list[Row] = []
    for r in entries:
        if r["table_name"] == table and r["status"] in ("started", "done"):
            kept.append(r)
        elif r["table_name"] == table and r["status"] == "undone":
            kept = [a for a in kept if a["mark_before"] is not None and (r["mark_after"] is None or a["mark_before"] < r["mark_after"])]
    return kept


def undo_refreshes(spark: SparkSession, layout: Layout, since: dt.datetime | str) -> DataFrame:
    """Take back every refresh whose clock is at or after ``since`` from all tables, so that they can run again.

    Rows of the first load and of earlier runs stay. Rows above a table's mark of that time go, whatever
    job has added them since. A second call removes nothing. Returns (table_name, rows_removed, row_count, mark).
    """
    tables = [layout.source, layout.user_fact, *event_tables(spark, layout)]
    entries = log_entries(spark, layout)
    if not undo_in_progress(entries):
        _decide(spark, layout, tables, entries, to_micros(since))
    removed = _finish(spark, layout)
    shown = {"source" if table == layout.source else table: n for table, n in removed.items()}
    counts = F.create_map([F.lit(x) for item in ({"": 0} | shown).items() for x in item])
    return table_states(spark, layout).select(
        "table_name", F.coalesce(counts[F.col("table_name")], F.lit(0)).cast("long").alias("rows_removed"), "row_count", "mark"
    )


def _decide(spark: SparkSession, layout: Layout, tables: list[str], entries: list[Row], since: int) -> None:
    """Copy what remains of each table's dates, then note the undo of all tables in one write."""

    def prepare(table: str) -> tuple | None:
        undone = [r for r in appends_in_effect(entries, table) if r["as_of_us"] >= since]
        dates = sorted({day for r in undone for day in r["dates"]})
        if not dates:
            return None
        mark = undone[0]["mark_before"]
        rows = read_table(spark, layout.database, table).where(F.col(PARTITION_COLUMN).isin([F.lit(day) for day in dates]))
        above = F.lit(True) if mark is None else F.col("event_timestamp") > mark
        replace_table(rows.where(~above), layout.database, _copy_of(table), partition_by=None)
        return None, None, table, None, "undoing", None, rows.where(above).count(), mark, dates

    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        prepared = [values for values in pool.map(prepare, tables) if values]
    # A run that had stopped must not go on where it was: its finished tables have lost their rows.
    stopped = [(*run, RUN_DONE, None, "done", None, None, None, []) for run in sorted(open_runs(entries)) if run[0] >= since]
    if prepared:
        add_entries(spark, layout, prepared + stopped)


def _finish(spark: SparkSession, layout: Layout) -> dict[str, int]:
    """Put the copies in place of the partitions that they were made for; returns the removed rows of each table."""
    decided = undo_in_progress(log_entries(spark, layout))

    def restore(r: Row) -> None:
        # A copy goes only after the log says that all is done, so this can be repeated.
        remaining = read_table(spark, layout.database, _copy_of(r["table_name"]))
        overwrite_partitions(remaining, layout.database, r["table_name"], r["dates"], layout.cluster_of(r["table_name"]))

    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        list(pool.map(restore, decided))
    if decided:
        add_entries(spark, layout, [(None, None, r["table_name"], None, "undone", None, r["rows_appended"], r["mark_after"], r["dates"]) for r in decided])
    for r in decided:
        if table_exists(spark, layout.database, _copy_of(r["table_name"])):
            drop_table(spark, layout.database, _copy_of(r["table_name"]))
    return {r["table_name"]: r["rows_appended"] for r in decided}
