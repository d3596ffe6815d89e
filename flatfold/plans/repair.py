"""Repairs of the stored tables: rows that the daily refreshes left out, and users who must be erased.

The mark rule never loads a row that arrives at or below a table's mark, nor rows of shards that no
run read. ``late_row_loss`` counts them, ``backfill_missed_runs`` appends them. ``erase_users`` removes
all rows of given users and rewrites only the date partitions that hold some.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatfold.config import PARTITION_COLUMN, SOURCE_COLUMNS, NameRules
from flatfold.operators.incremental import before_day_cutoff
from flatfold.operators.projection import project_source, project_user_fact
from flatfold.plans.build import FlattenOptions, Layout, event_table_plan, event_tables
from flatfold.plans.refresh import PARALLEL_TABLES, at_incomplete_times, missing_copies, note_change, table_states
from flatfold.sources.shards import read_raw
from flatfold.sources.tables import (
    append_table,
    drop_earlier_version,
    drop_table,
    finish_rewrite,
    read_table,
    replace_table,
    rewrite_partitions,
    table_columns,
)


def shown_name(layout: Layout, table: str) -> str:
    return "source" if table == layout.source else table


def late_row_loss(spark: SparkSession, raw_path: str, layout: Layout, as_of: dt.datetime | str) -> DataFrame:
    """Per table and event_date, the rows due before the cutoff of ``as_of``, and how many the table lacks.

    Due rows are those that a build from all shards would give. They are counted for all tables in one
    pass over the export, the stored ones by their dates alone.
    """
    events = list(event_tables(spark, layout))
    due = before_day_cutoff(project_source(read_raw(spark, raw_path)), as_of)
    own_table = F.when(F.col("event_name").isin(events), F.col("event_name"))
    tables = F.array_compact(F.array(F.lit(layout.source), F.lit(layout.user_fact), own_table))
    by_name = due.groupBy("event_name", PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n"))
    due_rows = by_name.select(F.explode(tables).alias("table_name"), PARTITION_COLUMN, "n")
    due_rows = due_rows.groupBy("table_name", PARTITION_COLUMN).agg(F.sum("n").alias("due_rows"))

    stored = None
    for table in [layout.source, layout.user_fact, *events]:
        rows = before_day_cutoff(read_table(spark, layout.database, table), as_of).groupBy(PARTITION_COLUMN)
        counts = rows.agg(F.count(F.lit(1)).alias("stored_rows")).withColumn("table_name", F.lit(table))
        stored = counts if stored is None else stored.unionByName(counts)
    lost = F.greatest(F.col("due_rows") - F.coalesce("stored_rows", F.lit(0)), F.lit(0))
    name = F.when(F.col("table_name") == layout.source, "source").otherwise(F.col("table_name"))
    return due_rows.join(stored, ["table_name", PARTITION_COLUMN], "left").select(
        name.alias("table_name"), PARTITION_COLUMN, "due_rows", lost.alias("lost_rows")
    )


def backfill_missed_runs(
    spark: SparkSession,
    raw_path: str,
    layout: Layout,
    as_of: dt.datetime | str,
    rules: NameRules = NameRules(),
    options: FlattenOptions = FlattenOptions(),
) -> DataFrame:
    """Append to every table the rows due before the cutoff of ``as_of`` that it lacks, copy for copy.

    Only dates on which a table holds fewer rows than are due are compared row by row. The due rows of
    these dates are read from the export once and stored in the source's layout. Stored rows
    stay as they are, so a call after a failure, or a second one, appends only what is still missing.
    Returns (table_name, rows_appended, row_count, mark).
    """
    events = event_tables(spark, layout)
    lost = late_row_loss(spark, raw_path, layout, as_of).where("lost_rows > 0").select("table_name", PARTITION_COLUMN).collect()
    dates: dict[str, list[dt.date]] = {}
    for r in lost:
        dates.setdefault(layout.source if r["table_name"] == "source" else r["table_name"], []).append(r[PARTITION_COLUMN])

    all_due = f"{layout.source}__due"
    if dates:
        # The raw date text is filtered, so that the export's reader can skip other days.
        texts = sorted({day.strftime("%Y%m%d") for days in dates.values() for day in days})
        raw = read_raw(spark, raw_path).where(F.col("event_date").isin(texts))
        due_rows = before_day_cutoff(project_source(raw), as_of)
        replace_table(due_rows, layout.database, all_due, list(layout.source_cluster), layout.partition_by)

    def fill(table: str) -> tuple[str, int]:
        wanted = F.col(PARTITION_COLUMN).isin([F.lit(d) for d in dates[table]])
        due = read_table(spark, layout.database, all_due, SOURCE_COLUMNS).where(wanted)
        if table == layout.user_fact:
            due = project_user_fact(due, options.on_duplicate)
        elif table != layout.source:
            due = event_table_plan(due, table, events[table], rules, options)
        stored = read_table(spark, layout.database, table, due.columns).where(wanted)
        # Stored first, since the comparison reads the table that the rows go to.
        staging = f"{table}__missing"
        replace_table(missing_copies(*at_incomplete_times(due, stored)), layout.database, staging, partition_by=None)
        missing = read_table(spark, layout.database, staging, table_columns(spark, layout.database, table))
        n = missing.count()
        if n:
            append_table(missing, layout.database, table, cluster=layout.cluster_of(table))
        drop_table(spark, layout.database, staging)
        return shown_name(layout, table), n

    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        appended = dict(pool.map(fill, dates))
    if dates:
        drop_table(spark, layout.database, all_due)
    note_change(spark, layout, *dates)
    counts = F.create_map([F.lit(x) for item in ({"": 0} | appended).items() for x in item])
    return table_states(spark, layout).select(
        "table_name", F.coalesce(counts[F.col("table_name")], F.lit(0)).cast("long").alias("rows_appended"), "row_count", "mark"
    )


def erase_users(spark: SparkSession, layout: Layout, users: DataFrame) -> DataFrame:
    """Remove every row of the given users (user_pseudo_id) from the source, user_fact and every event table.

    Ids compare exactly; rows without one stay. Only date partitions that hold such a row are
    rewritten, or the table is replaced if that is most of them. A table's version before the current
    one is deleted. A second call removes nothing.
    Returns (table_name, rows_removed, rows_left).
    """
    requests = "erasure_requests"
    # Stored first, since the requests may come from a table that is about to lose these rows.
    replace_table(users.select("user_pseudo_id").where("user_pseudo_id is not null").distinct(), layout.database, requests, partition_by=None)
    asked = read_table(spark, layout.database, requests)

    def erase(table: str) -> tuple[str, int, int]:
        cluster = layout.cluster_of(table)
        finish_rewrite(spark, layout.database, table, cluster)
        rows = read_table(spark, layout.database, table)
        found = rows.join(asked, "user_pseudo_id", "left_semi").groupBy(PARTITION_COLUMN).count().collect()
        if found:
            kept = rows.join(asked, "user_pseudo_id", "left_anti").select(*rows.columns)
            if 2 * len(found) > rows.select(PARTITION_COLUMN).distinct().count():
                # Replacing a table writes its rows once, rewriting partitions writes theirs twice.
                layout.replace(table, kept)
            else:
                rewrite_partitions(kept, layout.database, table, [r[PARTITION_COLUMN] for r in found], cluster)
        drop_earlier_version(spark, layout.database, table)
        left = read_table(spark, layout.database, table).count()
        return shown_name(layout, table), sum(r["count"] for r in found), left

    tables = [layout.source, layout.user_fact, *event_tables(spark, layout)]
    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        results = list(pool.map(erase, tables))
    drop_table(spark, layout.database, requests)
    note_change(spark, layout, *tables)
    return spark.createDataFrame(results, "table_name string, rows_removed bigint, rows_left bigint")
