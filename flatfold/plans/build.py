"""Full builds: the source backfill, spec inference, event tables and user_fact.

The source table is stored once and feeds every derived table. Each event table is one
scan of the source with a pushed ``event_name`` filter; the source is sorted on
``event_name`` within each day, so Parquet statistics skip most row groups of other
events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flatfold.config import (
    EVENT_CLUSTER,
    PARTITION_COLUMN,
    SOURCE_CLUSTER,
    SOURCE_COLUMNS,
    USER_FACT_CLUSTER,
    USER_FACT_COLUMNS,
    NameRules,
    with_overrides,
)
from flatfold.operators.inference import infer_event_schemas
from flatfold.operators.names import check_spec_names
from flatfold.operators.projection import event_table_columns, flatten_event, project_source, project_user_fact
from flatfold.sources.shards import each_event_once, scan_shard, scan_shard_range
from flatfold.sources.tables import (
    ensure_database,
    qualified,
    quote,
    read_table,
    replace_table,
    shown_column,
    stored_table,
    table_exists,
)


@dataclass(frozen=True)
class Layout:
    """Where the tables of one property live, and how their rows are laid out.

    All tables but the small ones are partitioned by ``partition_by``, common columns with
    ``event_date`` among them, and each kind is sorted on its own keys within a partition.
    """

    database: str
    source: str = "events_source"
    user_fact: str = "user_fact"
    spec: str = "event_spec"
    run_log: str = "refresh_log"
    partition_by: tuple[str, ...] = (PARTITION_COLUMN,)
    source_cluster: tuple[str, ...] = tuple(SOURCE_CLUSTER)
    user_fact_cluster: tuple[str, ...] = tuple(USER_FACT_CLUSTER)
    event_cluster: tuple[str, ...] = tuple(EVENT_CLUSTER)

    @property
    def reserved(self) -> set[str]:
        return {self.source, self.user_fact, self.spec, self.run_log}

    def cluster_of(self, table: str) -> list[str]:
        """The keys that a table's rows are sorted on."""
        return list({self.source: self.source_cluster, self.user_fact: self.user_fact_cluster}.get(table, self.event_cluster))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace the source, user_fact or an event table in this layout."""
        replace_table(rows, self.database, table, self.cluster_of(table), self.partition_by)


@dataclass(frozen=True)
class FlattenOptions:
    on_error: str = "null"
    on_duplicate: str = "first"


def read_source(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table(spark, layout.database, layout.source, SOURCE_COLUMNS)


def read_user_fact(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table(spark, layout.database, layout.user_fact, USER_FACT_COLUMNS)


def build_source_table(
    spark: SparkSession, raw_path: str, start: str | None, end: str | None, layout: Layout, keep_repeats: bool = True
) -> DataFrame:
    """Backfill the source table from shards with start <= suffix < end, None for no bound; returns it as read back.

    Without ``keep_repeats``, an event that was exported several times gives one row.
    """
    ensure_database(spark, layout.database)
    raw = scan_shard_range(spark, raw_path, start, end)
    rows = project_source(raw if keep_repeats else each_event_once(raw))
    layout.replace(layout.source, rows)
    return read_source(spark, layout)


def spec_rows(spec: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """A spec for planning, which has one row per output column."""
    rows = spec.select("event_name", "key", "kind").collect()
    by_event: dict[str, list[tuple[str, str]]] = {}
    for r in rows:
        by_event.setdefault(r["event_name"], []).append((r["key"], r["kind"]))
    return {e: sorted(v) for e, v in sorted(by_event.items())}


def store_spec(spec: DataFrame, layout: Layout) -> DataFrame:
    """Store the spec so later refreshes reuse it instead of inferring again."""
    replace_table(spec.select("event_name", "key", "kind"), layout.database, layout.spec, partition_by=None)
    return read_spec(spec.sparkSession, layout)


def read_spec(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table(spark, layout.database, layout.spec, ["event_name", "key", "kind"])


def infer_and_store_spec(
    spark: SparkSession, raw_path: str, layout: Layout, sample_day: str, rules: NameRules, overrides: DataFrame | None = None
) -> DataFrame:
    """Infer the spec of a sample day from its shard and the stored source, and store it.

    ``overrides`` are (event_name, key, kind) rows that force the type of their columns.
    """
    shard = scan_shard(spark, raw_path, sample_day.replace("-", ""))
    spec = infer_event_schemas(shard, read_source(spark, layout), sample_day, rules)
    if overrides is not None:
        spec = with_overrides(spec, overrides)
    check_spec_names(spec, rules, layout.source, layout.user_fact)
    return store_spec(spec, layout)


def event_table_plan(
    source: DataFrame, name: str, keys: list[tuple[str, str]], rules: NameRules, options: FlattenOptions
) -> DataFrame:
    return flatten_event(source, name, keys, rules.extras_for(name), options.on_error, options.on_duplicate)


def table_summary(spark: SparkSession, database: str, tables: dict[str, list[str]]) -> DataFrame:
    """(table_name, row_count, column_list) of stored tables, counted from what was stored."""
    parts = [
        read_table(spark, database, t)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count", F.lit(",".join(cols)).alias("column_list"))
        for t, cols in tables.items()
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint, column_list string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_fill(spark: SparkSession, database: str, tables: Iterable[str]) -> DataFrame:
    """Per column of the stored tables: its type, the table's rows, and how many of them are not null in it."""
    parts = []
    for table in tables:
        rows = read_table(spark, database, table)
        counts = rows.agg(F.count(F.lit(1)).alias("n"), *[F.count(quote(c)).alias(f"n{i}") for i, c in enumerate(rows.columns)])
        columns = [
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"), F.col("n").alias("row_count"), F.col(f"n{i}").alias("n_filled"))
            for i, f in enumerate(rows.schema.fields)
        ]
        parts.append(counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*columns))))
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, column_type string, row_count bigint, n_filled bigint")
    return reduce(DataFrame.unionByName, parts)


def build_event_tables(
    spark: SparkSession,
    layout: Layout,
    rules: NameRules,
    options: FlattenOptions = FlattenOptions(),
    spec: DataFrame | None = None,
    parallel_tables: int = 4,
) -> DataFrame:
    """One wide, typed table per spec event over the whole source history.

    All names are checked before the first write. Each table replaces its old version
    only once it is completely written.
    """
    spec = read_spec(spark, layout) if spec is None else spec
    check_spec_names(spec, rules, layout.source, layout.user_fact)
    plan = spec_rows(spec)
    clashes = {e for e in plan if e.lower() in {r.lower() for r in layout.reserved}}
    if clashes:
        raise ValueError(f"event names collide with reserved tables: {sorted(clashes)}")
    source = read_source(spark, layout)

    def build_one(item: tuple[str, list[tuple[str, str]]]) -> tuple[str, list[str]]:
        name, keys = item
        layout.replace(name, event_table_plan(source, name, keys, rules, options))
        return name, event_table_columns(keys, rules.extras_for(name))

    # Tables are independent, so a few are written at once: small events' tables leave
    # most executors idle when built one after another.
    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        written = dict(pool.map(build_one, plan.items()))
    return table_summary(spark, layout.database, written)


def build_user_fact(spark: SparkSession, layout: Layout, on_duplicate: str = "first") -> DataFrame:
    """user_fact over the whole source: one row per source event, every event name included."""
    rows = project_user_fact(read_source(spark, layout), on_duplicate)
    layout.replace(layout.user_fact, rows)
    return read_user_fact(spark, layout)


def initial_load(
    spark: SparkSession,
    raw_path: str,
    layout: Layout,
    start: str | None,
    end: str | None,
    sample_day: str,
    rules: NameRules,
    options: FlattenOptions = FlattenOptions(),
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Backfill the source, infer and store the spec, then build every event table and user_fact.

    A run log of earlier refreshes describes tables that no longer exist once they are
    rebuilt, so it is dropped.
    """
    build_source_table(spark, raw_path, start, end, layout)
    spark.sql(f"DROP TABLE IF EXISTS {qualified(layout.database, layout.run_log)}")
    spec = infer_and_store_spec(spark, raw_path, layout, sample_day, rules, overrides)
    events = build_event_tables(spark, layout, rules, options, spec)
    build_user_fact(spark, layout, options.on_duplicate)
    base = table_summary(
        spark,
        layout.database,
        {layout.source: SOURCE_COLUMNS, layout.user_fact: USER_FACT_COLUMNS},
    ).withColumn("table_name", F.when(F.col("table_name") == layout.source, F.lit("source")).otherwise(F.col("table_name")))
    return base.unionByName(events)


def event_tables(spark: SparkSession, layout: Layout) -> dict[str, list[tuple[str, str]]]:
    """Stored spec, grouped per event, limited to events whose table exists."""
    plan = spec_rows(read_spec(spark, layout))
    return {e: k for e, k in plan.items() if table_exists(spark, layout.database, e)}


def parse_day(day: str | dt.date) -> dt.date:
    if isinstance(day, dt.date):
        return day
    return dt.datetime.strptime(day.replace("-", ""), "%Y%m%d").date()


def partition_counts(spark: SparkSession, database: str, table: str) -> DataFrame:
    """(event_date, row_count) of every stored date partition of a table."""
    return read_table(spark, database, table).groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("row_count"))


def stored_positions(spark: SparkSession, database: str, table: str, day: str, keys: list[str]) -> DataFrame:
    """Each row of one date partition with its 1-based place in the stored order.

    The stored order is file by file in write-task order (file names carry the task
    number of the range shuffle) and row by row within a file. Row places come from
    the Parquet reader's file path and row index; file offsets are a running sum over
    the per-file row counts, so no single task has to see the whole partition.
    """
    rows = read_table(spark, database, stored_table(spark, database, table))
    rows = rows.where(F.col(PARTITION_COLUMN) == F.lit(day).cast("date"))
    placed = rows.select(
        PARTITION_COLUMN,
        *keys,
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    per_file = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_file", (F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")).alias("_offset")
    )
    return placed.join(offsets, "_file").select(
        PARTITION_COLUMN, *keys, (F.col("_offset") + F.col("_row") + 1).cast("bigint").alias("position")
    )


def row_positions(spark: SparkSession, layout: Layout, table: str) -> DataFrame:
    """Each row's partition and clustering columns with its 1-based place in the stored order of its partition.

    Places come from the files, as in ``stored_positions``, for all partitions at once.
    """
    version = read_table(spark, layout.database, stored_table(spark, layout.database, table))
    file = F.col("_metadata.file_name")
    rows = version.select(*map(F.expr, map(shown_column, version.columns)), file.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    by, keys = list(layout.partition_by), layout.cluster_of(table)
    rows = rows.select(*by, *[k for k in keys if k not in by], "_file", "_row")
    # One task writes at most a few files of a partition, so a partition has far fewer files than rows.
    earlier = Window.partitionBy(*by).orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy(*by, "_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = files.select(F.struct(*by, "_file").alias("_id"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    placed = rows.join(offsets, F.struct(*by, "_file").eqNullSafe(F.col("_id")))
    return placed.withColumn("position", F.col("_offset") + F.col("_row") + 1).drop("_id", "_file", "_row", "_offset")


def reconcile(spark: SparkSession, layout: Layout) -> DataFrame:
    """Expected and stored row counts of user_fact and every event table.

    Expected counts come from one grouped pass over the source: all rows for user_fact
    and the rows of each exact event name for its table.
    """
    plan = event_tables(spark, layout)
    source = read_source(spark, layout)
    by_name = source.groupBy("event_name").agg(F.count(F.lit(1)).alias("expected_rows"))
    expected = by_name.where(F.col("event_name").isin(list(plan))).select(
        F.col("event_name").alias("table_name"), "expected_rows"
    )
    expected = expected.unionByName(
        source.agg(F.lit(layout.user_fact).alias("table_name"), F.count(F.lit(1)).alias("expected_rows"))
    )
    stored = table_summary(
        spark, layout.database, {layout.user_fact: USER_FACT_COLUMNS, **{e: [] for e in plan}}
    ).select("table_name", F.col("row_count").alias("stored_rows"))
    return stored.join(expected, "table_name", "left").select(
        "table_name", F.coalesce("expected_rows", F.lit(0)).cast("bigint").alias("expected_rows"), "stored_rows"
    )
