"""Stored tables: partitioned, clustered writes, safe replacement and appends by name.

A table that can be replaced is a view over its current version, a Parquet table of its own.
Replacing it writes the next version and then switches the view in one statement, so a reader
finds the old rows or the new ones at any time. The version before stays until the next
replacement, for readers that started on it.

Tables live in the session catalog as Parquet, partitioned by ``event_date``. Rows are
range-partitioned and sorted on (event_date, clustering keys) before the write, so each
day's files hold sorted, non-overlapping key ranges and Parquet min/max statistics let
readers skip row groups for predicates on the clustering keys. Other partition columns can be
chosen. Text among them is stored as hexadecimal digits, since folder names keep neither empty text
nor, on some file systems, upper and lower case; the view turns it back.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatfold.config import PARTITION_COLUMN

log = logging.getLogger(__name__)

#: The property of a copy that names the partitions it is to replace.
REWRITES = "flatfold.rewrites"

#: Ends the name of a stored partition column that holds text as hexadecimal digits.
HEX = "__hex"


@dataclass
class _Overwrites:
    """Overwriting inserts that run now, and the session's mode before them."""

    lock: threading.Lock = field(default_factory=threading.Lock)
    running: int = 0
    before: str = ""


_OVERWRITES = _Overwrites()


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{quote(database)}.{quote(table)}")


def _names(partition_by: str | Sequence[str] | None) -> list[str]:
    return [partition_by] if isinstance(partition_by, str) else list(partition_by or ())


def _with_stored_partitions(df: DataFrame, partition_by: str | Sequence[str] | None) -> tuple[DataFrame, list[str]]:
    """The rows with text partition columns as they are stored, last, and the names of all partition columns.

    The names of folders are limited to 255 bytes on most file systems, so text of about 120 bytes fits.
    """
    by = _names(partition_by)
    text = [c for c in by if isinstance(df.schema[c].dataType, T.StringType)]
    # Never null, or Spark would sort the rows once more before writing them.
    digits = [F.coalesce(F.concat(F.lit("x"), F.hex(quote(c))), F.lit("null")).alias(c + HEX) for c in text]
    rows = df.select(*[quote(c) for c in df.columns if c not in text], *digits) if text else df
    return rows, [c + HEX if c in text else c for c in by]


def _order(partition_by: str | Sequence[str], keys: Sequence[str]) -> list[str]:
    """Partition columns, then the clustering keys that are not among them."""
    by = _names(partition_by)
    return [*by, *[k for k in keys if k not in by and k + HEX not in by]]


def shown_column(stored: str) -> str:
    """SQL for a stored column as readers of the table see it.

    Only the partition column takes part, so a filter on the text still skips partitions.
    """
    if not stored.endswith(HEX):
        return quote(stored)
    name = quote(stored)
    return f"CASE WHEN {name} LIKE 'x%' THEN CAST(UNHEX(SUBSTR({name}, 2)) AS STRING) END AS {quote(stored[: -len(HEX)])}"


def cluster_rows(df: DataFrame, keys: list[str], partition_by: str | Sequence[str] = PARTITION_COLUMN) -> DataFrame:
    """Co-locate rows by (partition columns, keys) and sort them within each output task.

    A range shuffle splits a heavy day across several tasks instead of sending it to one,
    and each task writes a contiguous, sorted slice of the key order. A hash of the plain
    columns comes last in the ranges, so the rows of one frequent key are split as well.
    """
    order = _order(partition_by, keys)
    nested = (T.ArrayType, T.MapType, T.StructType)
    plain = [F.col(quote(f.name)) for f in df.schema.fields if not isinstance(f.dataType, nested)]
    return df.repartitionByRange(*order, F.xxhash64(*plain)).sortWithinPartitions(*order)


def rebalance_rows(df: DataFrame, keys: list[str], partition_by: str | Sequence[str] = PARTITION_COLUMN) -> DataFrame:
    """Group rows of a day into a few evenly sized tasks and sort each on the clustering keys.

    Used for appends, which are a day or two of rows: adaptive execution splits a heavy day
    into several tasks and merges light days, without the sampling pass a range shuffle needs.
    """
    return df.hint("rebalance", *_names(partition_by)).sortWithinPartitions(*_order(partition_by, keys))


def write_partitioned(
    df: DataFrame, database: str, table: str, mode: str, partition_by: str | Sequence[str] | None = PARTITION_COLUMN
) -> None:
    """Store rows as a Parquet table with one storage partition per partition-column value."""
    writer = df.write.format("parquet").mode(mode)
    if _names(partition_by):
        writer = writer.partitionBy(*_names(partition_by))
    writer.saveAsTable(qualified(database, table))


def replace_table(
    df: DataFrame,
    database: str,
    table: str,
    cluster: list[str] | None = None,
    partition_by: str | Sequence[str] | None = PARTITION_COLUMN,
) -> None:
    """Replace a table only after its new contents are completely written.

    A failed build leaves the old table readable and unchanged. A plain table of that name, one
    that was never replaced before, is moved aside for the first view; only then is there a
    moment without a table.
    """
    ensure_database(spark := df.sparkSession, database)
    before = stored_table(spark, database, table) if table_exists(spark, database, table) else None
    number = 1 + (0 if before in (None, table) else int(before.rsplit("__v", 1)[1]))
    version = f"{table}__v{number}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, version)}")
    rows, by = _with_stored_partitions(df, partition_by)
    out = cluster_rows(rows, cluster, by) if cluster is not None else rows
    write_partitioned(out, database, version, "overwrite", by)
    if before == table:
        spark.sql(f"ALTER TABLE {qualified(database, table)} RENAME TO {qualified(database, f'{table}__v0')}")
    _show_version(spark, database, table, version)
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, f'{table}__v{number - 2}')}")


def _show_version(spark: SparkSession, database: str, table: str, version: str) -> None:
    """Let the table's name stand for a version, with the columns that this has now.

    An existing view is altered, since Spark would drop a replaced one first.
    """
    statement = "ALTER" if table_exists(spark, database, table) else "CREATE"
    stored = table_columns(spark, database, version)
    columns = ", ".join(map(shown_column, stored)) if any(c.endswith(HEX) for c in stored) else "*"
    spark.sql(f"{statement} VIEW {qualified(database, table)} AS SELECT {columns} FROM {qualified(database, version)}")


def stored_table(spark: SparkSession, database: str, table: str) -> str:
    """The name of the table that holds the rows: the current version, or the table itself if it has none."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}").collect()
    query = next((r["data_type"] for r in details if r["col_name"] == "View Text"), None)
    return table if query is None else query.rsplit(".`", 1)[1][:-1].replace("``", "`")


def drop_earlier_version(spark: SparkSession, database: str, table: str) -> None:
    """Delete the version before the current one now, not at the next replacement."""
    version = stored_table(spark, database, table)
    if version != table:
        name, number = version.rsplit("__v", 1)
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, f'{name}__v{int(number) - 1}')}")


def add_columns(spark: SparkSession, database: str, table: str, columns: dict[str, str]) -> None:
    """Add the columns (name to type) that a table lacks; old rows read them as null."""
    version = stored_table(spark, database, table)
    there = {name.lower() for name in table_columns(spark, database, version)}
    missing = ", ".join(f"{quote(name)} {kind}" for name, kind in columns.items() if name.lower() not in there)
    if missing:
        spark.sql(f"ALTER TABLE {qualified(database, version)} ADD COLUMNS ({missing})")
    if version != table:
        _show_version(spark, database, table, version)


def read_table(
    spark: SparkSession, database: str, table: str, columns: list[str] | None = None
) -> DataFrame:
    """A stored table with its columns in the given order (the partition column is stored last)."""
    df = spark.table(qualified(database, table))
    return df.select(*columns) if columns is not None else df


def scan_table(
    spark: SparkSession, database: str, table: str, day=None, columns: list[str] | None = None
) -> DataFrame:
    """A stored table, whole or for one event_date partition (pruned at planning time)."""
    df = read_table(spark, database, table, columns)
    if day is not None:
        df = df.where(F.col(PARTITION_COLUMN) == F.lit(day).cast("date"))
    return df


def table_columns(spark: SparkSession, database: str, table: str) -> list[str]:
    return spark.table(qualified(database, table)).columns


def partition_columns(spark: SparkSession, database: str, table: str) -> list[str]:
    """The columns that a table is partitioned by, under the names that readers see."""
    stored = spark.catalog.listColumns(qualified(database, stored_table(spark, database, table)))
    return [c.name.removesuffix(HEX) for c in stored if c.isPartition]


def append_table(df: DataFrame, database: str, table: str, cluster: list[str] | None = None) -> None:
    """Append rows by column name; no merge and no deduplication.

    The incoming columns are reordered to the table's own order, so a caller handing them
    over in another order cannot swap values between same-typed columns.
    """
    spark = df.sparkSession
    target = table_columns(spark, database, table)
    missing = set(target) - set(df.columns)
    extra = set(df.columns) - set(target)
    if missing or extra:
        raise ValueError(f"append to {table}: missing {sorted(missing)}, unexpected {sorted(extra)}")
    out, by = _with_stored_partitions(df.select(*target), partition_columns(spark, database, table))
    if cluster is not None:
        out = rebalance_rows(out, cluster, by)
    write_partitioned(out, database, stored_table(spark, database, table), "append", by)


def rewrite_partitions(kept: DataFrame, database: str, table: str, dates: list, cluster: list[str] | None = None) -> None:
    """Leave only the rows ``kept``, which come from the table itself, in the given event_date partitions.

    They are copied first. The copy gets its name only when it is complete and loses it only when
    the partitions are, so the next call after a failure first goes on from a complete copy.
    """
    finish_rewrite(spark := kept.sparkSession, database, table, cluster)
    unfinished = f"{table}__kept__unfinished"
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, unfinished)}")
    days = kept.where(F.col(PARTITION_COLUMN).isin([F.lit(d) for d in dates]))
    write_partitioned(days, database, unfinished, "overwrite", partition_by=None)
    texts = ",".join(str(d) for d in dates)
    spark.sql(f"ALTER TABLE {qualified(database, unfinished)} SET TBLPROPERTIES ('{REWRITES}' = '{texts}')")
    spark.sql(f"ALTER TABLE {qualified(database, unfinished)} RENAME TO {qualified(database, f'{table}__kept')}")
    finish_rewrite(spark, database, table, cluster)


def finish_rewrite(spark: SparkSession, database: str, table: str, cluster: list[str] | None = None) -> None:
    """Put the rows of a complete copy, if there is one, in place of the partitions that it was made for."""
    copy = f"{table}__kept"
    if table_exists(spark, database, copy):
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(database, copy)}").collect()}
        overwrite_partitions(read_table(spark, database, copy), database, table, properties[REWRITES].split(","), cluster)
        spark.sql(f"DROP TABLE {qualified(database, copy)}")


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Delete a table that ``replace_table`` made, with all its versions."""
    drop_earlier_version(spark, database, table)
    version = stored_table(spark, database, table)
    if version != table:
        spark.sql(f"DROP VIEW {qualified(database, table)}")
    spark.sql(f"DROP TABLE {qualified(database, version)}")


@contextmanager
def _only_written_partitions(spark: SparkSession) -> Iterator[None]:
    """Let overwriting inserts replace only the partitions that they write.

    The mode belongs to the session, so it is set by the first of several concurrent writes and
    restored by the last; restored any earlier, the others would empty their whole tables.
    """
    mode = "spark.sql.sources.partitionOverwriteMode"
    with _OVERWRITES.lock:
        if not _OVERWRITES.running:
            _OVERWRITES.before = spark.conf.get(mode)
            spark.conf.set(mode, "dynamic")
        _OVERWRITES.running += 1
    try:
        yield
    finally:
        with _OVERWRITES.lock:
            _OVERWRITES.running -= 1
            if not _OVERWRITES.running:
                spark.conf.set(mode, _OVERWRITES.before)


def overwrite_partitions(
    df: DataFrame, database: str, table: str, dates: list, cluster: list[str] | None = None
) -> None:
    """Replace exactly the given event_date partitions with df's rows; others stay untouched.

    One job writes all dates beside the old files and swaps them in when it commits, so a
    failed write leaves the old rows. Partitions of these dates for which df has no row are dropped
    afterwards. The table must be partitioned by event_date, alone or with other columns.
    """
    spark = df.sparkSession
    if PARTITION_COLUMN not in (by := partition_columns(spark, database, table)):
        raise ValueError(f"{table} is not partitioned by {PARTITION_COLUMN}")
    target = table_columns(spark, database, table)
    table = stored_table(spark, database, table)
    days = sorted({dt.date.fromisoformat(d) if isinstance(d, str) else d for d in dates})
    chosen = df.where(F.col(PARTITION_COLUMN).isin([F.lit(d) for d in days])).select(*target)
    rows, by = _with_stored_partitions(chosen, by)
    present = {tuple(str(v) for v in r) for r in rows.select(*by).distinct().collect()}
    if present:
        out = rebalance_rows(rows, cluster, by) if cluster is not None else rows
        with _only_written_partitions(spark):
            out.select(*table_columns(spark, database, table)).write.insertInto(qualified(database, table), overwrite=True)
    for day in days:
        if len(by) == 1:
            stale = [] if (str(day),) in present else [(str(day),)]
        else:
            listed = spark.sql(f"SHOW PARTITIONS {qualified(database, table)} PARTITION ({PARTITION_COLUMN} = DATE'{day}')").collect()
            stale = [v for r in listed if (v := tuple(p.split("=", 1)[1] for p in r[0].split("/"))) not in present]
        for values in stale:
            spec = ", ".join(f"{quote(c)} = '{v}'" for c, v in zip(by, values))
            spark.sql(f"ALTER TABLE {qualified(database, table)} DROP IF EXISTS PARTITION ({spec})")
