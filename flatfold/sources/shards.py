"""Reads of the raw daily-shard export.

The export is one Parquet dataset whose rows carry ``shard_suffix`` (the day of the
``events_intraday_<suffix>`` shard they were exported in). Stored partitioned by
``shard_suffix``, a suffix predicate prunes whole directories; stored flat, it is still
pushed to the Parquet reader. The raw schema is always declared, never inferred.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatfold.config import RAW_SCHEMA
from flatfold.functions.dates import shard_suffix


#: Rows of the export for each task that holds all of its rows in memory; one takes about 1.6 KB.
ROWS_PER_TASK = 50_000
#: With more partitions than this, Spark also holds the rows of each task that writes a shuffle.
MOST_TASKS = 200


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The whole export, with the declared raw schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def scan_shard_range(spark: SparkSession, path: str, start: str | None, end: str | None) -> DataFrame:
    """Rows of shards with start <= suffix < end, compared as yyyyMMdd text. None leaves a side open."""
    rows, s = read_raw(spark, path), F.col("shard_suffix")
    if start is not None:
        rows = rows.where(s >= F.lit(start))
    return rows if end is None else rows.where(s < F.lit(end))


def scan_shard(spark: SparkSession, path: str, day: str) -> DataFrame:
    """Rows of one named shard."""
    return read_raw(spark, path).where(F.col("shard_suffix") == F.lit(day))


def recent_shard_window(as_of: dt.datetime | str, lookback_days: int = 2) -> tuple[str, str]:
    """First and last suffix a refresh reads: as_of's UTC date less lookback_days, through that date."""
    return shard_suffix(as_of, lookback_days), shard_suffix(as_of, 0)


def scan_recent_shards(
    spark: SparkSession, path: str, as_of: dt.datetime | str, lookback_days: int = 2
) -> DataFrame:
    """Rows of the shards from lookback_days before as_of's UTC date through that date, inclusive."""
    return recent_shards(read_raw(spark, path), as_of, lookback_days)


def recent_shards(raw: DataFrame, as_of: dt.datetime | str, lookback_days: int = 2) -> DataFrame:
    """Those of the rows that ``scan_recent_shards`` reads."""
    lo, hi = recent_shard_window(as_of, lookback_days)
    return raw.where(F.col("shard_suffix").between(F.lit(lo), F.lit(hi)))


def task_count(rows: DataFrame) -> int:
    """How many partitions rows of the export should be spread over, so that each fits in a task's memory."""
    return min(MOST_TASKS, max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK)))


def each_event_once(raw: DataFrame) -> DataFrame:
    """The rows without those that repeat another one, in the same shard or another.

    Rows are the same event if every column but the shard is equal, nulls and NaN included. They are
    spread by all their columns first: dropping copies while reading would hold a whole file's rows.
    """
    events = raw.drop("shard_suffix")
    return events.repartition(task_count(raw), *events.columns).distinct()


def _with_one_zero(column: Column, kind: T.DataType) -> Column:
    """The value with -0.0 as 0.0 wherever it holds a double, since these are equal but are written differently."""
    if isinstance(kind, T.DoubleType):
        return column + F.lit(0.0)
    if isinstance(kind, T.ArrayType):
        return F.transform(column, lambda item: _with_one_zero(item, kind.elementType))
    if isinstance(kind, T.StructType) and "double" in kind.simpleString():
        fields = [_with_one_zero(column[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(column.isNotNull(), F.struct(*fields))
    return column


def columns_of_each_event(raw: DataFrame, columns: list[Column]) -> DataFrame:
    """Only these columns of the rows that ``each_event_once`` gives.

    A SHA-256 digest stands for the whole row, so tasks hold and exchange a fraction of its bytes.
    """
    whole = F.struct(*[_with_one_zero(F.col(f.name), f.dataType).alias(f.name) for f in raw.schema.fields if f.name != "shard_suffix"])
    events = raw.select(*columns, F.unhex(F.sha2(F.to_json(whole), 256)).alias("_digest"))
    return events.repartition(task_count(raw), "_digest").distinct().drop("_digest")
