"""Intermediate tables on the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; one under the warehouse when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_intermediate")


#: The tables to delete at the end of each open block, the innermost block last.
_PASSING: ContextVar[tuple[list[str], ...]] = ContextVar("tables to delete", default=())


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables that ``stored`` writes inside the block when it ends; those marked to stay end with the block around it."""
    outer, own = _PASSING.get(), []
    _PASSING.set((*outer, own))
    try:
        yield
    finally:
        _PASSING.set(outer)
        for path in own:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


#: Makes Spark delete a query's shuffle files when the query ends, not when its driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Limits the bytes of the rows that a task hands to Python at once, besides their number.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Queries inside the block run with these settings; the session's own return after it."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored(rows: DataFrame, name: str, stays: bool = False, batch_bytes: int | None = None) -> DataFrame:
    """``rows`` written once as Parquet on shared storage and read back.

    This cuts the lineage without tying the data to the executors that made it, and gives the
    optimizer real sizes, so a later join broadcasts the table only when it is known to be small.
    Once the table is written nothing needs the shuffles behind it, so their files go at once.
    With ``batch_bytes``, Python functions among the steps get batches of about that size at most, which
    keeps tasks small where single rows are large.
    """
    spark = rows.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    blocks = _PASSING.get()[:-1] if stays else _PASSING.get()
    if blocks:
        blocks[-1].append(path)
    limit = {} if batch_bytes is None else {BATCH_LIMIT: str(batch_bytes)}
    with _settings(spark, {SHUFFLE_CLEANUP: "true"} | limit):
        rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
