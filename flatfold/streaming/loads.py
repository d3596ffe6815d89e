"""Continuous loads from a landing folder of exported shards.

New shard files in the landing folder are picked up by Spark's file stream source with
the declared raw schema, projected exactly as the batch builds project them, and written
by the Parquet file sink partitioned by ``event_date``. The sink records every committed
batch in its own log and the checkpoint records the source files read, so a restarted
query resumes where it stopped, re-runs an uncommitted batch at most once, and readers
of the output path see only committed files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from flatfold.config import PARTITION_COLUMN, RAW_SCHEMA
from flatfold.operators.projection import flatten_event, project_source, project_user_fact


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; one under the warehouse is set only when none is."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def new_stream_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one stream's checkpoint and output."""
    return f"{checkpoint_root(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex[:12]}"


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw rows, with the raw schema declared."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_to_end(rows: DataFrame, output: str, checkpoint: str, partition_by: str | None = PARTITION_COLUMN) -> None:
    """Process everything the source holds now, in one or more batches, then stop.

    A restart with the same checkpoint skips the files already read.
    """
    writer = (
        rows.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_output(spark: SparkSession, output: str, rows: DataFrame) -> DataFrame:
    """Committed rows of a stream's output, with the stream's schema and column order."""
    return spark.read.schema(rows.schema).parquet(output).select(*rows.columns)


def stream_source_table(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append every landed raw row once as a source row; returns the committed output."""
    rows = project_source(read_landing(spark, landing, max_files_per_trigger))
    run_to_end(rows, output, checkpoint)
    return read_output(spark, output, rows)


def stream_user_fact(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    on_duplicate: str = "first",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append one user_fact row per landed raw row; returns the committed output."""
    source = project_source(read_landing(spark, landing, max_files_per_trigger))
    rows = project_user_fact(source, on_duplicate)
    run_to_end(rows, output, checkpoint)
    return read_output(spark, output, rows)


def stream_event_table(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    name: str,
    spec_rows: Iterable[tuple[str, str]],
    extras: Iterable[str] = (),
    on_error: str = "null",
    on_duplicate: str = "first",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append one flattened row per landed row of one event, typed by the given spec."""
    spec_rows = sorted(spec_rows)
    extras = list(extras)
    source = project_source(read_landing(spark, landing, max_files_per_trigger))
    rows = flatten_event(source, name, spec_rows, extras, on_error, on_duplicate)
    run_to_end(rows, output, checkpoint)
    return read_output(spark, output, rows)
