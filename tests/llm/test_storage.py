import time

import pyarrow as pa
from pyspark.sql import functions as F

from flatfold.llm.storage import BATCH_LIMIT, SHUFFLE_CLEANUP, stored


def shuffle_files(spark):
    """Blocks of shuffles that this session's executors still hold on disk."""
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return [name for name in (f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(manager.getAllFiles())) if name.startswith("shuffle_")]


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, setting = set(shuffle_files(spark)), spark.conf.get(SHUFFLE_CLEANUP, None)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count().repartition(5, "count")
    table = stored(counts, "counts")
    deadline = time.time() + 20
    while set(shuffle_files(spark)) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not set(shuffle_files(spark)) - before
    assert {r.key: r["count"] for r in table.collect()} == {key: len(range(key, 1000, 7)) for key in range(7)}
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting


def test_large_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["n"])

    before = spark.conf.get(BATCH_LIMIT)
    rows = spark.range(0, 4000, 1, 1).select(F.sequence(F.lit(1), F.lit(1000)).alias("numbers"))
    measured = stored(rows.mapInArrow(sizes, "n long"), "sizes", batch_bytes=1 << 20).collect()
    assert sum(r["n"] for r in measured) > 15_000_000
    assert max(r["n"] for r in measured) < 1_100_000
    assert spark.conf.get(BATCH_LIMIT) == before
