"""Mixing document sources to target weights.

Words are summed per source, each source gets a target share of all words, and the ratio of the
target to the source's own size is its repetition rate. A document is then emitted ``floor(rate)``
times, plus once more with a probability equal to the rate's fraction. The draw is a hash of the
document, so a rerun, or a task run again on another executor, takes the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatfold.llm.storage import stored
from flatfold.llm.words import count_words

#: No source is repeated more often than this.
MOST_REPEATS = 3.0
#: Weights given to the sources in code-point order, starting over when they run out.
WEIGHTS = (1.0, 2.0, 3.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Each source's size and target, from rows of (source, size).

    All words are shared by weight. A source's target stops at ``most_repeats`` times its size, and
    what it leaves is shared again among the others. That ends at one common level: targets are the
    smaller of the cap and level x weight. Ordered by cap / weight, the capped sources come first,
    so running sums over one row per source find the level in one pass. A null source comes last
    in the order of weights; a source without words has the target 0.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_reach = Window.orderBy("reach", "place")
    upto, whole = by_reach.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    places = per_source.withColumn("place", F.row_number().over(by_name))
    weighed = places.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ).withColumn("cap", F.col("source_size") * F.lit(most_repeats))
    summed = (
        weighed.withColumn("reach", F.col("cap") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(whole))
        .withColumn("capped", F.sum("cap").over(upto) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(whole) - F.sum("weight").over(upto) + F.col("weight"))
        # The level if all sources before this one are capped and this one isn't.
        .withColumn("level", (F.col("words") - F.col("capped")) / F.col("open"))
    )
    first_open = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "place", "level"))).over(whole)
    target = F.least(F.col("cap"), F.coalesce(first_open["level"], F.col("reach")) * F.col("weight"))
    return summed.withColumn("target", target).select("source", "source_size", "target")


def copies(rate: Column, *identity: Column, seed: int = 0) -> Column:
    """``floor(rate)`` and one more with the fraction's probability, drawn from a hash of ``identity``."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix_counts(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source) with their size, source_size, target and number of copies.

    Null texts have size 0, null is a source of its own, and rows that repeat an id and a text are
    drawn alike. Other columns are carried along, except that ones named like the added columns
    or ``target_source`` are replaced or dropped.
    """
    added = ("size", "source_size", "target", "copies", "target_source")
    rows = docs.drop(*added).withColumn("size", count_words(F.col("text")))
    targets = stored(source_targets(rows.select("source", "size"), weights, most_repeats), "source-targets")
    targets = targets.withColumnRenamed("source", "target_source")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most_repeats))).otherwise(1.0)
    return (
        rows.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .drop("target_source")
        .withColumn("copies", copies(rate, F.col("doc_id"), F.col("size"), seed=seed))
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """The mixture itself: every document as often as it was drawn, with the columns of ``docs``."""
    own = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("document"))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mix_counts(own, weights, most_repeats, seed).select("document", repeats.alias("copy")).select("document.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often the default mixture takes each document, in words, beside its source's target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix_counts(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
