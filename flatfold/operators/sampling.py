"""Which day to type the parameters on.

Two passes reduce the whole history to a row per event, key, day and shard. That summary holds what
each day's sample would be and what the parameters really hold, so any number of sample days is
compared without reading the history again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flatfold.config import KIND_TYPES, NameRules
from flatfold.functions.dates import parse_event_date
from flatfold.functions.params import classify_value, is_integer_text
from flatfold.operators.inference import sample_order
from flatfold.operators.names import has_name_problem, is_numbered

PAIR = ["event_name", "key"]


def summarise_history(raw: DataFrame, rules: NameRules) -> DataFrame:
    """Per event, key, event_date and shard: the earliest entry, all entries by kind, and the values by column kind.

    ``entries`` counts every bag entry by its own kind. ``values`` counts the rows whose first entry
    of the key would fill a column of each kind, and ``n_values`` those with any value. Events and
    keys that the rules leave out are null, so that every day and every event's shards stay known.
    """
    name = F.col("event_name")
    flattened = name.isNotNull() & ~is_numbered(name) & ~name.isin(list(rules.excluded_events))
    rows = raw.select(
        F.when(flattened, name).alias("event_name"),
        parse_event_date("event_date").alias("event_date"),
        "shard_suffix",
        "event_timestamp",
        F.when(flattened, F.col("event_params")).alias("bag"),
    )
    known = ["event_name", "event_date", "shard_suffix", "event_timestamp"]
    entries = rows.select(*known, F.col("bag.key").alias("keys"), F.posexplode_outer("bag").alias("place", "entry")).select(
        *known,
        F.col("entry.key").alias("key"),
        (F.array_position("keys", F.col("entry.key")) == F.col("place") + 1).alias("first"),
        "entry.value.*",
    )
    used = ~F.col("key").isin(list(rules.excluded_params))
    if rules.allowed_params is not None:
        used &= F.col("key").isin(list(rules.allowed_params))
    text, integer, double = F.col("string_value"), F.col("int_value"), F.col("double_value")
    fills = {
        "cast_int_value": is_integer_text(text),
        "string_value": text.isNotNull(),
        "int_value": integer.isNotNull(),
        "double_value": double.isNotNull(),
    }
    typed = entries.withColumn("key", F.when(used, F.col("key"))).withColumn("kind", classify_value(text, integer, double))
    # Text in an aggregate makes Spark sort all entries first. So numbers alone are aggregated over all
    # of them, and texts only over the entries of each group's earliest time.
    group = [*PAIR, "event_date", "shard_suffix"]
    counts = typed.groupBy(*group).agg(
        F.min("event_timestamp").alias("event_timestamp"),
        F.count(F.lit(1)).alias("n_entries"),
        F.struct(*[F.count_if(F.col("kind") == k).alias(k) for k in KIND_TYPES]).alias("entries"),
        F.struct(*[F.count_if(F.col("first") & fills[k]).alias(k) for k in KIND_TYPES]).alias("values"),
        F.count_if(F.col("first") & F.coalesce(text, integer.cast("string"), double.cast("string")).isNotNull()).alias("n_values"),
    )
    measures = ["n_entries", "entries", "values", "n_values"]
    place = F.struct(*group, "event_timestamp")
    earliest = typed.select(place.alias("own"), sample_order().alias("sample")).join(
        F.broadcast(counts.select(place.alias("earliest"), *measures)), F.col("own").eqNullSafe(F.col("earliest"))
    )
    samples = earliest.groupBy("earliest", *measures).agg(F.min("sample").alias("sample"))
    return samples.select(*[f"earliest.{c}" for c in group], "sample", *measures)


def _sums(counts: str) -> list[Column]:
    return [F.sum(f"{counts}.{kind}").alias(kind) for kind in KIND_TYPES]


def _by_kind(kind: str) -> Column:
    """The count in the column that ``kind`` names, 0 if it is null."""
    return F.coalesce(*[F.when(F.col(kind) == k, F.col(k)) for k in KIND_TYPES], F.lit(0))


def day_samples(summary: DataFrame) -> DataFrame:
    """Per event_date, event and key: the kind of the day's sample, and the day's entries by kind.

    As in the inference of one day, an event needs a row in the shard of that name.
    """
    shards = summary.where("event_name is not null").select("event_name", F.col("shard_suffix").alias("day")).distinct()
    days = summary.where("key is not null and event_date is not null").groupBy("event_date", *PAIR).agg(
        F.min("sample").alias("sample"), F.sum("n_entries").alias("n_entries"), *_sums("entries")
    )
    kind = classify_value(F.col("sample.s"), F.col("sample.i"), F.col("sample.d"))
    present = days.withColumn("day", F.date_format("event_date", "yyyyMMdd")).join(shards, ["event_name", "day"], "left_semi")
    return present.select("event_date", *PAIR, kind.alias("sample_kind"), "n_entries", *KIND_TYPES)


def type_audit_by_day(summary: DataFrame) -> DataFrame:
    """Per sample day, event and key: the kind that one sample gives beside the day's most frequent kind.

    Ties go to the kind that the typing rule tries first. A key whose entries are all empty has no kind.
    """
    most = F.greatest(*KIND_TYPES)
    majority = F.when(most > 0, F.coalesce(*[F.when(F.col(k) == most, F.lit(k)) for k in KIND_TYPES]))
    without_kind = F.col("n_entries") - sum((F.col(k) for k in KIND_TYPES), F.lit(0))
    return day_samples(summary).withColumn("majority_kind", majority).select(
        "event_date",
        *PAIR,
        "sample_kind",
        "majority_kind",
        "n_entries",
        F.when(F.col("sample_kind").isNull(), without_kind).otherwise(_by_kind("sample_kind")).alias("n_as_sample"),
        _by_kind("majority_kind").alias("n_as_majority"),
        F.col("sample_kind").eqNullSafe(F.col("majority_kind")).alias("agrees"),
    )


def rank_sample_days(summary: DataFrame, rules: NameRules) -> DataFrame:
    """Every day of the history as a sample day, the one whose columns would keep most values first.

    ``n_kept`` of the ``n_values`` in the whole history would be non-null in the columns that the
    day's spec gives. Days whose spec could not be stored under its names come last. The ranking and
    the total run over one row per day.
    """
    history = summary.where("key is not null").groupBy(*PAIR).agg(*_sums("values"))
    specs = day_samples(summary).where("sample_kind is not null").select("event_date", *PAIR, "sample_kind")
    specs = specs.withColumn("problem", has_name_problem(rules, "event_date"))
    kept = specs.join(history, PAIR).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum(_by_kind("sample_kind")).alias("n_kept"), F.max("problem").alias("problem")
    )
    values = F.sum(F.when(F.col("key").isNotNull(), F.col("n_values")).otherwise(0))
    days = summary.groupBy("event_date").agg(values.alias("n")).withColumn("n_values", F.sum("n").over(Window.partitionBy()))
    ranked = days.where("event_date is not null").join(kept, "event_date", "left").select(
        "event_date",
        F.coalesce("n_keys", F.lit(0)).alias("n_keys"),
        (~F.coalesce("problem", F.lit(False))).alias("buildable"),
        "n_values",
        F.coalesce("n_kept", F.lit(0)).alias("n_kept"),
    )
    best = Window.orderBy(F.desc("buildable"), F.desc("n_kept"), "event_date")
    return ranked.withColumn("day_rank", F.row_number().over(best))
