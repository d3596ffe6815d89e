"""Discovery of events, their parameter keys and one value kind per (event, key).

Everything is one distributed plan: the sample day's rows are unnested, reduced to
the earliest entry per (event, key) with a partial (map-side) aggregate, and typed with
a column expression. Only the finished spec, one row per output column, is small enough
to be collected when a table's column list is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatfold.config import NameRules
from flatfold.functions.params import classify_value
from flatfold.operators.names import exclude_params, flattenable_events

ENTRY_COLUMNS = ["key", "string_value", "int_value", "double_value"]


def unnest_params(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per bag entry, with the given event columns; null or empty bags yield none."""
    e = F.explode("event_params").alias("e")
    return df.select(*keep, e).select(
        *keep,
        F.col("e.key").alias("key"),
        F.col("e.value.string_value").alias("string_value"),
        F.col("e.value.int_value").alias("int_value"),
        F.col("e.value.double_value").alias("double_value"),
    )


def distinct_events(shard: DataFrame) -> DataFrame:
    """Distinct non-null event names of a shard, ascending in binary order."""
    return shard.select("event_name").where(F.col("event_name").isNotNull()).distinct().orderBy("event_name")


def sample_order() -> Column:
    """An entry's place among those of its key: by time, then by its slots, nulls last."""
    return F.struct(
        F.col("event_timestamp").alias("ts"),
        F.col("string_value").isNull().alias("s_null"),
        F.col("string_value").alias("s"),
        F.col("int_value").isNull().alias("i_null"),
        F.col("int_value").alias("i"),
        F.col("double_value").isNull().alias("d_null"),
        F.col("double_value").alias("d"),
    )


def first_param_sample(entries: DataFrame) -> DataFrame:
    """The earliest entry per (event_name, key).

    Ties on the timestamp go to the smallest string, then integer, then double slot, nulls
    last, so the result never depends on input order. ``min`` over an ordering struct is
    combined map-side, so a hot event or key never gathers its rows in one task.
    """
    best = (
        entries.where(F.col("event_name").isNotNull() & F.col("key").isNotNull())
        .groupBy("event_name", "key")
        .agg(F.min(sample_order()).alias("m"))
    )
    return best.select(
        "event_name",
        "key",
        F.col("m.ts").alias("event_timestamp"),
        F.col("m.s").alias("string_value"),
        F.col("m.i").alias("int_value"),
        F.col("m.d").alias("double_value"),
    )


def sample_day_entries(source: DataFrame, day: dt.date) -> DataFrame:
    return unnest_params(
        source.where(F.col("event_date") == F.lit(day)), ["event_name", "event_timestamp"]
    )


def classify_param(values: DataFrame) -> DataFrame:
    """Add the kind of each observed (string_value, int_value, double_value)."""
    return values.withColumn(
        "kind", classify_value(F.col("string_value"), F.col("int_value"), F.col("double_value"))
    )


def to_date(day: str | dt.date) -> dt.date:
    if isinstance(day, dt.date):
        return day
    return dt.datetime.strptime(day.replace("-", ""), "%Y%m%d").date()


def infer_event_schemas(shard: DataFrame, source: DataFrame, day: str | dt.date, rules: NameRules) -> DataFrame:
    """The (event_name, key, kind) spec of one sample day.

    Events come from the sample shard and pass the name rules; their keys and values come
    from the source rows of that event_date. Raises when the source holds no row of the
    day, which would otherwise silently yield no event tables.
    """
    day = to_date(day)
    on_day = source.where(F.col("event_date") == F.lit(day))
    if on_day.limit(1).count() == 0:
        raise ValueError(f"the source table has no rows with event_date {day.isoformat()}")
    events = flattenable_events(shard, rules)
    entries = unnest_params(on_day.join(events, "event_name", "left_semi"), ["event_name", "event_timestamp"])
    entries = exclude_params(entries.where(F.col("key").isNotNull()), rules.excluded_params, rules.allowed_params)
    sampled = classify_param(first_param_sample(entries))
    return sampled.where(F.col("kind").isNotNull()).select("event_name", "key", "kind")
