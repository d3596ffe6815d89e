"""Name rules over events and parameter keys, and the name checks run before any write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flatfold.config import COMMON_COLUMNS, NameRules

_VALID_NAME = "^[A-Za-z_][A-Za-z0-9_]*\\z"


def is_numbered(name: Column) -> Column:
    """True when the part after the last underscore (the whole name without one) is ASCII digits."""
    return F.substring_index(name, "_", -1).rlike("^[0-9]+\\z")


def drop_numbered_events(events: DataFrame) -> DataFrame:
    """Drop event names such as ``stage_clear_12`` or ``123``; ``level12`` stays."""
    return events.where(~is_numbered(F.col("event_name")))


def exclude_events(events: DataFrame, names) -> DataFrame:
    """Drop events whose name is on the list, matched exactly and case-sensitively."""
    names = list(names)
    if not names:
        return events
    return events.where(~F.col("event_name").isin(names))


def exclude_params(entries: DataFrame, deny, allow=None) -> DataFrame:
    """Keep entries whose key is not denied (and, when an allow list is given, is allowed)."""
    deny = list(deny)
    out = entries.where(~F.col("key").isin(deny)) if deny else entries
    if allow is not None:
        out = out.where(F.col("key").isin(list(allow)))
    return out


def event_names(df: DataFrame) -> DataFrame:
    """Distinct non-null event names."""
    return df.select("event_name").where(F.col("event_name").isNotNull()).distinct()


def flattenable_events(df: DataFrame, rules: NameRules) -> DataFrame:
    """Distinct event names that pass the numbered-name and excluded-event rules."""
    return exclude_events(drop_numbered_events(event_names(df)), rules.excluded_events)


def drop_paramless_events(candidates: DataFrame, spec: DataFrame) -> DataFrame:
    """Candidate events that have no row in the spec and therefore get no table."""
    return candidates.join(spec.select("event_name").distinct(), "event_name", "left_anti")


def validate_spec_names(
    spec: DataFrame,
    rules: NameRules,
    source_table: str = "events_source",
    user_fact_table: str = "user_fact",
) -> DataFrame:
    """Every naming problem that would break or silently corrupt a build.

    Rows are (problem, event_name, name): ``bad_table_name`` for an event that is not a
    plain identifier; ``table_collision`` for an event equal, ignoring case, to another
    event or a reserved table; ``column_collision`` for a key equal, ignoring case, to
    another key, a common column or one of the event's extra columns.
    """
    spark = spec.sparkSession
    events = spec.select("event_name").distinct()
    bad = events.where(~F.col("event_name").rlike(_VALID_NAME)).select(
        F.lit("bad_table_name").alias("problem"), "event_name", F.lit(None).cast("string").alias("name")
    )
    a, b = events.alias("a"), events.alias("b")
    between_events = a.join(
        b,
        (F.lower(F.col("a.event_name")) == F.lower(F.col("b.event_name")))
        & (F.col("a.event_name") != F.col("b.event_name")),
    ).select(F.lit("table_collision").alias("problem"), F.col("a.event_name"), F.col("b.event_name").alias("name"))
    reserved = spark.createDataFrame([(source_table,), (user_fact_table,)], "name string")
    with_reserved = events.join(reserved, F.lower(events.event_name) == F.lower(reserved.name)).select(
        F.lit("table_collision").alias("problem"), "event_name", "name"
    )
    ka, kb = spec.alias("ka"), spec.alias("kb")
    between_keys = ka.join(
        kb,
        (F.col("ka.event_name") == F.col("kb.event_name"))
        & (F.lower(F.col("ka.key")) == F.lower(F.col("kb.key")))
        & (F.col("ka.key") != F.col("kb.key")),
    ).select(F.lit("column_collision").alias("problem"), F.col("ka.event_name"), F.col("kb.key").alias("name"))
    fixed_rows = [("", c) for c in COMMON_COLUMNS]
    fixed_rows += [(e, c) for e, cols in rules.extra_columns.items() for c in cols]
    fixed = spark.createDataFrame(fixed_rows, "for_event string, name string")
    with_fixed = spec.join(
        fixed,
        ((fixed.for_event == "") | (fixed.for_event == spec.event_name)) & (F.lower(spec.key) == F.lower(fixed.name)),
    ).select(F.lit("column_collision").alias("problem"), "event_name", "name")
    return bad.unionByName(between_events).unionByName(with_reserved).unionByName(between_keys).unionByName(
        with_fixed
    ).distinct()


def has_name_problem(
    rules: NameRules, specs: str, source_table: str = "events_source", user_fact_table: str = "user_fact"
) -> Column:
    """True for a pair that ``validate_spec_names`` would report, in a table of many specs told apart by a column.

    Equal names are found by windows over one spec's events or one event's keys.
    """
    event, key = F.lower("event_name"), F.lower("key")
    same_table = Window.partitionBy(specs, event)
    same_column = Window.partitionBy(specs, "event_name", key)
    problem = (
        ~F.col("event_name").rlike(_VALID_NAME)
        | event.isin(source_table.lower(), user_fact_table.lower())
        | (F.min("event_name").over(same_table) != F.max("event_name").over(same_table))
        | (F.min("key").over(same_column) != F.max("key").over(same_column))
        | key.isin([c.lower() for c in COMMON_COLUMNS])
    )
    for name, columns in rules.extra_columns.items():
        problem |= (F.col("event_name") == name) & key.isin([c.lower() for c in columns])
    return problem


def check_spec_names(spec: DataFrame, rules: NameRules, source_table: str, user_fact_table: str) -> None:
    """Raise before any write when the spec would produce colliding or invalid names."""
    problems = validate_spec_names(spec, rules, source_table, user_fact_table)
    found = problems.limit(20).collect()
    if found:
        listed = "; ".join(f"{r.problem}: {r.event_name} / {r.name}" for r in found)
        raise ValueError(f"spec names cannot be stored: {listed}")
