"""Additive schema change of stored event tables, without a rebuild.

A spec inferred on a later day is compared with the stored one. Keys that are new for an
event which already has a table become new nullable columns of that table (existing rows
read them as null) and join the stored spec, so later refreshes fill them. Removed and
retyped keys are only reported: changing or dropping a column would rewrite history.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatfold.config import KIND_TYPES, NameRules
from flatfold.operators.names import check_spec_names
from flatfold.operators.reports import schema_drift_report
from flatfold.plans.build import Layout, event_tables, read_spec, store_spec
from flatfold.sources.tables import add_columns

log = logging.getLogger(__name__)


def evolve_event_tables(
    spark: SparkSession, layout: Layout, later_spec: DataFrame, rules: NameRules = NameRules()
) -> DataFrame:
    """Add the columns of newly seen keys to existing event tables; returns the columns added."""
    stored = read_spec(spark, layout)
    drift = schema_drift_report(stored, later_spec)
    tables = event_tables(spark, layout)
    changes = drift.collect()
    added = [r for r in changes if r["change"] == "added" and r["event_name"] in tables]
    for r in changes:
        if r["change"] != "added":
            log.warning(
                "spec drift left as is: %s.%s %s (%s -> %s)",
                r["event_name"],
                r["key"],
                r["change"],
                r["kind_before"],
                r["kind_after"],
            )
    extended = stored.unionByName(
        spark.createDataFrame([(r["event_name"], r["key"], r["kind_after"]) for r in added], stored.schema)
    )
    check_spec_names(extended, rules, layout.source, layout.user_fact)
    new_columns: dict[str, dict[str, str]] = {}
    for r in added:
        new_columns.setdefault(r["event_name"], {})[r["key"]] = KIND_TYPES[r["kind_after"]]
    for event, columns in new_columns.items():
        add_columns(spark, layout.database, event, columns)
    store_spec(extended, layout)
    rows = [(r["event_name"], r["key"], KIND_TYPES[r["kind_after"]]) for r in added]
    return spark.createDataFrame(rows, "table_name string, column_name string, column_type string")
