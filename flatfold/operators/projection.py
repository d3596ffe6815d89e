"""Row-wise projections: raw rows to source rows, source rows to event and user_fact rows.

Each of these is a single ``select`` (plus at most a ``where``) with no shuffle, so it
runs inside one whole-stage-codegen stage right after the Parquet scan. Build and
refresh paths share these functions so that a table is always produced the same way.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatfold.config import COMMON_COLUMNS, SOURCE_COLUMNS, USER_FACT_COLUMNS
from flatfold.functions.dates import parse_event_date
from flatfold.functions.params import param_value, session_keys


def source_columns() -> list[Column]:
    """The 17 source columns as expressions over a raw row."""
    return [
        F.col("user_pseudo_id"),
        F.col("event_name"),
        parse_event_date("event_date").alias("event_date"),
        F.col("event_timestamp"),
        F.col("event_value_in_usd"),
        F.col("app_info.version").alias("version"),
        F.col("geo.country").alias("country"),
        F.col("geo.continent").alias("continent"),
        F.col("geo.region").alias("region"),
        F.col("geo.sub_continent").alias("sub_continent"),
        F.col("platform"),
        F.col("device.mobile_brand_name").alias("mobile_brand_name"),
        F.col("device.mobile_model_name").alias("mobile_model_name"),
        F.col("device.advertising_id").alias("advertising_id"),
        F.col("device.time_zone_offset_seconds").alias("time_zone_offset_seconds"),
        F.col("user_ltv.revenue").alias("ltv_revenue"),
        F.col("event_params"),
    ]


def project_source(raw: DataFrame) -> DataFrame:
    """Flatten a raw row's structs into the source layout, keeping the parameter bag nested."""
    return raw.select(*source_columns())


def filter_event(df: DataFrame, name: str) -> DataFrame:
    """Rows of exactly one event name (case-sensitive, untrimmed)."""
    return df.where(F.col("event_name") == F.lit(name))


def spec_columns(
    spec_rows: Iterable[tuple[str, str]], on_error: str = "null", on_duplicate: str = "first"
) -> list[Column]:
    """One typed column per (key, kind), in ascending key order."""
    return [
        param_value(key, kind, on_error=on_error, on_duplicate=on_duplicate).alias(key)
        for key, kind in sorted(spec_rows)
    ]


def flatten_event(
    source: DataFrame,
    name: str,
    spec_rows: Iterable[tuple[str, str]],
    extras: Iterable[str] = (),
    on_error: str = "null",
    on_duplicate: str = "first",
) -> DataFrame:
    """Pivot one event's bags into typed columns: one output row per matching source row.

    This is a projection, not a ``groupBy().pivot()``: there is no shuffle and two
    identical events stay two rows.
    """
    return filter_event(source, name).select(
        *COMMON_COLUMNS,
        *spec_columns(spec_rows, on_error, on_duplicate),
        *[F.col(c) for c in extras],
    )


def event_table_columns(spec_rows: Iterable[tuple[str, str]], extras: Iterable[str] = ()) -> list[str]:
    return [*COMMON_COLUMNS, *sorted(k for k, _ in spec_rows), *extras]


def event_extras(source: DataFrame, name: str, extras: Iterable[str]) -> DataFrame:
    """The extra source columns an event's table carries, with the row's user and time."""
    return filter_event(source, name).select("user_pseudo_id", "event_timestamp", *extras)


def project_user_fact(source: DataFrame, on_duplicate: str = "first") -> DataFrame:
    """One user_fact row per source row: 13 source columns plus the two session keys."""
    copied = [c for c in USER_FACT_COLUMNS if c in SOURCE_COLUMNS]
    return source.select(*copied, *session_keys(on_duplicate=on_duplicate)).select(*USER_FACT_COLUMNS)
