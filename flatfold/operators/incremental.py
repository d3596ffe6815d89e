"""Load state and the time bounds of an incremental append.

A target's only state is its greatest ``event_timestamp`` (its mark). A refresh appends
rows strictly above the mark and strictly below the UTC midnight that starts the run's
day. Both bounds are passed as literals so they reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatfold.functions.dates import day_start_micros


def high_water_mark(target: DataFrame) -> int | None:
    """Greatest event_timestamp of a whole table; None when it has no rows."""
    return target.agg(F.max("event_timestamp")).first()[0]


def after_high_water_mark(df: DataFrame, mark: int | None) -> DataFrame:
    """Rows strictly newer than the mark; no filter at all for an empty target."""
    if mark is None:
        return df
    return df.where(F.col("event_timestamp") > F.lit(mark))


def before_day_cutoff(df: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Rows strictly before the UTC midnight that starts as_of's UTC day."""
    return df.where(F.col("event_timestamp") < F.lit(day_start_micros(as_of)))


def refresh_rows(df: DataFrame, mark: int | None, as_of: dt.datetime | str) -> DataFrame:
    return before_day_cutoff(after_high_water_mark(df, mark), as_of)
