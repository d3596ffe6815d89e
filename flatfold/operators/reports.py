"""Volume, quality and audit reports over the export, the source table and user_fact.

Every report but that of repeated rows is a grouped aggregate that Spark combines map-side before
its one shuffle, so a hot key (one test install logs a tenth of all rows) never gathers its raw rows
in a single task. Approximate counts use a mergeable sketch and fall back to an exact count
only for groups the sketch already shows to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flatfold.functions.params import classify_value, is_integer_text, param_string
from flatfold.operators.inference import unnest_params
from flatfold.sources.shards import task_count

# Groups whose sketch estimate is below this are counted exactly. The sketch's relative
# error at rsd 0.01 is about 1%, so every group with fewer than 100 distinct values lands
# well inside the exact path.
EXACT_BELOW = 1000
SKETCH_RSD = 0.01
# The small-group key list is broadcast only when it has at most this many rows.
MAX_BROADCAST_KEYS = 200_000


# The same results stated in plain SQL over the raw export, used to test the reports.
DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date, event_name,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS n_users
FROM intraday_events
GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS n_users, CAST(count(*) AS BIGINT) AS n_events
FROM intraday_events
GROUP BY 1
"""

LATE_ROW_REPORT_SQL = """
SELECT shard_suffix, days_off, CAST(count(*) AS BIGINT) AS n_rows
FROM (
  SELECT shard_suffix,
         CAST(CAST(strptime(shard_suffix, '%Y%m%d') AS DATE) - CAST(strptime(event_date, '%Y%m%d') AS DATE) AS INTEGER)
           AS days_off
  FROM intraday_events
)
WHERE days_off <> 0
GROUP BY 1, 2
"""

SHARD_COVERAGE_REPORT_SQL = """
WITH days AS (
  SELECT strftime(d, '%Y%m%d') AS shard_suffix
  FROM generate_series(
    TIMESTAMP '2026-01-12',
    (SELECT CAST(strptime(max(shard_suffix), '%Y%m%d') AS TIMESTAMP) FROM intraday_events),
    INTERVAL 1 DAY) AS t(d)
)
SELECT days.shard_suffix,
       CAST(count(e.shard_suffix) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE e.event_date < e.shard_suffix) AS BIGINT) AS n_late,
       min(e.event_timestamp) AS min_ts,
       max(e.event_timestamp) AS max_ts
FROM days LEFT JOIN intraday_events AS e ON e.shard_suffix = days.shard_suffix
GROUP BY 1
"""

SESSION_SUMMARY_SQL = """
WITH uf AS (
  SELECT user_pseudo_id, event_name, event_timestamp,
         list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         list_filter(event_params, lambda x: x.key = 'ga_session_number')[1].value.int_value AS ga_session_number
  FROM intraday_events
)
SELECT user_pseudo_id, ga_session_id, max(ga_session_number) AS ga_session_number,
       min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts,
       CAST(count(*) AS BIGINT) AS n_events, CAST(count(DISTINCT event_name) AS BIGINT) AS n_event_names
FROM uf
WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
GROUP BY 1, 2
"""

LATEST_USER_PROFILE_SQL = """
SELECT user_pseudo_id, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts,
       CAST(count(*) AS BIGINT) AS n_events,
       (max({'t': event_timestamp, 'v': app_info.version}) FILTER (WHERE app_info.version IS NOT NULL)).v AS version,
       (max({'t': event_timestamp, 'v': geo.country}) FILTER (WHERE geo.country IS NOT NULL)).v AS country,
       (max({'t': event_timestamp, 'v': platform}) FILTER (WHERE platform IS NOT NULL)).v AS platform,
       (max({'t': event_timestamp, 'v': device.mobile_model_name}) FILTER (WHERE device.mobile_model_name IS NOT NULL)).v
         AS mobile_model_name
FROM intraday_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY 1
"""

PARAM_TYPE_AUDIT_SQL = """
WITH entries AS (
  SELECT event_name, e.key AS key, e.value.string_value AS s, e.value.int_value AS i, e.value.double_value AS d,
         trim(e.value.string_value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t
  FROM (SELECT event_name, unnest(event_params) AS e FROM intraday_events)
),
kinds AS (
  SELECT event_name, key,
         CASE WHEN s IS NOT NULL AND regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
                THEN 'cast_int'
              WHEN s IS NOT NULL THEN 'string'
              WHEN i IS NOT NULL THEN 'int'
              WHEN d IS NOT NULL AND NOT isnan(d) THEN 'double'
              ELSE 'untyped' END AS kind
  FROM entries
  WHERE event_name IS NOT NULL AND key IS NOT NULL
)
SELECT event_name, key, CAST(count(*) AS BIGINT) AS n_entries,
       CAST(count(*) FILTER (WHERE kind = 'cast_int') AS BIGINT) AS n_cast_int,
       CAST(count(*) FILTER (WHERE kind = 'string') AS BIGINT) AS n_string,
       CAST(count(*) FILTER (WHERE kind = 'int') AS BIGINT) AS n_int,
       CAST(count(*) FILTER (WHERE kind = 'double') AS BIGINT) AS n_double,
       CAST(count(*) FILTER (WHERE kind = 'untyped') AS BIGINT) AS n_untyped
FROM kinds
GROUP BY 1, 2
"""


def daily_event_counts(source: DataFrame) -> DataFrame:
    """Rows and distinct non-null users per (event_date, event_name); a null name is its own group."""
    return source.groupBy("event_date", "event_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_pseudo_id").alias("n_users")
    )


def daily_active_users(user_fact: DataFrame) -> DataFrame:
    """Distinct non-null users and all rows per reporting day."""
    return user_fact.groupBy("event_date").agg(
        F.countDistinct("user_pseudo_id").alias("n_users"), F.count(F.lit(1)).alias("n_events")
    )


def _exact_for_small(
    df: DataFrame, keys: list[str], value: Column, estimates: DataFrame, est_col: str
) -> DataFrame:
    """Replace estimates below EXACT_BELOW with exact distinct counts of ``value``.

    Only rows of small groups are deduplicated, so the exact pass shuffles at most
    EXACT_BELOW distinct values per group.
    """
    small = estimates.where(F.col(est_col) < EXACT_BELOW).select(*keys)
    n_small = small.count()
    joined_small = F.broadcast(small) if n_small <= MAX_BROADCAST_KEYS else small
    exact = (
        df.select(*keys, value.alias("_v"))
        .where(F.col("_v").isNotNull())
        .join(joined_small, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.countDistinct("_v").alias("_exact"))
    )
    out = estimates.join(exact, keys, "left")
    return out.withColumn(
        est_col,
        F.when(F.col(est_col) < EXACT_BELOW, F.coalesce(F.col("_exact"), F.lit(0)))
        .otherwise(F.col(est_col))
        .cast("double"),
    ).drop("_exact")


def daily_active_users_approx(user_fact: DataFrame) -> DataFrame:
    """Estimated distinct users per reporting day (within about 1%), exact below EXACT_BELOW."""
    est = user_fact.groupBy("event_date").agg(
        F.approx_count_distinct("user_pseudo_id", SKETCH_RSD).alias("users_est"),
        F.count(F.lit(1)).alias("n_events"),
    )
    out = _exact_for_small(user_fact, ["event_date"], F.col("user_pseudo_id"), est, "users_est")
    return out.select("event_date", "users_est", "n_events")


def _value_text(string_value: Column, int_value: Column, double_value: Column) -> Column:
    """One comparable text per value triple: nulls equal nulls, every NaN equal, -0.0 equal to 0.0."""
    d = F.when(F.isnan(double_value), F.lit(float("nan"))).otherwise(double_value + F.lit(0.0))
    return F.to_json(F.struct(string_value.alias("s"), int_value.alias("i"), d.alias("d")))


def param_cardinality_approx(raw: DataFrame) -> DataFrame:
    """Estimated distinct value triples and exact entry count per (event_name, key)."""
    entries = unnest_params(raw, ["event_name"]).where(F.col("event_name").isNotNull() & F.col("key").isNotNull())
    all_null = F.col("string_value").isNull() & F.col("int_value").isNull() & F.col("double_value").isNull()
    value = F.when(~all_null, _value_text(F.col("string_value"), F.col("int_value"), F.col("double_value")))
    keyed = entries.select("event_name", "key", value.alias("v"))
    est = keyed.groupBy("event_name", "key").agg(
        F.approx_count_distinct("v", SKETCH_RSD).alias("values_est"), F.count(F.lit(1)).alias("n_entries")
    )
    out = _exact_for_small(keyed, ["event_name", "key"], F.col("v"), est, "values_est")
    return out.select("event_name", "key", "values_est", "n_entries")


def session_summary(user_fact: DataFrame) -> DataFrame:
    """One row per (user, session id): greatest session number, first and last time, size and breadth."""
    return (
        user_fact.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
        .groupBy("user_pseudo_id", "ga_session_id")
        .agg(
            F.max("ga_session_number").alias("ga_session_number"),
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
            F.count(F.lit(1)).alias("n_events"),
            F.countDistinct("event_name").alias("n_event_names"),
        )
    )


def _latest_value(column: str) -> Column:
    """The value of the latest row where the column is set; ties go to the greatest value."""
    c = F.col(column)
    return F.max(F.when(c.isNotNull(), F.struct(F.col("event_timestamp").alias("t"), c.alias("v"))))["v"]


def latest_user_profile(user_fact: DataFrame) -> DataFrame:
    """One row per user with the latest known version, country, platform and device model.

    ``max`` over (timestamp, value) structs is a partial aggregate, so even the busiest
    install is reduced map-side instead of being sorted in one task.
    """
    return (
        user_fact.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
            F.count(F.lit(1)).alias("n_events"),
            *[_latest_value(c).alias(c) for c in ("version", "country", "platform", "mobile_model_name")],
        )
    )


def param_type_audit(source: DataFrame) -> DataFrame:
    """How every entry of each (event_name, key) is typed under the one-sample rule, over all rows."""
    entries = unnest_params(source, ["event_name"]).where(F.col("event_name").isNotNull() & F.col("key").isNotNull())
    kind = classify_value(F.col("string_value"), F.col("int_value"), F.col("double_value"))
    typed = entries.select("event_name", "key", kind.alias("kind"))

    def n(k: str | None) -> Column:
        test = F.col("kind").isNull() if k is None else (F.col("kind") == F.lit(k))
        return F.count_if(F.coalesce(test, F.lit(False)))

    return typed.groupBy("event_name", "key").agg(
        F.count(F.lit(1)).alias("n_entries"),
        n("cast_int_value").alias("n_cast_int"),
        n("string_value").alias("n_string"),
        n("int_value").alias("n_int"),
        n("double_value").alias("n_double"),
        n(None).alias("n_untyped"),
    )


def late_row_report(raw: DataFrame) -> DataFrame:
    """Rows per (shard, days between the shard's day and the row's event_date), off-day rows only."""
    days_off = F.datediff(F.to_date("shard_suffix", "yyyyMMdd"), F.to_date("event_date", "yyyyMMdd"))
    return (
        raw.select("shard_suffix", days_off.cast("int").alias("days_off"))
        .where(F.col("days_off") != 0)
        .groupBy("shard_suffix", "days_off")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def shard_coverage_report(raw: DataFrame, first_day: str) -> DataFrame:
    """One row per calendar day from first_day to the newest shard: size, late rows and time range.

    The calendar is generated from the newest suffix inside the plan, so days without a
    shard show up with zero rows.
    """
    per_shard = raw.groupBy("shard_suffix").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.to_date("event_date", "yyyyMMdd") < F.to_date("shard_suffix", "yyyyMMdd")).alias("n_late"),
        F.min("event_timestamp").alias("min_ts"),
        F.max("event_timestamp").alias("max_ts"),
    )
    start = F.to_date(F.lit(first_day), "yyyyMMdd")
    calendar = (
        per_shard.agg(F.max("shard_suffix").alias("last"))
        .where(F.col("last").isNotNull())
        .select(F.explode(F.sequence(start, F.to_date("last", "yyyyMMdd"))).alias("day"))
        .where(F.col("day").isNotNull())
        .select(F.date_format("day", "yyyyMMdd").alias("shard_suffix"))
    )
    return calendar.join(per_shard, "shard_suffix", "left").select(
        "shard_suffix",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
        "min_ts",
        "max_ts",
    )


def _row_key(df: DataFrame, columns: list[str]) -> Column:
    """A whole-row grouping key; Spark's grouping treats nulls as equal and normalises NaN."""
    return F.struct(*[F.col(c) for c in columns])


def duplicate_events_report(raw: DataFrame) -> DataFrame:
    """Per shard: rows, rows repeating an earlier row of the same shard, rows seen in an earlier shard.

    Rows are spread by a hash of their value, then reduced to (row value, shard, copies), so the window
    that finds each value's first shard runs over at most one entry per shard, not over the copies. The
    hash comes first in its order, which spares most comparisons of whole rows.
    """
    value_cols = [c for c in raw.columns if c != "shard_suffix"]
    rows = raw.select(_row_key(raw, value_cols).alias("row"), "shard_suffix").withColumn("hash", F.xxhash64("row"))
    counted = rows.repartition(task_count(raw), "hash").groupBy("hash", "row", "shard_suffix").agg(F.count(F.lit(1)).alias("c"))
    first_shard = F.min("shard_suffix").over(Window.partitionBy("hash", "row"))
    marked = counted.withColumn("first_shard", first_shard)
    return marked.groupBy("shard_suffix").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        F.coalesce(F.sum(F.when(F.col("shard_suffix") > F.col("first_shard"), F.col("c"))), F.lit(0))
        .cast("bigint")
        .alias("n_seen_earlier"),
    )


def repeated_param_keys(raw: DataFrame) -> DataFrame:
    """Per (event_name, key): rows whose bag holds the key twice or more, and those with differing values.

    The repeated keys of a bag are found inside the row with array functions, so no row
    identity or shuffle is needed before the final grouped count.
    """
    keys = F.col("event_params")["key"]
    repeated = F.array_distinct(
        F.filter(keys, lambda k: k.isNotNull() & (F.size(F.filter(keys, lambda x: x == k)) > 1))
    )

    def value_text(e: Column) -> Column:
        return _value_text(e["value"]["string_value"], e["value"]["int_value"], e["value"]["double_value"])

    def distinct_values(k: Column) -> Column:
        same = F.filter("event_params", lambda e: e["key"] == k)
        return F.size(F.array_distinct(F.transform(same, value_text)))

    exploded = raw.where(F.col("event_name").isNotNull() & F.col("event_params").isNotNull()).select(
        "event_name", "event_params", F.explode(repeated).alias("key")
    )
    return exploded.groupBy("event_name", "key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(distinct_values(F.col("key")) > 1).alias("n_conflicting"),
    )


def schema_drift_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys added, removed or retyped between two specs."""
    b = before.select("event_name", "key", F.col("kind").alias("kind_before"))
    a = after.select("event_name", "key", F.col("kind").alias("kind_after"))
    both = b.join(a, ["event_name", "key"], "full_outer")
    change = (
        F.when(F.col("kind_before").isNull(), F.lit("added"))
        .when(F.col("kind_after").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return both.where(~F.col("kind_before").eqNullSafe(F.col("kind_after"))).select(
        "event_name", "key", "kind_before", "kind_after", change.alias("change")
    )


def uncastable_rows(source: DataFrame, spec: DataFrame, max_pairs: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Source rows of cast_int_value pairs whose first entry's text is not integer text.

    Each row is matched to the integer-typed keys of its own event by a join on
    event_name; the key list is broadcast only when its size is checked to be small.
    """
    pairs = spec.where(F.col("kind") == "cast_int_value").select("event_name", F.col("key").alias("_key"))
    n = pairs.count()
    pairs = F.broadcast(pairs) if n <= max_pairs else pairs
    text = param_string(F.col("_key"), on_duplicate="first")
    return (
        source.join(pairs, "event_name")
        .withColumn("string_value", text)
        .where(F.col("string_value").isNotNull() & ~is_integer_text(F.col("string_value")))
        .withColumnRenamed("_key", "key")
    )


def uncastable_param_values(bad_rows: DataFrame) -> DataFrame:
    """Offending texts per (event_name, key) with the number of source rows carrying them."""
    return bad_rows.groupBy("event_name", "key", "string_value").agg(F.count(F.lit(1)).alias("n_rows"))


def purchase_revenue_by_day_country(purchases: DataFrame) -> DataFrame:
    """Purchases, buyers, USD revenue and units per (event_date, country)."""
    return purchases.groupBy("event_date", "country").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.countDistinct("user_pseudo_id").alias("n_buyers"),
        F.sum("event_value_in_usd").alias("revenue_usd"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
