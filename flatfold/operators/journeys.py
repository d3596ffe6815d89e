"""What players do over time: who comes back, which screen follows which, which levels stop them, and what they earn.

All first reduce the events to one row per user, session or level and user, which Spark
combines before the shuffle. So neither a user who logs a tenth of all rows nor a session that
never ends gathers its events in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flatfold.functions.params import param_cast_int, param_double, param_int, param_string

#: Screen views of a session are ordered within spans of this length, then span by span.
SPAN_US = 3_600_000_000

RETENTION_COHORTS_SQL = """
WITH facts AS (
  SELECT user_pseudo_id, event_name, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS day
  FROM intraday_events WHERE user_pseudo_id IS NOT NULL
), installs AS (
  SELECT user_pseudo_id, min(day) AS install_date FROM facts WHERE event_name = 'first_open' GROUP BY 1
), sizes AS (
  SELECT install_date, count(*) AS cohort_size FROM installs GROUP BY 1
), active AS (
  SELECT install_date, CAST(day - install_date AS INTEGER) AS day_n, count(DISTINCT user_pseudo_id) AS n_active
  FROM facts JOIN installs USING (user_pseudo_id) WHERE day >= install_date GROUP BY 1, 2
)
SELECT install_date, day_n, CAST(cohort_size AS BIGINT) AS cohort_size, CAST(n_active AS BIGINT) AS n_active,
       n_active / cohort_size AS retention
FROM active JOIN sizes USING (install_date)
"""

SCREEN_TRANSITIONS_SQL = """
WITH views AS (
  SELECT user_pseudo_id, event_timestamp,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session,
         list_filter(event_params, lambda p: p.key = 'screen_name')[1].value.string_value AS screen
  FROM intraday_events WHERE event_name = 'screen_view' AND user_pseudo_id IS NOT NULL
), steps AS (
  SELECT user_pseudo_id, session, screen AS from_screen,
         lead(screen) OVER (PARTITION BY user_pseudo_id, session ORDER BY event_timestamp, screen) AS to_screen
  FROM views WHERE session IS NOT NULL AND screen IS NOT NULL
)
SELECT from_screen, to_screen, CAST(count(*) AS BIGINT) AS n_transitions,
       CAST(count(DISTINCT (user_pseudo_id, session)) AS BIGINT) AS n_sessions
FROM steps WHERE to_screen IS NOT NULL GROUP BY 1, 2
"""

CHANNEL_VALUE_SQL = """
WITH events AS (
  SELECT DISTINCT * EXCLUDE (shard_suffix) FROM intraday_events WHERE user_pseudo_id IS NOT NULL
), amounts AS (
  SELECT user_pseudo_id, event_timestamp, event_name, traffic_source.source AS source, traffic_source.medium AS medium,
         CASE WHEN event_name = 'in_app_purchase' THEN event_value_in_usd END AS purchase,
         CASE WHEN event_name = 'ad_impression'
               AND list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value = 'USD'
              THEN list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value END AS ad
  FROM events
), users AS (
  SELECT user_pseudo_id, bool_or(coalesce(event_name = 'in_app_purchase', false)) AS buyer,
         coalesce(sum(purchase) FILTER (NOT isnan(purchase)), 0) AS purchase,
         coalesce(sum(ad) FILTER (NOT isnan(ad)), 0) AS ad
  FROM amounts GROUP BY 1
), channels AS (
  SELECT user_pseudo_id, source, medium FROM amounts WHERE source IS NOT NULL OR medium IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, source NULLS LAST, medium NULLS LAST) = 1
)
SELECT source, medium, count(*) AS n_users, count(*) FILTER (buyer) AS n_buyers, sum(purchase) AS purchase_usd,
       sum(ad) AS ad_usd, (sum(purchase) + sum(ad)) / count(*) AS usd_per_user
FROM users LEFT JOIN channels USING (user_pseudo_id) GROUP BY 1, 2
"""


def retention_cohorts(user_fact: DataFrame, install_event: str = "first_open") -> DataFrame:
    """For the users who installed on each day, how many were active again on each later day.

    Each user is reduced to the install date and the set of active days. Rows before the install
    date, users without one and rows without a user are left out.
    """
    users = user_fact.where("user_pseudo_id is not null").groupBy("user_pseudo_id").agg(
        F.min(F.when(F.col("event_name") == install_event, F.col("event_date"))).alias("install_date"),
        F.collect_set("event_date").alias("days"),
    )
    active = users.where("install_date is not null").select("install_date", F.explode("days").alias("day"))
    counts = active.groupBy("install_date", F.date_diff("day", "install_date").alias("day_n")).agg(F.count(F.lit(1)).alias("n_active"))
    # Everyone is active on the day of the install, so day 0 gives the size of the cohort.
    size = F.max(F.when(F.col("day_n") == 0, F.col("n_active"))).over(Window.partitionBy("install_date"))
    return counts.where("day_n >= 0").withColumn("cohort_size", size).select(
        "install_date", "day_n", "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention")
    )


def screen_transitions(source: DataFrame, span_us: int = SPAN_US) -> DataFrame:
    """How often one screen follows another within a session, and in how many sessions.

    Views are ordered by time, ties by screen name. A session is cut in spans of time: each span is
    ordered alone, and its last view is joined to the first one of the session's next span.
    """
    session = ["user_pseudo_id", "session"]
    views = source.where("event_name = 'screen_view' and user_pseudo_id is not null").select(
        "user_pseudo_id",
        param_int("ga_session_id", on_duplicate="first").alias("session"),
        F.struct("event_timestamp", param_string("screen_name", on_duplicate="first").alias("screen")).alias("view"),
        F.floor(F.col("event_timestamp") / span_us).alias("span"),
    ).where("session is not null and view.screen is not null")
    following = F.lead("view.screen").over(Window.partitionBy(*session, "span").orderBy("view"))
    within = views.select(*session, F.col("view.screen").alias("from_screen"), following.alias("to_screen"))
    spans = views.groupBy(*session, "span").agg(F.min("view").alias("first"), F.max("view").alias("last"))
    next_span = F.lead("first.screen").over(Window.partitionBy(*session).orderBy("span"))
    between = spans.select(*session, F.col("last.screen").alias("from_screen"), next_span.alias("to_screen"))
    steps = within.unionByName(between).where("to_screen is not null")
    by_session = steps.groupBy("from_screen", "to_screen", *session).agg(F.count(F.lit(1)).alias("n"))
    return by_session.groupBy("from_screen", "to_screen").agg(F.sum("n").alias("n_transitions"), F.count(F.lit(1)).alias("n_sessions"))


def level_progress(source: DataFrame) -> DataFrame:
    """Per game level: starts, ends and wins, the players who tried and won it, and the share of ends that were wins.

    A level that is no integer text is left out.
    """
    ended = F.col("event_name") == "level_end"
    plays = source.where(F.col("event_name").isin("level_start", "level_end")).select(
        param_cast_int("level", on_error="null", on_duplicate="first").alias("level"),
        "user_pseudo_id",
        ended.cast("long").alias("end"),
        F.coalesce(ended & (param_int("success", on_duplicate="first") == 1), F.lit(False)).cast("long").alias("win"),
    )
    players = plays.where("level is not null").groupBy("level", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("end").alias("ends"), F.sum("win").alias("wins")
    )
    won = F.when(F.col("wins") > 0, F.col("user_pseudo_id"))
    return players.groupBy("level").agg(
        F.sum(F.col("plays") - F.col("ends")).alias("n_starts"),
        F.sum("ends").alias("n_ends"),
        F.sum("wins").alias("n_wins"),
        F.count("user_pseudo_id").alias("n_players"),
        F.count(won).alias("n_winners"),
    ).withColumn("win_rate", F.try_divide("n_wins", "n_ends"))


def channel_columns() -> list[Column]:
    """What ``channel_value`` reads of a raw row."""
    amounts = F.filter("event_params", lambda entry: entry["key"].isin("value", "currency"))
    return [
        F.col("user_pseudo_id"),
        F.col("event_timestamp"),
        F.col("event_name"),
        F.col("event_value_in_usd"),
        F.struct("traffic_source.source", "traffic_source.medium").alias("traffic_source"),
        F.when(F.col("event_name") == "ad_impression", amounts).alias("event_params"),
    ]


def channel_value(events: DataFrame) -> DataFrame:
    """Per acquisition channel: its users and buyers, and what they earned in purchases and in ads paid in USD.

    ``events`` are raw rows, each event once. A user's channel is the first one logged, ties to the
    smallest source, then medium; users without any share a channel of nulls. Missing amounts and NaN
    add nothing. Events are first reduced per user and logged channel, where only numbers are aggregated:
    with text in an aggregate, Spark would sort all events.
    """
    buys, sees_ad = F.col("event_name") == "in_app_purchase", F.col("event_name") == "ad_impression"
    in_usd = param_string("currency", on_duplicate="first") == "USD"

    def total(amount):
        return F.coalesce(F.sum(F.when(~F.isnan(amount), amount)), F.lit(0.0))

    logged = events.where("user_pseudo_id is not null").groupBy(
        "user_pseudo_id", F.col("traffic_source.source").alias("source"), F.col("traffic_source.medium").alias("medium")
    ).agg(
        # A missing time comes first.
        F.min(F.coalesce("event_timestamp", F.lit(-1 << 63))).alias("since"),
        F.coalesce(F.max(buys), F.lit(False)).alias("buyer"),
        total(F.when(buys, F.col("event_value_in_usd"))).alias("purchase"),
        total(F.when(sees_ad & in_usd, param_double("value", on_duplicate="first"))).alias("ad"),
    )
    source, medium = F.col("source"), F.col("medium")
    channel = F.struct("since", source.isNull().alias("a"), source, medium.isNull().alias("b"), medium)
    users = logged.groupBy("user_pseudo_id").agg(
        F.min(F.when(source.isNotNull() | medium.isNotNull(), channel)).alias("channel"),
        F.max("buyer").alias("buyer"),
        F.sum("purchase").alias("purchase"),
        F.sum("ad").alias("ad"),
    )
    return users.groupBy(F.col("channel.source").alias("source"), F.col("channel.medium").alias("medium")).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if("buyer").alias("n_buyers"),
        F.sum("purchase").alias("purchase_usd"),
        F.sum("ad").alias("ad_usd"),
        ((F.sum("purchase") + F.sum("ad")) / F.count(F.lit(1))).alias("usd_per_user"),
    )
