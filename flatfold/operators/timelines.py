"""What was true of a player at a moment: the screen before a crash, the profile at an event.

One player may log a large share of all events, so a player's time line is never sorted whole. It
is cut into spans of time; each span is sorted alone and reduced to what the later ones need of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flatfold.functions.params import param_int, param_string

USER, TIME = "user_pseudo_id", "event_timestamp"
PROFILE = ["version", "country", "platform", "mobile_model_name"]

#: The length of a span.
SPAN_US = 3_600_000_000

CRASH_CONTEXT_SQL = """
WITH facts AS (
  SELECT user_pseudo_id, event_timestamp, event_name, app_info.version AS version,
         list_filter(event_params, lambda p: p.key = 'exception_class')[1].value.string_value AS exception_class,
         list_filter(event_params, lambda p: p.key = 'fatal')[1].value.int_value AS fatal,
         list_filter(event_params, lambda p: p.key = 'screen_name')[1].value.string_value AS screen_name
  FROM intraday_events
), views AS (
  SELECT user_pseudo_id, event_timestamp AS screen_timestamp, max(screen_name) AS screen_name
  FROM facts WHERE event_name = 'screen_view' AND screen_name IS NOT NULL AND user_pseudo_id IS NOT NULL GROUP BY 1, 2
)
SELECT c.user_pseudo_id, c.event_timestamp, c.version, c.exception_class, c.fatal, v.screen_name, v.screen_timestamp
FROM (SELECT * FROM facts WHERE event_name = 'app_exception') c
ASOF LEFT JOIN views v ON c.user_pseudo_id = v.user_pseudo_id AND c.event_timestamp >= v.screen_timestamp
"""

USER_PROFILE_HISTORY_SQL = """
WITH moments AS (
  SELECT user_pseudo_id, event_timestamp AS t, max(app_info.version) AS a, max(geo.country) AS b,
         max(platform) AS c, max(device.mobile_model_name) AS d
  FROM intraday_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2
), filled AS (
  SELECT user_pseudo_id, t, last_value(a IGNORE NULLS) OVER w AS a, last_value(b IGNORE NULLS) OVER w AS b,
         last_value(c IGNORE NULLS) OVER w AS c, last_value(d IGNORE NULLS) OVER w AS d
  FROM moments WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), marked AS (
  SELECT *, row_number() OVER w = 1 OR (a, b, c, d) IS DISTINCT FROM lag((a, b, c, d)) OVER w AS starts
  FROM filled WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY t)
)
SELECT user_pseudo_id, t AS valid_from, lead(t) OVER (PARTITION BY user_pseudo_id ORDER BY t) AS valid_to,
       a AS version, b AS country, c AS platform, d AS mobile_model_name
FROM marked WHERE starts
"""


def crash_context(source: DataFrame, span_us: int = SPAN_US) -> DataFrame:
    """Every crash with the screen that its user had opened last, at or before its time.

    Of views at the same time the greatest name counts. A crash without a user, or without an earlier
    view, keeps nulls. Most crashes find their screen within their span; the others take the last one
    of the spans before.
    """
    crash = F.col("event_name") == "app_exception"
    screen = F.when(~crash & F.col(USER).isNotNull(), param_string("screen_name", on_duplicate="first"))
    rows = source.where(crash | (F.col("event_name") == "screen_view")).select(
        USER,
        TIME,
        crash.alias("crash"),
        F.when(crash, F.col("version")).alias("version"),
        F.when(crash, param_string("exception_class", on_duplicate="first")).alias("exception_class"),
        F.when(crash, param_int("fatal", on_duplicate="first")).alias("fatal"),
        F.when(screen.isNotNull(), F.struct(F.col(TIME).alias("time"), screen.alias("name"))).alias("view"),
        F.floor(F.col(TIME) / span_us).alias("span"),
    ).where("crash or view is not null")
    # A range, not rows, so that views at the time of the crash count.
    so_far = Window.partitionBy(USER, "span").orderBy(TIME).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    crashes = rows.withColumn("view", F.max("view").over(so_far)).where("crash")
    before = Window.partitionBy(USER).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.where(f"{USER} is not null").groupBy(USER, "span").agg(F.max("view").alias("last"))
    earlier = spans.select(USER, "span", F.max("last").over(before).alias("earlier"))
    found = F.coalesce("view", "earlier")
    return crashes.join(earlier, [USER, "span"], "left").select(
        USER,
        TIME,
        "version",
        "exception_class",
        "fatal",
        found["name"].alias("screen_name"),
        found["time"].alias("screen_timestamp"),
    )


def user_profile_history(user_fact: DataFrame, span_us: int = SPAN_US) -> DataFrame:
    """The periods in which a user's version, country, platform and device model stayed the same.

    Of different values at one time the greatest counts, and a missing one keeps the value before.
    ``valid_to`` is the start of the user's next period, null for the last one. Rows without a user are
    left out. Each span is first reduced to its first moment and its changes.
    """
    moments = user_fact.where(f"{USER} is not null").groupBy(USER, F.col(TIME).alias("valid_from")).agg(
        *[F.max(c).alias(c) for c in PROFILE]
    )
    moments = moments.withColumn("span", F.floor(F.col("valid_from") / span_us))
    periods = _changes(_changes(moments, USER, "span"), USER)
    following = F.lead("valid_from").over(Window.partitionBy(USER).orderBy("valid_from"))
    return periods.select(USER, "valid_from", following.alias("valid_to"), *PROFILE)


def _changes(moments: DataFrame, *group: str) -> DataFrame:
    """The first moment of each group and those with another profile than the one before, gaps filled."""
    order = Window.partitionBy(*group).orderBy("valid_from")
    filled = [F.last(c, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in PROFILE]
    others = [c for c in moments.columns if c not in PROFILE]
    profile = F.struct(*PROFILE)
    before = F.lag(profile).over(order)
    steps = moments.select(*others, *filled).withColumn("same", before.isNotNull() & before.eqNullSafe(profile))
    return steps.where("not same").drop("same")
