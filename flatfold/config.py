"""Schemas, column layouts and default name rules.

The raw export is declared here so that every reader (batch or stream) uses the
same schema instead of inferring one from whichever files happen to be listed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)
PARAM_ENTRY = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)]
)
PARAM_BAG = T.ArrayType(PARAM_ENTRY)

# The daily-shard export, one row per logged event.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("shard_suffix", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", PARAM_BAG),
        T.StructField("event_previous_timestamp", T.LongType()),
        T.StructField("event_value_in_usd", T.DoubleType()),
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField("event_server_timestamp_offset", T.LongType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField("stream_id", T.StringType()),
        T.StructField(
            "app_info",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("version", T.StringType()),
                    T.StructField("install_source", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geo",
            T.StructType(
                [
                    T.StructField("country", T.StringType()),
                    T.StructField("continent", T.StringType()),
                    T.StructField("region", T.StringType()),
                    T.StructField("sub_continent", T.StringType()),
                ]
            ),
        ),
        T.StructField("platform", T.StringType()),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("mobile_brand_name", T.StringType()),
                    T.StructField("mobile_model_name", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                    T.StructField("operating_system_version", T.StringType()),
                    T.StructField("language", T.StringType()),
                    T.StructField("is_limited_ad_tracking", T.StringType()),
                    T.StructField("advertising_id", T.StringType()),
                    T.StructField("time_zone_offset_seconds", T.LongType()),
                ]
            ),
        ),
        T.StructField("user_ltv", T.StructType([T.StructField("revenue", T.DoubleType())])),
        T.StructField(
            "traffic_source",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("medium", T.StringType()),
                    T.StructField("source", T.StringType()),
                ]
            ),
        ),
    ]
)

# Source table: structs lifted to the top level, parameter bag kept nested.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_value_in_usd", T.DoubleType()),
        T.StructField("version", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("sub_continent", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("mobile_brand_name", T.StringType()),
        T.StructField("mobile_model_name", T.StringType()),
        T.StructField("advertising_id", T.StringType()),
        T.StructField("time_zone_offset_seconds", T.LongType()),
        T.StructField("ltv_revenue", T.DoubleType()),
        T.StructField("event_params", PARAM_BAG),
    ]
)
SOURCE_COLUMNS = [f.name for f in SOURCE_SCHEMA.fields]

# Columns every event table starts with.
COMMON_COLUMNS = ["user_pseudo_id", "event_date", "event_timestamp", "version", "country", "platform"]

# user_fact: one row per source event with its geo, device, revenue and session keys.
USER_FACT_COLUMNS = [
    "user_pseudo_id",
    "event_date",
    "event_timestamp",
    "event_name",
    "version",
    "country",
    "continent",
    "region",
    "sub_continent",
    "platform",
    "mobile_brand_name",
    "mobile_model_name",
    "ltv_revenue",
    "ga_session_id",
    "ga_session_number",
]
SESSION_KEYS = ["ga_session_id", "ga_session_number"]

PARTITION_COLUMN = "event_date"
SOURCE_CLUSTER = ["event_name", "version", "country", "platform"]
EVENT_CLUSTER = ["version", "country", "platform"]
USER_FACT_CLUSTER = ["version", "event_name", "country", "platform"]

# The four value kinds a parameter key can be given, and the column type each one yields.
KIND_TYPES = {
    "cast_int_value": "bigint",
    "string_value": "string",
    "int_value": "bigint",
    "double_value": "double",
}

SPEC_SCHEMA = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

# Default name rules: events never flattened, parameter keys never made into columns,
# and source columns carried into one event's table.
DEFAULT_EXCLUDED_EVENTS = [
    "app_clear_data",
    "app_update",
    "firebase_campaign",
    "in_app_purchased",
    "inter_attempt",
    "os_update",
    "reward_attempt",
]
DEFAULT_EXCLUDED_PARAMS = [
    "ad_unit_code",
    "ad_unit_name",
    "campaign_info_source",
    "click_timestamp",
    "engaged_session_event",
    "entrances",
    "error_message",
    "firebase_conversion",
    "firebase_event_origin",
    "firebase_previous_class",
    "firebase_previous_id",
    "firebase_previous_screen",
    "firebase_screen",
    "firebase_screen_class",
    "firebase_screen_id",
    "gclid",
    "gad_source",
    "ga_dedupe_id",
    "load_config_failed_message",
    "medium",
    "message_device_time",
    "message_time",
    "session_engaged",
    "source",
    "system_app",
    "system_app_update",
    "timestamp",
    "update_with_analytics",
    "validated",
]
DEFAULT_EXTRA_COLUMNS = {
    "in_app_purchase": ["event_value_in_usd"],
    "first_open": ["advertising_id", "time_zone_offset_seconds"],
}


@dataclass(frozen=True)
class NameRules:
    """Which events and keys are flattened, and which source columns ride along."""

    excluded_events: tuple[str, ...] = tuple(DEFAULT_EXCLUDED_EVENTS)
    excluded_params: tuple[str, ...] = tuple(DEFAULT_EXCLUDED_PARAMS)
    extra_columns: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {k: tuple(v) for k, v in DEFAULT_EXTRA_COLUMNS.items()}
    )
    allowed_params: tuple[str, ...] | None = None

    def extras_for(self, event_name: str) -> list[str]:
        return list(self.extra_columns.get(event_name, ()))


def rules_from_table(rules: DataFrame) -> NameRules:
    """Read name rules from a (rule_id, rule, event_name, name) table.

    The table is a handful of settings rows. With any ``allow_param`` row, only the keys named by one
    become columns, unless they are excluded as well.
    """
    rows = rules.select("rule_id", "rule", "event_name", "name").collect()
    rows = sorted(rows, key=lambda r: r["rule_id"])
    events = tuple(r["name"] for r in rows if r["rule"] == "exclude_event")
    params = tuple(r["name"] for r in rows if r["rule"] == "exclude_param")
    allowed = tuple(r["name"] for r in rows if r["rule"] == "allow_param")
    extras: dict[str, list[str]] = {}
    for r in rows:
        if r["rule"] == "extra_column":
            extras.setdefault(r["event_name"], []).append(r["name"])
    unknown = {r["rule"] for r in rows} - {"exclude_event", "exclude_param", "allow_param", "extra_column"}
    if unknown:
        raise ValueError(f"unknown rule kinds: {sorted(unknown)}")
    return NameRules(events, params, {k: tuple(v) for k, v in extras.items()}, allowed or None)


def read_rules(spark, path: str) -> NameRules:
    return rules_from_table(spark.read.parquet(path))


def spec_from_overrides(overrides: DataFrame, event_name: str | None = None) -> DataFrame:
    """Turn a caller-supplied (event_name, key, kind) typing into a spec DataFrame."""
    df = overrides
    if event_name is not None:
        df = df.where(F.col("event_name") == F.lit(event_name))
    bad = df.where(~F.col("kind").isin(list(KIND_TYPES)))
    if bad.limit(1).count():
        raise ValueError("spec has kinds outside " + ", ".join(KIND_TYPES))
    return df.select("event_name", "key", "kind")


def with_overrides(spec: DataFrame, overrides: DataFrame) -> DataFrame:
    """A spec in which the given (event_name, key, kind) rows set the kind of their pair, or add it."""
    forced = spec_from_overrides(overrides)
    return spec.select("event_name", "key", "kind").join(forced, ["event_name", "key"], "left_anti").unionByName(forced)
