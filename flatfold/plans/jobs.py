"""Ready-made jobs over one property's export folder.

The folder holds ``intraday_events.parquet`` (the raw export, every shard) and the
settings tables ``flatten_rules``, ``spec_overrides`` and ``refresh_schedule``. Each job
takes ``(spark, folder)`` and returns a DataFrame over the whole export. Jobs that store
tables keep them in their own database of the session catalog, named after the job and
the folder, and rebuild their starting state on every call, so a call never depends on
an earlier one.

The dates below are the property's load calendar: the history starts on 2026-01-12, a backfill
of the source table ends before 2026-04-01, the first load covers the shards before 2026-02-01, the spec is sampled on 2026-01-26 (and
sampled again on 2026-02-18 to look for drift), and the daily run examined is the one of
2026-02-02 06:30 UTC.
"""

from __future__ import annotations

import dataclasses
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatfold import config
from flatfold.functions import dates as D
from flatfold.functions import params as P
from flatfold.operators import incremental as INC
from flatfold.operators import inference as INF
from flatfold.operators import journeys as J
from flatfold.operators import names as N
from flatfold.operators import projection as PR
from flatfold.operators import reports as R
from flatfold.operators import sampling as SA
from flatfold.operators import timelines as TL
from flatfold.plans import build as B
from flatfold.plans import evolve as EV
from flatfold.plans import refresh as RF
from flatfold.plans import repair as RP
from flatfold.plans import undo as UN
from flatfold.sources import shards as SH
from flatfold.sources import tables as TB

HISTORY_START = "20260112"
BACKFILL_END = "20260401"
FIRST_LOAD_END = "20260201"
SAMPLE_DAY = "20260126"
LATER_SAMPLE_DAY = "20260218"
RUN_AS_OF = "2026-02-02T06:30:00Z"
REPLAY_LOAD_END = "20260126"
REPLAY_SAMPLE_DAY = "20260125"
UNDO_SINCE = "2026-02-16T00:00:00Z"
REBUILD_DATES = ["2026-01-30", "2026-01-31", "2026-02-01"]
LOOKBACK_DAYS = 2
OPTIONS = B.FlattenOptions(on_error="null", on_duplicate="first")
SOURCE_TABLE = "events_source"
USER_FACT_TABLE = "user_fact"


# ---- inputs -------------------------------------------------------------------------------


def raw_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/intraday_events.parquet"


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return SH.read_raw(spark, raw_path(folder))


def name_rules(spark: SparkSession, folder: str) -> config.NameRules:
    return config.read_rules(spark, f"{folder.rstrip('/')}/flatten_rules.parquet")


def overrides(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/spec_overrides.parquet")


def schedule(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/refresh_schedule.parquet")


def all_source(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows of every shard, computed from the export within the same plan."""
    return PR.project_source(raw_rows(spark, folder))


def user_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return PR.project_user_fact(all_source(spark, folder), OPTIONS.on_duplicate)


def spec_on(spark: SparkSession, folder: str, day: str, source: DataFrame | None = None) -> DataFrame:
    """The inferred (event_name, key, kind) spec of one sample day."""
    if source is None:
        # Only the sample day's rows are typed; selecting them on the raw date text lets the
        # Parquet reader skip the other days before any parsing.
        source = PR.project_source(raw_rows(spark, folder).where(F.col("event_date") == F.lit(day)))
    shard = SH.scan_shard(spark, raw_path(folder), day)
    return INF.infer_event_schemas(shard, source, day, name_rules(spark, folder))


def layout_for(job: str, folder: str) -> B.Layout:
    digest = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:8]
    return B.Layout(database=f"flatfold_{job}_{digest}", source=SOURCE_TABLE, user_fact=USER_FACT_TABLE)


def load_tables(
    spark: SparkSession, folder: str, job: str, end: str | None = FIRST_LOAD_END, sample_day: str = SAMPLE_DAY
) -> tuple[B.Layout, DataFrame]:
    """Backfill the source over [history start, end), infer and store the spec, build every table.

    If ``end`` is None, the source holds every shard.
    """
    layout = layout_for(job, folder)
    start = None if end is None else HISTORY_START
    summary = B.initial_load(spark, raw_path(folder), layout, start, end, sample_day, name_rules(spark, folder), OPTIONS)
    return layout, summary


def stored_source(spark: SparkSession, folder: str, job: str) -> B.Layout:
    """Backfill the source table over all shards into the job's database."""
    layout = layout_for(job, folder)
    B.build_source_table(spark, raw_path(folder), None, None, layout)
    return layout


# ---- projections, names and parameter lookups ---------------------------------------------


def project_source(spark: SparkSession, folder: str) -> DataFrame:
    return PR.project_source(raw_rows(spark, folder))


def filter_event(spark: SparkSession, folder: str) -> DataFrame:
    return PR.filter_event(all_source(spark, folder), "in_app_purchase")


def parse_event_date(spark: SparkSession, folder: str) -> DataFrame:
    texts = raw_rows(spark, folder).select(F.col("event_date").alias("event_date_text")).distinct()
    return texts.select("event_date_text", D.parse_event_date("event_date_text").alias("event_date"))


def unnest_params(spark: SparkSession, folder: str) -> DataFrame:
    return INF.unnest_params(raw_rows(spark, folder), ["shard_suffix", "event_name", "event_timestamp", "user_pseudo_id"])


def distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    return INF.distinct_events(SH.scan_shard(spark, raw_path(folder), SAMPLE_DAY))


def drop_numbered_events(spark: SparkSession, folder: str) -> DataFrame:
    return N.drop_numbered_events(N.event_names(raw_rows(spark, folder)))


def exclude_events(spark: SparkSession, folder: str) -> DataFrame:
    return N.exclude_events(N.event_names(raw_rows(spark, folder)), name_rules(spark, folder).excluded_events)


def exclude_params(spark: SparkSession, folder: str) -> DataFrame:
    entries = INF.unnest_params(raw_rows(spark, folder), ["event_name"])
    entries = entries.where(F.col("event_name").isNotNull() & F.col("key").isNotNull())
    kept = N.exclude_params(entries, name_rules(spark, folder).excluded_params)
    return kept.select("event_name", "key").distinct()


def first_param_sample(spark: SparkSession, folder: str) -> DataFrame:
    return INF.first_param_sample(INF.sample_day_entries(all_source(spark, folder), INF.to_date(SAMPLE_DAY)))


def classify_param(spark: SparkSession, folder: str) -> DataFrame:
    entries = INF.unnest_params(raw_rows(spark, folder), [])
    return INF.classify_param(entries.select("string_value", "int_value", "double_value").distinct())


def infer_event_schemas(spark: SparkSession, folder: str) -> DataFrame:
    layout = layout_for("infer_event_schemas", folder)
    TB.ensure_database(spark, layout.database)
    return B.store_spec(spec_on(spark, folder, SAMPLE_DAY), layout)


def drop_paramless_events(spark: SparkSession, folder: str) -> DataFrame:
    shard = SH.scan_shard(spark, raw_path(folder), SAMPLE_DAY)
    candidates = N.flattenable_events(shard, name_rules(spark, folder))
    return N.drop_paramless_events(candidates, spec_on(spark, folder, SAMPLE_DAY))


def validate_spec_names(spark: SparkSession, folder: str) -> DataFrame:
    spec = spec_on(spark, folder, LATER_SAMPLE_DAY)
    return N.validate_spec_names(spec, name_rules(spark, folder), SOURCE_TABLE, USER_FACT_TABLE)


def _lookup(spark: SparkSession, folder: str, value) -> DataFrame:
    return all_source(spark, folder).select("event_name", "event_timestamp", "user_pseudo_id", value)


def param_string(spark: SparkSession, folder: str) -> DataFrame:
    return _lookup(spark, folder, P.param_string("screen_name", on_duplicate="raise").alias("screen_name"))


def param_int(spark: SparkSession, folder: str) -> DataFrame:
    return _lookup(spark, folder, P.param_int("ga_session_number", on_duplicate="raise").alias("ga_session_number"))


def param_double(spark: SparkSession, folder: str) -> DataFrame:
    return _lookup(spark, folder, P.param_double("price", on_duplicate="raise").alias("price"))


def param_cast_int(spark: SparkSession, folder: str) -> DataFrame:
    return _lookup(spark, folder, P.param_cast_int("level", on_error="null", on_duplicate="first").alias("level"))


def session_keys(spark: SparkSession, folder: str) -> DataFrame:
    return all_source(spark, folder).select(
        "event_name", "event_timestamp", "user_pseudo_id", *P.session_keys(on_duplicate="first")
    )


def _flatten_inferred(spark: SparkSession, folder: str, event: str) -> DataFrame:
    source = all_source(spark, folder)
    spec = spec_on(spark, folder, SAMPLE_DAY).where(F.col("event_name") == F.lit(event))
    keys = B.spec_rows(spec).get(event, [])
    rules = name_rules(spark, folder)
    return PR.flatten_event(source, event, keys, rules.extras_for(event), OPTIONS.on_error, OPTIONS.on_duplicate)


def flatten_event(spark: SparkSession, folder: str) -> DataFrame:
    return _flatten_inferred(spark, folder, "screen_view")


def purchase_flat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase as a flat row with typed parameters, the spec inferred from the sample day."""
    return _flatten_inferred(spark, folder, "in_app_purchase")


def flatten_event_given_spec(spark: SparkSession, folder: str) -> DataFrame:
    spec = config.spec_from_overrides(overrides(spark, folder), "level_end")
    keys = B.spec_rows(spec).get("level_end", [])
    return PR.flatten_event(all_source(spark, folder), "level_end", keys, (), OPTIONS.on_error, OPTIONS.on_duplicate)


def event_extras(spark: SparkSession, folder: str) -> DataFrame:
    extras = name_rules(spark, folder).extras_for("first_open")
    return PR.event_extras(all_source(spark, folder), "first_open", extras)


def refresh_window(spark: SparkSession, folder: str) -> DataFrame:
    return schedule(spark, folder).select("run_id", *D.window_columns(F.col("as_of"), LOOKBACK_DAYS))


def after_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    first = PR.project_source(SH.scan_shard_range(spark, raw_path(folder), HISTORY_START, FIRST_LOAD_END))
    return INC.after_high_water_mark(all_source(spark, folder), INC.high_water_mark(first))


def before_day_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return INC.before_day_cutoff(all_source(spark, folder), RUN_AS_OF)


# ---- reports ------------------------------------------------------------------------------


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_event_counts(all_source(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_active_users(user_fact_rows(spark, folder))


def daily_active_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_active_users_approx(user_fact_rows(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.session_summary(user_fact_rows(spark, folder))


def latest_user_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_user_profile(user_fact_rows(spark, folder))


def param_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    return R.param_type_audit(all_source(spark, folder))


def param_cardinality_approx(spark: SparkSession, folder: str) -> DataFrame:
    return R.param_cardinality_approx(raw_rows(spark, folder))


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.late_row_report(raw_rows(spark, folder))


def shard_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.shard_coverage_report(raw_rows(spark, folder), HISTORY_START)


def duplicate_events_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_events_report(raw_rows(spark, folder))


def repeated_param_keys(spark: SparkSession, folder: str) -> DataFrame:
    return R.repeated_param_keys(raw_rows(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.schema_drift_report(spec_on(spark, folder, SAMPLE_DAY), spec_on(spark, folder, LATER_SAMPLE_DAY))


def purchase_revenue_by_day_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.purchase_revenue_by_day_country(purchase_flat_rows(spark, folder))


def uncastable_param_values(spark: SparkSession, folder: str) -> DataFrame:
    """Offending integer texts per pair; their source rows are kept in a quarantine table."""
    layout = layout_for("uncastable_param_values", folder)
    source = all_source(spark, folder)
    bad = R.uncastable_rows(source, spec_on(spark, folder, SAMPLE_DAY))
    TB.replace_table(bad, layout.database, "quarantine", partition_by=config.PARTITION_COLUMN)
    return R.uncastable_param_values(TB.read_table(spark, layout.database, "quarantine"))


# ---- stored tables ------------------------------------------------------------------------


def build_source_table(spark: SparkSession, folder: str) -> DataFrame:
    layout = layout_for("build_source_table", folder)
    return B.build_source_table(spark, raw_path(folder), HISTORY_START, BACKFILL_END, layout)


def build_deduplicated_source(spark: SparkSession, folder: str) -> DataFrame:
    layout = layout_for("build_deduplicated_source", folder)
    return B.build_source_table(spark, raw_path(folder), None, None, layout, keep_repeats=False)


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    layout = stored_source(spark, folder, "write_partitioned")
    return B.partition_counts(spark, layout.database, layout.source)


def scan_source_day(spark: SparkSession, folder: str) -> DataFrame:
    layout = stored_source(spark, folder, "scan_source_day")
    return TB.scan_table(spark, layout.database, layout.source, "2026-01-26", config.SOURCE_COLUMNS)


def cluster_rows(spark: SparkSession, folder: str) -> DataFrame:
    layout = stored_source(spark, folder, "cluster_rows")
    return B.stored_positions(spark, layout.database, layout.source, "2026-01-26", config.SOURCE_CLUSTER)


def build_user_fact(spark: SparkSession, folder: str) -> DataFrame:
    layout = stored_source(spark, folder, "build_user_fact")
    return B.build_user_fact(spark, layout, OPTIONS.on_duplicate)


def custom_table_layout(spark: SparkSession, folder: str) -> DataFrame:
    """user_fact stored for reads of one user's rows on one platform, with each row's place in its partition."""
    default = layout_for("custom_table_layout", folder)
    by_user = ("user_pseudo_id", "event_timestamp")
    layout = dataclasses.replace(default, partition_by=("event_date", "platform"), user_fact_cluster=by_user)
    layout.replace(layout.user_fact, user_fact_rows(spark, folder))
    return B.row_positions(spark, layout, layout.user_fact)


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    layout = layout_for("replace_table", folder)
    B.build_source_table(spark, raw_path(folder), HISTORY_START, FIRST_LOAD_END, layout)
    B.build_user_fact(spark, layout, OPTIONS.on_duplicate)
    B.build_source_table(spark, raw_path(folder), None, None, layout)
    return B.build_user_fact(spark, layout, OPTIONS.on_duplicate)


def build_event_tables(spark: SparkSession, folder: str) -> DataFrame:
    layout = stored_source(spark, folder, "build_event_tables")
    rules = name_rules(spark, folder)
    spec = B.infer_and_store_spec(spark, raw_path(folder), layout, SAMPLE_DAY, rules)
    return B.build_event_tables(spark, layout, rules, OPTIONS, spec)


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    _, summary = load_tables(spark, folder, "initial_load", end=None)
    return summary


def reconcile_event_tables(spark: SparkSession, folder: str) -> DataFrame:
    layout, _ = load_tables(spark, folder, "reconcile_event_tables", end=None)
    return B.reconcile(spark, layout)


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    layout, _ = load_tables(spark, folder, "high_water_mark")
    return RF.table_states(spark, layout).select("table_name", "mark")


def refresh_source_table(spark: SparkSession, folder: str) -> DataFrame:
    layout, _ = load_tables(spark, folder, "refresh_source_table")
    return RF.refresh_source_table(spark, raw_path(folder), layout, RUN_AS_OF, LOOKBACK_DAYS)


def refresh_user_fact(spark: SparkSession, folder: str) -> DataFrame:
    layout, _ = load_tables(spark, folder, "refresh_user_fact")
    return RF.refresh_user_fact(spark, raw_path(folder), layout, RUN_AS_OF, OPTIONS, LOOKBACK_DAYS)


def refresh_event_tables(spark: SparkSession, folder: str) -> DataFrame:
    layout, _ = load_tables(spark, folder, "refresh_event_tables")
    rules = name_rules(spark, folder)
    return RF.refresh_event_tables(spark, raw_path(folder), layout, RUN_AS_OF, rules, OPTIONS, LOOKBACK_DAYS)


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    layout, _ = load_tables(spark, folder, "refresh_all")
    rules = name_rules(spark, folder)
    return RF.refresh_all(spark, raw_path(folder), layout, RUN_AS_OF, rules, OPTIONS, LOOKBACK_DAYS)


def replay_daily_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    layout, _ = load_tables(spark, folder, "replay_daily_refreshes", REPLAY_LOAD_END, REPLAY_SAMPLE_DAY)
    rules = name_rules(spark, folder)
    RF.replay_daily_refreshes(spark, raw_path(folder), layout, schedule(spark, folder), rules, OPTIONS, LOOKBACK_DAYS)
    return RF.table_states(spark, layout)


def recover_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    layout = layout_for("recover_late_rows", folder)
    B.build_source_table(spark, raw_path(folder), HISTORY_START, FIRST_LOAD_END, layout)
    RF.refresh_source_table(spark, raw_path(folder), layout, RUN_AS_OF, LOOKBACK_DAYS)
    return RF.recover_late_rows(spark, raw_path(folder), layout, RUN_AS_OF, LOOKBACK_DAYS)


def rebuild_date_partitions(spark: SparkSession, folder: str) -> DataFrame:
    layout = layout_for("rebuild_date_partitions", folder)
    B.build_source_table(spark, raw_path(folder), HISTORY_START, FIRST_LOAD_END, layout)
    B.build_user_fact(spark, layout, OPTIONS.on_duplicate)
    B.build_source_table(spark, raw_path(folder), None, None, layout)
    return RF.rebuild_date_partitions(spark, layout, REBUILD_DATES, OPTIONS)


def evolve_event_tables(spark: SparkSession, folder: str) -> DataFrame:
    layout, _ = load_tables(spark, folder, "evolve_event_tables", end=None)
    later = spec_on(spark, folder, LATER_SAMPLE_DAY, B.read_source(spark, layout))
    return EV.evolve_event_tables(spark, layout, later)


def append_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append one more shard to a stored source table, its columns handed over in reverse order."""
    layout = layout_for("append_table", folder)
    B.build_source_table(spark, raw_path(folder), HISTORY_START, FIRST_LOAD_END, layout)
    extra = PR.project_source(SH.scan_shard(spark, raw_path(folder), FIRST_LOAD_END))
    TB.append_table(extra.select(*reversed(extra.columns)), layout.database, layout.source, cluster=config.SOURCE_CLUSTER)
    return B.read_source(spark, layout)


# ---- players ------------------------------------------------------------------------------


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return J.retention_cohorts(user_fact_rows(spark, folder))


def screen_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return J.screen_transitions(all_source(spark, folder))


def level_progress(spark: SparkSession, folder: str) -> DataFrame:
    return J.level_progress(all_source(spark, folder))


def channel_value(spark: SparkSession, folder: str) -> DataFrame:
    return J.channel_value(SH.columns_of_each_event(raw_rows(spark, folder), J.channel_columns()))


def crash_context(spark: SparkSession, folder: str) -> DataFrame:
    return TL.crash_context(all_source(spark, folder))


def user_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    return TL.user_profile_history(user_fact_rows(spark, folder))


# ---- sample days --------------------------------------------------------------------------


def _history_summary(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The stored summary of all parameters, read several times by the comparisons of sample days."""
    layout = layout_for(job, folder)
    summary = SA.summarise_history(raw_rows(spark, folder), name_rules(spark, folder))
    TB.replace_table(summary, layout.database, "param_history", partition_by=None)
    return TB.read_table(spark, layout.database, "param_history")


def rank_sample_days(spark: SparkSession, folder: str) -> DataFrame:
    return SA.rank_sample_days(_history_summary(spark, folder, "rank_sample_days"), name_rules(spark, folder))


def type_audit_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return SA.type_audit_by_day(_history_summary(spark, folder, "type_audit_by_day"))


# ---- repairs ------------------------------------------------------------------------------


def _replayed(spark: SparkSession, folder: str, job: str) -> tuple[B.Layout, object]:
    """Tables after the scheduled refreshes, and the clock of the last one."""
    layout, _ = load_tables(spark, folder, job, REPLAY_LOAD_END, REPLAY_SAMPLE_DAY)
    rules = name_rules(spark, folder)
    clocks = RF.replay_daily_refreshes(spark, raw_path(folder), layout, schedule(spark, folder), rules, OPTIONS, LOOKBACK_DAYS)
    return layout, clocks[-1]


def late_row_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the scheduled refreshes left out, per table and day."""
    layout, as_of = _replayed(spark, folder, "late_row_loss")
    return RP.late_row_loss(spark, raw_path(folder), layout, as_of)


def backfill_missed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Tables after the scheduled refreshes, completed by what these left out."""
    layout, as_of = _replayed(spark, folder, "backfill_missed_runs")
    return RP.backfill_missed_runs(spark, raw_path(folder), layout, as_of, name_rules(spark, folder), OPTIONS)


def undo_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """Take the refreshes of the last ten days back from all tables."""
    layout, _ = _replayed(spark, folder, "undo_refreshes")
    return UN.undo_refreshes(spark, layout, UNDO_SINCE)


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the users who removed the app from all tables of a full load."""
    layout, _ = load_tables(spark, folder, "erase_users", end=None)
    removed = B.read_source(spark, layout).where("event_name = 'app_remove'").select("user_pseudo_id")
    return RP.erase_users(spark, layout, removed)
