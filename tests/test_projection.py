import datetime as dt

from flatfold.config import SOURCE_COLUMNS, USER_FACT_COLUMNS
from flatfold.functions.dates import day_start_micros, shard_suffix
from flatfold.operators import incremental as INC
from flatfold.operators import projection as PR
from helpers import entry, raw_df, raw_row, source_df, source_row


def test_project_source_layout(spark):
    raw = raw_df(spark, [raw_row("e", 5, [entry("k", s="v")], event_date="20260131")])
    out = PR.project_source(raw)
    assert out.columns == SOURCE_COLUMNS
    r = out.first()
    assert r.event_date == dt.date(2026, 1, 31) and r.version == "4.2.1" and r.ltv_revenue == 1.5
    assert r.time_zone_offset_seconds == 3600 and r.event_params[0]["key"] == "k"


def test_flatten_keeps_every_row_and_has_no_shuffle(spark):
    bag = [entry("price", d=1.0), entry("quantity", i=2)]
    rows = [source_row("in_app_purchase", 1, bag), source_row("in_app_purchase", 1, bag), source_row("other", 2, bag),
            source_row("in_app_purchase", 3, None, event_value_in_usd=4.0)]
    out = PR.flatten_event(source_df(spark, rows), "in_app_purchase", [("quantity", "int_value"), ("price", "double_value")],
                           ["event_value_in_usd"])
    assert out.columns == ["user_pseudo_id", "event_date", "event_timestamp", "version", "country", "platform",
                           "price", "quantity", "event_value_in_usd"]
    got = sorted(tuple(r)[2:] for r in out.collect())
    assert got == [(1, "1.0", "US", "IOS", 1.0, 2, None), (1, "1.0", "US", "IOS", 1.0, 2, None),
                   (3, "1.0", "US", "IOS", None, None, 4.0)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_user_fact_one_row_per_event(spark):
    rows = [source_row(n, i, [entry("ga_session_id", i=100 + i), entry("ga_session_number", i=1)]) for i, n in enumerate(["a", "b", "a"])]
    out = PR.project_user_fact(source_df(spark, rows))
    assert out.columns == USER_FACT_COLUMNS and out.count() == 3
    assert sorted(r.ga_session_id for r in out.collect()) == [100, 101, 102]


def test_marks_and_cutoff(spark):
    df = source_df(spark, [source_row("e", t, []) for t in (1, 5, 10)])
    assert INC.high_water_mark(df) == 10
    assert INC.high_water_mark(df.where("false")) is None
    assert INC.after_high_water_mark(df, None).count() == 3
    assert INC.after_high_water_mark(df, 5).count() == 1
    as_of = "2026-02-02T06:30:00Z"
    assert day_start_micros(as_of) == int(dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert shard_suffix(as_of, 2) == "20260131"
    cut = day_start_micros(as_of)
    edge = source_df(spark, [source_row("e", t, []) for t in (cut - 1, cut, cut + 1)])
    assert [r[0] for r in INC.before_day_cutoff(edge, as_of).select("event_timestamp").collect()] == [cut - 1]
