from pyspark.sql import functions as F

from flatfold.config import NameRules
from flatfold.operators import inference as INF
from flatfold.operators import names as N
from helpers import entry, raw_df, raw_row, source_df, source_row


def names_df(spark, names):
    return spark.createDataFrame([(n,) for n in names], "event_name string")


def test_drop_numbered_events(spark):
    df = names_df(spark, ["level_12", "level12", "123", "stage_clear_40", "a_b", "x_１２", "end_"])
    kept = {r[0] for r in N.drop_numbered_events(df).collect()}
    assert kept == {"level12", "a_b", "x_１２", "end_"}


def test_exclude_events_exact(spark):
    df = names_df(spark, ["os_update", "OS_UPDATE", "os_update "])
    kept = {r[0] for r in N.exclude_events(df, ["os_update"]).collect()}
    assert kept == {"OS_UPDATE", "os_update "}


def test_validate_spec_names(spark):
    spec = spark.createDataFrame(
        [("Level_End", "a", "string_value"), ("level_end", "a", "string_value"), ("bad-name", "k", "int_value"),
         ("first_open", "Country", "string_value"), ("first_open", "advertising_id", "string_value"),
         ("e", "k", "int_value"), ("e", "K", "int_value"), ("User_Fact", "z", "int_value")],
        "event_name string, key string, kind string",
    )
    got = {tuple(r) for r in N.validate_spec_names(spec, NameRules(), "events_source", "user_fact").collect()}
    assert ("bad_table_name", "bad-name", None) in got
    assert ("table_collision", "Level_End", "level_end") in got
    assert ("column_collision", "first_open", "country") in got
    assert ("column_collision", "first_open", "advertising_id") in got
    assert ("column_collision", "e", "K") in got
    assert ("table_collision", "User_Fact", "user_fact") in got


def _sample(spark, rows, shard_names):
    source = source_df(spark, rows)
    shard = raw_df(spark, [raw_row(n, 1, []) for n in shard_names])
    return {tuple(r) for r in INF.infer_event_schemas(shard, source, "20260126", NameRules()).collect()}


def test_infer_earliest_sample_types_key(spark):
    rows = [
        source_row("level_start", 20, [entry("level", s="bonus")]),
        source_row("level_start", 10, [entry("level", s="7"), entry("firebase_screen", s="x"), entry("mode", d=float("nan"))]),
        source_row("level_up", 5, [entry("level", i=3), entry(None, s="x")]),
        source_row("os_update", 1, [entry("k", s="v")]),
        source_row("stage_clear_3", 1, [entry("k", s="v")]),
        source_row("only_nan", 1, [entry("score", d=float("nan"))]),
    ]
    spec = _sample(spark, rows, ["level_start", "level_up", "os_update", "stage_clear_3", "only_nan"])
    assert spec == {("level_start", "level", "cast_int_value"), ("level_up", "level", "int_value")}


def test_infer_ties_do_not_depend_on_order(spark):
    a = [source_row("e", 10, [entry("k", s="b")]), source_row("e", 10, [entry("k", s="a")]), source_row("e", 10, [entry("k", i=1)])]
    first = _sample(spark, a, ["e"])
    second = _sample(spark, list(reversed(a)), ["e"])
    assert first == second == {("e", "k", "string_value")}


def test_infer_refuses_missing_day(spark):
    import pytest

    source = source_df(spark, [source_row("e", 1, [entry("k", s="v")])]).withColumn("event_date", F.lit(None).cast("date"))
    with pytest.raises(ValueError):
        INF.infer_event_schemas(raw_df(spark, [raw_row("e", 1, [])]), source, "20260126", NameRules())


def test_unnest_skips_null_and_empty_bags(spark):
    df = source_df(spark, [source_row("e", 1, None), source_row("e", 2, []), source_row("e", 3, [entry("k", s="v"), entry("j", i=1)])])
    assert INF.unnest_params(df, ["event_timestamp"]).count() == 2
