"""An allow list of parameters and forced column types."""

from flatfold.config import rules_from_table
from flatfold.plans import build
from helpers import entry, raw_df, raw_row

START = 1_769_400_000_000_000


def test_allowed_keys_and_forced_types_shape_the_tables(spark, tmp_path):
    nan = float("nan")
    rows = [
        raw_row("open", START, [entry("a", s="1"), entry("b", i=5), entry("c", s="x"), entry("A", i=1)]),
        raw_row("open", START + 1, [entry("a", s="x"), entry("n", d=nan), entry("c", s="")]),
        raw_row("close", START, [entry("c", s="x")]),
        raw_row("late", START, [entry("b", i=2)], suffix="20260127", event_date="20260127"),
    ]
    path = str(tmp_path / "raw")
    raw_df(spark, rows).write.parquet(path)
    settings = [(1, "allow_param", None, "a"), (2, "allow_param", None, "b"), (3, "exclude_param", None, "b"), (4, "extra_column", "late", "region")]
    rules = rules_from_table(spark.createDataFrame(settings, "rule_id long, rule string, event_name string, name string"))
    assert rules.allowed_params == ("a", "b")
    forced = spark.createDataFrame([("open", "a", "string_value"), ("open", "n", "double_value"), ("late", "b", "int_value")], "event_name string, key string, kind string")
    layout = build.Layout("t_custom")
    build.initial_load(spark, path, layout, None, None, "20260126", rules, overrides=forced)
    # An excluded key stays out though it is allowed, unless its type is forced; "close" has no key left.
    assert build.spec_rows(build.read_spec(spark, layout)) == {"late": [("b", "int_value")], "open": [("a", "string_value"), ("n", "double_value")]}
    found = {tuple(r) for r in build.column_fill(spark, "t_custom", ["late", "open"]).where("column_name not in ('version', 'country', 'platform')").collect()}
    common = {("user_pseudo_id", "string"), ("event_date", "date"), ("event_timestamp", "bigint")}
    assert found == {(t, *c, n, n) for t, n in (("open", 2), ("late", 1)) for c in common} | {
        ("open", "a", "string", 2, 2), ("open", "n", "double", 2, 1), ("late", "b", "bigint", 1, 1), ("late", "region", "string", 1, 0),
    }
    assert build.column_fill(spark, "t_custom", []).count() == 0


def test_without_an_allow_list_every_key_may_stay(spark):
    settings = spark.createDataFrame([(1, "exclude_param", None, "b")], "rule_id long, rule string, event_name string, name string")
    assert rules_from_table(settings).allowed_params is None
