"""The comparison of sample days against the inference of each day alone and a count in plain Python."""

import datetime as dt
from collections import Counter

import pytest

from flatfold.config import NameRules
from flatfold.operators import inference, names, sampling
from flatfold.operators.projection import project_source
from helpers import entry, raw_df, raw_row


def on(day, name, bag, ts=1, shard=None):
    return raw_row(name, ts, bag, suffix=shard or f"2026012{day}", event_date=f"2026012{day}")


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        on(1, "open", [entry("a", s="1"), entry("a", s="x"), entry("b", i=1), entry(None, i=2), entry("medium", s="excluded")]),
        on(1, "open", [entry("a", s="y"), entry("b"), entry("c", d=float("nan"))], ts=2),
        on(2, "open", [entry("a", s="y"), entry("b", d=1.5)], ts=3),
        on(2, "open", [entry("a", s=" 7 "), entry("c", d=2.0)], ts=4),
        on(2, "open", None),
        # The only event of its day lies in another shard, so the day has no spec.
        on(3, "open", [entry("a", s="5")], shard="20260124"),
        on(4, "Open", [entry("A", i=1)]),
        on(4, "open", [entry("A", i=1), entry("a", s="1")]),
        on(5, "level_12", [entry("a", i=1)]),
        on(5, None, [entry("a", i=1)]),
        on(6, "in_app_purchase", [entry("Event_Value_In_USD", d=1.0), entry("b", i=3)]),
        on(7, "bad name", [entry("b", i=3)]),
        on(8, "open", [entry("Version", s="1")]),
    ]
    return raw_df(spark, rows * 2).cache()


def value_of(bag, key):
    found = next((e for e in bag or [] if e["key"] == key), None)
    return None if found is None else found["value"]


def fills(value, kind):
    if kind == "cast_int_value":
        return value["string_value"] is not None and value["string_value"].strip().isdigit()
    return value[kind] is not None


def test_days_are_ranked_by_the_values_they_would_keep(spark, raw):
    rules = NameRules()
    source = project_source(raw)
    rows = [r for r in source.collect() if r.event_name and r.event_name != "level_12"]
    keys = lambda r: {e["key"] for e in r.event_params or []} - {None, "medium"}
    total = sum(any(v is not None for v in value_of(r.event_params, k)) for r in rows for k in keys(r))
    expected = []
    for n in range(1, 9):
        day = dt.date(2026, 1, 20 + n)
        spec = inference.infer_event_schemas(raw.where(f"shard_suffix = '2026012{n}'"), source, day, rules)
        pairs = spec.collect()
        kept = sum(
            fills(value_of(r.event_params, p.key), p.kind)
            for p in pairs for r in rows if r.event_name == p.event_name and value_of(r.event_params, p.key)
        )
        expected.append((day, len(pairs), names.validate_spec_names(spec, rules).count() == 0, total, kept))
    expected.sort(key=lambda r: (not r[2], -r[4], r[0]))
    found = sampling.rank_sample_days(sampling.summarise_history(raw, rules), rules).orderBy("day_rank").collect()
    assert [tuple(r) for r in found] == [(*r, rank) for rank, r in enumerate(expected, 1)]
    assert [r[2] for r in sorted(expected)] == [True, True, True, False, True, False, False, False]


def test_one_sample_beside_the_majority_of_its_day(spark, raw):
    found = {tuple(r)[1:] for r in sampling.type_audit_by_day(sampling.summarise_history(raw, NameRules())).where("event_date < '2026-01-24'").collect()}
    assert found == {
        ("open", "a", "cast_int_value", "string_value", 6, 2, 4, False),
        ("open", "b", "int_value", "int_value", 4, 2, 2, True),
        ("open", "c", None, None, 2, 2, 0, True),
        ("open", "a", "string_value", "cast_int_value", 4, 2, 2, False),
        ("open", "b", "double_value", "double_value", 2, 2, 2, True),
        ("open", "c", "double_value", "double_value", 2, 2, 2, True),
    }


def test_only_allowed_keys_are_summarised(spark, raw):
    summary = sampling.summarise_history(raw, NameRules(allowed_params=("b", "medium")))
    assert Counter(r.key for r in summary.select("key").distinct().collect()) == Counter(["b", None])


def test_entries_are_counted_without_sorting_them(spark, raw):
    plan = sampling.summarise_history(raw, NameRules())._jdf.queryExecution().executedPlan().toString()
    assert " HashAggregate(" in plan
