"""Screens before crashes, profile periods and channels on small rows with expected results."""

import pytest
from pyspark.sql import functions as F

from flatfold.operators import journeys, reports, timelines
from flatfold.sources import shards
from flatfold.sources.shards import columns_of_each_event, each_event_once
from helpers import entry, raw_df, raw_row, source_df, source_row


@pytest.mark.parametrize("span", [1, 10, 3_600_000_000])
def test_crashes_find_the_last_screen_whatever_the_spans(spark, span):
    crash = lambda time, user="1": source_row("app_exception", time, [entry("fatal", i=1)], user=user)
    view = lambda time, screen, user="1": source_row("screen_view", time, [entry("screen_name", s=screen)], user=user)
    rows = [view(5, "b"), view(5, "a"), view(5, "b"), view(40, None), view(41, "c"), view(1, "x", None), view(1, "y", "2")]
    rows += [crash(4), crash(5), crash(40), crash(40), crash(41), crash(99), crash(9, None), crash(0, "2"), crash(7, "3")]
    found = timelines.crash_context(source_df(spark, rows), span).collect()
    assert sorted((str(r[0]), r[1], *r[4:]) for r in found) == sorted([
        ("1", 4, 1, None, None), ("1", 5, 1, "b", 5), ("1", 40, 1, "b", 5), ("1", 40, 1, "b", 5), ("1", 41, 1, "c", 41),
        ("1", 99, 1, "c", 41), ("None", 9, 1, None, None), ("2", 0, 1, None, None), ("3", 7, 1, None, None),
    ], key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("span", [1, 10, 3_600_000_000])
def test_profile_periods_do_not_depend_on_the_spans(spark, span):
    at = lambda time, version, country="US", user="1": source_row("open", time, [], user=user, version=version, country=country)
    rows = [at(1, None, None), at(2, "1"), at(2, "2"), at(3, None), at(12, "2", None), at(25, "1"), at(31, "2"), at(99, "2"), at(5, "1", user=None)]
    rows += [at(7, None, user="2")]
    found = {tuple(r)[:5] for r in timelines.user_profile_history(source_df(spark, rows), span).collect()}
    assert found == {("1", 1, 2, None, None), ("1", 2, 25, "2", "US"), ("1", 25, 31, "1", "US"), ("1", 31, None, "2", "US"), ("2", 7, None, None, "US")}


def earning(name, time, user, channel, amount=None, currency="USD", shard="20260126", **extra):
    row = raw_row(name, time, [entry("value", d=amount), entry("currency", s=currency)], suffix=shard, user=user)
    source, medium = channel
    return row | {"traffic_source": {"name": None, "source": source, "medium": medium}} | extra


def test_channels_count_each_event_and_user_once(spark):
    nan = float("nan")
    rows = [
        earning("open", 2, "1", ("b", None)), earning("open", 2, "1", ("a", "z")), earning("open", 1, "1", (None, None)),
        earning("in_app_purchase", 5, "1", ("c", "c"), event_value_in_usd=2.0),
        earning("in_app_purchase", 5, "1", ("c", "c"), event_value_in_usd=2.0, shard="20260127"),
        earning("ad_impression", 6, "1", ("c", "c"), 0.5), earning("ad_impression", 7, "1", ("c", "c"), 9.0, "EUR"),
        earning("ad_impression", 8, "2", ("a", "z"), nan), earning("in_app_purchase", 9, "2", ("a", "z"), event_value_in_usd=None),
        earning("open", 1, "3", (None, None)), earning(None, 1, None, ("a", "z")),
    ]
    found = {tuple(r) for r in journeys.channel_value(each_event_once(raw_df(spark, rows + rows[-4:]))).collect()}
    assert found == {("a", "z", 2, 2, 2.0, 0.5, 1.25), (None, None, 1, 0, 0.0, 0.0, 0.0)}


def test_only_whole_rows_are_repeats(spark):
    nan = float("nan")
    row = raw_row("open", 1, [entry("a", d=nan), entry("b")])
    others = [row | {"event_bundle_sequence_id": 2}, row | {"event_params": row["event_params"][::-1]}, row | {"event_name": None}]
    rows = [row, row, row | {"shard_suffix": "20260127"}, *others, others[2]]
    assert each_event_once(raw_df(spark, rows)).count() == 4


def test_chosen_columns_of_each_event_keep_rows_that_differ_elsewhere(spark):
    nan = float("nan")
    row = raw_row("open", 1, [entry("a", d=nan), entry("b", d=0.0)]) | {"event_value_in_usd": 0.0}
    same = [row, row | {"shard_suffix": "20260127"}, row | {"event_params": [entry("a", d=nan), entry("b", d=-0.0)], "event_value_in_usd": -0.0}]
    others = [
        row | {"event_bundle_sequence_id": 2}, row | {"event_previous_timestamp": 2}, row | {"event_params": None}, row | {"event_params": []},
        row | {"event_params": [None]}, row | {"user_ltv": None}, row | {"user_ltv": {"revenue": None}},
    ]
    raw = raw_df(spark, same + others * 2)
    found = columns_of_each_event(raw, [F.col("event_name")])
    assert [tuple(r) for r in found.collect()] == [("open",)] * each_event_once(raw).count() == [("open",)] * 8


def test_channel_value_does_not_sort_events(spark):
    raw = raw_df(spark, [earning("open", 1, "1", ("a", "b"))])
    plan = journeys.channel_value(columns_of_each_event(raw, journeys.channel_columns()))._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in plan.splitlines() if "SortAggregate" in line]
    assert sorts and not any("event_timestamp" in line for line in sorts)


@pytest.mark.parametrize("query", [each_event_once, reports.duplicate_events_report])
def test_whole_rows_are_spread_by_their_number_before_they_are_compared(spark, monkeypatch, query):
    monkeypatch.setattr(shards, "ROWS_PER_TASK", 1)
    rows = raw_df(spark, [raw_row("open", ts, []) for ts in range(150)])
    plan = query(rows)._jdf.queryExecution().executedPlan().toString()
    assert ", 150), REPARTITION_BY_NUM" in plan
