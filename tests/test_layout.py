"""Tables under partition and clustering columns that the caller chose."""

import datetime as dt
from collections import Counter

import pytest

from flatfold.operators.projection import project_user_fact
from flatfold.plans import build, refresh
from flatfold.sources import tables
from helpers import entry, raw_df, raw_row, source_df, source_row

PLATFORMS = ["IOS", "ios", " IOS", "", None, "a/b=c%", "null", "x41", "Ä"]


@pytest.fixture(scope="module")
def layout():
    return build.Layout("t_layout", partition_by=("event_date", "platform"), user_fact_cluster=("user_pseudo_id", "event_timestamp"))


def facts(spark, platforms, day=26, times=(3, 1, 2)):
    rows = [
        source_row("open", time, [entry("ga_session_id", i=1)], user=user, platform=platform, day=dt.date(2026, 1, day))
        for platform in platforms for user in ("2", None, "1", "10") for time in times
    ]
    return project_user_fact(source_df(spark, rows))


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_any_text_partitions_a_table_and_comes_back(spark, layout):
    rows = facts(spark, PLATFORMS)
    layout.replace(layout.user_fact, rows.repartition(5))
    assert bag(build.read_user_fact(spark, layout)) == bag(rows)
    placed = build.row_positions(spark, layout, layout.user_fact).collect()
    assert len(placed) == len(PLATFORMS) * 12
    for platform in PLATFORMS:
        part = sorted((r for r in placed if r.platform == platform), key=lambda r: r.position)
        assert [r.position for r in part] == list(range(1, 13))
        assert [(r.user_pseudo_id, r.event_timestamp) for r in part] == [(u, t) for u in (None, "1", "10", "2") for t in (1, 2, 3)]


def test_a_filter_on_the_text_reads_only_its_partitions(spark, layout):
    layout.replace(layout.user_fact, facts(spark, PLATFORMS))
    chosen = build.read_user_fact(spark, layout).where("platform = 'IOS' and event_date = '2026-01-26'")
    assert chosen.count() == 12 and len(chosen.inputFiles()) > 0
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "platform__hex" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_appends_and_rewrites_keep_to_the_partitions(spark, layout):
    layout.replace(layout.user_fact, facts(spark, ["IOS", ""]).unionByName(facts(spark, ["IOS"], day=27)))
    tables.append_table(facts(spark, ["", "web"], times=(9,)), layout.database, layout.user_fact, layout.cluster_of(layout.user_fact))
    expected = facts(spark, ["IOS", ""]).unionByName(facts(spark, ["IOS"], day=27)).unionByName(facts(spark, ["", "web"], times=(9,)))
    assert bag(build.read_user_fact(spark, layout)) == bag(expected)
    tables.overwrite_partitions(facts(spark, ["web"]), layout.database, layout.user_fact, ["2026-01-26"], layout.cluster_of(layout.user_fact))
    assert bag(build.read_user_fact(spark, layout)) == bag(facts(spark, ["web"]).unionByName(facts(spark, ["IOS"], day=27)))


def test_a_refresh_appends_to_tables_in_another_layout(spark, tmp_path):
    platforms = ["IOS", "", "ios"]
    rows = [
        raw_row("open", 1_769_400_000_000_000 + n * 86_400_000_000, [entry("k", i=n)], suffix=f"202601{26 + n}", event_date=f"202601{26 + n}") | {"platform": p}
        for n in range(3) for p in platforms
    ]
    path = str(tmp_path / "raw")
    raw_df(spark, rows).write.parquet(path)
    found = []
    for name, chosen in {"t_layout_a": {}, "t_layout_b": {"partition_by": ("platform", "event_date"), "event_cluster": ("event_timestamp",)}}.items():
        layout = build.Layout(name, **chosen)
        build.initial_load(spark, path, layout, "20260126", "20260127", "20260126", build.NameRules())
        refresh.refresh_all(spark, path, layout, "2026-01-28T06:00:00Z", build.NameRules())
        found.append([bag(tables.read_table(spark, name, t, c)) for t, c in {
            "events_source": ["platform", "event_timestamp"], "user_fact": ["platform", "event_timestamp"], "open": ["platform", "k"],
        }.items()])
    assert found[0] == found[1]
    assert found[0][2] == Counter((p, n) for p in platforms for n in range(2))
