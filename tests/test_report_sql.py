"""Reports against the same results stated in SQL and run by DuckDB on the raw export."""

import math
import os

import duckdb
import pytest

from flatfold.operators import journeys, reports, timelines
from flatfold.plans import jobs

CASES = {
    "daily_event_counts": reports.DAILY_EVENT_COUNTS_SQL,
    "daily_active_users": reports.DAILY_ACTIVE_USERS_SQL,
    "late_row_report": reports.LATE_ROW_REPORT_SQL,
    "shard_coverage_report": reports.SHARD_COVERAGE_REPORT_SQL,
    "session_summary": reports.SESSION_SUMMARY_SQL,
    "latest_user_profile": reports.LATEST_USER_PROFILE_SQL,
    "param_type_audit": reports.PARAM_TYPE_AUDIT_SQL,
    "retention_cohorts": journeys.RETENTION_COHORTS_SQL,
    "screen_transitions": journeys.SCREEN_TRANSITIONS_SQL,
    "crash_context": timelines.CRASH_CONTEXT_SQL,
    "user_profile_history": timelines.USER_PROFILE_HISTORY_SQL,
}


def canon(rows):
    def v(x):
        if isinstance(x, float) and math.isnan(x):
            return "NaN"
        return str(x)

    return sorted(tuple(v(x) for x in r) for r in rows)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, small, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW intraday_events AS SELECT * FROM read_parquet('{os.path.join(small, 'intraday_events.parquet')}')")
    expected = con.execute(CASES[name]).fetchall()
    got = getattr(jobs, name)(spark, small).collect()
    assert canon(got) == canon(expected)


def test_channel_value_matches_sql(spark, small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW intraday_events AS SELECT * FROM read_parquet('{os.path.join(small, 'intraday_events.parquet')}')")
    expected = {r[:2]: r[2:] for r in con.execute(journeys.CHANNEL_VALUE_SQL).fetchall()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.channel_value(spark, small).collect()}
    assert found.keys() == expected.keys()
    for channel, values in expected.items():
        assert found[channel] == pytest.approx(values)
