"""Player reports on small rows with expected results."""

from collections import Counter

import pytest

from flatfold.operators import journeys
from helpers import entry, source_df, source_row

HOUR = 3_600_000_000


def view(user, session, time, screen):
    return source_row("screen_view", time, [entry("ga_session_id", i=session), entry("screen_name", s=screen)], user=user)


@pytest.mark.parametrize("span", [1, 10, HOUR])
def test_transitions_do_not_depend_on_how_a_session_is_cut(spark, span):
    rows = [view("1", 5, time, screen) for time, screen in [(3, "b"), (1, "a"), (3, "a"), (25, "c"), (26, "c"), (26, "c"), (90, "a")]]
    rows += [view("2", 5, 1, "a"), view("2", 5, 2, "b"), view("2", 6, 3, "b"), view(None, 5, 4, "a"), view("2", None, 5, "a"), view("2", 5, 9, None)]
    found = {tuple(r) for r in journeys.screen_transitions(source_df(spark, rows), span).collect()}
    # User 1 sees a, a, b, c, c, c, a; user 2 sees a, b in one session and b alone in another.
    assert found == {("a", "a", 1, 1), ("a", "b", 2, 2), ("b", "c", 1, 1), ("c", "c", 2, 1), ("c", "a", 1, 1)}


def play(name, level, user="1", success=None):
    return source_row(name, 1, [entry("level", s=level), entry("success", i=success)], user=user)


def test_level_progress(spark):
    rows = [
        play("level_start", " 12 "), play("level_start", "12"), play("level_end", "12", success=1), play("level_end", "12", success=0),
        play("level_end", "012", user="2"), play("level_end", "12", user=None, success=1), play("level_start", "3", user="2", success=1),
        play("Level_End", "12"), play("level_end", "bonus"), play("level_end", None), play("level_up", "12"),
    ]
    found = {r.level: tuple(r)[1:] for r in journeys.level_progress(source_df(spark, rows)).collect()}
    assert found == {12: (2, 4, 2, 2, 1, 0.5), 3: (1, 0, 0, 1, 0, None)}


def test_retention_of_late_and_repeated_rows(spark):
    import datetime as dt

    day = lambda n: dt.date(2026, 1, n)
    rows = [("1", "first_open", 5), ("1", "first_open", 7), ("1", "open", 3), ("1", "open", 9), ("1", "open", 9), ("2", "first_open", 5)]
    rows += [("3", "open", 5), (None, "first_open", 5), ("4", "first_open", 6), ("4", "open", 8)]
    facts = source_df(spark, [source_row(name, 1, [], user=user, day=day(n)) for user, name, n in rows])
    found = Counter(tuple(r) for r in journeys.retention_cohorts(facts).collect())
    assert found == Counter([(day(5), 0, 2, 2, 1.0), (day(5), 2, 2, 1, 0.5), (day(5), 4, 2, 1, 0.5), (day(6), 0, 1, 1, 1.0), (day(6), 2, 1, 1, 1.0)])
