"""Completion statistics, progressions, streaks and calendar boundaries."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from questlog.functions.numbers import exact_pct, stored_completion_pct
from questlog.plans import activity, statistics as st
from tests.builders import account, achievement, game, library, tables, unlock, user


def test_active_and_untouched(spark):
    t = tables(spark, users=[user(1)], linked_accounts=[account(10, 1)],
               user_games=[library(10, 100, 1, 2), library(10, 101, 0, 3)])
    r = st.general_stats(t).collect()[0]
    assert (r.active, r.untouched, r.games, r.unlocked, r.locked) == (1, 1, 2, 1, 4)
    assert r.avg_completion == Decimal("25.0") and r.absolute_completion == Decimal("20.00")


def test_users_without_rows_get_zeros(spark):
    t = tables(spark, users=[user(1)])
    r = st.general_stats(t).collect()[0]
    assert (r.unlocked, r.games, r.avg_completion) == (0, 0, Decimal("0.0"))
    s = st.user_summary(t).collect()[0]
    assert (s.total_games, s.overall_pct) == (0, Decimal("0.0"))


def test_points_progression_same_month(spark):
    t = tables(spark, users=[user(1)], linked_accounts=[account(10, 1)],
               achievements=[achievement(1, 100, points=10), achievement(2, 100, points=25),
                             achievement(3, 100, points=None)],
               user_achievements=[unlock(10, 1, "2024-03-15 10:00"), unlock(10, 2, "2024-03-15 11:00"),
                                  unlock(10, 3, "2024-04-01")])
    rows = [(r.month, r.points, r.running_total) for r in st.points_progression(t).orderBy("month").collect()]
    assert rows == [(dt.date(2024, 3, 1), 35, 35), (dt.date(2024, 4, 1), 0, 35)]


def test_on_this_day_excludes_today_and_has_no_leap_rule(spark):
    t = tables(spark, users=[user(1)], linked_accounts=[account(10, 1)], platform_games=[game(100)],
               achievements=[achievement(i, 100) for i in range(1, 5)],
               user_achievements=[unlock(10, 1, "2024-06-15 08:00"), unlock(10, 2, "2022-06-15 23:59"),
                                  unlock(10, 3, "2020-02-29"), unlock(10, 4, None)])
    rows = st.on_this_day(t, as_of="2024-06-15").collect()
    assert [(r.achievement_id, r.years_ago) for r in rows] == [(2, 2)]
    assert st.on_this_day(t, as_of="2023-02-28").count() == 0
    assert [r.years_ago for r in st.on_this_day(t, as_of="2024-02-29").collect()] == [4]


def test_completion_histogram_boundaries(spark):
    pcts = [0, 0.5, 25, 25.1, 50, 75, 99.9, 100, 120]
    t = tables(spark, users=[user(1), user(2)], linked_accounts=[account(10, 1)],
               user_games=[library(10, 100 + i, 1, 10, pct=p) for i, p in enumerate(pcts)]
               + [library(10, 200, 0, 0, pct=0)])
    got = {(r.user_id, r.bracket): r.games for r in st.completion_histogram(t).collect()}
    assert [got[(1, b)] for b in st.BRACKETS] == [1, 2, 2, 1, 1, 2]
    assert [got[(2, b)] for b in st.BRACKETS] == [0] * 6


def test_percent_rounding_rules(spark):
    df = spark.createDataFrame([(1, 16), (2999, 3000), (0, 0), (23, 80), (1, 3)], "e int, t int")
    rows = df.select(stored_completion_pct(F.col("e"), F.col("t")).alias("s"),
                     exact_pct(F.col("e"), F.col("t"), 1).alias("x")).collect()
    assert [(r.s, r.x) for r in rows] == [
        (Decimal("6.2"), Decimal("6.3")), (Decimal("100.0"), Decimal("100.0")),
        (Decimal("0.0"), Decimal("0.0")), (Decimal("28.7"), Decimal("28.8")), (Decimal("33.3"), Decimal("33.3"))]


def _streak_tables(spark, days):
    return tables(spark, users=[user(1), user(2)], linked_accounts=[account(10, 1)],
                  user_achievements=[unlock(10, i, d) for i, d in enumerate(days)])


def test_longest_streak_ties_to_earliest(spark):
    t = _streak_tables(spark, ["2024-01-01", "2024-01-02", "2024-01-02 10:00", "2024-02-01", "2024-02-02",
                               "2020-02-28", "2020-02-29", "2020-03-01"])
    r = st.longest_streak(t).collect()[0]
    assert (r.streak_start, r.streak_end, r.days) == (dt.date(2020, 2, 28), dt.date(2020, 3, 1), 3)


def test_current_run_today_yesterday_or_zero(spark):
    as_of = "2025-01-01 12:00"
    today = _streak_tables(spark, ["2024-12-30", "2024-12-31", "2025-01-01"])
    yesterday = _streak_tables(spark, ["2024-12-30", "2024-12-31"])
    older = _streak_tables(spark, ["2024-12-29", "2024-12-30"])

    def runs(t):
        return {r.user_id: (r.longest_run, r.current_run) for r in activity.recent_streaks(t, as_of=as_of).collect()}

    assert runs(today) == {1: (3, 3), 2: (0, 0)}
    assert runs(yesterday)[1] == (2, 2)
    assert runs(older)[1] == (2, 0)


def test_heatmap_window_and_calendar_shape(spark):
    t = _streak_tables(spark, ["2023-12-26 23:59", "2023-12-27 00:00", "2024-06-01", "2024-06-01 01:00",
                               "2025-01-03"])
    heat = {r.day: r.unlocks for r in activity.daily_heatmap(t, as_of="2025-01-01").collect()}
    assert heat == {dt.date(2023, 12, 27): 1, dt.date(2024, 6, 1): 2, dt.date(2025, 1, 3): 1}
    cal = activity.heatmap_calendar(t, as_of="2025-01-01").filter("user_id = 1").orderBy("day").collect()
    assert len(cal) == 371 and cal[0].day == dt.date(2023, 12, 31) and cal[0].weekday == 0
    assert cal[-1].day == dt.date(2025, 1, 4) and (cal[-1].week, cal[-1].weekday) == (52, 6)
    assert [r.is_future for r in cal[-4:]] == [False, True, True, True]
    levels = {r.day: r.level for r in cal if r.unlocks}
    assert levels == {dt.date(2024, 6, 1): 1, dt.date(2025, 1, 3): 1}


def test_activity_feed_groups_and_icons(spark):
    t = tables(spark, users=[user(1)], linked_accounts=[account(10, 1)],
               platform_games=[game(100, sgdb_cover_url="", icon_url="g.png")],
               achievements=[achievement(i, 100, icon_url=f"i{i}.png" if i != 3 else None) for i in range(1, 10)],
               user_achievements=[unlock(10, i, f"2024-05-01 0{i}:00") for i in range(1, 10)])
    r = activity.activity_feed(t).collect()[0]
    assert (r.feed_rank, r.unlocks, r.art) == (1, 9, "g.png")
    assert r.icons == ["i9.png", "i8.png", "i7.png", "i6.png", "i5.png", "i4.png"]


def test_year_series_zero_fills(spark):
    t = tables(spark, users=[user(1)], linked_accounts=[account(10, 1)],
               achievements=[achievement(1, 100, points=5)],
               user_achievements=[unlock(10, 1, "2024-03-02"), unlock(10, 2, "2024-03-05")])
    rows = st.year_series(t).orderBy("month").collect()
    assert len(rows) == 12 and (rows[2].unlocks, rows[2].points) == (2, 5)
    assert sum(r.unlocks for r in rows) == 2
