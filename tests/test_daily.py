"""Stored daily totals equal a recount after any rounds, and the statistics don't change with them."""

import pytest

from questlog.plans import activity, daily, statistics, sync
from tests.builders import account, achievement, frame, game, tables, ts, unlock, user


def staged(acc, ach, fetched, at=None, unlocked=True):
    return {"account_id": acc, "platform": "steam", "platform_app_id": "1", "platform_ach_id": f"a{ach}", "unlocked": unlocked,
            "unlocked_at": ts(at) if at else None, "fetched_at": ts(fetched)}


@pytest.fixture(scope="module")
def start(spark):
    return tables(
        spark, users=[user(1), user(2)], linked_accounts=[account(10, 1), account(11, 1), account(20, 2), account(30, None)],
        platform_games=[game(1)], achievements=[achievement(k, 1, points=k if k != 3 else None) for k in range(1, 8)],
        user_achievements=[unlock(10, 1, "2024-01-01 23:59"), unlock(10, 2, "2024-01-01"), unlock(11, 1, "2024-01-01"), unlock(20, 3, "2024-01-02"),
                           unlock(20, 4), unlock(20, 5, "2024-01-02", False), unlock(30, 1, "2024-01-01"), unlock(20, 99, "2024-01-05")])


ROUNDS = [
    [staged(10, 1, "2024-02-01", unlocked=False), staged(10, 2, "2024-02-01", "2024-01-03"), staged(20, 4, "2024-02-01", "2024-01-02"),
     staged(20, 3, "2024-02-01", "2024-01-02"), staged(11, 7, "2024-02-01", "2024-01-09"), staged(30, 2, "2024-02-01", "2024-01-09")],
    [staged(10, 1, "2024-02-02", "2024-01-01"), staged(20, 3, "2024-02-02", unlocked=False), staged(20, 4, "2024-02-02", unlocked=False)],
    []]


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_rounds_keep_the_totals_equal_to_a_recount(spark, start, tmp_path):
    totals = daily.DailyTotals(spark, str(tmp_path / "days"))
    totals.start(start)
    t = start
    before = {row[:2]: row[2] for row in rows_of(daily.day_totals(t))}
    assert before == {(1, ts("2024-01-01").date()): 3, (2, ts("2024-01-02").date()): 1, (2, ts("2024-01-05").date()): 1}
    for number, rows in enumerate(ROUNDS, 1):
        t = t.with_frames(stg_achievements=frame(spark, "stg_achievements", rows))
        for _ in range(2):  # a replayed round changes nothing
            totals.apply(number, daily.day_changes(t))
        after = spark.createDataFrame(sync.next_user_achievements(t).collect(), t.user_achievements.schema)
        t = t.with_frames(user_achievements=after)
        recount = {row[:2]: row[2:] for row in rows_of(daily.day_totals(t))}
        expected = [(*key, *recount.get(key, (0, 0)), before.get(key, 0)) for key in sorted({*before, *recount})]
        assert rows_of(totals.read(number)) == expected
        before = {key: row[0] for key, row in recount.items()}


@pytest.mark.parametrize("as_of", ["2025-01-01", "2025-01-06T12:00:00"])
def test_statistics_are_the_same_on_stored_totals(start, as_of):
    stored = start.with_frames(daily_totals=daily.day_totals(start))
    for transform in (statistics.longest_streak, statistics.best_periods, statistics.unlock_progression):
        assert rows_of(transform(stored)) == rows_of(transform(start))
    for transform in (activity.daily_heatmap, activity.recent_streaks):
        assert rows_of(transform(stored, as_of)) == rows_of(transform(start, as_of))
