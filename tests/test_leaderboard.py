"""Leaderboard, visibility and comparison scenarios."""

from pyspark.sql import functions as F

from questlog.plans import leaderboard as lb
from tests.builders import account, achievement, game, library, tables, unlock, user


def by_user(df):
    return {r.user_id: r for r in df.collect()}


def test_null_rarity_scores_fifteen_per_unlock(spark):
    t = tables(spark,
               users=[user(1, share=False), user(2)],
               linked_accounts=[account(10, 1), account(20, 2)],
               platform_games=[game(100)],
               achievements=[achievement(i, 100) for i in range(1, 6)],
               user_achievements=[unlock(10, 1, "2024-01-01"), unlock(10, 2, "2024-01-02")]
               + [unlock(20, i, "2024-01-03") for i in range(1, 6)])
    rows = by_user(lb.leaderboard(t, requester=1))
    assert rows[1].rarity_points == 30 and rows[1].unlocks == 2
    assert rows[2].rarity_points == 75 and rows[2].unlocks == 5


def test_only_requester_when_nobody_shares(spark):
    t = tables(spark, users=[user(1, share=False), user(2, share=False), user(3, share=None)])
    rows = lb.visible_users(t, requester=2).collect()
    assert [(r.user_id, r.is_requester) for r in rows] == [(2, True)]


def test_week_window_filters_unlocks_not_games(spark):
    t = tables(spark,
               users=[user(1)], linked_accounts=[account(10, 1)],
               platform_games=[game(100), game(101)],
               achievements=[achievement(1, 100), achievement(2, 101)],
               user_achievements=[unlock(10, 1, "2024-12-01"), unlock(10, 2, "2024-12-28")],
               user_games=[library(10, 100, 1, 10), library(10, 101, 1, 10)])
    row = by_user(lb.leaderboard(t, since="week", as_of="2025-01-01"))[1]
    assert (row.unlocks, row.games_played) == (1, 2)


def test_unlock_exactly_at_window_start_counts(spark):
    t = tables(spark, users=[user(1)], linked_accounts=[account(10, 1)], platform_games=[game(100)],
               achievements=[achievement(1, 100)],
               user_achievements=[unlock(10, 1, "2024-12-25 00:00:00")])
    assert by_user(lb.leaderboard(t, since="week", as_of="2025-01-01"))[1].unlocks == 1


def test_platform_filter(spark):
    t = tables(spark,
               users=[user(1)], linked_accounts=[account(10, 1), account(11, 1, "xbox")],
               platform_games=[game(100), game(200, "xbox")],
               achievements=[achievement(1, 100), achievement(2, 100), achievement(3, 200)],
               user_achievements=[unlock(10, 1), unlock(10, 2), unlock(11, 3)])
    assert by_user(lb.leaderboard(t, platform="steam"))[1].unlocks == 2
    assert by_user(lb.leaderboard(t))[1].unlocks == 3


def test_rarity_tier_boundaries(spark):
    rarities = [0.0, 1.0, 1.0001, 5.0, 20.0, 50.0, 50.5, 150.0, None]
    t = tables(spark, platform_games=[game(100)],
               achievements=[achievement(i, 100, rarity=r) for i, r in enumerate(rarities)],
               user_achievements=[unlock(10, i) for i in range(len(rarities))] + [unlock(10, 99)])
    got = {r.achievement_id: (r.tier, r.score) for r in lb.score_unlocks(t).collect()}
    assert got == {0: ("Legendary", 200), 1: ("Legendary", 200), 2: ("Epic", 100), 3: ("Epic", 100),
                   4: ("Rare", 50), 5: ("Uncommon", 25), 6: ("Common", 10), 7: ("Common", 10),
                   8: (None, 15)}


def test_games_completed_needs_achievements(spark):
    t = tables(spark, users=[user(1)], linked_accounts=[account(10, 1), account(11, 1)],
               platform_games=[game(100), game(101, total=0)],
               user_games=[library(10, 100, 10, 10), library(11, 100, 10, 10), library(10, 101, 0, 0, pct=100)])
    row = by_user(lb.leaderboard(t))[1]
    assert (row.games_played, row.games_completed) == (2, 1)


def test_shared_games_hidden_owner_and_two_platforms(spark):
    t = tables(spark,
               users=[user(1), user(2), user(3, share=False), user(4)],
               linked_accounts=[account(10, 1), account(20, 2), account(30, 3), account(40, 4, "xbox")],
               platform_games=[game(100, name="Same"), game(200, "xbox", name="Same")],
               user_games=[library(10, 100, 1, 10), library(20, 100, 5, 10), library(30, 100, 9, 10),
                           library(40, 200, 1, 10)])
    rows = lb.shared_games(t, requester=1).collect()
    assert sorted((r.platform_game_id, r.user_id, r.player_order) for r in rows) == [(100, 1, 2), (100, 2, 1)]


def test_game_comparison_missing_unlock_is_false_and_needs_requester_ownership(spark):
    base = dict(users=[user(1), user(2)], linked_accounts=[account(10, 1), account(20, 2)],
                platform_games=[game(100), game(101)],
                achievements=[achievement(1, 100), achievement(2, 101)],
                user_achievements=[unlock(20, 1, "2024-02-02")])
    t = tables(spark, user_games=[library(10, 100, 0, 1), library(20, 100, 1, 1), library(20, 101, 0, 1)], **base)
    got = {(r.achievement_id, r.user_id): r.unlocked for r in lb.game_comparison(t, requester=1).collect()}
    assert got == {(1, 1): False, (1, 2): True}


def test_closest_race_gap_and_leader(spark):
    t = tables(spark, users=[user(1), user(2)], linked_accounts=[account(10, 1), account(20, 2)],
               platform_games=[game(100, name="Race 100%"), game(101)],
               user_games=[library(10, 100, 5, 10), library(20, 100, 3, 10),
                           library(10, 101, 0, 10), library(20, 101, 0, 10)])
    got = {r.platform_game_id: (float(r.gap), r.leader_user_id) for r in lb.closest_race(t).collect()}
    assert got == {100: (20.0, 1), 101: (0.0, None)}
    assert [r.platform_game_id for r in lb.closest_race(t, text="100%").collect()] == [100]


def test_approx_owners_within_bound(spark):
    users = [user(i) for i in range(1, 401)]
    accounts = [account(i, i) for i in range(1, 401)] + [account(1000, None)]
    lib = [library(i, 100, 1, 10) for i in range(1, 401)] + [library(1000, 100, 1, 10), library(1, 101, 1, 10)]
    t = tables(spark, users=users, linked_accounts=accounts, platform_games=[game(100), game(101)], user_games=lib)
    got = {r.platform_game_id: r.owners_estimate for r in lb.approx_game_owners(t).collect()}
    assert abs(got[100] - 400) <= 40 and got[101] == 1


def test_rank_is_distinct_on_ties(spark):
    t = tables(spark, users=[user(1), user(2), user(3)])
    ranks = {r.user_id: r.rank for r in lb.leaderboard_rank(t, requester=1).collect()}
    assert ranks == {1: 1, 2: 2, 3: 3}
    assert lb.leaderboard_rank(t).filter(F.col("metric_value") != 0).count() == 0
