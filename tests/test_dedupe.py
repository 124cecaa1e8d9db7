"""Duplicate resolution rules."""

from questlog.plans import dedupe
from tests.builders import account, achievement, game, library, tables, ts, unlock


def keepers(df):
    return {r.id: (r.keeper_id, r.keep) for r in df.collect()}


def test_achievement_keeper_prefers_unlocked_then_described(spark):
    t = tables(spark,
               achievements=[achievement(1, 9, name="Don't Stop", created_seq=1),
                             achievement(2, 9, name="DONT STOP", created_seq=2),
                             achievement(3, 9, name="dont stop!", description="d", created_seq=3),
                             achievement(4, 9, name="Другое"), achievement(5, 9, name="Ещё"),
                             {"id": 6, "platform_game_id": 9, "platform_ach_id": "n", "name": None, "created_seq": 6}],
               user_achievements=[unlock(10, 2, "2024-01-01"), unlock(11, 3, unlocked=False)])
    got = keepers(dedupe.dedupe_achievements(t))
    assert got == {1: (2, False), 2: (2, True), 3: (2, False)}


def test_achievement_keeper_described_when_nobody_unlocked(spark):
    t = tables(spark, achievements=[achievement(1, 9, name="A b"), achievement(2, 9, name="a-b", description="x")])
    assert keepers(dedupe.dedupe_achievements(t)) == {1: (2, False), 2: (2, True)}


def test_null_user_accounts_keep_highest_id(spark):
    t = tables(spark, linked_accounts=[account(5, None, "steam"), account(7, None, "steam"),
                                       account(8, None, "psn"), account(1, 1, "xbox"), account(2, 1, "xbox")],
               user_games=[library(1, 100, 1, 1), library(1, 101, 1, 1)])
    got = keepers(dedupe.dedupe_accounts(t))
    assert got == {5: (7, False), 7: (7, True), 8: (8, True), 1: (1, True), 2: (1, False)}


def test_games_keep_most_progress(spark):
    t = tables(spark, platform_games=[game(1, "xbox", name="Halo"), game(2, "xbox", name="HALO"),
                                      game(3, "xbox", name="Halo "), game(4, "steam", name="Halo")],
               user_games=[library(10, 1, 5, 10), library(11, 2, 7, 10)])
    assert keepers(dedupe.dedupe_games(t)) == {1: (2, False), 2: (2, True), 3: (3, True)}


def test_titles_per_fetch(spark):
    stg = [{"account_id": 1, "platform": "xbox", "platform_app_id": pid, "name": name, "earned": e, "total": 10,
            "is_delete": False, "fetched_at": ts("2024-01-01"), "last_played_at": lp}
           for pid, name, e, lp in [("a", "Halo", 3, None), ("b", " halo ", 3, ts("2024-01-01")),
                                    ("c", "   ", 9, None), ("d", "Other", 1, None)]]
    t = tables(spark, stg_games=stg + [stg[0]])
    rows = {r.name_key: r.platform_app_id for r in dedupe.dedupe_titles(t).collect()}
    assert rows == {"halo": "b", "other": "d"}


def test_resolve_duplicates_removes_losers_with_dependants(spark):
    t = tables(spark,
               linked_accounts=[account(1, 7, "xbox"), account(2, 7, "xbox")],
               platform_games=[game(10, "xbox", name="Halo"), game(11, "xbox", name="HALO")],
               achievements=[achievement(100, 10, name="Win"), achievement(101, 11, name="Win"),
                             achievement(102, 10, name="win!")],
               user_games=[library(1, 10, 5, 10), library(1, 11, 1, 10), library(2, 10, 1, 10)],
               user_achievements=[unlock(1, 100), unlock(1, 101), unlock(2, 100), unlock(1, 102, unlocked=False)])
    nxt = dedupe.resolved_tables(t)
    assert [r.id for r in nxt["linked_accounts"].collect()] == [1]
    assert [r.id for r in nxt["platform_games"].collect()] == [10]
    assert sorted(r.id for r in nxt["achievements"].collect()) == [100]
    assert sorted((r.linked_account_id, r.platform_game_id) for r in nxt["user_games"].collect()) == [(1, 10)]
    assert sorted((r.linked_account_id, r.achievement_id) for r in nxt["user_achievements"].collect()) == [(1, 100)]
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in dedupe.resolve_duplicates(t).collect()}
    assert counts["achievements"] == (3, 1) and counts["user_achievements"] == (4, 1)
