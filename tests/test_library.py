"""Browsing, searching and summarising a small made-up library, with expected rows worked out by hand."""

from decimal import Decimal

import pytest

from questlog.plans import enrich, library as lib, statistics as st, sync, text_index
from tests.builders import account, achievement, game, library, tables, ts, unlock, user


@pytest.fixture(scope="module")
def t(spark):
    """Player 1 has accounts 10 (steam) and 11 (psn), player 2 account 20; account 30 belongs to nobody."""
    return tables(
        spark, users=[user(1), user(2)],
        linked_accounts=[account(10, 1), account(11, 1, "psn", status="error"), account(20, 2), account(30, None, "arcadia")],
        platform_games=[
            game(1, name="Halo_3 100%", sgdb_cover_url="", icon_url="i1", hltb_main=-1.0, hltb_extra=0.0, hltb_complete=9.5, igdb_id=5),
            game(2, name="zeta", sgdb_cover_url="c2", icon_url="i2", igdb_id=-1), game(3, "psn", name="Éclair", igdb_id=7), game(4, name="No awards")],
        achievements=[
            achievement(101, 1, rarity=1.0, points=10, name="First Blood", description="Win"), achievement(102, 1, rarity=5.0, points=None, name="blood bank"),
            achievement(103, 1, rarity=5.1, points=5, name="C", description="50% of BLOOD"), achievement(104, 1, rarity=50.5, points=20, name="D"),
            achievement(105, 1, rarity=None, points=1, name="E") | {"name": None}, achievement(201, 2, rarity=20.0, points=7, name="Z"),
            achievement(301, 3, rarity=0.0, points=90, name="P")],
        user_games=[library(10, 1, 3, 5, playtime_minutes=60, last_played_at=ts("2024-01-01")), library(10, 2, 0, 1, last_played_at=ts("2024-03-01")),
                    library(11, 3, 1, 1, playtime_minutes=60), library(20, 1, 1, 5, playtime_minutes=0), library(10, 4, 0, 0), library(30, 1, 4, 5)],
        user_achievements=[unlock(10, 101, "2024-01-31 23:59"), unlock(10, 102, "2024-02-01"), unlock(10, 103, unlocked=False), unlock(10, 105),
                           unlock(11, 301, "2024-02-02"), unlock(20, 104, "2023-05-05"), unlock(20, 999, "2023-05-05"), unlock(30, 101)],
        sync_runs=[{"id": k, "platform": p, "linked_account_id": a, "status": s, "finished_at": ts(f) if f else None} for k, p, a, s, f in (
            (1, "steam", 10, "ok", "2024-01-01"), (2, "steam", 10, "ok", "2024-01-05"), (3, "steam", 10, "error", "2024-01-09"),
            (4, "psn", 10, "ok", "2024-01-07"), (5, "epic", None, "running", None), (6, "steam", 20, None, None), (7, None, 10, "ok", "2024-02-01"))])


def pairs(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


@pytest.mark.parametrize(("filters", "expected"), [
    ({}, {(10, 1), (10, 2), (11, 3), (20, 1)}), ({"platform": "psn"}, {(11, 3)}), ({"search": "HALO"}, {(10, 1), (20, 1)}),
    ({"search": "o_3"}, {(10, 1), (20, 1)}), ({"search": "z%a"}, {(10, 2)}), ({"search": "é"}, {(11, 3)}), ({"completion": "completed"}, {(11, 3)}),
    ({"completion": "in_progress"}, {(10, 1), (20, 1)}), ({"completion": "not_started"}, {(10, 2)})])
def test_filter_library(t, filters, expected):
    assert pairs(lib.filter_library(t, **filters), "linked_account_id", "platform_game_id") == expected


def test_library_view_hides_misses_and_empty_art(t):
    rows = {(r.linked_account_id, r.platform_game_id): r for r in lib.library_view(t).collect()}
    assert len(rows) == 6 and rows[30, 1].user_id is None
    first = rows[10, 1]
    assert (first.art, first.hltb_main, first.hltb_extra, first.hltb_complete, first.tag) == ("i1", None, None, 9.5, None)
    assert (rows[10, 2].art, rows[11, 3].art, rows[11, 3].tag, rows[30, 1].tag) == ("c2", None, "Mastered", "Finished")


@pytest.mark.parametrize(("sort", "games"), [("recent", [2, 1, 3]), ("completion", [3, 1, 2]), ("playtime", [2, 1, 3]), ("name", [1, 2, 3])])
def test_library_page_orders_and_counts(t, sort, games):
    rows = lib.library_page(t, sort=sort).where("user_id = 1").orderBy("position").collect()
    assert [r.platform_game_id for r in rows] == games and {r.total_count for r in rows} == {3}
    second = lib.library_page(t, sort=sort, page_no=2, page_size=2).collect()
    assert [(r.user_id, r.position, r.platform_game_id) for r in second] == [(1, 3, games[2])]


@pytest.mark.parametrize(("filters", "expected"), [
    ({"q": "blood"}, {101, 102, 103}), ({"q": "b%k"}, {102}), ({"q": "50_ of"}, {103}), ({"rarity": "Legendary"}, {101, 301}),
    ({"rarity": "Epic"}, {102}), ({"unlocked": "true"}, {101, 102, 105, 301}), ({"unlocked": "false"}, {103, 104, 201}), ({"platform": "psn"}, {301})])
def test_search_achievements(t, filters, expected):
    rows = lib.search_achievements(t, **filters).where("user_id = 1")
    assert pairs(rows, "achievement_id") == {(k,) for k in expected}


@pytest.mark.parametrize(("sort", "first"), [
    ("rarity", [301, 101, 102]), ("name", [103, 104, 101]), ("points", [301, 104, 101]), ("unlocked_at", [301, 102, 101])])
def test_search_page(t, sort, first):
    rows = lib.search_page(t, sort=sort, page_size=3).where("user_id = 1").orderBy("position").collect()
    assert [r.achievement_id for r in rows] == first and {r.total_count for r in rows} == {7}


def test_game_achievements_list_unlocked_first(t):
    rows = lib.game_achievements(t).where("linked_account_id = 10 and platform_game_id = 1").orderBy("position").collect()
    assert [(r.achievement_id, r.unlocked) for r in rows] == [(101, True), (102, True), (105, True), (103, False), (104, None)]
    assert pairs(lib.game_achievements(t, "locked", "of blood"), "linked_account_id", "achievement_id") == {(10, 103), (20, 103)}
    assert lib.game_achievements(t, text="50_").count() == 0


def test_platform_summary(t):
    rows = {(r.user_id, r.platform): tuple(r)[2:] for r in st.platform_summary(t).collect()}
    assert rows == {
        (1, "steam"): (3, 3, 6, Decimal("50.0"), 60, ts("2024-01-05"), True), (1, "psn"): (1, 1, 1, Decimal("100.0"), 60, ts("2024-01-07"), True),
        (2, "steam"): (1, 1, 5, Decimal("20.0"), 0, None, False)}


def test_rarity_breakdown_and_points(t):
    assert {tuple(r) for r in st.rarity_breakdown(t).collect()} == {
        (1, "Legendary", 1, 2, 67), (1, "Epic", 2, 1, 33), (2, "Common", 5, 1, 100)}
    assert {tuple(r) for r in st.game_rarity_points(t).collect()} == {
        (10, 1, 1, 1, 0, 0, 0, 11), (11, 3, 1, 0, 0, 0, 0, 90), (20, 1, 0, 0, 0, 0, 1, 20), (30, 1, 1, 0, 0, 0, 0, 10)}


def test_sync_health_counts_every_platform(t):
    assert {tuple(r) for r in st.sync_health(t).collect()} == {
        ("steam", 2, 0, 2, 1, 0, ts("2024-01-05")), ("psn", 1, 1, 1, 0, 0, ts("2024-01-07")), ("arcadia", 1, 0, 0, 0, 0, None),
        ("epic", 0, 0, 0, 0, 1, None)}


def test_unlock_progression_runs_over_months(t):
    assert {(r.user_id, str(r.month), r.unlocks, r.running_total) for r in st.unlock_progression(t).collect()} == {
        (1, "2024-01-01", 1, 1), (1, "2024-02-01", 2, 3), (2, "2023-05-01", 2, 2)}


def test_platform_top_games_rank_by_earned(t):
    rows = st.platform_top_games(t, 1)
    assert pairs(rows, "user_id", "platform", "rank", "platform_game_id") == {(1, "steam", 1, 1), (1, "psn", 1, 3), (2, "steam", 1, 1)}


def test_reset_enrichment_clears_only_what_was_chosen(t):
    def state(**chosen):
        return {r.id: (r.igdb_id, r.sgdb_cover_url, r.hltb_complete) for r in enrich.reset_enrichment(t, **chosen).collect()}
    assert set(state().values()) == {(None, None, None)}
    assert state(providers=["cover"], platform="psn") == {1: (5, "", 9.5), 2: (-1, "c2", None), 3: (None, None, None), 4: (None, None, None)}
    assert state(providers=["time"])[1] == (5, "", None) and state(providers=["backdrop"])[2] == (-1, None, None)


def test_union_platforms_keeps_rows_of_enabled_known_accounts(spark):
    def staged(acc):
        return {"account_id": acc, "platform": "steam", "platform_app_id": "1", "name": "G", "earned": 0, "total": 1, "is_delete": False,
                "fetched_at": ts("2024-01-01")}
    t = tables(spark, linked_accounts=[account(1, 7), account(2, 7, enabled=False), account(3, 8, "Steam"), account(4, 8, "gog")],
               stg_games=[staged(1), staged(1), staged(2), staged(3), staged(4), staged(5)])
    def found(**chosen):
        return sorted(r.account_id for r in sync.union_platforms(t, **chosen).collect())
    assert found() == [1, 1, 4] and found(user_id=7) == [1, 1] and found(account_id=4) == [4] and found(user_id=7, account_id=4) == []


@pytest.fixture(scope="module")
def texts(spark):
    """Achievements with odd names: short, repeated letters, marks, wildcards, other scripts, none at all, very long."""
    names = ["abc", "ab", "ABCabc", "a%c_d", "a\\bcd", "Straße ÉTÉ", "😀abc😀", "ab😀c", None, "", "İstanbul", "ΣΑΣ", "x" * 30_000 + "needle"]
    rows = [achievement(k, 1) | {"name": name, "description": names[-k - 1] if k % 2 else None} for k, name in enumerate(names)]
    t = tables(spark, linked_accounts=[account(1, 1)], platform_games=[game(1)], achievements=rows, user_games=[library(1, 1, 0, 9)])
    return t, t.with_frames(achievement_letters=text_index.letter_index(t.achievements).persist())


@pytest.mark.parametrize("q", ["abc", "ab", "", "%", "a%c", "bca", "a_c", "\\bc", "été", "abc😀", "😀", "b😀c", "i̇sta", "σας", "xneedle", "abcd", "\n"])
def test_the_text_index_loses_no_match(texts, q):
    plain, indexed = texts
    expected = pairs(lib.search_achievements(plain, q=q), "achievement_id")
    assert pairs(lib.search_achievements(indexed, q=q), "achievement_id") == expected
    if len(q) > 2 and "%" not in q and "_" not in q and "😀" not in q:
        assert text_index.narrowed(indexed, q).achievements.count() < plain.achievements.count()
