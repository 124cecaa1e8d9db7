"""Detail and catalogue payloads, library totals, and the rebuild from all responses.

All payloads, ids and names here are made up for the tests.
"""

import random
from decimal import Decimal

import pytest

from questlog.plans import rebuild
from questlog.sources import landed
from tests.builders import account, achievement, game, library, tables, ts, unlock
from tests.test_ingest import resp


def definitions(product, *achievements):
    record = {"productId": product, "achievements": [{"achievement": a} for a in achievements]}
    return {"data": {"Achievement": {"productAchievementsRecordBySandbox": record}}}


def player_state(**achievements):
    entries = [{"playerAchievement": {"achievementName": name, "unlocked": unlocked, "unlockDate": date}}
               for name, (unlocked, date) in achievements.items()]
    return {"data": {"PlayerProfile": {"playerProfile": {"productAchievements": {"data": {"playerAchievements": entries}}}}}}


def test_epic_achievements_take_the_latest_state_of_their_product(spark):
    defs = definitions("p1", {"name": "a", "unlockedDisplayName": "First", "unlockedDescription": "", "lockedDescription": "try",
                              "XP": 50, "rarity": {"percent": 3.5}, "unlockedIconLink": "http://x/u.png", "lockedIconLink": "http://x/l.png"},
                       {"name": "b", "unlockedDisplayName": "", "lockedIconLink": "https://x/b.png"}, {"name": "c"}, {"name": ""})
    rows = [resp("epic", "definitions", defs, key="s1"), resp("epic", "definitions", defs, key="s1"),
            resp("epic", "definitions", definitions("p2", {"name": "a", "lockedIconLink": ""}), key="s2"),
            resp("epic", "definitions", definitions(None, {"name": "z"}), key="s3"),
            resp("epic", "definitions", definitions("p1", {"name": "a"}), key="s1", account=2),
            resp("epic", "definitions", '{"data": {"Achie', key="s4"),
            resp("epic", "player_achievements", player_state(a=(False, None), b=(True, "2024-01-01T00:00:00Z")), key="p1"),
            resp("epic", "player_achievements", player_state(a=(True, "2024-03-01T10:00:00Z"), b=(False, "2024-02-01T00:00:00Z"),
                                                             c=(True, "N/A")), key="p1", fetched="2024-06-02"),
            resp("epic", "player_achievements", player_state(a=(True, "2024-01-01T00:00:00Z")), key="p1", fetched="2024-05-01")]
    found = landed.ingest_epic_achievements(landed.detail_landing(tables(spark, landed_details=rows))).collect()
    own = {(r.account_id, r.platform_app_id, r.platform_ach_id): r for r in found}
    assert len(found) == len(own) == 5
    first = own[1, "s1", "a"]
    assert (first.name, first.description, first.icon_url, first.points, first.rarity_pct) == ("First", "try", "https://x/u.png", 50, 3.5)
    assert (first.unlocked, first.unlocked_at, first.fetched_at) == (True, ts("2024-03-01 10:00"), ts("2024-06-01"))
    assert (own[1, "s1", "b"].name, own[1, "s1", "b"].unlocked, own[1, "s1", "b"].unlocked_at) == ("b", False, None)
    assert own[1, "s1", "b"].icon_url == "https://x/b.png"
    assert (own[1, "s1", "c"].unlocked, own[1, "s1", "c"].unlocked_at) == (True, None)
    # Neither another product nor another account has a landed state.
    assert (own[1, "s2", "a"].unlocked, own[1, "s2", "a"].icon_url, own[2, "s1", "a"].unlocked) == (False, None, False)


def test_xbox_360_lists(spark):
    body = {"achievements": [
        {"id": 1, "name": "a", "description": "d", "lockedDescription": "l", "gamerscore": 10, "timeUnlocked": "2024-03-01T10:00:00Z"},
        {"id": 2, "name": None, "description": "", "lockedDescription": "l", "gamerscore": 5, "timeUnlocked": "0001-01-01T00:00:00Z"},
        {"id": 3, "name": "c", "description": None, "timeUnlocked": None}, {"id": 4, "timeUnlocked": ""}, {"name": "no id"}]}
    rows = [resp("xbox", "achievements_360", body, key="7")] * 2
    found = landed.ingest_xbox_360_achievements(landed.detail_landing(tables(spark, landed_details=rows))).orderBy("platform_ach_id").collect()
    assert [(r.platform_ach_id, r.name, r.description, r.points, r.unlocked, r.unlocked_at) for r in found] == [
        ("1", "a", "d", 10, True, ts("2024-03-01 10:00")), ("2", None, "l", 5, True, None),
        ("3", "c", None, None, False, None), ("4", None, None, None, True, None)]


def test_retro_library_keeps_games_without_achievements(spark):
    body = {"Results": [{"GameID": 5, "Title": "Five", "NumAwardedToUser": "3", "MaxPossible": 9}, {"GameID": 6}, {"Title": "no id"}]}
    found = landed.ingest_retro_library(tables(spark, landed_responses=[resp("retroachievements", "completion", body)] * 2))
    assert {tuple(r) for r in found.drop("fetched_at", "icon_url").collect()} == {(1, "5", "Five", 3, 9), (1, "6", "Game 6", 0, 0)}


def xbox_titles(*titles):
    return {"titles": [{"titleId": i, "name": f"T{i}", "achievement": {
        "currentAchievements": 2, "totalAchievements": total, "totalGamerscore": 100, "sourceVersion": version}}
        for i, total, version in titles]}


def medals(player, data):
    return {"data": {player: data}}


TOTALS_RESPONSES = [
    resp("xbox", "titles", xbox_titles(("1", 0, 2), ("2", 7, 2), ("4", 0, 2))),
    resp("xbox", "achievements", {"achievements": [{"id": 1}] * 5}, key="1"),
    resp("guildwars2", "account_achievements", [{"id": 1, "done": True}, {"id": 2, "done": True}], account=2),
    resp("guildwars2", "account_achievements", [{"id": 1, "done": True}, {"id": 2, "done": False}], account=2, fetched="2024-06-03"),
    resp("wargaming", "account_achievements", medals("900", {"achievements": {"m1": 2, "m2": 0, "own": 1}}), account=3, key="wot"),
    resp("wargaming", "account_achievements", medals("901", {"achievements": {"m1": 2}}), account=4, key="wot"),
    resp("wargaming", "account_achievements", medals("901", None), account=4, key="wot", fetched="2024-06-02")]
TOTALS_DETAILS = [
    resp("xbox", "titles", xbox_titles(("3", 0, 1))),
    resp("xbox", "achievements_360", {"achievements": [{"id": 1}] * 9}, key="3"),
    resp("xbox", "achievements_360", {"achievements": [{"id": 1}] * 4}, key="3", fetched="2024-06-02"),
    resp("wargaming", "account_achievements", medals("900", {"battle": {"A": 1, "B": 0}, "progress": {"A": 0, "C": 0}}), account=3, key="wows")]
CATALOGUES = [
    resp("guildwars2", "achievement_ids", list(range(50)), account=None),
    resp("guildwars2", "achievement_ids", list(range(40)), account=None, fetched="2024-05-01"),
    resp("wargaming", "medal_catalogue", {"data": {f"m{k}": {"name": f"Medal {k}"} for k in range(6)}}, account=None, key="wot"),
    resp("wargaming", "medal_catalogue", {"data": {"battle": {"c1": {"name": "A"}, "c2": {"name": "B"}}, "career": {"c3": {"name": "A"}, "c4": {}}}},
         account=None, key="wows")]


@pytest.mark.parametrize(("catalogues", "gw2", "tanks", "ships"), [(CATALOGUES, 50, 6, 2), ([], 0, 3, 3)])
def test_totals_come_from_lists_and_shared_catalogues(spark, catalogues, gw2, tanks, ships):
    t = tables(spark, landed_responses=TOTALS_RESPONSES, landed_details=TOTALS_DETAILS + catalogues)
    assert {tuple(r) for r in landed.complete_library_totals(landed.whole_landing(t)).collect()} == {
        (1, "xbox", "1", "T1", 2, 5), (1, "xbox", "3", "T3", 2, 4), (1, "xbox", "4", "T4", 2, 0),
        (2, "guildwars2", "gw2", "Guild Wars 2", 1, gw2), (3, "wargaming", "wot", "World of Tanks", 2, tanks),
        (3, "wargaming", "wows", "World of Warships", 1, ships)}


def trophies(*earned):
    return {"trophies": [{"trophyId": str(k), "earned": e, "earnedDateTime": f"2024-01-0{k + 1}T00:00:00Z"} for k, e in enumerate(earned)]}


def trophy_title(earned, total):
    return {"trophyTitles": [{"npCommunicationId": "NP1", "trophyTitleName": "T", "definedTrophies": {"bronze": total},
                              "earnedTrophies": {"bronze": earned}}]}


def test_rebuild_is_the_same_in_any_order(spark):
    log = [*TOTALS_RESPONSES, resp("psn", "trophy_titles", trophy_title(3, 4), account=5),
           resp("psn", "trophy_titles", trophy_title(1, 16), account=5, fetched="2024-06-05"),
           resp("psn", "trophies", trophies(True, True, True), account=5, key="NP1"),
           resp("psn", "trophies", trophies(True, False, False, False), account=5, key="NP1", fetched="2024-06-05"),
           resp("psn", "trophy_titles", trophy_title(1, 9), account=99), resp("psn", "trophies", "oops", account=5, key="NP1", status=500)]
    details = [*TOTALS_DETAILS, *CATALOGUES]
    current = {
        "linked_accounts": [account(1, 1, "xbox"), account(2, 2, "guildwars2"), account(3, 3, "wargaming"), account(4, 4, "wargaming"),
                            account(5, 5, "psn")],
        "platform_games": [game(10, "psn", platform_app_id="NP1"), game(11, "psn", platform_app_id="NP2")],
        "achievements": [achievement(100 + k, 10) for k in range(4)] + [achievement(110, 11)],
        "user_games": [library(5, 10, 3, 4), library(5, 11, 1, 2)],
        "user_achievements": [unlock(5, 100, "2024-01-01"), unlock(5, 101), unlock(5, 102, unlocked=False), unlock(5, 110)]}
    results = []
    for seed in range(3):
        random.Random(seed).shuffle(log)
        random.Random(seed).shuffle(details)
        t = tables(spark, landed_responses=log + log[:seed * 5], landed_details=details + details[:seed * 3], **current)
        results.append(sorted(map(tuple, rebuild.compare_rebuilt(t, rebuild.rebuilt_library(t), rebuild.rebuilt_unlocks(t)).collect())))
    assert results[0] == results[1] == results[2]
    rows = {row[:3]: row[3:] for row in results[0]}
    assert set(rows) == {(1, "xbox", k) for k in "1234"} | {(2, "guildwars2", "gw2"), (3, "wargaming", "wot"), (3, "wargaming", "wows"),
                                                           (4, "wargaming", "wot"), (5, "psn", "NP1")}
    assert rows[5, "psn", "NP1"] == (1, 16, Decimal("6.2"), 4, 1, 3, 2)
    assert rows[1, "xbox", "3"] == (2, 4, Decimal("50.0"), 1, 0, None, 0)
    assert rows[4, "wargaming", "wot"][:2] == (0, 0) and rows[2, "guildwars2", "gw2"][:2] == (1, 50)
