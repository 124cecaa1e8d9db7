"""Payload parsers: generated payloads round-trip; bad responses are rejected.

All payloads, ids and names here are made up for the tests.
"""

import json

from questlog.sources import landed
from questlog.sources.store import dataset_root
from tests.builders import frame, tables, ts


def resp(platform, endpoint, body, account=1, key=None, status=200, fetched="2024-06-01", page=1):
    text = body if isinstance(body, str) else json.dumps(body)
    return {"platform": platform, "account_id": account, "endpoint": endpoint, "request_key": key, "page": page,
            "status": status, "fetched_at": ts(fetched), "body": text}


def test_steam_joins_schema_and_percentages(spark):
    player = {"playerstats": {"success": True, "achievements": [
        {"apiname": "A1", "achieved": 1, "unlocktime": 1717200000},
        {"apiname": "A2", "achieved": 0, "unlocktime": 0},
        {"apiname": "A3", "achieved": 1}]}}
    schema = {"game": {"availableGameStats": {"achievements": [
        {"name": "A1", "displayName": "First", "description": "d1", "icon": "i1"},
        {"name": "A2", "displayName": "", "description": None, "icon": "i2"}]}}}
    pct = {"achievementpercentages": {"achievements": [{"name": "A1", "percent": "3.5"}, {"name": "A2", "percent": 40}]}}
    t = tables(spark, landed_responses=[
        resp("steam", "player_achievements", player, key="10"),
        resp("steam", "player_achievements", player, key="10"),
        resp("steam", "schema", schema, key="10"), resp("steam", "global_percentages", pct, key="10"),
        resp("steam", "player_achievements", {"playerstats": {"success": False}}, key="11"),
        resp("steam", "player_achievements", '{"playerstats": {"succ', key="12"),
        resp("steam", "error", "<html>upstream error</html>", status=503)])
    rows = {r.platform_ach_id: r for r in landed.ingest_steam(t).collect()}
    assert set(rows) == {"A1", "A2", "A3"}
    assert (rows["A1"].name, rows["A1"].rarity_pct, rows["A1"].unlocked) == ("First", 3.5, True)
    assert rows["A1"].unlocked_at == ts("2024-06-01 00:00")
    assert (rows["A2"].name, rows["A2"].rarity_pct, rows["A2"].unlocked_at) == ("A2", 40.0, None)
    assert (rows["A3"].name, rows["A3"].icon_url, rows["A3"].rarity_pct) == ("A3", None, None)
    reasons = {(r.request_key, r.reason) for r in landed.rejects(t).collect()}
    assert reasons == {("12", "unparseable_json"), (None, "http_503")}


def test_steam_library_counts_from_latest_detail(spark):
    owned = {"response": {"games": [{"appid": 10, "name": "Ten", "playtime_forever": 5, "rtime_last_played": 0},
                                    {"appid": 11, "rtime_last_played": 1717200000}, {"appid": 12}]}}
    detail = {"playerstats": {"success": True, "achievements": [{"achieved": 1}, {"achieved": 0}]}}
    t = tables(spark, landed_responses=[
        resp("steam", "owned_games", owned),
        resp("steam", "player_achievements", detail, key="10", fetched="2024-06-02"),
        resp("steam", "player_achievements", {"playerstats": {"success": True, "achievements": []}}, key="10",
             fetched="2024-05-01"),
        resp("steam", "player_achievements", detail, key="11", fetched="2024-05-01"),
        resp("steam", "player_achievements", "oops", key="11", status=500, fetched="2024-06-02")])
    rows = {r.platform_app_id: r for r in landed.ingest_steam_library(t).collect()}
    assert (rows["10"].name, rows["10"].earned, rows["10"].total, rows["10"].last_played_at) == ("Ten", 1, 2, None)
    assert (rows["11"].name, rows["11"].total, rows["11"].playtime_minutes) == ("App 11", 0, 0)
    assert rows["11"].last_played_at == ts("2024-06-01 00:00") and rows["12"].total == 0


def test_xbox_achievements_points_and_times(spark):
    body = {"achievements": [
        {"id": "1", "name": "a", "description": "", "lockedDescription": "ld", "progressState": "Achieved",
         "rewards": [{"type": "Art", "value": "x"}, {"type": "Gamerscore", "value": "10.0"}],
         "mediaAssets": [{"type": "Tile", "url": "t"}, {"type": "Icon", "url": "ic"}],
         "rarity": {"currentPercentage": 12.5}, "progression": {"timeUnlocked": "2024-03-01T10:00:00.1234567Z"}},
        {"id": "2", "name": "b", "progressState": "Achieved", "gamerscore": 15,
         "progression": {"timeUnlocked": "0001-01-01T00:00:00Z"}},
        {"id": "3", "name": "c", "progressState": "NotStarted", "progression": {"timeUnlocked": "2024-03-01T10:00:00Z"}},
        {"name": "no id"}]}
    t = tables(spark, landed_responses=[resp("xbox", "achievements", body, key="77")])
    rows = {r.platform_ach_id: r for r in landed.ingest_xbox_achievements(t).collect()}
    assert set(rows) == {"1", "2", "3"}
    assert (rows["1"].points, rows["1"].description, rows["1"].icon_url, rows["1"].rarity_pct) == (10, "ld", "ic", 12.5)
    assert rows["1"].unlocked_at is not None and rows["1"].unlocked_at.year == 2024
    assert (rows["2"].points, rows["2"].unlocked, rows["2"].unlocked_at) == (15, True, None)
    assert (rows["3"].unlocked, rows["3"].unlocked_at, rows["3"].points) == (False, None, None)


def test_xbox_titles_dedupe_and_filters(spark):
    def title(tid, name, cur, tot, gs=10, last=None, images=None):
        return {"titleId": tid, "name": name, "displayImage": "d", "images": images or [],
                "achievement": {"currentAchievements": cur, "totalAchievements": tot, "totalGamerscore": gs,
                                "sourceVersion": 1 if tid == "9" else 2},
                "titleHistory": {"minutesPlayed": 5, "lastTimePlayed": last}}
    body = {"titles": [title("1", "Halo", 3, 10, images=[{"type": "Screenshot", "url": "s"}, {"type": "Tile", "url": "tile"}]),
                       title("2", " halo ", 3, 10, last="2024-01-01T00:00:00Z"), title("3", "  ", 9, 9),
                       title("4", "Zero", 0, 0, gs=0), title("9", "Old", 1, 5)]}
    t = tables(spark, landed_responses=[resp("xbox", "titles", body)])
    rows = {r.platform_app_id: r for r in landed.ingest_xbox_titles(t).collect()}
    assert set(rows) == {"2", "9"} and rows["9"].is_360 and not rows["2"].is_360
    assert rows["2"].icon_url == "d"


def test_psn_tiers_and_titles(spark):
    trophies = {"trophies": [
        {"trophyId": 0, "trophyType": "gold", "trophyName": "G", "earned": True, "earnedDateTime": "2024-02-02T02:02:02Z",
         "trophyEarnedRate": "4.5"},
        {"trophyId": 1, "earned": False, "earnedDateTime": "2024-02-02T02:02:02Z"},
        {"trophyId": 2, "trophyType": "mystery", "earned": True, "earnedDateTime": "bad"},
        {"trophyType": "bronze"}]}
    titles = {"trophyTitles": [
        {"npCommunicationId": "N1", "definedTrophies": {"bronze": 3, "gold": 1}, "earnedTrophies": {"bronze": 1}},
        {"npCommunicationId": "N2", "definedTrophies": {}, "earnedTrophies": None},
        {"trophyTitleName": "no id", "definedTrophies": {"bronze": 1}}]}
    t = tables(spark, landed_responses=[resp("psn", "trophies", trophies, key="N1"), resp("psn", "trophy_titles", titles)])
    rows = {r.platform_ach_id: r for r in landed.ingest_psn(t).collect()}
    assert (rows["0"].points, rows["0"].rarity_pct, rows["0"].unlocked_at) == (90, 4.5, ts("2024-02-02 02:02:02"))
    assert (rows["1"].points, rows["1"].name, rows["1"].unlocked_at) == (15, "Trophy 1", None)
    assert (rows["2"].points, rows["2"].unlocked, rows["2"].unlocked_at) == (None, True, None)
    lib = {r.platform_app_id: (r.name, r.earned, r.total) for r in landed.ingest_psn_titles(t).collect()}
    assert lib == {"N1": ("N1", 1, 4)}


def test_retro_epic_gw2_exophase(spark):
    retro = {"Achievements": {"5": {"Title": "T", "Points": "10.0", "TrueRatio": 0, "DateEarned": "not a date"},
                              "6": {"TrueRatio": "12", "DateEarned": "2024-01-01 10:00:00"},
                              "7": {"DateEarned": ""}}}
    epic = {"data": {"PlayerProfile": {"playerProfile": {"achievementsSummaries": {"data": [
        {"sandboxId": "S1", "totalUnlocked": 2, "product": {"name": "E", "slug": "e"},
         "productAchievements": {"totalAchievements": 5}},
        {"sandboxId": "S2", "productAchievements": {"totalAchievements": 0}},
        {"productAchievements": {"totalAchievements": 3}}]}}}}}
    gw2 = [{"id": 1, "done": True}, {"id": 2, "done": False}, {"done": True}]
    games = {"games": [{"master_id": 9, "total_awards": 4, "earned_awards": None,
                        "meta": {"title": None, "endpoint_awards": "https://x.test/game/slug-a/achievements/"}},
                       {"master_id": 8, "total_awards": 4, "meta": {"endpoint_awards": "https://x.test/other"}},
                       {"master_id": 7, "total_awards": 0, "meta": {"endpoint_awards": "https://x.test/game/z/p/"}}]}
    earned = {"list": [{"endpoint": "/award/a-1/", "slug": "a", "timestamp": 1717200000, "icons": {"m": None, "s": "s1"}},
                       {"endpoint": "/award/a-2/", "slug": "a", "timestamp": 0, "icons": {"m": "m2"}},
                       {"endpoint": "", "slug": "b", "timestamp": 5},
                       {"endpoint": "/award/a-1/", "slug": "a", "timestamp": 1717200060},
                       {"endpoint": None, "slug": ""}]}
    t = tables(spark, landed_responses=[
        resp("retroachievements", "game_progress", retro, key="R"), resp("epic", "summaries", epic),
        resp("guildwars2", "account_achievements", gw2), resp("gog", "games", games),
        resp("gog", "earned", earned, key="slug-a")])
    r = {x.platform_ach_id: x for x in landed.ingest_retro(t).collect()}
    assert (r["5"].points, r["5"].rarity_pct, r["5"].unlocked, r["5"].unlocked_at) == (10, None, True, None)
    assert (r["6"].name, r["6"].rarity_pct, r["6"].unlocked_at, r["6"].points) == ("", 12.0, ts("2024-01-01 10:00:00"), 0)
    assert r["7"].unlocked is False
    assert [(x.platform_app_id, x.earned, x.total) for x in landed.ingest_epic(t).collect()] == [("S1", 2, 5)]
    assert sorted((x.platform_ach_id, x.unlocked) for x in landed.ingest_gw2(t).collect()) == [("1", True), ("2", False)]
    g = landed.ingest_exophase_games(t).collect()
    assert [(x.platform_app_id, x.page_type, x.name, x.earned) for x in g] == [("slug-a", "achievements", "", 0)]
    e = {x.award_key: x for x in landed.ingest_exophase_earned(t).collect()}
    assert set(e) == {"a-1", "a-2", "b"}
    assert (e["a-1"].unlocked_at, e["a-1"].icon_url) == (ts("2024-06-01 00:01"), None)
    assert (e["a-2"].unlocked_at, e["a-2"].icon_url) == (None, "m2")


def test_wargaming_counts_and_deletes(spark):
    tanks = {"data": {"500": {"achievements": {"m1": 3, "m2": 0, "m3": {"count": 2}, "m4": {}}}}}
    ships = {"data": {"600": {"battle": {"s1": 2, "s2": 0}, "progress": {"s1": 0, "s2": 0, "s3": 1}}}}
    gone = {"data": {"700": None}}
    t = tables(spark, landed_responses=[resp("wargaming", "account_achievements", tanks, account=1),
                                        resp("wargaming", "account_achievements", ships, account=2),
                                        resp("wargaming", "account_achievements", gone, account=3)])
    rows = {(r.account_id, r.platform_ach_id): (r.platform_app_id, r.unlocked, r.is_delete)
            for r in landed.ingest_wargaming(t).collect()}
    assert rows == {(1, "m1"): ("wot", True, False), (1, "m2"): ("wot", False, False),
                    (1, "m3"): ("wot", True, False), (1, "m4"): ("wot", True, False),
                    (2, "s1"): ("wows", True, False), (2, "s2"): ("wows", False, False),
                    (2, "s3"): ("wows", True, False), (3, None): ("wot", False, True)}


# A made-up award page: one locked award, raw HTML inside a tooltip attribute,
# an entity in a name, and an award without a slug that must be dropped.
AWARD_PAGE = (
    '<html><body><ul>'
    '<li class="award locked" data-award-id="1" data-master="9" data-average="12.5" data-points="">'
    '<img class="award-image" src="/i/1.png"><div class="award-title">'
    '<a href="/award/first-one/" title="<b>First</b> &amp; <i>best</i>">First &amp; best</a></div>'
    '<div class="award-description">Do it.</div></li>'
    '<li class="award" data-award-id="2" data-average="abc" data-points="30">'
    '<img class="award-image" src="/i/2.png"><div class="award-title"><a href="/award/second/">  Second  </a></div>'
    '<div class="award-description"></div></li>'
    '<li class="award" data-award-id="3"><div class="award-title"><a>No link</a></div></li>'
    '</ul></body></html>')


def test_gw2_names_from_detail_payloads(spark):
    progress = [{"id": 1, "done": True}, {"id": 2, "done": False}]
    details = [{"id": 1, "name": "One", "requirement": "", "description": "Do one"},
               {"id": 2, "name": "Two", "requirement": "Need two", "description": "Do two"}]
    t = tables(spark, landed_responses=[resp("guildwars2", "account_achievements", progress),
                                        resp("guildwars2", "achievements", details, account=None)])
    rows = {r.platform_ach_id: r.name for r in landed.ingest_gw2(t).collect()}
    assert rows == {"1": "One", "2": "Two"}
    staged = {r.platform_ach_id: r.description for r in landed.staged_achievements(t).collect()}
    assert staged == {"1": "Do one", "2": "Need two"}


def test_staging_covers_earned_lists_fetch_times_and_catalogue_size(spark):
    earned = {"list": [{"endpoint": "/achievement/first-win/", "timestamp": 1717200000, "icons": {"m": "m.png"}}]}
    titles = {"titles": [{"titleId": "7", "name": "Seven", "achievement": {"currentAchievements": 1,
                                                                           "totalAchievements": 2}}]}
    t = tables(spark, landed_responses=[
        resp("gog", "earned", earned, key="some-game", fetched="2024-06-02"),
        resp("xbox", "titles", titles, account=2, fetched="2024-06-03"),
        resp("guildwars2", "achievements", [1, 2, 3, 4], account=3),
        resp("guildwars2", "account_achievements", [{"id": 1, "done": True}, {"id": 2, "done": False}], account=3)])
    award, = landed.staged_achievements(t).filter("platform = 'gog'").collect()
    assert (award.platform_app_id, award.platform_ach_id, award.name) == ("some-game", "first-win", "First Win")
    assert (award.unlocked, award.fetched_at) == (True, ts("2024-06-02"))
    games = {r.platform: r for r in landed.staged_games(t).collect()}
    assert games["xbox"].fetched_at == ts("2024-06-03")
    assert (games["guildwars2"].earned, games["guildwars2"].total) == (1, 4)


def test_steam_job_writes_rejects(spark, tmp_path):
    frame(spark, "landed_responses", [resp("steam", "schema", "{broken", key="1"), resp("psn", "trophies", "", status=500)]
          ).write.parquet(str(tmp_path / "landed_responses.parquet"))
    assert landed.ingest_steam_job(spark, str(tmp_path)).count() == 0
    root = dataset_root(spark, str(tmp_path), "ingest_steam")
    assert [r.reason for r in spark.read.parquet(root + "/rejects").collect()] == ["unparseable_json"]
