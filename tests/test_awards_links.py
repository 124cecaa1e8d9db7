"""Award reconciliation and audit, guide and store links, icon backfill.

Pages, lists, names and URLs are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from questlog.plans import enrich, matching
from tests.builders import achievement, game, tables, ts


def landed(platform, endpoint, key, body, account=1, fetched="2024-06-01"):
    return {"platform": platform, "account_id": account, "endpoint": endpoint, "request_key": key, "page": 1,
            "status": 200, "fetched_at": ts(fetched), "body": body if isinstance(body, str) else json.dumps(body)}


def award_li(award_id, name, slug, locked=True, icon=None):
    cls = "award locked" if locked else "award"
    return (f'<li class="{cls}" data-award-id="{award_id}" data-average="5.0" data-points="10">'
            f'<img class="award-image" src="{icon or "/p/" + slug + ".png"}">'
            f'<div class="award-title"><a href="/award/{slug}/">{name}</a></div>'
            f'<div class="award-description">d</div></li>')


PAGE = "<ul>" + award_li(1, "Don't Stop", "dont-stop-1") + award_li(2, "DONT STOP", "dont-stop-2") + \
       award_li(3, "Open Door", "open-door-3", locked=False) + award_li(4, "Secret", "secret-4") + "</ul>"
EARNED = {"list": [{"endpoint": "/award/dont-stop-2/", "slug": "dont-stop", "timestamp": 1717300000,
                    "icons": {"m": "earned-m.png"}},
                   {"endpoint": "/award/dont-stop-1/", "slug": "dont-stop", "timestamp": 1717200000},
                   {"endpoint": "/award/bonus-round-9/", "slug": "bonus-round", "timestamp": 1717100000}]}


def test_link_table_guesses_and_store_links(spark):
    t = tables(spark, platform_games=[
        game(1, "steam", name="Borderlands GOTY Enhanced", platform_app_id="729040"),
        game(2, "xbox", name="Halo™: Combat Evolved"), game(3, "psn", name="Pokémon Café"),
        game(4, "epic", name="E", store_id="fortnite"), game(5, "epic", name="F"),
        game(6, "steam", name="Known", guide_url="https://guide.test/known")])
    rows = {r.platform_game_id: r for r in enrich.build_link_table(t).collect()}
    assert rows[1].guessed_guide_url.endswith("/game/Borderlands-Game-of-the-Year-Enhanced/achievements")
    assert rows[1].store_url == "https://store.steampowered.com/app/729040"
    assert rows[2].guessed_guide_url == "https://www.trueachievements.com/game/Halo-Combat-Evolved/achievements"
    assert rows[3].guessed_guide_url is None and rows[3].best_guide_url.startswith("https://www.google.com/search?q=")
    assert "psnprofiles.com" in rows[3].search_url
    assert rows[4].store_url == "https://store.epicgames.com/p/fortnite"
    assert rows[5].store_url == "https://store.epicgames.com/"
    assert rows[6].best_guide_url == "https://guide.test/known"


def test_backfill_uses_aliases_and_award_slugs(spark):
    t = tables(spark, platform_games=[game(1, "xbox", name="PGR 4"), game(2, "xbox", name="Other")],
               achievements=[achievement(10, 1, name="Fast Lap!", icon_url=None),
                             achievement(11, 1, name="Has Icon", icon_url="x.png"),
                             achievement(12, 2, name="Fast Lap", icon_url=None)])
    ext_games = spark.createDataFrame([("Project Gotham Racing 4", 7), ("Project Gotham Racing 4", 8)],
                                      "title string, external_game_id long")
    icons = spark.createDataFrame([(8, "fast-lap", "i8.png"), (7, "fast-lap", "i7.png"), (8, "has-icon", "h.png")],
                                  "external_game_id long, award_slug string, icon_url string")
    got = {r.achievement_id: r.icon_url for r in matching.backfill_icons(t, ext_games, icons).collect()}
    assert got == {10: "i8.png"}
    cov = {r.name: (r.missing_icons, r.alias, r.external_match, r.is_360) for r in matching.icon_coverage(
        t, ext_games, spark.createDataFrame([("other",)], "name string")).collect()}
    assert cov == {"PGR 4": (1, "project-gotham-racing-4", True, False), "Other": (1, None, False, True)}


def test_external_catalogue_comes_from_landed_xbox_lists(spark):
    def landed(platform, endpoint, body, key=None):
        return {"platform": platform, "endpoint": endpoint, "request_key": key, "page": 1, "status": 200, "body": body}
    t = tables(spark, platform_games=[game(1, "xbox", name="Lunar Spire")],
               achievements=[achievement(10, 1, name="Fast Lap", icon_url=None),
                             achievement(11, 1, name="Slow Lap", icon_url=None)],
               landed_details=[
                   landed("xbox", "games", '{"games": [{"master_id": 7, "meta": {"title": "LUNAR SPIRE\u00ae"}}]}'),
                   landed("xbox", "earned", '{"list": [{"slug": "fast-lap", "icons": {"m": null, "s": "s.png"}}]}', "7"),
                   landed("xbox", "earned", '{"list": [{"slug": "slow-', "7")],
               landed_responses=[landed("ea", "games", '{"games": [{"master_id": 9, "meta": {"title": "Lunar Spire"}}]}')])
    games, icons = matching.exophase_catalogue(t)
    assert [tuple(r) for r in matching.backfill_icons(t, games, icons).collect()] == [(10, "s.png")]
