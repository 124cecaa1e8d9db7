"""Enrichment choices, title cleaning, guide links, award merging and export.

Names, URLs and credentials below are made up for the tests.
"""

import json

from questlog.functions.text import name_key, search_title, slug
from questlog.plans import  enrich, guides
from tests.builders import achievement, game, tables, ts


def cand(provider, target, rank, hit_rank=1, **kw):
    row = {"provider": provider, "target_id": target, "rank": rank, "hit_rank": hit_rank}
    row.update(kw)
    return row


def test_title_cleaning_and_keys(spark):
    names = ["Game™ (PS4)", "Game® - Standard Edition", "Game: Deluxe Edition (Xbox Series X|S)",
             "GOTY Remastered - Digital Standard Edition ", "Game (PlayStation 5)", "Game (Switch)", "Don’t Stop!",
             "Игра"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    rows = df.select(search_title(df.name).alias("s"), slug(df.name).alias("g"), name_key(df.name).alias("k")).collect()
    assert [r.s for r in rows] == ["Game", "Game", "Game: Deluxe Edition", "GOTY Remastered", "Game", "Game (Switch)",
                                   "Don’t Stop!", "Игра"]
    assert rows[6].g == "dont-stop" and rows[6].k == "dontstop"
    assert rows[7].g == "" and rows[7].k == ""


def test_cover_platform_rules_and_miss(spark):
    t = tables(spark, platform_games=[game(1, "xbox"), game(2, "steam"), game(3, "psn"), game(4, "xbox"),
                                      game(5, "psn", total=0)],
               lookup_candidates=[cand("cover", 1, 1, candidate_id=11, platform_ids=[6], url="//a/t_thumb/x.jpg"),
                                  cand("cover", 1, 2, candidate_id=12, platform_ids=[49], url="//a/t_thumb/y.jpg"),
                                  cand("cover", 2, 1, candidate_id=21, platform_ids=None, url="//b.jpg"),
                                  cand("cover", 3, 1, candidate_id=31, platform_ids=None, url=""),
                                  cand("cover", 3, 2, candidate_id=32, platform_ids=None, url="//c.jpg")])
    got = {r.platform_game_id: (r.igdb_id, r.cover_url) for r in enrich.enrich_covers(t).collect()}
    assert got == {1: (12, "https://a/t_cover_big_2x/y.jpg"), 2: (-1, None), 3: (32, "https://c.jpg"), 4: (-1, None)}


def test_backdrop_preference_order(spark):
    def bd(target, rank, kind, style, dims, url, hit=1):
        return cand("backdrop", target, rank, hit, kind=kind, style=style, dimensions=dims, url=url)
    t = tables(spark, platform_games=[game(i) for i in range(1, 5)],
               lookup_candidates=[bd(1, 2, "grid", "no_logo", "460x215", "g1"), bd(1, 5, "hero", "x", "1x1", "h1"),
                                  bd(2, 1, "grid", "alternate", "460x215", "any"),
                                  bd(2, 3, "grid", "no_logo", "920x430", "nl920"),
                                  bd(3, 1, "hero", None, None, "otherhit", hit=2), bd(3, 1, "grid", "x", "1x1", "bad")])
    got = {r.platform_game_id: r.sgdb_cover_url for r in enrich.enrich_backdrops(t).collect()}
    assert got == {1: "h1", 2: "nl920", 3: "", 4: ""}


def test_time_to_beat_best_similarity(spark):
    t = tables(spark, platform_games=[game(1), game(2), game(3)],
               lookup_candidates=[cand("time", 1, 1, similarity=0.5, main_story=10.0),
                                  cand("time", 1, 2, similarity=0.9, main_story=0.0, main_extra=5.0, completionist=-1.0),
                                  cand("time", 2, 1, similarity=None, main_story=3.0)])
    got = {r.platform_game_id: (r.hltb_main, r.hltb_extra, r.hltb_complete) for r in enrich.enrich_time_to_beat(t).collect()}
    assert got == {1: (-1.0, 5.0, None), 2: (3.0, None, None), 3: (-1.0, None, None)}


def test_enrich_catalog_keeps_misses_and_skips_games_without_achievements(spark):
    t = tables(spark, platform_games=[game(1, igdb_id=-1, sgdb_cover_url="", hltb_main=-1.0),
                                      game(2, total=0), game(3, "psn")],
               lookup_candidates=[cand("cover", 1, 1, candidate_id=9, url="//x"),
                                  cand("cover", 3, 1, candidate_id=8, url="//y")])
    got = {r.id: (r.igdb_id, r.sgdb_cover_url, r.hltb_main) for r in enrich.enrich_catalog(t).collect()}
    assert got == {1: (-1, "", -1.0), 2: (None, None, None), 3: (8, "", -1.0)}


def test_guide_due_batch_and_permalinks(spark):
    t = tables(spark,
               platform_games=[game(1, guide_links_fetched_at=ts("2024-12-20")), game(2, "xbox"), game(3, "psn")],
               achievements=[achievement(i, 1, guide_url="u", created_seq=100 - i) for i in range(1, 3)]
               + [achievement(10 + i, 3, created_seq=i) for i in range(10)]
               + [{"id": 30, "platform_game_id": 3, "platform_ach_id": "n", "name": None, "created_seq": -1}],
               lookup_candidates=[cand("guide", 11, 1, url="https://site.test/forum/1"),
                                  cand("guide", 11, 2, url="https://site.test/a123/win-it-achievement"),
                                  cand("guide", 12, 4, url="https://site.test/a1/late-achievement"),
                                  cand("guide", 12, 1, url="https://site.test/a/x-achievement")])
    due = {r.platform_game_id: (r.page_due, r.search_due) for r in guides.guide_refresh_due(t, as_of="2025-01-01").collect()}
    assert due == {2: (True, False), 3: (False, True)}
    batch = guides.guide_lookup_batch(t).collect()
    assert [r.achievement_id for r in sorted(batch, key=lambda r: r.batch_pos)] == list(range(10, 18))
    picks = {r.achievement_id: r.guide_url for r in guides.pick_guide_permalinks(t).collect()}
    assert picks == {11: "https://site.test/a123/win-it-achievement", 12: None}


def page(platform, key, body, status=200, fetched="2024-06-01"):
    return {"platform": platform, "account_id": None, "endpoint": "guide_page", "request_key": key, "page": 1,
            "status": status, "fetched_at": ts(fetched), "body": body}


def test_guide_page_links_attach_by_name_key(spark):
    body = ('<a href="/a1/win-it-achievement">Win It</a><a href="/forum/2">x</a>'
            '<a href="/a2/win-it-achievement">dup</a><a href=\'/a3/lose-it-achievement\'>Lose</a>')
    t = tables(spark, landed_responses=[page("steam", "1", body), page("steam", "1", "<a href='/a9/late-achievement'>",
                                                                       fetched="2024-07-01")],
               platform_games=[game(1)],
               achievements=[achievement(5, 1, name="Win it!"), achievement(6, 1, name="Other", guide_url="keep")])
    links = {r.name_key: r.url for r in guides.extract_guide_links(t).collect()}
    assert links == {"winit": "/a1/win-it-achievement", "loseit": "/a3/lose-it-achievement", "late": "/a9/late-achievement"}
    got = {r.achievement_id: (r.guide_url, r.links_found) for r in guides.attach_guide_links(t).collect()}
    assert got == {5: ("/a1/win-it-achievement", 3), 6: ("keep", 3)}


def test_secret_awards_sharing_a_slug_stay_apart(spark):
    earned = {"list": [{"endpoint": "/award/secret-1/", "slug": "secret", "timestamp": 1},
                       {"endpoint": "/award/secret-2/", "slug": "secret", "timestamp": 2}]}
    t = tables(spark, landed_responses=[{"platform": "gog", "account_id": 1, "endpoint": "earned", "request_key": "g",
                                         "page": 1, "status": 200, "fetched_at": ts("2024-01-01"),
                                         "body": json.dumps(earned)}])
    from questlog.sources.landed import ingest_exophase_earned
    assert sorted(r.award_key for r in ingest_exophase_earned(t).collect()) == ["secret-1", "secret-2"]
