"""Deletes, guide link clearing, pinned covers and sync status views."""

from questlog.plans import connect, enrich
from tests.builders import account, achievement, game, tables, ts


def test_clear_guide_links_and_pin_covers(spark):
    t = tables(spark, platform_games=[game(1, guide_url="g", guide_links_fetched_at=ts("2024-01-01")),
                                      game(2, guide_url="h", sgdb_cover_url="")],
               achievements=[achievement(5, 1, guide_url="a"), achievement(6, 2, guide_url="b")])
    games, ach = enrich.clear_guide_links(t, spark.createDataFrame([(1,)], "id long"))
    assert {r.id: (r.guide_url, r.guide_links_fetched_at) for r in games.collect()} == {1: (None, None), 2: ("h", None)}
    assert {r.id: r.guide_url for r in ach.collect()} == {5: None, 6: "b"}
    pinned = enrich.pin_covers(t, spark.createDataFrame([(2, "pin.png")], "platform_game_id long, url string"))
    assert {r.id: r.sgdb_cover_url for r in pinned.collect()} == {1: None, 2: "pin.png"}


REQUEST = ("request_id long, user_id long, platform string, external_id string, display_name string, "
           "credentials map<string,string>")


def test_rejected_connect_request_changes_nothing(spark):
    # Made-up credentials for the test.
    t = tables(spark, linked_accounts=[account(4, 1, "psn")])
    requests = spark.createDataFrame([
        (1, 7, "steam", "a", "A", {"api_key": "K"}), (2, 7, "steam", "b", "B", {}),
        (3, 7, "wargaming", "w", "W", {"app_id": "K"}), (4, 7, "gog", "g", "G", {})], REQUEST)
    rows = {r.external_id: r for r in connect.merge_accounts(t.linked_accounts, requests).collect()}
    assert {k: r.outcome for k, r in rows.items()} == {"ext4": "kept", "a": "connected", "g": "connected"}
    assert rows["a"].created_seq > 4 and rows["g"].created_seq > 4 and rows["a"].created_seq != rows["g"].created_seq
