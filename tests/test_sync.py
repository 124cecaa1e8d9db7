"""Merges of staged sync rounds: conflict rules, reverts, late rows and replays."""

from decimal import Decimal

from pyspark.sql import functions as F

from questlog.functions.numbers import stored_completion_pct
from questlog.plans import sync
from questlog.sources.model import SCHEMAS
from questlog.sources.store import TableStore
from questlog.streaming.feeds import recent_unlocks_job
from tests.builders import account, achievement, frame, game, library, tables, ts, unlock


def stg_game(acc, app, fetched, platform="steam", name=None, earned=0, total=10, is_delete=False, **kw):
    row = {"account_id": acc, "platform": platform, "platform_app_id": str(app), "name": name or f"G{app}",
           "earned": earned, "total": total, "is_delete": is_delete, "fetched_at": ts(fetched)}
    row.update(kw)
    return row


def stg_ach(acc, app, ach, fetched, unlocked=True, at=None, platform="steam", **kw):
    row = {"account_id": acc, "platform": platform, "platform_app_id": str(app), "platform_ach_id": ach,
           "unlocked": unlocked, "unlocked_at": ts(at) if at else None, "fetched_at": ts(fetched)}
    row.update(kw)
    return row


def test_merge_games_rules(spark):
    t = tables(spark,
               platform_games=[game(1, name="Old", total=5, store_id=None, igdb_id=7, icon_url="old.png")],
               stg_games=[stg_game(10, 1, "2024-01-02", name="New", total=8, store_id="S2", icon_url=None),
                          stg_game(11, 1, "2024-01-01", name="Older", total=6, store_id="S1"),
                          stg_game(10, 2, "2024-01-01", name="  "),
                          stg_game(10, 3, "2024-01-03", name="Fresh", xbox_pfn="P"),
                          stg_game(10, 4, "2024-01-03", name="Gone", is_delete=True)])
    rows = {r.platform_app_id: r for r in sync.merge_games(t).collect()}
    assert set(rows) == {"1", "3"}
    old = rows["1"]
    assert (old.name, old.total_achievements, old.icon_url, old.store_id, old.igdb_id) == ("New", 8, None, "S1", 7)
    assert rows["3"].xbox_pfn == "P" and rows["3"].igdb_id is None and rows["3"].id is not None


def test_merge_user_games_latest_wins_and_deletes(spark):
    t = tables(spark,
               platform_games=[game(1), game(2), game(3)],
               user_games=[library(10, 1, 1, 10), library(10, 2, 2, 10), library(10, 3, 3, 10)],
               stg_games=[stg_game(10, 1, "2024-01-02", earned=1, total=16, playtime_minutes=None),
                          stg_game(10, 1, "2024-01-01", earned=9, total=16),
                          stg_game(10, 2, "2024-01-05", is_delete=True),
                          stg_game(10, 9, "2024-01-05", earned=1)])
    rows = {r.platform_game_id: r for r in sync.merge_user_games(t).collect()}
    assert set(rows) == {1, 3}
    assert (rows[1].earned_achievements, rows[1].completion_pct, rows[1].playtime_minutes) == (1, Decimal("6.2"), None)
    assert rows[3].earned_achievements == 3


def test_merge_unlocks_revert_late_rows_and_replay(spark):
    base = dict(platform_games=[game(1)], achievements=[achievement(100, 1, platform_ach_id="A"),
                                                        achievement(101, 1, platform_ach_id="B")],
                user_achievements=[unlock(10, 100, "2024-01-01")])
    staged = [stg_ach(10, 1, "A", "2024-02-01", unlocked=False),
              stg_ach(10, 1, "A", "2024-01-15", unlocked=True, at="2024-01-10"),
              stg_ach(10, 1, "B", "2024-02-01", unlocked=True, at="2024-01-20"),
              stg_ach(10, 1, "B", "2024-02-01", unlocked=True, at="2024-01-20"),
              stg_ach(10, 1, "ZZ", "2024-02-01")]
    t = tables(spark, stg_achievements=staged, **base)
    nxt = {r.achievement_id: (r.unlocked, r.unlocked_at) for r in sync.merge_unlocks(t).collect()}
    assert nxt == {100: (False, None), 101: (True, ts("2024-01-20"))}
    replay = tables(spark, stg_achievements=staged, platform_games=base["platform_games"],
                    achievements=base["achievements"],
                    user_achievements=[{"linked_account_id": 10, "achievement_id": k, "unlocked": v[0],
                                        "unlocked_at": v[1]} for k, v in nxt.items()])
    again = {r.achievement_id: (r.unlocked, r.unlocked_at) for r in sync.merge_unlocks(replay).collect()}
    assert again == nxt


def test_merge_achievements_overwrites_with_null_and_keeps_guide(spark):
    t = tables(spark, platform_games=[game(1)],
               achievements=[achievement(100, 1, platform_ach_id="A", description="d", guide_url="g")],
               stg_achievements=[stg_ach(10, 1, "A", "2024-01-01", name="N", description=None),
                                 stg_ach(11, 1, "A", "2024-01-01", name="M", description="x"),
                                 stg_ach(10, 1, "NEW", "2024-01-01", name="New")])
    rows = {r.platform_ach_id: r for r in sync.merge_achievements(t).collect()}
    assert (rows["A"].name, rows["A"].description, rows["A"].guide_url, rows["A"].id) == ("M", "x", "g", 100)
    assert rows["NEW"].guide_url is None and rows["NEW"].id is not None


def test_new_unlocks_after_cursor_only(spark):
    t = tables(spark,
               linked_accounts=[account(10, 1, last_synced_at=ts("2024-06-01 12:00")), account(11, 2)],
               platform_games=[game(1)],
               achievements=[achievement(i, 1, platform_ach_id=f"A{i}") for i in range(1, 5)],
               user_achievements=[unlock(10, 1, "2024-05-30"), unlock(10, 2, "2024-06-01 12:00"),
                                  unlock(10, 3, "2024-06-01 11:55"), unlock(11, 4, "2024-06-02")],
               stg_achievements=[stg_ach(10, 1, "A4", "2024-06-02", at="2024-06-01 12:01"),
                                 stg_ach(10, 1, "A3", "2024-06-02", at="2024-06-02 08:00")])
    rows = [(r.achievement_id, r.announce_order) for r in sync.new_unlocks(t).orderBy("announce_order").collect()]
    assert rows == [(4, 1), (3, 2)]


def test_changed_games_skip_rules(spark):
    t = tables(spark,
               platform_games=[game(1), game(2, "guildwars2"), game(3, "psn"), game(4, "xbox")],
               achievements=[achievement(i, g) for i, g in [(1, 1), (2, 2), (3, 3), (4, 3), (5, 4)]],
               user_games=[library(10, 1, 1, 10), library(10, 2, 1, 10), library(10, 3, 2, 2)],
               stg_games=[stg_game(10, 1, "2024-01-01", earned=1), stg_game(10, 2, "2024-01-01", "guildwars2", earned=1),
                          stg_game(10, 3, "2024-01-01", "psn", earned=2, total=2),
                          stg_game(10, 4, "2024-01-01", "xbox", earned=0, total=5),
                          stg_game(10, 1, "2023-01-01", earned=5), stg_game(11, 1, "2024-01-01", earned=1)])
    rows = {(r.account_id, r.platform_app_id) for r in sync.changed_games(t).collect()}
    assert rows == {(11, "1")}


def test_sync_outcomes(spark):
    long = "x" * 600
    t = tables(spark,
               linked_accounts=[account(1, 1, last_synced_at=ts("2024-01-05")), account(2, 1), account(3, 1)],
               sync_runs=[{"id": 1, "linked_account_id": 1, "status": "ok", "started_at": ts("2024-01-01"),
                           "finished_at": ts("2024-01-02")},
                          {"id": 2, "linked_account_id": 1, "status": "error", "started_at": ts("2024-01-03"),
                           "detail": long},
                          {"id": 3, "linked_account_id": 2, "status": "running", "started_at": ts("2024-01-03")},
                          {"id": 4, "linked_account_id": None, "status": "ok"}])
    rows = {r.id: r for r in sync.apply_sync_outcomes(t).collect()}
    assert (rows[1].status, len(rows[1].last_error), rows[1].last_synced_at) == ("error", 500, ts("2024-01-05"))
    assert rows[2].status == "connected" and rows[2].last_synced_at is None


def test_announcement_events_continue_the_feed(spark):
    t = tables(spark,
               linked_accounts=[account(10, 1, last_synced_at=ts("2024-06-01")), account(11, 2, last_synced_at=ts("2024-06-01"))],
               platform_games=[game(1, name="G")],
               achievements=[achievement(i, 1, platform_ach_id=f"A{i}", points=i) for i in range(1, 4)],
               unlock_events=[{"seq": 41, "user_id": 1, "unlocked_at": ts("2024-01-01"), "game_name": "G",
                               "platform": "steam", "platform_game_id": 1}],
               stg_achievements=[stg_ach(11, 1, "A3", "2024-06-03", at="2024-06-02"),
                                 stg_ach(10, 1, "A2", "2024-06-03", at="2024-06-03"),
                                 stg_ach(10, 1, "A1", "2024-06-03", at="2024-06-02")])
    events = sync.announcement_events(t, sync.new_unlocks(t)).orderBy("seq").collect()
    assert [(e.seq, e.user_id, e.achievement_name) for e in events] == [(42, 1, "Ach 1"), (43, 1, "Ach 2"), (44, 2, "Ach 3")]


def test_stored_percent_rounds_the_double(spark):
    pairs = [(3, 2000), (1, 400), (3, 400), (1, 80), (1, 3), (0, 5), (5, 5), (2, 0), (7, 2000), (1999, 2000), (9, 6000)]
    rows = spark.createDataFrame(pairs, "earned int, total int")
    for row in rows.select("*", stored_completion_pct(F.col("earned"), F.col("total")).alias("pct")).collect():
        assert float(row.pct) == (round(row.earned / row.total * 100, 1) if row.total else 0), row


def test_announcements_never_share_a_sequence_number(spark, tmp_path):
    folder = str(tmp_path)
    rows = {"linked_accounts": [account(10, 1, last_synced_at=ts("2024-01-01"))], "platform_games": [game(5)],
            "achievements": [achievement(1, 5), achievement(2, 5)], "user_achievements": [unlock(10, 1, "2024-02-01")]}
    for name in SCHEMAS:
        frame(spark, name, rows.get(name, [])).write.parquet(f"{folder}/{name}.parquet")
    assert sync.new_unlocks_job(spark, folder).count() == sync.new_unlocks_job(spark, folder).count() == 1
    frame(spark, "user_achievements", [unlock(10, 2, "2024-03-01")]).write.mode("overwrite").parquet(
        f"{folder}/user_achievements.parquet")
    assert sync.new_unlocks_job(spark, folder).count() == 1
    assert sorted(r.seq for r in sync.announced_events(spark, folder).collect()) == [1, 2]
    assert recent_unlocks_job(spark, folder, with_announced=True).count() == 2


def test_older_definitions_are_dropped_before_winners_are_sorted(spark, monkeypatch):
    given, pick = [], sync.pick_max

    def seen(rows, *rest):
        given.append(rows.count())
        return pick(rows, *rest)
    monkeypatch.setattr(sync, "pick_max", seen)
    days = [f"2024-{month:02}-{day:02}" for month in range(1, 13) for day in range(1, 29)]
    t = tables(spark, platform_games=[game(1)], achievements=[],
               stg_achievements=[stg_ach(10, 1, ach, day, name=day) for ach in ("a", "b") for day in days])
    assert {(r.platform_ach_id, r.name) for r in sync.merge_achievements(t).collect()} == {("a", days[-1]), ("b", days[-1])}
    assert len(given) == 1 and given[0] < len(days) / 2


def test_a_round_reads_the_catalogues_that_it_wrote(spark, tmp_path):
    t = tables(spark, platform_games=[game(1)], achievements=[], linked_accounts=[account(10, 1)], user_games=[],
               user_achievements=[], stg_games=[stg_game(10, 1, "2024-01-01")],
               stg_achievements=[stg_ach(10, 1, "a", "2024-01-01", at="2024-01-01")])
    store = TableStore(spark, str(tmp_path))
    report, written = sync.staged_round_report(t, store, "1")
    assert not store.is_committed("1")
    assert all(name in written["achievements"].inputFiles()[0] for name in (str(tmp_path), "achievements"))
    assert [(r.achievements_staged, r.newly_unlocked) for r in report.collect()] == [(1, 1)]
    assert written["user_achievements"].count() == 1
