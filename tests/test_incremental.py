"""Sync rounds from streamed landed responses: merge, announce, resume.

Payloads, ids and names are made up for the test.
"""

import json
import os

from questlog.sources.store import TableStore
from questlog.streaming.common import stream_root
from questlog.streaming.incremental import incremental_sync_job
from tests.builders import account, frame, ts, user


def landed(endpoint, body, fetched, key=None):
    return {"platform": "steam", "account_id": 10, "endpoint": endpoint, "request_key": key, "page": 1,
            "status": 200, "fetched_at": ts(fetched), "body": json.dumps(body)}


def round_rows(fetched, achieved, unlocktime):
    owned = {"response": {"games": [{"appid": 5, "name": "Five", "playtime_forever": 3}]}}
    player = {"playerstats": {"success": True, "achievements": [
        {"apiname": "A", "achieved": achieved, "unlocktime": unlocktime}, {"apiname": "B", "achieved": 0}]}}
    return [landed("owned_games", owned, fetched), landed("player_achievements", player, fetched, "5")]


def empty_model(spark, folder):
    frame(spark, "users", [user(1)]).write.parquet(os.path.join(folder, "users.parquet"))
    frame(spark, "linked_accounts", [account(10, 1, last_synced_at=ts("2024-01-01"))]).write.parquet(
        os.path.join(folder, "linked_accounts.parquet"))
    for name in ("platform_games", "achievements", "user_games", "user_achievements", "sync_runs", "unlock_events"):
        frame(spark, name, []).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_first_seen_achievement_is_announced(spark, tmp_path):
    folder = str(tmp_path)
    empty_model(spark, folder)
    frame(spark, "landed_responses", round_rows("2024-03-01", 1, 1709000000)).write.parquet(
        os.path.join(folder, "landed_responses.parquet"))
    row, = incremental_sync_job(spark, folder).collect()
    assert (row.newly_unlocked, row.announced) == (1, 1)


def test_two_rounds_merge_announce_and_resume(spark, tmp_path):
    folder = str(tmp_path)
    empty_model(spark, folder)
    path = os.path.join(folder, "landed_responses.parquet")
    frame(spark, "landed_responses", round_rows("2024-02-01", 0, 0)).coalesce(1).write.parquet(path)
    first = incremental_sync_job(spark, folder)
    assert [(r.round, r.games_staged, r.achievements_staged, r.unlocked_after, r.status)
            for r in first.collect()] == [(0, 1, 2, 0, "ok")]
    frame(spark, "landed_responses", round_rows("2024-03-01", 1, 1709000000)).coalesce(1).write.mode(
        "append").parquet(path)
    reports = {r.round: r for r in incremental_sync_job(spark, folder).collect()}
    assert (reports[1].newly_unlocked, reports[1].unlocked_after, reports[1].announced) == (1, 1, 1)
    store = TableStore(spark, stream_root(spark, folder, "incremental_sync") + "/model")
    latest = store.committed_versions()[-1]
    assert store.read("user_achievements", latest).filter("unlocked").count() == 1
    assert store.read("unlock_events", latest).count() == 1
    cursor = store.read("linked_accounts", latest).collect()[0].last_synced_at
    assert cursor == ts("2024-03-01")
    assert incremental_sync_job(spark, folder).count() == 2
