"""Streaming jobs equal their batch rule in any batch split and survive restarts."""

import os

import pytest
from pyspark.sql import functions as F

from questlog.sources.model import SCHEMAS
from questlog.streaming import announcements, feeds, unlock_state
from questlog.streaming.common import BucketedUpsertSink, stream_root
from tests.builders import account, frame, ts


def write_parts(spark, folder, name, parts):
    path = os.path.join(folder, f"{name}.parquet")
    for rows in parts:
        frame(spark, name, rows).coalesce(1).write.mode("append").parquet(path)
    return path


def stg(acc, ach, fetched, unlocked=True, at=None):
    return {"account_id": acc, "platform": "steam", "platform_app_id": "1", "platform_ach_id": ach,
            "unlocked": unlocked, "unlocked_at": ts(at) if at else None, "fetched_at": ts(fetched)}


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_unlock_state_any_split_late_rows_and_restart(spark, tmp_path):
    parts = [[stg(1, "A", "2024-01-02", False), stg(1, "B", "2024-01-01", True, "2023-12-31")],
             [stg(1, "A", "2024-01-01", True, "2023-12-30"), stg(1, "B", "2024-01-01", True, "2023-12-31")],
             [stg(1, "B", "2024-01-01", True, None), stg(1, "C", "2024-01-03", True, "2024-01-03"),
              stg(1, "a", "2024-01-05", True, "2024-01-05")]]
    folder = str(tmp_path)
    write_parts(spark, folder, "stg_achievements", parts)
    batch = unlock_state.latest_state(spark.read.schema(SCHEMAS["stg_achievements"])
                                      .parquet(os.path.join(folder, "stg_achievements.parquet")))
    streamed = unlock_state.stream_unlock_state_job(spark, folder, files_per_batch=1)
    assert rows_of(streamed) == rows_of(batch)
    got = {r.platform_ach_id: (r.unlocked, r.unlocked_at) for r in streamed.collect()}
    assert got["A"] == (False, None) and got["B"] == (True, ts("2023-12-31")) and "a" in got
    again = unlock_state.stream_unlock_state_job(spark, folder, files_per_batch=1)
    assert rows_of(again) == rows_of(batch)
    write_parts(spark, folder, "stg_achievements", [[stg(1, "A", "2024-02-01", True, "2024-02-01")]])
    after = {r.platform_ach_id: r.unlocked for r in unlock_state.stream_unlock_state_job(spark, folder).collect()}
    assert after["A"] is True


def event(seq, user, at, ach="x", points=10):
    return {"seq": seq, "user_id": user, "unlocked_at": ts(at), "game_name": "G", "platform": "steam",
            "platform_game_id": 1, "achievement_name": ach, "icon_url": None, "points": points}


def test_live_counts_ignore_replays_and_update_late_days(spark, tmp_path):
    parts = [[event(1, 1, "2024-01-01 10:00", "a"), event(2, 1, "2024-01-02 10:00", "b")],
             [event(3, 1, "2024-01-01 10:00", "a"), event(4, 1, "2024-01-01 11:00", "c", None)],
             [event(5, 2, "2023-12-31 23:59", "d", 5)]]
    folder = str(tmp_path)
    write_parts(spark, folder, "unlock_events", parts)
    got = {(r.user_id, str(r.day)): (r.unlocks, r.points)
           for r in feeds.live_activity_counts_job(spark, folder, files_per_batch=1).collect()}
    assert got == {(1, "2024-01-01"): (2, 10), (1, "2024-01-02"): (1, 10), (2, "2023-12-31"): (1, 5)}


def test_event_feed_restart_emits_nothing_twice(spark, tmp_path):
    folder = str(tmp_path)
    write_parts(spark, folder, "unlock_events", [[event(i, 1 + i % 2, f"2024-01-{i:02d}") for i in range(1, 21)]])
    first = feeds.recent_unlocks_job(spark, folder)
    second = feeds.recent_unlocks_job(spark, folder, since="2024-01-10")
    table = spark.read.parquet(stream_root(spark, folder, "unlock_events") + "/table")
    assert table.count() == 20
    assert first.count() == 20 and first.filter(F.col("recency") == 1).count() == 2
    assert second.count() == 10
    assert [r.seq for r in first.filter("user_id = 1").orderBy("recency").collect()] == list(range(20, 0, -2))


def test_family_feed_checks_visibility_at_read_time(spark, tmp_path):
    folder = str(tmp_path)
    write_parts(spark, folder, "unlock_events", [[event(i, 1 + i % 3, f"2024-01-{i:02d}") for i in range(1, 10)]])
    users = [{"id": 1, "username": "u1", "share_stats": False}, {"id": 2, "username": "u2", "share_stats": True},
             {"id": 3, "username": "u3", "share_stats": False}]
    frame(spark, "users", users).write.parquet(os.path.join(folder, "users.parquet"))
    rows = feeds.family_activity_job(spark, folder, requester=1)
    assert {r.user_id for r in rows.collect()} == {1, 2}
    assert [(r.seq, r.is_you) for r in rows.orderBy("recency").collect()][:2] == [(9, True), (7, False)]


def test_replaced_files_start_afresh_and_new_ones_continue(spark, tmp_path):
    folder = str(tmp_path)
    path = write_parts(spark, folder, "unlock_events", [[event(i, 1, f"2024-01-{i:02d}", f"a{i}") for i in range(1, 9)]])
    staged = write_parts(spark, folder, "stg_achievements", [[stg(1, "A", "2024-01-02"), stg(1, "B", "2024-01-02")]])

    def results():
        return (sorted(r.seq for r in feeds.recent_unlocks_job(spark, folder).collect()),
                sum(r.unlocks for r in feeds.live_activity_counts_job(spark, folder).collect()),
                sorted(r.platform_ach_id for r in unlock_state.stream_unlock_state_job(spark, folder).collect()))
    assert results() == ([*range(1, 9)], 8, ["A", "B"])
    frame(spark, "unlock_events", [event(i, 1, f"2024-02-{i:02d}", f"b{i}") for i in range(1, 4)]).write.mode("overwrite").parquet(path)
    frame(spark, "stg_achievements", [stg(1, "C", "2023-01-01")]).write.mode("overwrite").parquet(staged)
    assert results() == ([1, 2, 3], 3, ["C"])
    write_parts(spark, folder, "unlock_events", [[event(4, 1, "2024-02-01", "new")]])
    assert results() == ([1, 2, 3, 4], 4, ["C"])


def test_a_batch_stopped_while_writing_loses_no_row(spark, tmp_path, monkeypatch):
    def batch(*rows):
        return spark.createDataFrame(rows, "k long, v long")
    sink = BucketedUpsertSink(spark, str(tmp_path / "table"), ["k"], 3)
    sink(batch(*((k, 0) for k in range(20))), 0)
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            sink(spark.range(1).selectExpr("id as k", "7L as v"), 1)
    assert rows_of(sink.read()) == [(k, 0) for k in range(20)]
    for _ in range(2):  # the batch is replayed, twice
        sink(batch((0, 7), (50, 7)), 1)
        assert rows_of(sink.read()) == [(0, 7), *((k, 0) for k in range(1, 20)), (50, 7)]


@pytest.mark.parametrize("sizes", [[7], [1] * 7, [3, 4]])
def test_any_split_announces_the_same_unlocks_once(spark, tmp_path, sizes):
    rows = [stg(1, "A", "2024-01-05", True, "2024-01-04"), stg(1, "B", "2024-01-05", True, "2024-01-01"), stg(1, "C", "2024-01-05", False),
            stg(1, "A", "2024-01-06", False), stg(1, "C", "2024-01-06", True, "2024-01-06"), stg(2, "A", "2024-01-06", True, "2024-01-05"),
            stg(1, "A", "2024-01-05", True, "2024-01-04")]
    folder = str(tmp_path)
    frame(spark, "linked_accounts", [account(1, 7, last_synced_at=ts("2024-01-01")), account(2, 8)]).write.parquet(f"{folder}/linked_accounts.parquet")
    for size in sizes:
        part, rows = rows[:size], rows[size:]
        write_parts(spark, folder, "stg_achievements", [part])
        announced = announcements.stream_new_unlocks_job(spark, folder)  # each run is a restart
    assert sorted((r.user_id, r.platform_ach_id, r.unlocked_at) for r in announced.collect()) == [
        (7, "A", ts("2024-01-04")), (7, "C", ts("2024-01-06"))]
    assert rows_of(announcements.stream_new_unlocks_job(spark, folder)) == rows_of(announced)
