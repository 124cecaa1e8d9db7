"""A staged round reads and writes only the partitions that its keys fall in."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from questlog.plans import sync
from questlog.sources import partitioned
from questlog.sources.model import SCHEMAS
from tests.builders import achievement, frame, game, library, ts, unlock

KEY = ["linked_account_id", "achievement_id"]
SCHEMA = SCHEMAS["user_achievements"]


def changes(spark, rows):
    """``(account, achievement, unlocked, is_delete)`` as changes of one round."""
    data = [(account, number, unlocked, None, gone) for account, number, unlocked, gone in rows]
    return spark.createDataFrame(data, "linked_account_id long, achievement_id long, unlocked boolean, "
                                       "unlocked_at timestamp, is_delete boolean")


def state(df):
    return sorted((r.linked_account_id, r.achievement_id, r.unlocked) for r in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    store = partitioned.PartitionedTable(spark, str(tmp_path), SCHEMA, KEY, KEY[:1])
    store.create("base", frame(spark, "user_achievements", [unlock(a, n) for a in range(40) for n in (1, 2)]), 16)
    return store


def test_rounds_replace_add_and_remove_rows(spark, table):
    table.merge("one", "base", changes(spark, [(3, 1, False, False), (3, 9, True, False), (4, 2, True, True)]))
    table.merge("two", "one", changes(spark, [(3, 9, False, False), (99, 1, True, False)]))
    base = {(a, n): True for a in range(40) for n in (1, 2)}
    one = {**base, (3, 1): False, (3, 9): True}
    del one[4, 2]
    assert state(table.read("one")) == sorted((*key, value) for key, value in one.items())
    two = {**one, (3, 9): False, (99, 1): True}
    assert state(table.read("two")) == sorted((*key, value) for key, value in two.items())
    assert state(table.read("base")) == sorted((*key, value) for key, value in base.items())


def test_a_round_writes_only_touched_partitions(spark, table, tmp_path):
    table.merge("one", "base", changes(spark, [(3, 1, False, False), (3, 2, False, False)]))
    assert len(list((tmp_path / "data" / "holder=base").glob("part=*"))) > 8
    assert len(list((tmp_path / "data" / "holder=one").glob("part=*"))) == 1


def test_partitions_are_pruned_at_run_time(table):
    live = table._live("base").where("part = 3")
    plan = table._rows(live)._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\n]*dynamicpruning", plan)


def test_a_partition_may_lose_all_rows(spark, table):
    table.merge("one", "base", changes(spark, [(a, n, True, True) for a in range(40) for n in (1, 2)]))
    assert table.read("one").isEmpty()
    table.merge("two", "one", changes(spark, [(1, 1, True, False)]))
    assert state(table.read("two")) == [(1, 1, True)]


def test_an_empty_table_takes_rows(spark, tmp_path):
    store = partitioned.PartitionedTable(spark, str(tmp_path), SCHEMA, KEY, KEY[:1])
    store.create("base", frame(spark, "user_achievements", []), 4)
    store.merge("one", "base", changes(spark, []))
    store.merge("two", "one", changes(spark, [(1, 1, True, False)]))
    assert store.read("one").isEmpty() and state(store.read("two")) == [(1, 1, True)]


def test_a_stopped_round_is_written_anew(spark, table, tmp_path):
    """Files without a commit, as a stopped run leaves them, are never read."""
    frame(spark, "user_achievements", [unlock(3, 77)]).withColumn("part", F.lit(1)).write.partitionBy("part").parquet(
        f"{tmp_path}/data/holder=one")
    assert not table.is_committed("one")
    table.merge("one", "base", changes(spark, [(3, 1, False, False)]))
    rows = state(table.read("one"))
    assert (3, 77, True) not in rows and (3, 1, False) in rows and len(rows) == 80


def test_a_second_round_keeps_the_layout_of_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sync, "parts_for", lambda size: 8)
    monkeypatch.setattr(sync, "dataset_root", lambda spark, data_dir, purpose: f"{tmp_path}/state/{purpose}")
    folder = tmp_path / "data"
    staged = {"account_id": 3, "platform": "steam", "platform_app_id": "1", "name": "G1", "earned": 1, "total": 16,
              "is_delete": False, "fetched_at": ts("2024-01-02")}
    rows = {"platform_games": [game(1)], "achievements": [achievement(1, 1)], "stg_games": [staged],
            "user_games": [library(a, 1, 2, 10) for a in range(30)],
            "user_achievements": [unlock(a, 1, "2024-01-01") for a in range(30)],
            "stg_achievements": [{"account_id": 3, "platform": "steam", "platform_app_id": "1", "platform_ach_id": "a1",
                                  "unlocked": False, "fetched_at": ts("2024-01-02")}]}
    for name, own in rows.items():
        frame(spark, name, own).write.parquet(f"{folder}/{name}.parquet")
    for account in (3, 4):
        one = {**rows["stg_achievements"][0], "account_id": account}
        frame(spark, "stg_achievements", [one]).write.mode("overwrite").parquet(f"{folder}/stg_achievements.parquet")
        found = sync.merge_unlocks_job(spark, str(folder)).where("not unlocked").collect()
        assert [row.linked_account_id for row in found] == [account]
    holders = sorted(len(list(own.glob("part=*"))) for own in
                     Path(tmp_path, "state/parts/user_achievements/data").glob("holder=*"))
    assert holders[:2] == [1, 1] and len(holders) == 3
    library_rows = {row.linked_account_id: row.earned_achievements for row in sync.merge_user_games_job(spark, str(folder)).collect()}
    assert library_rows == {**dict.fromkeys(range(30), 2), 3: 1}
