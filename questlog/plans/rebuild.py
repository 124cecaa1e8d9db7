"""Rebuilding libraries and unlocks from the raw landing.

The landing keeps every response ever fetched. Replaying all of it gives the
state that an uninterrupted sync would have left, whatever the order in which
responses arrived and however often they were replayed. Comparing that state
with the current tables shows what lost, late or doubled rounds have left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.numbers import stored_completion_pct
from questlog.operators.latest import pick_max
from questlog.sources.landed import staged_achievements, staged_games, whole_landing
from questlog.sources.model import Tables
from questlog.sources.store import TableStore, dataset_root, fingerprint

ENTRY = ["account_id", "platform", "platform_app_id"]


def rebuilt_library(t: Tables) -> DataFrame:
    """The latest landed state of each library entry of a known account. An
    entry whose account no longer has the title stays, marked ``is_delete``."""
    known = t.linked_accounts.select(F.col("id").alias("account_id"))
    staged = staged_games(whole_landing(t)).join(known, "account_id", "left_semi")
    latest = pick_max(staged, ENTRY, ["fetched_at", "earned", "total"],
                      ["earned", "total", "is_delete", "playtime_minutes", "last_played_at", "fetched_at"])
    return latest.withColumn("completion_pct", stored_completion_pct(F.col("earned"), F.col("total")))


def rebuilt_unlocks(t: Tables) -> DataFrame:
    """The latest landed unlock state of each achievement of a known account."""
    known = t.linked_accounts.select(F.col("id").alias("account_id"))
    staged = staged_achievements(whole_landing(t)).join(known, "account_id", "left_semi")
    return pick_max(staged, [*ENTRY, "platform_ach_id"], ["fetched_at", "unlocked", "unlocked_at"],
                    ["unlocked", "unlocked_at"])


def compare_rebuilt(t: Tables, library: DataFrame, unlocks: DataFrame) -> DataFrame:
    """Each rebuilt library entry beside what the current tables hold for it.

    ``current_earned`` is NULL where the library lacks the entry. The current
    tables add these two columns and nothing else.
    """
    states = unlocks.groupBy(*ENTRY).agg(F.count(F.lit(1)).alias("achievements"), F.count_if("unlocked").alias("unlocked"))
    games = t.platform_games.select(F.col("id").alias("platform_game_id"), "platform", "platform_app_id")
    current = (t.user_games.join(games, "platform_game_id")
               .groupBy(F.col("linked_account_id").alias("account_id"), "platform", "platform_app_id")
               .agg(F.max("earned_achievements").alias("current_earned")))
    game_of = t.achievements.select(F.col("id").alias("achievement_id"), "platform_game_id")
    # Counted per game before the platform's names are joined, so those travel with one row per entry.
    unlocked = (t.user_achievements.filter(F.col("unlocked") == F.lit(True)).join(game_of, "achievement_id")
                .groupBy(F.col("linked_account_id").alias("account_id"), "platform_game_id")
                .agg(F.count(F.lit(1)).alias("n")).join(games, "platform_game_id")
                .groupBy(*ENTRY).agg(F.sum("n").alias("current_unlocked")))
    zero = F.lit(0).cast("long")
    return (library.join(states, ENTRY, "left").join(current, ENTRY, "left").join(unlocked, ENTRY, "left")
            .select(*ENTRY, "earned", "total", "completion_pct", F.coalesce("achievements", zero).alias("achievements"),
                    F.coalesce("unlocked", zero).alias("unlocked"), "current_earned",
                    F.coalesce("current_unlocked", zero).alias("current_unlocked")))


def rebuild_from_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rebuilt library and unlocks beside the current tables, as one
    version, and return the comparison with the current ones."""
    t = Tables.read(spark, data_dir)
    store = TableStore(spark, dataset_root(spark, data_dir, "rebuild"))
    version = fingerprint(t.landed_responses)
    if not store.is_committed(version):
        store.publish(version, {"library": rebuilt_library(t), "unlocks": rebuilt_unlocks(t)})
    return compare_rebuilt(t, store.read("library", version), store.read("unlocks", version))
