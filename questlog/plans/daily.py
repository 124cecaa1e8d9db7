"""Stored unlock totals per player and day, kept up to date by sync rounds.

A round changes few unlocks. What it adds to and takes from each day is counted
from those alone, so a day's total never needs a recount: an unlock that is
reverted leaves its day, one whose time changes moves. The totals lie in hash
buckets, and a round writes only the buckets that hold its days.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.plans.common import account_owner
from questlog.plans.sync import unlock_winners
from questlog.sources.model import Tables
from questlog.sources.store import dataset_root, fingerprint
from questlog.streaming.common import BucketedUpsertSink, state_buckets

DAY = ["user_id", "day"]


def _per_day(t: Tables, states: DataFrame, achievements: DataFrame | None = None) -> DataFrame:
    """Sums per player and day of timed unlocks, each counted ``sign`` times."""
    points = (t.achievements if achievements is None else achievements).select(F.col("id").alias("achievement_id"), "points")
    timed = states.filter((F.col("unlocked") == F.lit(True)) & F.col("unlocked_at").isNotNull())
    return (timed.join(account_owner(t), "linked_account_id").join(points, "achievement_id", "left")
            .groupBy("user_id", F.to_date("unlocked_at").alias("day"))
            .agg(F.sum("sign").alias("unlocks"), F.coalesce(F.sum(F.col("sign") * F.col("points")), F.lit(0)).alias("points")))


def day_totals(t: Tables) -> DataFrame:
    """Totals of the current unlock table, counted afresh."""
    return _per_day(t, t.user_achievements.withColumn("sign", F.lit(1)))


def day_changes(t: Tables, games: DataFrame | None = None, achievements: DataFrame | None = None) -> DataFrame:
    """By how much a staged round changes the totals of each day it touches.

    ``games`` and ``achievements`` are the next versions, when the round has
    added some; by default the current ones.
    """
    achievements = t.achievements if achievements is None else achievements
    after = unlock_winners(t.stg_achievements, t.platform_games if games is None else games, achievements)
    before = t.user_achievements.join(after.select("linked_account_id", "achievement_id"),
                                      ["linked_account_id", "achievement_id"], "left_semi")
    columns = ["linked_account_id", "achievement_id", "unlocked", "unlocked_at"]
    states = before.select(*columns, F.lit(-1).alias("sign")).unionByName(after.select(*columns, F.lit(1).alias("sign")))
    return _per_day(t, states, achievements)


def _added(totals: DataFrame, changes: DataFrame) -> DataFrame:
    return totals.unionByName(changes).groupBy(*DAY).agg(F.sum("unlocks").alias("unlocks"), F.sum("points").alias("points"))


class DailyTotals:
    """Stored totals under one folder, updated round by round.

    Rounds are numbered from 1 in the order they apply. A round that is applied
    again starts from the totals before it, so nothing counts twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.table = BucketedUpsertSink(spark, f"{root}/totals", DAY, state_buckets(spark), _added)
        self.spark = spark

    def start(self, t: Tables) -> None:
        """Count the current unlock table, unless that was done before."""
        if self.table.read() is None:
            self.table(day_totals(t), 0)

    def apply(self, number: int, changes: DataFrame) -> None:
        """Add a round's changes to the days they touch."""
        path = f"{self.root}/changes/{number:012d}"
        changes.write.mode("overwrite").parquet(path)
        self.table(self.spark.read.parquet(path), number)

    def read(self, number: int) -> DataFrame:
        """Totals after a round, and the unlocks before it, of all days with an unlock in either."""
        changes = self.spark.read.parquet(f"{self.root}/changes/{number:012d}").select(*DAY, F.col("unlocks").alias("change"))
        totals = self.table.read(number + 1)
        if totals is None:
            return self.spark.createDataFrame([], "user_id long, day date, unlocks long, points long, unlocks_before long")
        before = F.col("unlocks") - F.coalesce("change", F.lit(0))
        return (totals.join(changes, DAY, "left").select(*DAY, "unlocks", "points", before.alias("unlocks_before"))
                .filter((F.col("unlocks") > 0) | (F.col("unlocks_before") > 0)))


def stored_totals(spark: SparkSession, data_dir: str, t: Tables) -> DailyTotals:
    """The stored totals of the tables in a folder, counted on first use."""
    totals = DailyTotals(spark, f"{dataset_root(spark, data_dir, 'daily_totals')}/{fingerprint(t.user_achievements)}")
    totals.start(t)
    return totals


def on_stored_totals(transform: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Turn ``transform(tables, **params)`` into a job that finds the totals of
    the current unlock table as ``daily_totals`` in the catalogue."""
    @functools.wraps(transform)
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        t = Tables.read(spark, data_dir)
        current = stored_totals(spark, data_dir, t).table.read(1)
        return transform(t if current is None else t.with_frames(daily_totals=current), **params)

    job.__name__ = job.__qualname__ = f"{transform.__name__}_job"
    return job


def update_daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored totals from the current unlock table to the state after
    the staged round; returns every day before and after it."""
    t = Tables.read(spark, data_dir)
    totals = stored_totals(spark, data_dir, t)
    totals.apply(1, day_changes(t))
    return totals.read(1)
