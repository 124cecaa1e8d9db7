"""Runs of consecutive days ("gaps and islands").

Dates are first reduced to distinct (key, day) pairs, so a window over one
key holds at most one row per calendar day of its history, however many
unlocks the key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_runs(days: DataFrame, key: str, day: str = "day") -> DataFrame:
    """All maximal runs of consecutive dates per key.

    ``days`` holds distinct (key, day) rows. Returns key, run_start, run_end,
    days (run length).
    """
    w = Window.partitionBy(key).orderBy(day)
    tagged = days.withColumn("_grp", F.date_sub(F.col(day), F.row_number().over(w)))
    return (tagged.groupBy(key, "_grp")
            .agg(F.min(day).alias("run_start"), F.max(day).alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .drop("_grp"))


def longest_run(runs: DataFrame, key: str) -> DataFrame:
    """Longest run per key; ties go to the earliest start."""
    best = runs.groupBy(key).agg(
        F.max(F.struct(F.col("days"), F.negative(F.datediff(F.col("run_start"), F.lit("1970-01-01"))),
                       F.col("run_start"), F.col("run_end"))).alias("_b"))
    return best.select(key, F.col("_b.run_start").alias("streak_start"),
                       F.col("_b.run_end").alias("streak_end"), F.col("_b.days").alias("days"))
