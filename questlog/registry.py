"""Catalogue of runnable jobs: name -> ``job(spark, data_dir, **params)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from questlog.plans import (activity, connect, daily, dedupe, enrich, guides, leaderboard, library,
                            matching, rebuild, statistics, sync)
from questlog.sources import landed
from questlog.streaming import announcements, feeds, incremental, unlock_state

Job = Callable[..., DataFrame]
