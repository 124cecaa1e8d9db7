"""SparkSession settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on. Days, months and "today" are UTC calendar
# values, so the session time zone must be UTC. Adaptive execution coalesces
# small shuffle partitions, turns joins against small tables into broadcast
# joins after measuring them at run time, and splits skewed join partitions
# (one hit title may hold a large share of all library and unlock rows).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "questlog", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs.

    On a cluster leave ``master`` to the launcher and size
    ``shuffle_partitions`` so one partition holds roughly 128-256 MB of
    shuffled data; adaptive execution coalesces the rest.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; the jobs' calendar logic is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
