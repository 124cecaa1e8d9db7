"""Unlock feeds read from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from questlog.functions.timeutil import as_datetime, ts_literal
from questlog.operators.paging import top_k
from questlog.plans.common import visible_user_rows
from questlog.plans.sync import announced_events
from questlog.sources.model import SCHEMAS, Tables
from questlog.sources.store import ensure_checkpoint_dir
from questlog.streaming.common import BucketedUpsertSink, event_table, follow, state_buckets, table_stream

RECENT_PER_USER = 15
FAMILY_FEED_SIZE = 30


def _after(events: DataFrame, since) -> DataFrame:
    if since is None:
        return events
    return events.filter(F.col("unlocked_at") > ts_literal(as_datetime(since)))


def latest_events_per_user(events: DataFrame, since=None, k: int = RECENT_PER_USER) -> DataFrame:
    """Per user, the k latest-arrived events after ``since``; recency 1 is newest."""
    ranked = top_k(_after(events, since), ["user_id"], [F.col("seq").desc()], k, "recency")
    return ranked.select("user_id", F.col("recency").cast("int"), "seq", "unlocked_at", "game_name",
                         "platform", "achievement_name", "points")


def recent_unlocks_job(spark: SparkSession, data_dir: str, since=None, k: int = RECENT_PER_USER,
                       with_announced: bool = False) -> DataFrame:
    """Per user, the last announced unlocks after ``since`` in arrival order,
    from the event feed appended through a checkpointed stream. With
    ``with_announced``, also the events that the announcement job has
    published since the event table was written."""
    events = event_table(spark, data_dir)
    if with_announced:
        events = events.unionByName(announced_events(spark, data_dir))
    return latest_events_per_user(events, since, k)


def family_feed(events: DataFrame, t: Tables, requester: int | None = None, since=None,
                k: int = FAMILY_FEED_SIZE) -> DataFrame:
    """The k latest events of users visible to the requester, checked against
    the users table at read time."""
    visible = visible_user_rows(t, requester)
    rows = _after(events, since).join(visible, "user_id", "inner")
    top = rows.orderBy(F.col("seq").desc()).limit(k)
    w = Window.orderBy(F.col("seq").desc())
    return top.select(F.row_number().over(w).cast("int").alias("recency"), "seq", "user_id", "username",
                      "display_name", F.col("is_requester").alias("is_you"), "unlocked_at", "game_name",
                      "achievement_name")


def family_activity_job(spark: SparkSession, data_dir: str, requester: int | None = None, since=None,
                        k: int = FAMILY_FEED_SIZE) -> DataFrame:
    """The family feed over the checkpointed event table."""
    return family_feed(event_table(spark, data_dir), Tables.read(spark, data_dir), requester, since, k)


UNLOCK_IDENTITY = [f.name for f in SCHEMAS["unlock_events"] if f.name != "seq"]


def live_counts(events: DataFrame) -> DataFrame:
    """Per user and UTC day: distinct unlocks (replays ignored) and points."""
    unique = events.dropDuplicates(UNLOCK_IDENTITY)
    return (unique.groupBy("user_id", F.to_date("unlocked_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("unlocks"),
                 F.coalesce(F.sum("points"), F.lit(0)).alias("points")))


def live_activity_counts_job(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running per user and day counts from the event stream.

    Replays are dropped by a streaming deduplication on every column except
    the arrival sequence; the day aggregate is emitted in update mode, and
    each micro-batch's changed days are upserted in place into the counts
    table, so a day updates when late events arrive and a restart resumes
    from the checkpointed state.
    """
    buckets = state_buckets(spark)
    ensure_checkpoint_dir(spark)

    def table(root: str) -> BucketedUpsertSink:
        return BucketedUpsertSink(spark, f"{root}/table", ["user_id", "day"], buckets)

    def start(root: str) -> StreamingQuery:
        return (live_counts(table_stream(spark, data_dir, "unlock_events", files_per_batch)).writeStream.outputMode("update")
                .option("checkpointLocation", f"{root}/checkpoint").foreachBatch(table(root)).trigger(availableNow=True).start())
    latest = table(follow(spark, data_dir, f"live_activity_counts-b{buckets}", ["unlock_events"], start)).read()
    if latest is None:
        return spark.createDataFrame([], "user_id long, day date, unlocks long, points long")
    return latest.select("user_id", "day", F.col("unlocks").cast("long"), F.col("points").cast("long"))
