"""Latest staged unlock state per key, maintained from a stream of staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from questlog.sources.store import ensure_checkpoint_dir
from questlog.streaming.common import BucketedUpsertSink, follow, state_buckets, table_stream

STATE_KEY = ["account_id", "platform", "platform_app_id", "platform_ach_id"]


def latest_state(staged: DataFrame) -> DataFrame:
    """One row per staged key: the latest fetch wins; among equal fetch times
    an unlock beats a lock, then the later unlock time (NULL lowest).

    ``max`` of a struct is associative, so the same rule gives the same
    answer in a batch, in any split of micro-batches, and in any arrival
    order: a late row with an older fetch time never replaces a newer one.
    """
    best = staged.groupBy(*STATE_KEY).agg(
        F.max(F.struct("fetched_at", "unlocked", "unlocked_at")).alias("w"))
    return best.select(*STATE_KEY, F.col("w.unlocked").alias("unlocked"),
                       F.col("w.unlocked_at").alias("unlocked_at"), F.col("w.fetched_at").alias("fetched_at"))


def stream_unlock_state_job(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the latest unlock state per key while staged rows stream in; each
    micro-batch's changed keys are upserted in place into the state table."""
    buckets = state_buckets(spark)
    ensure_checkpoint_dir(spark)

    def table(root: str) -> BucketedUpsertSink:
        return BucketedUpsertSink(spark, f"{root}/table", STATE_KEY, buckets)

    def start(root: str) -> StreamingQuery:
        return (latest_state(table_stream(spark, data_dir, "stg_achievements", files_per_batch)).writeStream.outputMode("update")
                .option("checkpointLocation", f"{root}/checkpoint").foreachBatch(table(root)).trigger(availableNow=True).start())
    latest = table(follow(spark, data_dir, f"unlock_state-b{buckets}", ["stg_achievements"], start)).read()
    if latest is None:
        return spark.createDataFrame([], "account_id long, platform string, platform_app_id string, "
                                         "platform_ach_id string, unlocked boolean, unlocked_at timestamp, "
                                         "fetched_at timestamp")
    return latest.select(*STATE_KEY, "unlocked", "unlocked_at", "fetched_at")
