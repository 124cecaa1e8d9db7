"""Announcing new unlocks while staged rows arrive as a stream.

An unlock is announced once, in the first micro-batch whose rows show it with a
time after the account's cursor. What was announced is kept by account and
achievement, so responses that arrive again, late or after a restart announce
nothing twice, and the same rows announce the same unlocks however they are
split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from questlog.sources.model import Tables
from questlog.sources.store import ensure_checkpoint_dir
from questlog.streaming.common import BucketedUpsertSink, follow, state_buckets, table_stream
from questlog.streaming.unlock_state import STATE_KEY

COLUMNS = [*STATE_KEY, "user_id", "unlocked_at", "batch"]


def first_seen(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Unlocks in staged rows that came after their account's cursor: one row
    per key, as the earliest fetch that shows it.

    An unlock that a later fetch reverts counts all the same, as it may have
    been announced before that fetch. Accounts without a cursor are being
    synced for the first time and announce nothing.
    """
    cursors = accounts.filter(F.col("last_synced_at").isNotNull()).select(F.col("id").alias("account_id"), "user_id", "last_synced_at")
    new = staged.filter(F.col("unlocked")).join(cursors, "account_id").filter(F.col("unlocked_at") > F.col("last_synced_at"))
    return (new.groupBy(*STATE_KEY).agg(F.min(F.struct("fetched_at", "unlocked_at")).alias("first"), F.first("user_id").alias("user_id"))
            .select(*STATE_KEY, "user_id", "first.unlocked_at"))


def _first_stays(announced: DataFrame, rows: DataFrame) -> DataFrame:
    return announced.unionByName(rows.join(announced, STATE_KEY, "left_anti"))


def stream_new_unlocks_job(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Announce the unlocks of all staged rows that arrived since the last run;
    returns every announcement with the micro-batch that made it."""
    buckets = state_buckets(spark)
    ensure_checkpoint_dir(spark)
    accounts = Tables.read(spark, data_dir).linked_accounts

    def table(root: str) -> BucketedUpsertSink:
        return BucketedUpsertSink(spark, f"{root}/table", STATE_KEY, buckets, _first_stays)

    def start(root: str) -> StreamingQuery:
        def announce(batch: DataFrame, batch_id: int) -> None:
            table(root)(first_seen(batch, accounts).withColumn("batch", F.lit(batch_id).cast("long")), batch_id)
        return (table_stream(spark, data_dir, "stg_achievements", files_per_batch).writeStream
                .option("checkpointLocation", f"{root}/checkpoint").foreachBatch(announce).trigger(availableNow=True).start())
    announced = table(follow(spark, data_dir, f"new_unlocks-b{buckets}", ["stg_achievements"], start)).read()
    if announced is None:
        return spark.createDataFrame([], "account_id long, platform string, platform_app_id string, platform_ach_id string, "
                                         "user_id long, unlocked_at timestamp, batch long")
    return announced.select(COLUMNS)
