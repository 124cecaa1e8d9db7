"""End-to-end sync rounds driven by a stream of landed responses.

Each micro-batch of landed responses is one sync round:

1. normalise the payloads into staged games and achievements (rejects kept);
2. judge which games need detail against the state *before* the merge;
3. merge catalogue, achievements, libraries and unlock states;
4. announce unlocks later than each account's previous cursor;
5. log one run per account and fold the outcomes into the accounts table.

All next table versions of a round are committed together under the
round's batch id, so a stopped job resumes at the first uncommitted round
and a replayed round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from questlog.plans import sync
from questlog.sources import landed
from questlog.plans.daily import DailyTotals, day_changes
from questlog.sources.model import SCHEMAS, Tables
from questlog.sources.store import TableStore
from questlog.streaming.common import follow, table_stream

MODEL_TABLES = ("platform_games", "achievements", "user_games", "user_achievements", "linked_accounts",
                "sync_runs", "unlock_events")


def _runs(batch: DataFrame, round_id: int) -> DataFrame:
    """One run per account of the round: ok unless one of its responses was rejected."""
    rejected = landed.rejects(Tables(batch.sparkSession, {"landed_responses": batch}))
    reasons = (rejected.filter(F.col("account_id").isNotNull()).groupBy("account_id")
               .agg(F.concat_ws("; ", F.sort_array(F.collect_set("reason"))).alias("detail")))
    per_acc = (batch.filter(F.col("account_id").isNotNull()).groupBy("account_id")
               .agg(F.min("platform").alias("platform"), F.min("fetched_at").alias("started_at"),
                    F.max("fetched_at").alias("finished_at")))
    runs = per_acc.join(reasons, "account_id", "left")
    return runs.select(F.xxhash64(F.col("account_id"), F.lit(round_id)).alias("id"), "platform",
                       F.col("account_id").alias("linked_account_id"), "started_at", "finished_at",
                       F.when(F.col("detail").isNull(), "ok").otherwise("error").alias("status"), "detail")


def sync_round(t: Tables, round_id: int) -> dict[str, DataFrame]:
    """Next model tables and the round report. ``t`` holds the current tables,
    the round's ``landed_responses`` and what they stage."""
    to_fetch = (sync.changed_games(t).groupBy("account_id")
                .agg(F.count(F.lit(1)).alias("games_to_fetch")))
    report, nxt = sync.staged_round_report(t)
    announced = sync.new_unlocks(t, nxt["user_achievements"])
    events = sync.announcement_events(t, announced, nxt["platform_games"], nxt["achievements"])
    runs = _runs(t.landed_responses, round_id)
    all_runs = t.sync_runs.unionByName(runs)
    accounts = (t.linked_accounts.drop("status", "last_error", "last_synced_at")
                .join(sync.apply_sync_outcomes(t.with_frames(sync_runs=runs)), "id"))
    counts = announced.groupBy(F.col("linked_account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("announced"))
    round_report = (report.join(to_fetch, "account_id", "left").join(counts, "account_id", "left")
                    .join(runs.select(F.col("linked_account_id").alias("account_id"), "status"), "account_id", "left")
                    .select(F.lit(round_id).cast("long").alias("round"), "account_id", "games_staged",
                            "achievements_staged", "unlocked_after", "newly_unlocked", "reverted",
                            F.coalesce(F.col("games_to_fetch"), F.lit(0)).cast("long").alias("games_to_fetch"),
                            F.coalesce(F.col("announced"), F.lit(0)).cast("long").alias("announced"), "status"))
    return {**nxt, "linked_accounts": accounts.select(*[f.name for f in SCHEMAS["linked_accounts"]]),
            "sync_runs": all_runs, "unlock_events": t.unlock_events.unionByName(events),
            "round_report": round_report}


class _RoundWriter:
    """``foreachBatch`` handler applying one round per micro-batch."""

    def __init__(self, spark: SparkSession, base: Tables, store: TableStore):
        self.spark = spark
        self.base = base
        self.store = store

    def current(self) -> Tables:
        versions = self.store.committed_versions()
        if not versions:
            return self.base
        return self.base.with_frames(**{name: self.store.read(name, versions[-1]) for name in MODEL_TABLES})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        if self.store.is_committed(version):
            return
        t = self.current().with_frames(landed_responses=batch)
        # Written once: the merges below read the staged rows many times.
        staged = TableStore(self.spark, f"{self.store.root}-staged")
        staged.publish(version, {"stg_games": landed.staged_games(t),
                                 "stg_achievements": landed.staged_achievements(t)})
        t = t.with_frames(**{name: staged.read(name, version) for name in ("stg_games", "stg_achievements")})
        tables = sync_round(t, batch_id)
        # Before the commit: a round that stops in between is applied again, which changes nothing here.
        totals = DailyTotals(self.spark, f"{self.store.root}-days")
        totals.start(self.base)
        totals.apply(batch_id + 1, day_changes(t, tables["platform_games"], tables["achievements"]))
        self.store.publish(version, tables)


def incremental_sync_job(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run every pending sync round and return the reports of all committed rounds."""
    base = Tables.read(spark, data_dir)

    def start(root: str) -> StreamingQuery:
        return (table_stream(spark, data_dir, "landed_responses", files_per_batch).writeStream
                .option("checkpointLocation", f"{root}/checkpoint")
                .foreachBatch(_RoundWriter(spark, base, TableStore(spark, f"{root}/model"))).trigger(availableNow=True).start())
    root = follow(spark, data_dir, "incremental_sync", ["landed_responses", *MODEL_TABLES], start)
    store = TableStore(spark, f"{root}/model")
    versions = store.committed_versions()
    reports = [store.read("round_report", v) for v in versions]
    if not reports:
        return spark.createDataFrame([], "round long, account_id long, games_staged long, achievements_staged long, "
                                         "unlocked_after long, newly_unlocked long, reverted long, "
                                         "games_to_fetch long, announced long, status string")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
