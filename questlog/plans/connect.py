"""Players' requests to connect an account or change its settings.

Requests of one player for one platform are applied in the order they were
made, because each accepted one changes what the next finds: it leaves the
player with a single account on that platform. Each player's accounts and
requests are sorted next to each other and folded one by one, so the memory
needed doesn't depend on how many requests a player makes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.plans.sync import KNOWN_PLATFORMS
from questlog.sources.model import SCHEMAS, Tables
from questlog.sources.store import TableStore, dataset_root, fingerprint

MASK = "••••••"

# Settings that an account must have per platform, after overlaying the stored ones.
REQUIRED_FIELDS = {
    "steam": ["api_key"],
    "retroachievements": ["username", "api_key"],
    "guildwars2": ["api_key"],
    "wargaming": ["app_id", "region"],
}
# Platforms where a player has one identity; it needs no id of its own.
FIXED_IDS = {"xbox": "xbox", "guildwars2": "gw2", "ea": "ea", "ubisoft": "ubisoft", "gog": "gog", "googleplay": "googleplay"}

CONNECTED, UNKNOWN_PLATFORM, NO_ID = "connected", "unknown platform", "external id is missing"
DECISIONS = ("request_id long, user_id long, platform string, external_id string, display_name string, requested_at timestamp, "
             "credentials map<string,string>, outcome string, account_id long, is_last boolean")
BATCH_ROWS = 4096


def _fixed_id(platform: Column) -> Column:
    pairs = [F.lit(text) for pair in FIXED_IDS.items() for text in pair]
    return F.try_element_at(F.create_map(*pairs), platform)


def _filled(text: Column) -> Column:
    return F.when(text != "", text)


def readable_requests(requests: DataFrame) -> DataFrame:
    """Requests with trimmed platform, the settings that are really given, and
    the account they are for. Blank settings and masked secrets are left out,
    so they keep their stored values. Requests without ``requested_at`` count
    in the order of their ids."""
    given = F.map_filter(F.coalesce("credentials", F.create_map().cast("map<string,string>")),
                         lambda k, v: v.isNotNull() & (F.trim(v) != "") & (F.trim(v) != MASK))
    time = F.col("requested_at") if "requested_at" in requests.columns else F.lit(None).cast("timestamp")
    name = F.col("display_name") if "display_name" in requests.columns else F.lit(None).cast("string")
    external = F.coalesce(_filled(F.col("external_id")), F.try_element_at("credentials", F.lit("external_id")),
                          _fixed_id(F.col("platform")), F.try_element_at("credentials", F.lit("username")))
    return (requests.select("request_id", "user_id", F.trim("platform").alias("platform"), "external_id",
                            name.alias("display_name"), time.alias("requested_at"), given.alias("credentials"))
            .withColumn("external_id", external)
            .withColumn("credentials", F.map_filter("credentials", lambda k, v: k != "external_id")))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply sorted requests. ``held`` maps a player's external ids on one
    platform to (account id, settings)."""
    schema = None
    key, held, last, decided = None, {}, None, []
    for batch in batches:
        schema = schema or pa.schema([*(f for f in batch.schema if f.name != "is_account" and f.name != "account_id"),
                                      ("outcome", pa.string()), ("account_id", pa.int64()), ("is_last", pa.bool_())])
        for row in batch.to_pylist():
            settings = dict(row["credentials"] or ())
            if key != (row["user_id"], row["platform"]):
                if last:
                    decided.append({**last, "is_last": True})
                key, held, last = (row["user_id"], row["platform"]), {}, None
            if row["is_account"]:
                held[row["external_id"]] = (row["account_id"], settings)
                continue
            account_id, stored = held.get(row["external_id"], (None, {}))
            merged = {**stored, **settings}
            missing = next((f for f in REQUIRED_FIELDS.get(row["platform"], ()) if not merged.get(f)), None)
            decision = {**row, "credentials": list(merged.items()), "account_id": account_id, "is_last": False,
                        "outcome": f"{missing} is missing" if missing else CONNECTED}
            if missing:
                decided.append(decision)
            else:
                held = {row["external_id"]: (account_id, merged)}
                if last:
                    decided.append(last)
                last = decision
        if len(decided) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(decided, schema)
            decided = []
    if last:
        decided.append({**last, "is_last": True})
    if decided:
        yield pa.RecordBatch.from_pylist(decided, schema)


def decide_requests(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """What becomes of each request, with the settings that would then be stored.

    ``outcome`` is 'connected' or the reason for a rejection, which changes
    nothing. ``account_id`` is the stored account that the request updates;
    NULL if it makes a new one. ``is_last`` marks the request that decides the
    player's account on that platform.
    """
    readable = readable_requests(requests)
    problem = (F.when(~F.col("platform").isin(*KNOWN_PLATFORMS), F.lit(UNKNOWN_PLATFORM))
               .when(F.col("external_id").isNull(), F.lit(NO_ID)))
    rejected = readable.filter(problem.isNotNull()).withColumns({
        "outcome": problem, "account_id": F.lit(None).cast("long"), "is_last": F.lit(False)})
    usable = readable.filter(problem.isNull())
    owners = usable.select("user_id", "platform").distinct()
    stored = accounts.join(owners, ["user_id", "platform"], "left_semi").select(
        F.lit(None).cast("long").alias("request_id"), "user_id", "platform", "external_id", "display_name",
        F.lit(None).cast("timestamp").alias("requested_at"), "credentials", F.col("id").alias("account_id"),
        F.lit(True).alias("is_account"))
    steps = stored.unionByName(usable.withColumns({"account_id": F.lit(None).cast("long"), "is_account": F.lit(False)}))
    folded = (steps.repartition("user_id", "platform")
              .sortWithinPartitions("user_id", "platform", F.col("is_account").desc(), "requested_at", "request_id", "account_id")
              .mapInArrow(_fold, DECISIONS))
    return folded.unionByName(rejected)


def merge_accounts(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply account connect requests to the accounts table.

    ``requests`` holds request_id, user_id, platform, external_id, credentials
    and, if known, display_name and requested_at; :func:`decide_requests` tells
    which are accepted. An accepted request re-enables the account, clears its
    error and removes the player's other accounts on that platform. The result
    has every account column plus ``outcome``: 'kept', 'connected' or 'removed'
    (a removed row is not part of the next table).
    """
    return apply_decisions(accounts, decide_requests(accounts, requests))


def apply_decisions(accounts: DataFrame, decisions: DataFrame) -> DataFrame:
    """The accounts after :func:`decide_requests`, as :func:`merge_accounts` returns them."""
    last = decisions.filter("is_last")
    old = accounts.select(F.col("id").alias("account_id"), "created_at", "created_seq", "last_synced_at")
    last_seq = accounts.agg(F.coalesce(F.max("created_seq"), F.lit(0))).scalar()
    connected = last.join(old, "account_id", "left").select(
        F.coalesce("account_id", F.xxhash64("user_id", "platform", "external_id")).alias("id"), "user_id", "platform", "external_id",
        F.coalesce("display_name", "external_id").alias("display_name"), F.lit(True).alias("enabled"), "credentials",
        F.lit("connected").alias("status"), F.lit(None).cast("string").alias("last_error"), "last_synced_at",
        F.coalesce("created_at", "requested_at", F.current_timestamp()).alias("created_at"),
        F.coalesce("created_seq", last_seq + F.monotonically_increasing_id() + 1).alias("created_seq"))
    touched = last.select("user_id", "platform")
    kept = accounts.join(touched, ["user_id", "platform"], "left_anti")
    removed = (accounts.join(touched, ["user_id", "platform"], "left_semi").join(connected.select("id"), "id", "left_anti"))
    cols = [f.name for f in SCHEMAS["linked_accounts"]]
    return (kept.select(*cols).withColumn("outcome", F.lit("kept"))
            .unionByName(connected.select(*cols).withColumn("outcome", F.lit("connected")))
            .unionByName(removed.select(*cols).withColumn("outcome", F.lit("removed"))))


def merge_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the open requests: write what became of each and the accounts with
    their outcome as one version, and return the accounts without settings."""
    t = Tables.read(spark, data_dir)
    store = TableStore(spark, dataset_root(spark, data_dir, "connect"))
    version = fingerprint(t.account_requests)
    decisions = decide_requests(t.linked_accounts, t.account_requests)
    store.publish(version, {"requests": decisions, "linked_accounts": apply_decisions(t.linked_accounts, decisions)})
    return store.read("linked_accounts", version).select("id", "user_id", "platform", "external_id", "enabled", "status",
                                                         "last_error", "outcome")
