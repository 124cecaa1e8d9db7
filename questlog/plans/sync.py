"""Merging sync rounds into the model tables.

Each merge is a pure ``(current, staged) -> next`` transform. Staged rows are
first reduced to one winning row per key with an aggregate (combined
map-side, so a hot title does not land in one task), which equals applying
the staged rows in fetch order. The next version is then the current table
with the changed keys replaced: a left anti join plus a union, so unchanged
rows are copied without being compared column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.functions.numbers import stored_completion_pct
from questlog.operators.latest import pick_max, pick_min
from questlog.operators.likely import likely_rows
from questlog.sources.model import SCHEMAS, Tables, table_job
from questlog.sources.partitioned import PartitionedTable, parts_for
from questlog.sources.store import TableStore, dataset_root, fingerprint, input_versions

GAME_KEY = ["platform", "platform_app_id"]


def _new_id(*cols) -> F.Column:
    """Stable id for a new natural key (64-bit hash of the key)."""
    return F.xxhash64(*cols)


def _game_changes(stg_games: DataFrame) -> DataFrame:
    return stg_games.filter(~F.col("is_delete") & (F.trim(F.col("name")) != ""))


def next_platform_games(t: Tables) -> DataFrame:
    """Next catalogue: staged titles upserted with per-column rules."""
    changes = _game_changes(t.stg_games)
    winners = pick_max(changes, GAME_KEY, ["fetched_at", "account_id"],
                       ["name", "icon_url", "total"])
    first_store = pick_min(changes.filter(F.col("store_id").isNotNull()), GAME_KEY,
                           ["fetched_at"], ["store_id"])
    first_pfn = pick_min(changes.filter(F.col("xbox_pfn").isNotNull()), GAME_KEY,
                         ["fetched_at"], ["xbox_pfn"])
    cur = t.platform_games.alias("c")
    staged = (winners.join(first_store, GAME_KEY, "left").join(first_pfn, GAME_KEY, "left")
              .alias("s"))
    joined = cur.join(staged, GAME_KEY, "full_outer")
    has_change = F.col("s.name").isNotNull()

    def keep(c):
        return F.col(f"c.{c}")

    out = joined.select(
        F.coalesce(F.col("c.id"), _new_id(*[F.col(k) for k in GAME_KEY])).alias("id"),
        *GAME_KEY,
        F.when(has_change, F.col("s.name")).otherwise(keep("name")).alias("name"),
        F.when(has_change, F.col("s.icon_url")).otherwise(keep("icon_url")).alias("icon_url"),
        keep("igdb_id").alias("igdb_id"),
        F.when(has_change, F.col("s.total")).otherwise(keep("total_achievements"))
        .alias("total_achievements"),
        keep("hltb_main").alias("hltb_main"), keep("hltb_extra").alias("hltb_extra"),
        keep("hltb_complete").alias("hltb_complete"),
        F.coalesce(keep("store_id"), F.col("s.store_id")).alias("store_id"),
        F.coalesce(keep("xbox_pfn"), F.col("s.xbox_pfn")).alias("xbox_pfn"),
        keep("sgdb_cover_url").alias("sgdb_cover_url"),
        keep("guide_links_fetched_at").alias("guide_links_fetched_at"),
        keep("guide_url").alias("guide_url"))
    return out.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS["platform_games"]])


def merge_games(t: Tables) -> DataFrame:
    """Upsert staged library titles into the shared game catalogue."""
    return next_platform_games(t).select(
        "id", "platform", "platform_app_id", "name", "icon_url", "total_achievements",
        "store_id", "xbox_pfn", "igdb_id", "sgdb_cover_url", "hltb_main")


def _game_ids(games: DataFrame) -> DataFrame:
    return games.select(F.col("id").alias("platform_game_id"), *GAME_KEY)


LIBRARY_KEY = ["linked_account_id", "platform_game_id"]
UNLOCK_KEY = ["linked_account_id", "achievement_id"]


def library_changes(t: Tables, games: DataFrame) -> DataFrame:
    """Latest staged progress per library entry, with ``is_delete``."""
    staged = (t.stg_games.join(_game_ids(games), GAME_KEY, "inner")
              .withColumnRenamed("account_id", "linked_account_id"))
    winners = pick_max(staged, LIBRARY_KEY, ["fetched_at", "earned", "is_delete"],
                       ["is_delete", "playtime_minutes", "earned", "total", "last_played_at"])
    return winners.select(
        *LIBRARY_KEY, "playtime_minutes", F.col("earned").alias("earned_achievements"),
        F.col("total").alias("total_achievements"),
        stored_completion_pct(F.col("earned"), F.col("total")).alias("completion_pct"),
        "last_played_at", "is_delete")


def next_user_games(t: Tables, games: DataFrame | None = None) -> DataFrame:
    """Next library: latest staged progress per key, deletes applied."""
    changes = library_changes(t, t.platform_games if games is None else games)
    kept = t.user_games.join(changes.select(*LIBRARY_KEY), LIBRARY_KEY, "left_anti")
    cols = [f.name for f in SCHEMAS["user_games"]]
    return kept.select(*cols).unionByName(changes.filter(~F.col("is_delete")).select(*cols))


def merge_user_games(t: Tables) -> DataFrame:
    """Upsert staged per-account progress into the library table."""
    return next_user_games(t)


def _mapped_staged_achievements(stg: DataFrame, games: DataFrame) -> DataFrame:
    return stg.join(_game_ids(games), GAME_KEY, "inner")


def next_achievements(t: Tables, games: DataFrame | None = None) -> DataFrame:
    """Next achievement catalogue: five descriptive columns overwritten."""
    games = t.platform_games if games is None else games
    staged = _mapped_staged_achievements(t.stg_achievements, games)
    key = ["platform_game_id", "platform_ach_id"]
    values = ["name", "description", "icon_url", "points", "rarity_pct"]
    # Picking winners sorts whole descriptions, so rows that are not the latest of their key go first.
    latest = staged.groupBy(*key).agg(F.max("fetched_at").alias("fetched_at"))
    staged = likely_rows(staged, latest, *key, "fetched_at")
    winners = pick_max(staged, key, ["fetched_at", "account_id"], values).alias("s")
    cur = t.achievements.alias("c")
    has = F.col("s._present").isNotNull()
    joined = cur.join(winners.withColumn("_present", F.lit(True)).alias("s"), key, "full_outer")
    base_seq = t.achievements.agg(F.coalesce(F.max("created_seq"), F.lit(0))).scalar()
    out = joined.select(
        F.coalesce(F.col("c.id"), _new_id(F.col("platform_game_id"), F.col("platform_ach_id"))).alias("id"),
        *key,
        *[F.when(has, F.col(f"s.{v}")).otherwise(F.col(f"c.{v}")).alias(v) for v in values],
        F.col("c.guide_url").alias("guide_url"),
        F.coalesce(F.col("c.created_seq"),
                   base_seq + F.monotonically_increasing_id() + F.lit(1)).alias("created_seq"))
    return out.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS["achievements"]])


def merge_achievements(t: Tables) -> DataFrame:
    """Upsert staged achievement definitions into the catalogue."""
    return next_achievements(t).drop("created_seq")


def unlock_winners(stg: DataFrame, games: DataFrame, achievements: DataFrame) -> DataFrame:
    """Winning staged unlock state per (account, achievement id)."""
    ach = achievements.select(F.col("id").alias("achievement_id"), "platform_game_id", "platform_ach_id")
    staged = (_mapped_staged_achievements(stg, games)
              .join(ach, ["platform_game_id", "platform_ach_id"], "inner")
              .withColumnRenamed("account_id", "linked_account_id"))
    return pick_max(staged, ["linked_account_id", "achievement_id"],
                    ["fetched_at", "unlocked", "unlocked_at"], ["unlocked", "unlocked_at"])


def next_user_achievements(t: Tables, games: DataFrame | None = None,
                           achievements: DataFrame | None = None) -> DataFrame:
    """Next unlock table: last write wins, so unlocks may revert."""
    games = t.platform_games if games is None else games
    achievements = t.achievements if achievements is None else achievements
    key = ["linked_account_id", "achievement_id"]
    winners = unlock_winners(t.stg_achievements, games, achievements)
    kept = t.user_achievements.join(winners.select(*key), key, "left_anti")
    cols = [f.name for f in SCHEMAS["user_achievements"]]
    return kept.select(*cols).unionByName(winners.select(*cols))


def merge_unlocks(t: Tables) -> DataFrame:
    """Apply staged unlock states to the unlock table."""
    return next_user_achievements(t)


def new_unlocks(t: Tables, unlocks: DataFrame | None = None) -> DataFrame:
    """Unlocks to announce: timed unlocks of the next state strictly later
    than the account's cursor before this sync, oldest first per account.

    ``unlocks`` is the next unlock table, when a sync has already merged new
    games and achievements; by default it is derived from the current ones."""
    from questlog.operators.paging import positions_within
    nxt = next_user_achievements(t) if unlocks is None else unlocks
    nxt = nxt.filter((F.col("unlocked") == F.lit(True)) & F.col("unlocked_at").isNotNull())
    acc = (t.linked_accounts.filter(F.col("last_synced_at").isNotNull())
           .select(F.col("id").alias("linked_account_id"), "user_id", "last_synced_at"))
    rows = (nxt.join(acc, "linked_account_id").filter(F.col("unlocked_at") > F.col("last_synced_at"))
            .select("linked_account_id", "achievement_id", "user_id", "unlocked_at"))
    # Positions from a distributed order: one account with a huge backlog is
    # not sorted in a single task.
    ordered = positions_within(rows, ["linked_account_id"], [F.col("unlocked_at"), F.col("achievement_id")],
                               "announce_order")
    return ordered.select("linked_account_id", "achievement_id", "user_id", "unlocked_at",
                          F.col("announce_order").cast("int"))


# Platforms that re-fetch detail whenever the earned count changes, and the
# one that stores only touched achievements.
EARNED_ONLY_PLATFORMS = ("steam", "retroachievements")
TOUCHED_ONLY_PLATFORM = "guildwars2"


def changed_games(t: Tables) -> DataFrame:
    """Staged library rows whose achievement detail must be fetched, judged
    against the state before the merge."""
    key = ["account_id", "platform", "platform_app_id"]
    latest = pick_max(t.stg_games.filter(~F.col("is_delete")), key, ["fetched_at", "earned"],
                      ["earned", "total"])
    stored = (t.achievements.groupBy("platform_game_id").agg(F.count(F.lit(1)).alias("stored")))
    games = _game_ids(t.platform_games).join(stored, "platform_game_id", "left")
    cache = t.user_games.select(F.col("linked_account_id").alias("account_id"), "platform_game_id",
                                F.col("earned_achievements").alias("cached_earned"))
    rows = (latest.join(games, GAME_KEY, "left").join(cache, ["account_id", "platform_game_id"], "left")
            .withColumn("stored", F.coalesce(F.col("stored"), F.lit(0)).cast("long")))
    earned, total, stored_c, p = F.col("earned"), F.col("total"), F.col("stored"), F.col("platform")
    cached = F.col("cached_earned").isNotNull() & (stored_c > 0)
    unchanged = cached & (earned == F.col("cached_earned"))
    skip = unchanged & (
        p.isin(*EARNED_ONLY_PLATFORMS)
        | ((p == TOUCHED_ONLY_PLATFORM) & (stored_c >= earned) & (earned > 0))
        | (~p.isin(*EARNED_ONLY_PLATFORMS, TOUCHED_ONLY_PLATFORM) & (stored_c >= total) & (total > 0)))
    skip = skip | ((p == "xbox") & (earned == 0) & (total > 0))
    return rows.filter(~F.coalesce(skip, F.lit(False))).select(*key, "earned", "total", "stored")


def apply_sync_outcomes(t: Tables) -> DataFrame:
    """Fold logged sync runs into account status, error text and cursor."""
    runs = t.sync_runs.filter(F.col("linked_account_id").isNotNull()
                              & F.col("status").isin("ok", "error"))
    per_acc = runs.groupBy(F.col("linked_account_id").alias("id")).agg(
        F.max(F.struct(F.col("started_at"), F.col("id").alias("rid"), F.col("status"),
                       F.col("detail"))).alias("last"),
        F.max(F.when(F.col("status") == "ok", F.col("finished_at"))).alias("ok_finished"))
    acc = t.linked_accounts.select("id", "status", "last_error", "last_synced_at")
    j = acc.join(per_acc, "id", "left")
    has = F.col("last").isNotNull()
    is_ok = F.col("last.status") == "ok"
    return j.select(
        "id",
        F.when(~has, F.col("status")).when(is_ok, F.lit("connected")).otherwise(F.lit("error")).alias("status"),
        F.when(~has, F.col("last_error")).when(is_ok, F.lit(None).cast("string"))
        .otherwise(F.substring(F.col("last.detail"), 1, 500)).alias("last_error"),
        F.when(~has, F.col("last_synced_at"))
        .otherwise(F.greatest(F.col("last_synced_at"), F.col("ok_finished"))).alias("last_synced_at"))


KNOWN_PLATFORMS = ("steam", "xbox", "psn", "retroachievements", "epic", "guildwars2", "wargaming",
                   "ea", "ubisoft", "gog", "googleplay")


def union_platforms(t: Tables, user_id: int | None = None, account_id: int | None = None) -> DataFrame:
    """Staged library rows of enabled accounts on known platforms, as a bag."""
    acc = t.linked_accounts.filter((F.col("enabled") == F.lit(True))
                                   & F.col("platform").isin(*KNOWN_PLATFORMS))
    if user_id is not None:
        acc = acc.filter(F.col("user_id") == F.lit(user_id))
    if account_id is not None:
        acc = acc.filter(F.col("id") == F.lit(account_id))
    acc = acc.select(F.col("id").alias("account_id"))
    return (t.stg_games.join(acc, "account_id", "left_semi")
            .select("account_id", "platform", "platform_app_id", "name", "earned", "total",
                    "is_delete", "fetched_at"))


def staged_round_report(t: Tables, store: TableStore | None = None,
                        version: str = "") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply one staged round: the per-account change report and the next
    versions of the four model tables it touches.

    With a ``store``, both catalogues are written there first, uncommitted, and
    what depends on them reads them instead of merging them again."""
    games = next_platform_games(t)
    if store:
        games = store.write("platform_games", version, games)
    achievements = next_achievements(t, games)
    if store:
        achievements = store.write("achievements", version, achievements)
    library = next_user_games(t, games)
    unlocks = next_user_achievements(t, games, achievements)

    stg = t.stg_achievements
    key = ["account_id", "platform", "platform_app_id", "platform_ach_id"]
    known = stg.join(games.select(*GAME_KEY), GAME_KEY, "left_semi")
    winners = pick_max(known, key, ["fetched_at", "unlocked", "unlocked_at"], ["unlocked", "unlocked_at"])
    ach_ids = achievements.select(F.col("id").alias("achievement_id"), "platform_game_id",
                                  "platform_ach_id").join(_game_ids(games), "platform_game_id")
    cur = t.user_achievements.select(F.col("linked_account_id").alias("account_id"), "achievement_id",
                                     F.col("unlocked").alias("cur_unlocked"))
    staged = (winners.join(ach_ids, GAME_KEY + ["platform_ach_id"], "left")
              .join(cur, ["account_id", "achievement_id"], "left"))
    per_staged = staged.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("achievements_staged"),
        F.count_if(F.col("unlocked") & ~F.coalesce(F.col("cur_unlocked"), F.lit(False)))
        .alias("newly_unlocked"),
        F.count_if(F.coalesce(F.col("cur_unlocked"), F.lit(False)) & ~F.col("unlocked")).alias("reverted"))
    # Next state over the account's keys: staged winners, plus current rows
    # of keys not staged in this round.
    staged_ids = staged.filter(F.col("achievement_id").isNotNull()).select("account_id", "achievement_id")
    untouched = cur.join(staged_ids, ["account_id", "achievement_id"], "left_anti")
    after = (staged.select("account_id", F.col("unlocked").alias("u"))
             .unionByName(untouched.select("account_id", F.col("cur_unlocked").alias("u")))
             .groupBy("account_id").agg(F.count_if(F.col("u") == F.lit(True)).alias("unlocked_after")))
    games_staged = (t.stg_games.filter(~F.col("is_delete")).select("account_id", *GAME_KEY).distinct()
                    .groupBy("account_id").agg(F.count(F.lit(1)).alias("games_staged")))
    accounts = (t.stg_achievements.select("account_id").unionByName(t.stg_games.select("account_id"))
                .distinct()
                .join(t.linked_accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi"))
    report = (accounts.join(games_staged, "account_id", "left").join(per_staged, "account_id", "left")
              .join(after, "account_id", "left"))
    report = report.select("account_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
        "games_staged", "achievements_staged", "unlocked_after", "newly_unlocked", "reverted")])
    tables = {"platform_games": games, "achievements": achievements, "user_games": library,
              "user_achievements": unlocks}
    return report, tables


def apply_staged_sync(t: Tables) -> DataFrame:
    """Per-account report of what one staged round changes (no writes)."""
    return staged_round_report(t)[0]


def apply_staged_sync_job(spark, data_dir: str, round_id: str | None = None) -> DataFrame:
    """Apply one staged round and publish the four next table versions
    together; replaying the same round (same staged content) is a no-op.
    Returns the per-account change report, read back from storage."""
    t = Tables.read(spark, data_dir)
    store = TableStore(spark, dataset_root(spark, data_dir, "sync"))
    version = round_id or (fingerprint(t.stg_achievements) + fingerprint(t.stg_games))
    if not store.is_committed(version):
        report, tables = staged_round_report(t, store, version)
        for name in ("user_games", "user_achievements"):
            store.write(name, version, tables[name])
        store.write("sync_report", version, report)
        store.commit(version, ["sync_report", *tables])
    return store.read("sync_report", version)


def _write_and_read(spark, data_dir: str, purpose: str, table: str, df: DataFrame,
                    *inputs: DataFrame) -> DataFrame:
    """Publish ``df`` as the next version of ``table``; the version id is the
    content hash of the inputs, so a replay finds it already committed."""
    store = TableStore(spark, dataset_root(spark, data_dir, purpose))
    version = "".join(fingerprint(i) for i in inputs)
    if not store.is_committed(version):
        store.publish(version, {table: df})
    return store.read(table, version)


def merge_games_job(spark, data_dir: str) -> DataFrame:
    """Write the next catalogue version (idempotent under replay) and return it."""
    t = Tables.read(spark, data_dir)
    nxt = _write_and_read(spark, data_dir, "merge_games", "platform_games", next_platform_games(t),
                          t.stg_games, t.platform_games)
    return nxt.select("id", "platform", "platform_app_id", "name", "icon_url", "total_achievements",
                      "store_id", "xbox_pfn", "igdb_id", "sgdb_cover_url", "hltb_main")


def merge_round(spark, data_dir: str, t: Tables, table: str, key: list[str], changes: DataFrame,
                *staged: DataFrame) -> DataFrame:
    """Next version of a per-account table, which one staged round changes.

    The current table is laid out in partitions by account once. A round then
    reads and writes only the partitions of the accounts that it holds. Versions
    follow from the input files, so a replay finds its result committed.
    """
    (current, size), *rounds = input_versions(getattr(t, table), *staged)
    store = PartitionedTable(spark, dataset_root(spark, data_dir, f"parts/{table}"), SCHEMAS[table], key,
                             ["linked_account_id"])
    store.create(current, getattr(t, table), parts_for(size))
    version = "-".join([current, *(mark for mark, _ in rounds)])
    store.merge(version, current, changes)
    return store.read(version)


def merge_user_games_job(spark, data_dir: str) -> DataFrame:
    """Write the next library version and return it."""
    t = Tables.read(spark, data_dir)
    return merge_round(spark, data_dir, t, "user_games", LIBRARY_KEY, library_changes(t, t.platform_games),
                       t.stg_games, t.platform_games)


def merge_achievements_job(spark, data_dir: str) -> DataFrame:
    """Write the next achievements version and return it."""
    t = Tables.read(spark, data_dir)
    return _write_and_read(spark, data_dir, "merge_achievements", "achievements",
                           next_achievements(t), t.stg_achievements, t.achievements).drop("created_seq")


def merge_unlocks_job(spark, data_dir: str) -> DataFrame:
    """Write the next unlock table version; the previous one stays until the
    new one is committed."""
    t = Tables.read(spark, data_dir)
    changes = unlock_winners(t.stg_achievements, t.platform_games, t.achievements).withColumn("is_delete", F.lit(False))
    return merge_round(spark, data_dir, t, "user_achievements", UNLOCK_KEY, changes,
                       t.stg_achievements, t.platform_games, t.achievements)


def apply_sync_outcomes_job(spark, data_dir: str) -> DataFrame:
    """Write the next accounts version with folded run outcomes and return
    the changed columns."""
    t = Tables.read(spark, data_dir)
    outcome = apply_sync_outcomes(t)
    acc = t.linked_accounts.drop("status", "last_error", "last_synced_at").join(outcome, "id")
    nxt = _write_and_read(spark, data_dir, "sync_outcomes", "linked_accounts", acc, t.sync_runs,
                         t.linked_accounts.drop("credentials"))
    return nxt.select("id", "status", "last_error", "last_synced_at")


def announcement_events(t: Tables, announced: DataFrame, games: DataFrame | None = None,
                        achievements: DataFrame | None = None) -> DataFrame:
    """Announced unlocks as event-feed rows. ``seq`` continues the feed's
    arrival order: after every existing event, accounts in id order and each
    account's unlocks in announce order."""
    games = t.platform_games if games is None else games
    achievements = t.achievements if achievements is None else achievements
    ach = achievements.select(F.col("id").alias("achievement_id"), "platform_game_id",
                              F.col("name").alias("achievement_name"), "icon_url", "points")
    g = games.select(F.col("id").alias("platform_game_id"), F.col("name").alias("game_name"), "platform")
    base = t.unlock_events.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    from questlog.operators.paging import global_positions
    rows = announced.filter(F.col("user_id").isNotNull()).join(ach, "achievement_id").join(g, "platform_game_id")
    ordered = global_positions(rows, [F.col("linked_account_id"), F.col("announce_order")], "_pos")
    return ordered.select((base + F.col("_pos")).alias("seq"), "user_id", "unlocked_at", "game_name", "platform",
                          "platform_game_id", "achievement_name", "icon_url", "points")


def new_unlocks_job(spark, data_dir: str) -> DataFrame:
    """Announce the unlocks of this sync. The announcement rows and the new
    event-feed rows are published together as one version keyed by the input
    files, so a restart or replay announces nothing twice. Only the new events
    are written, numbered after the event table and all earlier announcements;
    :func:`announced_events` reads them for the feeds."""
    t = Tables.read(spark, data_dir)
    store = TableStore(spark, dataset_root(spark, data_dir, "new_unlocks"))
    version = "".join(fingerprint(x) for x in (t.stg_achievements, t.user_achievements, t.linked_accounts,
                                               t.unlock_events))
    if not store.is_committed(version):
        announced = new_unlocks(t)
        numbered = t.unlock_events.select("seq").unionByName(announced_events(spark, data_dir).select("seq"))
        events = announcement_events(t.with_frames(unlock_events=numbered), announced)
        store.publish(version, {"announcements": announced, "events": events})
    return store.read("announcements", version)


def announced_events(spark, data_dir: str) -> DataFrame:
    """Event-feed rows of all committed announcements."""
    store = TableStore(spark, dataset_root(spark, data_dir, "new_unlocks"))
    paths = [store.path("events", version) for version in store.committed_versions()]
    schema = SCHEMAS["unlock_events"]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


changed_games_job = table_job(changed_games)
union_platforms_job = table_job(union_platforms)
