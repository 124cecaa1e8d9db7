"""Duplicate resolution for titles, achievements, games and accounts.

Each dedupe returns a mapping ``(id, keeper_id, keep)`` rather than deleting,
so the rule can be inspected and the removal applied as a separate step
(:func:`resolve_duplicates`). Keepers are found with an aggregate per group
(combined map-side), never by sorting a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.functions.text import name_key
from questlog.operators.keepers import keeper_map
from questlog.operators.latest import pick_min
from questlog.sources.model import Tables, table_job
from questlog.sources.store import TableStore, dataset_root, fingerprint

_LONG_MAX = 9223372036854775807


def dedupe_titles(t: Tables) -> DataFrame:
    """Per Xbox account and fetch, one staged title per trimmed lower-case name:
    most earned, then most total, then latest play, then smallest id."""
    rows = (t.stg_games.filter((F.col("platform") == "xbox") & ~F.col("is_delete"))
            .withColumn("name_key", F.lower(F.trim(F.col("name"))))
            .filter(F.col("name_key") != ""))
    latest_first = F.coalesce(F.negative(F.unix_micros("last_played_at")), F.lit(_LONG_MAX))
    return pick_min(rows, ["account_id", "fetched_at", "name_key"],
                    [F.negative(F.col("earned")), F.negative(F.col("total")), latest_first,
                     F.col("platform_app_id")],
                    ["platform_app_id", "earned", "total"])


def _unlocked_ids(t: Tables) -> DataFrame:
    return (t.user_achievements.filter(F.col("unlocked") == F.lit(True))
            .select(F.col("achievement_id").alias("id")).distinct()
            .withColumn("_unlocked", F.lit(True)))


def dedupe_achievements(t: Tables) -> DataFrame:
    """Per game and loose name key, the copy to keep: one somebody unlocked,
    then one with a description, then the oldest, then the lowest id. Empty
    and NULL keys are never grouped."""
    a = (t.achievements.withColumn("_key", name_key(F.col("name")))
         .filter(F.col("_key") != "")
         .join(_unlocked_ids(t), "id", "left"))
    return keeper_map(a, "id", [F.col("platform_game_id"), F.col("_key")],
                      [F.coalesce(F.col("_unlocked"), F.lit(False)), F.col("description").isNotNull(),
                       F.negative(F.col("created_seq")), F.negative(F.col("id"))])


def dedupe_games(t: Tables) -> DataFrame:
    """Per lower-case Xbox title name, the game with the most progress across
    all users (max earned, then max total), then the lowest id."""
    progress = (t.user_games.groupBy("platform_game_id")
                .agg(F.max("earned_achievements").alias("_e"), F.max("total_achievements").alias("_t")))
    g = (t.platform_games.filter(F.col("platform") == "xbox")
         .join(progress.withColumnRenamed("platform_game_id", "id"), "id", "left"))
    return keeper_map(g, "id", [F.lower(F.col("name"))],
                      [F.coalesce(F.col("_e"), F.lit(0)), F.coalesce(F.col("_t"), F.lit(0)),
                       F.negative(F.col("id"))])


def dedupe_accounts(t: Tables) -> DataFrame:
    """Per user and platform (NULL users forming one group per platform), the
    account to keep: for Xbox the one with most library rows, else the
    highest id."""
    counts = (t.user_games.groupBy(F.col("linked_account_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("_games")))
    acc = t.linked_accounts.join(counts, "id", "left")
    games_first = F.when(F.col("platform") == "xbox", F.coalesce(F.col("_games"), F.lit(0))).otherwise(F.lit(0))
    return keeper_map(acc, "id", [F.col("user_id"), F.col("platform")], [games_first, F.col("id")])


def resolved_tables(t: Tables) -> dict[str, DataFrame]:
    """The model tables with duplicate accounts, Xbox games and achievements
    removed together with everything that depends on them."""
    acc_losers = dedupe_accounts(t).filter(~F.col("keep")).select(F.col("id").alias("linked_account_id"))
    game_losers = dedupe_games(t).filter(~F.col("keep")).select(F.col("id").alias("platform_game_id"))
    ach_losers = (dedupe_achievements(t).filter(~F.col("keep")).select(F.col("id").alias("achievement_id"))
                  .unionByName(t.achievements.join(game_losers, "platform_game_id", "left_semi")
                               .select(F.col("id").alias("achievement_id"))))
    accounts = t.linked_accounts.join(acc_losers.withColumnRenamed("linked_account_id", "id"), "id", "left_anti")
    games = t.platform_games.join(game_losers.withColumnRenamed("platform_game_id", "id"), "id", "left_anti")
    ach = t.achievements.join(ach_losers.withColumnRenamed("achievement_id", "id"), "id", "left_anti")
    lib = (t.user_games.join(acc_losers, "linked_account_id", "left_anti")
           .join(game_losers, "platform_game_id", "left_anti"))
    unl = (t.user_achievements.join(acc_losers, "linked_account_id", "left_anti")
           .join(ach_losers, "achievement_id", "left_anti"))
    return {"linked_accounts": accounts, "platform_games": games, "achievements": ach,
            "user_games": lib, "user_achievements": unl}


def _summary(before: Tables, after: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in after.items():
        b = getattr(before, name).agg(F.count(F.lit(1)).alias("rows_before"))
        a = df.agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(b.join(a, how="inner").select(F.lit(name).alias("table_name"), "rows_before", "rows_after",
                                                    (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_duplicates(t: Tables) -> DataFrame:
    """Row counts before and after removing duplicates and their dependants."""
    return _summary(t, resolved_tables(t))


def resolve_duplicates_job(spark, data_dir: str) -> DataFrame:
    """Write the cleaned tables as one committed version and report counts
    read back from them."""
    t = Tables.read(spark, data_dir)
    store = TableStore(spark, dataset_root(spark, data_dir, "resolve"))
    version = fingerprint(t.linked_accounts.select("id", "user_id")) + fingerprint(
        t.achievements.select("id", "name")) + fingerprint(t.platform_games.select("id", "name"))
    tables = resolved_tables(t)
    store.publish(version, tables)
    return _summary(t, {name: store.read(name, version) for name in tables})


dedupe_titles_job = table_job(dedupe_titles)
dedupe_achievements_job = table_job(dedupe_achievements)
dedupe_games_job = table_job(dedupe_games)
dedupe_accounts_job = table_job(dedupe_accounts)
