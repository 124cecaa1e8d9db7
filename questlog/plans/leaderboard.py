"""Rarity-weighted leaderboards and comparisons between visible players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.functions.rarity import rarity_score, rarity_tier
from questlog.functions.text import contains_literal_ci
from questlog.operators.paging import global_positions, positions_within
from questlog.plans.common import (account_owner, game_dim, requester_id, unlocked_states,
                                   visible_user_rows, window_start)
from questlog.sources.model import Tables, table_job

METRICS = ("rarity_points", "unlocks", "games_played", "games_completed")


def visible_users(t: Tables, requester: int | None = None) -> DataFrame:
    """Everyone who opted in to be seen, plus the requester."""
    return visible_user_rows(t, requester).select("user_id", "username", "is_requester")


def score_unlocks(t: Tables) -> DataFrame:
    """Rarity tier and leaderboard score of every unlocked achievement state."""
    ach = t.achievements.select(F.col("id").alias("achievement_id"), "rarity_pct")
    return (unlocked_states(t).select("linked_account_id", "achievement_id")
            .join(ach, "achievement_id", "inner")
            .select("linked_account_id", "achievement_id",
                    rarity_tier(F.col("rarity_pct")).alias("tier"),
                    rarity_score(F.col("rarity_pct")).cast("int").alias("score")))


def leaderboard(t: Tables, requester: int | None = None, platform: str | None = None,
                since=None, as_of=None) -> DataFrame:
    """Per visible user: rarity points, unlocks, games played and completed.

    Unlocks are scored and counted per account first (combined map-side), then
    rolled up to users, so the account join sees one row per account rather
    than one per unlock. Game counts come from the reported library, never
    from unlock rows.
    """
    start = window_start(as_of, since)
    ua = unlocked_states(t).select("linked_account_id", "achievement_id", "unlocked_at")
    if start is not None:
        ua = ua.filter(F.col("unlocked_at") >= start)
    ach = t.achievements.select(F.col("id").alias("achievement_id"),
                                F.col("platform_game_id"), "rarity_pct")
    games = game_dim(t, platform).select(F.col("id").alias("platform_game_id"))
    per_account = (ua.join(ach, "achievement_id", "inner")
                   .join(games, "platform_game_id", "left_semi")
                   .groupBy("linked_account_id")
                   .agg(F.sum(rarity_score(F.col("rarity_pct"))).alias("rarity_points"),
                        F.count(F.lit(1)).alias("unlocks")))
    per_user_unlocks = (per_account.join(account_owner(t), "linked_account_id", "inner")
                        .groupBy("user_id")
                        .agg(F.sum("rarity_points").alias("rarity_points"),
                             F.sum("unlocks").alias("unlocks")))
    ug = t.user_games.select("linked_account_id", "platform_game_id", "total_achievements",
                             "completion_pct")
    if platform is not None:
        ug = ug.join(games, "platform_game_id", "left_semi")
    completed = (F.col("total_achievements") > 0) & (F.col("completion_pct") >= 100)
    # One row per (user, game) first; two distinct counts over the raw rows
    # would make Spark duplicate every library row (Expand).
    per_user_game = (ug.join(account_owner(t), "linked_account_id", "inner")
                     .groupBy("user_id", "platform_game_id").agg(F.max(completed).alias("completed")))
    per_user_games = (per_user_game.groupBy("user_id")
                      .agg(F.count(F.lit(1)).alias("games_played"),
                           F.count_if(F.col("completed")).alias("games_completed")))
    users = visible_user_rows(t, requester).select("user_id", "username")
    out = (users.join(per_user_unlocks, "user_id", "left")
           .join(per_user_games, "user_id", "left"))
    return out.select(
        "user_id", "username",
        F.coalesce(F.col("rarity_points"), F.lit(0)).cast("long").alias("rarity_points"),
        F.coalesce(F.col("unlocks"), F.lit(0)).cast("long").alias("unlocks"),
        F.coalesce(F.col("games_played"), F.lit(0)).cast("long").alias("games_played"),
        F.coalesce(F.col("games_completed"), F.lit(0)).cast("long").alias("games_completed"))


def leaderboard_rank(t: Tables, requester: int | None = None, platform: str | None = None,
                     since=None, as_of=None, metric: str = "rarity_points") -> DataFrame:
    """Distinct 1-based positions by one leaderboard metric.

    Positions come from a distributed total order (range-partitioned sort
    plus per-partition offsets), so ranking every visible user never pulls
    all of them into one task.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    board = leaderboard(t, requester, platform, since, as_of)
    ranked = global_positions(board, [F.col(metric).desc(), F.col("rarity_points").desc(),
                                      F.col("user_id").asc()], "rank")
    return ranked.select("user_id", F.col(metric).alias("metric_value"), F.col("rank").cast("int"))


def _owner_rows(t: Tables, requester: int | None, platform: str | None) -> DataFrame:
    visible = visible_user_rows(t, requester).select("user_id")
    owners = account_owner(t).join(visible, "user_id", "left_semi")
    games = game_dim(t, platform).select(F.col("id").alias("platform_game_id"),
                                         F.col("name").alias("game_name"), "platform")
    return (t.user_games.select("linked_account_id", "platform_game_id",
                                F.col("earned_achievements").alias("earned"),
                                F.col("total_achievements").alias("total"),
                                "completion_pct", "last_played_at")
            .join(owners, "linked_account_id", "inner")
            .join(games, "platform_game_id", "inner"))


def _shared(t: Tables, requester: int | None, platform: str | None) -> DataFrame:
    rows = _owner_rows(t, requester, platform)
    per_game = (rows.groupBy("platform_game_id")
                .agg(F.count_distinct("user_id").alias("owners"),
                     F.max("last_played_at").alias("last_activity"))
                .filter(F.col("owners") >= 2))
    return rows.join(per_game, "platform_game_id", "inner")


def shared_games(t: Tables, requester: int | None = None, platform: str | None = None) -> DataFrame:
    """Games owned by two or more visible users, one flat row per owner row.

    Flat rows keep a hit title's owners spread over many tasks; nesting them
    per game would put all of a hit title's owners in one value.
    """
    rows = _shared(t, requester, platform)
    ordered = positions_within(rows, ["platform_game_id"],
                               [F.col("completion_pct").desc_nulls_last(), F.col("user_id"),
                                F.col("linked_account_id")], "player_order")
    return ordered.select("platform_game_id", "game_name", "platform", "user_id",
                          "linked_account_id", "earned", "total", "completion_pct",
                          "last_played_at", "last_activity", F.col("owners").cast("long").alias("owners"),
                          "player_order")


def closest_race(t: Tables, requester: int | None = None, platform: str | None = None,
                 text: str | None = None) -> DataFrame:
    """Completion gap between each shared game's top two players.

    The top two rows per game come from an aggregate of (pct, -user, -account)
    tuples kept as a two-element running best, so no game is sorted whole.
    """
    rows = _shared(t, requester, platform)
    if text is not None:
        rows = rows.filter(contains_literal_ci(F.col("game_name"), text))
    ordered = F.struct(F.col("completion_pct"), F.negative(F.col("user_id")).alias("nu"),
                       F.negative(F.col("linked_account_id")).alias("na"))
    first = rows.groupBy("platform_game_id").agg(F.max(ordered).alias("first"))
    rest = (rows.join(first, "platform_game_id")
            .filter(~((F.col("completion_pct") == F.col("first.completion_pct"))
                      & (F.negative(F.col("user_id")) == F.col("first.nu"))
                      & (F.negative(F.col("linked_account_id")) == F.col("first.na"))))
            .groupBy("platform_game_id").agg(F.max(ordered).alias("second")))
    games = (rows.select("platform_game_id", "game_name", "last_activity")
             .dropDuplicates(["platform_game_id"]))
    out = games.join(first, "platform_game_id").join(rest, "platform_game_id", "left")
    return out.select(
        "platform_game_id", "game_name",
        (F.col("first.completion_pct") - F.col("second.completion_pct")).cast("decimal(9,1)").alias("gap"),
        F.when(F.col("first.completion_pct") > 0, F.negative(F.col("first.nu"))).alias("leader_user_id"),
        "last_activity")


def game_comparison(t: Tables, requester: int | None = None) -> DataFrame:
    """Every achievement of the requester's games against every visible owner.

    The (owner, game) pairs are reduced to distinct rows before meeting the
    achievement list, and unlock state is folded per (user, achievement)
    before the final left join, so no step multiplies account duplicates.
    """
    req = requester_id(t, requester)
    owned_by_req = (t.user_games.select("linked_account_id", "platform_game_id")
                    .join(account_owner(t).filter(F.col("user_id") == req), "linked_account_id",
                          "left_semi")
                    .select("platform_game_id").distinct())
    visible = visible_user_rows(t, requester).select("user_id")
    owner_accounts = account_owner(t).join(visible, "user_id", "left_semi")
    owner_games = (t.user_games.select("linked_account_id", "platform_game_id")
                   .join(owned_by_req, "platform_game_id", "left_semi")
                   .join(owner_accounts, "linked_account_id", "inner"))
    owners = owner_games.select("platform_game_id", "user_id").distinct()
    ach = (t.achievements.select(F.col("id").alias("achievement_id"), "platform_game_id", "rarity_pct")
           .join(owned_by_req, "platform_game_id", "left_semi"))
    pairs = owners.join(ach, "platform_game_id", "inner")
    unlocks = (unlocked_states(t).select("linked_account_id", "achievement_id", "unlocked_at")
               .join(owner_accounts, "linked_account_id", "inner")
               .groupBy("user_id", "achievement_id")
               .agg(F.min("unlocked_at").alias("unlocked_at")))
    out = pairs.join(unlocks.withColumn("_u", F.lit(True)), ["user_id", "achievement_id"], "left")
    return out.select("platform_game_id", "achievement_id", "user_id",
                      F.coalesce(F.col("_u"), F.lit(False)).alias("unlocked"), "unlocked_at",
                      "rarity_pct")


def approx_game_owners(t: Tables, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct owners per game with HyperLogLog++.

    The sketch is merged map-side, so a hit title owned by a large share of
    all players costs one fixed-size sketch per task instead of a shuffle of
    every (game, user) pair. At the default relative standard deviation of 1%
    the 10%-error bound is ten standard deviations away.
    """
    rows = (t.user_games.select("linked_account_id", "platform_game_id")
            .join(account_owner(t), "linked_account_id", "left"))
    return (rows.groupBy("platform_game_id")
            .agg(F.approx_count_distinct("user_id", relative_error).cast("double")
                 .alias("owners_estimate")))


visible_users_job = table_job(visible_users)
score_unlocks_job = table_job(score_unlocks)
leaderboard_job = table_job(leaderboard)
leaderboard_rank_job = table_job(leaderboard_rank)
shared_games_job = table_job(shared_games)
closest_race_job = table_job(closest_race)
game_comparison_job = table_job(game_comparison)
approx_game_owners_job = table_job(approx_game_owners)
