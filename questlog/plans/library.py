"""Browsing a player's library and searching achievements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions.rarity import rarity_tier
from questlog.functions.text import contains_literal_ci, ilike_anywhere
from questlog.operators.paging import page
from questlog.plans.common import account_owner
from questlog.plans.text_index import narrowed, on_text_index
from questlog.sources.model import Tables, table_job

# Sort orders by name: (column, direction, NULL placement).
LIBRARY_SORTS = {
    "completion": [("completion_pct", "desc", "last"), ("earned", "desc", "last")],
    "recent": [("last_played_at", "desc", "last")],
    "playtime": [("playtime_minutes", "desc", "first")],
    "name": [("name", "asc", "last")],
}
SEARCH_SORTS = {
    "rarity": [("rarity_pct", "asc", "last")],
    "name": [("name", "asc", "last")],
    "points": [("points", "desc", "last")],
    "unlocked_at": [("unlocked_at", "desc", "last")],
}


def _order(spec):
    return [getattr(F.col(c), f"{d}_nulls_{n}")() for c, d, n in spec]


def filter_library(t: Tables, platform: str | None = None, search: str | None = None,
                   completion: str | None = None) -> DataFrame:
    """Each user's games with achievements, filtered by platform, name text
    (a LIKE pattern: '%' and '_' act as wildcards) and completion state."""
    games = t.platform_games.select(F.col("id").alias("platform_game_id"), "name", "platform")
    if platform is not None:
        games = games.filter(F.col("platform") == platform)
    if search is not None:
        games = games.filter(ilike_anywhere(F.col("name"), search))
    rows = (t.user_games.filter(F.col("total_achievements") > 0)
            .join(account_owner(t), "linked_account_id", "inner")
            .join(games, "platform_game_id", "inner"))
    pct, earned = F.col("completion_pct"), F.col("earned_achievements")
    if completion == "completed":
        rows = rows.filter(pct >= 100)
    elif completion == "in_progress":
        rows = rows.filter((earned > 0) & (pct < 100))
    elif completion == "not_started":
        rows = rows.filter(earned == 0)
    elif completion is not None:
        raise ValueError("completion must be completed, in_progress or not_started")
    return rows.select("user_id", "linked_account_id", "platform_game_id", "name", "platform",
                       earned.alias("earned"), F.col("total_achievements").alias("total"),
                       "completion_pct", "playtime_minutes", "last_played_at")


def library_view(t: Tables) -> DataFrame:
    """Library rows with display art, visible hours and a mastery tag."""
    acc = t.linked_accounts.select(F.col("id").alias("linked_account_id"), "user_id")
    games = t.platform_games.select(F.col("id").alias("platform_game_id"), "platform", "name",
                                    "sgdb_cover_url", "icon_url", "hltb_main", "hltb_extra",
                                    "hltb_complete")
    rows = t.user_games.join(acc, "linked_account_id").join(games, "platform_game_id")

    def nonempty(c):
        return F.when(F.col(c) != "", F.col(c))

    def positive(c):
        return F.when(F.col(c) > 0, F.col(c)).alias(c)

    whole = F.round(F.col("completion_pct"), 0)
    return rows.select(
        "user_id", "linked_account_id", "platform_game_id", "platform", "name",
        F.coalesce(nonempty("sgdb_cover_url"), nonempty("icon_url")).alias("art"),
        positive("hltb_main"), positive("hltb_extra"), positive("hltb_complete"),
        "completion_pct",
        F.when(whole >= 100, "Mastered").when(whole >= 80, "Finished").alias("tag"))


def library_page(t: Tables, platform: str | None = None, search: str | None = None,
                 completion: str | None = None, sort: str = "recent", page_no: int = 1,
                 page_size: int = 20) -> DataFrame:
    """One page of every user's filtered library, with the total row count."""
    if sort not in LIBRARY_SORTS:
        raise ValueError(f"sort must be one of {sorted(LIBRARY_SORTS)}")
    rows = filter_library(t, platform, search, completion)
    order = _order(LIBRARY_SORTS[sort]) + [F.col("platform_game_id"), F.col("linked_account_id")]
    out = page(rows, ["user_id"], order, page_no, page_size)
    return out.select("user_id", F.col("position").cast("int"), "linked_account_id",
                      "platform_game_id", "name", "completion_pct",
                      F.col("total_count").cast("long"))


def _owned_achievements(t: Tables) -> DataFrame:
    """Every achievement of every owned game, with the owning account's state
    (unlocked NULL when the account has no row)."""
    lib = (t.user_games.select("linked_account_id", "platform_game_id")
           .join(account_owner(t), "linked_account_id", "inner"))
    ach = t.achievements.select(F.col("id").alias("achievement_id"), "platform_game_id", "name",
                                "description", "rarity_pct", "points", "guide_url")
    state = t.user_achievements.select("linked_account_id", "achievement_id", "unlocked",
                                       "unlocked_at")
    return (lib.join(ach, "platform_game_id", "inner")
            .join(state, ["linked_account_id", "achievement_id"], "left"))


def search_achievements(t: Tables, q: str | None = None, platform: str | None = None,
                        unlocked: str | None = None, rarity: str | None = None) -> DataFrame:
    """Every achievement of each user's games with its unlock state, filtered."""
    t = narrowed(t, q)
    games = t.platform_games.select(F.col("id").alias("platform_game_id"), "platform")
    if platform is not None:
        games = games.filter(F.col("platform") == platform)
    rows = _owned_achievements(t).join(games, "platform_game_id", "inner")
    if q is not None:
        rows = rows.filter(F.coalesce(ilike_anywhere(F.col("name"), q), F.lit(False))
                           | F.coalesce(ilike_anywhere(F.col("description"), q), F.lit(False)))
    if unlocked == "true":
        rows = rows.filter(F.col("unlocked") == F.lit(True))
    elif unlocked == "false":
        rows = rows.filter(~F.coalesce(F.col("unlocked"), F.lit(False)))
    elif unlocked is not None:
        raise ValueError("unlocked must be 'true' or 'false'")
    if rarity is not None:
        rows = rows.filter(rarity_tier(F.col("rarity_pct")) == rarity)
    return rows.select("user_id", "linked_account_id", "achievement_id", "platform_game_id",
                       "platform", "name", "rarity_pct", "points", "unlocked", "unlocked_at")


def search_page(t: Tables, q: str | None = None, platform: str | None = None,
                unlocked: str | None = None, rarity: str | None = None, sort: str = "rarity",
                page_no: int = 1, page_size: int = 24) -> DataFrame:
    """One page of every user's achievement search, with the total row count."""
    if sort not in SEARCH_SORTS:
        raise ValueError(f"sort must be one of {sorted(SEARCH_SORTS)}")
    rows = search_achievements(t, q, platform, unlocked, rarity)
    order = _order(SEARCH_SORTS[sort]) + [F.col("achievement_id"), F.col("linked_account_id")]
    out = page(rows, ["user_id"], order, page_no, page_size)
    return out.select("user_id", F.col("position").cast("int"), "linked_account_id",
                      "achievement_id", "rarity_pct", "unlocked", F.col("total_count").cast("long"))


def game_achievements(t: Tables, status: str | None = None, text: str | None = None) -> DataFrame:
    """Per owned game and account, its achievement list: unlocked first, then
    locked, then never seen, each by name (binary order)."""
    rows = _owned_achievements(t)
    if status == "unlocked":
        rows = rows.filter(F.col("unlocked") == F.lit(True))
    elif status == "locked":
        rows = rows.filter(~F.coalesce(F.col("unlocked"), F.lit(False)))
    elif status is not None:
        raise ValueError("status must be 'unlocked' or 'locked'")
    if text is not None:
        rows = rows.filter(F.coalesce(contains_literal_ci(F.col("name"), text), F.lit(False))
                           | F.coalesce(contains_literal_ci(F.col("description"), text), F.lit(False)))
    state_rank = F.when(F.col("unlocked") == F.lit(True), 0).when(F.col("unlocked") == F.lit(False), 1).otherwise(2)
    w = Window.partitionBy("linked_account_id", "platform_game_id").orderBy(
        state_rank, F.col("name").asc_nulls_last(), F.col("achievement_id"))
    return rows.select("user_id", "linked_account_id", "platform_game_id",
                       F.row_number().over(w).cast("int").alias("position"), "achievement_id",
                       "name", "unlocked", "unlocked_at", "rarity_pct", "points", "guide_url")


filter_library_job = table_job(filter_library)
library_view_job = table_job(library_view)
library_page_job = table_job(library_page)
search_achievements_job = on_text_index(search_achievements)
search_page_job = on_text_index(search_page)
game_achievements_job = table_job(game_achievements)
