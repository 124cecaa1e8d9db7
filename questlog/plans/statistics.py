"""Per-user completion statistics, progressions and busiest periods.

The time-based jobs share one shape: timed unlocks are reduced to per
(user, day) counts first, and months, years, streaks and busiest periods are
derived from that daily table, so the unlock fact table is scanned and
shuffled once per job and every later step works on at most one row per
user and calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions.numbers import exact_mean_1dp, exact_pct, tenths
from questlog.functions.rarity import TIERS, tier_flag
from questlog.functions.timeutil import as_date
from questlog.operators.islands import day_runs, longest_run
from questlog.operators.paging import top_k
from questlog.plans.common import account_owner, timed_unlocks, unlocked_states
from questlog.plans.daily import on_stored_totals
from questlog.sources.model import Tables, table_job


def _user_ids(t: Tables) -> DataFrame:
    return t.users.select(F.col("id").alias("user_id"))


def _user_library(t: Tables) -> DataFrame:
    return t.user_games.join(account_owner(t), "linked_account_id", "inner")


def user_summary(t: Tables) -> DataFrame:
    """Library totals per user, including games without achievements."""
    agg = (_user_library(t).groupBy("user_id")
           .agg(F.count_distinct("platform_game_id").alias("total_games"),
                F.sum("earned_achievements").alias("total_earned"),
                F.sum("total_achievements").alias("total_possible"),
                F.count_if(F.col("completion_pct") == 100).alias("perfect_games"),
                F.sum("playtime_minutes").alias("total_playtime_minutes")))
    out = _user_ids(t).join(agg, "user_id", "left").na.fill(
        0, ["total_games", "total_earned", "total_possible", "perfect_games",
            "total_playtime_minutes"])
    return out.select(
        "user_id", F.col("total_games").cast("long"), F.col("total_earned").cast("long"),
        F.col("total_possible").cast("long"),
        exact_pct(F.col("total_earned"), F.col("total_possible"), 1).alias("overall_pct"),
        F.col("perfect_games").cast("long"), F.col("total_playtime_minutes").cast("long"))


def platform_summary(t: Tables) -> DataFrame:
    """Per user and platform totals, last successful sync and most-played flag."""
    games = t.platform_games.select(F.col("id").alias("platform_game_id"), "platform")
    agg = (_user_library(t).join(games, "platform_game_id", "inner")
           .groupBy("user_id", "platform")
           .agg(F.count(F.lit(1)).alias("games"),
                F.sum("earned_achievements").cast("long").alias("earned"),
                F.sum("total_achievements").cast("long").alias("possible"),
                F.sum("playtime_minutes").cast("long").alias("playtime_minutes")))
    runs = (t.sync_runs.filter(F.col("status") == "ok")
            .select(F.col("linked_account_id"), "platform", "finished_at")
            .join(account_owner(t), "linked_account_id", "inner")
            .groupBy("user_id", "platform").agg(F.max("finished_at").alias("last_sync")))
    out = agg.join(runs, ["user_id", "platform"], "left")
    best = F.max(F.coalesce(F.col("playtime_minutes"), F.lit(0))).over(Window.partitionBy("user_id"))
    return out.select(
        "user_id", "platform", F.col("games").cast("long"), "earned", "possible",
        exact_pct(F.col("earned"), F.col("possible"), 1).alias("pct"), "playtime_minutes",
        "last_sync",
        ((F.coalesce(F.col("playtime_minutes"), F.lit(0)) == best) & (best > 0)).alias("most_played"))


def general_stats(t: Tables) -> DataFrame:
    """Completion statistics over each user's games that have achievements."""
    lib = _user_library(t).filter(F.col("total_achievements") > 0)
    pct = F.col("completion_pct")
    agg = (lib.groupBy("user_id")
           .agg(F.sum("earned_achievements").alias("unlocked"),
                F.sum(F.col("total_achievements") - F.col("earned_achievements")).alias("locked"),
                F.sum("total_achievements").alias("_total"),
                F.count(F.lit(1)).alias("games"),
                F.count_if(pct == 100).alias("mastered"),
                F.count_if((pct >= 80) & (pct < 100)).alias("finished"),
                F.sum(tenths(pct)).alias("_pct_tenths"),
                F.count_if(F.col("earned_achievements") > 0).alias("active"),
                F.count_if(F.col("earned_achievements") == 0).alias("untouched")))
    out = _user_ids(t).join(agg, "user_id", "left").na.fill(
        0, ["unlocked", "locked", "_total", "games", "mastered", "finished", "_pct_tenths",
            "active", "untouched"])
    return out.select(
        "user_id", F.col("unlocked").cast("long"), F.col("locked").cast("long"),
        F.col("games").cast("long"), F.col("mastered").cast("long"),
        F.col("finished").cast("long"),
        exact_mean_1dp(F.col("_pct_tenths"), F.col("games")).alias("avg_completion"),
        exact_pct(F.col("unlocked"), F.col("_total"), 2).alias("absolute_completion"),
        F.col("active").cast("long"), F.col("untouched").cast("long"))


def rarity_breakdown(t: Tables) -> DataFrame:
    """Unlocks per rarity tier with a whole-number share, rarest first."""
    ach = (t.achievements.filter(F.col("rarity_pct").isNotNull())
           .select(F.col("id").alias("achievement_id"), "rarity_pct"))
    per_tier = (unlocked_states(t).select("linked_account_id", "achievement_id")
                .join(ach, "achievement_id", "inner")
                .groupBy("linked_account_id")
                .agg(*[F.count_if(tier_flag(F.col("rarity_pct"), name)).alias(name)
                       for name, *_ in TIERS])
                .join(account_owner(t), "linked_account_id", "inner")
                .groupBy("user_id").agg(*[F.sum(name).alias(name) for name, *_ in TIERS]))
    stack = ", ".join(f"'{name}', {order}, `{name}`" for name, _, _, order in TIERS)
    long = per_tier.selectExpr("user_id", f"stack({len(TIERS)}, {stack}) as (tier, tier_order, unlocks)")
    total = sum((F.col(name) for name, *_ in TIERS), F.lit(0))
    long = long.join(per_tier.select("user_id", total.alias("_all")), "user_id")
    return (long.filter(F.col("unlocks") > 0)
            .select("user_id", "tier", F.col("tier_order").cast("int"),
                    F.col("unlocks").cast("long"),
                    F.floor((F.col("unlocks") * 200 + F.col("_all")) / (F.col("_all") * 2))
                    .cast("int").alias("share")))


def game_rarity_points(t: Tables) -> DataFrame:
    """Per account and game: unlocks per rarity tier and native points."""
    ach = t.achievements.select(F.col("id").alias("achievement_id"), "platform_game_id",
                                "rarity_pct", "points")
    rows = unlocked_states(t).select("linked_account_id", "achievement_id").join(ach, "achievement_id")
    return (rows.groupBy("linked_account_id", "platform_game_id")
            .agg(*[F.count_if(tier_flag(F.col("rarity_pct"), name)).cast("long").alias(name.lower())
                   for name, *_ in TIERS],
                 F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("native_points")))


# Completion bracket labels, in evaluation order (bracket_order 1..6).
BRACKETS = ["0%", "1-25%", "25-50%", "50-75%", "75-99%", "100%"]


def _bracket(p):
    return (F.when(p == 0, F.lit(1)).when(p <= 25, F.lit(2)).when(p <= 50, F.lit(3))
            .when(p <= 75, F.lit(4)).when(p < 100, F.lit(5)).otherwise(F.lit(6)))


def completion_histogram(t: Tables) -> DataFrame:
    """Games with achievements per completion bracket; all six always present."""
    lib = _user_library(t).filter(F.col("total_achievements") > 0)
    counts = (lib.groupBy("user_id", _bracket(F.col("completion_pct")).alias("bracket_order"))
              .agg(F.count(F.lit(1)).alias("games")))
    labels = F.array(*[F.struct(F.lit(label).alias("bracket"), F.lit(i + 1).alias("bracket_order"))
                       for i, label in enumerate(BRACKETS)])
    grid = _user_ids(t).select("user_id", F.inline(labels))
    return (grid.join(counts, ["user_id", "bracket_order"], "left")
            .select("user_id", "bracket", F.col("bracket_order").cast("int"),
                    F.coalesce(F.col("games"), F.lit(0)).cast("long").alias("games")))


def daily_unlocks(t: Tables) -> DataFrame:
    """(user_id, day, unlocks) over all timed unlocks, from the stored totals
    when the catalogue has them."""
    stored = t.given("daily_totals")
    if stored is not None:
        return stored.filter(F.col("unlocks") > 0).select("user_id", "day", "unlocks")
    return (timed_unlocks(t).groupBy("user_id", F.to_date("unlocked_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("unlocks")))


def _running(df: DataFrame, value: str) -> DataFrame:
    w = (Window.partitionBy("user_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn("running_total", F.sum(value).over(w).cast("long"))


def unlock_progression(t: Tables) -> DataFrame:
    """Monthly unlock counts and running total per user (empty months omitted)."""
    monthly = (daily_unlocks(t).groupBy("user_id", F.trunc("day", "month").alias("month"))
               .agg(F.sum("unlocks").cast("long").alias("unlocks")))
    return _running(monthly, "unlocks").select("user_id", "month", "unlocks", "running_total")


def _timed_with_points(t: Tables) -> DataFrame:
    ach = t.achievements.select(F.col("id").alias("achievement_id"), "points")
    return timed_unlocks(t).join(ach, "achievement_id", "left")


def points_progression(t: Tables) -> DataFrame:
    """Monthly native points of timed unlocks and running total per user."""
    ach = t.achievements.select(F.col("id").alias("achievement_id"), "points")
    monthly = (timed_unlocks(t).join(ach, "achievement_id", "inner")
               .groupBy("user_id", F.trunc(F.to_date("unlocked_at"), "month").alias("month"))
               .agg(F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points")))
    return _running(monthly, "points").select("user_id", "month", "points", "running_total")


def best_periods(t: Tables) -> DataFrame:
    """Busiest unlock day and month per user, ties to the earliest."""
    daily = daily_unlocks(t)
    epoch = F.lit("1970-01-01").cast("date")
    best_day = daily.groupBy("user_id").agg(
        F.max(F.struct(F.col("unlocks"), F.negative(F.datediff("day", epoch)).alias("d"),
                       F.col("day"))).alias("b"))
    monthly = daily.groupBy("user_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("unlocks").alias("unlocks"))
    best_month = monthly.groupBy("user_id").agg(
        F.max(F.struct(F.col("unlocks"), F.negative(F.datediff("month", epoch)).alias("d"),
                       F.col("month"))).alias("m"))
    return best_day.join(best_month, "user_id").select(
        "user_id", F.col("b.day").alias("best_day"), F.col("b.unlocks").cast("long").alias("best_day_count"),
        F.col("m.month").alias("best_month"), F.col("m.unlocks").cast("long").alias("best_month_count"))


def year_series(t: Tables) -> DataFrame:
    """Twelve zero-filled months of unlocks and native points per active year."""
    monthly = (_timed_with_points(t)
               .groupBy("user_id", F.year("unlocked_at").alias("year"),
                        F.month("unlocked_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("unlocks"),
                    F.coalesce(F.sum("points"), F.lit(0)).alias("points")))
    years = monthly.select("user_id", "year").distinct()
    grid = years.select("user_id", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return (grid.join(monthly, ["user_id", "year", "month"], "left")
            .select("user_id", F.col("year").cast("int"), F.col("month").cast("int"),
                    F.coalesce(F.col("unlocks"), F.lit(0)).cast("long").alias("unlocks"),
                    F.coalesce(F.col("points"), F.lit(0)).cast("long").alias("points")))


def on_this_day(t: Tables, as_of=None) -> DataFrame:
    """Unlocks from earlier years on the reference date's month and day."""
    day = as_date(as_of)
    rows = timed_unlocks(t).filter(
        (F.month("unlocked_at") == day.month) & (F.dayofmonth("unlocked_at") == day.day)
        & (F.to_date("unlocked_at") != F.lit(day)))
    ach = t.achievements.select(F.col("id").alias("achievement_id"), "platform_game_id",
                                F.col("name").alias("achievement_name"))
    games = t.platform_games.select(F.col("id").alias("platform_game_id"),
                                    F.col("name").alias("game_name"), "platform")
    return (rows.join(ach, "achievement_id").join(games, "platform_game_id")
            .select("user_id", "linked_account_id", "achievement_id", "unlocked_at",
                    (F.lit(day.year) - F.year("unlocked_at")).cast("int").alias("years_ago"),
                    "achievement_name", "game_name", "platform"))


def longest_streak(t: Tables) -> DataFrame:
    """Longest run of consecutive unlock days per user over all history."""
    days = daily_unlocks(t).select("user_id", "day")
    return longest_run(day_runs(days, "user_id"), "user_id").select(
        "user_id", "streak_start", "streak_end", F.col("days").cast("int"))


def user_statistics_report(t: Tables, as_of=None) -> DataFrame:
    """One statistics row per user: completion stats, busiest day, longest
    streak and anniversary count."""
    stats = general_stats(t).select("user_id", "unlocked", "games", "mastered", "avg_completion")
    best = best_periods(t).select("user_id", "best_day", "best_day_count")
    streak = longest_streak(t).select("user_id", F.col("days").alias("longest_streak_days"))
    anniv = (on_this_day(t, as_of).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("anniversaries")))
    out = (stats.join(best, "user_id", "left").join(streak, "user_id", "left")
           .join(anniv, "user_id", "left"))
    return out.select(
        "user_id", "unlocked", "games", "mastered", "avg_completion", "best_day",
        F.coalesce(F.col("best_day_count"), F.lit(0)).cast("long").alias("best_day_count"),
        F.coalesce(F.col("longest_streak_days"), F.lit(0)).cast("int").alias("longest_streak_days"),
        F.coalesce(F.col("anniversaries"), F.lit(0)).cast("long").alias("anniversaries"))


def platform_top_games(t: Tables, k: int = 50) -> DataFrame:
    """Per user and platform, the k games with achievements with the most earned."""
    games = t.platform_games.select(F.col("id").alias("platform_game_id"), "platform")
    lib = (_user_library(t).filter(F.col("total_achievements") > 0)
           .join(games, "platform_game_id", "inner"))
    ranked = top_k(lib, ["user_id", "platform"],
                   [F.col("earned_achievements").desc(), F.col("platform_game_id"),
                    F.col("linked_account_id")], k)
    return ranked.select("user_id", "platform", F.col("rank").cast("int"), "platform_game_id",
                         "linked_account_id", F.col("earned_achievements").alias("earned"),
                         F.col("total_achievements").alias("total"), "completion_pct")


def sync_health(t: Tables) -> DataFrame:
    """Per platform: accounts, accounts in error, runs by status, last good finish."""
    acc = (t.linked_accounts.filter(F.col("platform").isNotNull()).groupBy("platform")
           .agg(F.count(F.lit(1)).alias("accounts"),
                F.count_if(F.col("status") == "error").alias("accounts_in_error")))
    runs = (t.sync_runs.filter(F.col("platform").isNotNull()).groupBy("platform")
            .agg(F.count_if(F.col("status") == "ok").alias("runs_ok"),
                 F.count_if(F.col("status") == "error").alias("runs_error"),
                 F.count_if(F.col("status") == "running").alias("runs_running"),
                 F.max(F.when(F.col("status") == "ok", F.col("finished_at"))).alias("last_ok_finished_at")))
    out = acc.join(runs, "platform", "full_outer")
    return out.select("platform", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                    for c in ("accounts", "accounts_in_error", "runs_ok",
                                              "runs_error", "runs_running")],
                      "last_ok_finished_at")


user_summary_job = table_job(user_summary)
platform_summary_job = table_job(platform_summary)
general_stats_job = table_job(general_stats)
rarity_breakdown_job = table_job(rarity_breakdown)
game_rarity_points_job = table_job(game_rarity_points)
completion_histogram_job = table_job(completion_histogram)
unlock_progression_job = on_stored_totals(unlock_progression)
points_progression_job = table_job(points_progression)
best_periods_job = on_stored_totals(best_periods)
year_series_job = table_job(year_series)
on_this_day_job = table_job(on_this_day)
longest_streak_job = on_stored_totals(longest_streak)
user_statistics_report_job = table_job(user_statistics_report)
platform_top_games_job = table_job(platform_top_games)
sync_health_job = table_job(sync_health)
