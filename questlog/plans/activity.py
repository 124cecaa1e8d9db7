"""Activity views: daily heatmap, calendar, streaks and the grouped unlock feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.functions.timeutil import as_datetime, ts_literal
from questlog.operators.islands import day_runs
from questlog.operators.paging import top_k
from questlog.plans.common import account_owner, timed_unlocks
from questlog.plans.daily import on_stored_totals
from questlog.sources.model import Tables, table_job

HEATMAP_DAYS = 371  # 53 weeks


def daily_heatmap(t: Tables, as_of=None) -> DataFrame:
    """Timed unlocks per user and UTC day since ``as_of`` minus 53 weeks.

    The cutoff is an instant, so the first day may be partial; there is no
    upper bound.
    """
    start = as_datetime(as_of) - dt.timedelta(days=HEATMAP_DAYS)
    stored, recent = t.given("daily_totals"), F.col("unlocked_at") >= ts_literal(start)
    if stored is not None:
        midnight = dt.datetime.combine(start.date(), dt.time())
        whole = stored.filter((F.col("unlocks") > 0) & (F.col("day") >= F.lit(start.date()))).select("user_id", "day", "unlocks")
        if start == midnight:
            return whole
        # Totals can't tell which unlocks of the first day came after the cutoff.
        recent = recent & (F.col("unlocked_at") < ts_literal(midnight + dt.timedelta(days=1)))
    counted = (timed_unlocks(t).filter(recent).groupBy("user_id", F.to_date("unlocked_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("unlocks")))
    return counted if stored is None else whole.filter(F.col("day") > F.lit(start.date())).unionByName(counted)


def _calendar_bounds(as_of) -> tuple[dt.date, dt.date, dt.date]:
    today = as_datetime(as_of).date()
    end = today + dt.timedelta(days=(5 - today.weekday()) % 7)  # Saturday on or after today
    return today, end - dt.timedelta(days=HEATMAP_DAYS - 1), end


def heatmap_calendar(t: Tables, as_of=None) -> DataFrame:
    """The heatmap zero-filled onto 53 Sunday-start weeks ending this Saturday."""
    today, first, last = _calendar_bounds(as_of)
    grid = t.users.select(F.col("id").alias("user_id"),
                          F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    counts = daily_heatmap(t, as_of)
    u = F.coalesce(F.col("unlocks"), F.lit(0)).cast("long")
    offset = F.datediff(F.col("day"), F.lit(first))
    return (grid.join(counts, ["user_id", "day"], "left")
            .select("user_id", "day", (offset / 7).cast("int").alias("week"),
                    (offset % 7).cast("int").alias("weekday"), u.alias("unlocks"),
                    F.when(u == 0, 0).when(u <= 2, 1).when(u <= 5, 2).when(u <= 10, 3)
                    .otherwise(4).cast("int").alias("level"),
                    (F.col("day") > F.lit(today)).alias("is_future")))


def recent_streaks(t: Tables, as_of=None) -> DataFrame:
    """Longest run within the heatmap window and the current run, per user.

    The current run counts back from today, or from yesterday when today has
    no unlock; otherwise it is 0.
    """
    today = as_datetime(as_of).date()
    yesterday = today - dt.timedelta(days=1)
    runs = day_runs(daily_heatmap(t, as_of).select("user_id", "day"), "user_id")

    def back_from(day):
        d = F.lit(day)
        return F.when((F.col("run_start") <= d) & (F.col("run_end") >= d),
                      F.datediff(d, F.col("run_start")) + 1)

    per_user = runs.groupBy("user_id").agg(
        F.max("days").alias("longest_run"),
        F.max(back_from(today)).alias("_t"), F.max(back_from(yesterday)).alias("_y"))
    users = t.users.select(F.col("id").alias("user_id"))
    return (users.join(per_user, "user_id", "left")
            .select("user_id", F.coalesce(F.col("longest_run"), F.lit(0)).cast("int").alias("longest_run"),
                    F.coalesce(F.col("_t"), F.col("_y"), F.lit(0)).cast("int").alias("current_run")))


def activity_feed(t: Tables, groups: int = 40, icons_per_group: int = 6) -> DataFrame:
    """Unlocks grouped by game and day, newest groups first, with up to six
    newest achievement icons and the game's art."""
    ach = t.achievements.select(F.col("id").alias("achievement_id"), "platform_game_id",
                                F.col("icon_url").alias("ach_icon"))
    games = t.platform_games.select(
        F.col("id").alias("platform_game_id"), F.col("name").alias("game_name"),
        F.when(F.coalesce(F.col("sgdb_cover_url"), F.lit("")) != "", F.col("sgdb_cover_url"))
        .otherwise(F.col("icon_url")).alias("art"))
    rows = (timed_unlocks(t).join(ach, "achievement_id").join(games, "platform_game_id")
            .withColumn("day", F.to_date("unlocked_at")))
    key = ["user_id", "platform_game_id", "day"]
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("unlocks"))
    newest = top_k(rows.filter(F.col("ach_icon").isNotNull()), key,
                   [F.col("unlocked_at").desc(), F.col("achievement_id")], icons_per_group, "_r")
    icons = (newest.groupBy(*key)
             .agg(F.sort_array(F.collect_list(F.struct("_r", "ach_icon"))).alias("_icons"))
             .select(*key, F.transform("_icons", lambda s: s["ach_icon"]).alias("icons")))
    ranked = top_k(counts, ["user_id"],
                   [F.col("day").desc(), F.col("unlocks").desc(), F.col("platform_game_id")],
                   groups, "feed_rank")
    dims = games.select("platform_game_id", "game_name", "art")
    return (ranked.join(icons, key, "left").join(dims, "platform_game_id")
            .select("user_id", F.col("feed_rank").cast("int"), "platform_game_id", "game_name",
                    "day", F.col("unlocks").cast("long"),
                    F.coalesce(F.col("icons"), F.array().cast("array<string>")).alias("icons"),
                    "art"))


def activity_report(t: Tables, as_of=None) -> DataFrame:
    """One activity row per user: window unlocks, active days, runs, playtime."""
    heat = (daily_heatmap(t, as_of).groupBy("user_id")
            .agg(F.sum("unlocks").alias("window_unlocks"), F.count(F.lit(1)).alias("active_days")))
    play = (t.user_games.join(account_owner(t), "linked_account_id").groupBy("user_id")
            .agg(F.sum("playtime_minutes").alias("total_playtime_minutes")))
    out = (recent_streaks(t, as_of).join(heat, "user_id", "left").join(play, "user_id", "left"))
    return out.select(
        "user_id", F.coalesce(F.col("window_unlocks"), F.lit(0)).cast("long").alias("window_unlocks"),
        F.coalesce(F.col("active_days"), F.lit(0)).cast("long").alias("active_days"),
        "longest_run", "current_run",
        F.coalesce(F.col("total_playtime_minutes"), F.lit(0)).cast("long").alias("total_playtime_minutes"))


daily_heatmap_job = on_stored_totals(daily_heatmap)
heatmap_calendar_job = table_job(heatmap_calendar)
recent_streaks_job = on_stored_totals(recent_streaks)
activity_feed_job = table_job(activity_feed)
activity_report_job = table_job(activity_report)
