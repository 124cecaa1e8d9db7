"""Joins and row sets shared by many jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.functions.timeutil import as_datetime, ts_literal
from questlog.sources.model import Tables


def requester_id(t: Tables, requester: int | None) -> Column:
    """The requesting user id; by default the smallest user id (a scalar
    subquery, so the plan stays lazy). The subquery is built once per
    catalogue, so every use in one plan refers to the same subquery."""
    if requester is not None:
        return F.lit(int(requester)).cast("long")
    cached = getattr(t, "_default_requester", None)
    if cached is None:
        cached = t.users.agg(F.min("id")).scalar()
        t._default_requester = cached
    return cached


def visible_user_rows(t: Tables, requester: int | None) -> DataFrame:
    """Users a requester may see: opted in, or the requester."""
    req = requester_id(t, requester)
    return (t.users
            .filter(F.coalesce(F.col("share_stats"), F.lit(False)) | (F.col("id") == req))
            .select(F.col("id").alias("user_id"), "username", "display_name",
                    (F.col("id") == req).alias("is_requester")))


def account_owner(t: Tables) -> DataFrame:
    """(linked_account_id, user_id) for accounts that belong to a user."""
    return (t.linked_accounts.filter(F.col("user_id").isNotNull())
            .select(F.col("id").alias("linked_account_id"), "user_id"))


def unlocked_states(t: Tables) -> DataFrame:
    return t.user_achievements.filter(F.col("unlocked") == F.lit(True))


def timed_unlocks(t: Tables) -> DataFrame:
    """Unlocked rows with a time, tagged with their user:
    user_id, linked_account_id, achievement_id, unlocked_at."""
    ua = (unlocked_states(t).filter(F.col("unlocked_at").isNotNull())
          .select("linked_account_id", "achievement_id", "unlocked_at"))
    return ua.join(account_owner(t), "linked_account_id", "inner")


def window_start(as_of, since) -> Column | None:
    """Start instant of a trailing window: 'week' = 7 days, 'month' = 30 days
    before ``as_of``; a timestamp is used as is; None means all time."""
    if since is None:
        return None
    if isinstance(since, str) and since in ("week", "month"):
        days = 7 if since == "week" else 30
        return ts_literal(as_datetime(as_of) - dt.timedelta(days=days))
    return ts_literal(as_datetime(since))


def game_dim(t: Tables, platform: str | None = None) -> DataFrame:
    g = t.platform_games
    if platform is not None:
        g = g.filter(F.col("platform") == F.lit(platform))
    return g
