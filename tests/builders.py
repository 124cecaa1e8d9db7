"""Build small model tables from Python rows for tests."""

from __future__ import annotations

import datetime as dt

from questlog.sources.model import SCHEMAS, Tables


def ts(text: str) -> dt.datetime:
    """Naive UTC datetime from 'YYYY-MM-DD[ HH:MM[:SS]]'."""
    fmt = {10: "%Y-%m-%d", 16: "%Y-%m-%d %H:%M", 19: "%Y-%m-%d %H:%M:%S"}[len(text)]
    return dt.datetime.strptime(text, fmt)


def frame(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows_by_table) -> Tables:
    """A catalogue with every model table, empty unless rows are given."""
    frames = {name: frame(spark, name, rows_by_table.get(name, [])) for name in SCHEMAS}
    return Tables(spark, frames)


def user(uid, share=True, name=None):
    return {"id": uid, "username": name or f"user{uid}", "share_stats": share}


def account(aid, uid, platform="steam", **kw):
    row = {"id": aid, "user_id": uid, "platform": platform, "external_id": f"ext{aid}", "enabled": True,
           "credentials": {}, "status": "connected", "created_seq": aid}
    row.update(kw)
    return row


def game(gid, platform="steam", name=None, total=10, **kw):
    row = {"id": gid, "platform": platform, "platform_app_id": str(gid), "name": name or f"Game {gid}",
           "total_achievements": total}
    row.update(kw)
    return row


def achievement(aid, gid, rarity=None, points=None, name=None, **kw):
    row = {"id": aid, "platform_game_id": gid, "platform_ach_id": f"a{aid}", "name": name or f"Ach {aid}",
           "rarity_pct": rarity, "points": points, "created_seq": aid}
    row.update(kw)
    return row


def unlock(acc, ach, at=None, unlocked=True):
    return {"linked_account_id": acc, "achievement_id": ach, "unlocked": unlocked,
            "unlocked_at": ts(at) if isinstance(at, str) else at}


def library(acc, gid, earned, total, pct=None, **kw):
    from decimal import Decimal
    if pct is None:
        pct = Decimal(0) if total == 0 else Decimal(str(round(earned / total * 100, 1)))
    row = {"linked_account_id": acc, "platform_game_id": gid, "earned_achievements": earned,
           "total_achievements": total, "completion_pct": Decimal(str(pct))}
    row.update(kw)
    return row
