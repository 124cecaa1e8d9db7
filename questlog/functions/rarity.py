"""Rarity tiers and rarity-weighted scores.

A tier is decided by the global unlock percent of an achievement: the
smaller the share of players who unlocked it, the rarer it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier table: (tier name, upper bound of rarity_pct, score, display order).
# An achievement falls in the first tier whose bound it does not exceed;
# anything above 50 (including values above 100) is Common.
TIERS = [
    ("Legendary", 1.0, 200, 1),
    ("Epic", 5.0, 100, 2),
    ("Rare", 20.0, 50, 3),
    ("Uncommon", 50.0, 25, 4),
    ("Common", None, 10, 5),
]
# Score of an unlock whose achievement has no known rarity.
UNKNOWN_RARITY_SCORE = 15


def _chain(rarity: Column, pick) -> Column:
    expr = None
    for name, bound, score, order in TIERS:
        value = F.lit(pick(name, score, order))
        if bound is None:
            expr = expr.otherwise(value)
        else:
            cond = rarity <= F.lit(bound)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def rarity_tier(rarity: Column) -> Column:
    """Tier name, NULL when rarity is NULL."""
    return F.when(rarity.isNotNull(), _chain(rarity, lambda n, s, o: n))


def tier_order(rarity: Column) -> Column:
    """1 (Legendary) .. 5 (Common), NULL when rarity is NULL."""
    return F.when(rarity.isNotNull(), _chain(rarity, lambda n, s, o: o))


def rarity_score(rarity: Column) -> Column:
    """Leaderboard score of one unlock."""
    return F.when(rarity.isNull(), F.lit(UNKNOWN_RARITY_SCORE)).otherwise(
        _chain(rarity, lambda n, s, o: s))


def tier_flag(rarity: Column, tier: str) -> Column:
    """True when ``rarity`` falls in ``tier`` (NULL rarity is in no tier)."""
    return F.coalesce(rarity_tier(rarity) == F.lit(tier), F.lit(False))
