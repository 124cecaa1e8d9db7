"""Properties: rounding equals Python's rules, results ignore partitioning,
merges and dedupes are idempotent."""

import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from questlog.functions.numbers import exact_pct, stored_completion_pct
from questlog.plans import dedupe, leaderboard, statistics, sync
from questlog.sources.model import Tables
from tests.builders import account, achievement, game, library, tables, ts, unlock, user


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3000), st.integers(0, 3000)), min_size=50, max_size=300))
def test_percentages_match_python(spark, pairs):
    pairs = [(min(e, t), t) for e, t in pairs] + [(1, 16), (2999, 3000), (0, 0), (7, 8)]
    df = spark.createDataFrame(pairs, "e int, t int")
    got = df.select("e", "t", stored_completion_pct(F.col("e"), F.col("t")).alias("s"),
                    exact_pct(F.col("e"), F.col("t"), 1).alias("x")).collect()
    for r in got:
        stored = Decimal(0) if r.t == 0 else Decimal(str(round(r.e / r.t * 100, 1)))
        exact = Decimal(0) if r.t == 0 else (Decimal(r.e) * 100 / Decimal(r.t)).quantize(Decimal("0.1"), ROUND_HALF_UP)
        assert (r.s, r.x) == (stored, exact), (r.e, r.t)


def _random_world(spark, seed):
    rnd = random.Random(seed)
    users = [user(u, share=rnd.random() < 0.7) for u in range(1, 30)]
    accounts = [account(100 + u, u, rnd.choice(["steam", "xbox", "psn"])) for u in range(1, 30)]
    accounts += [account(200 + u, u, "xbox") for u in range(1, 30, 4)] + [account(999, None)]
    games = [game(g, rnd.choice(["steam", "xbox", "psn"]), name=f"G{g % 7}", total=rnd.choice([0, 5, 10]))
             for g in range(1, 25)]
    achs = [achievement(a, rnd.randint(1, 24), rarity=rnd.choice([None, 0.5, 3.0, 15.0, 40.0, 80.0]),
                        points=rnd.choice([None, 10, 50]), name=rnd.choice(["A b", "a-b", "Cé", None, "X"]))
            for a in range(1, 120)]
    lib = {(a["id"], rnd.randint(1, 24)) for a in accounts for _ in range(3)}
    ug = [library(acc, g, e, 10) for acc, g in lib for e in [rnd.randint(0, 10)]]
    ua = {(a["id"], rnd.randint(1, 119)) for a in accounts for _ in range(8)}
    uas = [unlock(acc, x, f"2024-0{rnd.randint(1, 9)}-1{rnd.randint(0, 9)} 10:00" if rnd.random() < 0.9 else None,
                  unlocked=rnd.random() < 0.8) for acc, x in ua]
    return tables(spark, users=users, linked_accounts=accounts, platform_games=games, achievements=achs,
                  user_games=ug, user_achievements=uas)


def _repartitioned(t: Tables, n: int) -> Tables:
    names = ["users", "linked_accounts", "platform_games", "achievements", "user_games", "user_achievements"]
    return t.with_frames(**{name: getattr(t, name).repartition(n) for name in names})


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_ignore_partitioning(spark):
    t = _random_world(spark, 7)
    for job in (leaderboard.leaderboard, leaderboard.shared_games, leaderboard.leaderboard_rank,
                statistics.general_stats, statistics.longest_streak, statistics.best_periods,
                dedupe.dedupe_achievements, dedupe.dedupe_accounts):
        assert _rows(job(_repartitioned(t, 1))) == _rows(job(_repartitioned(t, 7))), job.__name__


def test_merges_and_dedupes_are_idempotent(spark):
    t = _random_world(spark, 11)
    stg = [{"account_id": 100 + (i % 29) + 1, "platform": "steam", "platform_app_id": str(1 + i % 24),
            "platform_ach_id": f"a{1 + i % 119}", "unlocked": i % 3 != 0, "unlocked_at": ts("2024-10-01"),
            "fetched_at": ts(f"2024-11-0{1 + i % 9}")} for i in range(200)]
    from tests.builders import frame
    t = t.with_frames(stg_achievements=frame(spark, "stg_achievements", stg))
    once = sync.next_user_achievements(t)
    twice = sync.next_user_achievements(t.with_frames(user_achievements=once))
    assert _rows(once) == _rows(twice)
    keep = dedupe.dedupe_achievements(t)
    survivors = t.achievements.join(keep.filter("keep").select("id"), "id", "left_semi")
    again = dedupe.dedupe_achievements(t.with_frames(achievements=survivors))
    assert again.filter(~F.col("keep")).count() == 0
