"""Physical plan checks: no Cartesian products, Python only where intended,
filters and column pruning reaching the Parquet scan."""

import contextlib
import io
import os
import re

import pytest

from questlog.plans import leaderboard, statistics
from questlog.sources.model import Tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    t = Tables.read(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(statistics.general_stats(t))
    assert ("ReadSchema: struct<linked_account_id:bigint,earned_achievements:int,total_achievements:int,"
            "completion_pct:decimal(9,1)>") in text
    assert "GreaterThan(total_achievements,0)" in text
    text = plan_text(leaderboard.score_unlocks(t))
    assert "EqualTo(unlocked,true)" in text
    assert "ReadSchema: struct<id:bigint,rarity_pct:double>" in text


def body_shuffles(text):
    """Plan nodes that move a response body across the network: exchanges
    with a body column, or partial aggregates whose buffer holds one."""
    found = []
    text = re.sub(r"xxhash64\(body#\d+, \d+\)", "hash", text)
    for node in text.split("\n\n"):
        head = node.split("\n")[0].lstrip("(0123456789) ")
        if head.startswith("Exchange") and "body#" in node:
            found.append(head)
        if "Aggregate" in head and "partial_" in node and "body#" in node.split("Functions")[-1].split("\n")[0]:
            found.append(head)
    return found


def test_body_shuffle_check_catches_a_body_carried_in_an_aggregate(spark, data_root):
    from questlog.operators.latest import pick_max
    t = Tables.read(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(pick_max(t.landed_responses, ["account_id", "request_key"], ["fetched_at"], ["body"]))
    assert body_shuffles(plan) != []
