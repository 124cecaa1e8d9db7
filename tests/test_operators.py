"""Building blocks: distributed positions, latest-row picks, day runs."""

import datetime as dt

from questlog.operators.islands import day_runs, longest_run
from questlog.operators.latest import pick_max


def test_pick_max_breaks_ties_by_order_then_values(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 4, "z"), (2, None, "n")], "k long, o long, v string")
    assert {r.k: r.v for r in pick_max(df, ["k"], ["o"], ["v"]).collect()} == {1: "b", 2: "n"}


def test_day_runs_and_longest(spark):
    d = dt.date
    days = spark.createDataFrame([(1, d(2024, 2, 28)), (1, d(2024, 2, 29)), (1, d(2024, 3, 1)), (1, d(2024, 3, 5)),
                                  (2, d(2024, 1, 1)), (2, d(2024, 1, 3))], "u long, day date")
    runs = sorted((r.u, r.run_start, r.days) for r in day_runs(days, "u").collect())
    assert runs[0] == (1, d(2024, 2, 28), 3)
    best = {r.u: (r.streak_start, r.days) for r in longest_run(day_runs(days, "u"), "u").collect()}
    assert best == {1: (d(2024, 2, 28), 3), 2: (d(2024, 1, 1), 1)}
