"""Duplicate resolution: map every member of a group to the group's keeper."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keeper_map(df: DataFrame, id_col: str, group: Sequence[Column], preference: Sequence[Column]) -> DataFrame:
    """Return (id, keeper_id, keep) for every row of ``df``.

    The keeper of a group is the row with the greatest ``preference`` tuple
    (compared left to right; negate a column to prefer small values). The
    keeper is found with an aggregate, combined map-side, then joined back to
    the members on the group key.
    """
    keyed = df.select(F.col(id_col).alias("_id"),
                      *[g.alias(f"_g{i}") for i, g in enumerate(group)],
                      F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(preference)],
                               F.col(id_col).alias("_pid")).alias("_pref"))
    gcols = [f"_g{i}" for i in range(len(group))]
    keepers = keyed.groupBy(*gcols).agg(F.max("_pref").alias("_best"))
    m, k = keyed.alias("m"), keepers.alias("k")
    joined = m.join(k, [F.col(f"m.{g}").eqNullSafe(F.col(f"k.{g}")) for g in gcols], "inner")
    return joined.select(F.col("m._id").alias("id"), F.col("k._best._pid").alias("keeper_id"),
                         (F.col("m._id") == F.col("k._best._pid")).alias("keep"))
