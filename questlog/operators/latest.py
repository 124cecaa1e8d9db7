"""Pick one row per key by an ordering, as an aggregate.

``max(struct(order..., values...))`` is a declarative aggregate, so Spark
combines it map-side before the shuffle: a hot key (one title fetched by a
third of all accounts) sends one partial row per task, not all of its rows.
A window ``row_number`` would instead sort every row of the key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` entries are compared left to right, NULL lowest; wrap an entry
    in ``F.negative`` or compare a flag to pick smallest. The value columns
    are appended to the ordering so exact ties resolve deterministically.
    """
    order_cols = [_col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    value_cols = [F.col(v).alias(v) for v in values]
    packed = F.struct(*order_cols, *value_cols)
    out = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return out.select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def pick_min(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             values: Sequence[str]) -> DataFrame:
    """As :func:`pick_max`, the row with the smallest ``order`` tuple (NULL lowest)."""
    order_cols = [_col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    value_cols = [F.col(v).alias(v) for v in values]
    packed = F.struct(*order_cols, *value_cols)
    out = df.groupBy(*keys).agg(F.min(packed).alias("_w"))
    return out.select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])
