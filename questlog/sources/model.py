"""Typed reads of the model tables.

Every table is read with an explicit schema, so a job never depends on
schema inference and Catalyst can prune columns and push filters into the
Parquet scan. ``Tables`` is a lazy catalogue: a table is only read when a
job touches it.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from questlog.session import ensure_utc

_S, _L, _I, _D, _B, _TS = (T.StringType(), T.LongType(), T.IntegerType(),
                           T.DoubleType(), T.BooleanType(), T.TimestampType())
PCT = T.DecimalType(9, 1)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("id", _L), ("username", _S), ("display_name", _S), ("avatar_url", _S),
                     ("share_stats", _B), ("created_at", _TS)),
    "linked_accounts": _schema(("id", _L), ("user_id", _L), ("platform", _S), ("external_id", _S),
                               ("display_name", _S), ("enabled", _B),
                               ("credentials", T.MapType(_S, _S)), ("status", _S),
                               ("last_error", _S), ("last_synced_at", _TS), ("created_at", _TS),
                               ("created_seq", _L)),
    "platform_games": _schema(("id", _L), ("platform", _S), ("platform_app_id", _S), ("name", _S),
                              ("icon_url", _S), ("igdb_id", _L), ("total_achievements", _I),
                              ("hltb_main", _D), ("hltb_extra", _D), ("hltb_complete", _D),
                              ("store_id", _S), ("xbox_pfn", _S), ("sgdb_cover_url", _S),
                              ("guide_links_fetched_at", _TS), ("guide_url", _S)),
    "achievements": _schema(("id", _L), ("platform_game_id", _L), ("platform_ach_id", _S),
                            ("name", _S), ("description", _S), ("icon_url", _S), ("points", _I),
                            ("rarity_pct", _D), ("guide_url", _S), ("created_seq", _L)),
    "user_games": _schema(("linked_account_id", _L), ("platform_game_id", _L),
                          ("playtime_minutes", _I), ("earned_achievements", _I),
                          ("total_achievements", _I), ("completion_pct", PCT),
                          ("last_played_at", _TS)),
    "user_achievements": _schema(("linked_account_id", _L), ("achievement_id", _L),
                                 ("unlocked", _B), ("unlocked_at", _TS)),
    "stg_achievements": _schema(("account_id", _L), ("platform", _S), ("platform_app_id", _S),
                                ("platform_ach_id", _S), ("name", _S), ("description", _S),
                                ("icon_url", _S), ("points", _I), ("rarity_pct", _D),
                                ("unlocked", _B), ("unlocked_at", _TS), ("fetched_at", _TS)),
    "stg_games": _schema(("account_id", _L), ("platform", _S), ("platform_app_id", _S),
                         ("name", _S), ("icon_url", _S), ("store_id", _S), ("xbox_pfn", _S),
                         ("playtime_minutes", _I), ("earned", _I), ("total", _I),
                         ("last_played_at", _TS), ("is_delete", _B), ("fetched_at", _TS)),
    "sync_runs": _schema(("id", _L), ("platform", _S), ("linked_account_id", _L),
                         ("started_at", _TS), ("finished_at", _TS), ("status", _S),
                         ("detail", _S)),
    "unlock_events": _schema(("seq", _L), ("user_id", _L), ("unlocked_at", _TS),
                             ("game_name", _S), ("platform", _S), ("platform_game_id", _L),
                             ("achievement_name", _S), ("icon_url", _S), ("points", _I)),
    "landed_responses": _schema(("platform", _S), ("account_id", _L), ("endpoint", _S),
                                ("request_key", _S), ("page", _I), ("status", _I),
                                ("fetched_at", _TS), ("body", _S)),
    "landed_details": _schema(("platform", _S), ("account_id", _L), ("endpoint", _S),
                              ("request_key", _S), ("page", _I), ("status", _I),
                              ("fetched_at", _TS), ("body", _S)),
    "account_requests": _schema(("request_id", _L), ("user_id", _L), ("platform", _S), ("external_id", _S),
                                ("credentials", T.MapType(_S, _S)), ("requested_at", _TS)),
    "icon_imports": _schema(("import_id", _L), ("account_id", _L), ("game_name", _S),
                            ("icons", T.ArrayType(_schema(("name", _S), ("icon_url", _S)))), ("imported_at", _TS)),
    "lookup_candidates": _schema(("provider", _S), ("target_id", _L), ("hit_rank", _I),
                                 ("rank", _I), ("candidate_id", _L),
                                 ("platform_ids", T.ArrayType(_I)), ("kind", _S), ("style", _S),
                                 ("dimensions", _S), ("url", _S), ("similarity", _D),
                                 ("main_story", _D), ("main_extra", _D), ("completionist", _D)),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset each)."""
    return os.path.join(data_dir, f"{name}.parquet")


class Tables:
    """Lazy catalogue of model DataFrames.

    Build it from a folder with :meth:`read`, or from DataFrames that are
    already in hand (tests, or the output of an earlier job).
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 data_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Tables":
        ensure_utc(spark)
        return cls(spark, data_dir=data_dir)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy of the catalogue with some tables replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, merged, self.data_dir)

    def given(self, name: str) -> DataFrame | None:
        """A derived table handed in with :meth:`with_frames`, if there is one."""
        return self._frames.get(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        frame = self._frames.get(name)
        if frame is None:
            if self.data_dir is None:
                raise KeyError(f"table {name} is not available")
            frame = self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.data_dir, name))
            self._frames[name] = frame
        return frame


def table_job(transform: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Turn ``transform(tables, **params)`` into ``job(spark, data_dir, **params)``."""

    @functools.wraps(transform)
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return transform(Tables.read(spark, data_dir), **params)

    job.__name__ = f"{transform.__name__}_job"
    job.__qualname__ = job.__name__
    return job
