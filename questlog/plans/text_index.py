"""Finding achievements by text through an index of three-letter sequences.

A text that matches '%query%' holds every three-letter sequence of the query's
literal parts. The index lists the achievements of each sequence, sorted, so a
search reads a few row groups instead of every name and description. It only
narrows the choice: the pattern itself is still tested on what is left.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.sources.model import Tables
from questlog.sources.store import TableStore, dataset_root, fingerprint

LETTERS = 3


def letter_index(achievements: DataFrame) -> DataFrame:
    """(letters, achievement_id) for names and descriptions in lower case."""
    def sequences(chars: Column) -> Column:
        starts = F.when(F.size(chars) >= LETTERS, F.sequence(F.lit(0), F.size(chars) - LETTERS))
        return F.array_distinct(F.transform(starts, lambda k: F.concat(*[F.get(chars, k + n) for n in range(LETTERS)])))

    chars = F.split(F.concat_ws("\n", F.lower("name"), F.lower("description")), "")
    # As a list of one, so that a text is split once and not for each of its letters.
    letters = F.get(F.transform(F.array(chars), sequences), 0)
    return (achievements.select(F.explode(letters).alias("letters"), F.col("id").alias("achievement_id"))
            .repartitionByRange("letters", "achievement_id").sortWithinPartitions("letters", "achievement_id"))


def needed_letters(query: str) -> list[str]:
    """Sequences that every match of a search text holds. '%' and '_' are
    wildcards; characters outside the basic plane aren't indexed."""
    parts = re.split("[%_\U00010000-\U0010ffff]", query.lower())
    return sorted({part[k:k + LETTERS] for part in parts for k in range(len(part) - LETTERS + 1)})


def narrowed(t: Tables, query: str | None) -> Tables:
    """The catalogue with only those achievements that may match, if it has an
    index (``achievement_letters``) and the query is long enough to use it."""
    index, letters = t.given("achievement_letters"), needed_letters(query or "")
    if index is None or not letters:
        return t
    found = (index.filter(F.col("letters").isin(letters)).groupBy(F.col("achievement_id").alias("id"))
             .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == len(letters)))
    return t.with_frames(achievements=t.achievements.join(found, "id", "left_semi"))


def on_text_index(transform: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Turn ``transform(tables, **params)`` into a job that searches for ``q``
    through a stored index, built when it is first needed."""
    @functools.wraps(transform)
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        t = Tables.read(spark, data_dir)
        if needed_letters(params.get("q") or ""):
            store = TableStore(spark, dataset_root(spark, data_dir, "text_index"))
            version = fingerprint(t.achievements)
            store.publish(version, {"letters": letter_index(t.achievements)})
            t = t.with_frames(achievement_letters=store.read("letters", version))
        return transform(t, **params)

    job.__name__ = job.__qualname__ = f"{transform.__name__}_job"
    return job
