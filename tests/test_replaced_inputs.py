"""Replaced inputs give new results; odd markup, long texts and searches keep their meaning."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from questlog.functions.text import ilike_anywhere
from questlog.sources import store


def award(title: str, attributes: str = "") -> str:
    """Made-up award markup for the test."""
    return f'<li class="award" {attributes}><div class="award-title"><a href="/a/x/">{title}</a></div>'


def test_version_changes_with_any_table_of_the_folder(spark, tmp_path):
    for name in ("users", "unlocks"):
        spark.range(5).write.parquet(f"{tmp_path}/{name}.parquet")
    users = spark.read.parquet(f"{tmp_path}/users.parquet")
    before = store.fingerprint(users)
    assert store.fingerprint(users) == before
    spark.range(9).write.mode("overwrite").parquet(f"{tmp_path}/unlocks.parquet")
    assert store.fingerprint(users) != before


def test_backslash_in_a_search_is_an_ordinary_character(spark):
    names = spark.createDataFrame([("A\\b",), ("ab",)], "name string")
    assert names.where(ilike_anywhere(F.col("name"), "a\\B")).count() == 1
