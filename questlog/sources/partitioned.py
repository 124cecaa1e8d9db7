"""A versioned table whose rounds rewrite only the partitions that they touch.

The table is cut into partitions by a hash of some of its key columns. A version
is a list that names, for each partition, the round that wrote it last:

    <root>/data/holder=<round>/part=<number>/...   rows
    <root>/commits/version=<round>/...             holder and number of each partition

A round writes its changes once, joins them with the partitions that their keys
fall in, writes these anew and then commits its list. All other partitions are
taken over by name. Earlier versions stay readable, and a round that stops
half-way leaves them as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

#: Input bytes for each partition, and the most partitions of a table.
PART_BYTES = 32 << 20
MOST_PARTS = 20_000


def parts_for(size: int) -> int:
    """Number of partitions for a table of ``size`` bytes."""
    return min(MOST_PARTS, 1 + size // PART_BYTES)


class PartitionedTable:
    """Versions of one table under ``root``.

    ``key`` identifies a row. Rows are dealt out by the columns ``dealt_by``, a
    part of the key that the rows of one round have in common.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: Sequence[str], dealt_by: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.dealt_by = list(dealt_by)

    def _live(self, version: str) -> DataFrame:
        """``holder, part, parts``: who holds each partition; one row has no partition."""
        commits = f"{self.root}/commits"
        return (self.spark.read.schema("holder string, part int, parts int, version string")
                .option("basePath", commits).json(f"{commits}/version={version}")
                .where(F.col("version") == version).drop("version"))

    def is_committed(self, version: str) -> bool:
        try:
            return not self._live(version).isEmpty()
        except AnalysisException:
            return False

    def _rows(self, live: DataFrame) -> DataFrame:
        """Rows of the partitions in ``live``; other partitions are pruned at run time."""
        holders = [row.holder for row in live.where("part is not null").select("holder").distinct().collect()]
        if not holders:
            return self.spark.createDataFrame([], self.schema)
        schema = StructType([*self.schema, *StructType().add("holder", StringType()).add("part", IntegerType())])
        data = self.spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(
            *(f"{self.root}/data/holder={holder}" for holder in holders))
        return data.join(F.broadcast(live.select("holder", "part")), ["holder", "part"]).select(self.schema.names)

    def read(self, version: str) -> DataFrame:
        return self._rows(self._live(version))

    def _placed(self, rows: DataFrame, parts: int) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.xxhash64(*self.dealt_by), F.lit(parts)).cast("int"))

    def _write(self, version: str, rows: DataFrame, parts: int, taken_over: DataFrame | None) -> None:
        folder = f"{self.root}/data/holder={version}"
        # Rebalancing splits a partition that is much larger than the others over several tasks.
        (self._placed(rows.select(self.schema.names), parts).hint("rebalance", "part")
         .write.mode("overwrite").partitionBy("part").parquet(folder))
        own = self.spark.read.schema(StructType([*self.schema]).add("part", IntegerType())).parquet(folder)
        columns = [F.lit(version).alias("holder"), "part", F.lit(parts).alias("parts")]
        none = self.spark.range(1).select(F.lit(None).cast("int").alias("part"))
        live = own.select("part").distinct().unionByName(none).select(columns)
        if taken_over is not None:
            live = live.unionByName(taken_over)
        live.coalesce(1).write.mode("overwrite").json(f"{self.root}/commits/version={version}")

    def create(self, version: str, rows: DataFrame, parts: int) -> None:
        """Write all rows as a first version, unless it is there."""
        if not self.is_committed(version):
            self._write(version, rows, parts, None)

    def merge(self, version: str, parent: str, changes: DataFrame) -> None:
        """Make ``version`` from ``parent``, unless it is there.

        ``changes`` has the table's columns and ``is_delete``, one row per key.
        Rows of these keys are replaced, or removed if ``is_delete`` is true.
        """
        if self.is_committed(version):
            return
        live = self._live(parent)
        parts = live.agg(F.max("parts")).first()[0]
        noted = f"{self.root}/changes/{version}"
        self._placed(changes.select(*self.schema.names, "is_delete"), parts).write.mode("overwrite").parquet(noted)
        changes = self.spark.read.parquet(noted)
        touched = changes.select("part").distinct()
        current = self._rows(live.join(touched, "part", "left_semi"))
        kept = current.join(changes.select(self.key), self.key, "left_anti")
        rows = kept.unionByName(changes.where("not is_delete").select(self.schema.names))
        untouched = live.where("part is not null").join(touched, "part", "left_anti").select("holder", "part", "parts")
        self._write(version, rows, parts, untouched)
