"""Versioned table writes on shared storage.

A job that produces the next version of several tables writes each table to
``<root>/<table>/v=<version>`` and then writes a commit marker
``<root>/_commits/v=<version>`` listing the table paths. Readers only follow
committed versions, so the tables of one round become visible together or
not at all; a job stopped half-way leaves uncommitted folders that the next
attempt overwrites. Re-running a committed version is a no-op.

The root lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local disk.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the session's checkpoint folder, else a
    folder under the SQL warehouse (also shared storage on a cluster)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_questlog_state")
    return root.rstrip("/")


#: Raise this when stored state can no longer be read by newer code.
STATE_FORMAT = 3


def dataset_root(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """State folder for one job over one input folder, under this state format."""
    place = data_dir if ":/" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/questlog/format-{STATE_FORMAT}/{purpose}/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared work root if unset."""
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd")
    except Exception:
        pass


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("json").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


class TableStore:
    """Committed table versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v={version}"

    def is_committed(self, version: str) -> bool:
        return _exists(self.spark, f"{self.root}/_commits/v={version}")

    def publish(self, version: str, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Write every table of a version, then commit them together."""
        paths = {name: self.path(name, version) for name in tables}
        if self.is_committed(version):
            return paths
        for name, df in tables.items():
            self.write(name, version, df)
        self.commit(version, tables)
        return paths

    def write(self, table: str, version: str, df: DataFrame) -> DataFrame:
        """Write one table of a version that is not committed yet, and read it back."""
        df.write.mode("overwrite").parquet(self.path(table, version))
        return self.read(table, version)

    def commit(self, version: str, tables: Iterable[str]) -> None:
        """Make the written tables of a version visible together."""
        paths = {name: self.path(name, version) for name in tables}
        marker = self.spark.createDataFrame(sorted(paths.items()), "table string, path string")
        marker.coalesce(1).write.mode("overwrite").json(f"{self.root}/_commits/v={version}")

    def read(self, table: str, version: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table, version))

    def committed_versions(self) -> list[str]:
        if not _exists(self.spark, f"{self.root}/_commits"):
            return []
        df = self.spark.read.json(f"{self.root}/_commits").select(F.input_file_name().alias("f"))
        found = {r.f.split("/_commits/v=")[1].split("/")[0] for r in df.distinct().collect()}
        return sorted(found)


def fingerprint(df: DataFrame) -> str:
    """Identity of a DataFrame's input, used as the version id of a round so
    that replaying the same input maps to the same, committed, version.

    For file-based inputs it covers path, size and modification time of every
    file in the folders that hold the input tables, so a change of any table
    there counts, also one that the frame doesn't read. Frames built in memory
    fall back to an order-independent content hash. Either takes one aggregate job.
    """
    try:
        tables = {re.match(r".*?\.parquet(?=/|$)", path)[0] for path in df.inputFiles()}
    except (AnalysisException, TypeError):
        tables = set()
    if tables:
        folders = sorted({table.rsplit("/", 1)[0] for table in tables})
        df = (df.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
              .select("path", "length", "modificationTime"))
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return hashlib.sha1(f"{row.n}:{row.h}".encode()).hexdigest()[:16]


def input_versions(*frames: DataFrame) -> list[tuple[str, int]]:
    """Identity and size in bytes of each frame's own table, all from one listing.

    Unlike :func:`fingerprint`, other tables of the folder don't count. Frames
    that no single table file or folder holds are identified by their content.
    """
    found = []
    for df in frames:
        try:
            found.append({re.match(r".*?\.parquet(?=/|$)", path)[0] for path in df.inputFiles()})
        except (AnalysisException, TypeError):
            found.append(set())
    places = sorted({place for own in found if len(own) == 1 for place in own})
    if len(places) != len({place.rsplit("/", 1)[1] for place in places}):
        places = []  # equal names in several folders
    listed = {}
    if places:
        name = F.regexp_extract("path", r"/([^/]*\.parquet)(/|$)", 1)
        files = (frames[0].sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").load(places)
                 .select(name.alias("name"), "length", F.xxhash64("path", "length", "modificationTime").alias("mark")))
        listed = {row.name: (hashlib.sha1(f"{row.n}:{row.h}".encode()).hexdigest()[:16], row.size) for row in
                  files.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("size"),
                                            F.sum(F.col("mark").cast("decimal(38,0)")).alias("h")).collect()}
    names = [next(iter(own)).rsplit("/", 1)[1] if len(own) == 1 else "" for own in found]
    return [listed.get(name) or (fingerprint(df), 0) for name, df in zip(names, frames, strict=True)]
