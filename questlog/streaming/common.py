"""Stream sources and exactly-once sinks shared by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from questlog.session import ensure_utc
from questlog.sources.model import SCHEMAS, table_path
from questlog.sources.store import dataset_root


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over one model table with its explicit schema.

    A table stored as a folder streams that folder; a table stored as a
    single Parquet file streams its parent folder filtered to that file.
    """
    ensure_utc(spark)
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    is_single_file = len(files) == 1 and files[0].rstrip("/").endswith(os.path.basename(path))
    if is_single_file:
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _input_files(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> DataFrame:
    """Path, size and time of every file of some tables."""
    paths = [table_path(data_dir, name) for name in tables]
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
            .select("path", "length", "modificationTime"))


def stream_root(spark: SparkSession, data_dir: str, name: str) -> str:
    return dataset_root(spark, data_dir, f"stream/{name}")


def follow(spark: SparkSession, data_dir: str, name: str, tables: Sequence[str],
           start: Callable[[str], StreamingQuery]) -> str:
    """Bring a stream's state up to date with its input; returns where the state lies.

    ``start(root)`` starts an ``availableNow`` query that keeps its state and
    checkpoint under ``root``. New files continue the state. If a file that was
    read before is replaced or gone, the state no longer equals the tables; a
    new one is then built in another folder.
    """
    root = stream_root(spark, data_dir, name)
    noted = f"{root}/inputs"
    schema = "path string, length long, modificationTime timestamp, restart int"

    def known() -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(noted)
        except AnalysisException:
            return spark.createDataFrame([], schema)

    restart = known().agg(F.coalesce(F.max("restart"), F.lit(0))).first()[0]
    columns = ["path", "length", "modificationTime"]
    if not known().where(F.col("restart") == restart).join(
            _input_files(spark, data_dir, tables), columns, "left_anti").isEmpty():
        restart += 1

    def note() -> None:
        new = _input_files(spark, data_dir, tables).join(known().where(F.col("restart") == restart), columns, "left_anti")
        new.withColumn("restart", F.lit(restart)).write.mode("append").parquet(noted)

    place = f"{root}/restart-{restart}" if restart else root
    note()  # before, in case this run stops half-way
    run_available(start(place))
    note()  # files that arrived meanwhile may have been read
    return place


class BucketedUpsertSink:
    """``foreachBatch`` sink keeping one row per key in a table.

    The table is cut into hash buckets of the key. Each micro-batch writes only
    the buckets its keys fall in, to a folder of its own. A commit then lists
    the folder that holds each bucket. Work per batch grows with the batch, not
    with the table, and a batch that stops half-way leaves the committed
    buckets as they were.

    A batch starts from the buckets committed before it, so applying it twice
    gives the same table. Replaced buckets stay on disk. ``combine(current,
    rows)`` makes the next rows of the touched buckets; by default updated keys
    are replaced.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int,
                 combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None):
        self.combine = combine or self.replaced
        self.spark = spark
        self.path = path
        self.keys = keys
        self.buckets = buckets

    def _holders(self, before: int | None = None) -> dict[int, int]:
        """The batch whose folder holds each bucket, by the last commit before a batch."""
        try:
            commits = (self.spark.read.schema("bucket int, holder long, batch long").option("recursiveFileLookup", "true")
                       .json(f"{self.path}/commits"))
        except AnalysisException:
            return {}
        if before is not None:
            commits = commits.where(F.col("batch") < before)
        last = commits.agg(F.max("batch")).first()[0]
        return {row.bucket: row.holder for row in commits.where(F.col("batch") == last).collect()}

    def _rows(self, holders: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.path}/batch={holder}/bucket={bucket}" for bucket, holder in sorted(holders.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, before: int | None = None) -> DataFrame | None:
        """The table, by default as the last batch left it; None while it is empty."""
        return self._rows(self._holders(before))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def replaced(self, current: DataFrame, rows: DataFrame) -> DataFrame:
        """The current rows with those of updated keys replaced."""
        return current.join(rows.select(*self.keys), self.keys, "left_anti").unionByName(rows)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("bucket", self._bucket()).persist()
        try:
            # At most ``buckets`` values: the bucket ids this batch touches.
            touched = [row.bucket for row in keyed.select("bucket").distinct().collect()]
            if not touched:
                return
            holders = self._holders(batch_id)
            current = self._rows({number: holders[number] for number in touched if number in holders})
            merged = keyed if current is None else self.combine(current, keyed.drop("bucket")).withColumn("bucket", self._bucket())
            (merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{self.path}/batch={batch_id}"))
            holders.update(dict.fromkeys(touched, batch_id))
            commit = [(number, holder, batch_id) for number, holder in holders.items()]
            (self.spark.createDataFrame(commit, "bucket int, holder long, batch long").coalesce(1)
             .write.mode("overwrite").json(f"{self.path}/commits/{batch_id:012d}"))
        finally:
            keyed.unpersist()


def state_buckets(spark: SparkSession) -> int:
    """Bucket count for a streaming state table: a few for each shuffle
    partition, so that a small batch touches a small part. It is part of the
    state's location (see the jobs), so a different count starts a fresh
    checkpoint and table instead of mixing two bucketings of the same keys."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the unlock event feed into the shared event table (exactly once,
    through the file sink's commit log) and return the table."""
    def start(root: str) -> StreamingQuery:
        return (table_stream(spark, data_dir, "unlock_events").writeStream.format("parquet")
                .option("path", f"{root}/table").option("checkpointLocation", f"{root}/checkpoint")
                .outputMode("append").trigger(availableNow=True).start())
    root = follow(spark, data_dir, "unlock_events", ["unlock_events"], start)
    return spark.read.schema(SCHEMAS["unlock_events"]).parquet(f"{root}/table")


def utc_day(col: str = "unlocked_at"):
    return F.to_date(F.col(col))
