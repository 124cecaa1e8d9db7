"""Reads, shared work folders and numbering used by several operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """Folder that all executors share: ``spark.checkpoint.dir`` of the session.

    Only a local session may go without the setting; it then gets a new
    temporary folder. On a cluster a missing setting is an error, because a
    machine-local folder would lose data there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="questlog-work-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a folder that no other run uses, on shared storage."""
    return f"{shared_root(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to shared storage and read back: cuts the lineage,
    and a lost executor costs no recomputation."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows whose texts are Python strings at the same time.
SCORED_ROWS = 500


def rows_scoring(docs: DataFrame, score: Callable[[list[str]], Sequence[float]], keep: Callable[[float], bool]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` has a score to keep, with all columns.

    A null text is scored as an empty one.
    """
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SCORED_ROWS):
                rows = batch.slice(at, SCORED_ROWS)
                scores = score([text or "" for text in rows["text"].to_pylist()])
                yield rows.filter(pa.array([keep(value) for value in scores], pa.bool_()))
    return docs.mapInArrow(chosen, docs.schema)


#: Keys that are joined by a broadcast because many rows hold them, at most.
FREQUENT_KEYS = 10_000
FREQUENT_ROWS = 4096


def join_per_key(rows: DataFrame, facts: DataFrame, key: str, copies: str) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row per ``key``.

    ``copies`` names the column of ``facts`` that counts the rows of a key. Keys
    with very many rows would fill one task each; they are few, as the counts
    add up to all rows, and are broadcast. Rows of other keys are shuffled.
    """
    total = facts.agg(F.sum(copies)).first()[0] or 0
    most = max(FREQUENT_ROWS, total // FREQUENT_KEYS)
    frequent = F.broadcast(facts.where(F.col(copies) > most))
    others = rows.join(frequent.select(key), key, "left_anti").join(facts.where(F.col(copies) <= most), key)
    return rows.join(frequent, key).unionByName(others)


def whole_number_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int, shift: int = 0,
                         largest: float = 2.0 ** 50) -> DataFrame:
    """``vec_id, x``: each entry c of a vector as the whole number
    ``floor(scale * c) + shift``.

    Leaves out null vectors and those with an entry that is null, not finite,
    or of ``largest`` or more in absolute value, where sums of squares no longer
    fit a long.
    """
    c = F.col(vector_col).cast("array<double>")
    usable = F.forall(c, lambda v: F.coalesce(F.abs(v) < largest, F.lit(False)))
    return (rows.where(F.coalesce(usable, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    F.transform(c, lambda v: F.floor(v * scale).cast("long") + F.lit(shift)).alias("x")))


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))
