"""Exact duplicates found through a minimal perfect hash of known digests.

The index covers historical distinct digests. It is cut into buckets by
digest; each bucket is one row that holds a minimal perfect hash (levels of
bits, where a key owns the first bit that no other key wants; its slot is the
rank of that bit) and, per slot, the full 32-byte digest, the id of the row
that stays and the number of rows. A lookup computes one slot and compares
all 32 bytes, so a digest outside the index never matches. Rows whose digest
is not indexed are grouped among themselves.

Rows travel as (id, digest) only. A bucket meets at most about
``GROUP_ROWS`` rows in one task: rows of a digest with more copies are dealt
over several copies of its bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.common import read_table, text_or_empty, written

GROUP_ROWS = 4096
#: At most this many digests are listed as hot, whatever the table's size.
HOT_DIGESTS = 50_000
INDEX_SCHEMA = "bucket long, salts int, level_bits array<binary>, digests binary, keep_ids binary, copies binary"
FOUND_SCHEMA = "id long, digest binary, keep_id long, group_size long"


def _mixed(words: np.ndarray, level: int) -> np.ndarray:
    """64 hash bits of each digest (four words a row) for one level."""
    x = words[:, level % 4] + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, dtype="<u8").reshape(-1, 4)


def build_hash(words: np.ndarray) -> list[np.ndarray]:
    """Bit levels of a minimal perfect hash over distinct digests."""
    levels: list[np.ndarray] = []
    while len(words):
        size = -(-2 * len(words) // 64) * 64
        place = (_mixed(words, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(alone)
        words = words[~alone[place]]
    return levels


def slots_of(levels: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """Slot of each digest; -1 where no level has a bit for it."""
    slots = np.full(len(words), -1, dtype=np.int64)
    left, before = np.arange(len(words)), 0
    for number, bits in enumerate(levels):
        place = (_mixed(words[left], number) % np.uint64(len(bits))).astype(np.int64)
        hit = bits[place]
        slots[left[hit]] = before + np.cumsum(bits)[place[hit]] - 1
        before += int(bits.sum())
        left = left[~hit]
    return slots


def _index_bucket(rows: pa.Table) -> pa.Table:
    digests = b"".join(rows["digest"].to_pylist())
    words = _words(digests)
    levels = build_hash(words)
    order = np.argsort(slots_of(levels, words))
    return pa.table({
        "bucket": pa.array([rows["bucket"][0].as_py()], pa.int64()),
        "salts": pa.array([max(rows["salts"].to_pylist())], pa.int32()),
        "level_bits": pa.array([[np.packbits(bits).tobytes() for bits in levels]], pa.list_(pa.binary())),
        "digests": pa.array([words[order].tobytes()], pa.binary()),
        "keep_ids": pa.array([rows["keep_id"].to_numpy()[order].astype("<i8").tobytes()], pa.binary()),
        "copies": pa.array([rows["copies"].to_numpy()[order].astype("<i8").tobytes()], pa.binary()),
    })


def _look_up(rows: pa.Table, index: pa.Table) -> pa.Table:
    keep = np.zeros(rows.num_rows, dtype=np.int64)
    copies = np.zeros(rows.num_rows, dtype=np.int64)
    found = np.zeros(rows.num_rows, dtype=bool)
    if index.num_rows and rows.num_rows:
        entry = index.to_pylist()[0]
        levels = [np.unpackbits(np.frombuffer(b, dtype=np.uint8)).astype(bool) for b in entry["level_bits"]]
        known, words = _words(entry["digests"]), _words(b"".join(rows["digest"].to_pylist()))
        slots = slots_of(levels, words)
        found = (slots >= 0) & (known[slots] == words).all(axis=1)
        keep[found] = np.frombuffer(entry["keep_ids"], dtype="<i8")[slots[found]]
        copies[found] = np.frombuffer(entry["copies"], dtype="<i8")[slots[found]]
    return pa.table({"id": rows["id"], "digest": rows["digest"].cast(pa.binary()),
                     "keep_id": pa.array(keep, pa.int64(), mask=~found),
                     "group_size": pa.array(copies, pa.int64(), mask=~found)})


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, digest)``: SHA-256 of each whole text; a null text counts as empty."""
    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.unhex(F.sha2(text_or_empty(text_col), 256)).alias("digest"))


def digest_history(digests: DataFrame) -> DataFrame:
    """``(digest, keep_id, copies)`` per distinct digest; the largest id stays."""
    return digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))


def deal(digests: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``digests`` and the index of ``history``, both with the ``bucket`` and
    ``salt`` where they meet. There are enough buckets for all rows looked up
    and all digests indexed."""
    total = history.agg(F.count(F.lit(1)), F.sum("copies")).first()
    buckets = max(1, -(-max(total[0], digests.count()) // GROUP_ROWS))
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets))
    # The counts add up to the table's rows, so no more than HOT_DIGESTS digests reach this count.
    hot_from = max(GROUP_ROWS, (total[1] or 0) // HOT_DIGESTS)
    salts = F.when(F.col("copies") > hot_from, F.ceil(F.col("copies") / GROUP_ROWS)).otherwise(1).cast("int")
    known = history.withColumn("bucket", bucket).withColumn("salts", salts)
    index = (known.where("keep_id is not null").groupBy("bucket").applyInArrow(_index_bucket, INDEX_SCHEMA)
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))))
    hot = known.where("salts > 1").select("digest", "salts")
    rows = (digests.join(F.broadcast(hot), "digest", "left")
            .select("id", "digest", bucket.alias("bucket"),
                    F.pmod(F.xxhash64("id"), F.coalesce("salts", F.lit(1))).cast("int").alias("salt")))
    return rows, index


def find_groups(digests: DataFrame, history: DataFrame) -> DataFrame:
    """Group of every row of ``digests``: ``id, digest, keep_id, group_size``.

    A row whose digest is in ``history`` gets the stored id and count. The
    other rows, and those of digests stored without an id, are grouped among
    themselves; the largest id stays. Repeated rows are separate members.
    Empty inputs give an empty result.
    """
    rows, index = deal(digests, history)
    looked_up = written(rows.groupBy("bucket", "salt").cogroup(index.groupBy("bucket", "salt"))
                        .applyInArrow(_look_up, FOUND_SCHEMA), "digest-lookup")
    members = looked_up.where("keep_id is not null")
    others = looked_up.where("keep_id is null").select("id", "digest")
    own = digest_history(others).withColumnRenamed("copies", "group_size")
    return members.unionByName(others.join(own, "digest").select("id", "digest", "keep_id", "group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when every byte is. Documents with a null id form groups
    like others but never stay while a copy has an id. Other columns of
    ``docs`` are ignored.
    """
    digests = written(text_digests(docs, id_col, text_col), "digests")
    groups = find_groups(digests, written(digest_history(digests), "digest-history"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                         F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the equal document that stays and the group's size."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
