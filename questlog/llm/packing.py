"""Best-fit packing of token pieces into sequences of a fixed capacity.

Documents and open sequences (gaps) of one size are interchangeable. So the
rounds of the packing run over counts per size, at most ``capacity`` of them
whatever the number of documents: sizes are sorted, each round matches the
longest documents left with the smallest gaps that hold them, gives places by
rank, shrinks those gaps and repeats; where no gap fits, sequences open. The
outcome is that of best-fit decreasing. Spark counts the sizes, ranks every
piece within its size and puts it in the place of that rank; no piece passes
through the driver.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from questlog.llm.common import read_table, text_or_empty, written
from questlog.llm.tokens import encoder, tokenizer_file

CAPACITY = 2048
#: Bytes of texts that are encoded at once, and of ids that leave a task in one batch.
GROUP_BYTES = 4_000_000
BATCH_BYTES = 4_000_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def plan_places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Rows ``(length, first rank, sequence, offset)``, sorted: the piece of that
    length and rank ``first + k``, up to the next row's first rank, goes into
    ``sequence + k`` at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: (first sequence, sequences)
    sizes: list[int] = []
    places: list[tuple[int, int, int, int]] = []
    opened = 0

    def keep(size: int, first: int, number: int) -> None:
        if size and number:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first = capacity, opened
                number = -(-left // (capacity // length))
                opened += number
            each = gap // length  # the next of equal pieces fits best where the last one went
            full = min(number, left // each)
            for layer in range(each if full else 0):
                places.append((length, rank, first, capacity - gap + layer * length))
                rank += full
            left -= full * each
            keep(gap - each * length, first, full)
            first, number = first + full, number - full
            if number and left:
                for layer in range(left):
                    places.append((length, rank + layer, first, capacity - gap + layer * length))
                keep(gap - left * length, first, 1)
                rank, left, first, number = rank + left, 0, first + 1, number - 1
            keep(gap, first, number)
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``length`` must lie between 1 and ``capacity``. Sequences are filled from
    offset 0 without gaps. Repeated rows are pieces of their own.
    """
    fields = pieces.schema.fields
    ranked_schema = StructType(list(fields)).add("_part", LongType()).add("_rank", LongType())

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        part = TaskContext.get().partitionId()
        for batch in batches:
            lengths = pd.Series(batch["length"].to_numpy(zero_copy_only=False))
            ranks = lengths.groupby(lengths).cumcount() + lengths.map(lambda n: seen[n])
            seen.update(lengths.value_counts().to_dict())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), part), pa.int64()), pa.array(ranks, pa.int64())],
                [*batch.schema.names, "_part", "_rank"])

    ranked = written(pieces.mapInArrow(rank, ranked_schema), "ranked-pieces")
    per_part = ranked.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("own"))
    counts = {row["length"]: row["own"] for row in per_part.groupBy("length").agg(F.sum("own").alias("own")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    places = plan_places(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("_part", "length", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("_before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One key orders by length, then by rank; no length has 2 ** 48 pieces.
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            ranks = batch["_rank"].to_numpy() + batch["_before"].to_numpy()
            row = np.searchsorted(keys, (batch["length"].to_numpy().astype(np.int64) << 48) + ranks, side="right") - 1
            own = [batch[field.name] for field in fields]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(places[row, 2] + ranks - places[row, 1]), pa.array(places[row, 3])],
                [*(field.name for field in fields), "sequence_id", "offset"])

    packed_schema = StructType(list(fields)).add("sequence_id", LongType()).add("offset", LongType())
    return ranked.join(before, ["_part", "length"]).mapInArrow(place, packed_schema)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Tokens of every whole text, cut only where a document exceeds ``capacity``.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers,
    ``start`` its document's tokens before it. A null text counts as empty; each
    document ends with ``end_id``. Columns but ``doc_id`` and ``text`` are ignored.
    """
    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
            ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(tokenizer).ids(batch["text"], GROUP_BYTES), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), own))
                    held += len(own)
                    if held >= BATCH_BYTES:
                        yield table(rows)
                        rows, held = [], 0
            if rows:
                yield table(rows)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text"))
    return rows.mapInArrow(cut, PIECE_SCHEMA)


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their sequence and place, up to 2048 tokens a sequence."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pack(pieces.drop("ids"))
