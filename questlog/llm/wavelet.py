"""Token ids on disk as wavelet matrices, one compressed file per shard.

A shard holds whole documents in ascending id order. Its tokens are stored as
bit planes, highest bit first: each plane keeps one bit of every token, and
before the next plane the tokens are reordered stably, zeros first. A
directory counts the ones before each block, so rank, select, token access,
counting and occurrence lookup touch one block per plane. Blocks are
compressed on their own.

File layout, integers little-endian: the magic bytes, the length of the
compressed head (unsigned 32-bit), the head (see ``HEAD``, then document ids,
lengths, zeros per plane, ones before each block, ends of the blocks), the
blocks. Bytes after the last block are ignored.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.llm.common import new_folder, read_table, text_or_empty, written
from questlog.llm.tokens import encoder, tokenizer_file

MAGIC = b"WVMX1\n"
#: Part, tokens before this shard in the part, documents, tokens, planes.
HEAD = struct.Struct("<qqqqq")
BLOCK_BITS = 1 << 18
SHARD_TOKENS = 1 << 22
#: Stands for a missing document id inside a file.
NO_ID = -(1 << 63)
TOKEN_SCHEMA = "doc_id long, start_in_part long, n_tokens long, ids_crc32 long, part long"


def pack_shard(part: int, before: int, doc_ids: list[int], lengths: list[int], tokens: np.ndarray) -> bytes:
    """Bytes of one shard file."""
    planes = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
    order = tokens.astype(np.uint16 if planes <= 16 else np.uint32)
    compress = zstandard.ZstdCompressor(level=1).compress
    zeros, ones_before, blocks = [], [], []
    for plane in reversed(range(planes)):
        bits = (order >> order.dtype.type(plane)) & order.dtype.type(1) != 0
        low = order[~bits]
        zeros.append(len(low))
        order = np.concatenate([low, order[bits]])
        count = 0
        for at in range(0, len(bits), BLOCK_BITS):
            block = bits[at:at + BLOCK_BITS]
            ones_before.append(count)
            count += int(np.count_nonzero(block))
            blocks.append(compress(np.packbits(block).tobytes()))
    head = compress(b"".join([
        HEAD.pack(part, before, len(doc_ids), len(tokens), planes),
        np.array(doc_ids, "<i8").tobytes(), np.array(lengths, "<i8").tobytes(), np.array(zeros, "<i8").tobytes(),
        np.array(ones_before, "<i8").tobytes(), np.cumsum([len(b) for b in blocks], dtype="<i8").tobytes()]))
    return b"".join([MAGIC, struct.pack("<I", len(head)), head, *blocks])


class Shard:
    """Read access to the bytes of one shard file."""

    def __init__(self, content: bytes):
        if content[:len(MAGIC)] != MAGIC:
            raise ValueError("not a token shard")
        at = len(MAGIC) + 4
        size, = struct.unpack_from("<I", content, len(MAGIC))
        head = zstandard.ZstdDecompressor().decompress(content[at:at + size])
        self.part, self.before, docs, self.n_tokens, self.planes = HEAD.unpack_from(head)
        self.blocks = -(-self.n_tokens // BLOCK_BITS)
        counts = [docs, docs, self.planes, self.planes * self.blocks, self.planes * self.blocks]
        fields = np.split(np.frombuffer(head, "<i8", offset=HEAD.size), np.cumsum(counts)[:-1])
        self.doc_ids, self.lengths, self.zeros, ones, ends = fields
        self.ones = ones.reshape(self.planes, self.blocks)
        self.ends = np.concatenate([[0], ends]) + at + size
        self.content = content

    def _block(self, plane: int, block: int) -> np.ndarray:
        """Bits of one block; ``plane`` counts from the highest bit."""
        number = plane * self.blocks + block
        raw = zstandard.ZstdDecompressor().decompress(self.content[self.ends[number]:self.ends[number + 1]])
        return np.unpackbits(np.frombuffer(raw, np.uint8), count=min(BLOCK_BITS, self.n_tokens - block * BLOCK_BITS))

    def _rank(self, plane: int, position: int) -> int:
        """Ones before ``position``."""
        if position >= self.n_tokens:
            return self.n_tokens - int(self.zeros[plane])
        block, rest = divmod(position, BLOCK_BITS)
        return int(self.ones[plane, block]) + int(self._block(plane, block)[:rest].sum())

    def _select(self, plane: int, bit: int, number: int) -> int:
        """Position of the bit ``bit`` that has ``number`` such bits before it."""
        before = self.ones[plane] if bit else np.arange(self.blocks) * BLOCK_BITS - self.ones[plane]
        block = int(np.searchsorted(before, number, side="right")) - 1
        inside = np.flatnonzero(self._block(plane, block) == bit)
        return block * BLOCK_BITS + int(inside[number - int(before[block])])

    def token(self, position: int) -> int:
        """The token at a position of the shard."""
        if not 0 <= position < self.n_tokens:
            raise IndexError(position)
        value = 0
        for plane in range(self.planes):
            ones = self._rank(plane, position)
            bit = self._rank(plane, position + 1) - ones
            value = value << 1 | bit
            position = int(self.zeros[plane]) + ones if bit else position - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand after the last plane."""
        first, last = 0, end
        if token >> self.planes:
            return 0, 0
        for plane in range(self.planes):
            a, b = self._rank(plane, first), self._rank(plane, last)
            if token >> (self.planes - 1 - plane) & 1:
                first, last = int(self.zeros[plane]) + a, int(self.zeros[plane]) + b
            else:
                first, last = first - a, last - b
        return first, last

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before ``end`` (by default in the whole shard)."""
        first, last = self._range(token, self.n_tokens if end is None else end)
        return last - first

    def occurrence(self, token: int, number: int) -> int:
        """Position of the token's occurrence ``number``, counted from 0."""
        first, last = self._range(token, self.n_tokens)
        if not 0 <= number < last - first:
            raise IndexError(number)
        position = first + number
        for plane in reversed(range(self.planes)):
            bit = token >> (self.planes - 1 - plane) & 1
            position = self._select(plane, bit, position - bit * int(self.zeros[plane]))
        return position

    def tokens(self) -> np.ndarray:
        """All tokens in order, undoing the planes from the last to the first."""
        kind = np.uint16 if self.planes <= 16 else np.uint32
        values = np.zeros(self.n_tokens, kind)
        for plane in reversed(range(self.planes)):
            bits = (np.concatenate([self._block(plane, b) for b in range(self.blocks)]) if self.blocks
                    else np.zeros(0, np.uint8)).view(bool)
            zeros, above = int(self.zeros[plane]), np.empty_like(values)
            above[~bits] = values[:zeros]
            above[bits] = values[zeros:] | kind(1 << (self.planes - 1 - plane))
            values = above
        return values


def _shards(tokenizer: str, end_id: int, shard_tokens: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held = TaskContext.get().partitionId(), 0, 0
        ids: list[int] = []
        texts: list[bytes] = []
        end = end_id.to_bytes(4, "little")

        def shard() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(texts), "<u4")
            content = pack_shard(part, before, ids, [len(t) // 4 for t in texts], tokens)
            return pa.record_batch({"content": pa.array([content], pa.binary())})

        for batch in batches:
            own = encoder(tokenizer).ids(batch["text"])
            for doc_id, encoded in zip(batch["doc_id"].to_pylist(), own, strict=True):
                ids.append(doc_id)
                texts.append(encoded + end)
                held += len(texts[-1]) // 4
                if held >= shard_tokens:
                    yield shard()
                    before, held = before + held, 0
                    ids.clear()
                    texts.clear()
        if ids:
            yield shard()
    return pack


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every document and write the shards to a new folder.

    Documents are range-partitioned and sorted by ``doc_id`` (null ids first,
    equal ids by text). A null text is an empty one; every document ends with
    ``end_id``. A shard closes after the document that fills it, so one
    document is never cut. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       text_or_empty("text").alias("text"))
    shards = (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
              .mapInArrow(_shards(tokenizer, end_id, shard_tokens), "content binary"))
    # The text writer puts the bytes out as they are; each row becomes one file.
    shards.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            if not len(raw := content.as_py()):
                continue
            shard = Shard(raw)
            ends = np.cumsum(shard.lengths)
            data = memoryview(shard.tokens().astype("<u4").tobytes())
            crc = [zlib.crc32(data[4 * (end - size):4 * end])
                   for size, end in zip(shard.lengths.tolist(), ends.tolist(), strict=True)]
            yield pa.record_batch({
                "doc_id": pa.array(shard.doc_ids, pa.int64(), mask=shard.doc_ids == NO_ID),
                "start_in_part": pa.array(shard.before + ends - shard.lengths, pa.int64()),
                "n_tokens": pa.array(shard.lengths, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
                "part": pa.array(np.full(len(ends), shard.part), pa.int64())})


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the tokens of all documents before it. Tokens are summed
    per part first; there are as many parts as the writer had partitions.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    rows = written(files.mapInArrow(_documents, TOKEN_SCHEMA), "token-index")
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("own"))
    offsets = parts.select("part", (F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's tokens as wavelet matrices; list them from the files."""
    folder = new_folder(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_documents(spark, folder)
