"""Removing passages that occur more than once in a corpus.

A window is a run of ``WINDOW`` words. Its anchor is the smallest hash among
the short word groups inside it, so equal windows have equal anchors. Texts are
cut into pieces of neighbouring windows with the same anchor; pieces whose
anchor occurs once are skipped. Pieces are dealt to shards by anchor. A shard
builds a compressed full-text index of its different pieces and streams them
through it: backward search tells how far each match goes, and windows that
match as a whole more than once are reported. Texts that are equal as a whole
need no search.

An anchor that very many different pieces share would fill one shard. The
windows of those pieces are counted one by one, dealt by their own content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.common import FREQUENT_KEYS, join_per_key, read_table, text_or_empty, written
from questlog.llm.fm_index import SORTED_WORDS, FmIndex
from questlog.llm.shingles import mixed

WINDOW = 35
GROUP_WORDS = 8
#: Windows in one piece at most; the index matches patterns up to this length.
PIECE_WINDOWS = SORTED_WORDS - WINDOW + 1
SHARD_WORDS = 1_000_000
#: Different pieces that may share an anchor in one shard.
CROWDED = 5000
KEPT_WORDS = 1_000_000
#: Stands for a missing document id inside this module.
NO_ID = -(1 << 63)


class _WordHashes(dict):
    """64-bit hash of each word; keeps those it has seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        if len(word) < 64:
            self[word] = value
        return value


_hashes = _WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _groups(hashes: np.ndarray) -> np.ndarray:
    """Hash of each run of ``GROUP_WORDS`` words."""
    for span, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        hashes = hashes[:-span] * np.uint64(factor) + hashes[span:]
    return mixed(hashes)


def window_anchors(words: list[bytes]) -> np.ndarray:
    """Anchor of each window of a text."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64)
    return _least(_groups(word_hashes(words)), WINDOW - GROUP_WORDS + 1).view(np.int64)


def anchor_occurrences(words: list[bytes]) -> np.ndarray:
    """The anchors of a text, one per place where they stand."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64)
    groups, width = _groups(word_hashes(words)), WINDOW - GROUP_WORDS + 1
    # A group is an anchor if it is the greatest anchor of the windows around it.
    around = np.full(len(groups) + width - 1, ~np.uint64(0))
    around[width - 1:len(groups)] = ~_least(groups, width)
    return groups[~_least(around, width) == groups].view(np.int64)


def _words(text: pa.Scalar) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return text.cast(pa.binary()).as_py().split()


def _digest(words: list[bytes]) -> bytes:
    return hashlib.sha256(b" ".join(words)).digest()


def _tag(digest: bytes) -> int:
    """Tells texts of one document id apart."""
    return int.from_bytes(digest[:8], "little", signed=True)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, found = [], [], []
        for text in batch["text"]:
            words = _words(text)
            sizes.append(len(words))
            digests.append(_digest(words))
            found.append(anchor_occurrences(words))
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "n_words": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()),
            "anchors": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of each text whose anchor is among ``wanted``."""
    for batch in batches:
        pieces = []
        for doc_id, text, wanted in zip(batch["doc_id"].to_pylist(), batch["text"], batch["wanted"].to_pylist(), strict=True):
            words, wanted = _words(text), set(wanted)
            tag, own = _tag(_digest(words)), window_anchors(words)
            borders = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)] if len(own) else []
            for first, end in zip(borders, borders[1:]):
                if (anchor := int(own[first])) in wanted:
                    for start in range(first, end, PIECE_WINDOWS):
                        content = b" ".join(words[start:min(start + PIECE_WINDOWS, end) + WINDOW - 1])
                        pieces.append((doc_id, tag, start, anchor, hashlib.blake2b(content, digest_size=16).digest(), content))
        columns = list(zip(*pieces)) or [[]] * 6
        yield pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, (
            pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
            names=["doc_id", "tag", "start", "anchor", "piece", "words"])


def repeated_windows(pieces: list[list[bytes]], copies: np.ndarray) -> np.ndarray:
    """Which windows of each piece occur more than once in all pieces, as bits.

    Pieces differ and hold at least a window each; ``copies`` says how often
    each occurs.
    """
    sizes = np.array([len(words) for words in pieces])
    names = np.unique(word_hashes(list(chain.from_iterable(pieces))), return_inverse=True)[1]
    symbols = np.zeros(len(names) + len(pieces), np.int64)  # 0 stands behind each piece
    symbols[np.arange(len(names)) + np.repeat(np.arange(len(pieces)), sizes)] = names + 1
    starts, windows = np.cumsum(sizes + 1) - sizes - 1, sizes - WINDOW + 1
    index = FmIndex(symbols)
    bits = np.where(copies > 1, (1 << windows) - 1, 0)
    left = np.flatnonzero(copies == 1)
    whole = index.unique_from(symbols, starts[left], starts[left] + sizes[left] - 1) < starts[left]
    bits[left[whole]] = (1 << windows[left[whole]]) - 1
    left = left[~whole]
    number = np.zeros(len(left), np.int64)
    while len(left):
        first = starts[left] + number
        unique = index.unique_from(symbols, first, first + WINDOW - 1)
        matched = unique < first
        bits[left[matched]] |= 1 << number[matched]
        # No window that holds the words from ``unique`` to this one's end occurs again.
        number = unique + 1 - starts[left] + matched
        going = number < windows[left]
        left, number = left[going], number[going]
    return bits


def _search(rows: pa.Table) -> pa.Table:
    bits = repeated_windows([words.split() for words in rows["words"].to_pylist()], rows["copies"].to_numpy())
    return pa.table({"piece": rows["piece"].cast(pa.binary()), "copies": rows["copies"],
                     "windows": pa.array(bits, pa.int64())}).filter(pa.array(bits != 0))


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for piece, copies, content in zip(*(batch[name].to_pylist() for name in ("piece", "copies", "words")), strict=True):
            words = content.split()
            found.extend((piece, copies, 1 << k, hashlib.blake2b(b" ".join(words[k:k + WINDOW]), digest_size=16).digest())
                         for k in range(len(words) - WINDOW + 1))
        columns = list(zip(*found)) or [[]] * 4
        yield pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, (
            pa.binary(), pa.int64(), pa.int64(), pa.binary()), strict=True)], names=["piece", "copies", "bit", "window"])


def _counted_windows(different: DataFrame) -> DataFrame:
    """Result of :func:`_search` for pieces of crowded anchors, window by window."""
    single = written(different.mapInArrow(_single_windows, "piece binary, copies long, bit long, window binary"), "windows")
    again = (single.groupBy("window").agg(F.sum("copies").alias("all"), F.count(F.lit(1)).alias("pieces"))
             .where("all > 1").drop("all"))
    return (join_per_key(single, written(again, "repeated-windows"), "window", "pieces")
            .groupBy("piece").agg(F.max("copies").alias("copies"), F.bit_or("bit").alias("windows")))


def repeats(pieces: DataFrame) -> DataFrame:
    """``piece, copies, windows`` of all pieces with a repeated window."""
    different = written(pieces.groupBy("anchor", "piece", "words").agg(F.count(F.lit(1)).alias("copies")), "different-pieces")
    per_anchor = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("pieces"))
    words = F.size(F.split(F.col("words").cast("string"), " "))
    total, size = different.agg(F.count(F.lit(1)), F.sum(words)).first()
    # Their pieces add up to the total, so no more than FREQUENT_KEYS anchors are crowded.
    crowded = F.broadcast(per_anchor.where(F.col("pieces") > max(CROWDED, total // FREQUENT_KEYS)).select("anchor"))
    shards = F.pmod(F.xxhash64("anchor"), F.lit(-(-(size or 0) // SHARD_WORDS) or 1))
    searched = (different.join(crowded, "anchor", "left_anti").groupBy(shards.alias("shard"))
                .applyInArrow(_search, "piece binary, copies long, windows long"))
    return searched.unionByName(_counted_windows(different.join(crowded, "anchor", "left_semi")))


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of the reported windows."""
    for batch in batches:
        removed, digests, kept = [], [], []
        for text, found in zip(batch["text"], batch["found"].to_pylist(), strict=True):
            words = _words(text)
            digest = _digest(words)
            borders = np.zeros(len(words) + 1, np.int64)
            for entry in found:
                bits, at = entry["windows"], entry["start"]
                while bits and entry["tag"] == _tag(digest):
                    gap = (bits & -bits).bit_length() - 1
                    run = (~(bits >> gap) & (bits >> gap) + 1).bit_length() - 1
                    borders[at + gap] += 1
                    borders[at + gap + run + WINDOW - 1] -= 1
                    at, bits = at + gap + run, bits >> gap + run
            rest = list(compress(words, (np.cumsum(borders[:-1]) == 0).tolist()))
            removed.append(len(words) - len(rest))
            digests.append(digest)
            kept.append(b" ".join(rest).decode("utf-8", "surrogatepass"))
        yield pa.record_batch({"doc_id": batch["doc_id"], "digest": pa.array(digests, pa.binary()),
                               "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(all, changed)``: what is removed from each text, and the texts left.

    ``all`` has one row per document: ``doc_id, digest, n_words, copies``, the
    SHA-256 of its words joined by one space, their number, and how many
    documents have the same words. If there are several and the text holds a
    window, everything is removed. ``changed`` lists ``doc_id, digest,
    n_removed, kept`` for the other documents that were searched; ``kept`` are
    the words left, joined by one space.

    A null text has no words. Texts with fewer than ``WINDOW`` words lose none.
    Documents with a null id, or one that others have too, are judged like all
    others. Other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), text_or_empty(text_col).alias("text"))
    texts = written(rows.mapInArrow(_describe, "doc_id long, n_words long, digest binary, anchors array<long>"), "texts")
    groups = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.max("doc_id").alias("searched"))
    groups = written(groups, "equal-texts")
    every = join_per_key(texts.drop("anchors"), groups, "digest", "copies")

    searched = groups.select("digest", F.col("searched").alias("doc_id"))
    places = texts.where(F.size("anchors") > 0).join(searched, ["digest", "doc_id"]).select(
        "doc_id", F.explode("anchors").alias("anchor"))
    places = written(places, "anchors")
    shared = written(places.groupBy("anchor").agg(F.count(F.lit(1)).alias("places")).where("places > 1"), "shared-anchors")
    wanted = join_per_key(places, shared, "anchor", "places").groupBy("doc_id").agg(F.collect_set("anchor").alias("wanted"))
    pieces = written(rows.join(wanted, "doc_id").mapInArrow(
        _cut, "doc_id long, tag long, start int, anchor long, piece binary, words binary"), "pieces")

    found = (join_per_key(pieces.drop("anchor", "words"), written(repeats(pieces), "repeats"), "piece", "copies")
             .groupBy("doc_id").agg(F.collect_list(F.struct("tag", "start", "windows")).alias("found")))
    changed = rows.join(found, "doc_id").mapInArrow(_keep_rest, "doc_id long, digest binary, n_removed long, kept string")
    return every, changed


def removals(docs: DataFrame) -> DataFrame:
    """What is removed from each document: ``doc_id, n_words, n_removed,
    kept_sha256``; the digest is that of the words left, joined by one space."""
    every, changed = without_repeats(docs)
    changed = changed.select("doc_id", "digest", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    alone = every.where("copies = 1").join(changed, ["doc_id", "digest"], "left")
    equal = every.where("copies > 1").withColumns({
        "n_removed": F.when(F.col("n_words") >= WINDOW, F.col("n_words")),
        "kept_sha256": F.when(F.col("n_words") >= WINDOW, F.sha2(F.lit(""), 256))})
    return alone.unionByName(equal).select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_sha256", F.lower(F.hex("digest"))).alias("kept_sha256"))


def removed_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages that occur again."""
    return removals(read_table(spark, data_dir, "documents"))
