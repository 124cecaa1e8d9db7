"""Similarity join of documents on word shingles through count vectors.

Documents with equal shingle sets form a class; classes are compared. Each class
is listed under a fixed number of keys, whatever its size, and classes that meet
under one are candidates. Of candidates, first only the counts per coordinate are
gathered, as points in an R-tree. The overlap of two sets is at most the sum of
the smaller counts, for a tree node that of its largest counts; pairs and nodes
below the needed overlap are skipped. What this leaves connected forms a block.
With more documents, chance meetings chain most of them into one group. Of a group
above ``BLOCK_DOCS``, only sets that share a key themselves are compared.
Texts are fetched for blocks of more than one class, once, and compared exactly.
Pairs that are connected already need no comparison.

Small sets are listed under their rarest shingles, by counts over all documents,
so that similar ones always meet. Larger sets are listed under ``BANDS`` keys of
``BAND_HASHES`` minimum hashes each. Of pairs with the least similarity that
counts, fewer than one in 10^10 share no key.

A block above ``BLOCK_DOCS`` is cut into parts that share one document. What isn't
linked with that document is then compared with every part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.common import read_table, text_or_empty, written
from questlog.llm.components import components
from questlog.llm.shingles import mixed, shingle_sets
from questlog.operators.likely import likely_rows

#: Similarity of at least 80 in 100.
SHARED, OF = 80, 100
#: Sets up to this size are listed under single shingles.
SMALL = 64
BANDS, BAND_HASHES = 48, 4
COORDINATES = 64
LEAF = 64
BLOCK_DOCS = 3000
COMMON_SHARE = 0.004
ENTRIES_PER_PART = 1_000_000
#: Bytes of a key within its part. The part's number adds to them, and more data have more parts.
KEY_BYTES = 6
NO_TEXTS = np.zeros(0, np.uint64)
_random = np.random.default_rng(80)
FLIPS, FACTORS = _random.integers(0, 1 << 32, (2, BANDS * BAND_HASHES, 1), dtype=np.uint32)
FACTORS |= np.uint32(1)
PLACES = _random.integers(0, 1 << 63, BAND_HASHES, dtype=np.uint64) | np.uint64(1)


def common_shingles(sets: DataFrame) -> np.ndarray:
    """Shingles in more than ``COMMON_SHARE`` of all different small sets.

    ``sets`` has ``id, small``, the packed shingles of a small set or null. The
    share bounds how many there are.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = np.unique(np.frombuffer(b"".join(batch["small"].to_pylist()), np.int64), return_counts=True)
            yield pa.record_batch({"shingle": pa.array(values), "n": pa.array(counts, pa.int64())})

    different = sets.where("small is not null").select("id", "small").dropDuplicates(["id"])
    number = different.count()
    found = (different.select("small").mapInArrow(counted, "shingle long, n long").groupBy("shingle")
             .agg(F.sum("n").alias("n")).where(F.col("n") > max(8, COMMON_SHARE * number)).select("shingle").toPandas())
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def is_small(own: np.ndarray) -> bool:
    """Whether a set may be similar to one of at most ``SMALL`` shingles."""
    return 0 < len(own) <= SMALL * OF // SHARED


def signatures(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Keys under which a set is listed; similar sets share one."""
    out = []
    if is_small(own):
        # Similar sets share a shingle among the first ones of any fixed order.
        first = len(own) - -(-len(own) * SHARED // OF) + 1
        is_common = np.isin(own, common)
        out.append(mixed(np.concatenate([own[~is_common], own[is_common]])[:first] + np.uint64(1)))
    if len(own) > SMALL:
        least = np.full((BANDS * BAND_HASHES, 1), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(own), 4096):
            some = (own[at:at + 4096] >> np.uint64(32)).astype(np.uint32)
            least = np.minimum(least, ((some ^ FLIPS) * FACTORS).min(axis=1, keepdims=True))
        bands = (mixed(least.astype(np.uint64)).reshape(BANDS, BAND_HASHES) * PLACES).sum(axis=1, dtype=np.uint64)
        out.append(mixed(bands + np.arange(2, BANDS + 2, dtype=np.uint64)))
    return np.concatenate(out) if out else NO_TEXTS


def set_id(own: np.ndarray) -> int:
    """Identifier of a shingle set."""
    return int((mixed(own + np.uint64(77)).sum(dtype=np.uint64) + np.uint64(len(own))).astype(np.int64))


def _runs(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries sorted by key, and for each the least id under its key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys, ids, np.repeat(ids[starts], np.diff(np.r_[starts, len(keys)]))


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distinct pairs of different ids."""
    return np.unique(np.stack([a, b], axis=1)[a != b], axis=0)


def packed_keys(keys: np.ndarray, parts: int) -> bytes:
    """Keys of one part without what the part's number says already."""
    return (keys // np.uint64(parts)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def unpacked_keys(data: bytes) -> np.ndarray:
    keys = np.zeros((len(data) // KEY_BYTES, 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, KEY_BYTES)
    return keys.view("<u8").ravel()


def _joined(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One entry per key, and entries that connect what met under one."""
    key, own, least = _runs(keys, ids)
    joined = _pairs(own, least)
    meeting = mixed(joined[:, 1].astype(np.uint64) + np.uint64(9))  # a key of the least one
    first = own == least
    heads = np.unique(joined[:, 1])
    return (np.concatenate([key[first], meeting, mixed(heads.astype(np.uint64) + np.uint64(9))]),
            np.concatenate([own[first], joined[:, 0], heads]))


def _listed(common: np.ndarray, parts: int, join: bool = True):
    """Keys and ids by part. Each task joins what meets within it, unless all entries are asked for."""
    def entries(keys: list[np.ndarray], ids: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, own = np.concatenate(keys), np.concatenate(ids)
        if join:
            key, own = _joined(key, own)
        part = (key % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        used = np.flatnonzero(np.diff(bounds))
        yield pa.record_batch({
            "part": pa.array(used, pa.int64()),
            "keys": pa.array([packed_keys(key[order[bounds[k]:bounds[k + 1]]], parts) for k in used], pa.binary()),
            "ids": pa.array([own[order[bounds[k]:bounds[k + 1]]].tobytes() for k in used], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, held = [], [], 0
        for batch in batches:
            for own in shingle_sets(text.as_py() for text in batch["text"]):
                keys.append(signatures(own, common))
                ids.append(np.full(len(keys[-1]), set_id(own), np.int64))
                held += len(keys[-1])
            if held > ENTRIES_PER_PART:
                yield from entries(keys, ids)
                keys, ids, held = [], [], 0
        if held:
            yield from entries(keys, ids)
    return run


def _met(rows: pa.Table) -> pa.Table:
    keys = unpacked_keys(b"".join(rows["keys"].to_pylist()))
    _, own, least = _runs(keys, np.frombuffer(b"".join(rows["ids"].to_pylist()), np.int64))
    pairs = _pairs(own, least)
    return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})


def _sharing(rows: pa.Table) -> pa.Table:
    """The ids under each key that several have. Keys with equal ids give the same ``root``."""
    keys = unpacked_keys(b"".join(rows["keys"].to_pylist()))
    entries = np.stack([keys, np.frombuffer(b"".join(rows["ids"].to_pylist()), np.uint64)], axis=1)
    entries = entries[np.lexsort((entries[:, 1], entries[:, 0]))]
    entries = entries[np.r_[True, (entries[1:] != entries[:-1]).any(axis=1)]]
    starts = np.flatnonzero(np.r_[True, entries[1:, 0] != entries[:-1, 0]])
    members = np.diff(np.r_[starts, len(entries)])
    roots = np.add.reduceat(mixed(entries[:, 1] + np.uint64(5)), starts)
    once = np.zeros(len(starts), bool)
    once[np.unique(roots, return_index=True)[1]] = True
    kept = np.repeat(once & (members > 1), members)
    return pa.table({"root": pa.array(np.repeat(roots, members)[kept].view(np.int64)),
                     "members": pa.array(np.repeat(members, members)[kept]),
                     "id": pa.array(entries[kept, 1].view(np.int64))})


def count_vector(own: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall to each coordinate."""
    return np.bincount((own >> np.uint64(40)).astype(np.int64) % COORDINATES, minlength=COORDINATES)


def packed_counts(own: np.ndarray) -> bytes:
    """A count vector in one byte each if all counts fit, else in four."""
    counts = count_vector(own)
    return counts.astype("u1" if counts.max() < 256 else "<u4").tobytes()


def within_bound(points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``k`` and points before it whose sets may be similar to that of ``k``.

    ``points`` are count vectors by rising sum, the size of the set. They are
    indexed in leaves under the largest counts of each.
    """
    sizes = points.sum(axis=1)
    tops = np.stack([points[at:at + LEAF].max(axis=0) for at in range(0, len(points), LEAF)])
    for k in range(1, len(points)):
        first = int(np.searchsorted(sizes, -(-int(sizes[k]) * SHARED // OF)))
        leaves = np.arange(first // LEAF, (k - 1) // LEAF + 1)
        leaves = leaves[np.minimum(tops[leaves], points[k]).sum(axis=1) * OF >= sizes[k] * SHARED]
        for leaf in leaves.tolist():
            own = np.arange(max(first, leaf * LEAF), min(k, leaf * LEAF + LEAF))
            bound = np.minimum(points[own], points[k]).sum(axis=1)
            yield k, own[bound * (OF + SHARED) >= (sizes[own] + sizes[k]) * SHARED]


def link_sets(sets: list[np.ndarray]) -> list[int]:
    """For each set, the number of the first one that it is connected with."""
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sizes = np.array([len(sets[k]) for k in order])
    roots = np.arange(len(order))
    if len(order) > 1:
        for k, own in within_bound(np.stack([count_vector(sets[k]) for k in order])):
            own = own[roots[own] != roots[k]]
            while len(own):
                j = int(own[0])
                both = len(np.intersect1d(sets[order[j]], sets[order[k]], assume_unique=True))
                if OF * both >= SHARED * (sizes[j] + sizes[k] - both):
                    roots[roots == roots[k]] = roots[j]
                own = own[1:]
                own = own[roots[own] != roots[k]]
    return [order[root] for _, root in sorted(zip(order, roots.tolist(), strict=True))]


def _blocks(rows: pa.Table) -> Iterator[np.ndarray]:
    """Row numbers of each block, one for each id."""
    blocks, ids = np.array(rows["block"].to_pylist()), rows["id"].to_numpy()
    order = np.argsort(blocks, kind="stable")
    starts = np.flatnonzero(np.r_[True, blocks[order][1:] != blocks[order][:-1]])
    for own in np.split(order, starts[1:]):
        yield own[np.unique(ids[own], return_index=True)[1]]


def _possible(rows: pa.Table) -> pa.Table:
    """What the count vectors of each block may connect, as stars."""
    ids = rows["id"].to_numpy()
    pairs = []
    for own in _blocks(rows):
        points = np.stack([np.frombuffer(counts, "u1" if len(counts) == COORDINATES else "<u4").astype(np.int64)
                           for counts in rows["counts"].take(pa.array(own)).to_pylist()])
        order = np.argsort(points.sum(axis=1), kind="stable")
        roots = np.arange(len(own))
        for k, others in within_bound(points[order]):
            joined = np.unique(roots[others])
            if len(joined) and (len(joined) > 1 or joined[0] != roots[k]):
                roots[np.isin(roots, joined)] = roots[k]
        pairs.append(_pairs(ids[own[order]], ids[own[order[roots]]]))
    both = np.concatenate(pairs)
    return pa.table({"a": pa.array(both[:, 0]), "b": pa.array(both[:, 1])})


def _linked(rows: pa.Table) -> pa.Table:
    """Links within each block of the rows, as stars."""
    ids = rows["id"].to_numpy()
    pairs = []
    for own in _blocks(rows):
        roots = link_sets(list(shingle_sets(rows["text"].take(pa.array(own)).to_pylist())))
        pairs.append(_pairs(ids[own], ids[own][roots]))
    both = np.concatenate(pairs)
    return pa.table({"a": pa.array(both[:, 0]), "b": pa.array(both[:, 1])})


def _grouped(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The linked rows of ``classes`` with their group's ``root`` and number of ``members``."""
    found = components(links)
    sizes = found.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    return classes.join(found.withColumnRenamed("node", "id"), "id").join(sizes, "root")


def _by_key(rows: DataFrame, crowd: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """``crowd`` in smaller groups: for each key, the sets listed under it.

    A set is in at most as many groups as it has keys, however large the crowd.
    """
    shared = (likely_rows(rows, crowd, "doc_id").mapInArrow(_listed(common, parts, join=False), "part long, keys binary, ids binary")
              .groupBy("part").applyInArrow(_sharing, "root long, members long, id long").distinct())
    return crowd.select("id", "counts").join(shared, "id")


def _within_counts(candidates: DataFrame) -> DataFrame:
    """Links that the count vectors of candidates allow.

    Groups above ``BLOCK_DOCS`` are cut into chunks, and any two chunks meet.
    """
    chunks = F.ceil(F.col("members") * 2 / BLOCK_DOCS).cast("int")
    large = (candidates.where(F.col("members") > BLOCK_DOCS).withColumn("chunks", chunks)
             .withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
    name = F.concat_ws("-", "root", F.least("chunk", "other"), F.greatest("chunk", "other"))
    small = candidates.where(F.col("members") <= BLOCK_DOCS)
    tasks = F.pmod(F.xxhash64("root"), F.lit(max(1, small.count() // BLOCK_DOCS))).cast("string")
    blocks = small.select(tasks.alias("task"), F.col("root").cast("string").alias("block"), "id", "counts").unionByName(
        large.select(name.alias("task"), name.alias("block"), "id", "counts"))
    return blocks.groupBy("task").applyInArrow(_possible, "a long, b long")


def _compare(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Links within the blocks of ``members`` (``task, block, doc_id, id``)."""
    texts = members.join(rows, "doc_id").select("task", "block", "id", "text")
    return texts.groupBy("task").applyInArrow(_linked, "a long, b long")


def _compare_large(rows: DataFrame, large: DataFrame) -> DataFrame:
    """Links in groups of candidates that are too large for one block.

    ``large`` has ``doc_id, id, root, members``. Every block also holds the
    group's root; what isn't linked with it meets every block afterwards.
    """
    name = F.concat_ws("-", "root", "chunk", "slice")
    blocks = F.ceil(F.col("members") / BLOCK_DOCS).cast("int")
    chunked = large.withColumn("blocks", blocks).withColumn("chunk", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    roots = chunked.where("id = root").withColumn("chunk", every)
    first = chunked.unionByName(roots).withColumn("slice", F.lit(-1))
    links = written(_compare(rows, first.select(name.alias("task"), name.alias("block"), "doc_id", "id")), "block-links")
    found = components(links)
    labels = chunked.join(found.select(F.col("node").alias("id"), F.col("root").alias("label")), "id", "left")
    labels = labels.withColumn("label", F.coalesce("label", "id"))
    main = labels.where("id = root").select("root", F.col("label").alias("main"))
    rest = written(labels.join(main, "root").where("label != main").drop("label", "main"), "block-rest")
    slices = rest.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("slices"))
    dealt = rest.join(slices, "root").withColumn("slice", F.pmod(F.xxhash64("id", F.lit(1)), "slices").cast("int"))
    guests = dealt.drop("slices").withColumn("chunk", every)
    hosts = chunked.join(slices, "root").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    second = hosts.unionByName(guests).select(name.alias("task"), name.alias("block"), "doc_id", "id")
    return links.unionByName(_compare(rows, second))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; ``component_id`` is the least ``doc_id`` that
    links lead to. Texts that are null or have no words link with nothing.
    Repeated rows stay and belong together; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, counts, small = [], [], [], []
            for own in shingle_sets(text.as_py() for text in batch["text"]):
                sizes.append(len(own))
                ids.append(set_id(own))
                counts.append(packed_counts(own))
                small.append(own.tobytes() if is_small(own) else None)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                                   "id": pa.array(ids, pa.int64()), "counts": pa.array(counts, pa.binary()),
                                   "small": pa.array(small, pa.binary())})

    sets = written(rows.mapInArrow(measured, "doc_id long, n_shingles long, id long, counts binary, small binary"),
                   "shingle-sets")
    common = common_shingles(sets)
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                sets.count() * BANDS // (2 * ENTRIES_PER_PART))
    met = (rows.mapInArrow(_listed(common, parts), "part long, keys binary, ids binary")
           .groupBy("part").applyInArrow(_met, "a long, b long"))
    # One document stands for each class.
    classes = (sets.where("n_shingles > 0").groupBy("id")
               .agg(F.min("doc_id").alias("doc_id"), F.first("counts").alias("counts")))
    candidates = written(_grouped(classes, met), "candidates")
    crowd = candidates.where(F.col("members") > BLOCK_DOCS)
    if not crowd.isEmpty():
        groups = written(_by_key(rows, crowd, common, parts), "key-groups").select("id", "counts", "root", "members")
        possible = _within_counts(candidates.where(F.col("members") <= BLOCK_DOCS).select(groups.columns).unionByName(groups))
    else:
        possible = _within_counts(candidates)
    members = written(_grouped(candidates.select("doc_id", "id"), possible), "members")
    texts = written(likely_rows(rows, members, "doc_id"), "texts")
    number, largest = members.agg(F.count(F.lit(1)), F.max("members")).first()
    small = members.where(F.col("members") <= BLOCK_DOCS).select(
        F.pmod(F.xxhash64("root"), F.lit(max(1, number // 300))).cast("string").alias("task"),
        F.col("root").cast("string").alias("block"), "doc_id", "id")
    links = _compare(texts, small)
    if (largest or 0) > BLOCK_DOCS:
        links = links.unionByName(_compare_large(texts, members.where(F.col("members") > BLOCK_DOCS)))
    found = components(links).withColumnRenamed("node", "id")
    labelled = classes.drop("counts").join(found, "id", "left").withColumn("root", F.coalesce("root", "id"))
    least = labelled.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_class = labelled.join(least, "root").select("id", "component_id")
    return sets.join(of_class, "id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of near duplicates that it belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents"))
