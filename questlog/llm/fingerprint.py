"""Document fingerprints by consistent weighted sampling.

A text's terms are the runs of five words that start at each of its words
(shorter at the end), weighted by how often they occur; blanks separate words.
As weights are whole numbers, a term of weight w competes as w samples: one
for each of its occurrences, numbered from 0. The hash of a sample picks one of
``SLOTS`` slots; the least hash fills the slot. So a heavy term competes in as
many slots as its weight allows, and a light one costs a single hash. Two texts
share the lesser weight of each term and together hold the greater one, so the
share of equal slots among those that either text fills is an unbiased estimate
of their generalised Jaccard similarity.

Only built-in column functions are used, and a text is fingerprinted within its
row: no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.llm.common import read_table, text_or_empty

SLOTS = 128
WORDS = 5
#: Characters of one slot in a fingerprint, and what an unfilled slot shows.
DIGITS, UNFILLED = 5, "-----"
#: The 7 highest bits of a sample's hash are its slot.
SLOT_AT = 57


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: ``SLOTS`` marks of ``DIGITS`` characters."""
    words = F.transform(F.filter(F.split(text, " "), lambda word: word != ""), lambda word: F.xxhash64(word))
    terms = let(words, lambda own: F.transform(
        own, lambda word, at: F.xxhash64(word, *(F.get(own, at + k) for k in range(1, WORDS)))))

    def weighted(own: Column) -> Column:
        """Sorted samples of sorted terms. A term is its own first sample; that
        it stays repeated doesn't change which hash is the least."""
        ends = F.filter(F.sequence(F.lit(0), F.size(own) - 1), lambda at: (
            F.coalesce(F.get(own, at) == F.get(own, at + 1), F.lit(False))
            != F.coalesce(F.get(own, at) == F.get(own, at - 1), F.lit(False))))
        further = let(ends, lambda end: F.flatten(F.filter(F.transform(end, lambda at, k: F.when(
            k % 2 == 0, let(F.get(own, at), lambda term: F.transform(
                F.sequence(F.lit(1), F.get(end, k + 1) - at), lambda number: F.xxhash64(term, number))))),
            lambda samples: samples.isNotNull())))
        return F.when(F.size(own) > 0, let(further, lambda more: F.when(
            F.size(more) > 0, F.sort_array(F.concat(own, more))).otherwise(own))).otherwise(own)

    def marks(own: Column) -> Column:
        least = F.filter(own, lambda term, at: (at == 0) | (
            F.shiftright(F.get(own, at - 1), SLOT_AT) != F.shiftright(term, SLOT_AT)))
        by_slot = F.map_from_entries(F.transform(least, lambda term: F.struct(
            F.shiftrightunsigned(term, SLOT_AT), F.substring(F.lpad(F.hex(term), 16, "0"), -DIGITS, DIGITS))))
        return let(by_slot, lambda mark: F.array_join(F.transform(
            F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda slot: F.coalesce(mark[slot.cast("long")], F.lit(UNFILLED))),
            ""))
    return let(let(F.sort_array(terms), weighted), marks)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal slots among those that either fingerprint fills; 1 if all are equal."""
    def part(of: Column, slot: Column) -> Column:
        return F.substring(of, slot * DIGITS + 1, F.lit(DIGITS))
    same = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda slot: part(one, slot) == part(other, slot))
    unfilled = F.size(F.filter(same, lambda slot: part(one, slot) == UNFILLED))
    return F.when(one == other, 1.0).otherwise((F.size(same) - unfilled) / (SLOTS - unfilled))


def with_next(rows: DataFrame, ranges: int) -> DataFrame:
    """``doc_id, text, mark`` and ``next_text, next_mark`` of the next lower id.

    The last document is followed by the first. Rows are dealt into ranges of
    ids; each range also gets a copy of the row that follows its last one, so no
    task needs all rows. Null ids come last, equal ids by text.
    """
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    bounds = rows.agg(F.percentile_approx(order, [k / ranges for k in range(1, ranges + 1)], 10_000)).first()[0] or []
    limits = F.lit(sorted(set(bounds))) if bounds else F.array().cast("array<bigint>")
    dealt = rows.withColumns({"order": order, "range": F.size(F.filter(limits, lambda limit: limit < order))})
    # One row a range: its first document, and the range before it, which needs a copy.
    heads = dealt.groupBy("range").agg(F.max("order").alias("order"))
    falling = Window.orderBy(F.desc("range"))
    before = F.coalesce(F.lag("range").over(falling), F.min("range").over(Window.partitionBy()))
    copies = dealt.join(F.broadcast(heads.select("range", "order", before.alias("before"))), ["range", "order"])
    copies = copies.groupBy("before").agg(F.max(F.struct("text", "doc_id")).alias("first")).select(
        "first.doc_id", "first.text", F.lit(None).cast("long").alias("order"), F.col("before").alias("range"))
    both = dealt.select("doc_id", "text", "order", "range", F.lit(False).alias("copy")).unionByName(
        copies.withColumn("copy", F.lit(True)))
    following = Window.partitionBy("range").orderBy("copy", F.desc("order"), F.desc("text"))
    marked = both.withColumn("mark", fingerprint(F.col("text")))
    return marked.select("doc_id", "text", "mark", "copy", F.lead("text").over(following).alias("next_text"),
                         F.lead("mark").over(following).alias("next_mark")).where("not copy").drop("copy")


def fingerprints(docs: DataFrame, ranges: int) -> DataFrame:
    """Fingerprints of every whole text and of its edited text, with likenesses.

    The edited text has the last half of its characters replaced by as many of
    the next document's first ones, or all it has. Null texts count as empty;
    columns but ``doc_id`` and ``text`` are ignored; repeated rows stay.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text"))
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    return with_next(rows, ranges).select("doc_id", "mark", "next_mark", size.cast("long").alias("n_chars"),
                                          edited.alias("edited")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.col("mark").alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_mark").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_mark")).alias("near_next"))


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text."""
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints(read_table(spark, data_dir, "documents"), ranges)
