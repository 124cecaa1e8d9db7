"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes the documents that the one before
kept, written as Parquet and read again, and returns documents with the same
columns; the last returns where each piece of a document is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from questlog.llm import exact_dedup, near_duplicates, packing, quality, toxicity
from questlog.llm.common import read_table, rows_scoring, written
from questlog.llm.tokens import tokenizer_file

LEAST_QUALITY = 0.3
MOST_TOXICITY = 0.7


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.quality_model(docs, read_table(spark, data_dir, "labels"))
    return rows_scoring(docs, model.scores, lambda score: score >= LEAST_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity lexicon rejects."""
    lexicon = toxicity.toxicity_lexicon(docs, read_table(spark, data_dir, "labels"))
    return rows_scoring(docs, lambda texts: [lexicon.score(text) for text in texts], lambda score: score < MOST_TOXICITY)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return docs.join(exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    similar = near_duplicates.similar_documents(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(similar, "doc_id", "left_anti").select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")).drop("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("best-fit packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if number < len(STAGES) - 1:
            docs = written(docs, "stage")
    return docs
