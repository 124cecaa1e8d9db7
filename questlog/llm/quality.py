"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded from how often one
kind of character follows another, and how often it repeats the passage before
it; gated attention weighs the encoded passages, and the weighted sum is
scored. Encoder, attention and score are learned together from labels of whole
documents, on a bounded sample; scoring reads every passage of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.common import read_table, text_or_empty
from questlog.llm.toxicity import held_out, labelled_sample

PASSAGE_BYTES = 600
HIDDEN, ATTENTION = 24, 12
#: Most labelled documents that the model is fitted on.
SAMPLE_DOCS = 4000
#: Texts are encoded in groups of about so many bytes, which bounds the memory.
GROUP_BYTES = 1_000_000
#: Kinds of bytes: others, white space, digits, the commonest marks each alone, other marks,
#: capitals, vowels, other letters, and bytes of characters beyond ASCII.
MARKS = ".,;:!?|#%&*$-_/\\<>(){}[]\"'=@+~^"
KINDS = len(MARKS) + 8


def _kinds() -> np.ndarray:
    kind = np.zeros(256, np.int64)
    kind[[9, 32]], kind[10] = 1, 2
    kind[48:58], kind[65:91], kind[97:123], kind[128:] = 3, 4, 5, 7
    kind[[ord(vowel) for vowel in "aeiou"]] = 6
    kind[[ord(mark) for mark in MARKS]] = 8 + np.arange(len(MARKS))
    return kind


KIND_OF = _kinds()
FEATURES = KINDS * KINDS + 2


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the document number of each.

    A passage is a run of ``PASSAGE_BYTES`` bytes; the last may be shorter. An
    empty text has one empty passage.
    """
    raw = [text.encode("utf-8", "replace") for text in texts]
    sizes = np.array([len(own) for own in raw])
    passages = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    first = np.cumsum(passages) - passages
    data = np.frombuffer(b"".join(raw), np.uint8)
    inside = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(first, sizes) + inside // PASSAGE_BYTES
    kind = KIND_OF[data]
    pair = kind[:-1] * KINDS + kind[1:]
    same = passage[:-1] == passage[1:]
    number = int(passages.sum())
    counts = np.bincount(passage[:-1][same] * (KINDS * KINDS) + pair[same], minlength=number * KINDS * KINDS)
    shares = np.sqrt(counts.reshape(number, -1) / np.maximum(np.bincount(passage, minlength=number), 1)[:, None])
    lines = [text.split("\n") for text in texts]
    repeated = np.array([1 - len(set(own)) / len(own) for own in lines])
    document = np.repeat(np.arange(len(texts)), passages)
    extra = np.stack([repeated[document], np.log1p(sizes)[document] / 10], axis=1)
    return np.concatenate([shares, extra], axis=1).astype(np.float32), document


def grouped(texts: list[str]) -> Iterator[list[str]]:
    """The texts in groups of about ``GROUP_BYTES`` characters."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held > GROUP_BYTES:
            yield group
            group, held = [], 0
    if group:
        yield group


@dataclass
class AttentionModel:
    """``weights``: encoder, gates of the attention, its output, and the score."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Log odds of each document, and what training needs of the way there."""
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        shown, gate = np.tanh(h @ w["show"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (shown * gate) @ w["attend"]
        starts = np.flatnonzero(np.r_[True, document[1:] != document[:-1]])
        power = np.exp(raw - np.maximum.reduceat(raw, starts)[document])
        share = power / np.add.reduceat(power, starts)[document]
        bag = np.add.reduceat(h * share[:, None], starts)
        return bag @ w["score"] + w["score_bias"][0], {
            "h": h, "shown": shown, "gate": gate, "share": share, "bag": bag, "starts": starts}

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of good quality for each text, read whole."""
        out = [self.forward(*encode_passages(group))[0] for group in grouped(texts)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *out]), -30, 30)))


def _gradients(model: AttentionModel, x: np.ndarray, document: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    w = model.weights
    odds, s = model.forward(x, document)
    d_odds = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y) / len(y)
    d_bag = d_odds[:, None] * w["score"]
    d_share = (s["h"] * d_bag[document]).sum(axis=1)
    mean = np.add.reduceat(d_share * s["share"], s["starts"])[document]
    d_raw = s["share"] * (d_share - mean)
    d_both = d_raw[:, None] * w["attend"]
    d_show = d_both * s["gate"] * (1 - s["shown"] ** 2)
    d_gate = d_both * s["shown"] * s["gate"] * (1 - s["gate"])
    d_h = d_bag[document] * s["share"][:, None] + d_show @ w["show"].T + d_gate @ w["gate"].T
    d_in = d_h * (1 - s["h"] ** 2)
    return {"encode": x.T @ d_in, "encode_bias": d_in.sum(axis=0), "show": s["h"].T @ d_show,
            "gate": s["h"].T @ d_gate, "attend": (s["shown"] * s["gate"]).T @ d_raw,
            "score": s["bag"].T @ d_odds, "score_bias": np.array([d_odds.sum()])}


def fit(labelled: pd.DataFrame, epochs: int = 30, batch: int = 64, rate: float = 4e-3) -> AttentionModel:
    """Model from columns ``text`` and ``quality`` (0 or 1), by Adam.

    Without labels the model scores every text alike.
    """
    random = np.random.default_rng(7)
    sizes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "show": (HIDDEN, ATTENTION),
             "gate": (HIDDEN, ATTENTION), "attend": (ATTENTION,), "score": (HIDDEN,), "score_bias": (1,)}
    weights = {name: (random.normal(size=size) / np.sqrt(size[0]) * (not name.endswith("bias"))).astype(np.float32)
               for name, size in sizes.items()}
    model = AttentionModel(weights)
    if labelled.empty:
        weights["score"] *= 0
        return model
    parts, passages = [], []
    for group in grouped(labelled["text"].tolist()):
        encoded, document = encode_passages(group)
        parts.append(encoded.astype(np.float16))
        passages.append(np.bincount(document))
    x = np.concatenate(parts)
    del parts
    y = labelled["quality"].to_numpy(np.float32)
    ends = np.cumsum(np.concatenate(passages))
    starts = np.r_[0, ends[:-1]]
    mean = {name: np.zeros_like(value) for name, value in weights.items()}
    square = {name: np.zeros_like(value) for name, value in weights.items()}
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(y))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            rows = np.concatenate([np.arange(starts[k], ends[k]) for k in chosen])
            bags = np.repeat(np.arange(len(chosen)), (ends - starts)[chosen])
            step += 1
            for name, slope in _gradients(model, x[rows].astype(np.float32), bags, y[chosen]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.999 * square[name] + 0.001 * slope ** 2
                move = (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)
                weights[name] -= rate * (1 - epoch / epochs) * move.astype(np.float32)
    return model


def quality_model(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Model fitted on a sample of the labels outside the held-out fifth."""
    return fit(labelled_sample(docs, labels, "quality", ~held_out(5, 0), most=SAMPLE_DOCS))


def quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id, score`` of every whole text; null counts as empty.

    Only ``doc_id`` and ``text`` are read. Repeated rows get equal scores.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            scores = model.scores(rows["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with a model learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality(docs, quality_model(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
