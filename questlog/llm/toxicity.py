"""Toxicity from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: lower case, homoglyphs to Latin letters, digits and
signs that stand for letters inside words to those letters. One automaton
finds lexicon terms and exception phrases in a single pass; a term inside an
exception phrase doesn't count. A term must stand as a whole word; a stem,
marked with a star, at the start of one. The sum of matched weights, alone
and per length, gives the score.

Terms and weights come from labelled documents. A term is taken greedily: the
word or stem that best separates toxic from other documents among those that no
earlier term explains. So words that merely keep company with insults, or
come from copies of a few documents, stay out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.llm.common import read_table, text_or_empty

#: Letters of other alphabets, and accented ones, that look like a Latin letter.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "ё": "e", "і": "i", "ї": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "с": "c", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ɡ": "g", "ո": "n",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "χ": "x", "ı": "i",
}
#: Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
#: General insults, known without any labels.
BASE_TERMS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown",
              "imbecile", "retard", "bastard", "asshole", "bitch", "whore", "slut", "vermin", "subhuman")
#: Phrases in which a term is no insult.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "idiot proof", "sore loser rule")
BASE_WEIGHT = 2.0
#: Most labelled documents that the lexicon and the scale are fitted on.
SAMPLE_DOCS = 8000
#: Most characters of their whole texts together.
SAMPLE_CHARS = 40_000_000
WORD = re.compile(r"[^\W_]+")
_FULL_WIDTH = {code: chr(code - 0xFEE0).lower() for code in range(0xFF01, 0xFF5F)}
_FOLD = _FULL_WIDTH | {ord(a): b for a, b in HOMOGLYPHS.items()}
_DIGITS = str.maketrans(SUBSTITUTES)
_MIXED = re.compile(r"[^\W_]*[0-9@$!][0-9@$!\w]*")


def fold(text: str) -> str:
    """Lower case with look-alikes as Latin letters. Numbers, and signs at the
    end of a word, stay as they are."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(_FOLD)
    return _MIXED.sub(_folded_word, text)


def _folded_word(found: re.Match) -> str:
    word = found[0]
    core = word.rstrip("@$!")
    if not any(c.isalpha() for c in core):
        return word
    return core.translate(_DIGITS) + word[len(core):]


@dataclass
class Lexicon:
    """Term weights, exception phrases and the scale of the score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    scale: tuple[float, float, float] = (-3.0, 2.0, 0.5)
    automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}

    def matches(self, text: str) -> list[tuple[int, str]]:
        """``(start, term)`` of whole-word terms outside exception phrases."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for term in sorted(self.weights):  # a stem comes after its own word and replaces it
                self.automaton.add_word(term.rstrip("*"), (term, False))
            for phrase in self.exceptions:
                self.automaton.add_word(phrase, (phrase, True))
            self.automaton.make_automaton()
        found, spared = [], []
        for end, (term, exempt) in self.automaton.iter(text):
            start = end + 1 - len(term.rstrip("*"))
            inside = end + 1 < len(text) and text[end + 1].isalnum() and not term.endswith("*")
            if inside or (start and text[start - 1].isalnum()):
                continue
            (spared if exempt else found).append((start, term))
        return [(at, term) for at, term in found
                if not any(a <= at and at + len(term.rstrip("*")) <= a + len(phrase) for a, phrase in spared)]

    def features(self, text: str) -> tuple[float, float]:
        """Log of the matched weight, and of the weight per 1000 characters."""
        if not self.weights:
            return 0.0, 0.0
        weight = sum(self.weights[term] for _, term in self.matches(fold(text)))
        return math.log1p(weight), math.log1p(1000 * weight / (200 + len(text)))

    def score(self, text: str) -> float:
        total, dense = self.features(text)
        bias, by_total, by_density = self.scale
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + by_total * total + by_density * dense))))


def _terms_of(text: str) -> set[str]:
    """Words of a folded text, and their stems of 4 to 6 letters with a star."""
    words = set(WORD.findall(fold(text)))
    return words | {f"{word[:size]}*" for word in words for size in (4, 5, 6) if len(word) > size}


def learn_terms(texts: list[str], toxic: np.ndarray, least_docs: int = 4, most_terms: int = 500) -> dict[str, float]:
    """Words and stems that mark toxic documents, with the log of their odds as weight."""
    left = [_terms_of(text) for text, t in zip(texts, toxic, strict=True) if t]
    n_toxic, n_clean = len(left), len(texts) - len(left)
    least = max(least_docs, 0.01 * n_toxic)
    everywhere = {term: n for term, n in Counter(t for own in left for t in own).items() if n >= least}
    clean: Counter[str] = Counter()
    for text, t in zip(texts, toxic, strict=True):
        if not t:
            clean.update(_terms_of(text) & everywhere.keys())
    odds = {term: math.log((n + 0.5) / n_toxic) - math.log((clean[term] + 0.5) / n_clean)
            for term, n in everywhere.items()}
    left = [{term for term in own if odds.get(term, 0) > 2} for own in left]
    counts = Counter(term for own in left for term in own)
    terms: dict[str, float] = {}
    known = [term for term in BASE_TERMS if odds.get(term, 0) > 2]
    while known or len(terms) < most_terms:
        # Known terms first. Of equal terms a whole word goes before a stem, and a longer one before a shorter one.
        best = max(((n * odds[term], term[-1] != "*", len(term), term) for term, n in counts.items() if n >= least),
                   default=None) if not known else (known.pop(),)
        if best is None:
            break
        term = best[-1]
        terms[term] = odds[term]
        for own in left:
            if term in own:
                counts.subtract(own)
        left = [own for own in left if term not in own]
    return terms


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hess = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hess, x.T @ (y - p) - ridge * w)
    return w


def fit(labelled: pd.DataFrame) -> Lexicon:
    """Lexicon from columns ``text`` and ``toxic`` (0 or 1). With labels of one
    kind only, the base terms and the default scale are used."""
    weights = dict.fromkeys(BASE_TERMS, BASE_WEIGHT)
    toxic = labelled["toxic"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        return Lexicon(weights)
    texts = labelled["text"].tolist()
    lexicon = Lexicon(weights | learn_terms(texts, toxic))
    x = np.array([(1.0, *lexicon.features(text)) for text in texts])
    lexicon.scale = tuple(fit_logistic(x, toxic.astype(float)).tolist())
    return lexicon


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable, most: int = SAMPLE_DOCS,
                    chars: int = SAMPLE_CHARS) -> pd.DataFrame:
    """Labelled documents to fit on, chosen by a hash of their id, with whole texts.

    ``usable`` is the condition on ``doc_id`` for rows whose label may be seen.
    The sample takes at most ``most`` documents and ends before its texts
    exceed ``chars`` characters in total, but has one at least.
    """
    known = labels.where(F.col(label).isNotNull() & usable).select("doc_id", F.col(label).cast("int").alias(label))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(most)
    rows = docs.select("doc_id", text_or_empty("text").alias("text")).join(F.broadcast(chosen), "doc_id")
    order = [F.xxhash64("doc_id"), F.col("text")]
    before = F.sum(F.length("text")).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (rows.orderBy(*order).limit(most).withColumn("before", F.coalesce(before, F.lit(0)))
            .where((F.col("before") == 0) | (F.col("before") + F.length("text") <= chars)).drop("before").toPandas())


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score`` of every whole text; a null or empty text has no match.

    Only ``doc_id`` and ``text`` are read. Repeated rows get equal scores.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            scores = [lexicon.score(t) for t in rows["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def held_out(fold_count: int, fold_number: int):
    """Condition: crc32 of the id as text falls into the fold kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % fold_count == fold_number


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Lexicon fitted on a sample of the labels outside the held-out third."""
    return fit(labelled_sample(docs, labels, "toxic", ~held_out(3, 1)))


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with a lexicon learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity(docs, toxicity_lexicon(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
