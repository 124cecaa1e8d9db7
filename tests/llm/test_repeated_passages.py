"""Removal of repeated passages against counting every window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from questlog.llm import common, fm_index, repeated_passages

WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "Rs", "é")]


def sentence(seed: int, size: int) -> list[str]:
    """Made-up text for the tests."""
    return random.Random(seed).choices(WORDS, k=size)


def made_up_texts() -> list[str | None]:
    """Copies, near copies, shared passages at, below and above the window, loops, odd white space."""
    base, passage = sentence(1, 300), sentence(2, 60)
    near = [[*base[:k], "edited", *base[k + 1:]] for k in range(20, 300, 23)]
    shared = [[*sentence(10 + k, 40 + k), *passage[:33 + k % 5], *sentence(50 + k, 30)] for k in range(12)]
    whole = [[*sentence(100 + k, 5), *passage, *sentence(200 + k, 70)] for k in range(40)]
    loops = [["la"] * 34, ["la"] * 35, ["na"] * 36, sentence(5, 3) * 30, [*sentence(6, 40), *sentence(6, 40)]]
    rows = [" ".join(words) for words in (base, base, *near, *shared, *whole, *loops, sentence(7, 20_000), ["one"])]
    return [*rows, None, "", " \n", " ".join(sentence(2, 60)), "\t".join(passage) + "\r\n", rows[4].upper()]


def plain(texts):
    """Words removed and kept by counting every window."""
    words = [[w for w in (text or "").encode().split()] for text in texts]
    windows = Counter(tuple(own[k:k + 35]) for own in words for k in range(len(own) - 34))
    for own in words:
        gone = set()
        for k in range(len(own) - 34):
            if windows[tuple(own[k:k + 35])] > 1:
                gone.update(range(k, k + 35))
        yield len(own), len(gone), hashlib.sha256(b" ".join(w for k, w in enumerate(own) if k not in gone)).hexdigest()


@pytest.mark.parametrize("crowded", [5000, 5])
def test_removals_equal_counting_every_window(spark, monkeypatch, crowded):
    for module, name, value in ((repeated_passages, "CROWDED", crowded), (repeated_passages, "SHARD_WORDS", 4000),
                                (common, "FREQUENT_ROWS", 10)):
        monkeypatch.setattr(module, name, value)
    texts = made_up_texts()
    ids = [k * 3 for k in range(len(texts))]
    ids[3:7] = [None, None, 0, 0]  # missing and repeated ids
    texts += [texts[9]] * 2
    ids += [ids[9]] * 2  # repeated rows
    docs = spark.createDataFrame(list(zip(ids, texts, ids, ["clash"] * len(ids))), "doc_id long, text string, tag long, anchor string")
    rows = repeated_passages.removals(docs.repartition(3)).collect()
    expected = [(doc_id, *own) for doc_id, own in zip(ids, plain(texts))]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


def test_no_documents(spark):
    assert repeated_passages.removals(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_finds_unique_ends():
    symbols = np.r_[np.random.default_rng(1).integers(1, 5, 400), 0]
    index = fm_index.FmIndex(symbols)
    first = np.arange(0, 370)
    last = first + 29
    text = "".join(map(str, symbols))
    for a, b, unique in zip(first, last, index.unique_from(symbols, first, last)):
        count = [sum(text.startswith(text[p:b + 1], k) for k in range(len(text))) for p in range(a, b + 1)]
        assert unique == max((p for p, c in zip(range(a, b + 1), count) if c == 1), default=a - 1)
