"""Texts that hold the characters and names which encoders use themselves."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from questlog.llm import pieces, tokens

#: Made up for the test.
TEXTS = ["a \U0010ffff b", "own ▁ mark ▁▁", "\U0010ffff▁", "", " ", "<|endoftext|>", "one <|endoftext|> two",
         "x<|endoftext|>y  <|endoftext|>\n\n<|endoftext|>. end", "<|endoftext|><|endoftext|>", "<|endoftext |>", "</w> <unk>"]


@pytest.mark.parametrize("text", TEXTS)
def test_pieces_decode_to_the_same_text(text):
    coder = pieces.coder(tokens.tokenizer_file("piece_bpe_32k.model"))
    ids, = coder.encode([text])
    assert coder.decode(ids) == text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_whole_text(name):
    path = tokens.tokenizer_file(name)
    plain = Tokenizer.from_file(path)
    for text, ids in zip(TEXTS, tokens.encoder(path).ids(TEXTS), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_whole_text_for_any_white_space_and_marks(name):
    """Texts are put together at random, made up for the test."""
    parts = [*"aB zé×÷İɏ'’.,!<|>-12 \n\t\xa0\u2003\u3000\x85\u0301\u0338中½²", "  ", "'s", "...", "<|endoftext|>", " the", "\r\n"]
    pick = random.Random(5)
    texts = ["\n<|endoftext|>", *("".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(3000))]
    path = tokens.tokenizer_file(name)
    plain = Tokenizer.from_file(path)
    for text, ids in zip(texts, tokens.WordEncoder(path).ids(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_a_worker_keeps_few_bytes_for_each_word():
    words = 40_000
    own = tokens.WordEncoder(tokens.tokenizer_file("word_bpe_49k.json"))
    texts = [" ".join(f"{letter}{k:x}" for k in range(words // 10)) for letter in "ghijklmnop"]
    tracemalloc.start()
    arrow = pa.total_allocated_bytes()
    for _ in own.ids(texts):
        pass
    kept = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert kept < 80 * words
