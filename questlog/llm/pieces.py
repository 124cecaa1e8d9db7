"""SentencePiece encoding by Viterbi over a trie of words, and decoding.

Blanks become the mark U+2581, one is put in front of each text, and texts are
cut before each run of marks: no piece of the vocabulary crosses that border.
The distinct words of a batch are sorted, which lists their trie depth first:
what two neighbours have in common at the front was scored already, so only
the rest of a word is. A word's pieces are those with the greatest sum of
scores; a character without a piece becomes its UTF-8 bytes.

The trie is read as an automaton. Its state after a character is the longest
ending of the word so far that may still grow into a piece, so each character
takes one step, and the state lists the pieces that end there.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.common import read_table, text_or_empty
from questlog.llm.tokens import tokenizer_file

MARK = "\u2581"
#: Stands for a mark that the text itself holds; such a character has no piece.
#: A lone surrogate, as no text can hold one.
OWN_MARK = "\ud800"
WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: Score of a character written as bytes, below that of any useful piece.
BYTES_SCORE = -1e10
KEPT_WORDS = 500_000

_coders: dict[str, PieceCoder] = {}


class State:
    """Where the endings of a text lie in the trie, and the pieces among them."""

    __slots__ = ("nodes", "pieces", "following")

    def __init__(self, nodes: list[tuple[int, dict]]):
        #: Length and trie node of each ending that starts a piece, longest first.
        self.nodes = nodes
        #: Length, score and id.
        self.pieces = [(length, *node[""]) for length, node in nodes if "" in node]
        #: States by next character, as far as they were needed.
        self.following: dict[str, State] = {}


class PieceCoder:
    """``encode(texts)`` and ``decode(ids)`` for one model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        self.byte_ids = {int(piece[3:5], 16): k for k, piece in enumerate(pieces) if model.is_byte(k)}
        #: The bytes that each piece stands for.
        self.spelled = [piece.replace(MARK, " ").encode() for piece in pieces]
        for value, k in self.byte_ids.items():
            self.spelled[k] = bytes([value])
        #: A trie of dictionaries; under the empty text, a node has its piece's score and id.
        self.trie: dict = {}
        for k, piece in enumerate(pieces):
            if not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k) or model.is_byte(k)):
                node = self.trie
                for char in piece:
                    node = node.setdefault(char, {})
                node[""] = (model.get_score(k), k)
        self.start = State([])
        #: States by the trie node of their longest ending, which determines the others.
        self.states: dict[int, State] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def follow(self, state: State, char: str) -> State:
        """The state after one more character."""
        nodes = [(length + 1, node[char]) for length, node in (*state.nodes, (0, self.trie)) if char in node]
        if not nodes:  # characters without a piece have no end, so they aren't remembered
            return self.start
        found = state.following[char] = self.states.setdefault(id(nodes[0][1]), State(nodes))
        return found

    def _learn(self, words: Iterable[str]) -> None:
        """Score distinct words in sorted order, keeping the states of common prefixes."""
        best, starts, last = [0.0], [0], [-1]  # by length: score, then start and id of the last piece
        states = [self.start]  # by length
        before = ""
        for word in sorted(words):
            shared = 0
            for char, other in zip(word, before, strict=False):
                if char != other:
                    break
                shared += 1
            del best[shared + 1:], starts[shared + 1:], last[shared + 1:], states[shared + 1:]
            state = states[shared]
            for end, char in enumerate(word[shared:], shared + 1):
                state = state.following.get(char) or self.follow(state, char)
                score, start, piece = best[end - 1] + BYTES_SCORE, end - 1, -1
                for length, gain, k in state.pieces:
                    total = best[end - length] + gain
                    if total > score:
                        score, start, piece = total, end - length, k
                best.append(score)
                starts.append(start)
                last.append(piece)
                states.append(state)
            ids, at = [], len(word)
            while at:
                start, piece = starts[at], last[at]
                if piece >= 0:
                    ids.append(piece)
                else:
                    char = MARK if word[start] == OWN_MARK else word[start]
                    ids.extend(self.byte_ids[value] for value in reversed(char.encode("utf-8", "replace")))
                at = start
            self.known[word] = tuple(reversed(ids))
            before = word

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Piece ids of each text; an empty text has none."""
        words = [WORD.findall(MARK + text.replace(MARK, OWN_MARK).replace(" ", MARK)) if text else [] for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        self._learn(set().union(*words).difference(self.known))
        for own in words:
            yield list(chain.from_iterable(map(self.known.__getitem__, own)))

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


def coder(path: str) -> PieceCoder:
    """This worker's coder for a model file."""
    if path not in _coders:
        _coders[path] = PieceCoder(path)
    return _coders[path]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids`` of every whole text; null counts as empty, repeated rows stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = pa.array(coder(model).encode(rows["text"].to_pylist()), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], ids], ["doc_id", "ids"])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_pieces, ids_crc32, text`` from ``doc_id, ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [np.array([] if own.values is None else own.values, "<u4") for own in rows["ids"]]
                yield pa.record_batch({
                    "doc_id": rows["doc_id"], "n_pieces": pa.array(map(len, ids), pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(own.tobytes()) for own in ids], pa.int64()),
                    "text": pa.array([coder(model).decode(own.tolist()) for own in ids], pa.string())})
    return encoded.mapInArrow(run, "doc_id long, n_pieces long, ids_crc32 long, text string")


def pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give the decoded text's hash."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", "n_pieces", "ids_crc32", F.sha2("text", 256).alias("decoded_sha256"))
