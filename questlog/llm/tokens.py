"""Token ids of whole texts, encoding each distinct word once per worker.

Both tokenizer families used here split a text before they merge symbols, and
no symbol crosses the border between a visible character and the white space
after it. So a text's ids are the ids of its pieces, one after another, where
a piece is a run of white space with the visible run behind it. Words repeat
a lot; a worker keeps the ids of those it has seen. Texts, words and ids stay
in Arrow arrays, which take a fraction of the memory of single strings; only
words that are new to the worker become strings, for the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ASCII_SPACE = "\t\n\x0b\x0c\r "
WIDE_SPACE = "\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"
#: The characters with the Unicode property White_Space.
SPACE = ASCII_SPACE + WIDE_SPACE
#: Words that line breaks around them don't change: one white space before them at most, none behind.
SIMPLE = f"^[{SPACE}]?[^{SPACE}](?s:.*[^{SPACE}])?$"
#: Letters, then ASCII marks without the apostrophe: a border for both families. Without the
#: letter U+0130, whose lower case ends in a combining mark.
MARKED = f"^(?P<letters>[{SPACE}]?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)(?P<marks>[!-&(-/:-@\\[-`{{-~]+)$"
JOINED_WORDS = 2000
#: Bytes of texts that are encoded at once. Known words and their ids may take ``KEPT_GROUPS`` times as many.
GROUP_BYTES = 16_000_000
KEPT_GROUPS = 6

_is_space = np.isin(np.arange(256), list(ASCII_SPACE.encode()))
_wide = np.array([int.from_bytes(space.encode(), "big") for space in WIDE_SPACE])
_encoders: dict[str, WordEncoder] = {}


def piece_bounds(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces start in UTF-8 ``data``, and its end.

    ``texts`` are the bounds of the texts. Other pieces start at ASCII white
    space behind a visible character.
    """
    space = _is_space[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = space[1:] > space[:-1]
    unsure = np.flatnonzero(starts[1:-1] & (data[:-1] >= 0x80)) + 1
    last = data[unsure - 1] + (data[unsure - 2].astype(np.int64) << 8)
    starts[unsure[np.isin(last, _wide) | np.isin(last + (data[unsure - 3].astype(np.int64) << 16), _wide)]] = False
    starts[texts] = True
    return np.flatnonzero(starts)


def _slices(bounds: np.ndarray, data: pa.Buffer) -> pa.Array:
    """What lies between each bound and the next."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), data])


class WordEncoder:
    """``ids(texts)``: little-endian unsigned 32-bit ids of each text, as bytes."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([""], pa.large_string())
        self.known = pa.array([b""], pa.large_binary())

    def ids(self, texts: pa.Array | Iterable[str], group_bytes: int = GROUP_BYTES) -> Iterator[bytes]:
        """Smaller groups take less memory; larger ones need fewer lookups and keep more words."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(list(texts), pa.large_string())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        groups = np.flatnonzero(np.diff(ends // group_bytes)) + 1
        for first, last in zip([0, *groups.tolist()], [*groups.tolist(), len(texts)], strict=True):
            if last > first:
                if self.words.nbytes + self.known.nbytes > KEPT_GROUPS * group_bytes:
                    self._forget()
                yield from self._group(texts[first:last].cast(pa.large_binary()))

    def _group(self, texts: pa.Array) -> Iterator[bytes]:
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = data.slice(bounds[0], bounds[-1] - bounds[0]) if data else pa.py_buffer(b"")
        bounds = bounds - bounds[0]
        starts = piece_bounds(np.frombuffer(data, np.uint8), bounds)
        pieces = _slices(starts, data).dictionary_encode()
        found = self._words(pieces.dictionary.cast(pa.large_string())).take(pieces.indices)
        _, ends, ids = found.buffers()
        ends = np.frombuffer(ends, np.int64)[np.searchsorted(starts, bounds)].tolist()
        ids = memoryview(ids or b"")
        for start, end in zip(ends, ends[1:], strict=False):
            yield bytes(ids[start:end])

    def _words(self, words: pa.Array) -> pa.Array:
        """Ids of each word."""
        marked = pc.extract_regex(words, MARKED)
        letters = pc.coalesce(pc.struct_field(marked, "letters"), words)
        marks = pc.fill_null(pc.struct_field(marked, "marks"), "")
        parts = pa.concat_arrays([letters, marks]).dictionary_encode()
        places = pc.index_in(parts.dictionary, self.words).fill_null(-1).to_numpy().copy()
        missing = np.flatnonzero(places < 0)
        new = parts.dictionary.take(pa.array(missing))
        simple = pc.match_substring_regex(new, SIMPLE)
        for name in self.names:  # white space before a special name would join the line break
            simple = pc.and_not(simple, pc.match_substring(new, name))
        lines, others = new.filter(simple), new.filter(pc.invert(simple))
        learnt = [self._lines(lines[at:at + JOINED_WORDS].to_pylist()) for at in range(0, len(lines), JOINED_WORDS)]
        learnt += [self._lines([word]) for word in others.to_pylist()]
        simple_first = np.argsort(~simple.to_numpy(zero_copy_only=False), kind="stable")
        places[missing[simple_first]] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, lines, others])
        self.known = pa.concat_arrays([self.known, *learnt])
        both = self.known.take(pa.array(places[parts.indices.to_numpy()]))
        return pc.binary_join_element_wise(both[:len(words)], both[len(words):], pa.scalar(b"", pa.large_binary()))

    def _lines(self, words: list[str]) -> pa.Array:
        """Encode words as lines of one text and cut its ids at the line ends."""
        encoding = self.tokenizer.encode("\n".join(words), add_special_tokens=False)
        starts = np.array([start for start, _ in encoding.offsets], np.int64)
        ends = np.cumsum([len(word) + 1 for word in words])
        cuts = np.empty((len(words), 2), np.int64)  # each word's ids, then those of the line break
        cuts[:, 0] = np.searchsorted(starts, np.concatenate([[0], ends[:-1]]))
        cuts[:, 1] = np.searchsorted(starts, ends - 1)
        cuts[-1, 1] = len(starts)
        ids = _slices(4 * cuts.ravel(), pa.py_buffer(np.array(encoding.ids, "<u4")))
        return ids.take(pa.array(np.arange(0, len(ids), 2)))


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, else in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
