"""Token ids of many texts by a public tokenizer file, each distinct word encoded once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panorama.llm.words import text_array, text_bytes

#: White space beyond ASCII. Tokenizers may join it with a space beside it, so texts with it stay whole.
_WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Words whose ids a worker keeps before it starts anew: about 50 MB.
WORDS_KEPT = 1_000_000
_WORDS_AT_ONCE = 4096
_WORDS_JOINED = 64
#: Text that is looked at together; its pieces and ids take some ten times as much memory.
_BYTES_AT_ONCE = 8 << 20
_TOKENS_AT_ONCE = 2_000_000


class Encoded(NamedTuple):
    """Ids of some consecutive texts, each with its end id; text i has ids[bounds[i]:bounds[i + 1]]."""

    first: int
    ids: np.ndarray
    bounds: np.ndarray


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a local file, which every machine has under the same path."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


class _KnownWords:
    """Ids of the words met so far, which a worker keeps from batch to batch and task to task."""

    def __init__(self, path: str) -> None:
        self.path = path
        special = [(i, token.content) for i, token in tokenizer(path).get_added_tokens_decoder().items() if token.special]
        self.mark = max(special, default=None)
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)  # of all words, one after another
        self.size = np.zeros(0, np.int64)  # number of ids of each word

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each of some distinct words stands in `size`; new ones are encoded first."""
        if len(self.words) > WORDS_KEPT:
            self._forget()
        place = pc.index_in(words, value_set=self.words)
        missing = place.is_null().to_numpy(zero_copy_only=False)
        place = place.fill_null(0).to_numpy().astype(np.int64)
        if missing.any():
            new = np.flatnonzero(missing)
            place[new] = len(self.words) + np.arange(len(new))
            self._learn(words.take(pa.array(new)))
        return place

    def _learn(self, words: pa.Array) -> None:
        ids, sizes = [self.ids], [self.size]
        for at in range(0, len(words), _WORDS_AT_ONCE):
            some = words[at : at + _WORDS_AT_ONCE].to_pylist()
            found = self._encode_joined(some) or self._encode_each(some)
            ids.append(found[0])
            sizes.append(found[1])
        self.ids, self.size = np.concatenate(ids), np.concatenate(sizes)
        self.words = pa.concat_arrays([self.words, words])

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and the number of ids of each."""
        found = [x.ids for x in tokenizer(self.path).encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The same with less work, many words to a text; None if they can't be told apart again.

        A special token stands between them, which tokenizers cut out before anything else.
        """
        if self.mark is None:
            return None
        mark, between = self.mark
        texts = [between.join([*words[at : at + _WORDS_JOINED], ""]) for at in range(0, len(words), _WORDS_JOINED)]
        ids, _ = self._encode_each(texts)
        ends = np.flatnonzero(ids == mark)
        if len(ends) != len(words):  # a word holds the mark itself
            return None
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


@lru_cache(maxsize=1)
def _known_words(path: str) -> _KnownWords:
    return _KnownWords(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each space or line break that follows something else.

    Byte-pair tokenizers never join across such a cut. Also gives each text's first piece.
    """
    data, bounds = text_bytes(texts)
    cut = np.zeros(len(data) + 1, dtype=bool)
    blank = (data == 0x20) | (data == 0x0A)
    cut[1:-1] = blank[1:] & (data[:-1] > 0x20)
    for row in np.flatnonzero(pc.match_substring_regex(texts, _WIDE_SPACE).to_numpy(zero_copy_only=False)):
        cut[bounds[row] : bounds[row + 1]] = False
    cut[bounds] = True
    at = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
    return pieces, np.searchsorted(at, bounds)


def encode(texts: pa.Array | list[str | None], path: str, end_id: int) -> Iterator[Encoded]:
    """Ids of whole texts, a null one being empty, with end_id after each text."""
    texts = text_array(texts)
    if not len(texts):
        return
    _, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _BYTES_AT_ONCE, "right")) - 1)
        for part in _encode(texts[first:last], path, end_id):
            yield part._replace(first=first + part.first)
        first = last


def _encode(texts: pa.Array, path: str, end_id: int) -> Iterator[Encoded]:
    pieces, first_piece = _pieces(texts)
    distinct = pieces.dictionary_encode()
    known = _known_words(path)
    which = known.places(distinct.dictionary)[distinct.indices.to_numpy()]
    vocabulary, size = known.ids, known.size
    begin = np.cumsum(size) - size
    before = np.concatenate([[0], np.cumsum(size[which])])
    tokens_before = before[first_piece]  # of each text

    first = 0
    while first < len(texts):
        last = int(np.searchsorted(tokens_before, tokens_before[first] + _TOKENS_AT_ONCE, "right")) - 1
        last = min(max(first + 1, last), len(texts))
        some = which[first_piece[first] : first_piece[last]]
        n = size[some]
        shift = np.repeat(begin[some] - (np.cumsum(n) - n), n)
        ids = vocabulary[shift + np.arange(len(shift))]
        ends = tokens_before[first + 1 : last + 1] - tokens_before[first]
        bounds = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
        yield Encoded(first, np.insert(ids, ends, end_id), bounds)
        first = last


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of an array between consecutive bounds."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(np.ascontiguousarray(values))],
    ).cast(pa.binary())


def from_binary(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a binary column in one array, and where each row's begin and end."""
    width = np.dtype(kind).itemsize
    data, bounds = text_bytes(column.cast(pa.large_binary()))
    return np.ascontiguousarray(data).view(kind), bounds // width
