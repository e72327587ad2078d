"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than the space and the ASCII controls from
tab to carriage return. All functions here work inside one Arrow or pandas batch
on the worker; none of them needs Spark. Equal words, lines and windows have
equal 64-bit keys; two different ones share a key with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are looked at together; it bounds the working arrays.
BLOCK_BYTES = 4 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class TextBlock(NamedTuple):
    """Some consecutive texts: their bytes, and where each text and word lies."""

    first: int  #: position of the first text among all texts
    data: np.ndarray  #: UTF-8 bytes of the texts, one after another
    bounds: np.ndarray  #: text i holds the bytes from bounds[i] to bounds[i + 1]
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    text: np.ndarray  #: for each word, which text of the block holds it

    @property
    def count(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Number, or sum of whole weights, of things that lie in text of[i]."""
        return np.bincount(of, weights, self.count).astype(np.int64)


def text_array(texts: pa.Array | pa.ChunkedArray | list[str | None]) -> pa.Array:
    """One Arrow array of large strings without nulls; null becomes empty."""
    if isinstance(texts, list):
        texts = pa.array(texts, type=pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return texts.cast(pa.large_string()).fill_null("")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text_array() and the bounds of its texts in them."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=texts.offset + len(texts) + 1)[texts.offset :]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_blocks(
    texts: pa.Array | pa.ChunkedArray | list[str | None], block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Cut texts into blocks of whole texts of about block_bytes, with their words."""
    array = text_array(texts)
    if not len(array):
        return
    data, bounds = text_bytes(array)
    first = 0
    while first < len(array):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1)
        part, inner = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        held = np.zeros(len(part) + 1, dtype=bool)  # whether a word goes on at this byte
        np.logical_not(_SPACE[part], out=held[:-1])
        begins = held.copy()
        begins[1:] &= ~held[:-1]
        begins[inner] = held[inner]
        ends = np.zeros(len(part) + 1, dtype=bool)
        ends[1:] = held[:-1] & ~held[1:]
        if len(part):
            after = inner[inner > 0]
            ends[after] = held[after - 1]
        start = np.flatnonzero(begins)
        yield TextBlock(
            first, part, inner, start, np.flatnonzero(ends), np.searchsorted(inner, start, "right") - 1
        )
        first = last


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread keys over all 64 bits, one to one."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def span_keys(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, step: int = int(_STEP)
) -> np.ndarray:
    """A 64-bit key of the bytes of each span; equal bytes have equal keys anywhere.

    Another odd `step` gives keys that are independent of these.
    """
    powers = np.full(len(data) + 1, np.uint64(step))
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    powers[1:] = np.uint64(pow(step, -1, 1 << 64))
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    return mixed((sums[end] - sums[start]) * powers[start] + (end - start).astype(np.uint64))


def lines(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, byte after the last, and text of each line; an empty text has one line."""
    breaks = np.flatnonzero(block.data == 0x0A)
    start = np.concatenate([block.bounds[:-1], breaks + 1])
    end = np.concatenate([block.bounds[1:], breaks])
    text = np.concatenate(
        [np.arange(block.count), np.searchsorted(block.bounds, breaks, "right") - 1]
    )
    order = np.lexsort((start, text))
    return start[order], np.sort(end[np.lexsort((end, text))]), text[order]


def word_keys(block: TextBlock) -> np.ndarray:
    return span_keys(block.data, block.start, block.end)


def windows(block: TextBlock, keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of each window of `size` consecutive words of one text."""
    n = len(keys) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * _STEP + keys[i : i + n]
    at = np.flatnonzero(block.text[:n] == block.text[size - 1 :])
    return at, mixed(total[at])
