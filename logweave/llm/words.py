"""Words of whole Arrow text columns as NumPy arrays.

The functions work on the bytes that Spark hands over and create no Python
string per word, so a task handles tens of megabytes of text per second.
Words are runs of characters other than ASCII white space.  In UTF-8 no byte
of a longer character looks like white space or a letter from A to Z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; a longer document is handled alone.
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of some rows: their bytes, where each starts and ends, and the first word of each row."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def per_row(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(texts: pa.Array, lower: bool = True, between: np.ndarray = _SPACE) -> Words:
    """The words of a text column; null rows have none.

    ``between`` tells for each byte whether it separates words, which white space does.
    """
    rows = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(rows.buffers()[1], np.int64)[rows.offset : rows.offset + len(rows) + 1]
    data = np.frombuffer(rows.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    space = np.append(between[data], True)
    word = ~space
    begins, ends = word.copy(), word.copy()
    begins[1:] &= space[:-1]
    begins[offsets[:-1]] = word[offsets[:-1]]
    ends[:-1] &= space[1:]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = word[last]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        upto = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def in_step(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the 1st, 2nd, ... byte of all words at once: the words that have one, and the bytes.

    Words come as positions in the order of falling length, so those still
    running are always the first ones of the order given first.
    """
    length = words.end - words.start
    order = np.argsort(-length, kind="stable")
    start, running = words.start[order], len(order)
    counts = np.bincount(length, minlength=1)
    yield order, np.empty(0, np.uint8)
    for step in range(len(counts) - 1):
        running -= counts[step]
        yield order[:0], words.data[start[:running] + step]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash per word."""
    steps = in_step(words)
    order, _ = next(steps)
    value = np.full(len(order), 0x9E3779B97F4A7C15, np.uint64)
    for _, byte in steps:
        part = value[: len(byte)]
        part ^= byte
        part *= np.uint64(0x100000001B3)
        part ^= part >> np.uint64(29)
    hashes = np.empty_like(value)
    hashes[order] = value
    return mixed(hashes)


def mixed(value: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers, differently for each seed."""
    x = value + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
