"""Vectorised text helpers shared by the operators that read whole documents inside Arrow tasks.

A batch of texts is handled as the UTF-8 bytes Arrow already holds plus the offset of each text. Work runs
over pieces of about a megabyte, so a task's memory does not depend on the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Words of several texts: byte ranges into `data`, and `per_text` words in each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    per_text: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text offsets of a string column; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(data: np.ndarray, offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about `size` bytes: first text, past-last text, bytes, offsets. A longer text stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _table(kinds: str) -> np.ndarray:
    table = np.ones(256, bool)
    table[[ord(c) for c in kinds]] = False
    return table


#: Bytes that are not ASCII white space.
NOT_SPACE = _table(" \t\n\v\f\r")
#: Bytes of letters, digits and every non-ASCII character.
WORDLIKE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def split_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of the byte values marked in `inside`; none crosses from one text to the next."""
    return runs(data, inside[data], offsets)


def runs(data: np.ndarray, within: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of the positions marked in `within`, text by text."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~within[:-1]
    after[:-1] |= ~within[1:]
    start, end = np.flatnonzero(within & before), np.flatnonzero(within & after) + 1
    return Words(data, start, end, np.diff(np.searchsorted(start, offsets)))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z and the accented Latin-1 capitals in lower case."""
    small = data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)
    if len(data) > 1:
        second, lead = small[1:], data[:-1] == 0xC3
        second += (lead & ((second - np.uint8(0x80)) < 31) & (second != 0x97)).astype(np.uint8) * np.uint8(32)
    return small


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a bucket."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    held = _powers.get(int(base))
    if held is None or len(held) < n:
        held = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        held[0] = 1
        _powers[int(base)] = np.multiply.accumulate(held)
    return _powers[int(base)][:n]


class RangeHashes:
    """64-bit hashes of ranges of `values`; equal ranges have equal hashes wherever they stand."""

    def __init__(self, values: np.ndarray):
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(values)), out=self.total[1:])
        self.undo = _power(_INVERSE, len(values) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.undo[start] + (end - start).astype(np.uint64))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of ranges of `values`, where they are needed once."""
    return RangeHashes(values)(start, end)


def word_hashes(words: Words, data: np.ndarray | None = None) -> np.ndarray:
    """64-bit hash of each word, taken from `data` (another rendering of the same bytes) if given."""
    return range_hashes(words.data if data is None else data, words.start, words.end)


def window_starts(per_text: np.ndarray, width: int) -> np.ndarray:
    """Positions of the words that start a window of `width` words inside their text."""
    last = np.cumsum(per_text)
    left = np.repeat(last, per_text) - np.arange(int(per_text.sum()))
    return np.flatnonzero(left >= width)
