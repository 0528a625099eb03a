"""Texts of an Arrow batch as NumPy arrays: words, their hashes, and word shingles.

Words are found and hashed for a whole slice of texts at once. A slice holds about a megabyte
of text, or one text if that is longer, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# White space that parts words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32

_RNG = np.random.default_rng(20240607)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


@dataclass
class Texts:
    """A slice of texts: their bytes in a row, and where each text begins and ends."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of about `slice_bytes`; null counts as empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + slice_bytes, "right")) - 1)
        yield Texts(row, data[bounds[row]: bounds[end]], bounds[row: end + 1] - bounds[row])
        row = end


@dataclass
class Words:
    """The words of a slice of texts, in order: byte ranges, the text each belongs to, and the
    first word of every text (one entry more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray


def find_words(texts: Texts, parting: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are not `parting` bytes (a table of 256 flags) within each text."""
    inside = ~parting[texts.data]
    size = len(inside)
    cut = np.zeros(size + 1, dtype=bool)
    cut[texts.bounds] = True
    opens, closes = inside.copy(), inside.copy()
    if size:
        opens[1:] &= ~inside[:-1] | cut[1:-1]
        closes[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(opens)
    ends = np.flatnonzero(closes) + 1
    text = np.searchsorted(texts.bounds, starts, "right") - 1
    return Words(starts, ends, text, np.searchsorted(starts, texts.bounds))


class RangeHashes:
    """64-bit hashes of any byte ranges of a slice of texts, with A-Z taken as a-z."""

    def __init__(self, texts: Texts):
        up, self._down = _power_tables(len(texts.data) + 1)
        self._sums = np.zeros(len(texts.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[_LOWER[texts.data]] * up[: len(texts.data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def shingle_hashes(texts: Texts, width: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its runs of `width` words.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words = find_words(texts)
    hashes = RangeHashes(texts).of(words.starts, words.ends)
    runs = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for place in range(width):
        runs += hashes[place: place + len(runs)] * _PLACE_CODES[place]
    runs = mix(runs)
    found = []
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= width:
            found.append(np.unique(runs[begin: end - width + 1]))
        elif end > begin:
            total = (hashes[begin:end] * _PLACE_CODES[: end - begin]).sum(dtype=np.uint64, keepdims=True)
            found.append(mix(total + _PLACE_CODES[width + end - begin]))
        else:
            found.append(np.zeros(0, dtype=np.uint64))
    return found


def list_column(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column with one array per row."""
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(x) for x in rows], out=offsets[1:])
    values = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
