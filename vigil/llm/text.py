"""Words, hashes and windows of whole Arrow text columns, computed with numpy.

Texts are handled as UTF-8 bytes in slices of a few megabytes, so memory does
not depend on the size of an Arrow batch.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: True for bytes of words split at ASCII white space.
BLANK_SPLIT = np.ones(256, bool)
BLANK_SPLIT[[0x20, *range(0x09, 0x0E)]] = False

#: The same, but words end at ASCII punctuation too.
TERM_SPLIT = BLANK_SPLIT.copy()
TERM_SPLIT[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = False

#: True for ASCII letters and digits and everything beyond ASCII.
ALNUM_SPLIT = np.zeros(256, bool)
ALNUM_SPLIT[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX
    h ^= h >> np.uint64(32)
    h *= _MIX
    h ^= h >> np.uint64(32)
    return h


@cache
def byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


_POWERS: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _POWERS[:] = [np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, b))), dtype=np.uint64) for b in (_BASE, inverse)]
    return _POWERS[0][:n], _POWERS[1][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``between`` takes the hash of any range of values."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """The values in order, each once."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range [start, end) of the values behind ``sums``."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def every(sums: np.ndarray, n: int) -> np.ndarray:
    """Hash of each range of n values behind ``sums``, by where it starts."""
    count = max(len(sums) - n, 0)
    return mix((sums[n:] - sums[:count]) * powers(len(sums))[1][:count])


class Texts:
    """Some whole texts: their bytes, and where each begins and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int = 0):
        self.data, self.offsets, self.first_row = data, offsets, first_row

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def rows(self) -> slice:
        return slice(self.first_row, self.first_row + len(self))

    def words(self, is_word: np.ndarray) -> Words:
        return Words(self, is_word)


class Words:
    """Where the words of some texts start and end, and which text has which."""

    def __init__(self, texts: Texts, is_word: np.ndarray):
        self.texts = texts
        inside = is_word[texts.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = texts.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        starts[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(ends) + 1
        #: Word number at which each text begins, and the number of words.
        self.first = np.searchsorted(self.starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        values = byte_values()[LOWER] if lower else byte_values()
        return between(prefix_sums(values[self.texts.data]), self.starts, self.ends)


def windows(first: np.ndarray, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and runs of all windows of n items inside the runs that begin at ``first``.

    With ``short``, a run of fewer items, but not none, is one window.
    """
    have = np.diff(first)
    counts = np.maximum(have - n + 1, np.minimum(have, 1) if short else 0)
    run = np.repeat(np.arange(len(counts)), counts)
    starts = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts, np.minimum(starts + n, first[run + 1]), run


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES, max_rows: int = 4096) -> Iterator[Texts]:
    """The texts of a string or binary column, a few megabytes at a time."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    large = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = column.cast(large)
    if column.null_count:
        column = column.fill_null(b"" if large == pa.large_binary() else "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        to = min(to, at + max_rows, len(column))
        yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
        at = to
