"""Vectorised word hashing over Arrow text columns.

A text column arrives in a task as one UTF-8 buffer plus offsets. The helpers here find the
words of many texts at once and give every word, and every run of words, a 64-bit hash with
a handful of numpy passes, so per-word Python objects are never made. Hashes depend on the
bytes alone and are the same in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes (at least one text each), which
# bounds the memory of the numpy passes whatever the batch holds.
SLICE_BYTES = 1 << 18

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93

# Bytes 9 to 13 and 32 separate words.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32


class Texts(NamedTuple):
    """Some consecutive texts of a batch: their bytes and the n + 1 offsets between them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class ByteSums:
    """Running sums over the bytes of some texts, from which any span is hashed at once."""

    def __init__(self, data: np.ndarray, lower: bool = False) -> None:
        up, self.down = _byte_powers.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        value = _BYTE_VALUE[_LOWER] if lower else _BYTE_VALUE
        np.cumsum(value[data] * up[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


class Words(NamedTuple):
    """Words of some texts: hashes, byte spans, and the first word index of every text.

    ``bytes`` gives the hashes of other byte spans.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    bytes: ByteSums


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of an odd base and of its inverse, modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            step = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, step, 1 << 64))])
            self.down = np.concatenate(
                [self.down, self.down * np.uint64(pow(self.inverse, step, 1 << 64))]
            )
        return self.up, self.down


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in slices of bounded size; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(max(end, at + 1), len(column))
        yield Texts(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def find_words(texts: Texts, lower: bool = False, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Every maximal run of bytes that are no separators, with a hash of its bytes.

    ``lower`` hashes A-Z as a-z. Words never span two texts.
    """
    data, offsets = texts.data, texts.offsets
    n = len(data)
    inside = ~separators[data]
    before = np.zeros(n, dtype=bool)
    after = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    sums = ByteSums(data, lower)
    return Words(
        sums.hashes(starts, ends), starts, ends, np.searchsorted(starts, offsets), sums
    )


def run_hashes(hashes: np.ndarray, begins: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Hash of the words ``begins[i]`` to ``begins[i] + lengths[i]``, for every i."""
    n = len(hashes)
    up, down = _word_powers.upto(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:n], out=sums[1:])
    return mix((sums[begins + lengths] - sums[begins]) * down[begins])


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Start indexes of all runs of ``length`` words that lie within one text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    return spread(first[:-1], counts)


def spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``begins[i], begins[i] + 1, ...`` with ``counts[i]`` numbers for every i, in one array."""
    total = int(counts.sum())
    shift = np.repeat(begins - (np.cumsum(counts) - counts), counts)
    return np.arange(total, dtype=np.int64) + shift


def signed(hashes: np.ndarray) -> np.ndarray:
    """Hashes as Spark's signed longs."""
    return np.ascontiguousarray(hashes).view(np.int64)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values and n + 1 offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
