"""Words and hashed spans of Arrow text columns, computed with numpy.

A word is a maximal run of bytes other than space and 0x09-0x0D; in UTF-8
these bytes never occur inside a longer character, so words can be cut on
bytes. Every function here works on one slice of a record batch, half a
megabyte of text at a time, whatever the batch size of the session.

Spans are hashed with a polynomial over mixed 64-bit values modulo 2**64.
From one running sum the hash of any span follows in constant time. That suits spans of
up to some hundred values; among much longer ones some different spans share their hash by
construction. Words may be that long, so the letters of a word are weighted by
unrelated random numbers instead of powers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2 ** 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
_WEIGHTS = 1 << 12


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257))


_LETTER_WEIGHTS = mix(np.arange(1 << 40, (1 << 40) + _WEIGHTS)) | np.uint64(1)


def _letter_weights(places: np.ndarray) -> np.ndarray:
    """An odd random number for every place in a word."""
    if len(places) and places.max() >= _WEIGHTS:
        return mix(places + (1 << 40)) | np.uint64(1)
    return _LETTER_WEIGHTS[places]


def _power(way: str, n: int) -> np.ndarray:
    have = _powers[way]
    if len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if way == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        have = _powers[way] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


class SpanHashes:
    """Hashes of the spans [start, end) of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power("up", len(values)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = _power("down", len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column (null: empty), and each row's offsets in them."""
    kind = pa.large_binary()
    column = pc.fill_null(column.cast(kind), pa.scalar(b"", kind))
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``size`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


@dataclass
class Words:
    """The words of a slice: byte ranges in ``data``, hash and row of each; ``first[i]:first[i+1]`` are row i's."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _word_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of rows of text start and end."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    starting = inside[1:-1] & ~inside[:-2]
    ending = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starting[edges] = inside[1:-1][edges]  # a row's text never continues the one before it
    ending[edges - 1] = inside[1:-1][edges - 1]
    return np.flatnonzero(starting), np.flatnonzero(ending) + 1


def words(column: pa.Array, lower: bool = False) -> Words:
    """The words of every text; ``lower`` folds the letters A-Z first."""
    data, offsets = flat_bytes(column)
    if lower:
        data = _LOWER[data]
    starts, ends = _word_ends(data, offsets)
    lengths = ends - starts
    letters = np.flatnonzero(~_SPACE[data])
    sums = np.zeros(len(letters) + 1, np.uint64)
    last = np.cumsum(lengths)
    np.cumsum(_BYTE_VALUES[data[letters]] * _letter_weights(letters - np.repeat(starts, lengths)), out=sums[1:])
    ids = mix(sums[last] - sums[last - lengths] + lengths.astype(np.uint64))
    return Words(data, starts, ends, ids, np.searchsorted(starts, offsets))


def numbered_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word of a column, equal only for equal words, and each row's first word."""
    data, offsets = flat_bytes(column)
    starts, ends = _word_ends(data, offsets)
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = pa.py_buffer(data[~_SPACE[data]].tobytes())
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), letters])
    return found.dictionary_encode().indices.to_numpy(), np.searchsorted(starts, offsets)


def byte_hashes(data: np.ndarray) -> SpanHashes:
    """Span hashes over raw bytes."""
    return SpanHashes(_BYTE_VALUES[data])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every ``width`` consecutive ones, by doubling."""
    if len(values) < width:
        return values[:0]
    span, low = 1, values
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low
