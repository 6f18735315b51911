"""Words, shingles and rolling hashes of whole texts, as numpy arrays over Arrow batches.

Texts stay in their UTF-8 bytes; a batch of documents is one byte array with the
offsets where each document starts. Every function works on all documents of a
slice at once and touches each byte a fixed number of times.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

MULTIPLIER = 0x9E3779B97F4A7C15 | 5
MASK = (1 << 64) - 1


def word_bytes(separators: bytes) -> np.ndarray:
    """Table that says of each byte value whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def slices(batch: pa.RecordBatch, text: str = "text",
           max_bytes: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole rows of about ``max_bytes`` of text.

    Yields the rows, their text bytes and the offsets of each text in them. A null
    text counts as empty; a single longer text is a run of its own.
    """
    column = batch.column(batch.schema.get_field_index(text))
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, where, content = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    content = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield (batch.slice(row, end - row), content[offsets[row]:offsets[end]],
               offsets[row:end + 1] - offsets[row])
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray,
               table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each document's first word (one more at the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = table[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(size: int, factor: int) -> np.ndarray:
    powers = np.full(size, factor, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _room(size: int) -> int:
    return 1 << max(16, int(size).bit_length())


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def word_hashes(data: np.ndarray, starts: np.ndarray, table: np.ndarray,
                block: int = 1 << 20) -> np.ndarray:
    """A 64-bit polynomial hash of every word, computed in blocks of whole words."""
    values = np.where(table, BYTE_VALUES, np.uint64(0))
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        begin = int(starts[at])
        to = max(at + 1, int(np.searchsorted(starts, begin + block)))
        end = int(starts[to]) if to < len(starts) else len(data)
        room = _room(end - begin)
        terms = values[data[begin:end]] * _powers(room, MULTIPLIER)[:end - begin]
        inside = starts[at:to] - begin
        out[at:to] = np.add.reduceat(terms, inside) * _powers(room, INVERSE)[inside]
        at = to
    return mix(out)


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``length`` consecutive word hashes."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    room = _room(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(room, INVERSE)[:len(words)], out=sums[1:])
    return mix((sums[length:] - sums[:count]) * _powers(room, MULTIPLIER)[:count])
