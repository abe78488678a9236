"""Words of whole Arrow text columns, hashed without a Python loop.

A word is a run of bytes other than the space and the control characters
tab to carriage return. Words and word windows are hashed by the same
Rabin-Karp polynomial modulo 2**64: the hash of a span is the difference of
two prefix sums, brought back to the power its first element has at offset 0.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 20  # elements hashed at once; bounds the memory of the prefix sums

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(n, b, np.uint64) for b in (_BASE, _INVERSE))
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray,
                table: np.ndarray | None = None) -> np.ndarray:
    """Hash of ``values[start[i]:end[i]]`` for rising ``start`` and ``end``.

    ``table`` maps small values (bytes) to the 64-bit values to hash.
    """
    out = np.empty(len(start), np.uint64)
    up, down = _powers(min(len(values), _BLOCK + 4096) + 1)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(start, start[i] + _BLOCK)))
        low, high = int(start[i]), int(end[j - 1])
        if high - low >= len(up):
            up, down = _powers(high - low + 1)
        part = values[low:high]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((part if table is None else table[part]) * up[:high - low], out=sums[1:])
        first = start[i:j] - low
        out[i:j] = (sums[end[i:j] - low] - sums[first]) * down[first]
        i = j
    return mix(out)


@dataclass
class Words:
    """Words of ``n`` texts. ``bounds[d]:bounds[d + 1]`` are the words of text
    ``d``; ``start`` and ``end`` are their places in ``data``."""
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    fold_case: bool = False

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end, _FOLDED if self.fold_case else _BYTES)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_bytes(texts) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow text column, and each text's offset in them. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts, fold_case: bool = False) -> Words:
    """The words of each text; ``fold_case`` hashes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    inside = ~_SPACE[data]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    lasts = firsts[firsts > 0] - 1
    ends[lasts] = inside[lasts]
    start = np.flatnonzero(starts)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1,
                 np.searchsorted(start, offsets), fold_case)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """First word of every window of ``size`` words that lies within one text."""
    last = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(bounds[-1]) + size <= last)


def bounded(batches, column: str, most_bytes: int = 4 << 20):
    """Record batches cut and joined into tables of about ``most_bytes`` of text.

    Memory that Arrow keeps for later use goes back to the system at the end, as
    idle Python workers would hold on to it."""
    held, size = [], 0
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + most_bytes - size, "right")) - 1
            to = min(max(to, at + (not held)), batch.num_rows)
            if to > at:
                held.append(batch.slice(at, to - at))
                size += int(offsets[to] - offsets[at])
                at = to
            if at < batch.num_rows or size >= most_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)
    held = None
    pa.default_memory_pool().release_unused()
