"""Words of a text column as 64-bit hashes, computed on whole Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``A``-``Z`` count as ``a``-``z``. Each word gets a
polynomial hash over its bytes, so a batch costs a few passes of numpy and no
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20       # text handled at once, except a single longer text
HASH_BLOCK = 1 << 20        # bytes hashed at once, except a single longer word

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Also every ASCII character that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240506).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least ``n`` of them."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, HASH_BLOCK + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if n <= 4 * HASH_BLOCK:
            _powers[base] = known
    return known


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of each row; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the bounds of each row in the list of words."""
    inside = ~breaks[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    before = np.empty(len(data), dtype=bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.empty(len(data), dtype=bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(column: pa.Array, breaks: np.ndarray = SPACE, letters: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a string column, and the bounds of each row among them.

    Words end at the bytes marked in ``breaks``. With ``letters`` only that many
    characters from the start of each word count.
    """
    data, bounds = text_buffers(column)
    starts, ends, rows = word_spans(data, bounds, breaks)
    if letters:
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), np.full(letters, len(data)))
        ends = np.minimum(ends, characters[np.searchsorted(characters, starts) + letters])
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + HASH_BLOCK, side="right")))
        block = data[low:ends[last - 1]]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[block] * _powers_of(_BASE, len(block) + 1)[:len(block)], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[e] - sums[s]) * _powers_of(_INVERSE, len(block) + 1)[s]
        first = last
    return mixed(out), rows


def pair_hashes(h: np.ndarray, rows: np.ndarray, gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word with the word ``gap`` places later in the same row, and the first word's row."""
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    same = owner[:-gap] == owner[gap:]
    both = mixed(h[:-gap] * np.uint64(0x9FB21C651E98DF25 + 2 * gap) + (h[gap:] ^ np.uint64(gap)))
    return both[same], owner[:-gap][same]


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``BATCH_BYTES`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < len(batch):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + BATCH_BYTES, side="right")))
            yield batch.slice(first, last - first)
            first = last
