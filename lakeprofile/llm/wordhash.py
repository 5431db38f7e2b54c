"""Hashes of words and word windows, computed on whole Arrow text columns.

Words are runs of bytes other than white space (space and 0x09 to 0x0D).
A word's hash is a polynomial over its bytes and a window's hash a polynomial
over its words (Rabin-Karp), both modulo 2**64 and then mixed.  Prefix sums
give every hash of a column with a few vector operations, so no Python runs
per word.  Text is handled in segments of about 256 kilobytes, whatever the
length of a document, which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 18
#: Texts of one batch are hashed together up to this many bytes.
BATCH_BYTES = 8 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Random 64-bit value of each byte, fixed by the seed so that every task agrees.
BYTES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WORD_BASE = 0x9E3779B97F4A7C15
WINDOW_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd ``base`` and of its inverse, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        n = max(n, SEGMENT + 1)
        both = []
        for b in (base, pow(base, -1, 2**64)):
            steps = np.full(n, b, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps))
        have = (both[0], both[1])
        if n <= 2 * SEGMENT:
            _powers[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all of its bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's first byte in them; null is empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about BATCH_BYTES of ``column``, or one long row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BATCH_BYTES, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def segments(data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Cut the text into pieces of about SEGMENT bytes, between words."""
    cuts, at, end = [], 0, len(data)
    while end - at > SEGMENT:
        row = int(np.searchsorted(bounds, at + SEGMENT, side="right")) - 1
        cut, look = int(bounds[row]), at + SEGMENT
        while cut <= at:  # one row fills the segment: cut it at its next white space
            stop = min(look + SEGMENT, end)
            found = np.flatnonzero(SPACE[data[look:stop]])
            cut = look + int(found[0]) if len(found) else end if stop == end else at
            look = stop
        cuts.append((at, cut))
        at = cut
    cuts.append((at, end))
    return cuts


def word_spans(data: np.ndarray, bounds: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a word never spans two rows."""
    firsts, ends = [], []
    for a, b in segments(data, bounds):
        inside = ~space[data[a:b]]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = bounds[np.searchsorted(bounds, a) : np.searchsorted(bounds, b)] - a
        first[edges] = inside[edges]
        edges = edges[edges > 0] - 1
        last[edges] = inside[edges]
        firsts.append(np.flatnonzero(first) + a)
        ends.append(np.flatnonzero(last) + a + 1)
    return np.concatenate(firsts), np.concatenate(ends)


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and each row's first place among them (one more entry than rows).

    With ``lower``, A-Z count as a-z.
    """
    data, bounds = text_bytes(column)
    firsts, ends = word_spans(data, bounds)
    out = np.empty(len(firsts), dtype=np.uint64)
    for a, b in segments(data, bounds):
        i, j = np.searchsorted(firsts, (a, b))
        if i == j:
            continue
        up, down = powers(WORD_BASE, b - a + 1)
        piece = data[a:b]
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(BYTES[LOWER[piece] if lower else piece] * up[: b - a], out=sums[1:])
        at = firsts[i:j] - a
        out[i:j] = mix((sums[ends[i:j] - a] - sums[at]) * down[at])
    return out, np.searchsorted(firsts, bounds)


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int, base: int = WINDOW_BASES[0]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every window of ``size`` words within a row, and each window's first word."""
    count = np.maximum(np.diff(bounds) - size + 1, 0)
    starts = np.repeat(bounds[:-1] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
    out = np.empty(len(starts), dtype=np.uint64)
    for a in range(0, len(words), SEGMENT):
        i, j = np.searchsorted(starts, (a, a + SEGMENT))
        if i == j:
            continue
        piece = words[a : a + SEGMENT + size]
        up, down = powers(base, len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(piece * up[: len(piece)], out=sums[1:])
        at = starts[i:j] - a
        out[i:j] = mix((sums[at + size] - sums[at]) * down[at])
    return out, starts
