"""Words and n-grams of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a run of bytes other than space and the control characters tab to carriage return. Every
function works on whole texts; ``slices`` bounds the memory by the bytes handled at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BYTE_CODE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def slices(batches, column: str, max_bytes: int = 4 << 20, max_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold about ``max_bytes``
    in ``max_rows`` rows at most; a longer text stays whole, in a piece of its own."""
    for batch in batches:
        lengths = batch.column(column)
        sizes = np.asarray(pc.fill_null(pc.binary_length(lengths), 0), dtype=np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + max_bytes, side="right"))
            stop = min(max(stop, start + 1), start + max_rows, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more entry than texts).
    A null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each text (one more entry than texts)."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SEPARATOR[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    # A word that runs over the border of two texts is two words.
    borders = np.unique(offsets[1:-1])
    borders = borders[(borders > 0) & (borders < len(data))]
    borders = borders[(inside[borders] & inside[borders + 1]).astype(bool)]
    if len(borders):
        starts, ends = np.sort(np.append(starts, borders)), np.sort(np.append(ends, borders))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order, not empty, and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP, np.uint64))
    terms = _BYTE_CODE[data[place + np.repeat(starts, lengths)]] * powers[place]
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive words, built by doubling; entry i begins at word i."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    if n == 1:
        return words
    half = gram_hashes(words, n // 2)
    count = len(words) - n + 1
    both = mix(half[:count] * _STEP + half[n // 2 : n // 2 + count])
    return both if n % 2 == 0 else mix(both * _STEP + words[n - 1 :])


def within_text(first_word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams lie inside one text: their first words, and the text of each."""
    counts = np.maximum(np.diff(first_word) - n + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    begin = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) - np.repeat(begin, counts) + np.repeat(first_word[:-1], counts), texts
