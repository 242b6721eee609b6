"""Hashes of many byte ranges at once, on numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if len(_powers.get(base, ())) < n:
        out = np.full(max(n, 1 << 16), base, np.uint64)
        out[0] = 1
        _powers[base] = np.cumprod(out, dtype=np.uint64)
    return _powers[base][:n]


class SpanHasher:
    """64-bit hashes of byte ranges of `data`; equal bytes give equal hashes, also across arrays."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.shift = powers(BASE_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SpanHasher for one use."""
    return SpanHasher(data)(starts, ends)


def ragged_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of start .. start + length - 1 for every range."""
    total = np.cumsum(lengths)
    return np.repeat(starts - np.concatenate([[0], total[:-1]]), lengths) + np.arange(total[-1] if len(total) else 0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of an Arrow column (null: empty), end to end, and the edges between them."""
    column = column.fill_null("").cast(pa.large_binary())
    edges = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    return data, edges - edges[0]


def slices(column: pa.Array, size: int = 1 << 19):
    """Cut an Arrow text column into runs of whole texts of about `size` bytes, to bound memory.

    Each text counts as 1 kB more, so runs of short texts stay bounded too.
    """
    sizes = np.cumsum(pa.compute.binary_length(column.fill_null("")).to_numpy(zero_copy_only=False).astype(np.int64) + 1024)
    begin = 0
    while begin < len(column):
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + size, side="right")))
        yield column.slice(begin, end - begin)
        begin = end


def words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, hashes and first-word index per text of the words [^\\x20\\x09-\\x0D]+, with A-Z in lower case."""
    word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    finishes = word.copy()
    finishes[:-1] &= ~word[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    begins[inner] = word[inner]
    finishes[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    return starts, ends, span_hashes(lower, starts, ends), np.searchsorted(starts, edges)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of every run of `width` words; a shorter text is one shingle."""
    counts = np.diff(first)
    full = np.maximum(counts - width + 1, np.minimum(counts, 1))
    at = ragged_index(first[:-1], full)
    owner = np.repeat(np.arange(len(counts)), full)
    size = np.minimum(counts, width)[owner]
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        inside = size > k
        out[inside] = out[inside] * np.uint64(BASE) + hashes[at[inside] + k]
    return mix(out + size.astype(np.uint64)), owner, at
