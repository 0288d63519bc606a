"""Words, hashes and n-grams of many texts at once, as NumPy arrays.

Spark deals the documents out and hands them over in Arrow batches.  A batch is cut
into blocks of about ``BLOCK_BYTES`` and each block is handled by whole-array
operations on its UTF-8 bytes, so no Python code runs per word and memory stays
bounded by the block (or by the longest single text, which is never cut).

Hashes are 64-bit polynomial sums over the bytes, mixed at the end.  They serve as
identities of words and word sequences: two different ones agree with a probability
of about 2^-60.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def process_memo() -> dict:
    """A dictionary that lives as long as the Python process.

    Code travels with each task, so module variables start afresh with every task even
    where Spark reuses the worker.
    """
    return sys.modules.setdefault("_prodlens_memo", types.ModuleType("_prodlens_memo")).__dict__


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x.astype(U64, copy=True)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, kept for the longest span so far."""

    def __init__(self):
        self.tables: tuple[np.ndarray, np.ndarray] = (np.zeros(0, U64), np.zeros(0, U64))

    def __reduce__(self):
        return _Powers, ()  # each worker computes its own

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(1 << 16, 1 << int(n).bit_length())
            steps = [np.full(size, base, U64) for base in (_BASE, _BASE_INVERSE)]
            for step in steps:
                step[0] = 1
            self.tables = tuple(np.multiply.accumulate(step) for step in steps)
        return self.tables


powers = _Powers()


BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each span; an empty span gives 0."""
    total = np.zeros(len(values) + 1, values.dtype if values.dtype in (U64, np.float64) else np.int64)
    np.cumsum(values, out=total[1:])
    return total[ends] - total[starts]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Order-dependent hash of the codes in each span, whatever its position."""
    up, down = powers(len(codes) + 1)
    return mix(span_sums(codes * up[: len(codes)], starts, ends) * down[starts] + (ends - starts).astype(U64))


class TextBlock:
    """Consecutive texts, joined; ``offsets`` holds where each begins and the last ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int = 0):
        self.data, self.offsets, self.first_row = data, offsets, first_row
        self.size = len(offsets) - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte spans of the words: runs of anything but ASCII white space."""
        ink = np.zeros(len(self.data) + 2, bool)
        ink[1:-1] = ~WHITE[self.data]
        begin, stop = ink[1:-1] & ~ink[:-2], ink[1:-1] & ~ink[2:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        begin[edges] = ink[1:-1][edges]
        stop[edges - 1] = ink[1:-1][edges - 1]
        return np.flatnonzero(begin), np.flatnonzero(stop) + 1

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """For each text the number of its first word, and the number of words last."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def word_owner(self) -> np.ndarray:
        return np.repeat(np.arange(self.size), np.diff(self.word_offsets))

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        codes = BYTE_CODES[LOWER] if fold_case else BYTE_CODES
        return span_hashes(codes[self.data], *self.words)

    def windows(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Word windows of length n that stay within a text: first word and hash."""
        first = np.arange(max(0, len(hashes) - n + 1))
        first = first[self.word_owner[first] == self.word_owner[first + n - 1]] if len(first) else first
        return first, span_hashes(hashes, first, first + n)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum a per-byte array over each text."""
        return span_sums(values, self.offsets[:-1], self.offsets[1:])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a column of texts into blocks; a NULL counts as an empty text."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield TextBlock(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end


def repeats_of_earlier(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (owner, hash) pairs: is it equal to an earlier one, and does it occur twice or more."""
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    later, several = np.zeros(len(owner), bool), np.zeros(len(owner), bool)
    later[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return later, several
