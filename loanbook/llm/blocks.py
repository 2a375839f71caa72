"""Texts of Arrow batches as flat byte arrays, with hashes of their words and windows.

The operators that read every word of a corpus work on these arrays with NumPy: a block
joins the UTF-8 bytes of some texts, and every array of positions or hashes covers the
whole block. Blocks are small, so memory stays bounded whatever the batch holds; only a
single text longer than a block makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

#: Words are runs of characters other than these: space, tab, newline, VT, FF, CR.
SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
IS_SPACE = np.isin(np.arange(256), SPACES)

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


@dataclass
class Block:
    """Text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    def text(self, i: int) -> str:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes().decode("utf-8")


@dataclass
class Words:
    """Word j is data[starts[j]:ends[j]]; text i has the words first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def to_block(column: pa.Array) -> Block:
    """The texts of an Arrow column; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return Block(data, bounds - bounds[0])


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Cut batches into runs of rows whose texts fill about block_bytes."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
            yield batch.slice(start, stop - start), to_block(texts.slice(start, stop - start))
            start = stop


def find_words(block: Block) -> Words:
    inside = ~IS_SPACE[block.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = block.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, block.bounds))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any spans of a sequence, the same wherever a span stands."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), dtype=np.uint64, out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = powers(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def byte_values(block: Block) -> np.ndarray:
    return _BYTE_VALUES[block.data]


def word_hashes(block: Block, words: Words) -> np.ndarray:
    return SpanHasher(byte_values(block))(words.starts, words.ends)


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Where windows of `length` items start that stay within one text."""
    counts = np.diff(first)
    last = np.repeat(first[1:], counts)
    at = np.arange(first[0], first[-1])
    return at[at + length <= last]


def sliding_min(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of keys[i:i + width] for every i."""
    span = 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[:len(keys) - (width - span)], keys[width - span:]) if width > span else keys


def signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


#: Folds ASCII letters to lower case and turns the given punctuation into spaces.
def folding(punctuation: str) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[ord(c) for c in punctuation]] = 0x20
    return table


def characters_before(block: Block) -> np.ndarray:
    """For every byte position of a block, the code points that start before it."""
    return np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
