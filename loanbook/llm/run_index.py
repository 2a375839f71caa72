"""A run-length index: the Burrows-Wheeler transform as runs, with sampled run ends.

In repetitive text the transform has few runs, and everything below works on runs: a row
is known by its run and its place in it, and text positions are kept for the first and
last row of each run only.
"""

from __future__ import annotations

import numpy as np

#: Between texts; smaller than any byte of a text, which are shifted up by one.
END = 0


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by prefix doubling."""
    n = len(symbols)
    padded = np.concatenate([symbols.astype(np.uint64), np.zeros(6, np.uint64)])
    keys = np.zeros(n, np.uint64)
    for k in range(7):
        keys = (keys << np.uint64(9)) | padded[k:k + n]
    length = 7
    while True:
        order = np.argsort(keys)
        ranked = keys[order]
        ranks = np.empty(n, np.uint64)
        ranks[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])]).astype(np.uint64) + np.uint64(1)
        if ranks[order[-1]] == n:
            return order
        further = np.concatenate([ranks[length:], np.zeros(min(length, n), np.uint64)])[:n]
        keys = (ranks << np.uint64(32)) | further
        length *= 2


class RunIndex:
    """Index of texts that are joined with END after each."""

    def __init__(self, texts: list[bytes]):
        joined = b"".join(texts)
        self.lengths = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.symbols = np.full(len(joined) + len(texts), END, np.int16)
        inside = np.ones(len(self.symbols), bool)
        inside[self.starts + self.lengths] = False
        self.symbols[inside] = np.frombuffer(joined, np.uint8).astype(np.int16) + 1

        order = suffix_order(self.symbols)
        n = len(order)
        transform = self.symbols[order - 1]
        self.heads = np.flatnonzero(np.concatenate([[True], transform[1:] != transform[:-1]]))
        self.tails = np.append(self.heads[1:], n) - 1
        self.run_symbols = transform[self.heads]
        self.head_at, self.tail_at = order[self.heads], order[self.tails]
        # Runs of one symbol keep their order in the first column.
        by_symbol = np.argsort(self.run_symbols, kind="stable")
        sizes = (self.tails - self.heads + 1)[by_symbol]
        self.moved = np.empty(len(self.heads), np.int64)
        self.moved[by_symbol] = np.cumsum(sizes) - sizes
        self.previous = np.full(len(self.heads), -1)
        self.following = np.full(len(self.heads), -1)
        same = self.run_symbols[by_symbol][1:] == self.run_symbols[by_symbol][:-1]
        self.previous[by_symbol[1:][same]] = by_symbol[:-1][same]
        self.following[by_symbol[:-1][same]] = by_symbol[1:][same]
        last = self.starts + self.lengths
        self.end_rows = np.empty(len(texts), np.int64)
        ends = np.flatnonzero(self.symbols[order[:len(texts)]] == END)
        self.end_rows[np.searchsorted(last, order[:len(texts)][ends])] = ends

    def _common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Length of the common prefix of the suffixes at a and b, up to most."""
        common = np.zeros(len(a), np.int64)
        last, going, width = len(self.symbols) - 1, np.arange(len(a)), 8
        while len(going):
            # Most suffixes differ soon, so few are read far.
            steps = common[going, None] + np.arange(width)
            differ = (self.symbols[np.minimum(a[going, None] + steps, last)]
                      != self.symbols[np.minimum(b[going, None] + steps, last)]) | (steps >= most)
            ends = differ.any(1)
            common[going] += np.where(ends, differ.argmax(1), width)
            going, width = going[~ends], width * 4
        return common

    def long_matches(self, texts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, position) wherever `length` bytes of the given texts occur elsewhere in the index.

        All texts are read backwards together, one byte a step. Each keeps its row and how
        far the suffixes in the rows above and below agree with it: the matching
        statistics. Inside a run a neighbour stays a neighbour and agrees in one byte more.
        At a run's edge the neighbour is the nearest run of the same byte, whose sampled
        end says where to compare the text.
        """
        row = self.end_rows[texts]
        at = self.starts[texts] + self.lengths[texts]
        above, below = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        found_text, found_at = [], []
        while len(texts):
            alive = at > self.starts[texts]
            texts, row, at, above, below = (x[alive] for x in (texts, row, at, above, below))
            run = np.searchsorted(self.heads, row, "right") - 1
            first, last = row == self.heads[run], row == self.tails[run]
            at, above, below = at - 1, np.minimum(above + 1, length), np.minimum(below + 1, length)
            for edge, other, sampled, match in ((first, self.previous, self.tail_at, above),
                                                (last, self.following, self.head_at, below)):
                near = other[run[edge]]
                match[edge] = np.where(near >= 0, self._common(at[edge], sampled[near] - 1, length), 0)
            row = self.moved[run] + row - self.heads[run]
            hit = (np.maximum(above, below) >= length) & (at + length <= self.starts[texts] + self.lengths[texts])
            found_text.append(texts[hit])
            found_at.append(at[hit] - self.starts[texts[hit]])
        return np.concatenate([*found_text, []]).astype(np.int64), np.concatenate([*found_at, []]).astype(np.int64)
