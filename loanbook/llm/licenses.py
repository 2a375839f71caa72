"""License notices in texts, by winnowed fingerprints and banded alignment.

Each notice leaves a few fingerprints: of every WINNOW neighbouring runs of words, the one
with the least hash. An inverted index leads from fingerprints to notices, so a text that
shares at least RUN_WORDS + WINNOW - 1 words in a row with a notice is sure to find it. An
alignment within a narrow band around the shared run then tells how much of the notice the
text holds and where, with small changes allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanbook.llm.blocks import (
    Block, SpanHasher, characters_before, find_words, folding, text_blocks, to_block, window_starts, word_hashes)
from loanbook.llm.license_texts import EXACT_NOTICES, NOTICES

RUN_WORDS = 3
WINNOW = 2
BAND = 8
MIN_COVERAGE = 0.8

_FOLD = folding("\"'()[]{}<>.,;:!?/*#-_|")


def align(notice: np.ndarray, text: np.ndarray, diagonal: int) -> tuple[int, int, int]:
    """(matched, start, end): the most words of the notice found in order in the text, no
    more than BAND words off the diagonal, and the text words from the first to the last."""
    best = {}
    for i, word in enumerate(notice):
        row = {}
        for j in range(max(0, i + diagonal - BAND), min(len(text), i + diagonal + BAND + 1)):
            options = [best.get(j, (0, -1, -1)), row.get(j - 1, (0, -1, -1))]
            if text[j] == word:
                matched, start, _ = best.get(j - 1, (0, -1, -1))
                options.append((matched + 1, start if matched else j, j + 1))
            row[j] = max(options, key=lambda o: (o[0], o[1], -o[2]))
        best = row
    return max(best.values(), key=lambda o: (o[0], o[1] - o[2]), default=(0, -1, -1))


class NoticeIndex:
    """Inverted index from fingerprints to (notice, word position).

    A notice counts with MIN_COVERAGE of its words, an exact one with all of them in a row."""

    def __init__(self, notices: list[tuple[str, str]], exact: list[tuple[str, str]] = ()):
        self.first_exact = len(notices)
        notices = [*notices, *exact]
        self.names = [name for name, _ in notices]
        block = to_block(pa.array([text for _, text in notices]))
        folded = Block(_FOLD[block.data], block.bounds)
        words = find_words(folded)
        hashes = word_hashes(folded, words)
        self.notices = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        postings = set()
        for number, notice in enumerate(self.notices):
            runs = SpanHasher(notice)(at := np.arange(max(0, len(notice) - RUN_WORDS + 1)), at + RUN_WORDS)
            for i in range(max(1, len(runs) - WINNOW + 1)):
                if len(runs):
                    place = i + int(np.argmin(runs[i:i + WINNOW]))
                    postings.add((int(runs[place]), number, place))
        ordered = sorted(postings)
        self.keys = np.array([k for k, _, _ in ordered], np.uint64)
        self.postings = [(n, p) for _, n, p in ordered]

    def find(self, block: Block) -> list[tuple[int, str, float, int, int]]:
        """(text, license, coverage, start, end) of each notice, in code points.

        Of overlapping notices the one with most words found, less its words missing, counts.
        """
        folded = Block(_FOLD[block.data], block.bounds)
        words = find_words(folded)
        hashes = word_hashes(folded, words)
        at = window_starts(words.first, RUN_WORDS)
        runs = SpanHasher(hashes)(at, at + RUN_WORDS)
        first = np.searchsorted(self.keys, runs)
        hits = np.flatnonzero(self.keys[np.minimum(first, len(self.keys) - 1)] == runs)
        before, found, seen, matched_to = characters_before(block), [], set(), {}
        for hit in hits:
            text = int(np.searchsorted(words.first, at[hit], "right")) - 1
            for posting in range(first[hit], int(np.searchsorted(self.keys, runs[hit], "right"))):
                number, place = self.postings[posting]
                notice = self.notices[number]
                origin = int(at[hit]) - place
                if number >= self.first_exact:
                    span = hashes[max(origin, 0):min(origin + len(notice), int(words.first[text + 1]))]
                    if origin >= words.first[text] and np.array_equal(span, notice) and (text, number, origin) not in seen:
                        seen.add((text, number, origin))
                        found.append((text, -len(notice), 1.0, origin, origin + len(notice), number))
                    continue
                done = matched_to.get((text, number), int(words.first[text]))
                if at[hit] < done or (text, number, origin) in seen:
                    continue
                seen.add((text, number, origin))
                low = max(done, origin - BAND)
                high = min(int(words.first[text + 1]), origin + len(notice) + BAND)
                matched, start, end = align(notice, hashes[low:high], origin - low)
                while matched >= MIN_COVERAGE * len(notice) and low + start > at[hit]:
                    # A later copy of the notice, which its own words lead to.
                    high = low + start
                    matched, start, end = align(notice, hashes[low:high], origin - low)
                if matched >= MIN_COVERAGE * len(notice):
                    matched_to[text, number] = low + end
                    found.append((text, len(notice) - 2 * matched, matched / len(notice), low + start, low + end, number))
        kept, taken = [], np.zeros(len(hashes), bool)
        for text, _, coverage, start, end, number in sorted(found, key=lambda f: (f[0], f[1], -f[2], f[3], f[5])):
            if not taken[start:end].any():
                taken[start:end] = True
                kept.append((text, self.names[number], coverage, start, end))
        base = before[block.bounds]
        return [(text, name, coverage, int(before[words.starts[start]] - base[text]), int(before[words.ends[end - 1]] - base[text]))
                for text, name, coverage, start, end in sorted(kept, key=lambda k: (k[0], k[3]))]


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per notice found: doc_id, license, coverage, start, end.

    coverage is the share of the notice's words that the text holds in order; start and end
    count code points from 0, end excluded. Null and empty texts hold none. notices are
    (license, text) pairs, by default those of license_texts.
    """
    index = NoticeIndex(NOTICES, EXACT_NOTICES) if notices is None else NoticeIndex(notices)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            if found := index.find(block):
                text, *columns = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(text)), *map(pa.array, columns)],
                                                 names=["doc_id", "license", "coverage", "start", "end"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, license string, coverage double, start long, end long")


def documents_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents of a folder of tables."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
