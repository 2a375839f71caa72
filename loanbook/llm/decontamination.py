"""Benchmark decontamination by BM25 retrieval over an inverted index of test items.

Every passage of every document is a query against an index of the benchmark's items.
Scores are divided by the score an item gives its own text, so a threshold means "this
share of the item's evidence stands in the passage". An item longer than a passage is
indexed as several parts of even length, each scored like an item of its own, and is
retrieved when one of them is.

Retrieval skips what cannot reach the threshold, as block-max WAND does. Postings lie in
blocks of neighbouring items, each with the greatest score that it can add. Frequent words
whose joint contribution to any item stays below the threshold never start a search: a
passage needs a rarer word to be looked at. The bounds of its rarer words' blocks, with the
most that frequent words can add there, then tell which blocks of items may hold a hit, and
only the postings in those blocks are read. No passage above the threshold is lost. Retrieved
items count as leaked only if runs of words from both their question and their answer stand in
the document.

Words compare without capitals and punctuation, so a copy in other capitals or stripped of
punctuation is found too.

A benchmark of any size works: its items are indexed in blocks of INDEX_ITEMS, and the
documents are read once per block.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.blocks import Block, Words, find_words, folding, text_blocks, to_block, word_hashes

INDEX_ITEMS = 20_000
PASSAGE_WORDS = 100
THRESHOLD = 0.5
#: Share of an item's question, and of its answer, that must stand in the document, in runs
#: of RUN_WORDS words.
OVERLAP = 0.5
RUN_WORDS = 3
K1, B = 1.2, 0.75
MAX_BLOCK = 32

_FOLD = folding(string.punctuation)


@dataclass
class ItemIndex:
    """Term t has the posting blocks start[t] to start[t + 1]; block b lists the items
    first[b] to first[b + 1], which lie in the item block of[b] and score at most bound[b].

    Items here are the indexed parts; owner leads from them to ids and parts.
    """

    ids: list
    owner: np.ndarray
    terms: np.ndarray
    start: np.ndarray
    of: np.ndarray
    first: np.ndarray
    bound: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    rare: np.ndarray
    frequent_bound: np.ndarray
    parts: list[tuple[set, set]]


def fold(block: Block) -> Block:
    """The texts in lower case, Latin letters with accents too, and without punctuation."""
    data = _FOLD[block.data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[accented] += 0x20
    return Block(data, block.bounds)


def _runs(words: list[bytes]) -> set:
    n = min(RUN_WORDS, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def _question_and_answer(text: str) -> tuple[set, set]:
    """Runs of words of an item's question and of its answer: the answer begins at the last
    sentence that leaves a fifth of the words on either side, else in the middle."""
    words = text.encode().split()
    least = len(words) / 5
    breaks = [i + 1 for i, w in enumerate(words) if w[-1:] in (b".", b"?", b"!", b":")
              and least <= i + 1 <= len(words) - least]
    cut = breaks[-1] if breaks else len(words) // 2
    sides = fold(to_block(pa.array([b" ".join(side).decode() for side in (words[:cut], words[cut:])])))
    return _runs(sides.text(0).encode().split()), _runs(sides.text(1).encode().split())


def build_index(items: list[tuple[object, str]]) -> ItemIndex:
    """Index (id, text) items; items without words can't leak and are never found."""
    block = fold(to_block(pa.array([t for _, t in items], pa.string())))
    words = find_words(block)
    item = np.repeat(np.arange(len(items)), words.counts)
    n_parts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    owners = np.repeat(np.arange(len(items)), n_parts)
    place = np.arange(len(item)) - words.first[item]
    part = (np.cumsum(n_parts) - n_parts)[item] + place * n_parts[item] // words.counts[item]
    size = np.bincount(part, minlength=len(owners))
    terms, term = np.unique(word_hashes(block, words), return_inverse=True)
    pairs, times = np.unique(term * len(owners) + part, return_counts=True)
    term, part = pairs // len(owners), pairs % len(owners)
    frequency = np.bincount(term, minlength=len(terms))
    idf = np.log(1 + (len(owners) - frequency + 0.5) / (frequency + 0.5))
    length = size / max(1.0, size.mean())
    impacts = idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[part]))
    impacts /= np.bincount(part, impacts, len(owners))[part]

    # Frequent words: as many as can't bring any item to the threshold together.
    by_frequency = np.argsort(-frequency[term], kind="stable")
    so_far = np.zeros(len(owners))
    rare = np.ones(len(terms), bool)
    for group in np.split(by_frequency, np.flatnonzero(np.diff(term[by_frequency])) + 1):
        so_far[part[group]] += impacts[group]
        if len(group) and so_far.max() >= THRESHOLD:
            so_far[part[group]] -= impacts[group]
            break
        rare[term[group]] = False
    frequent = np.maximum.reduceat(so_far, np.arange(0, len(owners), MAX_BLOCK))
    blocks, first = np.unique(term * len(frequent) + part // MAX_BLOCK, return_index=True)
    return ItemIndex(
        [i for i, _ in items], owners, terms, np.searchsorted(blocks, np.arange(len(terms) + 1) * len(frequent)),
        blocks % len(frequent), np.append(first, len(part)), np.maximum.reduceat(impacts, first), part, impacts, rare, frequent,
        [_question_and_answer(t or "") for _, t in items])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in each range, with the number of the range before each."""
    counts = ends - starts
    return np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - starts, counts)


def score_passages(index: ItemIndex, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(passage, item, score) of every item that reaches THRESHOLD in a passage, given the
    passage and term of each different term of each passage."""
    n_blocks = len(index.frequent_bound)

    def posting_blocks(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        owner, block = _ranges(index.start[term[pairs]], index.start[term[pairs] + 1])
        return passage[pairs][owner] * n_blocks + index.of[block], block

    keys, block = posting_blocks(np.flatnonzero(index.rare[term]))
    tried, inverse = np.unique(keys, return_inverse=True)
    hopeful = tried[np.bincount(inverse, index.bound[block], len(tried)) + index.frequent_bound[tried % n_blocks] >= THRESHOLD - 1e-9]
    keys, block = posting_blocks(np.flatnonzero(np.isin(passage, hopeful // n_blocks)))
    open_ = np.isin(keys, hopeful)
    keys, block = keys[open_], block[open_]
    owner, at = _ranges(index.first[block], index.first[block + 1])
    hits, inverse = np.unique(keys[owner] // n_blocks * len(index.owner) + index.items[at], return_inverse=True)
    scores = np.bincount(inverse, index.impacts[at], len(hits))
    found = scores >= THRESHOLD - 1e-9
    return hits[found] // len(index.owner), hits[found] % len(index.owner), scores[found]


def search(index: ItemIndex, block: Block, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, best passage score) of every item that reaches THRESHOLD, as a whole or in part, in a passage.

    Passages of PASSAGE_WORDS words start every half passage.
    """
    hashes = word_hashes(block, words)
    place = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[place] == hashes)
    text = np.searchsorted(words.first, known, "right") - 1
    # Halves are numbered through the block with a gap after each text; passage h is halves h and h + 1.
    halves = words.counts // (PASSAGE_WORDS // 2) + 2
    base = np.cumsum(halves) - halves + 1
    half = base[text] + (known - words.first[text]) // (PASSAGE_WORDS // 2)
    n_terms = len(index.terms)
    pairs = np.unique(np.concatenate([half, half - 1]) * n_terms + np.tile(place[known], 2))
    passage, item, scores = score_passages(index, pairs // n_terms, pairs % n_terms)
    text = np.searchsorted(base - 1, passage, "right") - 1
    keys, inverse = np.unique(text * len(index.ids) + index.owner[item], return_inverse=True)
    best = np.zeros(len(keys))
    np.maximum.at(best, inverse, scores)
    return keys // len(index.ids), keys % len(index.ids), best


def leaks_in_block(index: ItemIndex, block: Block) -> list[tuple[int, int, float, float, float]]:
    """(text, item, score, question overlap, answer overlap) of each leak."""
    block = fold(block)
    leaks, runs, last = [], set(), -1
    for text, item, score in zip(*search(index, block, find_words(block)), strict=True):
        if text != last:
            runs, last = _runs(block.text(text).encode().split()), text
        overlaps = [len(part & runs) / len(part) if part else 1.0 for part in index.parts[item]]
        if min(overlaps) >= OVERLAP:
            leaks.append((int(text), int(item), float(score), *overlaps))
    return leaks


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of INDEX_ITEMS items each, so that what tasks are sent stays bounded."""
    items = ((r.item_id, r.text) for r in benchmark.select("item_id", "text").toLocalIterator())
    for part in batched((i for i in items if fold(to_block(pa.array([i[1]], pa.string()))).text(0).strip()), INDEX_ITEMS):
        yield build_index(list(part))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains: doc_id, item_id, score,
    question_overlap, answer_overlap.

    Null and empty documents and items match nothing; an item listed twice is reported
    twice.
    """
    spark = docs.sparkSession
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {item_type}, score double, question_overlap double, answer_overlap double"

    def searched(index: ItemIndex) -> DataFrame:
        sent = spark.sparkContext.broadcast(index)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, block in text_blocks(batches):
                if leaks := leaks_in_block(sent.value, block):
                    text, item, *numbers = zip(*leaks, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id").take(pa.array(text)), pa.array([sent.value.ids[i] for i in item]),
                         *map(pa.array, numbers)],
                        names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return docs.select("doc_id", "text").mapInArrow(find, schema)

    parts = [searched(index) for index in _indexes(benchmark)]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without those that contain a benchmark item. Null and empty texts contain none."""
    def clean(index: ItemIndex, kept: DataFrame) -> DataFrame:
        sent = kept.sparkSession.sparkContext.broadcast(index)

        def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, block in text_blocks(batches):
                keep = np.ones(len(rows), bool)
                keep[[text for text, *_ in leaks_in_block(sent.value, block)]] = False
                yield rows.filter(pa.array(keep))

        return kept.mapInArrow(drop, kept.schema)

    for index in _indexes(benchmark):
        docs = clean(index, docs)
    return docs


def documents_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of a folder of tables."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("item_id"), F.col("text")))
