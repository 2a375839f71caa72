"""Finding windows of words or bytes that occur more than once in a corpus.

Comparing every window with every other would need a row per position. Content picks a few
instead. Of all shorter windows inside a window, the one with the least hash is its
anchor; equal windows have equal anchors at equal places. Neighbouring windows mostly share
their anchor, so a text becomes a short list of stretches: an anchor and the run of windows
that belong to it. Text that goes on repeating itself, like a line of dashes, gives equal
stretches in a row, which are kept as one with their number. Then

1. stretches whose anchor occurs once are unlike anything else and drop out;
2. of equal stretches one is kept, with the number of its copies;
3. the windows of these are compared. How is up to the caller;
4. what is found in a stretch holds for all its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.blocks import (
    Block, SpanHasher, byte_values, find_words, mix, signed, sliding_min, text_blocks,
    window_starts, word_hashes)
from loanbook.llm.store import Scratch

#: (values, first): one number per word or byte, and where each text's numbers start.
Items = Callable[[Block], tuple[np.ndarray, np.ndarray]]


def words_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(block)
    return word_hashes(block, words), words.first


def bytes_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return byte_values(block), block.bounds


@dataclass
class Search:
    """What to look for: windows of `window` items, with anchors of `anchor` items."""

    items: Items
    window: int
    anchor: int


def _stretches(docs: DataFrame, search: Search) -> DataFrame:
    """doc_id, first (window start in the text), n (windows), times (how often the stretch
    stands in a row), anchor and whole (hashes)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            values, first = search.items(block)
            at = window_starts(first, search.window)
            if not len(at):
                continue
            hasher, places = SpanHasher(values), np.arange(len(values) - search.anchor + 1)
            hashes = hasher(places, places + search.anchor)
            keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
            chosen = sliding_min(keys, search.window - search.anchor + 1)[at] & np.uint64(0xFFFFFFFF)
            heads = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
            begin, n = at[heads], np.diff(np.append(heads, len(at)))
            anchor = chosen[heads].astype(np.int64)
            whole = mix(hasher(begin, begin + n - 1 + search.window) + (anchor - begin).astype(np.uint64))
            text = np.searchsorted(first, begin, "right") - 1
            new = np.flatnonzero(np.concatenate([[True], (whole[1:] != whole[:-1]) | (n[1:] != n[:-1]) | (text[1:] != text[:-1])]))
            times = np.diff(np.append(new, len(n)))
            text, begin, n, anchor, whole = (x[new] for x in (text, begin, n, anchor, whole))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(text)), pa.array((begin - first[text]).astype(np.int32)),
                 pa.array(n.astype(np.int32)), pa.array(times.astype(np.int32)), pa.array(signed(hashes[anchor])), pa.array(signed(whole))],
                names=["doc_id", "first", "n", "times", "anchor", "whole"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, first int, n int, times int, anchor long, whole long")


def window_hashes(probes: DataFrame, search: Search, lengths: list[int]) -> DataFrame:
    """doc_id, first, at, copies and a hash per length for every window of the probes.

    The window starts `at` items after the start of its stretch, `first`. h0 is the hash of its
    first lengths[0] items, and so on.
    """
    names = [f"h{i}" for i in range(len(lengths))]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            values, starts = search.items(block)
            hasher = SpanHasher(values)
            text, spans = list_items(rows.column("spans"))
            first, n, copies = (spans.field(f).to_numpy() for f in ("first", "n", "copies"))
            which = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
            place = starts[text[which]] + first[which] + at
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(text[which])), pa.array(first[which]), pa.array(at.astype(np.int32)),
                 pa.array(copies[which]), *(pa.array(signed(hasher(place, place + k))) for k in lengths)],
                names=["doc_id", "first", "at", "copies", *names])

    return probes.mapInArrow(emit, "doc_id long, first int, at int, copies long, " + ", ".join(f"{n} long" for n in names))


def list_items(column: pa.ListArray) -> tuple[np.ndarray, pa.StructArray]:
    """The row number of each list item, and the items; null lists are empty."""
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(counts)), counts), column.flatten()


def repeated_windows(docs: DataFrame, search: Search, scratch: Scratch,
                     compare: Callable[[DataFrame, Scratch], DataFrame]) -> DataFrame:
    """(doc_id, first, n): runs of window starts whose windows occur more than once.

    compare gets documents (doc_id, text) with spans, an array of distinct stretches (first,
    n, copies, anchor, rivals), of which `rivals` share the anchor. It returns (doc_id, first,
    at, windows) for every run of `windows` windows, `at` items after the start of their
    stretch, that occur more than once in the stretches and their copies. What it writes to its
    scratch folder is removed once the result is stored.
    """
    cut = scratch.write(_stretches(docs, search), "stretches")
    shared = cut.groupBy("anchor").agg(F.sum("times").alias("uses")).where("uses > 1").select("anchor")
    found = scratch.write(cut.join(shared, "anchor", "left_semi"), "shared")
    scratch.drop("stretches")
    distinct = scratch.write(found.groupBy("anchor", "whole").agg(
        F.sum("times").alias("copies"), F.min(F.struct("doc_id", "first", "n")).alias("one")), "distinct")
    rivals = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("rivals"))
    spans = distinct.join(rivals, "anchor").groupBy("one.doc_id").agg(F.collect_list(
        F.struct("one.first", "one.n", "copies", "anchor", "rivals")).alias("spans"))
    compared = compare(docs.select("doc_id", "text").join(spans, "doc_id"), scratch.part("compared"))
    runs = compared.groupBy("doc_id", "first").agg(
        F.collect_list(F.struct("at", "windows")).alias("runs"), F.sum("windows").alias("windows"))
    answers = distinct.select("anchor", "whole", "one.doc_id", "one.first").join(runs, ["doc_id", "first"]).drop("doc_id", "first")
    # Where all windows repeat, so do those of the equal stretches that follow in a row.
    all_of_it = F.array(F.struct("first", (F.col("n") * F.col("times")).alias("n")))
    parts = F.transform("runs", lambda r: F.struct((F.col("first") + r["at"]).alias("first"), r["windows"].alias("n")))
    repeated = scratch.write(found.join(answers, ["anchor", "whole"]).select(
        "doc_id", F.inline(F.when(F.col("windows") == F.col("n"), all_of_it).otherwise(parts))), "repeated")
    for done in ("shared", "distinct", "compared"):
        scratch.drop(done)
    return repeated


def with_repeats(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """doc_id, text and runs, the array of (first, n) of each document's repeated windows."""
    runs = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    return docs.select("doc_id", "text").join(runs, "doc_id", "left")


def covered(rows: pa.RecordBatch, first: np.ndarray, window: int) -> np.ndarray:
    """For every item of a block, whether a repeated window covers it."""
    text, runs = list_items(rows.column("runs"))
    begin = first[text] + runs.field("first").to_numpy()
    edges = np.zeros(first[-1] + 1, np.int32)
    np.add.at(edges, begin, 1)
    np.add.at(edges, begin + runs.field("n").to_numpy() - 1 + window, -1)
    return np.cumsum(edges[:-1]) > 0
