"""Removal of passages that repeat word for word, by level-wise doubling.

A long passage can only repeat if its parts do. The search starts with short windows,
keeps those that occur more than once and extends only them to twice the length, until
the wanted length is reached or no candidates survive. Most of a corpus drops out at the
first level, which looks at a few windows that every longer window is sure to contain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.blocks import text_blocks
from loanbook.llm.repeats import (
    Search, covered, repeated_windows, window_hashes, with_repeats, words_of)
from loanbook.llm.store import Scratch

WINDOW_WORDS = 35
FIRST_LEVEL = 9


def doubled_lengths(first: int, last: int) -> list[int]:
    """first, twice first, and so on; the final length is last."""
    lengths = [first]
    while lengths[-1] < last:
        lengths.append(min(2 * lengths[-1], last))
    return lengths


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and kept_text.

    A word goes if it lies in `window` consecutive words of a document that also start
    anywhere else, in the same document or another; all occurrences go. kept_text joins
    the other words with single spaces. Null, empty and short texts keep all they have.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    levels = doubled_lengths(min(FIRST_LEVEL, window), window)
    search = Search(words_of, window, levels[0])

    def compare(probes: DataFrame, scratch: Scratch) -> DataFrame:
        candidates = scratch.write(window_hashes(probes, search, levels[1:] or levels), "candidates")
        for level in range(max(1, len(levels) - 1)):
            again = candidates.groupBy(f"h{level}").agg(F.sum("copies").alias("uses")).where("uses > 1").select(f"h{level}")
            # Windows with copies repeat at every length, so only the others are looked up.
            single = candidates.where("copies = 1").join(again, f"h{level}", "left_semi")
            candidates = candidates.where("copies > 1").unionByName(single)
        return candidates.select("doc_id", "first", "at", F.lit(1).alias("windows"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            _, first = words_of(block)
            kept = ~covered(rows, first, window)
            texts = []
            for i in range(len(rows)):
                words = block.data[block.bounds[i]:block.bounds[i + 1]].tobytes().split()
                texts.append(b" ".join(compress(words, kept[first[i]:first[i + 1]])))
            removed = np.concatenate([[0], np.cumsum(~kept)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(first)), pa.array(removed[first[1:]] - removed[first[:-1]]),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array([t.decode() for t in texts], pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    repeated = repeated_windows(docs, search, scratch, compare)
    return with_repeats(docs, repeated).mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def documents_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of a folder of tables repeats, and a digest of the rest."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept_text")
