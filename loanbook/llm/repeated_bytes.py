"""Removal of repeated byte strings with run-length indexes.

Stretches of text that may repeat are dealt to indexes of bounded size, all stretches with
the same anchor to the same index. Each index is a run-compressed Burrows-Wheeler
transform with sampled run ends; streaming its texts through it gives matching statistics,
and matches of the wanted length are marked.

Copies cost little: a stretch that occurs whole many times is indexed once at most. An anchor with very many different stretches would overfill its index, so its
windows are counted by their hashes instead; the answer is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.blocks import text_blocks
from loanbook.llm.repeats import (
    Search, bytes_of, covered, list_items, repeated_windows, window_hashes, with_repeats)
from loanbook.llm.run_index import RunIndex
from loanbook.llm.store import Scratch

WINDOW_BYTES = 200
ANCHOR_BYTES = 50
INDEX_BYTES = 1_000_000
MAX_RIVALS = 1_000


def _stretch_texts(probes: DataFrame, window: int) -> DataFrame:
    """doc_id, first, copies, anchor and the bytes of each stretch."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            text, spans = list_items(rows.column("spans"))
            begin = block.bounds[text] + spans.field("first").to_numpy()
            end = begin + spans.field("n").to_numpy() - 1 + window
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(text)), spans.field("first"), spans.field("copies"), spans.field("anchor"),
                 pa.array([block.data[a:b].tobytes() for a, b in zip(begin, end, strict=True)], pa.binary())],
                names=["doc_id", "first", "copies", "anchor", "bytes"])

    return probes.mapInArrow(cut, "doc_id long, first int, copies long, anchor long, bytes binary")


def _matches(window: int):
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        index = RunIndex(list(rows["bytes"]))
        text, at = index.long_matches(np.flatnonzero(rows["copies"] == 1), window)
        # Texts don't touch in the index, so successive places belong to one text.
        place = np.sort(index.starts[text] + at)
        heads = np.flatnonzero(np.diff(place, prepend=-2) != 1)
        text = np.searchsorted(index.starts, place[heads], "right") - 1
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[text], "first": rows["first"].to_numpy()[text],
                             "at": (place[heads] - index.starts[text]).astype(np.int32),
                             "windows": np.diff(heads, append=len(place)).astype(np.int32)})
    return find


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept.

    Texts are UTF-8 bytes. A byte goes if it lies in a string of `window` bytes that also
    starts anywhere else, in the same document or another; all occurrences go. n_spans
    counts the removed runs, kept holds the other bytes. Null, empty and short texts keep
    all they have.
    """
    scratch = Scratch(docs.sparkSession, "repeated-bytes")
    search = Search(bytes_of, window, min(ANCHOR_BYTES, window))

    def compare(probes: DataFrame, scratch: Scratch) -> DataFrame:
        # A stretch with copies consists of repeated windows. It is compared for the sake of others.
        copied = probes.select("doc_id", F.inline(F.filter("spans", lambda s: s["copies"] > 1))).select(
            "doc_id", "first", F.lit(0).alias("at"), F.col("n").alias("windows"))
        probes = scratch.write(
            probes.withColumn("spans", F.filter("spans", lambda s: s["rivals"] > 1)).where("size(spans) > 0"), "probes")
        crowded = probes.withColumn("spans", F.filter("spans", lambda s: s["rivals"] > MAX_RIVALS)).where("size(spans) > 0")
        hashes = window_hashes(crowded, search, [window])
        again = hashes.groupBy("h0").agg(F.sum("copies").alias("uses")).where("uses > 1").select("h0")
        counted = hashes.join(again, "h0", "left_semi").where("copies = 1").select(
            "doc_id", "first", "at", F.lit(1).alias("windows"))

        indexed = probes.withColumn("spans", F.filter("spans", lambda s: s["rivals"] <= MAX_RIVALS)).where("size(spans) > 0")
        size = indexed.select(F.sum(F.aggregate("spans", F.lit(0).cast("long"), lambda t, s: t + s["n"] + window))).first()[0]
        shard = F.pmod(F.xxhash64("anchor"), F.lit(-(-(size or 1) // INDEX_BYTES)))
        matched = _stretch_texts(indexed, window).groupBy(shard.alias("shard")).applyInPandas(
            _matches(window), "doc_id long, first int, at int, windows int")
        return copied.union(matched).union(counted)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            gone = covered(rows, block.bounds, window)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = block.bounds[:-1][np.diff(block.bounds) > 0]
            begins[heads] = gone[heads]
            sums = [np.concatenate([[0], np.cumsum(x)])[block.bounds] for x in (gone, begins)]
            texts = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(block.bounds)), *(pa.array(np.diff(s)) for s in sums),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(texts, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    repeated = repeated_windows(docs, search, scratch, compare)
    return with_repeats(docs, repeated).mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document of a folder of tables repeat, and a digest of the rest."""
    return remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
