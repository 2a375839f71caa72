"""Near-duplicate documents by SimHash fingerprints and a covering code.

A fingerprint has 64 bits; each is the majority over the hashes of the text's four-word
shingles. Documents link if their fingerprints differ in at most four bits, and linked
documents form groups.

To find the links, the 64 bits are cut into three parts. Two fingerprints at most four bits
apart differ in at most one bit in one of the parts. There, the words of the binary Golay code
serve as anchors: every pattern of 23 bits lies within three bits of exactly one of them, its
home. Each fingerprint goes to every anchor within that radius plus the one bit of the
threshold, on average to five, and so reaches the home of every fingerprint that it links to.
Each anchor compares the fingerprints at home there with all that came.

Equal fingerprints are folded first, so a group of copies is one row whatever its size. An
anchor returns no more links than it takes to connect what it has linked, and an anchor that is
home to very many fingerprints is dealt out in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.blocks import folding, signed, text_blocks
from loanbook.llm.components import connected_components
from loanbook.llm.store import Scratch

SHINGLE_WORDS = 4
SEED = 42
DISTANCE = 4

#: (first bit, number of bits) of each part of a fingerprint.
PARTS = ((0, 23), (23, 23), (46, 18))
PART_DISTANCE = DISTANCE // len(PARTS)

#: The binary Golay code: its words are the multiples of this polynomial over GF(2).
CODE_BITS, CODE_RADIUS, GENERATOR = 23, 3, 0b101011100011
CHECK_BITS = GENERATOR.bit_length() - 1

#: An anchor's home fingerprints are dealt out in pieces of about so many.
PIECE = 1 << 16

#: Shingles and comparisons handled in one go; they bound a task's memory.
HELD_SHINGLES, HELD_COMPARISONS = 1 << 16, 1 << 21


def fingerprint(text: bytes) -> int:
    """Majority bits over the shingles of a text in lower case; 0 without words."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(SHINGLE_WORDS, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), HELD_SHINGLES):
        spans = zip(starts[k:k + HELD_SHINGLES].tolist(), ends[k:k + HELD_SHINGLES].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _remainders() -> np.ndarray:
    """What each single bit leaves when divided by the generator."""
    out, value = [], 1
    for _ in range(CODE_BITS):
        out.append(value)
        value <<= 1
        if value >> CHECK_BITS:
            value ^= GENERATOR
    return np.array(out, np.int64)


class Anchors:
    """The anchors within reach of a part of a fingerprint.

    Patterns that leave the same remainder are at the same distances from the code, so one
    list of errors for each remainder gives all anchors of a pattern.
    """

    def __init__(self) -> None:
        single = _remainders()
        errors, weight, remainder = [], [], []
        for n in range(CODE_RADIUS + PART_DISTANCE + 1):
            for bits in combinations(range(CODE_BITS), n):
                errors.append(sum(1 << b for b in bits))
                weight.append(n)
                remainder.append(int(np.bitwise_xor.reduce(single[list(bits)])) if bits else 0)
        order = np.argsort(remainder, kind="stable")
        self.errors, self.home = np.array(errors)[order], np.array(weight)[order] <= CODE_RADIUS
        self.first = np.searchsorted(np.array(remainder)[order], np.arange((1 << CHECK_BITS) + 1))
        self.single = single

    def __call__(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each anchor within reach: the pattern's number, the anchor, and whether it is home."""
        left = np.zeros(len(patterns), np.int64)
        for bit, value in enumerate(self.single):
            left ^= np.where(patterns >> bit & 1, value, 0)
        counts = self.first[left + 1] - self.first[left]
        number = np.repeat(np.arange(len(patterns)), counts)
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + self.first[left][number]
        return number, patterns[number] ^ self.errors[at], self.home[at]


def _anchored(fingerprints: DataFrame) -> DataFrame:
    """anchor, home, fingerprint: every fingerprint at every anchor within its reach."""
    anchors = Anchors()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            for part, (start, size) in enumerate(PARTS):
                number, anchor, home = anchors(values >> start & ((1 << size) - 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((anchor | part << CODE_BITS).astype(np.int32)), pa.array(home), pa.array(values[number])],
                    names=["anchor", "home", "fingerprint"])

    return fingerprints.select("fingerprint").mapInArrow(place, "anchor int, home boolean, fingerprint long")


class _Piece:
    """The fingerprints at home at one anchor, and which of them are known to be connected."""

    def __init__(self) -> None:
        self.parts: list[np.ndarray] = []
        self.home: np.ndarray | None = None

    def links(self, visitors: np.ndarray) -> Iterator[np.ndarray]:
        """Pairs of fingerprints that connect the visitors with all at home that they link to."""
        if self.home is None:
            self.home = np.concatenate([np.empty(0, np.int64), *self.parts])
            self.group = np.arange(len(self.home))
        if not len(self.home):
            return
        step = max(1, HELD_COMPARISONS // len(self.home))
        for k in range(0, len(visitors), step):
            some = visitors[k:k + step]
            near = np.bitwise_count((some[:, None] ^ self.home).view(np.uint64)) <= DISTANCE
            first = near.argmax(1)
            linked = np.flatnonzero(near[np.arange(len(some)), first])
            yield np.array([some[linked], self.home[first[linked]]])
            for i in linked[near[linked].sum(1) > 1]:
                others = np.flatnonzero(near[i])
                groups, at = np.unique(self.group[others], return_index=True)
                if len(groups) > 1:
                    yield np.array([np.full(len(groups), some[i]), self.home[others[at]]])
                    self.group[np.isin(self.group, groups)] = groups[0]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) within each piece of an anchor; its rows come together, those at home first."""
    now, piece = None, _Piece()
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column("anchor").to_numpy().astype(np.int64) << 32 | batch.column("piece").to_numpy()
        home, values = batch.column("home").to_numpy(zero_copy_only=False), batch.column("fingerprint").to_numpy()
        changes = np.flatnonzero((keys[1:] != keys[:-1]) | (home[1:] != home[:-1])) + 1
        found = [np.zeros((2, 0), np.int64)]
        for start, end in zip([0, *changes], [*changes, len(keys)]):
            if keys[start] != now:
                now, piece = keys[start], _Piece()
            if home[start]:
                piece.parts.append(values[start:end])
            else:
                found += piece.links(values[start:end])
        a, b = np.hstack(found)
        other = a != b
        yield pa.RecordBatch.from_arrays([pa.array(a[other]), pa.array(b[other])], names=["a", "b"])


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect any two of the distinct fingerprints at most DISTANCE bits apart."""
    anchored = _anchored(fingerprints)
    # One row for each anchor in use: their number depends on the code alone.
    pieces = F.broadcast(anchored.where("home").groupBy("anchor").agg(
        F.ceil(F.count(F.lit(1)) / PIECE).cast("int").alias("pieces")))
    own = F.pmod(F.xxhash64("fingerprint"), "pieces").cast("int")
    everywhere = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda p: F.struct(p.alias("piece"), F.lit(False).alias("home")))
    at_home = F.when(F.col("home"), F.array(F.struct(own.alias("piece"), F.lit(True).alias("home")))).otherwise(F.array())
    dealt = anchored.join(pieces, "anchor").select("anchor", "fingerprint", F.inline(F.concat(at_home, everywhere)))
    return dealt.repartition("anchor", "piece").sortWithinPartitions("anchor", "piece", F.desc("home")).mapInArrow(
        _compare, "a long, b long")


def sign_documents(docs: DataFrame) -> DataFrame:
    """doc_id and the fingerprint of its text, as a signed long."""
    lower = folding("")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            data = lower[block.data].tobytes()
            found = [fingerprint(data[a:b]) for a, b in zip(block.bounds[:-1], block.bounds[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(signed(np.array(found, np.uint64)))],
                                             names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, fingerprint long")


def group_by_fingerprint(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    least id of all documents that links lead to, its own included.

    A text of fewer than SHINGLE_WORDS words is one shingle. Null, empty and blank texts have
    the fingerprint zero and link like any other. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    signed_docs = scratch.write(sign_documents(docs), "signed")
    distinct = scratch.write(signed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    links = scratch.write(link_fingerprints(distinct), "links")
    groups = connected_components(links, scratch.part("groups"))
    members = distinct.join(groups, distinct.fingerprint == groups.id, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = members.join(least, "component").select("fingerprint", "component_id")
    return signed_docs.join(labelled, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint group of every document of a folder of tables."""
    return group_by_fingerprint(spark.read.parquet(f"{folder}/documents.parquet"))
