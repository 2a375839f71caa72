"""Near-duplicate documents by weighted MinHash.

A document is a weighted set of its five-word shingles. A shingle weighs its count in the
text times the mean inverse document frequency of its words. (The frequency of whole
shingles would call a passage common just because the corpus holds many copies of it,
and so hide those copies.) Improved consistent weighted sampling draws shingles so that
two documents draw the same one with the probability of their weighted Jaccard
similarity. Draws are grouped into bands, documents that agree in a band are candidates,
and a candidate counts only after its exact weighted Jaccard similarity is known.

Identical texts are folded first. Texts that agree in a band are compared with the one of
the least id first, so a group of n near copies costs about n comparisons. A band can also
throw together texts that merely share a frequent passage; pairs of bands, which tell such
texts apart, therefore form groups of their own. Texts of a band that are still in different
groups then meet in pieces of the band, where they are compared until any two of them are in
one group or known to be unlike. A piece returns only the links that join groups. A sketch of
the weights, which bounds the similarity from above, spares most of these comparisons and
tells which texts have to be sent to a piece at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.blocks import (
    Block, SpanHasher, find_words, mix, signed, text_blocks, to_block, window_starts, word_hashes)
from loanbook.llm.components import connected_components
from loanbook.llm.store import Scratch

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 10, 3
DRAWS = BANDS * BAND_ROWS

#: About so many texts are compared with one copy of their leader's text.
PIECE_PAIRS = 256

#: Texts of a band are paired in pieces of about so many.
PIECE_TEXTS = 256

#: A text's weights are summed in this many buckets of hashed shingles.
SKETCH = 64

#: Word frequencies are kept for this many buckets of hashed words, whatever the corpus.
BUCKET_BITS = 16


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket of hashed words, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
        for _, block in text_blocks(batches):
            words = find_words(block)
            text = np.repeat(np.arange(len(words.counts)), words.counts)
            pairs = np.unique((text << BUCKET_BITS) | _buckets(word_hashes(block, words)))
            found[:-1] += np.bincount(pairs & ((1 << BUCKET_BITS) - 1), minlength=1 << BUCKET_BITS)
            found[-1] += len(words.counts)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["bucket", "n"])

    totals = np.zeros((1 << BUCKET_BITS) + 1)
    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in rows.collect():
        totals[bucket] = n
    return np.log((1 + totals[-1]) / (1 + totals[:-1])) + 1


def shingles(block: Block, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of each distinct shingle of each text.

    A text of fewer than SHINGLE_WORDS words is one shingle; one without words has none.
    """
    words = find_words(block)
    hashes = word_hashes(block, words)
    short = (words.counts > 0) & (words.counts < SHINGLE_WORDS)
    full = window_starts(words.first, SHINGLE_WORDS)
    starts = np.concatenate([full, words.first[:-1][short]])
    ends = np.concatenate([full + SHINGLE_WORDS, words.first[1:][short]])
    text = np.searchsorted(words.first, starts, "right") - 1
    spans = SpanHasher(hashes)(starts, ends)
    _, at, times = np.unique(mix(spans + mix(text.astype(np.uint64))), return_index=True, return_counts=True)
    sums = np.concatenate([[0.0], np.cumsum(rarity[_buckets(hashes)])])
    mean = (sums[ends[at]] - sums[starts[at]]) / (ends[at] - starts[at])
    return text[at], spans[at], times * mean


def _uniform(hashes: np.ndarray, salt: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on the hash and the salt only."""
    return ((mix(hashes + np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


def weighted_draws(n_texts: int, text: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """DRAWS consistent weighted samples of each text, as hashes.

    Each shingle takes part in one draw, chosen by its hash. A draw that no shingle of a
    short text takes part in repeats another draw, the same one in every text.
    """
    step = -np.log(_uniform(hashes, 1) * _uniform(hashes, 2))
    level = -np.log(_uniform(hashes, 3) * _uniform(hashes, 4))
    shift = _uniform(hashes, 5)
    grade = np.floor(np.log(weights) / step + shift)
    rank = np.log(level) - step * (grade - shift) - step
    slot = text * DRAWS + (mix(hashes) % np.uint64(DRAWS)).astype(np.int64)
    least = np.full(n_texts * DRAWS, np.inf)
    np.minimum.at(least, slot, rank)
    won = rank == least[slot]
    drawn = np.zeros(n_texts * DRAWS, np.uint64)
    drawn[slot[won]] = mix(hashes[won] + grade[won].astype(np.int64).view(np.uint64))
    drawn, filled = drawn.reshape(-1, DRAWS), np.isfinite(least).reshape(-1, DRAWS)
    order = np.random.default_rng(11)
    donors = [order.permutation(DRAWS) for _ in range(2 * DRAWS)] + [np.roll(np.arange(DRAWS), k) for k in range(1, DRAWS)]
    out, done = drawn.copy(), filled.copy()
    for donor in donors:
        take = ~done & filled[:, donor]
        out[take] = drawn[:, donor][take]
        done |= take
        if done[filled.any(1)].all():
            break
    return out


def _signatures(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """doc_id, a digest of the text, the band hashes and the sketch; texts without words are left out."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for rows, block in text_blocks(batches):
            n_texts = len(block.bounds) - 1
            text, hashes, weights = shingles(block, rarity)
            draws = weighted_draws(n_texts, text, hashes, weights).reshape(n_texts, BANDS, BAND_ROWS)
            bands = np.tile(salts, (n_texts, 1))
            for k in range(BAND_ROWS):
                bands = mix(bands + draws[:, :, k])
            sketch = np.bincount(text * SKETCH + (mix(hashes) >> np.uint64(32)).astype(np.int64) % SKETCH, weights, n_texts * SKETCH)
            worded = np.flatnonzero(np.bincount(text, minlength=n_texts))
            digests = [hashlib.blake2b(block.data[block.bounds[i]:block.bounds[i + 1]], digest_size=16).digest() for i in worded]
            offsets = np.arange(len(worded) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(worded)), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(signed(bands[worded].reshape(-1)))),
                 pa.array([s.tobytes() for s in sketch.reshape(-1, SKETCH)[worded].astype(np.float32)], pa.binary())],
                names=["doc_id", "digest", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, digest binary, bands array<long>, sketch binary")


def _band_keys(bands: str) -> Column:
    """The bands, and each band joined with the next one."""
    wide = F.transform(bands, lambda band, i: F.xxhash64(band, F.element_at(bands, (i + 1) % BANDS + 1)))
    return F.concat(bands, wide)


def _verified(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The pairs (a, b) whose texts have a weighted Jaccard similarity of SIMILARITY."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches, "text_a"):
            other = to_block(rows.column("text_b"))
            sides = [shingles(x, rarity) for x in (block, other)]
            keys = [mix(hashes + mix(text.astype(np.uint64))) for text, hashes, _ in sides]
            _, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            n = len(rows)
            total = sum(np.bincount(text, weights, n) for text, _, weights in sides)
            common = np.bincount(sides[0][0][i], np.minimum(sides[0][2][i], sides[1][2][j]), n)
            yield rows.select(["a", "b"]).filter(pa.array(common >= SIMILARITY * (total - common) - 1e-9))

    # Texts are too large to broadcast, so their joins always shuffle. A leader of many
    # texts is dealt out in pieces, each with its own copy of the leader's text.
    pieces = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / PIECE_PAIRS).alias("pieces"))
    dealt = pairs.join(pieces, "b").select("a", "b", F.pmod(F.xxhash64("a"), "pieces").alias("piece"))
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")).hint("merge")
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).hint("merge")
    leaders = dealt.select("b", "piece").distinct().join(b, "b").hint("merge")
    return dealt.join(a, "a").join(leaders, ["b", "piece"]).select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a long, b long")


class _Crowd:
    """The texts of a piece of a band, with what tells which of them are worth comparing.

    Texts that agree in an earlier band as well are compared there, and texts that are in one
    group already needn't be compared at all.
    """

    def __init__(self, rows: pa.Table):
        self.ids, self.group, part = (rows.column(c).to_numpy().copy() for c in ("text_id", "group", "part"))
        self.part = part if rows.column("low")[0].as_py() != rows.column("high")[0].as_py() else None
        self.earlier = rows.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)[:, :rows.column("number")[0].as_py()]
        self.sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.float32).reshape(-1, SKETCH)
        self.total = self.sketch.sum(1)

    def rivals(self, i: int) -> np.ndarray:
        """The texts before text i that may be similar to it by their sketches."""
        apart = self.group[:i] != self.group[i]
        if self.part is not None:
            apart &= self.part[:i] != self.part[i]
        other = np.flatnonzero(apart)
        other = other[~(self.earlier[other] == self.earlier[i]).any(1)]
        common = np.minimum(self.sketch[other], self.sketch[i]).sum(1)
        return other[common >= (SIMILARITY / (1 + SIMILARITY) - 1e-4) * (self.total[other] + self.total[i])]


def _with_rivals(rows: pa.Table) -> pa.Table:
    """The texts of a piece that have a rival in it."""
    crowd = _Crowd(rows)
    found = np.zeros(len(rows), bool)
    for i in range(1, len(rows)):
        if len(rivals := crowd.rivals(i)):
            found[i] = found[rivals] = True
    return rows.filter(pa.array(found))


def _compare_rivals(rows: pa.Table, rarity: np.ndarray) -> pa.Table:
    """Links (a, b) between groups of a piece, no more than it takes to connect them."""
    crowd = _Crowd(rows)
    text, hashes, weights = shingles(to_block(rows.column("text").combine_chunks()), rarity)
    order = np.lexsort((hashes, text))
    hashes, weights, first = hashes[order], weights[order], np.searchsorted(text[order], np.arange(len(rows) + 1))
    total = np.bincount(text[order], weights, len(rows))
    links = []
    for i in range(1, len(rows)):
        rivals = crowd.rivals(i)
        if not len(rivals):
            continue
        own, own_weights = hashes[first[i]:first[i + 1]], weights[first[i]:first[i + 1]]
        at = np.concatenate([np.arange(first[j], first[j + 1]) for j in rivals])
        owner = np.repeat(np.arange(len(rivals)), first[rivals + 1] - first[rivals])
        place = np.minimum(np.searchsorted(own, hashes[at]), len(own) - 1)
        shared = own[place] == hashes[at]
        common = np.bincount(owner[shared], np.minimum(own_weights[place], weights[at])[shared], len(rivals))
        near = rivals[common >= SIMILARITY * (total[i] + total[rivals] - common) - 1e-9]
        joined, one = np.unique(crowd.group[near], return_index=True)
        links += [(crowd.ids[i], crowd.ids[j]) for j in near[one]]
        crowd.group[np.isin(crowd.group, joined)] = crowd.group[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _links_between_groups(copies: DataFrame, groups: DataFrame, texts: DataFrame, rarity: np.ndarray, scratch: Scratch) -> DataFrame:
    """Links (a, b) that connect all similar texts which share a band but not yet a group."""
    members = copies.join(groups, copies.text_id == groups.id, "left").select(
        "text_id", F.coalesce("component", "text_id").alias("group"), "bands", "sketch")
    banded = members.select("text_id", "group", F.posexplode("bands").alias("number", "band"))
    mixed = banded.groupBy("band").agg(
        F.min("group").alias("first"), F.max("group").alias("last"),
        F.ceil(F.count(F.lit(1)) / PIECE_TEXTS).cast("int").alias("parts")).where("first < last")
    # Every two parts of a band meet in one piece, and each part meets itself.
    dealt = banded.join(mixed.select("band", "parts"), "band").withColumn(
        "part", F.pmod(F.xxhash64("text_id"), "parts").cast("int")).select(
            "*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
    piece = ["band", "low", "high"]
    crowds = dealt.select("band", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"),
                          "number", "part", "text_id", "group").join(members.drop("group"), "text_id")
    crowds = crowds.select(*piece, "number", "part", "text_id", "group", "bands", "sketch")
    rivals = scratch.write(crowds.groupBy(*piece).applyInArrow(_with_rivals, crowds.schema), "rivals")
    texts = texts.select(F.col("doc_id").alias("text_id"), "text").hint("merge")
    return rivals.join(texts, "text_id").groupBy(*piece).applyInArrow(
        lambda rows: _compare_rivals(rows, rarity), "a long, b long")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_id, group_id.

    text_id is the least id of the documents with the same text, group_id the least id of
    all documents linked to it by near-duplicate texts. Null, empty and blank texts are
    near duplicates of nothing: both ids are then the document's own. An empty table
    gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rarity = word_rarity(docs)
    signatures = scratch.write(_signatures(docs, rarity), "signatures")
    copies = scratch.write(signatures.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"), F.min_by(F.struct("bands", "sketch"), "doc_id").alias("own")).select(
            "digest", "text_id", "own.*"), "texts")
    banded = copies.select("text_id", F.explode(_band_keys("bands")).alias("band"))
    leaders = banded.groupBy("band").agg(F.min("text_id").alias("leader"), F.max("text_id").alias("last")).where("leader < last")
    pairs = scratch.write(banded.join(leaders, "band").where("text_id != leader").select(
        F.col("text_id").alias("a"), F.col("leader").alias("b")).distinct(), "pairs")
    # The compared ids are as many as the documents with copies, so this join shuffles too.
    compared = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().hint("merge")
    texts = scratch.write(docs.select("doc_id", "text").join(compared, "doc_id"), "compared")
    links = scratch.write(_verified(pairs, texts, rarity), "links")
    groups = connected_components(links, scratch.part("groups"))
    more = scratch.write(_links_between_groups(copies, groups, texts, rarity, scratch), "links-between-groups")
    if not more.isEmpty():
        groups = connected_components(links.union(more), scratch.part("joined-groups"))
    members = signatures.select("doc_id", "digest").join(copies.select("digest", "text_id"), "digest")
    members = members.join(groups, members.text_id == groups.id, "left").select(
        "doc_id", "text_id", F.coalesce("component", "text_id").alias("group_id"))
    own = docs.select("doc_id").join(members, "doc_id", "left")
    return own.select("doc_id", F.coalesce("text_id", "doc_id").alias("text_id"),
                      F.coalesce("group_id", "doc_id").alias("group_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """docs without the documents that are near duplicates of one with a lesser id."""
    extra = group_near_duplicates(docs).where("group_id != doc_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of a folder of tables."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
