"""Spelling variants of frequent words by permuterm rotations.

A word is marked with a terminator and rotated, once for each character. All rotations that
agree up to their last character are words that differ in that character alone, wherever in
the word it stands; a rotation that ends there is the word without the character. So in
sorted order, the words one edit away from each other stand together as one prefix range, and
such a range holds at most one word for each letter of the alphabet, however large the
vocabulary.

A rotation is held as the hash of its prefix, not as text: a word of n characters then costs
n short rows instead of n**2 characters. Words that meet in a range are compared before
they count as neighbours, so a clash of hashes changes nothing.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.blocks import SpanHasher, folding, mix, signed, text_blocks
from loanbook.llm.store import Scratch

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 7
MIN_COUNT = 2

#: One in so many runs loses a character, which gives the search typing errors to find.
ERROR_RATE = 31

#: A word's form is at least so many times as frequent as the word.
DOMINANCE = 10

#: Words counted in memory before a task hands them on.
HELD_WORDS = 200_000

#: What a rotation stands for: the whole word, the word without a character that differs from
#: the one before it, or without one that repeats it. Leaving out either of two equal
#: neighbours gives the same word, so only the first of them counts for that.
WHOLE, WITHOUT, WITHOUT_REPEAT = 0, 1, 2


def typed_word(doc_id: int | None, run: str) -> str:
    """The run, or the run without one character if its hash with the document says so."""
    h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
    at = h % len(run)
    return run if h % ERROR_RATE else run[:at] + run[at + 1:]


def count_words(docs: DataFrame) -> DataFrame:
    """word, n: the words of at least MIN_LENGTH characters and MIN_COUNT occurrences."""
    lower = folding("")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                              names=["word", "n"])

        for rows, block in text_blocks(batches):
            block.data = lower[block.data]
            for i, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                for run, times in Counter(RUN.findall(block.text(i))).items():
                    if len(run) >= MIN_LENGTH and len(word := typed_word(doc_id, run)) >= MIN_LENGTH:
                        found[word] += times
            if len(found) >= HELD_WORDS:
                yield counted()
                found.clear()
        yield counted()

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _rotations(words: DataFrame) -> DataFrame:
    """prefix (hashed), id, kind of every rotation of every word."""
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [w + "\0" for w in batch.column("word").to_pylist()]
            points = np.frombuffer("".join(t + t for t in texts).encode("utf-32-le"), np.uint32)
            length = np.array([len(t) for t in texts], np.int64)
            first = np.repeat(np.cumsum(2 * length) - 2 * length, length)
            at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            start, size = first + at, np.repeat(length, length)
            spans = SpanHasher(mix(points.astype(np.uint64) + np.uint64(1)))
            edited = at < size - 1
            repeats = (at > 0) & (points[start] == points[np.maximum(start, 1) - 1])
            ids = np.repeat(batch.column("id").to_numpy(), length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(np.concatenate([spans(start, start + size), spans(start + 1, start + size)[edited]]))),
                 pa.array(np.concatenate([ids, ids[edited]])),
                 pa.array(np.concatenate([np.full(len(ids), WHOLE), np.where(repeats, WITHOUT_REPEAT, WITHOUT)[edited]]), pa.int8())],
                names=["prefix", "id", "kind"])

    return words.select("id", "word").mapInArrow(rotate, "prefix long, id long, kind byte")


def _neighbours(rotations: DataFrame) -> DataFrame:
    """Pairs (a, b) of words that stand in one prefix range, read off the sorted rotations."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            prefix, ids, kind = rest = np.hstack([rest, [batch.column(c).to_numpy() for c in ("prefix", "id", "kind")]])
            pairs, gap = [np.zeros((2, 0), np.int64)], 1
            # A range that reaches the end of the batch may go on in the next one, so the rows
            # that stay pair only with later rows from then on.
            fresh = len(prefix) - len(batch)
            while (i := np.flatnonzero(prefix[gap:] == prefix[:len(prefix) - gap])).size:
                j = i + gap
                near = (j >= fresh) & ((kind[i] + kind[j] == WITHOUT) | ((kind[i] != WHOLE) & (kind[j] != WHOLE)))
                pairs.append(np.array([ids[i[near]], ids[j[near]]]))
                gap += 1
            a, b = np.hstack(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
            rest = rest[:, np.searchsorted(prefix, prefix[-1]):] if len(prefix) else rest

    return rotations.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(scan, "a long, b long")


def _roots(forms: DataFrame, most: int, scratch: Scratch) -> DataFrame:
    """word, root: the end of each word's chain of forms.

    Each form is DOMINANCE times as frequent as the one before, so the greatest count bounds
    the length of a chain, and every step doubles the part of the chain that is known.
    """
    roots = scratch.write(forms.select("word", F.col("form").alias("root")), "roots-0")
    longest = math.log(max(most, 2) / MIN_COUNT, DOMINANCE)
    for step in range(math.ceil(math.log2(max(longest, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = scratch.write(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), f"roots-{step + 1}")
    return roots


def group_spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word of `docs`: word, form, root, n, n_near, form_n.

    A word is a run of letters with A-Z in lower case, of at least MIN_LENGTH characters and
    MIN_COUNT occurrences (n). n_near counts the words one inserted, deleted or replaced
    character away; form is the most frequent of them, the least in code-point order among
    equals, if it is at least DOMINANCE times as frequent as the word, else null. root is the
    last word on the way from form to form, the word itself if it has no form. Null and empty
    texts have no words, and an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "spelling-variants")
    words = scratch.write(count_words(docs).withColumn("id", F.monotonically_increasing_id()), "words")
    pairs = _neighbours(_rotations(words))
    sides = [words.select(F.col("id").alias(x), F.struct("word", "n").alias(f"{x}_word")) for x in ("a", "b")]
    near = pairs.join(sides[0], "a").join(sides[1], "b").where(F.levenshtein("a_word.word", "b_word.word", 1) == 1)
    found = near.select(F.inline(F.array(
        F.struct(F.col("a_word.word").alias("word"), F.col("b_word").alias("other")),
        F.struct(F.col("b_word.word").alias("word"), F.col("a_word").alias("other")))))
    best = found.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other.n")).alias("rank"), "other.word")).alias("best"))
    dominant = -F.col("best.rank") >= DOMINANCE * F.col("n")
    ranked = scratch.write(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominant, F.col("best.word")).alias("form"), F.when(dominant, -F.col("best.rank")).alias("form_n")), "ranked")
    most = ranked.agg(F.max("n")).first()[0] or 0
    roots = _roots(ranked.where("form is not null"), most, scratch)
    return ranked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def documents_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of the documents of a folder of tables."""
    return group_spelling_variants(spark.read.parquet(f"{folder}/documents.parquet"))
