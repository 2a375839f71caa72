"""Graded quality by ordinal regression on rated documents.

A cumulative-link model scores a text with one weight per hashed word or character and
compares the score with ordered thresholds, one between each pair of neighbouring grades.
All grades share the weights, so a rare grade learns from the others. The model gives the
probability of every grade, and from those an expected grade and the chance of reaching
the grade that is wanted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.blocks import Block, IS_SPACE, find_words, folding, text_blocks, word_hashes

#: Rated documents that the model is fitted on; more are not used.
TRAINING_ROWS = 10_000
WORD_BUCKETS = 1 << 17
#: After the words, a feature for each byte value and one for how often words recur.
RECURRENCE = WORD_BUCKETS + 256
N_FEATURES = RECURRENCE + 1
STEPS = 80
RATE = 0.1
PENALTY = 3e-4

TOP_GRADE = 2
KEEP_CHANCE = 0.5

_FOLD = folding(".,;:!?\"'()")


def grade_of_labels() -> Column:
    """Grade of a row of labels: 0 toxic, 1 harmless but poor, 2 good; null if a label is."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 2)


def features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and value: words and characters of each text.

    A word counts by the logarithm of its number, a character by its share of the text.
    Recurrence is the logarithm of words per different word.
    """
    n_texts = len(block.bounds) - 1
    folded = Block(_FOLD[block.data], block.bounds)
    words = find_words(folded)
    text = np.repeat(np.arange(n_texts), words.counts)
    bucket = (word_hashes(folded, words) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    found, counts = np.unique(text * WORD_BUCKETS + bucket, return_counts=True)
    size = np.diff(block.bounds)
    owner = np.repeat(np.arange(n_texts), size)[~IS_SPACE[block.data]]
    signs, times = np.unique(owner * 256 + block.data[~IS_SPACE[block.data]], return_counts=True)
    worded = np.flatnonzero(words.counts)
    different = np.bincount(found // WORD_BUCKETS, minlength=n_texts)
    return (np.concatenate([found // WORD_BUCKETS, signs // 256, worded]),
            np.concatenate([found % WORD_BUCKETS, WORD_BUCKETS + signs % 256, np.full(len(worded), RECURRENCE)]),
            np.concatenate([np.log1p(counts),
                            np.sqrt(times / np.maximum(1, size[signs // 256])),
                            np.log(words.counts[worded] / different[worded])]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    """P(grade <= k) = logistic(thresholds[k] - weights . features)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, block: Block) -> np.ndarray:
        """Probability of every grade for each text."""
        text, feature, value = features(block)
        score = np.bincount(text, self.weights[feature] * value, len(block.bounds) - 1)
        below = _logistic(self.thresholds[None, :] - score[:, None])
        return np.diff(np.column_stack([np.zeros(len(score)), below, np.ones(len(score))]), axis=1)


def fit(text: np.ndarray, feature: np.ndarray, value: np.ndarray, grades: np.ndarray, n_grades: int) -> GradeModel:
    """Maximum likelihood with a quadratic penalty, by Adam on all rows at once.

    The first threshold is free and each next one lies an exponential above it, which
    keeps them in order.
    """
    n = len(grades)
    share = np.clip(np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / n, 1e-3, 1 - 1e-3)
    cuts = np.maximum.accumulate(np.log(share / (1 - share)) + np.arange(n_grades - 1) * 1e-3)
    weights = np.zeros(N_FEATURES)
    gaps = np.concatenate([cuts[:1], np.log(np.diff(cuts))])
    moments = [np.zeros((2, len(x))) for x in (weights, gaps)]
    rows = np.arange(n)
    for step in range(1, STEPS + 1):
        cuts = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        score = np.bincount(text, weights[feature] * value, n)
        below = np.column_stack([np.zeros(n), _logistic(cuts - score[:, None]), np.ones(n)])
        slope = below * (1 - below)
        upper, lower = slope[rows, grades + 1], slope[rows, grades]
        chance = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-9)
        by_score = (upper - lower) / chance / n
        by_cut = np.zeros(n_grades + 1)
        np.add.at(by_cut, grades + 1, -upper / chance / n)
        np.add.at(by_cut, grades, lower / chance / n)
        tail = np.cumsum(by_cut[1:-1][::-1])[::-1]
        slopes = (np.bincount(feature, by_score[text] * value, N_FEATURES) + PENALTY * weights,
                  tail * np.concatenate([[1.0], np.exp(gaps[1:])]))
        for x, g, m in zip((weights, gaps), slopes, moments, strict=True):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            x -= RATE * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-9)
    return GradeModel(weights, np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])])))


def train(docs: DataFrame, ratings: DataFrame) -> GradeModel | None:
    """A model of ratings (doc_id, grade), with grades from 0; None without rated documents."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            text, feature, value = features(block)
            order = np.argsort(text, kind="stable")
            ends = np.cumsum(np.bincount(text, minlength=len(rows)))
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (feature.astype(np.int32), value.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([rows.column("grade"), *lists], names=["grade", "features", "values"])

    drawn = ratings.where("grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = docs.select("doc_id", "text").join(drawn.select("doc_id", F.col("grade").cast("int").alias("grade")), "doc_id")
    table = rows.mapInArrow(extract, "grade int, features array<int>, values array<float>").toArrow()
    if not len(table):
        return None
    lists = table.column("features").combine_chunks()
    text = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
    grades = table.column("grade").to_numpy()
    return fit(text, lists.flatten().to_numpy(), table.column("values").combine_chunks().flatten().to_numpy().astype(float),
               grades, max(TOP_GRADE, int(grades.max())) + 1)


def grade_documents(docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per document: doc_id, expected_grade, top_chance, kept.

    top_chance is the probability of TOP_GRADE or more; kept asks for KEEP_CHANCE of it.
    Null and empty texts are graded like any text without words. Without rated documents
    nothing is known: the numbers are null and every document is kept.
    """
    model = train(docs, ratings)
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("double").alias("top_chance"), F.lit(True).alias("kept"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            chances = sent.value.chances(block)
            top = chances[:, TOP_GRADE:].sum(1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(chances @ np.arange(chances.shape[1])), pa.array(top), pa.array(top >= KEEP_CHANCE)],
                names=["doc_id", "expected_grade", "top_chance", "kept"])

    return docs.select("doc_id", "text").mapInArrow(grade, "doc_id long, expected_grade double, top_chance double, kept boolean")


def documents_graded(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document of a folder of tables, learned from its labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return grade_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                           labels.select("doc_id", grade_of_labels().alias("grade")))
