"""Quality rules: simple text statistics and robust multivariate outliers.

Each text gets exact counts (words, symbols, repeated lines, repeated three-word windows).
Texts that are very short or mostly repeat themselves fail the base rule. The others are
compared with their own language and source: a minimum-covariance-determinant (MCD)
estimate gives the centre and spread of the well-behaved majority of transformed
statistic vectors, and a text too many Mahalanobis distances away is rejected. Where a
language and source have too few texts for an estimate, that of the language stands in, and
where the language has too few as well, that of all texts.

A language and source may hold most of the corpus. Its texts are dealt into blocks of
bounded size, each block finds its own majority, and the sums over those majorities add up
to the estimate of the whole, so every text counts and no task holds an unbounded group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.blocks import (
    IS_SPACE, Block, SpanHasher, Words, byte_values, find_words, mix, text_blocks, window_starts,
    word_hashes)
from loanbook.llm.store import Scratch, free_prefix

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

BLOCK_ROWS = 5_000
MIN_GROUP_ROWS = 50
MAJORITY = 0.75
CUTOFF = 5.0
#: Variance of one word's length relative to the mean. The logarithm of a text's mean word
#: length varies by this over its number of words, whatever the text is like.
WORD_VARIANCE = 0.3

#: Least standard deviation of each transformed statistic. Most texts have no symbols and
#: no repeated lines at all; without it a single one would count as an outlier.
FLOORS = {"word_length": 0.05, "symbol_share": 0.06, "dup_line_share": 0.15, "repeat_share": 0.15}
VECTOR = list(FLOORS)
SIZE = len(VECTOR)
PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]]."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _found_again(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return again


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word, and those of them equal to an earlier one."""
    n_texts = len(block.bounds) - 1
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.concatenate([block.bounds[:-1], breaks + 1])
    text = np.concatenate([np.arange(n_texts), np.searchsorted(block.bounds, breaks, "right") - 1])
    order = np.lexsort((starts, text))
    starts, text = starts[order], text[order]
    ends = np.append(starts[1:] - 1, len(block.data))
    last = np.append(text[1:] != text[:-1], True)
    ends[last] = block.bounds[text[last] + 1]
    inside = np.concatenate([[0], np.cumsum(~IS_SPACE[block.data])])
    worded = inside[ends] > inside[starts]
    starts, ends, text = starts[worded], ends[worded], text[worded]
    keys = mix(SpanHasher(byte_values(block))(starts, ends) + mix(text.astype(np.uint64)))
    firsts = np.unique(keys, return_index=True)[1]
    n_lines = np.bincount(text, minlength=n_texts)
    return n_lines, n_lines - np.bincount(text[firsts], minlength=n_texts)


def _repeated_words(block: Block, words: Words) -> np.ndarray:
    """Per text: words inside three-word windows that the text holds more than once."""
    at = window_starts(words.first, 3)
    text = np.searchsorted(words.first, at, "right") - 1
    keys = mix(SpanHasher(word_hashes(block, words))(at, at + 3) + mix(text.astype(np.uint64)))
    at = at[_found_again(keys)]
    covered = np.zeros(len(words.starts), bool)
    for k in range(3):
        covered[at + k] = True
    return _per_text(covered, words.first)


def count_block(block: Block) -> dict[str, np.ndarray]:
    words = find_words(block)
    is_character = ((block.data & 0xC0) != 0x80) & ~IS_SPACE[block.data]
    n_lines, n_dup_lines = _lines(block)
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": _per_text(is_character, block.bounds),
        "n_symbols": _per_text(_IS_SYMBOL[block.data], block.bounds),
        "n_dup_lines": n_dup_lines.astype(np.int64),
        "n_repeat_words": _repeated_words(block, words),
        "n_lines": n_lines.astype(np.int64),
    }


def with_counts(docs: DataFrame, columns: list[str], prefix: str = "") -> DataFrame:
    """The given columns of docs, then the counts of each text under prefixed names."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            counts = count_block(block)
            yield pa.RecordBatch.from_arrays(
                [rows.column(c) for c in columns] + [pa.array(counts[c]) for c in COUNTS],
                names=[*columns, *(prefix + c for c in COUNTS)])

    read = list(dict.fromkeys([*columns, "text"]))
    schema = docs.select(*columns).schema
    for name in COUNTS:
        schema = schema.add(prefix + name, "long", True)
    return docs.select(*read).mapInArrow(count, schema)


def _base_failed(prefix: str = ""):
    n_words = F.col(prefix + "n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col(prefix + "n_repeat_words") > MAX_REPEAT_PERCENT * n_words)


def _vector(prefix: str = "") -> list:
    """The transformed statistics: logarithm of the mean word length, and shares on the
    angular scale, which evens out their variance."""
    def angle(part: str, whole: str):
        return F.asin(F.sqrt(F.least(F.lit(1.0), F.col(prefix + part) / F.greatest(F.lit(1), F.col(prefix + whole)))))

    length = F.log(F.greatest(F.lit(1), F.col(prefix + "word_chars")) / F.greatest(F.lit(1), F.col(prefix + "n_words")))
    return [length, angle("n_symbols", "word_chars"), angle("n_dup_lines", "n_lines"), angle("n_repeat_words", "n_words")]


def _chi2_cdf(x: float, freedom: int) -> float:
    """For even degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))


def _consistency() -> float:
    """What the covariance of the closest MAJORITY of normal vectors must be multiplied by."""
    low, high = 0.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_cdf(middle, SIZE) < MAJORITY else (low, middle)
    return MAJORITY / _chi2_cdf(low, SIZE + 2)


def minimum_covariance_subset(x: np.ndarray, floors: np.ndarray, n_starts: int = 20,
                              seed: int = 7) -> np.ndarray:
    """Indexes of the MAJORITY of rows whose covariance has the least determinant found.

    Starts from small random subsets; each step keeps the rows closest to the current
    estimate, which never enlarges the determinant.
    """
    n = len(x)
    keep = min(n, math.ceil(n * MAJORITY))
    random = np.random.default_rng(seed)

    def estimate(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        part = x[rows]
        return part.mean(0), np.cov(part.T, bias=True) + np.diag(floors ** 2)

    def closest(rows: np.ndarray) -> np.ndarray:
        centre, spread = estimate(rows)
        away = x - centre
        return np.argpartition(np.einsum("ij,ij->i", away @ np.linalg.inv(spread), away), keep - 1)[:keep]

    tried = []
    for _ in range(n_starts):
        rows = random.choice(n, min(n, SIZE + 1), replace=False)
        for _ in range(2):
            rows = closest(rows)
        tried.append((np.linalg.det(estimate(rows)[1]), rows))
    least, best = min(tried, key=lambda t: t[0])
    for _ in range(30):
        rows = closest(best)
        determinant = np.linalg.det(estimate(rows)[1])
        if determinant >= least * (1 - 1e-9):
            break
        least, best = determinant, rows
    return best


def _block_sums(rows: pd.DataFrame) -> pd.DataFrame:
    x = rows[VECTOR].to_numpy()
    part = x[minimum_covariance_subset(x, np.array(list(FLOORS.values())))]
    sums = {"scope": rows["scope"].iloc[0], "lang": rows["lang"].iloc[0], "source": rows["source"].iloc[0], "n": float(len(part))}
    sums |= {f"s{i}": part[:, i].sum() for i in range(SIZE)}
    sums |= {f"s{i}_{j}": part[:, i] @ part[:, j] for i, j in PAIRS}
    return pd.DataFrame([sums])


def _invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    factor, floors = _consistency(), np.diag(np.array(list(FLOORS.values())) ** 2)
    for groups in batches:
        n = groups["n"].to_numpy()
        centre = groups[[f"s{i}" for i in range(SIZE)]].to_numpy() / n[:, None]
        spread = np.empty((len(n), SIZE, SIZE))
        for i, j in PAIRS:
            spread[:, i, j] = spread[:, j, i] = groups[f"s{i}_{j}"] / n - centre[:, i] * centre[:, j]
        inverse = np.linalg.inv(spread * factor + floors)
        out = groups[["scope", "lang", "source"]].copy()
        for i in range(SIZE):
            out[f"c{i}"] = centre[:, i]
        for i, j in PAIRS:
            out[f"p{i}_{j}"] = inverse[:, i, j] * (1 if i == j else 2)
        yield out


def estimate_groups(counts: DataFrame) -> DataFrame:
    """Centre and inverse covariance for each language and source that has sound texts.

    An estimate needs MIN_GROUP_ROWS texts, except that of all texts, which is the last resort.
    """
    sound = counts.where(~_base_failed()).select(
        "doc_id", "lang", "source", *(v.alias(n) for v, n in zip(_vector(), VECTOR, strict=True)))
    sizes = sound.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    languages = sizes.groupBy(F.col("lang").alias("l_lang")).agg(F.sum("n").alias("n_lang"), F.min("n").alias("least"))
    n_all, least = languages.agg(F.sum("n_lang"), F.min("n_lang")).first()
    sizes = sizes.join(languages, F.col("lang").eqNullSafe(F.col("l_lang"))).select(
        F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), "n", "n_lang", "least")

    def scope(number: int, lang: Column, source: Column, n: Column) -> Column:
        return F.struct(F.lit(number).alias("scope"), lang.alias("lang"), source.alias("source"),
                        F.ceil(n / BLOCK_ROWS).alias("blocks"))

    none, enough = F.lit(None).cast("string"), F.col("n") >= MIN_GROUP_ROWS
    enough_in_language = F.col("n_lang") >= MIN_GROUP_ROWS
    own = scope(0, F.col("g_lang"), F.col("g_source"), F.col("n"))
    language = scope(1, F.col("g_lang"), none, F.col("n_lang"))
    everything = scope(2, none, none, F.lit(n_all or 0))
    scopes = F.array_compact(F.array(
        F.when(enough, own), F.when(enough_in_language & (F.col("least") < MIN_GROUP_ROWS), language),
        F.when(F.lit((least or 0) < MIN_GROUP_ROWS), everything)))
    same_group = F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source"))
    dealt = sound.join(sizes, same_group).select("doc_id", *VECTOR, F.explode(scopes).alias("of")).select(
        "of.scope", "of.lang", "of.source", F.pmod(F.xxhash64("doc_id"), "of.blocks").alias("block"), *VECTOR)
    names, keys = ["n", *(f"s{i}" for i in range(SIZE)), *(f"s{i}_{j}" for i, j in PAIRS)], "scope int, lang string, source string, "
    sums = dealt.groupBy("scope", "lang", "source", "block").applyInPandas(
        _block_sums, keys + ", ".join(f"{n} double" for n in names))
    pooled = sums.groupBy("scope", "lang", "source").agg(*(F.sum(n).alias(n) for n in names))
    estimates = pooled.mapInPandas(_invert, keys + ", ".join(
        [f"c{i} double" for i in range(SIZE)] + [f"p{i}_{j} double" for i, j in PAIRS]))
    used = sizes.withColumn("use", F.when(enough, own).when(enough_in_language, language).otherwise(everything))
    return used.join(estimates, (F.col("use.scope") == F.col("scope")) & F.col("use.lang").eqNullSafe(F.col("lang"))
                     & F.col("use.source").eqNullSafe(F.col("source"))).select(
        F.col("g_lang").alias("lang"), F.col("g_source").alias("source"), *estimates.columns[3:])


def judge(counts: DataFrame, groups: DataFrame, prefix: str = "") -> DataFrame:
    """counts with base_failed, distance and kept."""
    of = free_prefix(counts.columns, "group_")
    groups = groups.select(*(F.col(c).alias(f"{of}{c}") for c in groups.columns))
    away = [v - F.col(f"{of}c{i}") for i, v in enumerate(_vector(prefix))]
    square = sum(F.col(f"{of}p{i}_{j}") * away[i] * away[j] for i, j in PAIRS)
    # Adds the sampling variance of the word length to its place in the covariance (a rank-one
    # update of the inverse); the shares get no such allowance.
    variance = WORD_VARIANCE / F.greatest(F.lit(1), F.col(prefix + "n_words"))
    along = sum(F.col(f"{of}p0_{j}") * away[j] / (1 if j == 0 else 2) for j in range(SIZE))
    square = square - variance * along * along / (1 + variance * F.col(f"{of}p0_0"))
    joined = counts.join(groups, F.col("lang").eqNullSafe(F.col(f"{of}lang"))
                         & F.col("source").eqNullSafe(F.col(f"{of}source")), "left")
    return (joined.withColumn(prefix + "base_failed", _base_failed(prefix))
            .withColumn(prefix + "distance", F.sqrt(F.greatest(F.lit(0.0), square)))
            .withColumn(prefix + "kept", ~F.col(prefix + "base_failed")
                        & F.coalesce(F.col(prefix + "distance") <= CUTOFF, F.lit(True)))
            .drop(*groups.columns))


def assess_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, base_failed, distance and kept.

    A null or empty text has no words and fails the base rule. Null languages and sources
    form groups of their own. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    counts = scratch.write(with_counts(docs, ["doc_id", "lang", "source"]), "counts")
    groups = scratch.write(estimate_groups(counts), "groups")
    return judge(counts, groups).select(
        "doc_id", *COUNTS[:-1], "base_failed", "kept", "n_lines", "distance", "lang", "source")


def keep_sound_documents(docs: DataFrame) -> DataFrame:
    """The documents that assess_quality keeps, with their columns unchanged. Null and empty
    texts go."""
    scratch = Scratch(docs.sparkSession, "quality")
    counts = scratch.write(with_counts(docs, ["doc_id", "lang", "source"]), "counts")
    groups = scratch.write(estimate_groups(counts), "groups")
    prefix = free_prefix(docs.columns, "quality_rule_")
    return judge(with_counts(docs, docs.columns, prefix), groups, prefix).where(
        F.col(prefix + "kept")).select(*docs.columns)


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document of a folder of tables."""
    return assess_quality(spark.read.parquet(f"{folder}/documents.parquet"))
