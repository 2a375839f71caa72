"""Secrets in texts: known formats, and random strings told by character Markov models.

Three formats are found first: assignments to names like password, cloud access keys and
long hexadecimal strings. Keys of other makers look like nothing but noise, so two Markov
models learn how characters follow each other, one from labelled secrets and one from
labelled ordinary identifiers. A long string is a secret if the first model explains it
better, by the log-likelihood ratio per character.

Unless a caller has labelled strings, the secrets to learn from are drawn at random from the
alphabets that keys are written in, and the ordinary identifiers are put together from words of
the documents, dates and numbers, as file names, paths and references are.

Positions count code points from 0, ends excluded.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.blocks import Block, characters_before, find_words, text_blocks
from loanbook.llm.store import Scratch

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
#: Every match of ASSIGN holds one of these, in either case.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
KINDS = ["assign", "access", "hex", "random"]
LEAST_BYTES = 20

#: Labelled strings that a model is fitted on, of each label.
TRAINING_ROWS = 20_000
#: Share of ordinary identifiers that may score above the cut-off.
FALSE_ALARMS = 0.001

#: The alphabets that random keys are written in.
ALPHABETS = [
    "0123456789abcdef", "0123456789ABCDEF", string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_"]
#: Generated strings of each label.
GENERATED = 7_000
#: Ordinary identifiers are made of the words of about so many documents, the same ones each time.
WORD_DOCUMENTS = 2_000

SPANS = "array<struct<start: int, end: int, kind: int, value: string>>"


def find_in_block(block: Block) -> list[list[tuple[int, int, int, str]]]:
    """(start, end, kind, value) of each text: the three formats, then long strings outside them."""
    found: list[list] = [[] for _ in range(len(block.bounds) - 1)]
    for i, spans in enumerate(found):
        raw = block.data[block.bounds[i]:block.bounds[i + 1]].tobytes()
        folded = raw.lower()
        if any(w.encode() in folded for w in ASSIGN_WORDS):
            spans += [(*m.span(), 0, m[1]) for m in ASSIGN.finditer(raw.decode()) if len(m[1]) >= 6]
    words, before = find_words(block), characters_before(block)
    others: list[list] = [[] for _ in found]
    for j in np.flatnonzero(words.ends - words.starts >= LEAST_BYTES):
        word = block.data[words.starts[j]:words.ends[j]].tobytes()
        i = np.searchsorted(words.first, j, "right") - 1
        for kind, pattern in ((1, ACCESS), (2, HEX), (3, CANDIDATE)):
            for m in pattern.finditer(word):
                start = int(before[words.starts[j] + m.start()] - before[block.bounds[i]])
                (found if kind < 3 else others)[i].append((start, start + len(m[0]), kind, m[0].decode()))
    return [sorted(spans + _outside(more, spans)) for spans, more in zip(found, others)]


def _outside(spans: list[tuple], known: list[tuple]) -> list[tuple]:
    """The spans that overlap none of the known ones."""
    ends, starts = sorted(end for _, end, *_ in known), sorted(start for start, *_ in known)
    # As many known spans end before this one starts as don't start after it ends.
    return [s for s in spans if bisect_left(ends, s[0] + 1) == bisect_left(starts, s[1])]


def _find(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.string())])
        for rows, block in text_blocks(batches):
            spans = [[dict(zip(("start", "end", "kind", "value"), s, strict=True)) for s in found] for found in find_in_block(block)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(spans, pa.list_(item))], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, spans {SPANS}")


class RandomnessModel:
    """Log-likelihood ratio of secrets to ordinary identifiers, per character."""

    def __init__(self, secrets: list[str], ordinary: list[str]):
        self.ratio = self._transitions(secrets) - self._transitions(ordinary)
        scores = sorted(self.score(s) for s in ordinary)
        self.cutoff = max(0.0, scores[int((1 - FALSE_ALARMS) * (len(scores) - 1))])

    @staticmethod
    def _pairs(text: str) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(b"\0" + text.encode("ascii", "replace"), np.uint8) & 127
        return codes[:-1], codes[1:]

    def _transitions(self, texts: list[str]) -> np.ndarray:
        counts = np.full((128, 128), 0.05)
        for text in texts:
            np.add.at(counts, self._pairs(text), 1)
        return np.log(counts / counts.sum(1, keepdims=True))

    def score(self, text: str) -> float:
        return float(self.ratio[self._pairs(text)].mean()) if text else 0.0

    def is_secret(self, text: str) -> bool:
        return self.score(text) > self.cutoff


def generated_secrets(seed: int = 0) -> list[str]:
    """Random strings of several alphabets and lengths."""
    rnd = random.Random(seed)
    return ["".join(rnd.choices(ALPHABETS[i % len(ALPHABETS)], k=rnd.randint(20, 64))) for i in range(GENERATED)]


def generated_identifiers(words: list[str], seed: int = 0) -> list[str]:
    """Long identifiers put together from words, dates and numbers."""
    rnd = random.Random(seed)
    styles = [str.lower, str.lower, str.lower, str.upper, str.capitalize]
    out = []
    while words and len(out) < GENERATED:
        join, style, name = rnd.choice(["-", "_", "/", "-", "_", ""]), rnd.choice(styles), []
        while len(join.join(name)) < 20:
            number = rnd.choice([f"{rnd.randint(1990, 2030)}", f"{rnd.randint(1, 12):02}{join}{rnd.randint(1, 28):02}",
                                 f"{rnd.randint(0, 999_999):06}", f"v{rnd.randint(1, 20)}"])
            name.append(number if rnd.random() < 0.2 and join else (str.capitalize if not join else style)(rnd.choice(words)))
        out.append(join.join(name))
    return out


def sample_words(docs: DataFrame) -> list[str]:
    """The different words of plain letters in about WORD_DOCUMENTS documents."""
    one_in = docs.count() // WORD_DOCUMENTS + 1
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(one_in)) == 0)
    words = sample.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z]{3,14}"), F.lit(0))).alias("word"))
    return sorted(r.word for r in words.select(F.lower("word").alias("word")).distinct().collect())


def train(labelled: DataFrame) -> RandomnessModel | None:
    """A model of at most TRAINING_ROWS strings of each label; None if a label has none."""
    drawn = labelled.orderBy(F.xxhash64("value"), "value")
    samples = [[r.value for r in drawn.where(F.col("secret") == label).limit(TRAINING_ROWS).collect()] for label in (True, False)]
    return RandomnessModel(*samples) if all(samples) else None


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans.

    labelled has (value, secret) strings to learn from; without it they are generated, the
    ordinary ones from the words of the documents. base_sha256 digests the spans of the three formats, spans lists all as
    kind:start:end. Null and empty texts have none. Where the labelled strings lack either
    label, or the documents have no words, only the three formats are reported.
    """
    found = Scratch(docs.sparkSession, "secrets").write(_find(docs), "found")
    if labelled is None:
        words = sample_words(docs)
        model = RandomnessModel(generated_secrets(), generated_identifiers(words)) if words else None
    else:
        model = train(labelled)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for spans in rows.column("spans").to_pylist():
                kept = [s for s in spans if s["kind"] < 3 or (model and model.is_secret(s["value"]))]
                written = [(s["kind"], f"{KINDS[s['kind']]}:{s['start']}:{s['end']}") for s in kept]
                kinds = [k for k, _ in written]
                base = ",".join(w for k, w in written if k < 3)
                out.append((*(kinds.count(k) for k in range(4)), hashlib.sha256(base.encode()).hexdigest(), ",".join(w for _, w in written)))
            if out:
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, zip(*out, strict=True))], names=names)

    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"
    names = [c.split()[0] for c in schema.split(", ")]
    return found.mapInArrow(report, schema)


def documents_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of a folder of tables."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
