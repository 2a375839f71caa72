"""Repeated passages and bytes against brute-force versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from loanbook.llm import repeated_bytes
from loanbook.llm.repeated_bytes import remove_repeated_bytes
from loanbook.llm.repeated_passages import doubled_lengths, remove_repeated_passages
from loanbook.llm.repeats import Search, _stretches, bytes_of, words_of
from loanbook.llm.run_index import RunIndex
from tests.llm.corpus import ODD, frame, words


def texts():
    shared = words(1, 60)
    out = {i: f"{words(10 + i, 40)} {shared} {words(50 + i, 40)}" for i in range(6)}
    out |= {10: words(3, 200), 11: words(3, 200), 12: words(3, 200).replace(" ", "  ", 1), 13: " ".join([words(4, 50)] * 3)}
    # Text that goes on repeating itself, once on its own and once around a shared passage.
    out |= {20: "-" * 700, 21: "a b " * 90, 22: f"{'= ' * 150}{shared}{' =' * 150}", 23: "xyz" * 150 + words(9, 10)}
    return out | {14: words(5, 35), 15: words(5, 35), 16: words(6, 34), 17: words(6, 34)} | ODD


def covered(items: dict, window: int) -> dict:
    seen = Counter(tuple(x[i:i + window]) for x in items.values() for i in range(len(x) - window + 1))
    out = {}
    for key, x in items.items():
        gone = np.zeros(len(x), bool)
        for i in range(len(x) - window + 1):
            if seen[tuple(x[i:i + window])] > 1:
                gone[i:i + window] = True
        out[key] = gone
    return out


def test_repeated_words_match_brute_force(spark):
    items = {k: (t or "").encode().split() for k, t in texts().items()}
    gone = covered(items, 35)
    for row in remove_repeated_passages(frame(spark, texts())).collect():
        kept = b" ".join(w for w, g in zip(items[row.doc_id], gone[row.doc_id], strict=True) if not g)
        assert (row.n_words, row.n_removed) == (len(items[row.doc_id]), gone[row.doc_id].sum()), row.doc_id
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest() and row.kept_text == kept.decode()
    assert gone[14].all() and not gone[16].any()


@pytest.mark.parametrize("most", [1_000, 2])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, most):
    """Also with anchors that count as crowded from three stretches on."""
    monkeypatch.setattr(repeated_bytes, "MAX_RIVALS", most)
    small = {k: t for k, t in texts().items() if k != 905}
    items = {k: (t or "").encode() for k, t in small.items()}
    gone = covered(items, 200)
    for row in remove_repeated_bytes(frame(spark, small)).collect():
        kept = bytes(np.frombuffer(items[row.doc_id], np.uint8)[~gone[row.doc_id]])
        runs = np.diff(np.concatenate([[0], gone[row.doc_id].astype(int)])) == 1
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(items[row.doc_id]), gone[row.doc_id].sum(), runs.sum())
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_text_that_repeats_itself_gives_few_stretches(spark):
    docs = frame(spark, {1: "-" * 100_000, 2: "ab cd " * 20_000})
    assert _stretches(docs, Search(bytes_of, 200, 50)).count() < 20
    assert _stretches(docs, Search(words_of, 35, 9)).count() < 10


def test_no_documents(spark):
    assert remove_repeated_passages(frame(spark, {})).count() == 0
    assert remove_repeated_bytes(frame(spark, {})).count() == 0


def test_run_index_finds_every_long_match():
    rnd = random.Random(3)
    for trial in range(40):
        parts = [bytes(rnd.choices(b"ab" if trial % 2 else b"abcd\x00\xff", k=rnd.randint(3, 60))) for _ in range(rnd.randint(1, 8))]
        length = rnd.choice([2, 4, 7])
        seen = Counter(t[i:i + length] for t in parts for i in range(len(t) - length + 1))
        expected = {(j, i) for j, t in enumerate(parts) for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1}
        text, at = RunIndex(parts).long_matches(np.arange(len(parts)), length)
        assert set(zip(text.tolist(), at.tolist(), strict=True)) == expected


def test_doubled_lengths():
    assert doubled_lengths(9, 35) == [9, 18, 35]
