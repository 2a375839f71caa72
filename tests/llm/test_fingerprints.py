"""Fingerprint groups, spelling variants and whitening against plain versions of their rules."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from loanbook.llm import fingerprints, spelling_variants, whitening
from tests.llm.corpus import ODD, frame, words


def simhash(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints: dict[int, int]) -> dict[int, int]:
    """The least id reachable over links of at most four bits, by repeated comparison."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
            changed |= least < label[i]
            label[i] = min(label[i], least)
    return label


def test_fingerprint_groups_match_all_comparisons(spark):
    rnd = random.Random(3)
    texts = dict(ODD)
    for i in range(60):
        base = words(i, 120).split()
        texts[i] = " ".join(base).title()
        texts[100 + i] = " \n".join(base)
        for j in (200, 300):
            base[rnd.randrange(120)] = "changed"
            texts[j + i] = " ".join(base)
    found = {r.doc_id: r for r in fingerprints.group_by_fingerprint(frame(spark, texts)).collect()}
    prints = {i: simhash(t) for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == groups_of(prints)


@pytest.mark.parametrize("piece", [fingerprints.PIECE, 20])
def test_links_connect_every_close_pair(spark, monkeypatch, piece):
    monkeypatch.setattr(fingerprints, "PIECE", piece)
    rnd = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for centre in [rnd.getrandbits(64) for _ in range(150)]:
        prints.add(centre)
        prints |= {centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 6))) for _ in range(4)}
    crowd = rnd.getrandbits(64)
    prints |= {crowd ^ rnd.getrandbits(8) for _ in range(200)}
    order = sorted(prints)
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in order], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in fingerprints.link_fingerprints(rows).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert len(links) < 40 * len(prints)
    expected = groups_of(dict(enumerate(order)))
    root = {p: p for p in order}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        root[top(a)] = top(b)
    assert len({top(p) for p in order}) == len(set(expected.values()))


def test_empty_tables(spark):
    docs = frame(spark, {1: "x"}).where("doc_id < 0")
    assert fingerprints.group_by_fingerprint(docs).count() == 0
    assert spelling_variants.group_spelling_variants(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, id string")
    assert whitening.whiten(vectors).count() == 0


def variants(texts: dict[int, str | None]) -> dict[str, tuple]:
    n: Counter[str] = Counter()
    for i, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            if len(run) >= 7:
                n[run] += 1
    n = Counter({w: k for w, k in n.items() if k >= 2})

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    out, form = {}, {}
    for w in n:
        close = [v for v in n if near(w, v)]
        best = min(close, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
        out[w] = (form[w], n[w], len(close))
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (out[w][0], root, *out[w][1:], n[form[w]] if form[w] else None)
    return out


def test_spelling_variants_match_all_comparisons(spark):
    rnd = random.Random(11)
    texts = dict(ODD)
    texts[905] = "aaaaaaaa " * 3 + "b" * 20_000 + " " + "b" * 20_000
    vocabulary = ["".join(rnd.choices("abcé", k=rnd.randint(6, 9))) for _ in range(60)]
    for i in range(120):
        texts[i] = ", ".join(rnd.choices(vocabulary, [2.0 ** -(k % 12) for k in range(60)], k=60)).title()
    # A chain of misspellings, each over ten times as frequent as the next.
    texts[700], texts[701], texts[702] = "zzyzzyzzyx " * 3, "zzyzzyzzyxx " * 40, "zzyzzyzzyxxq " * 900
    found = spelling_variants.group_spelling_variants(frame(spark, texts)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == variants(texts)
    assert len(found) == len({r.word for r in found}) and any(r.root != r.form for r in found if r.form)


def check_whitening(found: list, vectors: dict[int, list[float]], components: int) -> None:
    x = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v in vectors.items()}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    assert len(found) == len(x) * components
    signs = {}
    for r in found:
        assert r.n == n and int(r.deviation) == sum((n * c - int(s)) ** 2 for c, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(variances[r.component - 1] / variances.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        expected = (np.array(x[r.vec_id]) - sums / n) @ axes[:, r.component - 1] / variances[r.component - 1] ** 0.5
        if abs(expected) > 1e-6:
            assert signs.setdefault(r.component, np.sign(expected * r.whitened)) == np.sign(expected * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-8)


SCHEMA = "vec_id long, embedding array<float>, id string, x int"


def test_whitening_matches_eigenvectors(spark):
    rnd = np.random.default_rng(2)
    data = rnd.normal(size=(400, 12)) * np.geomspace(30, 0.01, 12) + 5
    vectors = {i: v.tolist() for i, v in enumerate(data)} | {500 + i: data[0].tolist() for i in range(50)}
    odd = [(900, None), (901, []), (902, [1.0] * 11 + [None]), (903, [float("nan")] * 12), (904, [float("inf")] * 12)]
    rows = [(i, v, "a", 1) for i, v in [*vectors.items(), *odd]]
    check_whitening(whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect(), vectors, 4)


def test_whitening_of_few_directions(spark):
    """Vectors on a plane have two components, equal vectors none."""
    rnd = np.random.default_rng(4)
    plane = {i: [float(a), float(b), float(a + b), 2.0, float(a - b)] for i, (a, b) in enumerate(rnd.integers(-9, 9, (80, 2)))}
    frame_of = lambda vectors: spark.createDataFrame([(i, v, "a", 1) for i, v in vectors.items()], SCHEMA)
    check_whitening(whitening.whiten(frame_of(plane)).collect(), plane, 2)
    assert whitening.whiten(frame_of({i: [1.0, 2.0] for i in range(5)})).count() == 0
    with pytest.raises(ValueError, match="different lengths"):
        whitening.whiten(frame_of({1: [1.0], 2: [1.0, 2.0]}))


def test_deviations_stay_exact_when_they_outgrow_a_long():
    n, sums = 10 ** 9, np.array([3 * 10 ** 11, -7])
    x = np.array([[123_456, -9], [5, 4]])
    found = whitening._squares(x - sums / n, n, x, sums).to_pylist()
    assert [int(v) for v in found] == [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
