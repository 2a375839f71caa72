"""Quality, near duplicates, grades and source mixing on made-up documents."""

import itertools
import math
import random
from collections import Counter

from loanbook.llm.graded_quality import grade_documents
from loanbook.llm.mixing import MOST_COPIES, apportion, mix_sources
from loanbook.llm.near_duplicates import group_near_duplicates, keep_one_of_each_group
from loanbook.llm.quality_rules import assess_quality, keep_sound_documents
from pyspark.sql import functions as F
from tests.llm.corpus import ODD, frame, words


def test_quality_counts_and_outliers(spark):
    texts = {i: words(i, 80 + i) for i in range(120)}
    texts |= {500: words(500, 90).replace(" ", "### "), 501: " ".join(["one two three"] * 40), 502: "b c\nb c\n" + words(502, 60)} | ODD
    docs = frame(spark, texts)
    out = {r.doc_id: r for r in assess_quality(docs).collect()}
    assert all(out[i].kept for i in range(120)) and out[502].kept and out[502].n_dup_lines == 1
    assert not out[500].kept and not out[500].base_failed and out[500].n_symbols == 267
    assert out[501].base_failed and out[501].n_repeat_words == 120
    assert out[904].n_dup_lines == 1 and out[900].n_words == 0 and out[900].base_failed
    kept = keep_sound_documents(docs)
    assert {r.doc_id for r in kept.collect()} == {k for k, r in out.items() if r.kept} and kept.columns == docs.columns
    assert assess_quality(docs.limit(0)).count() == 0
    clashing = docs.withColumnsRenamed({"anchor": "group_lang", "n_words": "quality_rule_kept"})
    assert keep_sound_documents(clashing).columns == clashing.columns


def test_short_texts_get_no_allowance_for_symbols(spark):
    texts = {i: words(i, 60 + 3 * i) for i in range(100)}
    for i, n in enumerate([55, 75, 120, 180]):
        parts = words(700 + i, n).split()
        texts[500 + i] = " ".join(w + " |" * (k % 2) for k, w in enumerate(parts))
    out = {r.doc_id: r.kept for r in assess_quality(frame(spark, texts)).collect()}
    assert sorted(i for i, kept in out.items() if not kept) == [500, 501, 502, 503]


def test_quality_of_small_groups(spark):
    docs = frame(spark, {i: words(i, 300) for i in range(80)})
    for first, lang, source in [(100, "en", "small"), (200, "xx", "s"), (300, None, None)]:
        docs = docs.union(frame(spark, {first: words(first, 300), first + 1: words(first + 1, 300).replace(" ", " | ")}, lang, source))
    out = {r.doc_id: r.kept for r in assess_quality(docs).collect()}
    assert sorted(i for i, kept in out.items() if not kept) == [101, 201, 301]


def test_near_duplicates(spark):
    text = words(7, 200).split()
    close = {i: " ".join([*text[:20 + i], "changed", *text[21 + i:]]) for i in range(30)}
    texts = close | {100: " ".join(text), 101: " ".join(text), 102: words(8, 200), 103: "a b c", 104: "a b c"} | ODD
    docs = frame(spark, texts)
    out = {r.doc_id: (r.text_id, r.group_id) for r in group_near_duplicates(docs).collect()}
    assert {out[i][1] for i in [*close, 100, 101]} == {0} and out[101][0] == 100
    assert out[104] == (103, 103) and all(out[k] == (k, k) for k in [102, *ODD])
    assert {r.doc_id for r in keep_one_of_each_group(docs).collect()} == {0, 102, 103, *ODD}
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_on_a_common_template(spark):
    template, texts = words(1, 680), {}
    for i in range(300):
        own = words(3000 + i, 20).split()
        texts[i] = f"{template} {' '.join(own)}"
        texts[1000 + i] = f"{template} {' '.join([*own[:10], 'changed', *own[11:]])}"
    out = {r.doc_id: r.group_id for r in group_near_duplicates(frame(spark, texts)).collect()}
    assert [i for i in range(300) if (out[i], out[1000 + i]) != (i, i)] == []


def weighted_similarity(texts: dict[int, str]):
    """Weighted Jaccard similarity of five-word shingles, weighed by count and mean word rarity."""
    documents = Counter(w for t in texts.values() for w in set(t.split()))
    rarity = {w: math.log((1 + len(texts)) / (1 + n)) + 1 for w, n in documents.items()}
    sets = {}
    for i, text in texts.items():
        parts = text.split()
        counts = Counter(tuple(parts[k:k + 5]) for k in range(len(parts) - 4))
        sets[i] = {s: n * sum(rarity[w] for w in s) / 5 for s, n in counts.items()}

    def similarity(a: int, b: int) -> float:
        common = sum(min(w, sets[b].get(s, 0)) for s, w in sets[a].items())
        return common / (sum(sets[a].values()) + sum(sets[b].values()) - common)
    return similarity


def test_near_duplicates_match_exact_similarities(spark):
    """Families of texts with more and more changed words, half of them on common templates."""
    rnd, texts = random.Random(4), {}
    for family in range(90):
        base = (words(family % 3, 300).split() if family % 2 else []) + words(100 + family, 60 + 2 * family).split()
        for k in range(5):
            texts[10 * family + k] = " ".join(base)
            for _ in range(max(1, len(base) // 90)):
                base[rnd.randrange(len(base))] = f"new{rnd.random()}"
    similarity = weighted_similarity(texts)
    similar = [(a, b) for a, b in itertools.combinations(texts, 2) if (a % 20 >= 10 and b % 20 >= 10 or a // 10 == b // 10) and similarity(a, b) >= 0.8]
    out = {r.doc_id: r.group_id for r in group_near_duplicates(frame(spark, texts)).collect()}
    assert len(similar) > 300 and sum(out[a] == out[b] for a, b in similar) >= 0.95 * len(similar)
    # No group holds texts that links of nearly that similarity don't connect.
    label = {i: i for i in texts}
    for _ in range(12):
        for a, b in itertools.combinations(texts, 2):
            if out[a] == out[b] and label[a] != label[b] and similarity(a, b) >= 0.79:
                label[a] = label[b] = min(label[a], label[b])
    assert all(label[i] == out[i] for i in texts)


def test_grades_on_held_out_documents(spark):
    rnd = random.Random(5)
    texts, grades, vocabulary = {}, {}, words(0, 200).split()
    for i in range(1350):
        grades[i] = i % 3
        parts = rnd.choices(vocabulary, k=rnd.randint(20, 80))
        parts[3:3] = {0: ["vile", "rotten"], 1: ["dull"], 2: []}[i % 3]
        texts[i] = " ".join(parts)
    ratings = spark.createDataFrame([(i, g) for i, g in grades.items() if i < 1200] + [(1349, None)], "doc_id long, grade int")
    docs = frame(spark, texts | ODD)
    out = {r.doc_id: r for r in grade_documents(docs, ratings).collect()}
    right = [out[i].kept == (grades[i] == 2) for i in range(1200, 1350)]
    assert sum(right) / len(right) > 0.9 and len(out) == len(texts | ODD)
    unrated = grade_documents(docs, ratings.limit(0)).first()
    assert unrated.kept and unrated.expected_grade is None


def seats_one_by_one(weights: dict, n: int) -> dict:
    seats = dict.fromkeys(weights, 0)
    for _ in range(n):
        seats[max(sorted(weights), key=lambda k: weights[k] / (2 * seats[k] + 1))] += 1
    return seats


def test_apportionment_equals_seats_given_one_by_one(spark):
    rnd = random.Random(9)
    for _ in range(4):
        weights = {f"p{i:02}": rnd.choice([1, 3, 10, 500, 70_001]) for i in range(12)}
        n = rnd.randint(1, 400)
        parties = spark.createDataFrame(list(weights.items()), "party string, weight long")
        got = {r.party: r.quota for r in apportion(parties, [], "weight", F.lit(n), ["party"]).collect()}
        assert got == seats_one_by_one(weights, n)


def test_mix_meets_targets(spark):
    docs = frame(spark, {i: words(i, 300) for i in range(60)}, source="a").union(
        frame(spark, {100 + i: words(i, 300) for i in range(20)}, source="b")).union(
        frame(spark, {200 + i: words(i, 300) for i in range(20)} | ODD, source=None))
    rows = mix_sources(docs).collect()
    assert len(rows) == 100 + len(ODD) and all(0 <= r.taken <= MOST_COPIES * r.size for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 100
        assert own[0].source_size == sum(r.size for r in own)
    assert sorted(map(tuple, mix_sources(docs).collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert mix_sources(docs.limit(0)).count() == 0
