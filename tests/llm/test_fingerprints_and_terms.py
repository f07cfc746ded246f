"""Fingerprint groups, ranked search and spelling variants, against plain Python on small tables.

All texts and ids here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from repopulse.llm import ranked_search, simhash, spelling

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def _roots(ids, linked):
    """Each id's smallest reachable id."""
    root, changed = {i: i for i in ids}, True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_masks_hide_every_choice_of_as_many_bits_as_the_radius():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(range(20), radius)
        for places in combinations(range(20), radius):
            assert any(not mask & sum(1 << p for p in places) for mask in masks)
    for mask in simhash.covering_masks(range(64), 3):
        finer = simhash.finer_masks(mask, 3)
        assert all(m & mask == mask for m in finer)
        assert all((~m & (1 << 64) - 1).bit_count() <= 16 for m in finer)


def test_fingerprint_has_the_bits_of_most_shingles():
    text = "One two\tTHREE four  one two three é"
    parts = text.translate(LOWER).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i : i + 3]), 42) for i in range(len(parts) - 2)]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("crowd", [1_024, 2])
def test_fingerprint_groups_match_comparing_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng, rows = random.Random(4), [(900, None), (901, ""), (902, "Two words"), (903, "two WORDS")]
    for _ in range(8):
        base = rng.choices(WORDS, k=400)
        for _ in range(12):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(400)] = f"new{rng.randrange(99)}"
            rows.append((len(rows), " ".join(text)))
    rng.shuffle(rows)
    prints = {i: simhash.fingerprint(t) for i, t in rows}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    roots = _roots(prints, near)
    assert any(prints[a] != prints[b] for a, b in near)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.similar_fingerprints(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", roots[i]) for i in prints}


def test_fingerprint_groups_of_odd_rows(spark):
    rows = [(None, "one text of words"), (5, "one text of words"), (5, "quite another text"), (5, "quite another text"), (None, "alone here now")]
    got = simhash.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (5, 5), (5, 5)]
    assert simhash.similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def _ranking(docs, queries, k):
    """(item_id, rank, doc_id, score) by scoring every document."""
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(i, Counter(split.findall((t or "").translate(LOWER)))) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df, out = Counter(t for _, c in held for t in c), []
    for item_id, text in queries:
        scores = []
        for i, counts in held:
            size, score = 50 + 50 * counts.total() * n_docs // length, 0
            for term in set(split.findall((text or "").translate(LOWER))) & set(counts):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 20 * size))
            scores += [(-score, i)] if score else []
        out += [(item_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize(("block", "terms"), [(8_192, 1_000_000), (64, 30)])
def test_ranked_search_matches_scoring_every_document(spark, monkeypatch, block, terms):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", terms)
    monkeypatch.setattr(ranked_search, "FIRST_READING", 2)
    rng = random.Random(7)
    vocabulary = [f"{w}{i}" for i in range(12) for w in WORDS]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 8, 30, 200])))) for i in range(300)]
    docs += [(1_000 + i, docs[5][1]) for i in range(20)] + [(2_000, None), (2_001, "-- ."), (2_002, "É né")]
    queries = [(i, ", ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 20]))).upper()) for i in range(15)]
    queries += [(50, None), (51, "nowhere"), (52, "É"), (53, docs[5][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash"))
    got = ranked_search.ranked_search(frame.repartition(3), spark.createDataFrame(queries, "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect())) == sorted(_ranking(docs, queries, 7))


def test_search_stops_before_the_end_of_long_lists():
    rng = np.random.default_rng(0)
    term = np.tile([0, 1], 50_000)
    lists = ranked_search.Impacts(np.arange(0, 100_001, 2), term, rng.integers(1, 1_000_000, 100_000) ** 4 // 10**18, 2)
    docs, scores = ranked_search.best_documents(lists, np.array([0, 1]), np.array([3, 5]), 10)
    every = 3 * lists.impact[::2] + 5 * lists.impact[1::2]
    assert sorted(scores)[-10:] == sorted(every)[-10:]
    assert len(docs) < 10_000


def test_ranked_search_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "word"), (1, "word"), (1, "word"), (2, "other")], "doc_id long, text string")
    queries = spark.createDataFrame([(7, "word"), (7, "other"), (None, "word")], "item_id long, text string")
    got = ranked_search.ranked_search(docs, queries)
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in got.collect()) == [(7, 1, 2), (7, 2, 1), (7, 3, 1)]
    assert ranked_search.ranked_search(docs.limit(0), queries).collect() == []
    assert ranked_search.ranked_search(docs, queries.limit(0)).collect() == []


def _one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_match_comparing_all_pairs(spark):
    rng, counts = random.Random(2), Counter()
    for _ in range(60):
        word = "".join(rng.choices("abeé", k=rng.randrange(4, 9)))
        counts[word] += rng.choice([3, 10, 40, 160])
        for _ in range(5):
            at = rng.randrange(len(word))
            counts[word[:at] + rng.choice(["", "a", "é", word[at] * 2]) + word[at + 1 :]] += rng.randrange(1, 30)
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    want, form = {}, {}
    near = {w: [x for x in kept if _one_letter_apart(w, x)] for w in kept}
    for word, others in near.items():
        n, best = min(((-kept[x], x) for x in others), default=(0, None))
        if best and -n >= 2 * kept[word]:
            form[word] = best
    for word, n in kept.items():
        root = word
        while root in form:
            root = form[root]
        want[word] = (form.get(word), root, n, len(near[word]), kept.get(form.get(word)))
    assert any(root != form for form, root, *_ in want.values() if form)
    rows = [(w, n - 1) for w, n in counts.items()] + [(w, 1) for w in counts] + [(None, 9), ("absent", None)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long").withColumn("key", F.lit(0)))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got.collect()} == want
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([("Été ÉTÉ, x2x ß",), (None,), ("",), ("x",)], "text string")
    assert dict(spelling.word_counts(docs).collect()) == {"Été": 1, "ÉtÉ": 1, "x": 3, "ß": 1}
