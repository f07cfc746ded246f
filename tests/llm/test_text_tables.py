"""Word splitting and the operators that compare texts, against plain Python on small tables.

All texts and ids here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repopulse.llm import decontamination, near_duplicates, words
from repopulse.operators.components import components

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TEXTS = st.lists(st.one_of(st.none(), st.text("aB 1.\né\x0b -", max_size=30)), max_size=8)


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_words_are_those_of_the_patterns(texts):
    for table, pattern in (
        (words.NOT_SPACE, r"[^\x20\x09-\x0D]+"),
        (words.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        got, hashes = [], {}
        for block in words.split(pa.array(texts, pa.string()), table):
            for i in range(block.n_texts):
                span = range(block.bounds[i], block.bounds[i + 1])
                got.append([block.data[block.start[w] : block.end[w]].tobytes().decode().translate(LOWER) for w in span])
                for word, w in zip(got[-1], span, strict=True):
                    assert hashes.setdefault(word, block.hash[w]) == block.hash[w]
        assert got == [re.findall(pattern, (t or "").translate(LOWER)) for t in texts]
        assert len(set(hashes.values())) == len(hashes)


def test_blocks_split_long_columns(monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 10)
    texts = ["one two", None, "a much longer text than a block", "", "three"]
    blocks = list(words.split(pa.array(texts), words.NOT_SPACE))
    assert len(blocks) > 1
    assert np.concatenate([np.diff(b.bounds) for b in blocks]).tolist() == [2, 0, 7, 0, 1]


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 120)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {x: 100 for x in range(101, 120)} | {201: 200}


def _expected_groups(texts, length):
    sets = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(w[j : j + length]) for j in range(len(w) - length + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                near = sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
                if near and root[a] > root[b]:
                    root[a], changed = root[b], True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def _edited_copies(seed: int, bases: int, copies: int) -> list[tuple[int, str]]:
    rng, rows = random.Random(seed), []
    for _ in range(bases):
        base = [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(50)) for _ in range(rng.choice([3, 12, 60, 90]))]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(6)):
                text[rng.randrange(len(text))] = f"new{rng.randrange(9999)}"
            rows.append((len(rows), " ".join(text)))
    return rows


@pytest.mark.parametrize("blocks", [None, 7])
def test_near_duplicates_match_comparing_all_pairs(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", blocks)
    rows = _edited_copies(3, 12, 14)
    rows += [(900, None), (901, ""), (902, "  \n"), (903, "Two words"), (904, "two WORDS"), (905, "common line of text here")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 4).collect()}
    assert got == _expected_groups(rows, 4)


def test_similar_sets_with_few_common_sketch_values_are_linked():
    both = [*range(13), *range(100, 300)]
    sets = [np.array(sorted([*both, *own]), np.uint64) for own in (range(20, 30), range(30, 39))]
    assert near_duplicates.similar_groups(sets, 0.8).tolist() == [0, 0]


def test_near_duplicates_of_odd_rows(spark):
    rows = [(None, "same text of several words"), (5, "same text of several words"), (5, "same text of several words")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, None, True), (5, 5, True), (5, 5, True)]
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_benchmark_overlap_matches_looking_up_every_window(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 6, 13, 20, 30])))) for i in range(12)]
    items += [(20, None), (21, "..."), (None, "w1 w2 w3"), (22, items[4][1]), (22, items[4][1])]
    docs = [(100, None), (101, ""), (102, "W1, w2! w3")]
    for i in range(40):
        text = rng.choices(vocabulary, k=30)
        for _ in range(rng.randrange(3)):
            quoted = (items[rng.randrange(12)][1]).upper().split()
            at = rng.randrange(len(quoted))
            text[rng.randrange(30) : 0] = quoted[at // 2 :]
        docs.append((i, ", ".join(text)))

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    want = {}
    for doc_id, text in docs:
        have, hit, found = split(text), set(), set()
        for item_id, item in items:
            parts = split(item)
            n = min(13, len(parts))
            for window in {tuple(parts[i : i + n]) for i in range(len(parts) - n + 1)} if n else ():
                for i in range(len(have) - n + 1):
                    if tuple(have[i : i + n]) == window:
                        hit.update(range(i, i + n))
                        found.add(item_id)
        want[doc_id] = (len(have), hit, sorted(found - {None}))
    overlap = decontamination.benchmark_overlap(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("row", F.lit(1)),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    got = {r.doc_id: (r.n_words, {i for s in r.spans for i in range(s.first, s.end)}, r.item_ids) for r in overlap.collect()}
    assert got == want
    assert any(hit for _, hit, _ in want.values())


def test_many_separate_passages_in_one_text(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, " ".join(f"{passage} x{i}" for i in range(20_000))), (2, passage), (3, "x")], "doc_id long, text string")
    overlap = decontamination.benchmark_overlap(docs, spark.createDataFrame([(7, passage)], "item_id long, text string"))
    got = {r.doc_id: [(s.first, s.end) for s in r.spans] for r in overlap.collect()}
    assert got == {1: [(14 * i, 14 * i + 13) for i in range(20_000)], 2: [(0, 13)], 3: []}


def test_empty_benchmark_contaminates_nothing(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    found = decontamination.benchmark_overlap(docs, spark.createDataFrame([], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 2, [], [])]
