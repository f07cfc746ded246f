"""Mixing, sharding and token files: totals, balance and exact round trips on made-up rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repopulse.llm import mixing, sharding, token_files


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")


MIXED = [(i, " ".join(f"d{i}w{j}" for j in range(i * 7 % 40)), "abc"[i % 3], 0) for i in range(120)]
ODD = [(None, "no id at all", "a", 0), (7, None, "b", None), (8, "", None, 0), (9, "x y z", None, 0), (9, "x y z", None, 0)]


def test_targets_share_the_excess_by_weight():
    got = mixing.targets([10, 100, 100], (5, 2, 1), 1.5, 2)
    assert got[0] == 20 and sum(got) == pytest.approx(315) and got[1] == pytest.approx(2 * got[2])
    assert mixing.targets([], (1,), 1.5, 2) == [] and mixing.targets([0, 0], (1,), 1.5, 2) == [0, 0]


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_permutations_reach_every_index_once(n):
    got = mixing.permuted(np.arange(n), n, key=-12345)
    assert sorted(got.tolist()) == list(range(n))


def test_every_source_meets_its_target(spark):
    docs = _docs(spark, MIXED + ODD)
    mixed = mixing.mix(docs, block=16)
    rows = mixing.taken(mixed).collect()
    assert len(rows) == len(MIXED + ODD)
    assert all(r.taken <= 2 * r["size"] for r in rows)
    by_target = defaultdict(lambda: [0, 0])
    for r in rows:
        by_target[r.source_size, r.target][0] += r.taken
        by_target[r.source_size, r.target][1] += r["size"]
    assert all(taken == round(target) and size == n for (n, target), (taken, size) in by_target.items())
    again = mixing.taken(mixing.mix(docs, block=16)).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))


def test_mixed_texts_are_the_spans_of_their_documents(spark):
    docs = _docs(spark, MIXED)
    mixed = mixing.mix(docs, block=16)
    pieces = mixing.mixed_texts(docs, mixed.spans)
    assert pieces.columns == docs.columns
    taken = Counter()
    texts = {d: t for d, t, *_ in MIXED}
    for r in pieces.collect():
        assert r.text in texts[r.doc_id] and r.n_chars == len(r.text)
        taken[r.doc_id] += len(r.text.split())
    assert taken == Counter({r.doc_id: r.taken for r in mixing.taken(mixed).collect() if r.taken})
    empty = docs.limit(0)
    assert mixing.mixed_texts(empty, mixing.mix(empty).spans).collect() == []


def test_repeated_rows_are_written_as_planned(spark):
    rows = [(1, "a b c d e f g h i j", "a", 19)] * 3 + [(2, "k l m n", "b", 7)]
    docs = _docs(spark, rows).withColumn("_cuts", F.lit("clash"))
    mixed = mixing.mix(docs, block=4)
    planned = sum(r.taken for r in mixing.taken(mixed).collect())
    assert sum(len(r.text.split()) for r in mixing.mixed_texts(docs, mixed.spans).collect()) == planned > 34


def test_shards_drawn_one_by_one_use_every_slot_once(monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 10)
    slots = [57, 0, 31, 5]
    used = np.zeros(4, np.int64)
    for shard in range(10):
        first, n = mixing.shard_draw(shard, slots, seed=3)
        assert first.tolist() == used.tolist() and n.sum() == (10 if shard < 9 else 3)
        used += n
    assert used.tolist() == slots


@pytest.mark.parametrize("n", [0, 5, 1003])
def test_shards_are_balanced_and_gapless(spark, n):
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot"), F.lit(None).cast("int").alias("before"))
    slots = defaultdict(list)
    for r in sharding.ring_shards(docs, 8).collect():
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(8)]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_and_missing_keys_are_dealt_like_any_others(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b")] * 20 + [(3, "c")] * 23, "doc_id long, text string")
    rows = sharding.ring_shards(docs, 4).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == {(None, "a"): 20, (None, "b"): 20, (3, "c"): 23}
    assert sorted(Counter(r.shard for r in rows).values()) == [15, 16, 16, 16]


def test_rows_leave_their_home_only_when_it_is_full():
    pieces = sharding.deal([6, 1, 1], [0, 1, 2], [3, 3, 2])
    assert [(p.arc, p.first, p.end, p.shard, p.slot) for p in pieces] == [
        (0, 0, 3, 0, 0), (1, 0, 1, 1, 0), (2, 0, 1, 2, 0), (0, 3, 5, 1, 1), (0, 5, 6, 2, 1),
    ]


def test_growing_the_ring_moves_no_point():
    small, large = (set(zip(*(x.tolist() for x in sharding.ring(n)), strict=True)) for n in (8, 9))
    assert small < large and {shard for _, shard in large - small} == {8}


def test_a_new_shard_takes_few_rows_from_the_others(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"))
    small, large = ({r.doc_id: r.shard for r in sharding.ring_shards(docs, n).collect()} for n in (8, 9))
    moved = sum(small[i] != large[i] for i in small)
    # The new shard's ninth must move; equal counts cost some more moves among the others.
    assert 20_000 // 9 <= moved <= 20_000 // 4


def test_token_files_give_back_every_document(spark, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's 42 # signs here", None, "", "Café CAFÉ ́x <|endoftext|> <|ENDOFTEXT|>", " wide  spaces ", "word " * 3000]
    rows = list(enumerate(texts * 4)) + [(None, "no id"), (3, "again")]
    folder = f"file://{tmp_path}/tokens"
    files = sorted(token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, folder, length=64).collect())
    starts = np.cumsum([0, *(f.n_tokens for f in files)]).tolist()
    got = token_files.read_tokens(spark, folder, list(zip([f.path for f in files], starts, strict=False))).collect()
    encoder, want, start = Tokenizer.from_file(tokenizer), [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    file = token_files.TokenFile(folder, files[0].path)
    ids, mask = file[len(file) - 1]
    assert len(ids) == len(mask) == 64 and not ids.flags.owndata
    assert sum(sum(file[i][1].to_pylist()) for i in range(len(file))) == files[0].n_tokens


@pytest.mark.parametrize("folder", ["s3a://bucket/corpus", "s3n://bucket/corpus", "s3://bucket/corpus"])
def test_token_files_go_to_folders_by_the_names_spark_uses(monkeypatch, folder):
    asked = []

    class FileSystem:
        from_uri = staticmethod(asked.append)

    monkeypatch.setattr(token_files.fs, "FileSystem", FileSystem)
    token_files.file_system(folder)
    assert asked == ["s3://bucket/corpus"]


def test_an_empty_table_makes_no_token_files(spark, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.write_tokens(empty, tokenizer, f"file://{tmp_path}/none").collect() == []
    assert token_files.read_tokens(spark, f"file://{tmp_path}/none", []).collect() == []
