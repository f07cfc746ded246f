"""Stages of the corpus pipeline, alone and together, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def _bag(rows):
    return sorted(map(str, map(tuple, rows)))


def test_rows_are_judged_by_their_own_text_whatever_their_doc_id(spark, tmp_path):
    item, clean, other = (" ".join(f"{name}{i}" for i in range(60)) for name in ("item", "clean", "other"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, item), (7, item), (7, clean), (None, clean), (3, clean), (None, None), (3, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clear = corpus_pipeline.drop_benchmark_texts(spark, docs, str(tmp_path))
    assert _bag(clear.collect()) == _bag(rows[2:])
    single = corpus_pipeline.drop_near_duplicates(spark, clear, str(tmp_path))
    assert _bag(single.collect()) == _bag(rows[4:])
    twice = corpus_pipeline.drop_near_duplicates(spark, clear.unionByName(clear), str(tmp_path))
    assert _bag(twice.collect()) == _bag(rows[4:])


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose and junk in three sources, with copies, an item's text and odd rows."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(3)

    def prose():
        return ". ".join(" ".join(rng.choices("the rain fell on a quiet town while people slept".split(), k=9) + [f"w{rng.randrange(10**6)}"]) for _ in range(20))

    good = [prose() for _ in range(150)]
    junk = [" ".join(rng.choices(["$$$", "BUY!!", "@@@", "100%"], k=120)) + str(i) for i in range(50)]
    item = " ".join(f"item{i}" for i in range(40))
    texts = [*good, *junk, good[3], good[4] + " end", f"{item} {good[5][:60]}", None, ""]
    rows = [(i, t, "abc"[i % 3], len(t or "")) for i, t in enumerate(texts)] + [(0, good[0], "a", len(good[0]))]
    names = "doc_id long, text string, source string, n_chars long"
    extra = {"label": "label", "_id": "id", "_cuts": "cuts", "hash": "hash", "quality": "q"}
    docs = spark.createDataFrame(rows, names).select("*", *(F.lit(v).alias(c) for c, v in extra.items()))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 150)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_all_stages_take_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, corpus).collect(), stage(spark, docs.limit(0), corpus).schema)
        kept[name] = Counter(r.doc_id for r in docs.collect())
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
    prose = set(range(150))
    assert prose <= set(kept["quality"]) and not set(range(150, 200)) & set(kept["quality"])
    assert prose <= set(kept["near duplicates"]) and not {200, 201} & set(kept["near duplicates"])
    assert max(kept["near duplicates"].values()) == 1
    assert set(kept["near duplicates"]) - set(kept["decontamination"]) == {202} & set(kept["near duplicates"])
    assert set(kept["mixing"]) <= set(kept["decontamination"]) and kept["sharding"] == kept["mixing"]


def test_the_whole_run_deals_equal_shards(spark, corpus):
    sizes = Counter(r.shard for r in corpus_pipeline.run(spark, corpus).collect())
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1


def test_stages_pass_on_empty_tables(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus)
        assert docs.collect() == []
