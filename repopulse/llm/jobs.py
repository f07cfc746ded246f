"""One ready-to-run job per operator: (spark, folder of the corpus tables) to a DataFrame."""

from __future__ import annotations

import os
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import (
    code_search,
    decontamination,
    main_text,
    mixing,
    near_duplicates,
    quality_rules,
    ranked_search,
    secrets,
    sharding,
    simhash,
    token_files,
)
from repopulse.session import scratch_root


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    return mixing.taken(mixing.mix(_table(spark, source_dir, "documents")))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of each document on a ring of eight shards with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.ring_shards(docs, 8).withColumn("grown_shard", F.lit(None).cast("int"))


def find_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    found = decontamination.benchmark_overlap(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")
    )
    ids = F.concat_ws(",", F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        decontamination.n_hit(F.col("spans")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_words"), F.col("spans")).alias("contaminated"),
    )


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-copies of each document by four-word shingles, and which one to keep."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4)


def write_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and report each one's place and checksum as read back."""
    folder = f"{scratch_root(spark)}/tokens"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    written = token_files.write_tokens(_table(spark, source_dir, "documents"), tokenizer, folder)
    files = sorted(written.collect())
    starts = accumulate((f.n_tokens for f in files), initial=0)
    return token_files.read_tokens(spark, folder, [(f.path, start) for f, start in zip(files, starts, strict=False)])


def find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds credentials, by pattern and as learned from the patterns' findings."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents"))
    kinds = F.array(*map(F.lit, secrets.KINDS))

    def listed(spans: Column) -> Column:
        place = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"]))
        return F.concat_ws(",", place)

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{secrets.KINDS[kind]}") for kind in range(3)),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of each document, and whether it is good enough to train on."""
    scored = quality_rules.score_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    return scored.select(
        "doc_id",
        quality_rules.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality_rules.GOOD).cast("int").alias("predicted"),
    )


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of each web page."""
    return main_text.extract_main_text(_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def search_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings, by the signs of their elements, of every twentieth one."""
    vectors = _table(spark, source_dir, "embeddings")
    return code_search.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=10)


def group_similar_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of each document, and its group of documents with nearly the same one."""
    return simhash.similar_fingerprints(_table(spark, source_dir, "documents"))


def search_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.ranked_search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
