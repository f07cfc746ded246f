"""Prepare a corpus for training: from raw documents to balanced shards.

Each stage takes the documents that the stage before it kept, decides by one
operator of ``repopulse.llm``, and returns the documents that go on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from repopulse.llm.repeats import without_repeats
from repopulse.session import materialized, scratch_root


def _texts(docs: DataFrame) -> DataFrame:
    """The texts, each under its own hash: a doc_id may be missing, or repeated with another text."""
    return docs.select(F.xxhash64("text").alias("doc_id"), "text")


def _without_texts(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose text's hash is not among the doc_ids of ``rejected``."""
    rejected = rejected.select(F.col("doc_id").alias("hash")).distinct()
    return docs.join(rejected, F.xxhash64(docs["text"]) == rejected["hash"], "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject; rules are learned from the labels table.

    Null and empty texts are judged like others. Equal texts stay or go together.
    """
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter("quality IS NOT NULL").select("doc_id", F.col("quality").alias("label"))
    known = docs.filter(~quality_rules.held_out(F.col("doc_id"))).select("doc_id", F.xxhash64("text").alias("hash")).join(labels, "doc_id")
    measured = materialized(quality_rules.with_statistics(_texts(docs)))
    each = measured.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "hash")
    model = quality_rules.fit(each.join(known, "hash"), quality_rules.FIT_ROWS)
    return _without_texts(docs, measured.filter(model.score() < quality_rules.GOOD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-copies, by five-word shingles.

    One without a doc_id is kept only if its whole group has none. Documents
    without words stay, but of rows equal in doc_id and text only one does.
    """
    found = near_duplicates.near_duplicates(_texts(docs)).filter("n_shingles > 0")
    groups = found.select(F.col("doc_id").alias("hash"), "component_id").distinct()
    rows = materialized(docs.select("doc_id", F.xxhash64("text").alias("hash")).distinct().join(groups, "hash"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "hash")
    first = rows.groupBy("component_id").agg(F.min(order).alias("first"))
    others = (
        rows.join(first, "component_id")
        .filter((F.col("hash") != F.col("first.hash")) | ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")))
        .select(F.col("doc_id").alias("other_id"), F.col("hash").alias("other_hash"))
    )
    same = docs["doc_id"].eqNullSafe(others["other_id"]) & (F.xxhash64(docs["text"]) == others["other_hash"])
    kept = docs.join(others, same, "left_anti")
    return without_repeats(kept)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents of which a twentieth or more is benchmark text.

    Documents without words stay. Equal texts stay or go together.
    """
    overlap = decontamination.benchmark_overlap(_texts(docs), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return _without_texts(docs, overlap.filter(decontamination.contaminated(F.col("n_words"), F.col("spans"))))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take words of each source by weight; a row is a piece of a document, once for each time it is taken.

    Documents without words, null texts among them, are not taken. Rows equal in
    doc_id and text count as often as they occur.
    """
    return mixing.mixed_texts(docs, mixing.mix(docs).spans)


def deal_to_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Give every row its shard and its slot there, whether or not it has a doc_id or a text."""
    return sharding.ring_shards(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written and read again."""
    folder = scratch_root(spark)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
