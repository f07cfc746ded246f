"""Looks at the source: type counts, samples, per-shard quality, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import count_when, utc_date


def event_type_counts(shard_rows: DataFrame, limit: int = 50) -> DataFrame:
    """Records per ``type``, busiest first, ties by type with NULL first."""
    counts = shard_rows.groupBy("type").agg(F.count(F.lit(1)).alias("events"))
    return counts.orderBy(F.col("events").desc(), F.col("type").asc_nulls_first()).limit(limit)


def sample_events(shard_rows: DataFrame, limit: int = 50) -> DataFrame:
    """Up to ``limit`` records of a shard, unfiltered, for a first look."""
    return shard_rows.select(
        "created_at",
        "type",
        F.col("repo.name").alias("repo_name"),
        F.col("actor.login").alias("actor_login"),
    ).limit(limit)


def shard_quality_report(archive: DataFrame) -> DataFrame:
    """Per shard: how many records each ingest and staging rule removes.

    ``extracted + misdated + no_timestamp = rows``; ``staged`` summed over
    shards is the staged row count; ``repeated`` is rows minus distinct event
    ids. The rule counters are one map-side-combined aggregation per shard;
    the distinct ids are counted apart, so the large (shard, id) shuffle
    carries two columns instead of every counter.
    """
    on_day = utc_date(F.col("created_at")) == F.to_date(F.col("shard"), "yyyyMMdd")
    repo = F.col("repo.name").isNotNull()
    actor = F.col("actor.login").isNotNull()
    counters = archive.groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows"),
        count_when(on_day).alias("extracted"),
        count_when(F.col("created_at").isNotNull() & ~on_day).alias("misdated"),
        count_when(F.col("created_at").isNull()).alias("no_timestamp"),
        count_when(on_day & ~repo).alias("no_repo"),
        count_when(on_day & ~actor).alias("no_actor"),
        count_when(on_day & repo & actor).alias("staged"),
    )
    ids = archive.select("shard", "event_id").distinct().groupBy("shard").agg(
        F.count(F.lit(1)).alias("_ids")
    )
    return counters.join(ids, "shard").select(
        "shard", "rows", "extracted", "misdated", "no_timestamp",
        "no_repo", "no_actor", "staged",
        (F.col("rows") - F.col("_ids")).alias("repeated"),
    )


def duplicate_events(archive: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, shards and whether alike.

    Repeated ids are found first, by a hash aggregation over ids and two
    64-bit digests of each record's content (the timestamp in microseconds,
    type, repository, actor and payload, as JSON with every field keyed by
    name, so NULLs and field boundaries are unambiguous). Only their records
    are read again for the list of shards. ``identical`` holds when all
    digests of an id agree; two different contents share both with
    probability about 2**-128.
    """
    content = F.to_json(
        F.struct(
            F.unix_micros("created_at").alias("t"),
            "type",
            "repo",
            "actor",
            "payload",
        )
    )
    digested = archive.select("event_id", content.alias("_content")).select(
        "event_id",
        F.xxhash64("_content").alias("_a"),
        F.xxhash64(F.lit("second"), "_content").alias("_b"),
    )
    alike = (F.min("_a") == F.max("_a")) & (F.min("_b") == F.max("_b"))
    repeated = (
        digested.groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("copies"), alike.alias("identical"))
        .where(F.col("copies") >= 2)
    )
    shards = (
        archive.select("event_id", "shard")
        .join(repeated.select("event_id"), "event_id", "left_semi")
        .groupBy("event_id")
        .agg(F.array_sort(F.collect_set("shard")).alias("shards"))
    )
    return repeated.join(shards, "event_id").select("event_id", "copies", "shards", "identical")


def repo_renames(archive: DataFrame) -> DataFrame:
    """Repository ids seen under more than one name, each name with its span.

    Scores and metadata key on the exact name, so a renamed repository's
    history splits at the rename and its baseline starts again. Counts only
    records that extraction keeps. One row per (id, name) of such an id:
    the first and last day and the number of events under that name, and
    how many names the id had. Aggregated per (id, name) first, so the
    window over an id holds one row per name.
    """
    shard_day = F.to_date(F.col("shard"), "yyyyMMdd")
    kept = archive.where(
        (utc_date(F.col("created_at")) == shard_day)
        & F.col("repo.id").isNotNull()
        & F.col("repo.name").isNotNull()
    )
    per_name = kept.groupBy(
        F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("repo_name")
    ).agg(
        F.min(shard_day).alias("first_day"),
        F.max(shard_day).alias("last_day"),
        F.count(F.lit(1)).alias("events"),
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("repo_id"))
    return per_name.withColumn("names", names).where(F.col("names") > 1)
