"""Repair the event history: one row per event, on its own day, under its repository's latest name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.functions import utc_date


def judge_records(archive: DataFrame) -> DataFrame:
    """``archive`` plus ``reason``: NULL for the record to keep of each event, else why it is set aside.

    A record without a timestamp, repository name or login is 'incomplete'. Of
    an event's complete records the first by shard, time and content is kept,
    NULLs last; the others are 'repeated'.
    """
    complete = F.col("created_at").isNotNull() & F.col("repo.name").isNotNull() & F.col("actor.login").isNotNull()
    order = ["shard", "created_at", "type", "repo.id", "repo.name", "actor.id", "actor.login", "payload"]
    copies = Window.partitionBy("event_id", complete).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    reason = F.when(~complete, "incomplete").when(F.row_number().over(copies) > 1, "repeated")
    return archive.withColumn("reason", reason)


def clean_events(judged: DataFrame) -> DataFrame:
    """The kept records as events of their UTC day, named as their repository was last named."""
    kept = judged.where("reason IS NULL").select(
        "event_id",
        utc_date(F.col("created_at")).alias("event_date"),
        "created_at",
        F.col("type").alias("event_type"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("_name"),
        F.col("actor.login").alias("actor_login"),
        "payload",
    )
    # Few repositories change their name, so only these are joined; the others' rows stay where they are.
    latest = (
        kept.where("repo_id IS NOT NULL")
        .groupBy("repo_id")
        .agg(
            F.max(F.struct("created_at", "event_id", "_name"))["_name"].alias("_latest"),
            (F.min("_name") != F.max("_name")).alias("_renamed"),
        )
        .where("_renamed")
        .select("repo_id", "_latest")
    )
    named = kept.join(latest, "repo_id", "left").withColumn("repo_name", F.coalesce("_latest", "_name"))
    return named.select(*schemas.names(schemas.CLEAN_EVENTS))
