"""From delivered shard records to raw and staged event rows.

A shard delivers the records of one UTC day, plus a few late or repeated
ones. Extraction keeps a record only when its own timestamp falls on the
shard's day, so every event is taken from its own day's shard and a late copy
in the next shard is never counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.functions import utc_date
from repopulse.session import as_date, day_start, shard_name


def _flatten(rows: DataFrame, event_date) -> DataFrame:
    """Raw event rows; a payload delivered as a record instead of text becomes its JSON text."""
    nested = not isinstance(rows.schema["payload"].dataType, T.StringType)
    return rows.select(
        event_date.alias("event_date"),
        "created_at",
        "type",
        F.col("repo.name").alias("repo_name"),
        F.col("actor.login").alias("actor_login"),
        (F.to_json("payload") if nested else F.col("payload")).alias("payload"),
    )


def extract_day(archive: DataFrame, day: dt.date | str) -> DataFrame:
    """Raw event rows of one day from that day's shard.

    Keeps records of shard ``day`` whose ``created_at`` lies in
    ``[day 00:00, day+1 00:00)`` UTC; the shard and time bounds are plain
    column comparisons, so both reach the Parquet scan as pushed filters.
    """
    day = as_date(day)
    start = day_start(day)
    end = day_start(day + dt.timedelta(days=1))
    rows = archive.where(
        (F.col("shard") == F.lit(shard_name(day)))
        & (F.col("created_at") >= F.lit(start))
        & (F.col("created_at") < F.lit(end))
    )
    return _flatten(rows, F.lit(day))


def extract_days(archive: DataFrame) -> DataFrame:
    """Raw event rows of every shard, each shard extracted once.

    Equal to the union of :func:`extract_day` over all shards, computed in a
    single narrow pass: a record is kept when its UTC date equals its
    shard's day.
    """
    shard_day = F.to_date(F.col("shard"), "yyyyMMdd")
    rows = archive.where(utc_date(F.col("created_at")) == shard_day)
    return _flatten(rows, shard_day)


def stage_events(raw: DataFrame) -> DataFrame:
    """Raw rows naming both a repository and an actor; ``type`` renamed."""
    return raw.where(
        F.col("repo_name").isNotNull() & F.col("actor_login").isNotNull()
    ).select(
        "event_date",
        "created_at",
        F.col("type").alias("event_type"),
        "repo_name",
        "actor_login",
        "payload",
    )
