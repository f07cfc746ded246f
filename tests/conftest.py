"""Shared fixtures: one local Spark session and builders of small inputs."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import SparkSession

from repopulse import schemas
from repopulse.session import UTC


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("repopulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def archive_rows(spark, rows):
    """Archive records from (event_id, shard, created_at, type, repo, actor, payload).

    ``repo`` and ``actor`` are names (or None); ids are derived from them.
    """
    built = []
    for event_id, shard, created, kind, repo, actor, payload in rows:
        built.append(
            (
                event_id,
                shard,
                ts(created) if isinstance(created, str) else created,
                kind,
                None if repo is None else (sum(map(ord, repo)), repo),
                None if actor is None else (sum(map(ord, actor)), actor),
                payload,
            )
        )
    return spark.createDataFrame(built, schemas.ARCHIVE_EVENT)


def activity_rows(spark, target: dt.date, spec: dict[str, list[tuple[int, int, int, int]]]):
    """Activity rows from {repo: [(days before target, events, actors, stars)]}."""
    rows = []
    for repo, days in spec.items():
        for before, events, actors, stars in days:
            rows.append((target - dt.timedelta(days=before), repo, events, actors, 0, 0, 0, stars, 0))
    return spark.createDataFrame(rows, schemas.DAILY_ACTIVITY)


def norm(value, places: int = 9):
    """Comparable form of a collected value: floats rounded, rows as tuples."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, places) + 0.0
    if hasattr(value, "asDict"):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, places) for v in value.values())
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def bag(rows, places: int = 9):
    """Rows as a sorted list of normalized tuples (a multiset)."""
    return sorted((norm(tuple(r), places) for r in rows), key=repr)
