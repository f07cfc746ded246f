"""Streaming jobs: a stop and restart gives the batch result, nothing twice."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from repopulse import TrendParams, jobs
from repopulse.operators.rollups import trending_languages_daily
from repopulse.session import UTC
from tests.conftest import bag

import datetime as dt

PARAMS = TrendParams(min_events=5)
NOW = dt.datetime(2025, 10, 6, tzinfo=UTC)


@pytest.fixture(scope="module")
def shard_files(data_root):
    """The archive split into one Parquet file per shard, in a new folder."""
    table = pq.read_table(f"{data_root}/sf0.01/archive_events.parquet")
    folder = tempfile.mkdtemp(prefix="repopulse-shards-")
    shards = sorted(set(table.column("shard").to_pylist()))
    paths = []
    for shard in shards:
        part = table.filter(pc.equal(table.column("shard"), shard))
        path = os.path.join(folder, f"{shard}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def _feed(paths, folder):
    for p in paths:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


@pytest.fixture(scope="module")
def src(spark, data_root):
    return jobs.inputs(spark, f"{data_root}/sf0.01")


def _stored_as(kind, data_root):
    """A folder of the inputs with the archive as one file, as part files or as shard folders."""
    source, folder = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="repopulse-layout-")
    for name in ("repo_languages", "repo_licenses"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    table = pq.read_table(f"{source}/archive_events.parquet")
    target = f"{folder}/archive_events.parquet"
    if kind == "file":
        pq.write_table(table, target)
    elif kind == "parts":
        os.mkdir(target)
        for i in range(3):
            pq.write_table(table.slice(i * 400, 400 if i < 2 else None), f"{target}/part-{i}.parquet")
    else:
        pq.write_to_dataset(table, target, partition_cols=["shard"])
    return folder


@pytest.mark.parametrize("kind", ["file", "parts", "shards"])
def test_streams_read_every_archive_layout(spark, data_root, kind):
    folder = _stored_as(kind, data_root)
    plain = jobs.inputs(spark, f"{data_root}/sf0.001")
    assert bag(jobs.stream_ingest_events(spark, folder).collect()) == bag(plain.raw.collect())
    assert bag(jobs.stream_daily_activity(spark, folder).collect()) == bag(plain.activity.collect())
    assert bag(jobs.stream_repo_alerts(spark, folder).collect()) == bag(
        jobs.alerts_all_days(spark, f"{data_root}/sf0.001").collect()
    )
