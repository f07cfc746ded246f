"""Extraction, staging and daily counts on a hand-built shard."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repopulse.operators.activity import approx_daily_repo_activity, daily_repo_activity
from repopulse.operators.ingest import extract_day, extract_days, stage_events
from repopulse.operators.quality import duplicate_events, event_type_counts, shard_quality_report
from repopulse.sources.archive import scan_day_shard
from tests.conftest import archive_rows, bag

DAY = dt.date(2024, 1, 20)

# One shard, made up for the test: boundary instants, a repeat, NULL fields and a next-day row.
SHARD = [
    (1, "20240120", "2024-01-20 00:00:00", "PushEvent", "a/x", "u1", "{}"),
    (2, "20240120", "2024-01-20 09:00:00", "PushEvent", "a/x", "u1", "{}"),
    (2, "20240120", "2024-01-20 09:00:00", "PushEvent", "a/x", "u1", "{}"),
    (3, "20240120", "2024-01-20 10:00:00", "WatchEvent", "a/x", "u2", "{}"),
    (4, "20240120", "2024-01-20 11:00:00", "CreateEvent", "a/x", "u3", "{}"),
    (5, "20240120", "2024-01-20 12:00:00", None, "a/x", "u3", "{}"),
    (6, "20240120", "2024-01-20 13:00:00", "PullRequestEvent", "b/y", "u2", "{}"),
    (7, "20240120", "2024-01-20 14:00:00", "IssuesEvent", "b/y", "u2", "{}"),
    (8, "20240120", "2024-01-20 15:00:00", "PushEvent", None, "u1", "{}"),
    (9, "20240120", "2024-01-20 16:00:00", "PushEvent", "b/y", None, "{}"),
    (10, "20240120", "2024-01-20 23:59:59.999999", "ForkEvent", "b/y", "u4", "{}"),
    (11, "20240120", "2024-01-21 00:00:00", "PushEvent", "a/x", "u1", "{}"),
]


@pytest.fixture(scope="module")
def archive(spark):
    return archive_rows(spark, SHARD)


def test_extract_keeps_the_day_and_both_midnights_as_written(archive):
    raw = extract_day(archive, DAY)
    assert raw.count() == 11
    times = {r.created_at for r in raw.collect()}
    assert dt.datetime(2024, 1, 20, 23, 59, 59, 999999) in times
    assert dt.datetime(2024, 1, 21) not in times
    assert {r.event_date for r in raw.collect()} == {DAY}


def test_extract_days_equals_extract_of_each_shard(spark, archive):
    late = archive_rows(spark, [(12, "20240121", "2024-01-20 22:00:00", "PushEvent", "a/x", "u9", "{}")])
    both = archive.unionByName(late)
    assert bag(extract_days(both).collect()) == bag(extract_day(both, DAY).collect())


def test_stage_drops_missing_repo_or_actor_and_renames(archive):
    staged = stage_events(extract_day(archive, DAY))
    assert staged.count() == 9
    assert "event_type" in staged.columns and "type" not in staged.columns
    assert staged.where(F.col("event_type").isNull()).count() == 1


def test_daily_counts_of_the_golden_shard(archive):
    rows = daily_repo_activity(stage_events(extract_day(archive, DAY))).collect()
    got = {r.repo_name: tuple(r)[2:] for r in rows}
    assert got == {"a/x": (6, 3, 3, 0, 0, 1, 0), "b/y": (3, 2, 0, 1, 1, 0, 1)}


def test_activity_laws_hold(archive):
    staged = stage_events(extract_day(archive, DAY))
    rows = daily_repo_activity(staged).collect()
    assert sum(r.events_total for r in rows) == staged.count()
    for r in rows:
        assert r.pushes + r.pull_requests + r.issues + r.stars + r.forks <= r.events_total
        assert r.actors_unique <= r.events_total


def test_approximate_actors_are_exact_on_small_groups(archive):
    staged = stage_events(extract_day(archive, DAY))
    exact = {r.repo_name: r.actors_unique for r in daily_repo_activity(staged).collect()}
    approx = {r.repo_name: r.actors_estimate for r in approx_daily_repo_activity(staged).collect()}
    assert approx == exact


def test_shard_scan_ignores_timestamps_and_other_shards(spark, archive):
    other = archive_rows(spark, [(20, "20240121", "2024-01-20 05:00:00", "PushEvent", "a/x", "u1", "{}")])
    rows = scan_day_shard(archive.unionByName(other), DAY).collect()
    assert len(rows) == 12
    assert {r.shard for r in rows} == {"20240120"}


def test_type_counts_order_busiest_first_null_first_on_ties(archive):
    rows = event_type_counts(archive).collect()
    assert rows[0].type == "PushEvent" and rows[0].events == 6
    tail = [r.type for r in rows if r.events == 1]
    assert tail[0] is None and tail[1:] == sorted(tail[1:])


def test_quality_report_laws(archive):
    (r,) = shard_quality_report(archive).collect()
    assert r.rows == 12 and r.extracted == 11 and r.misdated == 1 and r.no_timestamp == 0
    assert r.no_repo == 1 and r.no_actor == 1 and r.staged == 9 and r.repeated == 1
    assert r.rows == r.extracted + r.misdated + r.no_timestamp


def test_duplicates_report_copies_shards_and_sameness(spark):
    rows = archive_rows(
        spark,
        [
            (1, "20240120", "2024-01-20 01:00:00", "PushEvent", "a/x", "u1", '{"a": 1}'),
            (1, "20240121", "2024-01-20 01:00:00", "PushEvent", "a/x", "u1", '{"a": 1}'),
            (2, "20240120", "2024-01-20 02:00:00", "PushEvent", "a/x", "u1", None),
            (2, "20240120", "2024-01-20 02:00:00", "PushEvent", "a/x", "u1", None),
            (3, "20240120", "2024-01-20 03:00:00", "PushEvent", "a/x", "u1", "{}"),
            (3, "20240120", "2024-01-20 03:00:00.000001", "PushEvent", "a/x", "u1", "{}"),
            (4, "20240120", "2024-01-20 04:00:00", "PushEvent", "a/x", "u1", "{}"),
        ],
    )
    got = {r.event_id: (r.copies, list(r.shards), r.identical) for r in duplicate_events(rows).collect()}
    assert got == {
        1: (2, ["20240120", "20240121"], True),
        2: (2, ["20240120"], True),
        3: (2, ["20240120"], False),
    }


def test_actor_estimates_stay_within_their_bounds(spark):
    groups = spark.range(0, 400_000).select(
        F.lit(DAY).alias("event_date"),
        (F.col("id") % 7).cast("string").alias("repo_name"),
        F.concat(F.lit("u"), (F.col("id") % (F.col("id") % 7 * 20_000 + 1)).cast("string")).alias("actor_login"),
        F.lit("PushEvent").alias("event_type"),
    )
    exact = {r.repo_name: r.actors_unique for r in daily_repo_activity(groups).collect()}
    approx = {r.repo_name: r.actors_estimate for r in approx_daily_repo_activity(groups).collect()}
    assert exact["0"] == approx["0"] == 1
    for repo, n in exact.items():
        assert abs(approx[repo] - n) <= 0.05 * n
