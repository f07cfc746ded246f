"""Queries without one fixed answer, checked against brute force on real tables."""

from __future__ import annotations

import collections
import io
import contextlib

import pytest
from pyspark.sql import functions as F

from repopulse import jobs
from repopulse.operators.activity import approx_daily_repo_activity, daily_repo_activity
from repopulse.operators.ingest import stage_events
from repopulse.operators.quality import sample_events
from repopulse.sources.archive import scan_day_shard
from tests.conftest import archive_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sample_takes_distinct_source_rows(spark, data_root, folder):
    i = jobs.inputs(spark, f"{data_root}/{folder}")
    day = i.latest_day()
    shard = scan_day_shard(i.archive, day)
    source = collections.Counter(
        tuple(r) for r in shard.select(
            "created_at", "type", F.col("repo.name"), F.col("actor.login")
        ).collect()
    )
    picked = collections.Counter(tuple(r) for r in sample_events(shard).collect())
    assert sum(picked.values()) == min(50, sum(source.values()))
    assert all(picked[k] <= source[k] for k in picked)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_estimates_meet_the_error_bounds(spark, data_root, folder):
    i = jobs.inputs(spark, f"{data_root}/{folder}")
    exact = i.activity.select("event_date", "repo_name", "actors_unique", "events_total")
    approx = approx_daily_repo_activity(i.staged)
    rows = exact.join(approx, ["event_date", "repo_name"]).collect()
    assert len(rows) == exact.count() == approx.count()
    errors = [abs(r.actors_estimate - r.actors_unique) / r.actors_unique for r in rows]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    assert all(r.actors_estimate == 1 for r in rows if r.actors_unique == 1)


def test_a_repository_with_a_third_of_all_rows(spark):
    hot = [(n, "20240120", f"2024-01-20 {n % 24:02d}:00:00", "PushEvent", "hot/repo", f"u{n % 500}", "{}")
           for n in range(3000)]
    rest = [(10_000 + n, "20240120", "2024-01-20 12:00:00", "WatchEvent", f"r/{n % 900}", f"v{n}", "{}")
            for n in range(6000)]
    archive = archive_rows(spark, hot + rest)
    staged = stage_events(jobs.ing.extract_days(archive))
    activity = daily_repo_activity(staged)
    got = {r.repo_name: (r.events_total, r.actors_unique) for r in activity.collect()}
    brute = collections.defaultdict(lambda: [0, set()])
    for _, _, _, _, repo, actor, _ in hot + rest:
        brute[repo][0] += 1
        brute[repo][1].add(actor)
    assert got == {k: (v[0], len(v[1])) for k, v in brute.items()}
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        activity.explain()
    lines = out.getvalue().splitlines()
    by_actor = [n for n, line in enumerate(lines) if "Exchange hashpartitioning" in line and "actor_login" in line]
    assert by_actor, "the first shuffle spreads a busy repository over its actors"
    assert any("partial_count" in line for line in lines[by_actor[0] + 1:]), "combined before it"
