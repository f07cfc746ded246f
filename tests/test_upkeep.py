"""Erasing accounts, the report of a run, and the repaired history."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from repopulse import TrendParams, jobs, schemas
from repopulse.operators.activity import daily_repo_activity
from repopulse.operators.alerts import alerts_all_days
from repopulse.operators.enrichment import enrich_with_metadata
from repopulse.operators.rollups import trending_languages_daily
from repopulse.operators.scoring import trending_repos_daily
from repopulse.plans.erasure import erase_accounts
from tests.conftest import bag


def _last(value):
    """A sort key that puts None last."""
    return value is None, value if value is not None else 0


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_repaired_history_and_its_alerts_match_sorting_the_records(spark, data_root, tables):
    i = jobs.inputs(spark, f"{data_root}/{tables}")
    records = i.archive.collect()

    def parts(r):
        repo, actor = r.repo or (None, None), r.actor or (None, None)
        return r.shard, r.created_at, r.type, *repo, *actor, r.payload

    events, aside = defaultdict(list), []
    for r in records:
        whole = r.created_at is not None and r.repo and r.repo.name is not None and r.actor and r.actor.login is not None
        if whole:
            events[r.event_id].append(r)
        else:
            aside.append((*r, "incomplete"))
    kept = []
    for copies in events.values():
        first, *others = sorted(copies, key=lambda r: [_last(x) for x in parts(r)])
        kept.append(first)
        aside += [(*r, "repeated") for r in others]
    names = {}
    for r in sorted(kept, key=lambda r: (r.created_at, r.event_id)):
        names[r.repo.id] = r.repo.name
    want = []
    for r in kept:
        name = r.repo.name if r.repo.id is None else names[r.repo.id]
        want.append((r.event_id, r.created_at.date(), r.created_at, r.type, r.repo.id, name, r.actor.login, r.payload))
    wh = jobs.repaired_warehouse(spark, i)
    assert bag(wh.read("clean_events").collect()) == bag(want)
    assert bag(wh.read("quarantined_events").collect()) == bag(aside)

    staged = spark.createDataFrame([(day, at, kind, name, login, body) for _, day, at, kind, _, name, login, body in want], schemas.STAGED_EVENTS)
    enriched = enrich_with_metadata(trending_repos_daily(daily_repo_activity(staged)), i.languages, i.licenses)
    now = dt.datetime(2025, 10, 6, tzinfo=dt.timezone.utc)
    alerts = alerts_all_days(enriched, trending_languages_daily(enriched), TrendParams(), now).where("alert_type = 'repo'")
    corrected = jobs.compare_clean_alerts(spark, f"{data_root}/{tables}").where("severity_corrected IS NOT NULL")
    columns = "event_date", "repo_name", "severity_corrected", "events_corrected", "score_corrected"
    expected = alerts.select("event_date", "entity", "severity", "events_today", "trend_score").distinct()
    assert bag(corrected.select(*columns).collect()) == bag(expected.collect())
