"""Enrichment, language rollups, alerts and the summary on the golden day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repopulse import TrendParams
from repopulse.operators import alerts as al
from repopulse.operators import summary as su
from repopulse.operators.activity import active_repos
from repopulse.operators.dimensions import repo_dim
from repopulse.operators.enrichment import trending_repos_enriched
from repopulse.operators.rollups import language_top_repos, trending_languages_daily
from repopulse.operators.scoring import trending_repos_daily
from repopulse.session import UTC
from tests import golden

NOW = dt.datetime(2024, 1, 21, 6, 30, tzinfo=UTC)


def _marts(spark, spec=golden.ACTIVITY):
    act = golden.activity(spark, spec)
    dim = repo_dim(active_repos(act), golden.languages(spark), golden.licenses(spark))
    enriched = trending_repos_enriched(trending_repos_daily(act, 14, 50), dim)
    return enriched, trending_languages_daily(enriched)


@pytest.fixture(scope="module")
def marts(spark):
    enriched, languages = _marts(spark)
    return enriched.cache(), languages.cache()


def test_enriched_labels_and_unknowns(marts):
    enriched, _ = marts
    got = {r.repo_name: (r.primary_language, r.license) for r in enriched.collect()
           if r.event_date == golden.TARGET}
    assert got["spike"] == ("Rust", "mit")
    assert got["edge"] == ("C", "Unknown")
    assert got["flat"] == ("Unknown", "Unknown")
    assert got["one"] == ("Unknown", "mit")


def test_top_repos_are_capped_and_ordered(spark):
    spec = {f"r{i}": [(1, 10, 1, 0), (0, 60 + i, 1, 0)] for i in range(8)}
    act = golden.activity(spark, spec)
    dim = repo_dim(active_repos(act), golden.languages(spark), golden.licenses(spark))
    enriched = trending_repos_enriched(trending_repos_daily(act, 14, 50), dim)
    (row,) = language_top_repos(enriched, 5).collect()
    assert [t.repo_name for t in row.top_repos] == ["r0", "r1", "r2", "r3", "r4"]


def test_repo_alerts_and_severity(marts):
    enriched, _ = marts
    rows = al.repo_alerts(enriched, golden.TARGET, TrendParams(), NOW).collect()
    want = {e[0]: e[7] for e in golden.EXPECTED_REPOS if e[7] is not None}
    assert {r.entity: r.severity for r in rows} == want
    assert {r.created_at for r in rows} == {NOW.replace(tzinfo=None)}
    assert all(r.alert_type == "repo" for r in rows)


def test_repo_cap_ranks_by_score_not_severity(marts):
    enriched, _ = marts
    rows = al.repo_alerts(enriched, golden.TARGET, TrendParams(max_repo_alerts=2), NOW).collect()
    assert sorted(r.entity for r in rows) == ["edge", "spike"]


def test_language_alerts(marts):
    _, languages = marts
    rows = al.language_alerts(languages, golden.TARGET, TrendParams(), NOW).collect()
    assert {r.entity: r.severity for r in rows} == {e[0]: e[8] for e in golden.EXPECTED_LANGUAGES}
    rust = next(r for r in rows if r.entity == "Rust")
    assert rust.z_events is None and rust.growth_events_ratio is None
    assert (rust.events_today, rust.actors_today, rust.stars_today) == (100, 16, 5)
    capped = al.language_alerts(languages, golden.TARGET, TrendParams(max_language_alerts=2), NOW)
    assert sorted(r.entity for r in capped.collect()) == ["C", "Rust"]


def test_fewer_stars_lower_the_score_and_the_grade(spark):
    spec = dict(golden.ACTIVITY)
    spec["spike"] = [(3, 10, 4, 1), (2, 20, 6, 2), (1, 30, 8, 3), (0, 100, 6, 2)]
    enriched, languages = _marts(spark, spec)
    spike = enriched.where(F.col("repo_name") == "spike").collect()[0]
    assert spike.trend_score == pytest.approx(4.8)
    rust = al.language_alerts(languages, golden.TARGET, TrendParams(), NOW).where(F.col("entity") == "Rust")
    assert rust.collect()[0].severity == "medium"


def test_all_days_caps_each_day_on_its_own(spark):
    spec = {f"r{i}": [(1, 10, 1, 0), (2, 20, 1, 0), (3, 30, 1, 0), (0, 100 + i, 1, 0), (-1, 1000 + i, 1, 0)]
            for i in range(5)}
    act = golden.activity(spark, spec)
    dim = repo_dim(active_repos(act), golden.languages(spark), golden.licenses(spark))
    enriched = trending_repos_enriched(trending_repos_daily(act, 14, 50), dim)
    languages = trending_languages_daily(enriched)
    params = TrendParams(max_repo_alerts=3)
    rows = al.alerts_all_days(enriched, languages, params, NOW).where(F.col("alert_type") == "repo").collect()
    per_day = {}
    for r in rows:
        per_day.setdefault(r.event_date, []).append(r.entity)
    assert per_day[golden.TARGET] == per_day[golden.TARGET][:3] and len(per_day[golden.TARGET]) == 3
    assert len(per_day[golden.TARGET + dt.timedelta(days=1)]) == 3
    one_day = al.day_alerts(enriched, languages, golden.TARGET, params, NOW)
    assert sorted(r.entity for r in one_day.where(F.col("alert_type") == "repo").collect()) == sorted(
        per_day[golden.TARGET]
    )


def test_summary_of_the_golden_day(marts):
    enriched, languages = marts
    alerts = al.day_alerts(enriched, languages, golden.TARGET, TrendParams(), NOW)
    (row,) = su.daily_summary(enriched, languages, alerts, golden.TARGET, TrendParams(), NOW).collect()
    assert row.summary_text == (
        "Daily trend summary for 2024-01-20: Trending repos analyzed: 8. "
        "Repo alerts: 4. Language alerts: 5."
    )
    assert row.top_repos == ["spike", "edge", "mid", "flat", "new"]
    assert row.top_languages == ["Rust", "C", "Python", "Unknown", "Go"]
    (counts,) = su.summary_counts(enriched, alerts, golden.TARGET).collect()
    assert (counts.repo_count, counts.repo_alerts, counts.language_alerts) == (8, 4, 5)


def test_an_empty_day_gets_a_zero_summary(marts):
    enriched, languages = marts
    day = dt.date(2024, 2, 1)
    alerts = al.day_alerts(enriched, languages, day, TrendParams(), NOW)
    assert alerts.count() == 0
    (row,) = su.daily_summary(enriched, languages, alerts, day, TrendParams(), NOW).collect()
    assert row.summary_text.endswith("Trending repos analyzed: 0. Repo alerts: 0. Language alerts: 0.")
    assert row.top_repos == [] and row.top_languages == []
    (top,) = su.summary_top_lists(enriched, languages, day).collect()
    assert top.top_repos == [] and top.top_languages == []
