"""Trailing baseline, z scores, growth ratios and the trend score."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from repopulse.operators import scoring as sc
from tests import golden
from tests.conftest import activity_rows, bag


@pytest.fixture(scope="module")
def scored(spark):
    rows = sc.trending_repos_daily(golden.activity(spark), 14, 50)
    return {r.repo_name: r for r in rows.where(F.col("event_date") == golden.TARGET).collect()}


def test_the_floor_applies_after_the_baseline(scored):
    assert "small" not in scored
    assert set(scored) == {e[0] for e in golden.EXPECTED_REPOS}


@pytest.mark.parametrize("expected", golden.EXPECTED_REPOS, ids=lambda e: e[0])
def test_golden_scores(scored, expected):
    repo, _, avg, std, growth, z, score, _ = expected
    r = scored[repo]
    for got, want in ((r.avg_events_prev, avg), (r.std_events_prev, std),
                      (r.growth_events_ratio, growth), (r.z_events, z)):
        assert (got is None) == (want is None)
        if want is not None:
            assert got == pytest.approx(want, abs=1e-12)
    assert r.trend_score == pytest.approx(score, abs=1e-12)


def test_window_counts_calendar_days_and_keeps_gaps(spark):
    hist = {r.repo_name: r for r in sc.trailing_history(golden.activity(spark), 14)
            .where(F.col("event_date") == golden.TARGET).collect()}
    edge = hist["edge"]
    assert edge.prior_days == 3
    assert edge.first_prior_date == golden.TARGET - dt.timedelta(days=14)
    assert edge.last_prior_date == golden.TARGET - dt.timedelta(days=1)
    assert hist["new"].prior_days == 0 and hist["new"].first_prior_date is None


def test_exact_deviation_matches_stddev_samp(spark):
    spec = {f"r{i}": [(d, (i * 37 + d * 11) % 97 + 1, (i + d) % 7 + 1, d % 3) for d in range(20)]
            for i in range(30)}
    act = activity_rows(spark, golden.TARGET, spec)
    w = Window.partitionBy("repo_name").orderBy(F.unix_date("event_date")).rangeBetween(-14, -1)
    ref = act.select("event_date", "repo_name", F.stddev_samp("events_total").over(w).alias("ref"))
    mine = sc.trailing_baseline(act, 14).select("event_date", "repo_name", "std_events_prev")
    for r in mine.join(ref, ["event_date", "repo_name"]).collect():
        assert (r.ref is None) == (r.std_events_prev is None)
        if r.ref is not None:
            assert r.std_events_prev == pytest.approx(r.ref, rel=1e-9, abs=1e-9)


def test_growth_is_never_below_z(spark):
    base = sc.trailing_baseline(golden.activity(spark), 14)
    rows = sc.growth_ratios(base).join(sc.z_scores(base), ["event_date", "repo_name"]).collect()
    for r in rows:
        if r.growth_events_ratio is not None and r.z_events is not None:
            assert r.growth_events_ratio >= r.z_events


def test_trend_score_is_never_null(spark):
    rows = sc.trend_score(sc.trailing_baseline(golden.activity(spark), 14)).collect()
    assert rows and all(r.trend_score is not None for r in rows)


def test_one_day_from_its_window_equals_the_full_rebuild(spark):
    act = golden.activity(spark)
    full = sc.trending_repos_daily(act, 14, 50).where(F.col("event_date") == golden.TARGET)
    assert bag(sc.score_one_day(act, golden.TARGET, 14, 50).collect()) == bag(full.collect())


def test_a_later_day_never_changes_an_earlier_score(spark):
    act = golden.activity(spark)
    later = activity_rows(spark, golden.TARGET, {"spike": [(-1, 1000, 50, 9)], "zz": [(-3, 80, 1, 0)]})
    before = sc.trending_repos_daily(act, 14, 1)
    after = sc.trending_repos_daily(act.unionByName(later), 14, 1).where(
        F.col("event_date") <= golden.TARGET
    )
    assert bag(after.collect()) == bag(before.collect())


def test_results_ignore_partitioning(spark):
    act = golden.activity(spark)
    one = sc.trending_repos_daily(act.coalesce(1), 14, 1)
    many = sc.trending_repos_daily(act.repartition(7, "event_date"), 14, 1)
    assert bag(one.collect(), 15) == bag(many.collect(), 15)
