"""Rings, paths, level shifts and people over time, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repopulse import jobs
from repopulse.operators import levels
from tests.conftest import bag

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, spark, data_root):
    """(folder, staged rows as tuples of type, repository, account and time)."""
    folder = f"{data_root}/{request.param}"
    rows = jobs.inputs(spark, folder).staged.select("event_type", "repo_name", "actor_login", "created_at", "event_date").collect()
    return folder, [tuple(r) for r in rows]


def _first_stars(events):
    first = {}
    for kind, repo, actor, at, _ in events:
        if kind == "WatchEvent":
            first[repo, actor] = min(at, first.get((repo, actor), at))
    return first


def expected_rings(events, together=3):
    by_repo, shared = defaultdict(list), defaultdict(set)
    for (repo, actor), at in _first_stars(events).items():
        by_repo[repo].append((actor, at))
    for repo, stars in by_repo.items():
        for (a, at), (b, bt) in combinations(sorted(stars), 2):
            if abs(at - bt) <= DAY:
                shared[a, b].add(repo)
    pairs = [p for p, repos in shared.items() if len(repos) >= together]
    near, repos, ring = defaultdict(set), defaultdict(set), {}
    for a, b in pairs:
        for x, y in ((a, b), (b, a)):
            near[x].add(y)
            repos[x] |= shared[a, b]
    for start in sorted(near):
        todo = [start] if start not in ring else []
        while todo:
            x = todo.pop()
            if x not in ring:
                ring[x] = start
                todo += near[x]
    sizes = Counter(ring.values())
    return [(ring[x], x, sizes[ring[x]], len(near[x]), len(repos[x])) for x in near]


def test_rings_match_comparing_all_accounts(spark, tables):
    folder, events = tables
    assert bag(jobs.star_rings(spark, folder).collect()) == bag(expected_rings(events))


def test_rings_of_made_up_accounts(spark):
    from repopulse.operators.audience import star_rings

    start = dt.datetime(2025, 9, 1, 12, tzinfo=dt.timezone.utc)
    rows = []
    for repo in range(6):
        rows += [("WatchEvent", f"r{repo}", "hub", start + repo * 3 * DAY)]
        rows += [("WatchEvent", f"r{repo}", f"a{i}", start + repo * 3 * DAY + (1 + (i == 3) * 1e-9) * DAY * (i > 0)) for i in range(4)]
        rows += [("WatchEvent", f"r{repo}", f"late{repo % 2}", start + (repo * 3 + 2) * DAY), ("PushEvent", f"r{repo}", "none", start)]
    rows = [(k, r, a, t) for k, r, a, t in rows if not (a == "a2" and r > "r1")] + [("WatchEvent", "r0", "hub", start + 9 * DAY)]
    staged = spark.createDataFrame(rows, "event_type string, repo_name string, actor_login string, created_at timestamp")
    got = star_rings(staged).collect()
    assert bag(got) == bag(expected_rings([(*r, None) for r in rows]))
    assert got


@pytest.mark.parametrize("sizes", [{}, {"block_stars": 40, "at_once": 50}])
def test_a_large_ring_is_saved_by_account_and_not_by_pair(spark, monkeypatch, sizes):
    from repopulse.operators import audience

    saved = []

    def counted(df, save=audience.materialized):
        saved.append(save(df))
        return saved[-1]

    monkeypatch.setattr(audience, "materialized", counted)
    start = dt.datetime(2025, 9, 1, 12, tzinfo=dt.timezone.utc)
    # Made up for the test: 150 accounts that star the same repositories, and a chain in which only neighbours do.
    rows = [("WatchEvent", f"r{repo}", f"a{i}", start + i * dt.timedelta(minutes=1)) for repo in range(4) for i in range(150)]
    rows += [("WatchEvent", f"c{i + side}-{repo}", f"b{i * 7 % 12}", start) for i in range(12) for side in (0, 1) for repo in range(3)]
    staged = spark.createDataFrame(rows, "event_type string, repo_name string, actor_login string, created_at timestamp")
    got = audience.star_rings(staged, **sizes).collect()
    assert bag(got) == bag(expected_rings([(*r, None) for r in rows]))
    assert {r.accounts for r in got} == {150, 12}
    if not sizes:
        assert max(df.count() for df in saved) < 150 * 149 / 2 / 5


def test_paths_match_reading_each_account_in_order(spark, tables):
    folder, events = tables
    stars, forks, pulls = _first_stars(events), {}, set()
    for kind, repo, actor, at, _ in sorted(events, key=lambda e: e[3]):
        key = repo, actor
        if kind == "ForkEvent" and key in stars and at > stars[key]:
            forks.setdefault(key, at)
        elif kind == "PullRequestEvent" and key in forks and at > forks[key]:
            pulls.add(key)
    counts = [Counter(repo for repo, _ in keys) for keys in (stars, forks, pulls)]
    want = [(repo, *(c[repo] for c in counts)) for repo in counts[0]]
    assert bag(jobs.contribution_paths(spark, folder).collect()) == bag(want)


def test_people_are_estimated_from_stored_days(spark, tables):
    folder, events = tables
    people, days = defaultdict(set), defaultdict(set)
    for _, repo, actor, _, day in events:
        people[repo, day].add(actor)
        days[repo].add(day)
    rows = jobs.people_in_range(spark, folder).collect()
    assert len(rows) == len({(r.event_date, r.repo_name, r.days) for r in rows}) == 2 * len(people)
    for r in rows:
        exact = len(set().union(*(people[r.repo_name, d] for d in days[r.repo_name] if 0 <= (r.event_date - d).days < r.days)))
        assert abs(r.people - exact) <= 0.05 * exact and (exact > 1 or r.people == 1)


def _all_cuts(values, shortest, penalty):
    """The best cuts by trying every way to cut."""
    found, places = [], range(shortest, len(values) - shortest + 1)
    for n in range(len(values) // shortest):
        for cuts in combinations(places, n):
            edges = [0, *cuts, len(values)]
            parts = [values[a:b] for a, b in zip(edges, edges[1:], strict=False)]
            if min(map(len, parts)) >= shortest:
                found.append((sum(float(((p - p.mean()) ** 2).sum()) for p in parts) + penalty * n, n, cuts))
    least = min(cost for cost, *_ in found)
    return list(min((n, cuts) for cost, n, cuts in found if cost <= least + levels.EQUAL)[1])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 5), min_size=4, max_size=11), st.sampled_from([0.2, 1.0, 3.0]))
def test_cuts_are_the_best_of_all(counts, penalty):
    values = np.log(np.array(counts, float) ** 2)
    assert levels.best_cuts(values, 2, penalty) == _all_cuts(values, 2, penalty)


def test_shifts_state_the_levels_around_them(spark, tables):
    folder, _ = tables
    series = defaultdict(list)
    for r in jobs.daily_repo_activity(spark, folder).collect():
        series[r.repo_name].append((r.event_date, r.events_total))
    want = []
    for repo, days in series.items():
        days.sort()
        if len(days) >= 14:
            edges = [0, *_all_cuts(np.array([math.log(n) for _, n in days]), 7, 3), len(days)]
            level = [np.mean([n for _, n in days[a:b]]) for a, b in zip(edges, edges[1:], strict=False)]
            want += [(repo, days[c][0], float(level[i]), float(level[i + 1]), c - edges[i], edges[i + 2] - c) for i, c in enumerate(edges[1:-1])]
    assert bag(jobs.level_shifts(spark, folder).collect()) == bag(want)
