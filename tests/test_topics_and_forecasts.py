"""Rising topics and forecasts, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from statistics import median

import pytest

from repopulse import jobs
from repopulse.operators import forecasts
from repopulse.operators.topics import payload_words
from tests.conftest import activity_rows, bag

DAY = dt.timedelta(days=1)


def _words(payload):
    """The words of a payload, read with Python's JSON parser."""
    try:
        record = json.loads(payload or "")
    except ValueError:
        return set()
    record = record if isinstance(record, dict) else {}
    commits = record.get("commits")
    texts = [c.get("message") for c in commits if isinstance(c, dict)] if isinstance(commits, list) else []
    texts += [record[k].get("title") for k in ("pull_request", "issue") if isinstance(record.get(k), dict)]
    return {w.lower() for t in texts if isinstance(t, str) for w in re.findall(r"[^\W\d_]+", t)}


# Payloads made up for the test.
@pytest.mark.parametrize("payload", [
    None, "", "{}", "[]", "7", "not json", '{"commits": 3, "issue": "Title"}', '{"issue": {"title": true}}',
    '{"commits": [{"message": "Fix the FIX"}, {"message": null}, {}, 4, {"message": {"a": "no"}}], "issue": {"title": 12}}',
    '{"pull_request": {"title": "Größe_2 naïve\\nÉtat"}, "issue": {"title": "don\'t 🚀x"}, "commits": []}',
])
def test_words_come_only_from_texts(spark, payload):
    df = spark.createDataFrame([(payload,)], "payload string")
    assert sorted(df.select(payload_words(df.payload)).first()[0] or []) == sorted(_words(payload))


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_topics_match_counting_words_in_python(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    repos, days = defaultdict(set), set()
    for r in jobs.stage_events(spark, folder).select("event_date", "repo_name", "payload").collect():
        days.add(r.event_date)
        for word in _words(r.payload):
            repos[r.event_date, word].add(r.repo_name)
    want = []
    for day in days:
        before = [day - i * DAY for i in range(1, 15) if day - i * DAY in days]
        scored = []
        for word in {w for d, w in repos if d == day} if before else ():
            expected = sum(len(repos.get((d, word), ())) for d in before) / len(before)
            n = len(repos[day, word])
            scored.append((n, expected, (n - expected) / math.sqrt(expected + 1), word))
        best = sorted((s for s in scored if s[2] > 0), key=lambda s: (-round(s[2], 9), s[3]))[:20]
        want += [(day, i, word, n, expected, score) for i, (n, expected, score, word) in enumerate(best, 1)]
    assert bag(jobs.rising_topics(spark, folder).collect()) == bag(want)
    assert want


def test_forecasts_take_the_median_day(spark):
    until = dt.date(2025, 9, 28)
    # Each weekday is as busy as the others, so that the rhythm is even.
    spec = {
        "steady": [(d, 10, 1, 0) for d in range(28)],
        "burst": [(d, 5000 if d < 7 else 4, 1, 0) for d in range(28)],
        "rare": [(d, 9, 1, 0) for d in range(7)],
        "new": [(d, 6, 1, 0) for d in range(7)],
        "old": [(d, 6, 1, 0) for d in range(40, 47)],
    }
    spec["rare"] += [(d, 9, 1, 0) for d in range(35, 42)]
    activity = activity_rows(spark, until, spec)
    later = activity_rows(spark, until + 7 * DAY, {"steady": [(0, 900, 1, 0)], "unborn": [(0, 900, 1, 0)]})
    got = forecasts.forecast_activity(forecasts.learn_weeks(activity.unionByName(later), until)).collect()
    level = {"steady": 10, "burst": 4, "rare": 0, "new": 6, "old": 0}
    assert bag(got) == bag((repo, until + i * DAY, float(n)) for repo, n in level.items() for i in range(1, 8))


def test_forecasts_beat_the_mean_and_nothing(spark, data_root):
    folder = f"{data_root}/sf0.01"
    events = defaultdict(int)
    for r in jobs.daily_repo_activity(spark, folder).collect():
        events[r.repo_name, r.event_date] = r.events_total
    rows = jobs.forecast_activity(spark, folder).collect()
    until = max(d for _, d in list(events)) - 7 * DAY
    assert len(rows) == 7 * len({repo for repo, day in list(events) if day <= until})
    assert all(r.events_actual == events[r.repo_name, r.event_date] and r.events_expected >= 0 for r in rows)
    error = sum(abs(r.events_expected - r.events_actual) for r in rows)
    by_mean = sum(abs(sum(events[r.repo_name, until - i * DAY] for i in range(14)) / 14 - r.events_actual) for r in rows)
    assert error < by_mean
    assert error < sum(r.events_actual for r in rows)
    assert median(r.events_expected for r in rows) < 50
