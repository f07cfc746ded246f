"""Reports and reads against plain Python over the dirty and the clean tables."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from repopulse import jobs, schemas
from repopulse.functions.columns import utc_text
from repopulse.operators.activity import approx_daily_repo_activity
from repopulse.operators.related import related_repos
from repopulse.plans import daily
from repopulse.plans.warehouse import Warehouse
from repopulse.session import scratch_root
from tests.conftest import bag, ts


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def records(folder):
    """The archive as Python rows, each with its UTC day and whether extraction keeps it."""
    rows = pq.read_table(f"{folder}/archive_events.parquet").to_pylist()
    for r in rows:
        day = dt.datetime.strptime(r["shard"], "%Y%m%d").date()
        at = r["created_at"]
        r["day"], r["kept"] = day, at is not None and at.date() == day
        r["name"], r["login"] = (r["repo"] or {}).get("name"), (r["actor"] or {}).get("login")
    return rows


def test_activity(spark, folder, records):
    want = collections.defaultdict(lambda: [0, set(), collections.Counter()])
    for r in records:
        if r["kept"] and r["name"] is not None and r["login"] is not None:
            group = want[r["day"], r["name"]]
            group[0] += 1
            group[1].add(r["login"])
            group[2][r["type"]] += 1
    kinds = ("PushEvent", "PullRequestEvent", "IssuesEvent", "WatchEvent", "ForkEvent")
    rows = [(*key, n, len(who), *(kind[k] for k in kinds)) for key, (n, who, kind) in want.items()]
    assert bag(jobs.daily_repo_activity(spark, folder).collect()) == bag(rows)


def test_repo_renames(spark, folder, records):
    spans = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in records:
        if r["kept"] and r["repo"] and r["repo"]["id"] is not None and r["name"] is not None:
            spans[r["repo"]["id"]][r["name"]].append(r["day"])
    want = [
        (i, name, min(days), max(days), len(days), len(names))
        for i, names in spans.items() if len(names) > 1 for name, days in names.items()
    ]
    assert want and bag(jobs.repo_renames(spark, folder).collect()) == bag(want)


def test_duplicate_events(spark, folder, records):
    copies = collections.defaultdict(list)
    for r in records:
        copies[r["event_id"]].append(r)
    want = [
        (i, len(rows), sorted({r["shard"] for r in rows}),
         len({repr([r[c] for c in ("created_at", "type", "repo", "actor", "payload")]) for r in rows}) == 1)
        for i, rows in copies.items() if len(rows) > 1
    ]
    assert want and bag(jobs.duplicate_events(spark, folder).collect()) == bag(want)


def test_language_distinct_actors(spark, folder, records):
    language = {(r.event_date, r.repo_name): r.primary_language for r in jobs.trending_repos_enriched(spark, folder).collect()}
    people = collections.defaultdict(set)
    for r in records:
        key = (r["day"], r["name"])
        if r["kept"] and r["login"] is not None and key in language:
            people[r["day"], language[key]].add(r["login"])
    want = [(*key, len(who)) for key, who in people.items()]
    assert bag(jobs.language_distinct_actors(spark, folder).collect()) == bag(want)


def test_scan_repo_metadata_returns_every_row(spark, folder):
    got = collections.Counter((r.source, r.repo_name) for r in jobs.scan_repo_metadata(spark, folder).collect())
    want = collections.Counter()
    for source in ("languages", "licenses"):
        names = pq.read_table(f"{folder}/repo_{source}.parquet", columns=["repo_name"]).column(0).to_pylist()
        want.update((source, name) for name in names)
    assert got == want


def test_daily_jobs_agree_with_alerts_of_all_days(spark, folder):
    everything = jobs.alerts_all_days(spark, folder).collect()
    day = jobs.inputs(spark, folder).latest_day()
    first = day - dt.timedelta(days=jobs.DEFAULT.lookback_days)
    assert bag(jobs.alerts_daily(spark, folder).collect()) == bag([r for r in everything if r.event_date == day])
    assert bag(jobs.republish_affected_days(spark, folder).collect()) == bag([r for r in everything if r.event_date >= first])


def test_day_by_day_work_agrees_with_a_full_rebuild(spark, folder):
    rebuilt = jobs.rebuild_marts(spark, folder).collect()
    day = jobs.inputs(spark, folder).latest_day()
    of_day = bag([r for r in rebuilt if r.event_date == day])
    assert bag(jobs.trending_repos_enriched(spark, folder).collect()) == bag(rebuilt)
    assert bag(jobs.refresh_day_marts(spark, folder).collect()) == of_day
    assert bag(jobs.run_day(spark, folder).collect()) == bag(jobs.daily_summary(spark, folder).collect())


def test_empty_logins_are_people_in_the_estimate(spark):
    rows = [(dt.date(2024, 1, 1), "a/a", "", "PushEvent"), (dt.date(2024, 1, 1), "b/b", "", "PushEvent"), (dt.date(2024, 1, 1), "b/b", "u", "PushEvent")]
    staged = spark.createDataFrame(rows, "event_date date, repo_name string, actor_login string, event_type string")
    assert {r.repo_name: r.actors_estimate for r in approx_daily_repo_activity(staged).collect()} == {"a/a": 1, "b/b": 2}


def test_times_are_served_in_utc_across_a_clock_change(spark):
    times = spark.createDataFrame([(ts("2024-11-03 05:30:00"),), (ts("2024-11-03 06:30:00.250000"),), (ts("1969-12-31 23:59:59.500000"),), (None,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in times.select(utc_text(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-11-03 05:30:00+00", "2024-11-03 06:30:00.25+00", "1969-12-31 23:59:59.5+00", None]


def test_a_large_day_is_written_by_several_tasks(spark):
    wh = Warehouse(spark, scratch_root(spark))
    day = F.lit(dt.date(2024, 1, 1))
    rows = spark.range(200_000).select(
        *[(day if f.name == "event_date" else F.concat(F.lit("r"), F.col("id")) if f.name == "repo_name" else F.col("id")).cast(f.dataType).alias(f.name)
          for f in schemas.DAILY_ACTIVITY.fields]
    )
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        wh.replace("daily_repo_activity", rows, layout="by_day")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes") if size is None else spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    written = wh.read("daily_repo_activity")
    assert len(written.inputFiles()) > 1 and written.count() == 200_000


@pytest.mark.parametrize("stop_at", ["rebuild_marts", "publish_days"])
def test_a_stopped_run_can_be_repeated(spark, data_root, monkeypatch, stop_at):
    i = jobs.inputs(spark, f"{data_root}/sf0.001")
    day, now = i.latest_day(), ts("2025-10-06 00:00:00")
    clean, stopped = (Warehouse(spark, scratch_root(spark)) for _ in range(2))
    for wh in (clean, stopped):
        daily.replace_raw_days(wh, i.archive, [day - dt.timedelta(days=1)])
    arguments = (i.archive, i.languages, i.licenses, day, jobs.DEFAULT, now)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(daily, stop_at, stop)
        with pytest.raises(InterruptedError):
            daily.run_day(stopped, *arguments)
    for wh in (clean, stopped):
        daily.run_day(wh, *arguments)
    for table in clean.tables:
        assert bag(clean.read(table).collect()) == bag(stopped.read(table).collect())


def test_clean_history_keeps_each_event_once(spark, folder, records):
    def last(v):
        return (v is None, v)

    copies = collections.defaultdict(list)
    for r in records:
        if r["created_at"] is not None and r["name"] is not None and r["login"] is not None:
            copies[r["event_id"]].append(r)
    def order(r):
        return tuple(map(last, (r["shard"], r["created_at"], r["type"], r["repo"]["id"], r["name"], r["actor"]["id"], r["login"], r["payload"])))

    kept = [min(rows, key=order) for rows in copies.values()]
    names = {}
    for r in sorted(kept, key=lambda r: (r["created_at"], r["event_id"])):
        names[r["repo"]["id"]] = r["name"]
    want = [
        (r["event_id"], r["created_at"].date(), r["created_at"], r["type"], r["repo"]["id"],
         r["name"] if r["repo"]["id"] is None else names[r["repo"]["id"]], r["login"], r["payload"])
        for r in kept
    ]
    assert bag(jobs.clean_event_history(spark, folder).collect()) == bag(want)


def test_episodes_are_runs_of_alert_days(spark, folder):
    alerts = {(r.alert_type, r.entity, r.event_date): r for r in jobs.alerts_all_days(spark, folder).collect()}
    one, want = dt.timedelta(days=1), []
    for kind, entity, first in alerts:
        if (kind, entity, first - one) in alerts:
            continue
        run = [alerts[kind, entity, first]]
        while (kind, entity, run[-1].event_date + one) in alerts:
            run.append(alerts[kind, entity, run[-1].event_date + one])
        peak = max(run, key=lambda r: (round(r.trend_score, 9), -r.event_date.toordinal()))
        grade = min((r.severity for r in run), key=("high", "medium", "low").index)
        want.append((kind, entity, first, run[-1].event_date, len(run), grade, peak.event_date, peak.trend_score, sum(r.events_today for r in run)))
    assert bag(jobs.alert_episodes(spark, folder).collect()) == bag(want)


def test_thresholds_count_what_would_be_published(spark, folder):
    enriched = jobs.trending_repos_enriched(spark, folder).collect()
    want = []
    for day in {r.event_date for r in enriched}:
        for z in (3, 4, 6):
            for g in (3, 5, 10):
                hits = [r for r in enriched if r.event_date == day and ((r.z_events or 0) >= z or (r.growth_events_ratio or 0) >= g)]
                top = sorted(hits, key=lambda r: (-round(r.trend_score, 9), r.repo_name))[:50]
                high = sum((r.z_events or 0) >= 6 or (r.growth_events_ratio or 0) >= 10 for r in top)
                some = sum((r.z_events or 0) >= 4 or (r.growth_events_ratio or 0) >= 5 for r in top)
                want.append((day, float(z), float(g), len(hits), high, some - high, len(top) - some))
    assert bag(jobs.compare_alert_thresholds(spark, folder).collect()) == bag(want)


def test_clean_alerts_are_compared_with_the_published(spark, folder):
    rows = jobs.compare_clean_alerts(spark, folder).collect()
    published = {(r.event_date, r.entity): r.severity for r in jobs.alerts_all_days(spark, folder).collect() if r.alert_type == "repo"}
    assert {(r.event_date, r.repo_name): r.severity_published for r in rows if r.severity_published} == published
    for r in rows:
        before, after = r.severity_published, r.severity_corrected
        assert r.change == ("added" if before is None else "removed" if after is None else "same" if before == after else "regraded")


def test_alerts_are_explained_by_type_account_and_bots(spark, folder, records):
    days = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in records:
        if r["kept"] and r["name"] is not None and r["login"] is not None:
            days[r["name"]][r["day"]].append(r)
    want = []
    alerts = {(r.event_date, r.entity): r for r in jobs.alerts_all_days(spark, folder).collect() if r.alert_type == "repo"}
    for (day, name), alert in alerts.items():
        today = days[name][day]
        prior = [rows for d, rows in days[name].items() if 0 < (day - d).days <= 14]
        before = collections.Counter(r["type"] for rows in prior for r in rows)
        rises = {t: n - before[t] / len(prior) for t, n in collections.Counter(r["type"] for r in today).items()}
        kind = min(rises, key=lambda t: (-round(rises[t], 9), t is None, t or ""))
        logins = collections.Counter(r["login"] for r in today)
        top = min(logins, key=lambda a: (-logins[a], a))
        bots = sum(n for a, n in logins.items() if a.endswith("[bot]"))
        want.append((day, name, alert.severity, alert.events_today, kind, rises[kind], top, logins[top] / len(today), bots / len(today)))
    assert want and bag(jobs.explain_repo_alerts(spark, folder).collect()) == bag(want)


@pytest.mark.parametrize("busy_stars", [1, 5, 1_000])
def test_related_repos_share_most_stargazers(spark, folder, records, busy_stars):
    fans = collections.defaultdict(set)
    for r in records:
        if r["kept"] and r["type"] == "WatchEvent" and r["name"] is not None and r["login"] is not None:
            fans[r["name"]].add(r["login"])
    starred = collections.defaultdict(set)
    for name, logins in fans.items():
        for login in logins:
            starred[login].add(name)
    want = []
    for name, logins in fans.items():
        shared = collections.Counter(other for login in logins for other in starred[login] if other != name)
        best = sorted(shared, key=lambda o: (-shared[o], len(fans[o]), o))[:10]
        want += [(name, o, i + 1, shared[o], shared[o] / len(fans[o] | logins)) for i, o in enumerate(best)]
    found = related_repos(jobs.inputs(spark, folder).staged, busy_stars=busy_stars)
    assert want and bag(found.collect()) == bag(want)
