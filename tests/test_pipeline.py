"""Table writes and the daily pipelines: reruns, replacements and refreshes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repopulse import TrendParams, jobs
from repopulse.operators.ingest import extract_day, extract_days
from repopulse.plans import daily
from repopulse.session import UTC
from tests.conftest import bag

PARAMS = TrendParams(min_events=5)
NOW = dt.datetime(2025, 10, 6, tzinfo=UTC)
LATER = dt.datetime(2025, 10, 7, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def src(spark, data_root):
    return jobs.inputs(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def day(src):
    return jobs.latest_day(src.archive) - dt.timedelta(days=3)


def _drop_created(rows):
    return bag([tuple(v for k, v in r.asDict().items() if k != "created_at") for r in rows])


def test_append_twice_doubles_every_row(spark, src, day):
    wh = jobs.new_warehouse(spark)
    once = extract_day(src.archive, day)
    wh.append("events", once)
    wh.append("events", once)
    assert bag(wh.read("events").collect()) == bag(once.collect() * 2)


def test_replace_table_keeps_only_the_last_write(spark, src):
    wh = jobs.new_warehouse(spark)
    wh.replace("daily_repo_activity", src.activity.limit(5))
    wh.replace("daily_repo_activity", src.activity, layout="range")
    wh.replace("daily_repo_activity", src.activity, layout="range")
    assert bag(wh.read("daily_repo_activity").collect()) == bag(src.activity.collect())


@pytest.mark.parametrize("table", ["daily_repo_activity", "repo_dim"])
def test_a_failed_replacement_leaves_the_table(spark, src, table):
    wh = jobs.new_warehouse(spark)
    wh.replace(table, src.activity if table == "daily_repo_activity" else src.repo_dim())
    before = bag(wh.read(table).collect())
    broken = wh.read(table).withColumn("repo_name", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        wh.replace(table, broken)
    assert before and bag(wh.read(table).collect()) == before


def test_replacing_a_day_with_nothing_clears_only_that_day(spark, src, day):
    wh = jobs.new_warehouse(spark)
    wh.replace("events", src.raw)
    before = wh.read("events").where(F.col("event_date") != F.lit(day)).collect()
    wh.replace_day("events", src.raw.limit(0), day)
    table = wh.read("events")
    assert table.where(F.col("event_date") == F.lit(day)).count() == 0
    assert bag(table.collect()) == bag(before)
    wh.replace_day("events", extract_day(src.archive, day), day)
    assert bag(wh.read("events").collect()) == bag(src.raw.collect())


def test_publish_is_safe_to_repeat(spark, src, day):
    wh = jobs.new_warehouse(spark)
    wh.replace("events", src.raw)
    daily.rebuild_marts(wh, src.languages, src.licenses, PARAMS)
    first = daily.publish_day(wh, day, PARAMS, NOW).collect()
    second = daily.publish_day(wh, day, PARAMS, LATER).collect()
    assert first and _drop_created(first) == _drop_created(second)
    assert {r.created_at for r in second} == {LATER.replace(tzinfo=None)}
    summaries = wh.read("daily_summary").collect()
    assert len(summaries) == 1 and summaries[0].created_at == LATER.replace(tzinfo=None)
    repo_alerts = sum(1 for r in second if r.alert_type == "repo")
    assert f"Repo alerts: {repo_alerts}." in summaries[0].summary_text


def test_run_day_rerun_leaves_the_same_tables(spark, src, day):
    wh = jobs.new_warehouse(spark)
    wh.replace("events", extract_days(src.archive.where(F.col("shard") != day.strftime("%Y%m%d"))))
    first = daily.run_day(wh, src.archive, src.languages, src.licenses, day, PARAMS, NOW).collect()
    raw_once = bag(wh.read("events").collect())
    second = daily.run_day(wh, src.archive, src.languages, src.licenses, day, PARAMS, NOW).collect()
    assert bag(first) == bag(second) and len(first) == 1
    assert bag(wh.read("events").collect()) == raw_once == bag(src.raw.collect())


def test_refresh_of_a_new_day_equals_a_rebuild(spark, src, day):
    wh = jobs.new_warehouse(spark)
    wh.replace("events", extract_days(src.archive.where(F.col("shard") < day.strftime("%Y%m%d"))))
    daily.rebuild_marts(wh, src.languages, src.licenses, PARAMS)
    earlier = bag(wh.read("trending_repos_enriched").collect())
    daily.ingest_day(wh, src.archive, day)
    refreshed = daily.refresh_day_marts(wh, src.languages, src.licenses, day, PARAMS)
    full = jobs.new_warehouse(spark)
    full.replace("events", extract_days(src.archive.where(F.col("shard") <= day.strftime("%Y%m%d"))))
    daily.rebuild_marts(full, src.languages, src.licenses, PARAMS)
    for name in ("daily_repo_activity", "trending_repos_daily", "trending_repos_enriched",
                 "trending_languages_daily"):
        assert bag(wh.read(name).collect()) == bag(full.read(name).collect()), name
    assert sorted(r.repo_name for r in wh.read("repo_dim").collect()) == sorted(
        r.repo_name for r in full.read("repo_dim").collect()
    )
    on_day = full.read("trending_repos_enriched").where(F.col("event_date") == F.lit(day))
    assert bag(refreshed.collect()) == bag(on_day.collect())
    older = wh.read("trending_repos_enriched").where(F.col("event_date") < F.lit(day))
    assert bag(older.collect()) == earlier


def test_backfill_publishes_every_day_and_leaves_others(spark, src, day):
    wh = jobs.new_warehouse(spark)
    wh.replace("events", src.raw)
    daily.rebuild_marts(wh, src.languages, src.licenses, PARAMS)
    outside = day - dt.timedelta(days=5)
    daily.publish_day(wh, outside, PARAMS, NOW)
    kept = bag(wh.read("alerts_daily").collect())
    first, last = day - dt.timedelta(days=2), day
    out = daily.backfill_days(wh, src.archive, src.languages, src.licenses, first, last, PARAMS, LATER)
    assert sorted(r.event_date for r in out.collect()) == daily.day_range(first, last)
    assert bag(wh.read("alerts_daily").where(F.col("event_date") == F.lit(outside)).collect()) == kept


def test_affected_days_reach_the_lookback(src, day):
    days = daily.affected_days(src.archive, day - dt.timedelta(days=10), 14)
    assert days[0] == day - dt.timedelta(days=10)
    assert days[-1] == jobs.latest_day(src.archive)
