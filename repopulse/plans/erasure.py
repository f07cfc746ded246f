"""Erase accounts from the event history and from all that was computed from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.operators.audience import daily_people
from repopulse.params import TrendParams
from repopulse.plans import daily
from repopulse.plans.warehouse import Warehouse
from repopulse.session import materialized


def erase_accounts(
    wh: Warehouse,
    accounts: DataFrame,
    languages: DataFrame,
    licenses: DataFrame,
    params: TrendParams = TrendParams(),
    now: dt.datetime | None = None,
) -> DataFrame:
    """Remove every raw event of ``accounts`` (actor_login) and bring the derived tables in line.

    Logins compare exactly; events without a login stay. Only days that lose
    events are written again. The derived tables are always rebuilt, published
    days published again and stored sketches of people made anew, so that a run
    that was stopped halfway is completed by the next one.

    Returns a row per day and named repository that lost events:
    ``events_removed``, and the ``events_left`` and ``actors_left`` of its
    activity. Tables of streams and of the repaired history are not touched.
    """
    asked = materialized(accounts.select("actor_login").where("actor_login IS NOT NULL").distinct())
    events = wh.read("events")
    lost = materialized(
        events.join(asked, "actor_login", "left_semi")
        .groupBy("event_date", "repo_name")
        .agg(F.count(F.lit(1)).alias("events_removed"))
    )
    days = [r[0] for r in lost.select("event_date").distinct().collect()]
    wh.replace_days("events", events.join(asked, "actor_login", "left_anti"), days, cache=False)
    daily.rebuild_marts(wh, languages, licenses, params)
    published = [r[0] for r in wh.read("daily_summary").select("event_date").distinct().collect()]
    if published:
        daily.publish_days(wh, published, params, now)
    if not wh.read("daily_repo_people").isEmpty():
        wh.replace("daily_repo_people", daily_people(wh.read("stg_github_events")), layout="range")
    left = wh.read("daily_repo_activity").select(
        "event_date", "repo_name", F.col("events_total").alias("events_left"), F.col("actors_unique").alias("actors_left")
    )
    return (
        lost.where("repo_name IS NOT NULL")
        .join(left, ["event_date", "repo_name"], "left")
        .na.fill(0, ["events_left", "actors_left"])
    )
