"""Forecast each repository's events from its usual level and the week's rhythm."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def learn_weeks(activity: DataFrame, until: dt.date, days: int = 28) -> DataFrame:
    """(repo_name, learned_until, expected): the events to expect of each repository from Monday to Sunday.

    A repository's level is its median day among the ``days`` days up to
    ``until``, so bursts don't raise it. Days without events count 0, but not
    those before its first event. All repositories share one weekly rhythm: how
    busy each weekday is against the mean of all. Rows after ``until`` are not read.
    """
    past = activity.where(F.col("event_date") <= F.lit(until))
    first = until - dt.timedelta(days=days - 1)
    recent = F.col("event_date") >= F.lit(first)
    weekday = F.weekday("event_date")
    means = (
        past.where(recent).groupBy(weekday.alias("weekday"))
        .agg((F.sum("events_total") / F.count_distinct("event_date")).alias("mean")).collect()
    )
    usual = sum(r.mean for r in means) / max(len(means), 1)
    known = {r.weekday: r.mean / usual for r in means}
    rhythm = F.array(*(F.lit(known.get(day, 1.0)) for day in range(7)))

    # A list holds at most one entry per day of the span.
    even = F.collect_list(F.when(recent, F.col("events_total") / F.get(rhythm, weekday)))
    age = F.date_diff(F.lit(until), F.min("event_date")) + 1
    counts = past.groupBy("repo_name").agg(F.array_sort(even).alias("counts"), F.least(age, F.lit(days)).alias("span"))

    def ranked(place):
        """The count at ``place`` from the smallest, after the days without events."""
        return F.coalesce(F.get("counts", (place - F.col("span") + F.size("counts")).cast("int")), F.lit(0.0))

    level = (ranked(F.floor((F.col("span") - 1) / 2)) + ranked(F.floor(F.col("span") / 2))) / 2
    return counts.select(
        "repo_name", F.lit(until).alias("learned_until"), F.transform(rhythm, lambda share: share * level).alias("expected")
    )


def forecast_activity(weeks: DataFrame, days: int = 7) -> DataFrame:
    """(repo_name, event_date, events_expected) for the ``days`` days after :func:`learn_weeks` ended."""
    ahead = F.sequence(F.date_add("learned_until", 1), F.date_add("learned_until", days))
    dated = weeks.select("repo_name", "expected", F.explode(ahead).alias("event_date"))
    return dated.select("repo_name", "event_date", F.get("expected", F.weekday("event_date")).alias("events_expected"))
