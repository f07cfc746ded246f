"""Trailing baselines, growth ratios, z scores and the trend score.

A repository-day is compared with the same repository's activity rows of the
``lookback_days`` calendar days before it. Days without events have no
activity row, so they are absent from the window rather than zeros, and the
window never reaches further back to make up for them.

The window is a range frame over the day number, partitioned by repository:
one shuffle and one sort of the activity rows, which hold one row per
repository and day, so even the busiest repository contributes only one row
per day. This replaces the all-pairs self-join a SQL warehouse would run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import safe_ratio, sample_std_from_sums, square_exact
from repopulse.session import as_date

# Activity column behind each scored metric, as (metric, activity column).
METRICS = (("events", "events_total"), ("actors", "actors_unique"), ("stars", "stars"))


def _window(lookback_days: int) -> Window:
    return (
        Window.partitionBy("repo_name")
        .orderBy(F.unix_date(F.col("event_date")))
        .rangeBetween(-lookback_days, -1)
    )


def trailing_history(activity: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Per activity row: how many earlier rows of the repository are in its window."""
    w = _window(lookback_days)
    return activity.select(
        "event_date",
        "repo_name",
        F.count(F.lit(1)).over(w).alias("prior_days"),
        F.min("event_date").over(w).alias("first_prior_date"),
        F.max("event_date").over(w).alias("last_prior_date"),
    )


def trailing_baseline(activity: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Mean and sample deviation of events, actors and stars over the window.

    Means are sums over counts; deviations use exact integer sums of squares
    (see :func:`repopulse.functions.sample_std_from_sums`), so results do not
    depend on partitioning. A mean is NULL with no prior row, a deviation
    with fewer than two.
    """
    w = _window(lookback_days)
    n = F.count(F.lit(1)).over(w)
    cols: list[Column] = [F.col("event_date"), F.col("repo_name")]
    cols += [F.col(src).alias(f"{m}_today") for m, src in METRICS]
    for metric, src in METRICS:
        total = F.sum(F.col(src)).over(w)
        total_sq = F.sum(square_exact(F.col(src))).over(w)
        cols.append(F.when(n > 0, total.cast("double") / n).alias(f"avg_{metric}_prev"))
        cols.append(sample_std_from_sums(n, total, total_sq).alias(f"std_{metric}_prev"))
    return activity.select(*cols)


def growth_ratios(baseline: DataFrame) -> DataFrame:
    """Today's count divided by the trailing deviation; NULL when it is 0 or NULL."""
    return baseline.select(
        "event_date",
        "repo_name",
        *[
            safe_ratio(F.col(f"{m}_today").cast("double"), F.col(f"std_{m}_prev")).alias(
                f"growth_{m}_ratio"
            )
            for m, _ in METRICS
        ],
    )


def z_scores(baseline: DataFrame) -> DataFrame:
    """``(today - mean) / deviation``; NULL when the deviation is 0 or NULL."""
    return baseline.select(
        "event_date",
        "repo_name",
        *[_z(m).alias(f"z_{m}") for m, _ in METRICS],
    )


def _z(metric: str) -> Column:
    return safe_ratio(
        F.col(f"{metric}_today") - F.col(f"avg_{metric}_prev"), F.col(f"std_{metric}_prev")
    )


def _growth(metric: str) -> Column:
    return safe_ratio(F.col(f"{metric}_today").cast("double"), F.col(f"std_{metric}_prev"))


def _score(weights: tuple[float, float, float]) -> Column:
    we, wa, ws = (F.lit(float(w)) for w in weights)
    return (
        F.coalesce(F.col("z_events"), F.lit(0.0)) * we
        + F.coalesce(F.col("z_actors"), F.lit(0.0)) * wa
        + F.coalesce(F.col("z_stars"), F.lit(0.0)) * ws
    )


def trend_score(
    baseline: DataFrame, weights: tuple[float, float, float] = (0.6, 0.3, 0.1)
) -> DataFrame:
    """Weighted sum of the three z scores, a NULL z counting as 0."""
    zs = baseline.select(
        "event_date", "repo_name", *[_z(m).alias(f"z_{m}") for m, _ in METRICS]
    )
    return zs.select("event_date", "repo_name", _score(weights).alias("trend_score"))


def score_baseline(
    baseline: DataFrame, weights: tuple[float, float, float] = (0.6, 0.3, 0.1)
) -> DataFrame:
    """Add growth ratios, z scores and trend score; columns in table order."""
    with_z = baseline.select(
        "*",
        *[_growth(m).alias(f"growth_{m}_ratio") for m, _ in METRICS],
        *[_z(m).alias(f"z_{m}") for m, _ in METRICS],
    )
    ordered = ["event_date", "repo_name", "events_today", "actors_today", "stars_today"]
    for m, _ in METRICS:
        ordered += [f"avg_{m}_prev", f"std_{m}_prev", f"growth_{m}_ratio", f"z_{m}"]
    return with_z.select(*ordered, _score(weights).alias("trend_score"))


def trending_repos_daily(
    activity: DataFrame,
    lookback_days: int = 14,
    min_events: int = 50,
    weights: tuple[float, float, float] = (0.6, 0.3, 0.1),
) -> DataFrame:
    """The scored table: busy repository-days with baselines and scores.

    The activity floor applies after the baseline, so quiet days still count
    as history of busy ones; zero and negative scores stay.
    """
    scored = score_baseline(trailing_baseline(activity, lookback_days), weights)
    return scored.where(F.col("events_today") >= F.lit(min_events))


def window_days(day: dt.date | str, lookback_days: int) -> tuple[dt.date, dt.date]:
    """First and last day of activity that a day's score depends on."""
    day = as_date(day)
    return day - dt.timedelta(days=lookback_days), day


def score_one_day(
    activity: DataFrame,
    day: dt.date | str,
    lookback_days: int = 14,
    min_events: int = 50,
    weights: tuple[float, float, float] = (0.6, 0.3, 0.1),
) -> DataFrame:
    """The scored rows of one day, computed from that day's window alone.

    The date range filter sits below the window, so a day-partitioned
    activity table is pruned to ``lookback_days + 1`` partitions.
    """
    first, last = window_days(day, lookback_days)
    window_rows = activity.where(F.col("event_date").between(F.lit(first), F.lit(last)))
    scored = trending_repos_daily(window_rows, lookback_days, min_events, weights)
    return scored.where(F.col("event_date") == F.lit(last))
