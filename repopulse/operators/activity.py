"""Daily per-repository activity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import count_when

# Event kinds counted on their own, as (event type, output column).
EVENT_KIND_COLUMNS = (
    ("PushEvent", "pushes"),
    ("PullRequestEvent", "pull_requests"),
    ("IssuesEvent", "issues"),
    ("WatchEvent", "stars"),
    ("ForkEvent", "forks"),
)


def _kind_counts() -> list:
    return [
        count_when(F.col("event_type") == kind).alias(name)
        for kind, name in EVENT_KIND_COLUMNS
    ]


def daily_repo_activity(staged: DataFrame) -> DataFrame:
    """One row per (event_date, repo_name) with staged rows.

    ``events_total`` counts every staged row, repeats included;
    ``actors_unique`` is the exact number of distinct ``actor_login`` values.
    Spark plans the single distinct count as two partial aggregations, first
    on (day, repo, actor) and then on (day, repo), so a very busy repository
    is combined map-side before either shuffle.
    """
    return staged.groupBy("event_date", "repo_name").agg(
        F.count(F.lit(1)).alias("events_total"),
        F.count_distinct("actor_login").alias("actors_unique"),
        *_kind_counts(),
    )


def approx_daily_repo_activity(staged: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Daily activity with the distinct-actor count estimated by an HLL sketch.

    One aggregation and one shuffle instead of two: each task sends one
    sketch per group, whose size is bounded by ``2**lg_config_k`` bytes
    however many actors a busy repository has. The sketch keeps small groups
    as exact lists of hashed actors, so they are counted exactly, and has a
    relative standard error of about ``1.04 / sqrt(2**lg_config_k)`` (0.8% at
    the default) once a group is large. Repeated rows never change it.

    The sketch ignores empty strings, so each login enters with a prefix.
    """
    login = F.concat(F.lit("@"), "actor_login")
    return staged.groupBy("event_date", "repo_name").agg(
        F.count(F.lit(1)).alias("events_total"),
        F.hll_sketch_estimate(F.hll_sketch_agg(login, lg_config_k)).alias("actors_estimate"),
        *_kind_counts(),
    )


def active_repos(activity: DataFrame) -> DataFrame:
    """Every repository name that had activity on any day."""
    return activity.select("repo_name").distinct()
