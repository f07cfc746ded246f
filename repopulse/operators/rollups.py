"""Per-language daily rollups of scored repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import rank_score

_GROUP = ("event_date", "primary_language")


def language_top_repos(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best repositories of each day and language, best first.

    Ranked by score rounded to 9 places, then name. The rank filter becomes
    a ``WindowGroupLimit`` that keeps only ``k`` rows per group in every task
    before the shuffle, so a very large group such as ``'Unknown'`` never
    travels whole.
    """
    w = Window.partitionBy(*_GROUP).orderBy(
        rank_score(F.col("trend_score")).desc(), F.col("repo_name").asc()
    )
    best = enriched.select(
        *_GROUP,
        F.row_number().over(w).alias("rank"),
        F.struct(
            "repo_name", "trend_score", "events_today", "actors_today", "stars_today"
        ).alias("repo"),
    ).where(F.col("rank") <= k)
    return best.groupBy(*_GROUP).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "repo"))), lambda e: e["repo"]
        ).alias("top_repos")
    )


def trending_languages_daily(enriched: DataFrame, k: int = 5) -> DataFrame:
    """One row per day and primary language, with totals and the top list.

    Totals come from a partial (map-side) aggregation; the top list from
    :func:`language_top_repos`. Both are keyed and partitioned alike, so the
    final join adds no shuffle.
    """
    stats = enriched.groupBy(*_GROUP).agg(
        F.count(F.lit(1)).alias("trending_repos_count"),
        F.sum("events_today").alias("events_today_total"),
        F.sum("actors_today").alias("actors_today_total"),
        F.sum("stars_today").alias("stars_today_total"),
        F.avg("trend_score").alias("avg_trend_score"),
        F.sum("trend_score").alias("total_trend_score"),
    )
    return stats.join(language_top_repos(enriched, k), list(_GROUP), "inner").select(
        *_GROUP,
        "trending_repos_count",
        "events_today_total",
        "actors_today_total",
        "stars_today_total",
        "avg_trend_score",
        "total_trend_score",
        "top_repos",
    )


def language_distinct_actors(staged: DataFrame, enriched: DataFrame) -> DataFrame:
    """Distinct actors per day and primary language of the scored repositories.

    ``actors_today_total`` adds up each repository's distinct actors, so a
    person active in two repositories of a language counts twice; this is
    the count of distinct people. Actor pairs are deduplicated per (day,
    repository) before the join, with map-side combining, so a busy
    repository sends each of its actors once per day; the count per
    language is then a two-phase distinct aggregation.
    """
    pairs = staged.select("event_date", "repo_name", "actor_login").distinct()
    labels = enriched.select("event_date", "repo_name", "primary_language").distinct()
    joined = pairs.join(labels, ["event_date", "repo_name"], "inner")
    return joined.groupBy(*_GROUP).agg(F.count_distinct("actor_login").alias("actors_distinct"))
