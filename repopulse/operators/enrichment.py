"""Label scored repository-days with repository metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import primary_language_of

UNKNOWN = "Unknown"


def _labelled(joined: DataFrame) -> DataFrame:
    return joined.select(
        "event_date",
        "repo_name",
        F.coalesce(F.col("primary_language"), F.lit(UNKNOWN)).alias("primary_language"),
        F.coalesce(F.col("license"), F.lit(UNKNOWN)).alias("license"),
        "events_today",
        "actors_today",
        "stars_today",
        "growth_events_ratio",
        "z_events",
        "trend_score",
    )


def trending_repos_enriched(scored: DataFrame, dim: DataFrame) -> DataFrame:
    """Each scored row with each dimension row of its name (left join).

    Missing metadata becomes ``'Unknown'``; only the event signals, the three
    today counts and the score are kept.
    """
    labels = dim.select("repo_name", "primary_language", "license")
    return _labelled(scored.join(labels, "repo_name", "left"))


def enrich_with_metadata(scored: DataFrame, languages: DataFrame, licenses: DataFrame) -> DataFrame:
    """:func:`trending_repos_enriched` straight from the metadata snapshots.

    A scored name is active, so its dimension rows are exactly its language
    rows times its license rows, or one NULL row for a missing side. Joining
    the scored rows to the snapshots directly gives the same rows as joining
    the dimension, without computing the scored rows a second time for the
    dimension's list of names.
    """
    lang = languages.select(
        "repo_name", primary_language_of(F.col("language")).alias("primary_language")
    )
    lic = licenses.select("repo_name", "license")
    return _labelled(scored.join(lang, "repo_name", "left").join(lic, "repo_name", "left"))
