"""Repositories that share stargazers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import materialized


def _common_stars(stars: DataFrame) -> DataFrame:
    """(repo_name, related_repo, common): pairs of repositories that an account starred both."""
    other = stars.select("actor_login", F.col("repo_name").alias("related_repo"))
    pairs = stars.join(other, "actor_login").where("repo_name != related_repo")
    return pairs.groupBy("repo_name", "related_repo").agg(F.count(F.lit(1)).alias("common"))


def _best_by_busy_accounts(repos: DataFrame, k: int) -> DataFrame:
    """Pairs that only busy accounts connect, as far as they can be among a repository's best ``k``.

    Repositories starred by the same busy accounts form a set. Seen from
    outside, all members of a set share equally many busy accounts, so only the
    first ``k`` of a set by size and name can be among the best, or ``k + 1``
    for a member that must skip itself.
    """
    sets = repos.where(F.size("busy") > 0)
    order = Window.partitionBy("busy").orderBy("stargazers", "repo_name")
    first = sets.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
    members = sets.select("busy").distinct().select("busy", F.explode("busy").alias("actor_login"))
    others = members.select("actor_login", F.col("busy").alias("other"))
    meeting = members.join(others, "actor_login").select("busy", "other").distinct()
    return (
        meeting.join(first.select(F.col("busy").alias("other"), F.col("repo_name").alias("related_repo")), "other")
        .join(sets.select("busy", "repo_name"), "busy")
        .where("repo_name != related_repo")
        .select("repo_name", "related_repo", F.lit(0).cast("bigint").alias("common"))
    )


def related_repos(staged: DataFrame, k: int = 10, busy_stars: int = 1_000) -> DataFrame:
    """The ``k`` repositories that share most stargazers with each repository.

    Ties go to the repository with fewer stargazers, then to the name. Starring
    twice counts once. ``similarity`` is the shared part of all stargazers of
    either.

    Accounts with more than ``busy_stars`` starred repositories, such as bots,
    would connect nearly all repositories in pairs. They are counted from each
    repository's list of them instead; the result is the same for any value.
    """
    stars = materialized(staged.where("event_type = 'WatchEvent'").select("repo_name", "actor_login").distinct())
    busy = stars.groupBy("actor_login").count().where(F.col("count") > busy_stars).select("actor_login", F.lit(True).alias("_busy"))
    marked = materialized(stars.join(busy, "actor_login", "left"))
    repos = materialized(
        marked.groupBy("repo_name").agg(
            F.count(F.lit(1)).alias("stargazers"),
            F.array_sort(F.collect_list(F.when(F.col("_busy"), F.col("actor_login")))).alias("busy"),
        )
    )
    pairs = (
        _common_stars(marked.where("_busy IS NULL").select("repo_name", "actor_login"))
        .unionByName(_best_by_busy_accounts(repos, k))
        .groupBy("repo_name", "related_repo")
        .agg(F.sum("common").alias("common"))
    )
    others = repos.select(F.col("repo_name").alias("related_repo"), F.col("stargazers").alias("_others"), F.col("busy").alias("_busy"))
    shared = F.col("common") + F.size(F.array_intersect("busy", "_busy"))
    best = Window.partitionBy("repo_name").orderBy(F.desc("shared"), "_others", "related_repo")
    return (
        pairs.join(repos, "repo_name")
        .join(others, "related_repo")
        .withColumn("shared", shared)
        .withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= k)
        .select(
            "repo_name",
            "related_repo",
            "position",
            "shared",
            (F.col("shared") / (F.col("stargazers") + F.col("_others") - F.col("shared"))).alias("similarity"),
        )
    )
