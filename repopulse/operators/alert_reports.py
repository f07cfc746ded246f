"""Reports over published alerts: causes, lasting surges, other thresholds, repaired input."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import count_when, rank_score, severity_rank
from repopulse.functions import repo_severity as grade_repo
from repopulse.params import TrendParams

GRADES = ("high", "medium", "low")


def _once_a_day(alerts: DataFrame) -> DataFrame:
    """One row per alert type, entity and day; repeated rows of it are alike."""
    first = F.max(F.struct(severity_rank(F.col("severity")), "severity", "trend_score", "events_today"))
    return (
        alerts.groupBy("alert_type", "entity", "event_date")
        .agg(first.alias("_a"))
        .select("alert_type", "entity", "event_date", "_a.severity", "_a.trend_score", "_a.events_today")
    )


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Alerts of one entity on consecutive days as one row, with length, grade and peak.

    A day without an alert ends an episode. The peak is the day with the
    highest score; equal scores go to the earlier day.
    """
    by_day = Window.partitionBy("alert_type", "entity").orderBy("event_date")
    # Within a run of days, the date and the row number advance together.
    run = F.date_sub("event_date", F.row_number().over(by_day))
    peak = F.struct(rank_score(F.col("trend_score")), -F.unix_date("event_date"))
    worst = F.max(severity_rank(F.col("severity")))
    return (
        _once_a_day(alerts)
        .withColumn("_run", run)
        .groupBy("alert_type", "entity", "_run")
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
            F.count(F.lit(1)).alias("days"),
            F.when(worst == 3, "high").when(worst == 2, "medium").otherwise("low").alias("severity"),
            F.max_by("event_date", peak).alias("peak_day"),
            F.max_by("trend_score", peak).alias("peak_score"),
            F.sum("events_today").alias("events_total"),
        )
        .drop("_run")
    )


def compare_alert_thresholds(
    enriched: DataFrame,
    z_lows: Iterable[float] = (3.0, 4.0, 6.0),
    growth_lows: Iterable[float] = (3.0, 5.0, 10.0),
    params: TrendParams = TrendParams(),
) -> DataFrame:
    """Per day and pair of low thresholds: candidates, and published alerts by grade.

    Every day of ``enriched`` has a row for every pair. Only a day's highest
    scores up to the cap are ranked, for all pairs at once.
    """
    pairs = F.array(*[F.struct(F.lit(float(z)).alias("z_low"), F.lit(float(g)).alias("growth_low")) for z, g in product(z_lows, growth_lows)])
    key = ["event_date", "z_low", "growth_low"]
    hit = (F.col("z_events") >= F.col("z_low")) | (F.col("growth_events_ratio") >= F.col("growth_low"))
    tried = enriched.select(
        "event_date", "repo_name", "trend_score", "z_events", "growth_events_ratio", F.inline(pairs)
    ).withColumn("_hit", F.coalesce(hit, F.lit(False)))
    counts = tried.groupBy(*key).agg(count_when(F.col("_hit")).alias("candidates"))
    best = Window.partitionBy(*key).orderBy(rank_score(F.col("trend_score")).desc(), "repo_name")
    grade = grade_repo(F.col("z_events"), F.col("growth_events_ratio"), params.repo_high, params.repo_medium)
    published = (
        tried.where("_hit")
        .withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") <= params.max_repo_alerts)
        .groupBy(*key)
        .agg(*[count_when(grade == g).alias(g) for g in GRADES])
    )
    zero = [F.coalesce(g, F.lit(0)).cast("bigint").alias(g) for g in GRADES]
    return counts.join(published, key, "left").select(*key, "candidates", *zero)


def compare_repo_alerts(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Repository alerts of two runs side by side: added, removed, regraded or the same."""

    def side(alerts: DataFrame, name: str) -> DataFrame:
        return _once_a_day(alerts.where("alert_type = 'repo'")).select(
            "event_date",
            F.col("entity").alias("repo_name"),
            F.col("severity").alias(f"severity_{name}"),
            F.col("events_today").alias(f"events_{name}"),
            F.col("trend_score").alias(f"score_{name}"),
        )

    both = side(published, "published").join(side(corrected, "corrected"), ["event_date", "repo_name"], "full")
    change = (
        F.when(F.col("severity_published").isNull(), "added")
        .when(F.col("severity_corrected").isNull(), "removed")
        .when(F.col("severity_published") != F.col("severity_corrected"), "regraded")
        .otherwise("same")
    )
    columns = [f"{c}_{side_}" for c in ("severity", "events", "score") for side_ in ("published", "corrected")]
    return both.select("event_date", "repo_name", change.alias("change"), *columns)


def _rising_types(alerts: DataFrame, staged: DataFrame, lookback_days: int) -> DataFrame:
    """Per alert, the event type of its day that rose most above its mean over the window."""
    key = ["event_date", "repo_name"]
    daily = staged.groupBy(*key, "event_type").agg(F.count(F.lit(1)).alias("n"))
    days = F.sequence(F.date_sub("event_date", lookback_days), F.col("event_date"))
    window = alerts.select(*key, F.explode(days).alias("_day"))
    seen = window.join(daily.withColumnRenamed("event_date", "_day"), ["repo_name", "_day"])
    earlier = F.col("_day") < F.col("event_date")
    # An alert has at most a window of days, each with a few types.
    prior_days = F.size(F.collect_set(F.when(earlier, F.col("_day"))).over(Window.partitionBy(*key)))
    rises = (
        seen.withColumn("_prior", prior_days)
        .groupBy(*key, "event_type", "_prior")
        .agg(
            F.sum(F.when(earlier, 0).otherwise(F.col("n"))).alias("_today"),
            F.sum(F.when(earlier, F.col("n")).otherwise(0)).alias("_before"),
        )
        .where("_today > 0")
        .withColumn("rise", F.col("_today") - F.coalesce(F.try_divide("_before", "_prior"), F.lit(0.0)))
    )
    order = F.struct(0 - rank_score(F.col("rise")), F.col("event_type").isNull(), "event_type")
    top = F.min_by(F.struct("event_type", "rise"), order)
    return rises.groupBy(*key).agg(top.alias("_t")).select(
        *key, F.col("_t.event_type").alias("top_type"), F.col("_t.rise").alias("top_type_rise")
    )


def _leading_actors(alerts: DataFrame, staged: DataFrame) -> DataFrame:
    """Per alert, the account with most of the day's events, its share, and the share of bots."""
    key = ["event_date", "repo_name"]
    actors = (
        staged.join(alerts.select(*key), key, "left_semi")
        .groupBy(*key, "actor_login")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bots = F.sum(F.when(F.col("actor_login").endswith("[bot]"), F.col("n")).otherwise(0))
    return actors.groupBy(*key).agg(
        F.min(F.struct(-F.col("n"), "actor_login"))["actor_login"].alias("top_actor"),
        (F.max("n") / F.sum("n")).alias("top_actor_share"),
        (bots / F.sum("n")).alias("bot_share"),
    )


def explain_repo_alerts(alerts: DataFrame, staged: DataFrame, lookback_days: int = 14) -> DataFrame:
    """What drove each repository alert: the event type that rose most, its main account and bots.

    A type's rise is its events of the day minus its mean over the days of the
    trailing window on which the repository was active. Equal rises go to the
    type by name, NULL last; equally active accounts to the login by name.
    """
    once = _once_a_day(alerts.where("alert_type = 'repo'")).withColumnRenamed("entity", "repo_name")
    key = ["event_date", "repo_name"]
    return (
        once.select(*key, "severity", "events_today")
        .join(_rising_types(once, staged, lookback_days), key)
        .join(_leading_actors(once, staged), key)
    )
