"""Repository and language alerts.

Repository alerts are the day's highest-scoring candidates whose event z score
or growth ratio reaches a low threshold, graded by severity after the cap.
Language alerts have no threshold: the languages with the highest total score,
graded by their mean score. Both caps are top-k selections: a global
``TakeOrderedAndProject`` for one day, a per-day ``WindowGroupLimit`` for all
days at once, so no day's rows are ever sorted whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.functions import language_severity as grade_language
from repopulse.functions import rank_score
from repopulse.functions import repo_severity as grade_repo
from repopulse.params import TrendParams
from repopulse.session import as_date

ALERT_COLUMNS = schemas.names(schemas.ALERTS)


def run_time(now: dt.datetime | None) -> Column:
    """``now`` as a timestamp literal; the current instant when not given."""
    if now is None:
        return F.current_timestamp()
    if now.tzinfo is None:
        raise ValueError("now must be timezone-aware")
    return F.lit(now)


def _on_day(df: DataFrame, day: dt.date | str | None) -> DataFrame:
    if day is None:
        return df
    return df.where(F.col("event_date") == F.lit(as_date(day)))


def repo_alert_candidates(
    enriched: DataFrame,
    day: dt.date | str | None,
    z_low: float = 3.0,
    growth_low: float = 3.0,
) -> DataFrame:
    """Enriched rows of ``day`` (every day if None) reaching a low threshold."""
    hit = (F.col("z_events") >= F.lit(z_low)) | (
        F.col("growth_events_ratio") >= F.lit(growth_low)
    )
    return _on_day(enriched, day).where(hit)


def repo_severity(candidates: DataFrame, params: TrendParams = TrendParams()) -> DataFrame:
    """Grade each candidate 'high', 'medium' or 'low'."""
    return candidates.select(
        "event_date",
        "repo_name",
        "z_events",
        "growth_events_ratio",
        grade_repo(
            F.col("z_events"), F.col("growth_events_ratio"),
            params.repo_high, params.repo_medium,
        ).alias("severity"),
    )


def language_severity(languages: DataFrame, params: TrendParams = TrendParams()) -> DataFrame:
    """Grade every language-day by its mean score."""
    return languages.select(
        "event_date",
        "primary_language",
        "avg_trend_score",
        grade_language(
            F.col("avg_trend_score"), params.language_high, params.language_medium
        ).alias("severity"),
    )


def _repo_rows(ranked: DataFrame, params: TrendParams, now: Column) -> DataFrame:
    return ranked.select(
        "event_date",
        F.lit("repo").alias("alert_type"),
        F.col("repo_name").alias("entity"),
        grade_repo(
            F.col("z_events"), F.col("growth_events_ratio"),
            params.repo_high, params.repo_medium,
        ).alias("severity"),
        "trend_score",
        "z_events",
        "growth_events_ratio",
        "events_today",
        "actors_today",
        "stars_today",
        "primary_language",
        now.alias("created_at"),
    )


def _language_rows(ranked: DataFrame, params: TrendParams, now: Column) -> DataFrame:
    return ranked.select(
        "event_date",
        F.lit("language").alias("alert_type"),
        F.col("primary_language").alias("entity"),
        grade_language(
            F.col("avg_trend_score"), params.language_high, params.language_medium
        ).alias("severity"),
        F.col("avg_trend_score").alias("trend_score"),
        F.lit(None).cast("double").alias("z_events"),
        F.lit(None).cast("double").alias("growth_events_ratio"),
        F.col("events_today_total").alias("events_today"),
        F.col("actors_today_total").alias("actors_today"),
        F.col("stars_today_total").alias("stars_today"),
        "primary_language",
        now.alias("created_at"),
    )


def _repo_order() -> tuple[Column, Column]:
    return rank_score(F.col("trend_score")).desc(), F.col("repo_name").asc()


def _language_order() -> tuple[Column, Column]:
    return rank_score(F.col("total_trend_score")).desc(), F.col("primary_language").asc()


def repo_alerts(
    enriched: DataFrame,
    day: dt.date | str,
    params: TrendParams = TrendParams(),
    now: dt.datetime | None = None,
) -> DataFrame:
    """The day's top ``max_repo_alerts`` candidates by score, graded."""
    candidates = repo_alert_candidates(enriched, day, params.z_low, params.growth_low)
    ranked = candidates.orderBy(*_repo_order()).limit(params.max_repo_alerts)
    return _repo_rows(ranked, params, run_time(now))


def language_alerts(
    languages: DataFrame,
    day: dt.date | str,
    params: TrendParams = TrendParams(),
    now: dt.datetime | None = None,
) -> DataFrame:
    """The day's top ``max_language_alerts`` languages by total score, graded by mean."""
    rows = _on_day(languages, day).where(F.col("primary_language").isNotNull())
    ranked = rows.orderBy(*_language_order()).limit(params.max_language_alerts)
    return _language_rows(ranked, params, run_time(now))


def alerts_daily(repo: DataFrame, language: DataFrame) -> DataFrame:
    """Repository alerts followed by language alerts, matched by column name."""
    return repo.select(*ALERT_COLUMNS).unionByName(language.select(*ALERT_COLUMNS))


def day_alerts(
    enriched: DataFrame,
    languages: DataFrame,
    day: dt.date | str,
    params: TrendParams = TrendParams(),
    now: dt.datetime | None = None,
) -> DataFrame:
    """All alerts of one day: :func:`repo_alerts` then :func:`language_alerts`."""
    return alerts_daily(
        repo_alerts(enriched, day, params, now), language_alerts(languages, day, params, now)
    )


def _capped_per_day(df: DataFrame, order: tuple, cap: int) -> DataFrame:
    w = Window.partitionBy("event_date").orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= cap)


def alerts_all_days(
    enriched: DataFrame,
    languages: DataFrame,
    params: TrendParams = TrendParams(),
    now: dt.datetime | None = None,
    days: list[dt.date | str] | None = None,
) -> DataFrame:
    """The alerts of every day (or of ``days``) at once, each day capped on its own."""
    stamp = run_time(now)
    if days is not None:
        wanted = sorted({as_date(d) for d in days})
        enriched = enriched.where(F.col("event_date").isin(wanted))
        languages = languages.where(F.col("event_date").isin(wanted))
    candidates = repo_alert_candidates(enriched, None, params.z_low, params.growth_low)
    repo = _repo_rows(_capped_per_day(candidates, _repo_order(), params.max_repo_alerts), params, stamp)
    langs = languages.where(F.col("primary_language").isNotNull())
    lang = _language_rows(
        _capped_per_day(langs, _language_order(), params.max_language_alerts), params, stamp
    )
    return alerts_daily(repo, lang)
