"""The daily summary row: counts, top lists and a sentence.

Every part of a summary is an aggregate of one day. The inputs are tagged,
unioned and grouped by day in a single aggregation, with one marker row per
requested day so that a day without scored rows still gets its row. The
top lists are per-day top-k selections (``WindowGroupLimit``), so each day
contributes at most ``k`` candidates per list to the aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import count_when, rank_score
from repopulse.operators.alerts import run_time
from repopulse.params import TrendParams
from repopulse.session import as_date


def _days(days: Iterable[dt.date | str]) -> list[dt.date]:
    return sorted({as_date(d) for d in days})


def _tag(df: DataFrame, kind: str, name=None, alert_type=None, rank=None) -> DataFrame:
    null_s = F.lit(None).cast("string")
    return df.select(
        "event_date",
        F.lit(kind).alias("kind"),
        (name if name is not None else null_s).alias("name"),
        (alert_type if alert_type is not None else null_s).alias("alert_type"),
        (rank if rank is not None else F.lit(None).cast("int")).alias("rank"),
    )


def _top_per_day(df: DataFrame, score: str, name: str, k: int, kind: str) -> DataFrame:
    w = Window.partitionBy("event_date").orderBy(
        rank_score(F.col(score)).desc(), F.col(name).asc()
    )
    best = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    return _tag(best, kind, name=F.col(name), rank=F.col("_rank"))


def _listed(kind: str) -> Column:
    picked = F.when(F.col("kind") == kind, F.struct("rank", "name"))
    return F.transform(F.array_sort(F.collect_list(picked)), lambda e: e["name"])


def _counts() -> list[Column]:
    scored = F.when(F.col("kind") == "scored", F.col("name"))
    alert = F.col("kind") == "alert"
    return [
        F.count_distinct(scored).alias("repo_count"),
        count_when(alert & (F.col("alert_type") == "repo")).alias("repo_alerts"),
        count_when(alert & (F.col("alert_type") == "language")).alias("language_alerts"),
    ]


def _summary_rows(
    days: list[dt.date],
    enriched: DataFrame | None,
    languages: DataFrame | None,
    alerts: DataFrame | None,
    k: int,
    scored: bool = True,
) -> DataFrame:
    spark = next(df for df in (enriched, languages, alerts) if df is not None).sparkSession
    on_days = F.col("event_date").isin(days)
    marks = spark.createDataFrame([(d,) for d in days], "event_date date")
    parts = [_tag(marks, "day")]
    if enriched is not None:
        e = enriched.where(on_days)
        if scored:
            parts.append(_tag(e, "scored", name=F.col("repo_name")))
        if k:
            parts.append(_top_per_day(e, "trend_score", "repo_name", k, "top_repo"))
    if languages is not None and k:
        lang = languages.where(on_days)
        parts.append(_top_per_day(lang, "total_trend_score", "primary_language", k, "top_language"))
    if alerts is not None:
        parts.append(_tag(alerts.where(on_days), "alert", alert_type=F.col("alert_type")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def summary_top_lists(
    enriched: DataFrame, languages: DataFrame, day: dt.date | str, k: int = 5
) -> DataFrame:
    """The day's ``k`` top repositories by score and languages by total score."""
    rows = _summary_rows(_days([day]), enriched, languages, None, k, scored=False)
    return rows.groupBy("event_date").agg(
        _listed("top_repo").alias("top_repos"),
        _listed("top_language").alias("top_languages"),
    )


def summary_counts(enriched: DataFrame, alerts: DataFrame, day: dt.date | str) -> DataFrame:
    """The day's distinct scored repositories and published alerts per type."""
    rows = _summary_rows(_days([day]), enriched, None, alerts, 0)
    return rows.groupBy("event_date").agg(*_counts())


def daily_summaries(
    enriched: DataFrame,
    languages: DataFrame,
    alerts: DataFrame,
    days: Iterable[dt.date | str],
    params: TrendParams = TrendParams(),
    now: dt.datetime | None = None,
) -> DataFrame:
    """One summary row per requested day, from one aggregation."""
    rows = _summary_rows(_days(days), enriched, languages, alerts, params.top_k)
    agg = rows.groupBy("event_date").agg(
        *_counts(),
        _listed("top_repo").alias("top_repos"),
        _listed("top_language").alias("top_languages"),
    )
    text = F.concat(
        F.lit(f"{params.title} for "),
        F.col("event_date").cast("string"),
        F.lit(": Trending repos analyzed: "),
        F.col("repo_count").cast("string"),
        F.lit(". Repo alerts: "),
        F.col("repo_alerts").cast("string"),
        F.lit(". Language alerts: "),
        F.col("language_alerts").cast("string"),
        F.lit("."),
    )
    return agg.select(
        "event_date",
        text.alias("summary_text"),
        "top_repos",
        "top_languages",
        run_time(now).alias("created_at"),
    )


def daily_summary(
    enriched: DataFrame,
    languages: DataFrame,
    alerts: DataFrame,
    day: dt.date | str,
    params: TrendParams = TrendParams(),
    now: dt.datetime | None = None,
) -> DataFrame:
    """The summary row of one day; see :func:`daily_summaries`."""
    return daily_summaries(enriched, languages, alerts, [day], params, now)
