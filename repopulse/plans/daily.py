"""The daily pipeline: ingest, rebuild, publish, and their multi-day forms.

Each step reads back the tables the previous step wrote, so every stage
starts from a materialized table and no plan drags the whole lineage of the
run behind it. Steps run in order and stop at the first failure; each one
replaces what it writes, so rerunning a day after a failure or a stop
leaves the tables as one clean run would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.operators.activity import active_repos, daily_repo_activity
from repopulse.operators.alerts import alerts_all_days
from repopulse.operators.dimensions import repo_dim
from repopulse.operators.enrichment import trending_repos_enriched
from repopulse.operators.ingest import extract_day, extract_days, stage_events
from repopulse.operators.rollups import trending_languages_daily
from repopulse.operators.scoring import score_one_day, trending_repos_daily
from repopulse.operators.summary import daily_summaries
from repopulse.params import TrendParams
from repopulse.plans.warehouse import Warehouse
from repopulse.session import UTC, as_date, shard_name


def yesterday_utc() -> dt.date:
    """The default day of a daily run."""
    return dt.datetime.now(UTC).date() - dt.timedelta(days=1)


def _now(now: dt.datetime | None) -> dt.datetime:
    return now if now is not None else dt.datetime.now(UTC)


def _on(df: DataFrame, day: dt.date) -> DataFrame:
    return df.where(F.col("event_date") == F.lit(day))


def day_range(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    """Every day from ``first`` to ``last``, inclusive."""
    first, last = as_date(first), as_date(last)
    if last < first:
        raise ValueError("last day is before first day")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def ingest_day(wh: Warehouse, archive: DataFrame, day: dt.date | str) -> DataFrame:
    """Append ``extract_day(day)`` to the raw table; never removes rows."""
    day = as_date(day)
    wh.append("events", extract_day(archive, day))
    return _on(wh.read("events"), day)


def replace_raw_days(wh: Warehouse, archive: DataFrame, days: Iterable[dt.date | str]) -> None:
    """Replace the raw partitions of ``days`` with their shards' extracts.

    Only those shards are scanned: the shard filter reaches the source scan.
    """
    wanted = sorted({as_date(d) for d in days})
    shards = archive.where(F.col("shard").isin([shard_name(d) for d in wanted]))
    wh.replace_days("events", extract_days(shards), wanted, cache=False)


def rebuild_marts(
    wh: Warehouse, languages: DataFrame, licenses: DataFrame, params: TrendParams = TrendParams()
) -> DataFrame:
    """Rebuild all six derived tables from the whole raw table.

    Staged events are written without a shuffle (the raw table is already
    laid out by day); daily activity is range-partitioned by day and name so
    each day gets a few large sorted files; the scored, enriched and
    language tables, a few rows per day, get one file per day.
    """
    wh.replace("stg_github_events", stage_events(wh.read("events")))
    wh.replace("daily_repo_activity", daily_repo_activity(wh.read("stg_github_events")), layout="range")
    activity = wh.read("daily_repo_activity")
    wh.replace("repo_dim", repo_dim(active_repos(activity), languages, licenses))
    wh.replace(
        "trending_repos_daily",
        trending_repos_daily(activity, params.lookback_days, params.min_events, params.weights),
        layout="by_day",
    )
    enriched = trending_repos_enriched(wh.read("trending_repos_daily"), wh.read("repo_dim"))
    wh.replace("trending_repos_enriched", enriched, layout="by_day")
    languages_daily = trending_languages_daily(wh.read("trending_repos_enriched"), params.top_k)
    wh.replace("trending_languages_daily", languages_daily, layout="by_day")
    return wh.read("trending_repos_enriched")


def publish_days(
    wh: Warehouse,
    days: Iterable[dt.date | str],
    params: TrendParams = TrendParams(),
    now: dt.datetime | None = None,
) -> DataFrame:
    """Replace the alerts, then the summaries, of ``days``; one job each.

    Alerts are written first and the summaries count the alerts just
    written. Every row of one run carries the same ``now``.
    """
    wanted = sorted({as_date(d) for d in days})
    now = _now(now)
    enriched = wh.read("trending_repos_enriched")
    languages = wh.read("trending_languages_daily")
    wh.replace_days("alerts_daily", alerts_all_days(enriched, languages, params, now, wanted), wanted)
    alerts = wh.read("alerts_daily")
    summaries = daily_summaries(enriched, languages, alerts, wanted, params, now)
    wh.replace_days("daily_summary", summaries, wanted, cache=False, every_day_present=True)
    return wh.read("alerts_daily").where(F.col("event_date").isin(wanted))


def publish_day(
    wh: Warehouse, day: dt.date | str, params: TrendParams = TrendParams(), now: dt.datetime | None = None
) -> DataFrame:
    """Publish one day's alerts and summary; safe to repeat."""
    return publish_days(wh, [day], params, now)


def run_day(
    wh: Warehouse,
    archive: DataFrame,
    languages: DataFrame,
    licenses: DataFrame,
    day: dt.date | str | None = None,
    params: TrendParams = TrendParams(),
    now: dt.datetime | None = None,
) -> DataFrame:
    """Daily entry point: replace the day's raw rows, rebuild, publish.

    The raw day is replaced rather than appended, so a rerun never doubles it.
    """
    day = as_date(day) if day is not None else yesterday_utc()
    replace_raw_days(wh, archive, [day])
    rebuild_marts(wh, languages, licenses, params)
    publish_days(wh, [day], params, now)
    return _on(wh.read("daily_summary"), day)


def backfill_days(
    wh: Warehouse,
    archive: DataFrame,
    languages: DataFrame,
    licenses: DataFrame,
    first: dt.date | str,
    last: dt.date | str,
    params: TrendParams = TrendParams(),
    now: dt.datetime | None = None,
) -> DataFrame:
    """Ingest and publish a range of days: one raw write, one rebuild, one publish."""
    days = day_range(first, last)
    replace_raw_days(wh, archive, days)
    rebuild_marts(wh, languages, licenses, params)
    publish_days(wh, days, params, now)
    return wh.read("daily_summary").where(F.col("event_date").isin(days))


def affected_days(archive: DataFrame, day: dt.date | str, lookback_days: int) -> list[dt.date]:
    """Days from ``day`` to ``day + lookback_days`` that have a shard.

    A change to one day's activity changes the scores of exactly these days.
    The result holds at most ``lookback_days + 1`` dates.
    """
    candidates = day_range(day, as_date(day) + dt.timedelta(days=lookback_days))
    names = {shard_name(d): d for d in candidates}
    found = archive.where(F.col("shard").isin(list(names))).select("shard").distinct().collect()
    return sorted(names[r[0]] for r in found)


def republish_affected_days(
    wh: Warehouse,
    archive: DataFrame,
    languages: DataFrame,
    licenses: DataFrame,
    day: dt.date | str,
    params: TrendParams = TrendParams(),
    now: dt.datetime | None = None,
) -> DataFrame:
    """After re-ingesting a late shard, republish it and the days it changes."""
    day = as_date(day)
    replace_raw_days(wh, archive, [day])
    rebuild_marts(wh, languages, licenses, params)
    days = affected_days(archive, day, params.lookback_days)
    publish_days(wh, days, params, now)
    return wh.read("alerts_daily").where(F.col("event_date").isin(days))


def refresh_day_marts(
    wh: Warehouse,
    languages: DataFrame,
    licenses: DataFrame,
    day: dt.date | str,
    params: TrendParams = TrendParams(),
) -> DataFrame:
    """Update the derived tables for one new day without a full rebuild.

    Reads only the new day's raw rows and the ``lookback_days`` days of
    activity before it; adds dimension rows only for names first active on
    the day. Earlier days are untouched: a later day never changes an
    earlier score.
    """
    day = as_date(day)
    wh.replace_day("stg_github_events", stage_events(_on(wh.read("events"), day)), day, cache=False)
    staged = _on(wh.read("stg_github_events"), day)
    wh.replace_day("daily_repo_activity", daily_repo_activity(staged), day)
    activity = wh.read("daily_repo_activity")
    known = wh.read("repo_dim").select("repo_name")
    new_names = active_repos(_on(activity, day)).join(known, "repo_name", "left_anti")
    wh.append("repo_dim", repo_dim(new_names, languages, licenses))
    scored = score_one_day(activity, day, params.lookback_days, params.min_events, params.weights)
    wh.replace_day("trending_repos_daily", scored, day)
    enriched = trending_repos_enriched(_on(wh.read("trending_repos_daily"), day), wh.read("repo_dim"))
    wh.replace_day("trending_repos_enriched", enriched, day)
    languages_daily = trending_languages_daily(_on(wh.read("trending_repos_enriched"), day), params.top_k)
    wh.replace_day("trending_languages_daily", languages_daily, day)
    return _on(wh.read("trending_repos_enriched"), day)
