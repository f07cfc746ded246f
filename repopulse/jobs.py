"""Ready-to-run jobs: each takes a session and the folder holding the inputs.

``source_dir`` holds ``archive_events.parquet``, ``repo_languages.parquet``
and ``repo_licenses.parquet``. Jobs that need a day use the archive's latest
shard day unless given one, and jobs that stamp a run time use the close of
the archive's latest day (midnight UTC after it) unless given ``now``, which
keeps reruns reproducible. Jobs that write tables build them in a fresh
folder under the session's checkpoint dir (see
:func:`repopulse.session.scratch_root`) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import activity as act
from repopulse.operators import alert_reports as ar
from repopulse.operators import alerts as al
from repopulse.operators import audience as au
from repopulse.operators import dimensions as dim
from repopulse.operators import enrichment as enr
from repopulse.operators import forecasts as fc
from repopulse.operators import ingest as ing
from repopulse.operators import levels as lv
from repopulse.operators import quality as qa
from repopulse.operators import reads as rd
from repopulse.operators import related as rel
from repopulse.operators import repair as rp
from repopulse.operators import rollups as ro
from repopulse.operators import scoring as sc
from repopulse.operators import summary as su
from repopulse.operators import topics as tp
from repopulse import schemas
from repopulse.params import TrendParams
from repopulse.plans import daily
from repopulse.plans.catalog import CatalogWarehouse
from repopulse.plans.costs import MeasuredWarehouse, measured_run
from repopulse.plans.warehouse import Warehouse
from repopulse.session import as_date, day_close, materialized, scratch_root, use_utc
from repopulse.sources import archive as src

DEFAULT = TrendParams()


@dataclass
class Inputs:
    """The three source tables of a run."""

    archive: DataFrame
    languages: DataFrame
    licenses: DataFrame
    _latest: dt.date | None = None

    def latest_day(self) -> dt.date:
        """The archive's latest shard day, computed once."""
        if self._latest is None:
            self._latest = latest_day(self.archive)
        return self._latest

    @property
    def raw(self) -> DataFrame:
        return ing.extract_days(self.archive)

    @property
    def staged(self) -> DataFrame:
        return ing.stage_events(self.raw)

    @property
    def activity(self) -> DataFrame:
        return act.daily_repo_activity(self.staged)

    def repo_dim(self) -> DataFrame:
        activity = self.activity
        return dim.repo_dim(act.active_repos(activity), self.languages, self.licenses)

    def scored(self, params: TrendParams = DEFAULT) -> DataFrame:
        return sc.trending_repos_daily(
            self.activity, params.lookback_days, params.min_events, params.weights
        )

    def enriched(self, params: TrendParams = DEFAULT) -> DataFrame:
        return enr.enrich_with_metadata(self.scored(params), self.languages, self.licenses)

    def window(self, day: dt.date, params: TrendParams = DEFAULT) -> "Inputs":
        """The inputs restricted to the shards a day's scores depend on.

        A day's scored, enriched and language rows depend only on the
        activity of its ``lookback_days`` trailing days, and every event is
        taken from its own day's shard, so the shard filter reaches the scan
        and nothing older is read.
        """
        first, last = sc.window_days(day, params.lookback_days)
        shards = F.col("shard").between(first.strftime("%Y%m%d"), last.strftime("%Y%m%d"))
        return Inputs(self.archive.where(shards), self.languages, self.licenses)

    def day_marts(self, day: dt.date, params: TrendParams = DEFAULT) -> tuple[DataFrame, DataFrame]:
        """Enriched and language rows of one day, from the day's window alone.

        The enriched rows are materialized once, since the language rollup
        and the readers each take a branch of them.
        """
        w = self.window(day, params)
        scored = sc.score_one_day(
            w.activity, day, params.lookback_days, params.min_events, params.weights
        )
        enriched = materialized(enr.enrich_with_metadata(scored, self.languages, self.licenses))
        return enriched, ro.trending_languages_daily(enriched, params.top_k)


def inputs(spark: SparkSession, source_dir: str) -> Inputs:
    """Read the three source tables of ``source_dir``."""
    use_utc(spark)
    root = source_dir.rstrip("/")
    return Inputs(
        src.read_archive(spark, f"{root}/archive_events.parquet"),
        src.read_languages(spark, f"{root}/repo_languages.parquet"),
        src.read_licenses(spark, f"{root}/repo_licenses.parquet"),
    )


def latest_day(archive: DataFrame) -> dt.date:
    """The archive's latest shard day (a one-value aggregate)."""
    shard = archive.agg(F.max("shard")).collect()[0][0]
    if shard is None:
        raise ValueError("the archive has no shards")
    return dt.datetime.strptime(shard, "%Y%m%d").date()


def _day(i: Inputs, day) -> dt.date:
    return as_date(day) if day is not None else i.latest_day()


def _now(i: Inputs, now) -> dt.datetime:
    return now if now is not None else day_close(i.latest_day())


def new_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse in a fresh folder under the checkpoint dir; tables read as empty."""
    return Warehouse(spark, scratch_root(spark))


def built_warehouse(spark: SparkSession, i: Inputs, params: TrendParams = DEFAULT) -> Warehouse:
    """A warehouse holding every shard's extract and all derived tables."""
    wh = new_warehouse(spark)
    wh.replace("events", i.raw)
    daily.rebuild_marts(wh, i.languages, i.licenses, params)
    return wh


# Ingest and staging -------------------------------------------------------


def scan_day_shard(spark, source_dir, day=None):
    """Every record of one day's shard, with the declared schema."""
    i = inputs(spark, source_dir)
    return src.scan_day_shard(i.archive, _day(i, day))


def extract_day(spark, source_dir, day=None):
    """Raw event rows of one day."""
    i = inputs(spark, source_dir)
    return ing.extract_day(i.archive, _day(i, day))


def stage_events(spark, source_dir):
    """Staged events over the whole history."""
    return inputs(spark, source_dir).staged


def append_events(spark, source_dir, day=None):
    """Append one day's extract twice to an empty raw table; read it back."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    wh = new_warehouse(spark)
    for _ in range(2):
        wh.append("events", ing.extract_day(i.archive, day))
    return wh.read("events")


def ingest_day(spark, source_dir, day=None):
    """Ingest one day into an empty raw table; the appended rows read back."""
    i = inputs(spark, source_dir)
    return daily.ingest_day(new_warehouse(spark), i.archive, _day(i, day))


def event_type_counts(spark, source_dir, day=None):
    """Records per type in one day's shard, busiest first, at most 50."""
    i = inputs(spark, source_dir)
    return qa.event_type_counts(src.scan_day_shard(i.archive, _day(i, day)))


def sample_events(spark, source_dir, day=None):
    """Up to 50 records of one day's shard."""
    i = inputs(spark, source_dir)
    return qa.sample_events(src.scan_day_shard(i.archive, _day(i, day)))


def shard_quality_report(spark, source_dir):
    """Per-shard counts of what each ingest and staging rule removes."""
    return qa.shard_quality_report(inputs(spark, source_dir).archive)


def duplicate_events(spark, source_dir):
    """Event ids delivered more than once."""
    return qa.duplicate_events(inputs(spark, source_dir).archive)


def repo_renames(spark, source_dir):
    """Repository ids seen under more than one name."""
    return qa.repo_renames(inputs(spark, source_dir).archive)


def scan_repo_metadata(spark, source_dir):
    """Both metadata snapshots, tagged by source."""
    i = inputs(spark, source_dir)
    return src.scan_repo_metadata(i.languages, i.licenses)


# Activity and dimension ---------------------------------------------------


def daily_repo_activity(spark, source_dir):
    """Per-day, per-repository activity over the whole history."""
    return inputs(spark, source_dir).activity


def approx_daily_repo_activity(spark, source_dir):
    """Daily activity with an estimated distinct-actor count."""
    return act.approx_daily_repo_activity(inputs(spark, source_dir).staged)


def replace_table(spark, source_dir):
    """Write daily activity twice as a full replacement; read the table back."""
    i = inputs(spark, source_dir)
    wh = new_warehouse(spark)
    for _ in range(2):
        wh.replace("daily_repo_activity", i.activity, layout="range")
    return wh.read("daily_repo_activity")


def active_repos(spark, source_dir):
    """Every repository name that ever had activity."""
    return act.active_repos(inputs(spark, source_dir).activity)


def active_repo_languages(spark, source_dir):
    """Language rows of active repositories."""
    i = inputs(spark, source_dir)
    return dim.active_metadata(i.languages, act.active_repos(i.activity))


def active_repo_licenses(spark, source_dir):
    """License rows of active repositories."""
    i = inputs(spark, source_dir)
    return dim.active_metadata(i.licenses, act.active_repos(i.activity))


def primary_language(spark, source_dir):
    """Each language row's main language."""
    return dim.primary_language(inputs(spark, source_dir).languages)


def repo_dim(spark, source_dir):
    """Build the repository dimension table; read it back."""
    i = inputs(spark, source_dir)
    wh = new_warehouse(spark)
    wh.replace("repo_dim", i.repo_dim())
    return wh.read("repo_dim")


def metadata_duplicates(spark, source_dir):
    """Repository names with more than one metadata row."""
    i = inputs(spark, source_dir)
    return dim.metadata_duplicates(i.languages, i.licenses, act.active_repos(i.activity))


# Scoring ------------------------------------------------------------------


def trailing_history(spark, source_dir):
    """Prior days in each repository-day's trailing window."""
    return sc.trailing_history(inputs(spark, source_dir).activity, DEFAULT.lookback_days)


def trailing_baseline(spark, source_dir):
    """Trailing means and deviations of events, actors and stars."""
    return sc.trailing_baseline(inputs(spark, source_dir).activity, DEFAULT.lookback_days)


def growth_ratios(spark, source_dir):
    """Today's counts over the trailing deviations."""
    return sc.growth_ratios(trailing_baseline(spark, source_dir))


def z_scores(spark, source_dir):
    """Standard scores against the trailing window."""
    return sc.z_scores(trailing_baseline(spark, source_dir))


def trend_score(spark, source_dir):
    """Weighted score of every repository-day, before the activity floor."""
    return sc.trend_score(trailing_baseline(spark, source_dir), DEFAULT.weights)


def trending_repos_daily(spark, source_dir):
    """Build the scored table; read it back."""
    i = inputs(spark, source_dir)
    wh = new_warehouse(spark)
    wh.replace("trending_repos_daily", i.scored(), layout="by_day")
    return wh.read("trending_repos_daily")


def score_one_day(spark, source_dir, day=None):
    """Score one day from its window alone into the scored table; read that day."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    wh = new_warehouse(spark)
    activity = i.window(day).activity
    scored = sc.score_one_day(activity, day, DEFAULT.lookback_days, DEFAULT.min_events)
    wh.replace_day("trending_repos_daily", scored, day)
    return wh.read("trending_repos_daily").where(F.col("event_date") == F.lit(day))


def trending_repos_enriched(spark, source_dir):
    """Build the enriched table; read it back."""
    i = inputs(spark, source_dir)
    wh = new_warehouse(spark)
    wh.replace("trending_repos_enriched", i.enriched(), layout="by_day")
    return wh.read("trending_repos_enriched")


def trending_languages_daily(spark, source_dir):
    """Build the language-day table; read it back."""
    i = inputs(spark, source_dir)
    wh = new_warehouse(spark)
    enriched = materialized(i.enriched())
    wh.replace("trending_languages_daily", ro.trending_languages_daily(enriched), layout="by_day")
    return wh.read("trending_languages_daily")


def language_distinct_actors(spark, source_dir):
    """Distinct actors per day and primary language of the scored repositories."""
    i = inputs(spark, source_dir)
    return ro.language_distinct_actors(i.staged, i.enriched())


def language_top_repos(spark, source_dir):
    """The five best repositories of each day and language."""
    return ro.language_top_repos(inputs(spark, source_dir).enriched(), DEFAULT.top_k)


# Alerts -------------------------------------------------------------------


def repo_alert_candidates(spark, source_dir, day=None):
    """One day's enriched rows reaching a low alert threshold."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    enriched, _ = i.day_marts(day)
    return al.repo_alert_candidates(enriched, day, DEFAULT.z_low, DEFAULT.growth_low)


def repo_severity(spark, source_dir):
    """Severity of every repository alert candidate of every day."""
    i = inputs(spark, source_dir)
    return al.repo_severity(al.repo_alert_candidates(i.enriched(), None), DEFAULT)


def language_severity(spark, source_dir):
    """Severity of every language-day."""
    i = inputs(spark, source_dir)
    return al.language_severity(ro.trending_languages_daily(materialized(i.enriched())), DEFAULT)


def repo_alerts(spark, source_dir, day=None, now=None):
    """One day's capped repository alerts."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    enriched, _ = i.day_marts(day)
    return al.repo_alerts(enriched, day, DEFAULT, _now(i, now))


def language_alerts(spark, source_dir, day=None, now=None):
    """One day's capped language alerts."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    _, languages = i.day_marts(day)
    return al.language_alerts(languages, day, DEFAULT, _now(i, now))


def alerts_daily(spark, source_dir, day=None, now=None):
    """All alerts of one day."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    enriched, languages = i.day_marts(day)
    return al.day_alerts(enriched, languages, day, DEFAULT, _now(i, now))


def _all_alerts(spark, i: Inputs, now, wh: Warehouse | None = None) -> Warehouse:
    wh = wh or new_warehouse(spark)
    enriched = materialized(i.enriched())
    alerts = al.alerts_all_days(enriched, ro.trending_languages_daily(enriched), DEFAULT, now)
    wh.replace("alerts_daily", alerts, layout="by_day")
    return wh


def alerts_all_days(spark, source_dir, now=None):
    """Alerts of every day, capped per day, written to the alerts table; read back."""
    i = inputs(spark, source_dir)
    return _all_alerts(spark, i, _now(i, now)).read("alerts_daily")


def replace_day_partition(spark, source_dir, day=None, now=None):
    """Fill the alerts table with every day's alerts, then empty one day; read back.

    The table is in the session's catalog, so readers find the day as it was or empty.
    """
    i = inputs(spark, source_dir)
    day = _day(i, day)
    root = scratch_root(spark)
    wh = _all_alerts(spark, i, _now(i, now), CatalogWarehouse(spark, root, root.rpartition("/")[2].replace("-", "_")))
    wh.replace_day("alerts_daily", wh.read("alerts_daily").limit(0), day)
    return wh.read("alerts_daily")


def alert_episodes(spark, source_dir):
    """Alerts on consecutive days as one episode each."""
    return ar.alert_episodes(alerts_all_days(spark, source_dir))


def explain_repo_alerts(spark, source_dir):
    """Which event type, account and bots drove each repository alert."""
    return ar.explain_repo_alerts(alerts_all_days(spark, source_dir), inputs(spark, source_dir).staged, DEFAULT.lookback_days)


def related_repos(spark, source_dir):
    """The ten repositories that share most stargazers with each repository."""
    return rel.related_repos(inputs(spark, source_dir).staged)


def star_rings(spark, source_dir):
    """Groups of accounts that star the same repositories at nearly the same time."""
    return au.star_rings(inputs(spark, source_dir).staged)


def contribution_paths(spark, source_dir):
    """How many stargazers of each repository went on to fork it and to work on a pull request."""
    return au.contribution_paths(inputs(spark, source_dir).staged)


def level_shifts(spark, source_dir):
    """The days on which a repository's activity moved to a lasting new level."""
    return lv.level_shifts(inputs(spark, source_dir).activity)


def people_in_range(spark, source_dir):
    """Store each day's people per repository, then estimate those of every week and four weeks from the stored days."""
    wh = new_warehouse(spark)
    wh.replace("daily_repo_people", au.daily_people(inputs(spark, source_dir).staged), layout="range")
    return au.people_in_range(wh.read("daily_repo_people"))


def forecast_activity(spark, source_dir, until=None):
    """Forecast the week after ``until`` from what was learned up to it, next to what happened.

    By default ``until`` is seven days before the latest day with activity.
    What was learned is kept in the table ``repo_weeks``.
    """
    wh = new_warehouse(spark)
    wh.replace("daily_repo_activity", inputs(spark, source_dir).activity, layout="range")
    activity = wh.read("daily_repo_activity")
    if until is None:
        latest = activity.agg(F.max("event_date")).first()[0]
        if latest is None:
            raise ValueError("the archive has no activity")
        until = latest - dt.timedelta(days=7)
    wh.replace("repo_weeks", fc.learn_weeks(activity, as_date(until)))
    actual = activity.select("repo_name", "event_date", F.col("events_total").alias("events_actual"))
    forecast = fc.forecast_activity(wh.read("repo_weeks"))
    return forecast.join(actual, ["repo_name", "event_date"], "left").na.fill(0, ["events_actual"])


def rising_topics(spark, source_dir):
    """Each day's words that spread to unusually many repositories."""
    return tp.rising_topics(inputs(spark, source_dir).staged)


def compare_alert_thresholds(spark, source_dir):
    """How many repository alerts each day would have under other low thresholds."""
    return ar.compare_alert_thresholds(materialized(inputs(spark, source_dir).enriched()))


def repaired_warehouse(spark, i: Inputs) -> Warehouse:
    """A warehouse holding the repaired events and the records set aside."""
    wh = new_warehouse(spark)
    judged = materialized(rp.judge_records(i.archive))
    wh.replace("quarantined_events", judged.where("reason IS NOT NULL"))
    wh.replace("clean_events", rp.clean_events(judged), layout="by_day")
    return wh


def clean_event_history(spark, source_dir):
    """Each delivered event once, on the day it happened, under its repository's latest name."""
    return repaired_warehouse(spark, inputs(spark, source_dir)).read("clean_events")


def compare_clean_alerts(spark, source_dir):
    """Repository alerts as published and as they are on the repaired history."""
    i = inputs(spark, source_dir)
    activity = act.daily_repo_activity(repaired_warehouse(spark, i).read("clean_events"))
    scored = sc.trending_repos_daily(activity, DEFAULT.lookback_days, DEFAULT.min_events, DEFAULT.weights)
    enriched = materialized(enr.enrich_with_metadata(scored, i.languages, i.licenses))
    corrected = al.alerts_all_days(enriched, ro.trending_languages_daily(enriched), DEFAULT, _now(i, None))
    return ar.compare_repo_alerts(alerts_all_days(spark, source_dir), corrected)


# Summary and reads --------------------------------------------------------


def summary_top_lists(spark, source_dir, day=None):
    """One day's top repositories and languages."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    enriched, languages = i.day_marts(day)
    return su.summary_top_lists(enriched, languages, day, DEFAULT.top_k)


def day_warehouse(spark, i: Inputs, day: dt.date, params: TrendParams = DEFAULT) -> Warehouse:
    """A warehouse whose enriched and language tables hold one day's rows.

    Those rows equal the day's rows of a full rebuild, computed from the
    day's window alone; this is all that publishing the day reads.
    """
    wh = new_warehouse(spark)
    enriched, _ = i.day_marts(day, params)
    wh.replace_day("trending_repos_enriched", enriched, day, cache=False)
    written = wh.read("trending_repos_enriched").where(F.col("event_date") == F.lit(day))
    languages = ro.trending_languages_daily(written, params.top_k)
    wh.replace_day("trending_languages_daily", languages, day, cache=False)
    return wh


def _published(spark, i: Inputs, day, now) -> Warehouse:
    wh = day_warehouse(spark, i, day)
    daily.publish_day(wh, day, DEFAULT, now)
    return wh


def summary_counts(spark, source_dir, day=None, now=None):
    """One day's scored-repository and published-alert counts."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    wh = _published(spark, i, day, _now(i, now))
    return su.summary_counts(wh.read("trending_repos_enriched"), wh.read("alerts_daily"), day)


def daily_summary(spark, source_dir, day=None, now=None):
    """Publish one day and read its summary row back."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    wh = _published(spark, i, day, _now(i, now))
    return wh.read("daily_summary").where(F.col("event_date") == F.lit(day))


def publish_day(spark, source_dir, day=None, now=None):
    """Publish one day twice; that day's alerts read back."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    wh = day_warehouse(spark, i, day)
    daily.publish_day(wh, day, DEFAULT, _now(i, now))
    return daily.publish_day(wh, day, DEFAULT, _now(i, now))


def get_trending_repos(spark, source_dir, day=None, language=None, limit=50):
    """Serve one day's trending repositories."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    enriched, _ = i.day_marts(day)
    return rd.get_trending_repos(enriched, day, language, limit)


def get_trending_languages(spark, source_dir, day=None, limit=20):
    """Serve one day's languages."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    _, languages = i.day_marts(day)
    return rd.get_trending_languages(languages, day, limit)


def get_alerts(spark, source_dir, day=None, alert_type=None, severity=None, limit=100, now=None):
    """Serve one day's published alerts."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    wh = _published(spark, i, day, _now(i, now))
    return rd.get_alerts(wh.read("alerts_daily"), day, alert_type, severity, limit)


def get_summary(spark, source_dir, day=None, now=None):
    """Serve one day's published summary, or the placeholder row."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    wh = _published(spark, i, day, _now(i, now))
    return rd.get_summary(wh.read("daily_summary"), day.isoformat())


# Table pipelines ----------------------------------------------------------


def rebuild_marts(spark, source_dir):
    """Extract every shard, rebuild all derived tables; the enriched table read back."""
    return built_warehouse(spark, inputs(spark, source_dir)).read("trending_repos_enriched")


def _fill_other_days(wh: Warehouse, i: Inputs, day: dt.date) -> None:
    """Fill the raw table with every shard but that of ``day``."""
    wh.replace("events", ing.extract_days(i.archive.where(F.col("shard") != day.strftime("%Y%m%d"))))


def run_day(spark, source_dir, day=None, now=None):
    """Daily run of one day over a raw table holding every other shard."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    wh = new_warehouse(spark)
    _fill_other_days(wh, i, day)
    return daily.run_day(wh, i.archive, i.languages, i.licenses, day, DEFAULT, _now(i, now))


def daily_run_report(spark, source_dir, day=None, now=None):
    """The same daily run, measured: rows and stored bytes that each step read and wrote."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    wh = MeasuredWarehouse(spark, scratch_root(spark))
    _fill_other_days(wh, i, day)
    return measured_run(wh, i.archive, i.languages, i.licenses, day, DEFAULT, _now(i, now))


def backfill_days(spark, source_dir, first=None, last=None, now=None):
    """Ingest and publish a range of days over a raw table holding every other shard.

    By default the range is the archive's last seven days.
    """
    i = inputs(spark, source_dir)
    last = as_date(last) if last is not None else i.latest_day()
    first = as_date(first) if first is not None else last - dt.timedelta(days=6)
    wh = new_warehouse(spark)
    span = F.col("shard").between(first.strftime("%Y%m%d"), last.strftime("%Y%m%d"))
    wh.replace("events", ing.extract_days(i.archive.where(~span)))
    return daily.backfill_days(
        wh, i.archive, i.languages, i.licenses, first, last, DEFAULT, _now(i, now)
    )


def republish_affected_days(spark, source_dir, day=None, now=None):
    """Re-ingest one day and republish the days whose scores it changes.

    By default the day is ``lookback_days`` before the archive's latest day.
    """
    i = inputs(spark, source_dir)
    day = as_date(day) if day is not None else i.latest_day() - dt.timedelta(days=DEFAULT.lookback_days)
    wh = new_warehouse(spark)
    wh.replace("events", i.raw)
    return daily.republish_affected_days(
        wh, i.archive, i.languages, i.licenses, day, DEFAULT, _now(i, now)
    )


def refresh_day_marts(spark, source_dir, day=None):
    """Build the warehouse up to the day before, ingest the day, refresh it."""
    i = inputs(spark, source_dir)
    day = _day(i, day)
    wh = new_warehouse(spark)
    wh.replace("events", ing.extract_days(i.archive.where(F.col("shard") < day.strftime("%Y%m%d"))))
    daily.rebuild_marts(wh, i.languages, i.licenses, DEFAULT)
    daily.ingest_day(wh, i.archive, day)
    return daily.refresh_day_marts(wh, i.languages, i.licenses, day, DEFAULT)


# Streaming ----------------------------------------------------------------

def _stream_setup(spark, source_dir):
    from repopulse.streaming import StreamTables, read_archive_stream

    i = inputs(spark, source_dir)
    root = scratch_root(spark)
    # With the star the path may be a file or a folder of files.
    source_dir = source_dir.rstrip("/")
    records = read_archive_stream(spark, f"{source_dir}/archive_events.parquet*", base=source_dir)
    return i, records, StreamTables(root), Warehouse(spark, root)


def stream_ingest_events(spark, source_dir):
    """Stream the archive into the raw table until caught up; read it back."""
    from repopulse.streaming import stream_ingest_events as run

    _, records, tables, wh = _stream_setup(spark, source_dir)
    run(records, tables, wh).awaitTermination()
    return wh.read("events")


def stream_daily_activity(spark, source_dir):
    """Stream the archive into the activity table until caught up; read it back."""
    from repopulse.streaming import stream_daily_activity as run

    _, records, tables, wh = _stream_setup(spark, source_dir)
    run(records, tables, wh).awaitTermination()
    return wh.read("daily_repo_activity")


def stream_repo_alerts(spark, source_dir, now=None):
    """Stream the archive, publish each completed day's alerts, then the last day; read back."""
    from repopulse.streaming import publish_remaining
    from repopulse.streaming import stream_repo_alerts as run

    i, records, tables, wh = _stream_setup(spark, source_dir)
    stamp = _now(i, now)
    run(records, tables, wh, i.languages, i.licenses, DEFAULT, stamp).awaitTermination()
    publish_remaining(spark, tables, wh, i.languages, i.licenses, DEFAULT, stamp)
    return wh.read("alerts_daily")
