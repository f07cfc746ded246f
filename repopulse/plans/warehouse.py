"""The pipeline's tables: day-partitioned Parquet folders under one root.

Three layers, as folders: ``raw`` (the extracted events), ``staging`` (staged
events, daily activity and the repository dimension) and ``mart`` (scores,
enriched scores, language rollups, alerts and summaries). Every table but the
dimension is partitioned by ``event_date``, so a one-day read lists a single
folder, and files are sorted by the table's clustering columns so Parquet
min/max statistics skip row groups on lookups.

Writes select columns by name, never by position, and reads apply the
declared schema, so the partition column's place in the files never matters.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse import schemas
from repopulse.session import as_date, materialized


@dataclass(frozen=True)
class Table:
    """Where a table lives, its schema, partition column and clustering."""

    folder: str
    schema: T.StructType
    partition: str | None
    cluster_by: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return schemas.names(self.schema)

    @property
    def data_schema(self) -> T.StructType:
        return T.StructType([f for f in self.schema.fields if f.name != self.partition])


DAY = "event_date"

TABLES: dict[str, Table] = {
    "events": Table("raw/events", schemas.RAW_EVENTS, DAY, ("repo_name",)),
    "stg_github_events": Table("staging/stg_github_events", schemas.STAGED_EVENTS, DAY, ("repo_name",)),
    "daily_repo_activity": Table("staging/daily_repo_activity", schemas.DAILY_ACTIVITY, DAY, ("repo_name",)),
    "alert_activity": Table("staging/alert_activity", schemas.DAILY_ACTIVITY, DAY, ("repo_name",)),
    "daily_repo_people": Table("staging/daily_repo_people", schemas.DAILY_PEOPLE, DAY, ("repo_name",)),
    "repo_weeks": Table("staging/repo_weeks", schemas.REPO_WEEKS, None, ("repo_name",)),
    "repo_dim": Table("staging/repo_dim", schemas.REPO_DIM, None, ("repo_name",)),
    "trending_repos_daily": Table("mart/trending_repos_daily", schemas.TRENDING_REPOS, DAY, ("repo_name",)),
    "trending_repos_enriched": Table(
        "mart/trending_repos_enriched", schemas.ENRICHED_REPOS, DAY, ("primary_language", "repo_name")
    ),
    "trending_languages_daily": Table(
        "mart/trending_languages_daily", schemas.LANGUAGE_DAYS, DAY, ("primary_language",)
    ),
    "alerts_daily": Table(
        "mart/alerts_daily", schemas.ALERTS, DAY, ("alert_type", "severity", "entity")
    ),
    "daily_summary": Table("mart/daily_summary", schemas.DAILY_SUMMARY, DAY, ()),
    "clean_events": Table("staging/clean_events", schemas.CLEAN_EVENTS, DAY, ("repo_name",)),
    "quarantined_events": Table("staging/quarantined_events", schemas.QUARANTINED_EVENTS, None, ("shard",)),
}


class Warehouse:
    """Reads and writes the pipeline's tables under ``root``.

    ``root`` must be a folder every executor can reach (HDFS, an object
    store or a shared mount).
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, Table] = TABLES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables

    def path(self, name: str) -> str:
        return f"{self.root}/{self.tables[name].folder}"

    def _writer(self, name: str, df: DataFrame):
        table = self.tables[name]
        writer = df.write.format("parquet")
        if table.partition:
            writer = writer.partitionBy(table.partition)
        return writer

    def _ordered(self, name: str, df: DataFrame) -> DataFrame:
        table = self.tables[name]
        df = df.select(*table.columns)
        keys = ([table.partition] if table.partition else []) + list(table.cluster_by)
        return df.sortWithinPartitions(*keys) if keys else df

    def _laid_out(self, name: str, df: DataFrame, layout: str | None) -> DataFrame:
        """``df`` dealt to the writing tasks by ``layout``; see :meth:`replace`."""
        table = self.tables[name]
        if layout not in (None, "range", "by_day"):
            raise ValueError(f"unknown layout {layout!r}")
        if layout == "range" and table.partition:
            return df.repartitionByRange(table.partition, *table.cluster_by)
        if layout == "by_day" and table.partition:
            return df.hint("rebalance", table.partition)
        return df

    def create(self, names: Iterable[str] | None = None) -> "Warehouse":
        """Create every table that does not exist yet, empty; others are kept."""
        for name in names or self.tables:
            empty = self.spark.createDataFrame([], self.tables[name].schema)
            self._writer(name, empty).mode("ignore").save(self.path(name))
        return self

    def read(self, name: str) -> DataFrame:
        """The table with its declared schema and column order; empty if never written."""
        table = self.tables[name]
        try:
            df = self.spark.read.schema(table.schema).parquet(self.path(name))
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            df = self.spark.createDataFrame([], table.schema)
        return df.select(*table.columns)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows; nothing already in the table is removed or merged."""
        self._writer(name, self._ordered(name, df)).mode("append").save(self.path(name))

    def append_batch(self, name: str, df: DataFrame, batch: str) -> None:
        """Add the rows of one streamed batch; the same batch written again replaces its own rows only.

        Each day's rows go into a folder named after the batch inside the day's
        folder, so they are read with the day and go when the day is replaced.
        """
        partition = self.tables[name].partition
        rows = self._ordered(name, df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for day in sorted(r[0] for r in rows.select(partition).distinct().collect()):
                folder = f"{self.path(name)}/{partition}={day.isoformat()}/batch-{batch}"
                own = rows.where(F.col(partition) == F.lit(day)).drop(partition)
                own.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
        finally:
            rows.unpersist()

    def replace(self, name: str, df: DataFrame, layout: str | None = None) -> None:
        """Replace the whole table with ``df``; if computing it fails, the table stays as it was.

        ``layout`` decides how rows reach the writing tasks:

        * ``None``: no shuffle; each task writes its own rows, sorted. Right
          for input already laid out by day, such as a scan of the raw table.
        * ``"range"``: range-partitioned by day and clustering columns, so
          each day gets a few large sorted files. For big aggregated tables.
        * ``"by_day"``: rows of a day together, in few files. For tables that
          hold few rows per day (scores, rollups, alerts). A day too large for
          one task is split over several.
        """
        table = self.tables[name]
        df = self._laid_out(name, df, layout)
        if not table.partition:
            # An overwrite clears the folder before it runs its plan, so the plan runs first.
            self._writer(name, self._ordered(name, materialized(df))).mode("overwrite").save(self.path(name))
            return
        before = self._files(name)
        writer = self._writer(name, self._ordered(name, df))
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(self.path(name))
        kept = before & self._files(name) if before else set()
        # Files still there belong to days that the new rows do not have.
        for day in set(re.findall(rf"/{table.partition}=(\d+-\d+-\d+)/", "\n".join(kept))):
            self._clear_day(name, dt.date.fromisoformat(day))

    def _files(self, name: str) -> set[str]:
        return set(self.read(name).inputFiles())

    def replace_days(
        self,
        name: str,
        df: DataFrame,
        days: Iterable[dt.date | str],
        cache: bool = True,
        every_day_present: bool = False,
    ) -> None:
        """Replace the given days with the rows ``df`` has for them.

        Days with rows are written by a dynamic partition overwrite: Spark
        writes them into a staging folder and swaps each day's folder in at
        job commit, so readers never see a mix of old and new files. Days
        without rows are cleared. Every other day stays as it was.

        Finding which days have rows is one extra pass; with ``cache`` the
        rows are kept (memory, then local disk) between that pass and the
        write, so their plan runs once. Callers whose rows are cheap to
        rescan, such as a shard extract, pass ``cache=False``; callers whose
        rows cover every day by construction, such as summaries, pass
        ``every_day_present=True`` and skip the pass.
        """
        table = self.tables[name]
        wanted = sorted({as_date(d) for d in days})
        if not wanted:
            return
        rows = df.where(F.col(table.partition).isin(wanted))
        if every_day_present:
            writer = self._writer(name, self._ordered(name, rows))
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(self.path(name))
            return
        if cache:
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            present = {r[0] for r in rows.select(table.partition).distinct().collect()}
            if present:
                writer = self._writer(name, self._ordered(name, rows))
                writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(self.path(name))
        finally:
            if cache:
                rows.unpersist()
        for day in wanted:
            if day not in present:
                self._clear_day(name, day)

    def replace_day(self, name: str, df: DataFrame, day: dt.date | str, cache: bool = True) -> None:
        """Replace one day; see :meth:`replace_days`."""
        self.replace_days(name, df, [day], cache)

    def _clear_day(self, name: str, day: dt.date) -> None:
        table = self.tables[name]
        empty = self.spark.createDataFrame([], table.data_schema)
        folder = f"{self.path(name)}/{table.partition}={day.isoformat()}"
        empty.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
