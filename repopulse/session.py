"""Session helpers: UTC time, dates and the shared scratch folder."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; days and timestamps are UTC throughout."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def as_date(day: dt.date | str) -> dt.date:
    """A day as ``datetime.date``; text must be exactly ``YYYY-MM-DD``."""
    if isinstance(day, dt.datetime):
        raise TypeError("expected a date, not a datetime")
    if isinstance(day, dt.date):
        return day
    if isinstance(day, str) and len(day) == 10:
        return dt.date.fromisoformat(day)
    raise ValueError(f"not a YYYY-MM-DD day: {day!r}")


def day_start(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day``, as an aware datetime."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def day_close(day: dt.date) -> dt.datetime:
    """Midnight UTC after ``day``: the logical run time of a day's publication."""
    return day_start(day + dt.timedelta(days=1))


def shard_name(day: dt.date) -> str:
    """Name of a day's shard, ``YYYYMMDD``."""
    return day.strftime("%Y%m%d")


def _checkpoint_base(spark: SparkSession) -> str:
    """The shared folder: the session's setting, or a temporary folder in a local session."""
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not base:
            if not context.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder")
            base = tempfile.mkdtemp(prefix="repopulse-")
        context.setCheckpointDir(base)
    return base or context.getCheckpointDir()


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the checkpoint dir, lineage cut.

    For results that several branches of a plan read: without it each
    branch would recompute the whole chain from the source scan.
    """
    _checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder for one run's tables, inside the session's checkpoint dir.

    The checkpoint dir is the cluster's shared folder. When it is unset, which
    only happens in local sessions such as tests, a new local temporary folder
    is made and used as the checkpoint dir.
    """
    base = _checkpoint_base(spark)
    return f"{base.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
