"""Scans of the raw event archive and the metadata snapshots.

The archive is a Parquet dataset of delivered event records with a ``shard``
column naming the UTC day file that delivered each row. Whether it is stored
as one dataset or partitioned into ``shard=YYYYMMDD`` folders, a filter on
``shard`` reaches the scan: as partition pruning in the second case, as a
pushed Parquet filter with row-group skipping in the first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse import schemas
from repopulse.session import as_date, shard_name


def read_archive(
    spark: SparkSession, path: str, fmt: str = "parquet", payload: T.DataType = T.StringType()
) -> DataFrame:
    """All delivered event records, with the declared archive schema.

    ``payload`` is the type of the payload column, where it is a record and not text.
    """
    fields = [T.StructField(f.name, payload) if f.name == "payload" else f for f in schemas.ARCHIVE_EVENT.fields]
    df = spark.read.format(fmt).schema(T.StructType(fields)).load(path)
    return df.select(*schemas.names(schemas.ARCHIVE_EVENT))


def scan_day_shard(archive: DataFrame, day: dt.date | str) -> DataFrame:
    """Every record delivered by the shard of ``day``, whatever its timestamp."""
    return archive.where(F.col("shard") == F.lit(shard_name(as_date(day))))


def shard_days(archive: DataFrame) -> DataFrame:
    """One row per shard: ``shard`` and its day as ``event_date``."""
    return (
        archive.select("shard")
        .distinct()
        .select("shard", F.to_date("shard", "yyyyMMdd").alias("event_date"))
    )


def read_languages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Per-repository language arrays, with the declared schema."""
    df = spark.read.format(fmt).schema(schemas.REPO_LANGUAGES).load(path)
    return df.select(*schemas.names(schemas.REPO_LANGUAGES))


def read_licenses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Per-repository license keys, with the declared schema."""
    df = spark.read.format(fmt).schema(schemas.REPO_LICENSES).load(path)
    return df.select(*schemas.names(schemas.REPO_LICENSES))


def scan_repo_metadata(languages: DataFrame, licenses: DataFrame) -> DataFrame:
    """Both snapshots in one frame, tagged by ``source``; rows unchanged."""
    lang = languages.select(
        F.lit("languages").alias("source"),
        "repo_name",
        "language",
        F.lit(None).cast("string").alias("license"),
    )
    lic = licenses.select(
        F.lit("licenses").alias("source"),
        "repo_name",
        F.lit(None).cast(schemas.LANGUAGE_ARRAY).alias("language"),
        "license",
    )
    return lang.unionByName(lic)
