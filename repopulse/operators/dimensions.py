"""Repository dimension: primary language, language list and license."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import primary_language_of


def active_metadata(metadata: DataFrame, active: DataFrame) -> DataFrame:
    """Metadata rows whose ``repo_name`` is an active repository (semi join)."""
    return metadata.join(active.select("repo_name"), "repo_name", "left_semi")


def primary_language(languages: DataFrame) -> DataFrame:
    """Each language row's main language: the element with the most bytes."""
    return languages.select(
        "repo_name", primary_language_of(F.col("language")).alias("primary_language")
    )


def repo_dim(active: DataFrame, languages: DataFrame, licenses: DataFrame) -> DataFrame:
    """Every active repository with each matching language and license row.

    Metadata is not deduplicated: a name with ``a`` language rows and ``b``
    license rows yields ``max(a,1) * max(b,1)`` rows. Both joins are on
    ``repo_name``; the distinct active names come out of their aggregation
    already hash-partitioned by name, so only the metadata sides shuffle.
    """
    lang = languages.select(
        "repo_name",
        primary_language_of(F.col("language")).alias("primary_language"),
        F.col("language").alias("all_languages"),
    )
    return (
        active.select("repo_name")
        .join(lang, "repo_name", "left")
        .join(licenses.select("repo_name", "license"), "repo_name", "left")
        .select("repo_name", "primary_language", "all_languages", "license")
    )


def _duplicates(metadata: DataFrame, source: str, value: str) -> DataFrame:
    return (
        metadata.groupBy("repo_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(value).alias("non_null_values"),
            F.max(F.col(value).isNull().cast("int")).alias("has_null"),
        )
        .where(F.col("rows") > 1)
        .select(
            F.lit(source).alias("source"),
            "repo_name",
            "rows",
            (F.col("non_null_values") + F.col("has_null")).cast("bigint").alias("distinct_values"),
        )
    )


def metadata_duplicates(
    languages: DataFrame, licenses: DataFrame, active: DataFrame
) -> DataFrame:
    """Repository names with more than one row in either metadata snapshot.

    ``distinct_values`` counts distinct language arrays (element-wise, in
    order) or license keys, NULL counting as one value; ``active`` tells
    whether the name had activity.
    """
    dups = _duplicates(languages, "languages", "language").unionByName(
        _duplicates(licenses, "licenses", "license")
    )
    flagged = active.select("repo_name", F.lit(True).alias("active"))
    return dups.join(flagged, "repo_name", "left").select(
        "source",
        "repo_name",
        "rows",
        "distinct_values",
        F.coalesce(F.col("active"), F.lit(False)).alias("active"),
    )
