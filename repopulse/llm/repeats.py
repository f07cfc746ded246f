"""Rows delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.session import materialized


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each doc_id and text; which of several stays is left open.

    Only the rows that have repeats are moved, so a table without any is read but not shuffled.
    """
    keys = docs.select(docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("hash"))
    repeated = materialized(keys.groupBy("id", "hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("id", "hash"))
    if repeated.isEmpty():
        return docs
    same = docs["doc_id"].eqNullSafe(repeated["id"]) & (F.xxhash64(docs["text"]) == repeated["hash"])
    one = docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, same, "left_anti").unionByName(one)
