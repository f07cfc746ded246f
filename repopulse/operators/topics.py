"""Words that spread to unusually many repositories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import rank_score


def _text(record: Column, path: str) -> Column:
    """The text at ``path``; NULL for anything else, such as a number or a record."""
    found = F.try_variant_get(record, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", found.cast("string"))


def payload_words(payload: Column) -> Column:
    """The distinct words of a payload's commit messages and of its pull request and issue title.

    A word is a run of letters, in lower case. A payload that is NULL or no
    JSON has none.
    """
    record = F.try_parse_json(payload)
    messages = F.transform(F.try_variant_get(record, "$.commits", "array<variant>"), lambda c: _text(c, "$.message"))
    titles = F.array(_text(record, "$.pull_request.title"), _text(record, "$.issue.title"))
    texts = F.array_compact(F.concat(F.coalesce(messages, F.array().cast("array<string>")), titles))
    words = F.regexp_extract_all(F.array_join(texts, "\n"), F.lit(r"\p{L}+"), F.lit(0))
    return F.array_distinct(F.transform(words, F.lower))


def rising_topics(staged: DataFrame, k: int = 20, lookback_days: int = 14) -> DataFrame:
    """Each day's ``k`` words that spread furthest beyond their usual number of repositories.

    ``expected`` is the mean number of repositories using the word over the
    ``lookback_days`` days before, leaving out days without any event; the
    first day has none and no rows. ``score`` is the excess over it, divided
    by ``sqrt(expected + 1)``; only words above 0 are listed. Equal scores go
    by word.
    """
    used = staged.select("event_date", "repo_name", F.explode(payload_words(F.col("payload"))).alias("word")).distinct()
    counts = used.groupBy("event_date", "word").agg(F.count(F.lit(1)).alias("repos"))
    following = F.sequence(F.date_add("event_date", 1), F.date_add("event_date", lookback_days))
    days_before = (
        staged.select("event_date").distinct()
        .select(F.explode(following).alias("event_date"))
        .groupBy("event_date").agg(F.count(F.lit(1)).alias("_days"))
    )
    before = Window.partitionBy("word").orderBy(F.unix_date("event_date")).rangeBetween(-lookback_days, -1)
    best = Window.partitionBy("event_date").orderBy(rank_score(F.col("score")).desc(), "word")
    return (
        counts.withColumn("_before", F.coalesce(F.sum("repos").over(before), F.lit(0)))
        .join(days_before, "event_date")
        .withColumn("expected", F.col("_before") / F.col("_days"))
        .withColumn("score", (F.col("repos") - F.col("expected")) / F.sqrt(F.col("expected") + 1))
        .where("score > 0")
        .withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= k)
        .select("event_date", "position", "word", "repos", "expected", "score")
    )
