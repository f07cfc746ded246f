"""Turn messages that quote each other into conversations without quotes.

A line that starts with one or more ``>`` is quoted, once per sign. The hashes
of quoted lines and of whole quoted passages, in lower case and with single
spaces, are looked up among what messages wrote themselves; the one that wrote
most of them is what the message replies to. Chains of replies lead to the message that began the conversation.
All steps are DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm.offsets import CELL_ROWS, running_total
from repopulse.session import materialized

#: Possessive, since a match that can be undone takes stack for every sign.
MARKS = r"^((?:[ \t]?+>)++)[ \t]?"
#: A line that only announces a deeper quote, such as "On Monday Ann <ann@example.org> wrote:", itself quoted or not.
ANNOUNCED = r"(?m)^((?:[ \t]?+>)*+)[^\n]*\b(?:wrote|writes|said):[ \t]*+\r?\n(?=\1[ \t]?>)"
QUOTED = r"(?m)^[ \t]?>[^\n]*(?:\n|\z)"

#: A line or passage of more writers than this is common: it is not paired with all of them. The result is the same for any value.
COMMON = 20


def own_text(text: Column) -> Column:
    """The text without quoted lines and the lines that announce them."""
    bare = F.regexp_replace(F.regexp_replace(text, ANNOUNCED, ""), QUOTED, "")
    return F.btrim(bare, F.lit(" \t\n\v\f\r"))


def passages(lines: Column) -> Column:
    """(level, hash) of each line with a letter or digit; level 0 is the message's own."""

    def passage(line: Column) -> Column:
        level = F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"[ \t]", ""))
        plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))
        return F.struct(level.alias("level"), F.xxhash64(plain).alias("hash"))

    return F.transform(F.filter(lines, lambda x: x.rlike(r"[\p{L}\p{N}]")), passage)


def with_runs(lines: Column) -> Column:
    """(level, hash, whole) of each line, and of each run of lines of one level as a whole."""
    starts = F.filter(
        F.sequence(F.lit(0), F.size(lines) - 1), lambda i: (i == 0) | (F.get(lines, i)["level"] != F.get(lines, i - 1)["level"])
    )
    ends = F.concat(F.slice(starts, 2, F.size(lines)), F.array(F.size(lines)))

    def run(span: Column) -> Column:
        hashes = F.transform(F.slice(lines, span["start"] + 1, span["end"] - span["start"]), lambda x: x["hash"])
        return F.struct(F.get(lines, span["start"])["level"].alias("level"), F.xxhash64(F.lit("run"), hashes).alias("hash"), F.lit(1).alias("whole"))

    singles = F.transform(lines, lambda x: F.struct(x["level"].alias("level"), x["hash"].alias("hash"), F.lit(0).alias("whole")))
    spans = F.zip_with(starts, ends, lambda start, end: F.struct(start.alias("start"), end.alias("end")))
    return F.concat(singles, F.transform(spans, run))


def _latest_writers(asked: DataFrame, written: DataFrame) -> DataFrame:
    """(message_id, writer): the latest earlier writer under each key that a message asks for."""
    events = asked.select("key", "message_id", F.lit(None).cast("long").alias("writer")).unionByName(
        written.select("key", F.col("writer").alias("message_id"), "writer")
    )
    before = Window.partitionBy("key").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    latest = events.withColumn("earlier", F.max("writer").over(before)).filter("writer IS NULL AND earlier IS NOT NULL")
    return latest.select("message_id", F.col("earlier").alias("writer"))


def _common_candidates(quoted: DataFrame, written: DataFrame) -> DataFrame:
    """(message_id, writer): whom a message may reply to, by common lines alone.

    Messages that wrote the same of the common lines match a reply equally
    well, so only the latest earlier one of them can be its original. A reply
    that quotes one common line needs only the latest writer of that line.
    """

    def sets(rows: DataFrame, who: str) -> DataFrame:
        lines = rows.groupBy(who).agg(F.array_sort(F.collect_set("hash")).alias("lines"))
        return lines.withColumn("key", F.xxhash64("lines"))

    asked, wrote = materialized(sets(quoted, "message_id")), materialized(sets(written, "writer"))
    single = asked.filter("size(lines) = 1").select("message_id", F.col("lines")[0].alias("key"))
    several = asked.filter("size(lines) > 1").withColumnRenamed("key", "asked")
    lines = wrote.select("key", "lines").distinct().select("key", F.explode("lines").alias("hash"))
    meeting = several.select("asked", "lines").distinct().select("asked", F.explode("lines").alias("hash")).join(lines, "hash").select("asked", "key").distinct()
    return _latest_writers(single, written.select(F.col("hash").alias("key"), "writer")).unionByName(
        _latest_writers(several.select("message_id", "asked").join(meeting, "asked"), wrote)
    )


def reply_links(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id) of every message that quotes an earlier one.

    Of the quotes found, the least nested decide; among their earlier writers,
    the one of most of the quoted lines, then of most whole passages, then the
    latest. Common lines are not paired with all of their writers, but give the
    same result as if they were.
    """
    # Its own lines and its quotes are both read from the original text, so one pass serves both.
    lines = materialized(
        messages.filter("message_id IS NOT NULL").select(
            "message_id", passages(F.split(F.regexp_replace("text", ANNOUNCED, ""), r"\r?\n")).alias("lines")
        )
    )
    parts = materialized(lines.filter("size(lines) > 0").select("message_id", F.inline(with_runs(F.col("lines")))))
    quoted = parts.filter("level > 0").groupBy("message_id", "hash", "whole").agg(F.min("level").alias("level"))
    written = parts.filter("level = 0").select(F.col("message_id").alias("writer"), "hash").distinct()
    common = materialized(written.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > COMMON).select("hash"))

    rare = quoted.join(written.join(common, "hash", "left_anti"), "hash").filter("writer < message_id")
    found = materialized(rare.select("message_id", "writer", "hash", "whole", "level"))
    if not common.isEmpty():
        quoted, written = materialized(quoted.join(common, "hash")), materialized(written.join(common, "hash"))
        tried = found.select("message_id", "writer").unionByName(_common_candidates(quoted, written)).distinct()
        found = found.unionByName(tried.join(quoted, "message_id").join(written, ["writer", "hash"]))
    order = F.struct("level", -F.col("lines"), -F.col("wholes"), -F.col("writer"), "writer")
    return (
        found.groupBy("message_id", "writer", "level")
        .agg(F.sum(1 - F.col("whole")).alias("lines"), F.sum("whole").alias("wholes"))
        .groupBy("message_id")
        .agg(F.min(order)["writer"].alias("parent_id"))
    )


def thread_roots(links: DataFrame) -> DataFrame:
    """(message_id, parent_id, root, depth) of every reply; each round doubles the steps taken towards the root."""
    steps = materialized(links.select("message_id", "parent_id", F.col("parent_id").alias("root"), F.lit(1).alias("depth")))
    while True:
        above = steps.select(F.col("message_id").alias("root"), F.col("root").alias("_root"), F.col("depth").alias("_depth"))
        if steps.join(above, "root", "left_semi").isEmpty():
            return steps
        steps = materialized(
            steps.join(above, "root", "left").select(
                "message_id",
                "parent_id",
                F.coalesce("_root", "root").alias("root"),
                (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            )
        )


def conversations(messages: DataFrame) -> DataFrame:
    """Per row of ``messages`` (message_id, role, text): the same, ``text`` without quotes, and its place.

    ``message_id`` ascends with time. ``conversation_id`` is the message that
    began the conversation, ``parent_id`` the one replied to (null for the
    first), ``depth`` the number of replies in between, and ``position`` counts
    from 0 through the conversation, in which every reply follows its original.

    A message that quotes nothing known begins a conversation. A null text is
    empty. A message without an id is one of its own, with a null
    conversation_id. Rows that repeat an id keep their texts and share its
    place in the thread. Other columns are ignored.
    """
    messages = messages.select(
        F.col("message_id").cast("long").alias("message_id"),
        F.col("role").cast("string").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    threads = thread_roots(reply_links(messages))
    placed = materialized(
        messages.join(threads, "message_id", "left").select(
            "message_id",
            F.coalesce("root", "message_id").alias("conversation_id"),
            "parent_id",
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "role",
            own_text(F.col("text")).alias("text"),
        )
    )
    span = placed.agg(F.min("message_id").alias("first"), F.max("message_id").alias("last"), F.count(F.lit(1)).alias("n")).first()
    width = math.ceil(((span["last"] or 0) - (span["first"] or 0) + 1) / (math.ceil(span["n"] / CELL_ROWS) or 1))
    ordered = running_total(
        placed.filter("message_id IS NOT NULL").withColumn("cell", F.floor(F.col("message_id") / width)),
        "conversation_id",
        "cell",
        [F.col("message_id"), F.xxhash64("role", "text")],
        F.lit(1),
    )
    alone = placed.filter("message_id IS NULL").withColumn("position", F.lit(0).cast("long"))
    return ordered.withColumnRenamed("before", "position").select(alone.columns).unionByName(alone)
