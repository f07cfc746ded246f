"""Declared schemas of the inputs and of every table the pipeline writes.

Inputs are always read with these schemas, never inferred. Every column is
nullable: the sources promise nothing beyond what each job checks itself.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_DATE = T.DateType()
_TS = T.TimestampType()


def struct_of(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A struct type of the given (name, type) fields, all nullable."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LANGUAGE_ELEMENT = struct_of(("name", _S), ("bytes", _L))
LANGUAGE_ARRAY = T.ArrayType(LANGUAGE_ELEMENT, True)

# One delivered record of a day shard.
ARCHIVE_EVENT = struct_of(
    ("event_id", _L),
    ("shard", _S),
    ("created_at", _TS),
    ("type", _S),
    ("repo", struct_of(("id", _L), ("name", _S))),
    ("actor", struct_of(("id", _L), ("login", _S))),
    ("payload", _S),
)

REPO_LANGUAGES = struct_of(("repo_name", _S), ("language", LANGUAGE_ARRAY))
REPO_LICENSES = struct_of(("repo_name", _S), ("license", _S))

RAW_EVENTS = struct_of(
    ("event_date", _DATE),
    ("created_at", _TS),
    ("type", _S),
    ("repo_name", _S),
    ("actor_login", _S),
    ("payload", _S),
)

STAGED_EVENTS = struct_of(
    ("event_date", _DATE),
    ("created_at", _TS),
    ("event_type", _S),
    ("repo_name", _S),
    ("actor_login", _S),
    ("payload", _S),
)

DAILY_ACTIVITY = struct_of(
    ("event_date", _DATE),
    ("repo_name", _S),
    ("events_total", _L),
    ("actors_unique", _L),
    ("pushes", _L),
    ("pull_requests", _L),
    ("issues", _L),
    ("stars", _L),
    ("forks", _L),
)

REPO_DIM = struct_of(
    ("repo_name", _S),
    ("primary_language", _S),
    ("all_languages", LANGUAGE_ARRAY),
    ("license", _S),
)

TRENDING_REPOS = struct_of(
    ("event_date", _DATE),
    ("repo_name", _S),
    ("events_today", _L),
    ("actors_today", _L),
    ("stars_today", _L),
    ("avg_events_prev", _D),
    ("std_events_prev", _D),
    ("growth_events_ratio", _D),
    ("z_events", _D),
    ("avg_actors_prev", _D),
    ("std_actors_prev", _D),
    ("growth_actors_ratio", _D),
    ("z_actors", _D),
    ("avg_stars_prev", _D),
    ("std_stars_prev", _D),
    ("growth_stars_ratio", _D),
    ("z_stars", _D),
    ("trend_score", _D),
)

ENRICHED_REPOS = struct_of(
    ("event_date", _DATE),
    ("repo_name", _S),
    ("primary_language", _S),
    ("license", _S),
    ("events_today", _L),
    ("actors_today", _L),
    ("stars_today", _L),
    ("growth_events_ratio", _D),
    ("z_events", _D),
    ("trend_score", _D),
)

TOP_REPO = struct_of(
    ("repo_name", _S),
    ("trend_score", _D),
    ("events_today", _L),
    ("actors_today", _L),
    ("stars_today", _L),
)

LANGUAGE_DAYS = struct_of(
    ("event_date", _DATE),
    ("primary_language", _S),
    ("trending_repos_count", _L),
    ("events_today_total", _L),
    ("actors_today_total", _L),
    ("stars_today_total", _L),
    ("avg_trend_score", _D),
    ("total_trend_score", _D),
    ("top_repos", T.ArrayType(TOP_REPO, True)),
)

ALERTS = struct_of(
    ("event_date", _DATE),
    ("alert_type", _S),
    ("entity", _S),
    ("severity", _S),
    ("trend_score", _D),
    ("z_events", _D),
    ("growth_events_ratio", _D),
    ("events_today", _L),
    ("actors_today", _L),
    ("stars_today", _L),
    ("primary_language", _S),
    ("created_at", _TS),
)

DAILY_SUMMARY = struct_of(
    ("event_date", _DATE),
    ("summary_text", _S),
    ("top_repos", T.ArrayType(_S, True)),
    ("top_languages", T.ArrayType(_S, True)),
    ("created_at", _TS),
)


def names(schema: T.StructType) -> list[str]:
    """Column names of a schema, in declared order."""
    return [f.name for f in schema.fields]

#: One row per event, repaired: see repopulse.operators.repair.
CLEAN_EVENTS = struct_of(
    ("event_id", T.LongType()),
    ("event_date", T.DateType()),
    ("created_at", T.TimestampType()),
    ("event_type", T.StringType()),
    ("repo_id", T.LongType()),
    ("repo_name", T.StringType()),
    ("actor_login", T.StringType()),
    ("payload", T.StringType()),
)

#: Records that the repair set aside, with the reason.
QUARANTINED_EVENTS = T.StructType([*ARCHIVE_EVENT.fields, T.StructField("reason", T.StringType())])

#: A sketch of the accounts active in a repository on a day: see repopulse.operators.audience.
DAILY_PEOPLE = struct_of(("event_date", _DATE), ("repo_name", _S), ("people", T.BinaryType()))

#: Rows and stored bytes of each step of a daily run: see repopulse.plans.costs.
RUN_REPORT = struct_of(
    ("event_date", _DATE),
    ("position", T.IntegerType()),
    ("table_name", _S),
    ("rows_written", _L),
    ("bytes_read", _L),
    ("bytes_written", _L),
)

#: Events to expect on each weekday, Monday first: see repopulse.operators.forecasts.
REPO_WEEKS = struct_of(("repo_name", _S), ("learned_until", _DATE), ("expected", T.ArrayType(_D)))
