"""A hand-built day of activity and metadata, made up for the tests, with known scores.

Activity is given as (days before the target day, events, actors, stars); the
other counters are zero. Each repository exercises one rule.
"""

from __future__ import annotations

import datetime as dt

from repopulse import schemas
from tests.conftest import activity_rows

TARGET = dt.date(2024, 1, 20)

ACTIVITY = {
    # all three signals over a quiet history
    "spike": [(3, 10, 4, 1), (2, 20, 6, 2), (1, 30, 8, 3), (0, 100, 16, 5)],
    # alert from growth alone: deviation 1
    "steady": [(3, 99, 5, 0), (2, 100, 5, 0), (1, 101, 5, 0), (0, 100, 5, 0)],
    # window bounds: day 15 is outside, day 14 inside; gaps stay gaps
    "edge": [(15, 45, 1, 0), (14, 10, 1, 0), (7, 25, 1, 0), (1, 40, 1, 0), (0, 70, 1, 0)],
    # thresholds reached exactly; ties edge on score
    "mid": [(3, 10, 1, 0), (2, 20, 1, 0), (1, 30, 1, 0), (0, 50, 1, 0)],
    # a negative score
    "drop": [(3, 100, 1, 0), (2, 200, 1, 0), (1, 300, 1, 0), (0, 50, 1, 0)],
    # zero deviation
    "flat": [(3, 40, 2, 0), (2, 40, 2, 0), (1, 40, 2, 0), (0, 500, 2, 0)],
    # one prior day
    "one": [(1, 10, 2, 0), (0, 70, 2, 0)],
    # no history
    "new": [(0, 60, 3, 0)],
    # under the activity floor
    "small": [(3, 1, 1, 0), (2, 2, 1, 0), (1, 3, 1, 0), (0, 49, 1, 0)],
}

LANGUAGES = [
    ("spike", [("Rust", 900), ("C", 100)]),
    ("steady", [("Python", 10)]),
    ("edge", [("Go", 5), ("C", 5)]),
    ("mid", [("Python", 7), ("Shell", None)]),
    ("drop", [("Go", 1)]),
    ("flat", []),
    ("small", [("C", 1)]),
]

LICENSES = [("spike", "mit"), ("steady", "isc"), ("one", "mit")]

# Expected scored rows of the target day, best first:
# (repo, language, avg_events, std_events, growth_events, z_events, score, severity or None)
EXPECTED_REPOS = [
    ("spike", "Rust", 20.0, 10.0, 10.0, 8.0, 6.6, "high"),
    ("edge", "C", 25.0, 15.0, 70 / 15, 3.0, 1.8, "low"),
    ("mid", "Python", 20.0, 10.0, 5.0, 3.0, 1.8, "medium"),
    ("flat", "Unknown", 40.0, 0.0, None, None, 0.0, None),
    ("new", "Unknown", None, None, None, None, 0.0, None),
    ("one", "Unknown", 10.0, None, None, None, 0.0, None),
    ("steady", "Python", 100.0, 1.0, 100.0, 0.0, 0.0, "high"),
    ("drop", "Go", 200.0, 100.0, 0.5, -1.5, -0.9, None),
]

# Expected languages, best first:
# (language, repos, events, actors, stars, avg score, total score, top repos, severity)
EXPECTED_LANGUAGES = [
    ("Rust", 1, 100, 16, 5, 6.6, 6.6, ["spike"], "high"),
    ("C", 1, 70, 1, 0, 1.8, 1.8, ["edge"], "low"),
    ("Python", 2, 150, 6, 0, 0.9, 1.8, ["mid", "steady"], "low"),
    ("Unknown", 3, 630, 7, 0, 0.0, 0.0, ["flat", "new", "one"], "low"),
    ("Go", 1, 50, 1, 0, -0.9, -0.9, ["drop"], "low"),
]


def activity(spark, spec=ACTIVITY):
    return activity_rows(spark, TARGET, spec)


def languages(spark):
    return spark.createDataFrame(LANGUAGES, schemas.REPO_LANGUAGES)


def licenses(spark):
    return spark.createDataFrame(LICENSES, schemas.REPO_LICENSES)
