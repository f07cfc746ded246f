"""Primary language, the repository dimension and metadata duplicates."""

from __future__ import annotations

from repopulse import schemas
from repopulse.operators.dimensions import (
    active_metadata,
    metadata_duplicates,
    primary_language,
    repo_dim,
)


def _langs(spark, rows):
    return spark.createDataFrame(rows, schemas.REPO_LANGUAGES)


def test_primary_language_rules(spark):
    rows = [
        ("most", [("Go", 5), ("Rust", 9), ("C", 1)]),
        ("tie", [("Go", 5), ("C", 5)]),
        ("null_bytes_last", [("Ada", None), ("Zig", 1)]),
        ("all_null_bytes", [("Zig", None), ("Ada", None)]),
        ("null_name_last_on_tie", [(None, 5), ("Zig", 5)]),
        ("null_name_wins", [(None, 9), ("Zig", 5)]),
        ("empty", []),
        ("missing", None),
        ("code_point", [("b", 3), ("B", 3)]),
    ]
    got = {r.repo_name: r.primary_language for r in primary_language(_langs(spark, rows)).collect()}
    assert got == {
        "most": "Rust",
        "tie": "C",
        "null_bytes_last": "Zig",
        "all_null_bytes": "Ada",
        "null_name_last_on_tie": "Zig",
        "null_name_wins": None,
        "empty": None,
        "missing": None,
        "code_point": "B",
    }


def test_repo_dim_multiplies_repeated_metadata(spark):
    active = spark.createDataFrame([("a",), ("b",), ("c",)], "repo_name string")
    langs = _langs(spark, [("a", [("Go", 1)]), ("a", [("C", 2)]), ("b", []), ("zzz", [("Go", 1)])])
    lics = spark.createDataFrame([("a", "mit"), ("a", "isc"), ("c", None)], schemas.REPO_LICENSES)
    rows = repo_dim(active, langs, lics).collect()
    counts = {}
    for r in rows:
        counts[r.repo_name] = counts.get(r.repo_name, 0) + 1
    assert counts == {"a": 4, "b": 1, "c": 1}
    b = next(r for r in rows if r.repo_name == "b")
    assert b.primary_language is None and b.all_languages == [] and b.license is None


def test_semi_join_keeps_repeats_and_exact_names(spark):
    active = spark.createDataFrame([("a/X",)], "repo_name string")
    lics = spark.createDataFrame([("a/X", "mit"), ("a/X", "mit"), ("a/x", "isc")], schemas.REPO_LICENSES)
    assert [r.license for r in active_metadata(lics, active).collect()] == ["mit", "mit"]


def test_metadata_duplicates(spark):
    active = spark.createDataFrame([("a",)], "repo_name string")
    langs = _langs(spark, [("a", [("Go", 1)]), ("a", [("Go", 1)]), ("b", None), ("b", [("C", 1)]), ("c", [])])
    lics = spark.createDataFrame([("a", "mit"), ("a", None), ("a", None), ("d", "mit")], schemas.REPO_LICENSES)
    got = {(r.source, r.repo_name): (r.rows, r.distinct_values, r.active)
           for r in metadata_duplicates(langs, lics, active).collect()}
    assert got == {
        ("languages", "a"): (2, 1, True),
        ("languages", "b"): (2, 2, False),
        ("licenses", "a"): (3, 2, True),
    }
