"""Column expressions shared by the operators; all are Spark built-ins."""

from repopulse.functions.columns import (
    count_when,
    language_severity,
    primary_language_of,
    rank_score,
    repo_severity,
    safe_ratio,
    sample_std_from_sums,
    severity_rank,
    square_exact,
    utc_date,
    utc_text,
)

__all__ = [
    "count_when",
    "language_severity",
    "primary_language_of",
    "rank_score",
    "repo_severity",
    "safe_ratio",
    "sample_std_from_sums",
    "severity_rank",
    "square_exact",
    "utc_date",
    "utc_text",
]
