"""Column expressions: scoring arithmetic, grading, ranking keys, time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact integer arithmetic for sums of squares: decimal(38,0) holds any
# n * sum(x * x) a trailing window of counts can produce.
_EXACT = "decimal(38,0)"

_MICROS_PER_DAY = 86_400_000_000


def count_when(condition: Column) -> Column:
    """Number of rows where ``condition`` is true (NULL counts as false)."""
    return F.count(F.when(condition, F.lit(1)))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; NULL when the denominator is NULL or 0."""
    return F.when(denominator != 0, numerator / denominator)


def sample_std_from_sums(n: Column, total: Column, total_sq: Column) -> Column:
    """Sample standard deviation from a count, a sum and a sum of squares.

    ``sqrt((n * sum(x*x) - sum(x)^2) / (n * (n - 1)))`` with the numerator in
    exact integer arithmetic and a single rounding to double, so the result
    does not depend on the order rows are added in. NULL below two values.
    """
    exact_n = n.cast(_EXACT)
    exact_sum = total.cast(_EXACT)
    spread = exact_n * total_sq - exact_sum * exact_sum
    pairs = (n * (n - 1)).cast("double")
    return F.when(n >= 2, F.sqrt(spread.cast("double") / pairs))


def square_exact(x: Column) -> Column:
    """``x * x`` without overflow, for :func:`sample_std_from_sums`."""
    exact = x.cast(_EXACT)
    return exact * exact


def rank_score(score: Column) -> Column:
    """Ranking key of a score: rounded to 9 places so float noise ties."""
    return F.round(score, 9)


def primary_language_of(languages: Column) -> Column:
    """Name of the element with the most bytes in a language array.

    Elements with NULL bytes rank below every element with bytes; ties go to
    the name that sorts first by code point, NULL names last. NULL for a NULL
    or empty array. One pass over the array, no sort.
    """

    def name_first(x: Column, y: Column) -> Column:
        return x.isNotNull() & (y.isNull() | (x < y))

    def better(e: Column, best: Column) -> Column:
        more_bytes = e["bytes"].isNotNull() & (
            best["bytes"].isNull() | (e["bytes"] > best["bytes"])
        )
        same_bytes = (
            (e["bytes"] == best["bytes"])
            | (e["bytes"].isNull() & best["bytes"].isNull())
        )
        return more_bytes | (same_bytes & name_first(e["name"], best["name"]))

    best = F.aggregate(
        languages,
        F.try_element_at(languages, F.lit(1)),
        lambda acc, e: F.when(better(e, acc), e).otherwise(acc),
    )
    return best["name"]


def repo_severity(
    z: Column, growth: Column, high: tuple[float, float], medium: tuple[float, float]
) -> Column:
    """'high', 'medium' or 'low' from the event z score and growth ratio."""
    return (
        F.when((z >= high[0]) | (growth >= high[1]), F.lit("high"))
        .when((z >= medium[0]) | (growth >= medium[1]), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def language_severity(avg_score: Column, high: float, medium: float) -> Column:
    """'high', 'medium' or 'low' from a language's mean trend score."""
    return (
        F.when(avg_score >= high, F.lit("high"))
        .when(avg_score >= medium, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def severity_rank(severity: Column) -> Column:
    """high 3, medium 2, low 1, anything else 0."""
    return (
        F.when(severity == "high", 3)
        .when(severity == "medium", 2)
        .when(severity == "low", 1)
        .otherwise(0)
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.fraction]+00' in UTC; trailing zeros dropped."""
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    zero = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    wall = zero + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.concat(wall.cast("string"), F.lit("+00"))
