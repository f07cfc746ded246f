"""Parameters that change results, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TrendParams:
    """Settings of one scoring and alerting run.

    lookback_days: calendar days before a day that form its baseline.
    min_events: activity floor a repository-day needs to be scored.
    z_low, growth_low: lowest event z score / growth ratio that raises a
        repository alert candidate.
    max_repo_alerts, max_language_alerts: per-day caps on published alerts.
    weights: weights of the events, actors and stars z scores in the score.
    repo_high, repo_medium: (z, growth) cut-offs grading repository alerts.
    language_high, language_medium: mean-score cut-offs grading languages.
    top_k: length of the per-language and summary top lists.
    title: first words of the summary sentence.
    """

    lookback_days: int = 14
    min_events: int = 50
    z_low: float = 3.0
    growth_low: float = 3.0
    max_repo_alerts: int = 50
    max_language_alerts: int = 20
    weights: tuple[float, float, float] = (0.6, 0.3, 0.1)
    repo_high: tuple[float, float] = (6.0, 10.0)
    repo_medium: tuple[float, float] = (4.0, 5.0)
    language_high: float = 6.0
    language_medium: float = 4.0
    top_k: int = 5
    title: str = "Daily trend summary"

    def __post_init__(self) -> None:
        if self.lookback_days < 1:
            raise ValueError("lookback_days must be at least 1")
        if self.max_repo_alerts < 0 or self.max_language_alerts < 0:
            raise ValueError("alert caps must not be negative")
        if self.top_k < 1:
            raise ValueError("top_k must be at least 1")
