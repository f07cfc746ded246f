"""Readers of the event archive and of the repository metadata snapshots."""

from repopulse.sources.archive import (
    read_archive,
    read_languages,
    read_licenses,
    scan_day_shard,
    scan_repo_metadata,
    shard_days,
)

__all__ = [
    "read_archive",
    "read_languages",
    "read_licenses",
    "scan_day_shard",
    "scan_repo_metadata",
    "shard_days",
]
