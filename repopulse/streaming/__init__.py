"""Structured Streaming forms of ingest, daily activity and alerts."""

__all__ = [
]
