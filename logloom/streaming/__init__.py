"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a `Schedule` and returns the running query. No watermark
is set: late rows are never dropped, and replace current state only if their event time is latest.
"""

from logloom.streaming.ingest import ingest_envelopes, ingest_responses
from logloom.streaming.monitors import (
    track_hourly_activity,
    track_load_progress,
    track_new_keys,
)
from logloom.streaming.schedule import Schedule, Tracker
from logloom.streaming.state import distinct_versions, keep_merged, track_latest_state

__all__ = [
    "Schedule",
    "Tracker",
    "distinct_versions",
    "ingest_envelopes",
    "ingest_responses",
    "keep_merged",
    "track_hourly_activity",
    "track_latest_state",
    "track_load_progress",
    "track_new_keys",
]
