"""Batch jobs that modify a store. Each can be safely interrupted and restarted at any point."""

from logloom.plans.child_tables import ChildTables
from logloom.plans.folders import load_and_publish, load_folder
from logloom.plans.loading import load_envelopes, load_new_rows, load_responses
from logloom.plans.maintenance import (
    compact_log,
    erase_entities,
    mask_stored_log,
    roll_back_runs,
)
from logloom.plans.publishing import (
    refresh_views,
    republish_views,
    save_report,
    save_table,
)
from logloom.plans.replay import replay_quarantine
from logloom.plans.state_tables import FlatTable, StateTable

__all__ = [
    "ChildTables",
    "FlatTable",
    "StateTable",
    "erase_entities",
    "load_and_publish",
    "load_envelopes",
    "load_folder",
    "load_new_rows",
    "load_responses",
    "mask_stored_log",
    "refresh_views",
    "replay_quarantine",
    "republish_views",
    "roll_back_runs",
    "save_report",
    "save_table",
]
