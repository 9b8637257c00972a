"""Readers and writers for external data sources: files, Parquet tables and SQL databases."""

from logloom.sources.envelopes import FILES_PER_BATCH, read_envelopes, stream_envelopes
from logloom.sources.jdbc import JdbcTable
from logloom.sources.responses import read_responses, stream_responses
from logloom.sources.tables import read_table

__all__ = [
    "FILES_PER_BATCH",
    "JdbcTable",
    "read_envelopes",
    "read_responses",
    "read_table",
    "stream_envelopes",
    "stream_responses",
]
