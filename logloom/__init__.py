"""Load JSON records from any API into a change log and flat current-state views on Spark."""

from logloom.session import build_session
from logloom.store import Store

__all__ = ["Store", "build_session"]
