"""Helpers for building test inputs and comparing results."""

import contextlib
import io
import json
from collections import Counter
from datetime import datetime, timedelta

from logloom.model import LOG_SCHEMA
from logloom.session import create_local_df


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


def day(day_of_month):
    """Return midnight on the given day of January 2024."""
    return datetime(2024, 1, 1) + timedelta(days=day_of_month - 1)


def make_version(
    href, payload, event_time=1, entity_type="order", entity_id="1", label=None
):
    """Build a log row, serializing the payload as JSON unless it is a string or None."""
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return (
        href,
        entity_id,
        entity_type,
        text,
        label,
        event_time if isinstance(event_time, datetime) else day(event_time),
    )


def make_log(spark, *versions):
    return create_local_df(spark, versions, LOG_SCHEMA)


def to_multiset(rows):
    """Convert a DataFrame or a list of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    message = f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    assert not extra and not missing, message


def get_physical_plan(df, mode="simple"):
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def write_jsonl(path, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(json.dumps(record, default=str) + "\n" for record in records)
    )
