"""Tests for streaming queries, including restarts after mid-batch failures."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from logloom import sources, streaming
from logloom.model import RUN_SCHEMA, VIEW_SCHEMA
from logloom.plans import FlatTable
from logloom.session import create_local_df
from logloom.store import KeyedTable, Table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    day,
    make_log,
    make_version,
    write_jsonl,
)


class Feed:
    """A file source that tests write envelopes to, one file per micro-batch."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir / "sent"
        self.deliveries = 0
        self.schedule = streaming.Schedule(str(base_dir / "checkpoint"))

    def deliver(self, *versions):
        self.deliveries += 1
        field_names = (
            "entity_href",
            "entity_id",
            "entity_type",
            "entity_data",
            "_",
            "event_moment",
        )
        metadata = {"run_id": 1, "sent_at": day(self.deliveries)}
        envelopes = [
            dict(
                zip(field_names, row),
                envelope_id=10 * self.deliveries + index,
                **metadata,
            )
            for index, row in enumerate(versions)
        ]
        path = self.folder / f"{self.deliveries}.jsonl"
        write_jsonl(path, envelopes)
        os.utime(path, (self.deliveries, self.deliveries))

    def stream(self):
        return sources.stream_envelopes(self.spark, str(self.folder), files_per_batch=1)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Crash a stream right after its first call to a method, then rerun it to completion."""

    def run(target, method_name, start_stream):
        original_method = getattr(target, method_name)

        def call_then_crash(*args):
            original_method(*args)
            raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(target, method_name, call_then_crash)
            finish(start_stream())
        return finish(start_stream())

    return run


def finish(job):
    getattr(job, "query", job).awaitTermination()
    return job


def test_publishes_view_for_envelopes_without_sent_at(store, feed):
    envelope = {"entity_href": "a", "entity_type": "lead", "event_moment": "2024-01-01"}
    write_jsonl(feed.folder / "bare.jsonl", [envelope | {"entity_data": {"x": 1}}])
    finish(
        streaming.ingest_envelopes(store, feed.stream(), feed.schedule, publish=True)
    )
    assert store.views.read("lead").first().x == "1"


@pytest.mark.parametrize("limits", [(1, None), (1000, None), (1000, 10)])
def test_view_schema_is_independent_of_batch_size(spark, store, feed, limits):
    deliveries = [
        (2, {"late": 1, "a": 1, "b": 1}),
        (1, {"a": 1}),
        (1, {"a": 1, "b": 2}),
    ]
    for index, (sent_day, payload) in enumerate(deliveries, 1):
        envelope = {
            "entity_href": "a",
            "entity_type": "lead",
            "event_moment": "2024-01-01",
        }
        path = feed.folder / f"{index}.jsonl"
        write_jsonl(
            path, [envelope | {"entity_data": payload, "sent_at": day(sent_day)}]
        )
        os.utime(path, (index, index))
    stream_df = sources.stream_envelopes(spark, str(feed.folder), *limits)
    query = finish(
        streaming.ingest_envelopes(store, stream_df, feed.schedule, publish=True)
    )
    [view] = store.views.published()
    assert (view.json_keys, view.published_at) == (["a", "b"], day(1))
    assert query.lastProgress["batchId"] == (0 if limits == (1000, None) else 2)


@pytest.mark.parametrize(
    ("source", "suffixes"),
    [
        (sources.stream_envelopes, ["jsonl"]),
        (sources.stream_responses, ["jsonl", "json"]),
    ],
)
def test_year_old_file_is_processed_exactly_once(spark, feed, source, suffixes):
    processed_rows = []
    for index, age_in_days in enumerate([0, 365]):
        for suffix in suffixes:
            path = feed.folder / "feed" / f"{index}.{suffix}"
            write_jsonl(path, [{"envelope_id": index, "response_id": index}])
            os.utime(path, (0, path.stat().st_mtime - age_in_days * 86_400))
        for _ in range(1 + index):
            stream_df = source(spark, str(feed.folder))
            finish(
                feed.schedule.start(
                    stream_df,
                    lambda batch_df, _: processed_rows.extend(batch_df.collect()),
                )
            )
    assert sorted(row[0] for row in processed_rows) == sorted([0, 1] * len(suffixes))


def test_late_rows_update_state_only_if_newer(store, feed):
    def run_and_read_payloads():
        tracker = finish(
            streaming.track_latest_state(feed.stream(), store.database, feed.schedule)
        )
        return tracker.table.read().select("entity_href", "entity_data")

    feed.deliver(make_version("a", "new", 300), make_version("b", "old", 1))
    assert_same_rows(run_and_read_payloads(), [("a", "new"), ("b", "old")])
    feed.deliver(make_version("a", "late", 2), make_version("b", "late", 2))
    assert_same_rows(run_and_read_payloads(), [("a", "new"), ("b", "late")])


def test_replayed_batch_is_counted_once_in_load_progress(
    spark, store, feed, run_with_a_crash
):
    runs_df = create_local_df(spark, [(1, 7, day(1), None)], RUN_SCHEMA)
    feed.deliver(make_version("a", {}, 9), make_version("a", {}, entity_type="None"))
    feed.deliver(make_version("a", {}, 3, entity_type="deal"))
    tracker = run_with_a_crash(
        Table,
        "replace",
        lambda: streaming.track_load_progress(
            feed.stream(), runs_df, store.database, feed.schedule
        ),
    )
    assert_same_rows(tracker.table.read(), [(7, 2, 1, 2, day(9), day(2))])


def test_replayed_batch_is_counted_once_in_new_key_alerts(
    spark, store, feed, run_with_a_crash
):
    views_df = create_local_df(spark, [("order", ["x"], day(1))], VIEW_SCHEMA)
    feed.deliver(make_version("a", {"x": 1, "y": None}), make_version("a", {"y": 1}))
    tracker = run_with_a_crash(
        KeyedTable,
        "put",
        lambda: streaming.track_new_keys(
            feed.stream(), views_df, store.database, feed.schedule
        ),
    )
    assert_same_rows(tracker.table.read(), [("order", "y", True, 2, day(1), 10)])


def test_flat_table_merge_is_idempotent_on_replay(spark, store, feed, run_with_a_crash):
    orders_table = FlatTable(
        store.database, "orders", "order", ["x", "X", "a.b `c`", "${d}"]
    )
    orders_table.merge(
        make_log(
            spark,
            make_version("a", {"x": 1, "X": 1}, 5),
            make_version("b", {"x": 1}, 5),
        )
    )
    feed.deliver(
        make_version("a", {"x": 2, "${d}": 4}, 5), make_version("b", {"x": 0}, 5)
    )
    feed.deliver(
        make_version("c", {"a.b `c`": 3}, datetime(2001, 1, 1)),
        make_version("d", {}, 1, "Order"),
    )
    run_with_a_crash(
        KeyedTable,
        "put",
        lambda: streaming.keep_merged(feed.stream(), orders_table, feed.schedule),
    )
    assert_same_rows(
        orders_table.read().drop("entity_id", "event_moment"),
        [
            ("a", "2", None, None, "4"),
            ("b", "1", None, None, None),
            ("c", None, None, "3", None),
        ],
    )
