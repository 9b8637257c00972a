"""Tests for the history and link operators on small logs with hand-computed expected results."""

import pytest

from logloom.model import LOG_SCHEMA
from logloom.operators import history, links
from logloom.plans import ChildTables
from logloom.session import create_local_df
from tests.helpers import assert_same_rows, day, make_log, make_version

SECONDS_PER_DAY = 86_400


@pytest.fixture
def log(spark):
    """Build a log whose order is unchanged on day 2, repriced on day 3 and has two versions on day 5."""
    return make_log(
        spark,
        make_version("a", {"status": "new", "total": 1, "company": "c"}, 1),
        make_version("a", {"status": "new", "total": 1, "company": "c"}, 2),
        make_version("a", {"status": "new", "total": 2, "company": "c"}, 3),
        make_version("a", {"status": "lost"}, 5, entity_id="0"),
        make_version("a", {"status": "paid", "total": 2.0, "company": "gone"}, 5),
        make_version("c", {"city": "Oslo"}, 2, "company"),
        make_version("c", {"city": "Rome"}, 4, "company"),
    )


def test_version_intervals_skip_unchanged_versions_and_break_ties(log):
    intervals_df = history.build_version_intervals(log).where("entity_type = 'order'")
    expected = [(1, day(1), day(3)), (2, day(3), day(5)), (3, day(5), None)]
    assert_same_rows(
        intervals_df.select("version_no", "valid_from", "valid_to"), expected
    )


def test_field_changes_exclude_unchanged_values(log):
    assert_same_rows(
        history.get_field_changes(log).drop("entity_type"),
        [
            ("a", day(3), "total", "1", "2"),
            ("a", day(5), "status", "new", "paid"),
            ("a", day(5), "company", "c", "gone"),
            ("c", day(4), "city", "Oslo", "Rome"),
        ],
    )


def test_status_persists_until_next_transition(log):
    duration = 4 * SECONDS_PER_DAY
    assert_same_rows(
        history.compute_status_durations(log),
        [("order", "new", "paid", 1, duration, duration)],
    )
    counts_df = history.compute_daily_status_counts(log, day(4).date(), day(6).date())
    status_by_day = {4: "new", 5: "paid", 6: "paid"}
    assert_same_rows(
        counts_df,
        [(day(n).date(), "order", status, 1) for n, status in status_by_day.items()],
    )


def test_change_feed_classifies_each_record_against_all_prior_records(spark):
    versions = [
        make_version(href, {}, day_number)
        for href, day_number in zip("aaaab", (2, 4, 3, 4, 1))
    ]
    envelopes = [
        (*row, envelope_id, day(9)) for envelope_id, row in enumerate(versions)
    ]
    incoming_df = create_local_df(
        spark, envelopes, f"{LOG_SCHEMA}, envelope_id bigint, sent_at timestamp_ntz"
    )
    change_feed_df = history.build_change_feed(
        make_log(spark, versions[0]), incoming_df
    )
    expected_effects = ["replay", "update", "late", "replay", "new"]
    assert_same_rows(
        change_feed_df.select("envelope_id", "effect"), enumerate(expected_effects)
    )


def test_as_of_join_and_dangling_references(log):
    assert_same_rows(
        links.join_as_of(log, "order", "company", "company", ["city"]).drop(
            "entity_href"
        ),
        [
            (day(1), "c", None, None),
            (day(2), "c", day(2), "Oslo"),
            (day(3), "c", day(2), "Oslo"),
            (day(5), "gone", None, None),
        ],
    )
    assert_same_rows(
        links.find_dangling_references(log), [("order", "a", "company", "gone")]
    )


def test_child_table_flattening_resolves_column_name_collisions(spark, store):
    lines = [{"qty": 1.50, "value": "v", "tags": []}, 7, {"QTY": 2}]
    child_tables = ChildTables(store.database)
    child_tables.publish(
        make_log(
            spark, make_version("a", {"old": {}}), make_version("a", {"a/b": lines}, 2)
        )
    )
    child_df = child_tables.read("order", "/a~1b/~*")
    assert child_df.columns[2:] == ["value", "QTY", "qty_2", "tags", "entity_value"]
    assert_same_rows(
        child_df.drop("entity_href", "tags"),
        [
            ("/a~1b/1", None, None, "1.5", "v"),
            ("/a~1b/2", "7", None, None, None),
            ("/a~1b/3", None, "2", None, None),
        ],
    )
