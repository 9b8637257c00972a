"""Tests for the store lifecycle: loads, views, mid-write failures, new sessions and resets."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from logloom import cli, plans
from logloom.functions.hashes import bucket_of
from logloom.functions.naming import view_name
from logloom.model import ENVELOPE, MASK_RULE_SCHEMA
from logloom.operators.masking import find_entities_containing
from logloom.operators.state import scan_type
from logloom.session import create_local_df
from logloom.store import KeyedTable, Store, Table
from tests.brute_force import sha256
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    day,
    make_log,
    get_physical_plan,
    stop,
    make_version,
)


def assert_both_logs_match(store, expected_rows):
    assert_same_rows(store.log(), expected_rows)
    assert_same_rows(store.log_by_type().select(*ENVELOPE), expected_rows)


def list_data_files(store):
    return set(Path(urlparse(store.database.location).path).rglob("*.parquet"))


def reopen_with_empty_catalog(store):
    """Reopen the store under another database name to simulate a new session's empty catalog."""
    return Store(store.spark, store.database.location, f"{store.database.name}_again")


def test_view_reflects_new_rows_but_keeps_schema_until_republished(spark, store):
    store.append(make_log(spark, make_version("a", {"x": 1})))
    assert [view.name for view in plans.refresh_views(store)] == ["current_order"]

    newer_row = make_version("a", {"x": 2, "y": 3}, 2)
    other_type_row = make_version("a", {"z": 1}, entity_type="Order")
    store.append(make_log(spark, newer_row, other_type_row))
    assert_same_rows(
        store.sql("SELECT * FROM current_order"), [("a", "1", day(2), "2")]
    )

    assert [view.entity_type for view in plans.refresh_views(store, rebuild=False)] == [
        "Order"
    ]
    assert plans.refresh_views(store) == []
    assert store.views.read("order").columns[3:] == ["x"]

    changes_df = plans.republish_views(store).where("outcome <> 'kept'")
    assert_same_rows(changes_df, [("order", "y", None, 2, "added")])
    assert (
        store.sql("SELECT y FROM current_order WHERE x = :x", {"x": "2"}).first().y
        == "3"
    )
    assert spark.catalog.currentDatabase() == "default"


def test_view_names_are_unique_valid_identifiers():
    entity_types = [
        "order",
        "Order",
        "order ",
        "a-list",
        "a_list",
        "заявка",
        "счёт",
        "",
        "x" * 300,
    ]
    names = [view_name(entity_type) for entity_type in entity_types]
    names.append(view_name(names[1].removeprefix("current_")))
    assert len(set(names)) == len(names)
    assert all(
        name.isascii() and name.isidentifier() and len(name) <= 128 for name in names
    )


def test_entity_type_scan_prunes_other_buckets(spark, store):
    same_bucket_type = next(
        f"t{n}" for n in range(10**6) if bucket_of(f"t{n}") == bucket_of("order")
    )
    order = make_version("a", {"x": 1})
    store.append(
        make_log(
            spark,
            order,
            make_version("b", {}, 1, same_bucket_type),
            make_version("c", {}, 1, "deal"),
        )
    )
    plans.refresh_views(store, rebuild=False)
    for path in list_data_files(store):
        if f"type_bucket={bucket_of('deal')}" in path.parts:
            # Corrupt the file so that any read that does not prune this bucket fails.
            path.write_bytes(b"not parquet")

    assert_same_rows(scan_type(store.log_by_type(), "order"), [order])
    assert store.views.read("order").count() == 1
    filtered_df = store.sql(
        "SELECT * FROM current_order WHERE x > '0' AND x < '2' AND x LIKE '1%'"
    )
    assert get_physical_plan(filtered_df).count("from_json") == 1
    history_clause = (
        "FROM log_by_type WHERE type_bucket IN (bucket_of('order'), bucket_of('none'))"
    )
    assert store.sql(f"SELECT max(entity_href) {history_clause}").first()[0] == "b"


def test_views_are_counted_in_one_scan_and_read_in_batches(spark, store, monkeypatch):
    monkeypatch.setattr("logloom.store.views._VIEWS_PER_PLAN", 2)
    rows = [
        make_version(str(n), {"x": n}, 1, f"t{size}")
        for size in range(1, 6)
        for n in range(size)
    ]
    store.append(make_log(spark, *rows, *rows))
    plans.refresh_views(store)
    summary_df = store.views.describe()
    assert get_physical_plan(summary_df).count("log_by_type__v1[") == 1
    assert_same_rows(summary_df.select("view_rows"), [(size,) for size in range(1, 6)])
    assert_same_rows(store.views.cells().select("cell"), [row[:1] for row in rows])


def test_refresh_rebuilds_copy_only_when_stale(spark, store):
    rows = [make_version("a", {"x": 1}), make_version("b", {"x": 2})]
    store.append(make_log(spark, rows[0]))
    plans.refresh_views(store)
    files_before = list_data_files(store)
    plans.refresh_views(reopen_with_empty_catalog(store))
    assert list_data_files(store) == files_before

    store.append_to_log(make_log(spark, rows[1]))
    store.append(make_log(spark, rows[0]))
    plans.refresh_views(store)
    assert_both_logs_match(store, [*rows, rows[0]])


def test_views_over_external_log_are_never_emptied(spark, store):
    plans.refresh_views(store, make_log(spark, make_version("a", {"x": 1})))
    with pytest.raises(Exception, match="without entity_href"):
        store.append(make_log(spark, make_version(None, {})))
    plans.refresh_views(store)
    with pytest.raises(ValueError, match="outside log"):
        plans.refresh_views(store, rebuild=True)
    with pytest.raises(ValueError, match="outside log"):
        plans.compact_log(store, day(1))
    assert store.views.read("order").count() == 1


def test_append_preserves_existing_files(spark, store):
    store.append(make_log(spark, make_version("a", {})))
    files_before = list_data_files(store)
    store.append(make_log(spark, make_version("a", {})))
    assert files_before < list_data_files(store)
    assert_both_logs_match(store, [make_version("a", {})] * 2)


def test_append_rejects_envelope_without_href(spark, store):
    with pytest.raises(Exception, match="without entity_href"):
        store.append(make_log(spark, make_version("a", {}), make_version(None, {})))
    assert_both_logs_match(store, [])


@pytest.mark.parametrize(
    ("table", "step"),
    [
        ("change_log", "_register_partitions"),
        ("copy", "append"),
        ("copy", "_register_partitions"),
    ],
)
def test_retried_append_writes_only_missing_rows(
    spark, store, monkeypatch, table, step
):
    rows = [
        make_version("a", {}),
        make_version("a", {}),
        make_version("b", None, entity_id=None),
    ]
    monkeypatch.setattr(getattr(store, table), step, stop)
    with pytest.raises(SimulatedCrash):
        store.append(make_log(spark, *rows[1:]), "load-1")

    restarted_store = Store(spark, store.database.location)
    for _ in range(2):
        restarted_store.append(make_log(spark, *rows), "load-1")
        assert_both_logs_match(restarted_store, rows)


def test_append_ignores_orphaned_task_output_from_killed_write(spark, store):
    rows = [make_version("a", {}), make_version("b", {})]
    store.append(make_log(spark, rows[0]), "load-1")
    # Simulate the files left when the process dies after task commit but before job commit.
    task_dir = Path("_temporary/0/task_202401010000_0001_m_000000")
    for path in list_data_files(store):
        partition = path.parent
        is_log_partition = partition.name.startswith("load_id=")
        orphan_dir = (
            partition / task_dir
            if is_log_partition
            else partition.parent / task_dir / partition.name
        )
        orphan_dir.mkdir(parents=True, exist_ok=True)
        (orphan_dir / f"part-left-{path.name}").write_bytes(path.read_bytes())

    store.append(make_log(spark, *rows), "load-1")
    assert_both_logs_match(store, rows)


def test_rows_are_stored_once_after_copy_is_dropped(spark, store):
    rows = [make_version("a", {"x": 1}), make_version("a", {"x": 2}, 2)]
    store.append(make_log(spark, rows[0]))
    plans.refresh_views(store, rebuild=False)
    store.drop_copy()
    store.append(make_log(spark, rows[1]))
    plans.refresh_views(store)

    assert not any("log_by_type" in str(path) for path in list_data_files(store))
    assert_both_logs_match(store, rows)
    assert reopen_with_empty_catalog(store).views.read("order").first().x == "2"

    store.rebuild_copy()
    assert store.keeps_copy
    assert store.views.read("order").first().x == "2"


def test_tables_and_view_schemas_persist_across_sessions(spark, store, caplog):
    store.append(make_log(spark, make_version("a", {"x": 1})))
    plans.refresh_views(store, rebuild=False)

    reopened_store = reopen_with_empty_catalog(store)
    reopened_store.append(make_log(spark, make_version("a", {"x": 2, "y": 3}, 2)))
    assert plans.refresh_views(reopened_store) == []
    assert_same_rows(reopened_store.views.read("order"), [("a", "1", day(2), "2")])

    files_before = list_data_files(store)
    assert not reopened_store.reset(full=True).finished
    assert {
        path for path in files_before if "change_log" in str(path)
    } <= list_data_files(store)
    assert "left for you to remove" in caplog.text
    assert reopen_with_empty_catalog(reopened_store).database.names() == set()


def test_tables_from_previous_run_are_retired_not_deleted(spark, store, monkeypatch):
    store.append(make_log(spark, make_version("a", {}), make_version("a", {})))
    files_before = list_data_files(store)
    monkeypatch.setattr("logloom.store.tables._created_in_this_run", set())
    removal = plans.compact_log(store, day(1))
    assert_both_logs_match(store, [make_version("a", {})])
    assert files_before < list_data_files(store)
    assert not removal.finished

    for table in removal.leftovers:
        store.sql(f"DROP TABLE {table}")
    assert not files_before & list_data_files(store)
    assert store.retired() == {}
    assert store.reset(full=True).finished


def test_cli_reports_incomplete_reset(spark, store, monkeypatch, capsys):
    store.append(make_log(spark, make_version("a", {})))
    monkeypatch.setattr("logloom.store.tables._created_in_this_run", set())
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["reset", store.database.location, "--full"])
    assert exc_info.value.code == cli.EXIT_INCOMPLETE
    assert "change_log__v1" in capsys.readouterr().out


def test_interrupted_erasure_completes_on_retry(spark, store, monkeypatch):
    # The email address is synthetic test data.
    retained_rows = [
        make_version(
            "key", {"ann@example.com": 1, "text": "to ann@example.com", "blank": " "}
        ),
        make_version("overwritten", '{"x": {"k": "ann@example.com", "k": "z"}}'),
        make_version("unreadable", '{"k": "ann@example.com"'),
    ]
    matching_row = make_version(
        "ann", {"x": [{"k": " Ann@Example.com "}], "y": "ann@example.com"}
    )
    erased_rows = [
        matching_row,
        matching_row,
        make_version("ann", {}, 2),
        make_version("bare", '"ann@example.com"'),
    ]
    store.append(make_log(spark, *retained_rows, *erased_rows), "load-1")
    values_df = create_local_df(
        spark, [["ANN@example.com"], [None], ["  "]], "value string"
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store.copy, "_publish", stop)
        assert_same_rows(
            find_entities_containing(store.log(), values_df),
            [("order", "ann", 2), ("order", "bare", 1)],
        )
        plans.erase_entities(store, values_df)

    assert plans.erase_entities(store, values_df).removal.finished
    store.append(make_log(spark, *retained_rows, *erased_rows), "load-1")
    assert_both_logs_match(store, retained_rows)
    assert sum(
        pq.read_metadata(path).num_rows for path in list_data_files(store)
    ) == 2 * len(retained_rows)


def test_rollback_removes_only_rows_from_given_runs(spark, store):
    retained_rows = [make_version("same", {"x": 1}), make_version("changed", {"x": 1})]
    rolled_back_rows = [
        retained_rows[0],
        make_version("changed", {"x": 2}, 2),
        make_version("new", {}),
        make_version("new", {}),
    ]
    for run_id, rows in ((1, retained_rows), (2, rolled_back_rows)):
        store.append(make_log(spark, *rows).withColumn("run_id", lit(run_id)))
    runs_df = create_local_df(spark, [[2], [3]], "run_id bigint")
    assert_same_rows(
        plans.roll_back_runs(store, runs_df).report.drop(
            "entity_type", "entity_id", "event_moment"
        ),
        [
            ("same", 1, 1, '{"x": 1}', "unchanged"),
            ("changed", 1, 1, '{"x": 1}', "reverted"),
            ("new", 2, 0, None, "removed"),
        ],
    )
    assert plans.roll_back_runs(store, runs_df).report.isEmpty()
    assert_both_logs_match(store, retained_rows)


@pytest.mark.parametrize(
    ("table", "step"),
    [("change_log", "_publish"), ("change_log", "_discard"), ("copy", "_publish")],
)
def test_retried_masking_does_not_double_hash(spark, store, monkeypatch, table, step):
    store.append(
        make_log(
            spark, make_version("a", {"x": "a", "y": "b"}), make_version("b", "[]")
        )
    )
    rules_df = create_local_df(
        spark, [("order", "x"), ("order", "y")], MASK_RULE_SCHEMA
    )
    monkeypatch.setattr(getattr(store, table), step, stop)
    with pytest.raises(SimulatedCrash):
        plans.mask_stored_log(store, rules_df.where("json_key = 'x'"))
    assert store.log().count() == store.log_by_type().count() == 2

    restarted_store = Store(spark, store.database.location)
    plans.mask_stored_log(restarted_store, rules_df)
    masked_payload = f'{{"x":"{sha256("a")}","y":"{sha256("b")}"}}'
    assert_both_logs_match(
        restarted_store, [make_version("a", masked_payload), make_version("b", None)]
    )
    assert (
        len({name for name in restarted_store.database.names() if "__v" in name}) == 2
    )


def test_compaction_is_idempotent(spark, store):
    retained_rows = [
        make_version("a", {"x": 2}, 2, label="update"),
        make_version("a", {"x": 3}, 5, label="resync"),
    ]
    dropped_rows = [
        make_version("a", {"x": 1}, 1),
        make_version("a", {"x": 2}, 2),
        make_version("a", {"x": 3}, 5),
    ]
    store.append(make_log(spark, *retained_rows, *dropped_rows))
    for _ in range(2):
        plans.compact_log(store, day(5))
        assert_both_logs_match(store, retained_rows)


def test_reset_drops_only_store_owned_objects(spark, store):
    store.append(make_log(spark, make_version("a", {"x": 1})))
    plans.refresh_views(store, rebuild=False)
    store.sql("CREATE VIEW current_affairs AS SELECT 1 AS one")
    for statement in ("SELECT 1 AS one", "SELECT x FROM current_order"):
        plans.save_report(store, "report", statement)

    store.reset()
    assert not store.database.has("current_order")
    assert store.log().count() == 1

    for _ in range(2):
        store.reset(full=True)
    assert store.database.names() == {"current_affairs", "report", "report__v2"}
    assert {path.parent.name for path in list_data_files(store)} == {"report__v2"}
    assert store.sql("SELECT x FROM report").first().x == "1"


def test_rejects_name_conflicts_and_invalid_load_ids(spark, store, tmp_path):
    store.append(make_log(spark, make_version("a", {"x": 1})))
    store.sql("CREATE VIEW current_order AS SELECT 1 AS one")
    with pytest.raises(ValueError, match="taken"):
        plans.refresh_views(store, rebuild=False)
    with pytest.raises(ValueError, match="taken"):
        plans.save_report(store, "change_log", "SELECT 1 AS one")
    with pytest.raises(ValueError, match="taken"):
        plans.save_report(store, "current_order", "SELECT 1 AS one")
    with pytest.raises(ValueError, match="lies at"):
        Store(spark, str(tmp_path / "elsewhere"), store.database.name)
    with pytest.raises(ValueError, match="Load ids"):
        store.append(make_log(spark), "../outside")


def test_empty_store_can_be_refreshed_compacted_and_read(store):
    assert plans.refresh_views(store) == []
    plans.compact_log(store, day(1))
    assert (
        store.log().count()
        == store.views.cells().count()
        == store.views.describe().count()
        == 0
    )


def test_failed_replace_preserves_existing_rows(spark, store):
    table = Table(store.database, "numbers", "id bigint")
    table.append(spark.range(3))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(
            table.read().selectExpr("if(id < 2, id, raise_error('stop')) AS id")
        )
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert_same_rows(table.read(), [(10,), (11,), (12,)])


def test_keyed_table_upsert_writes_only_changes_until_compaction(
    spark, store, monkeypatch
):
    def make_amounts_df(*rows):
        return create_local_df(spark, rows, "name string, amount int")

    monkeypatch.setattr(KeyedTable, "MAX_PATCHES", 3)
    table = KeyedTable(store.database, "amounts", make_amounts_df().schema, ["name"])
    table.put(make_amounts_df(("a", 1), ("b", 1), (None, 1)))
    base_files = list_data_files(store)
    table.put(make_amounts_df(("a", 3), (None, 2)))
    table.put(make_amounts_df(("a", 2), ("c", 1)))
    expected_rows = [("a", 2), ("b", 1), ("c", 1), (None, 2)]
    assert_same_rows(store.sql("SELECT * FROM amounts"), expected_rows)
    assert base_files < list_data_files(store)

    files_after_upserts = list_data_files(store)
    table.put(make_amounts_df())
    assert list_data_files(store) == files_after_upserts

    table.put(make_amounts_df(("c", 1)))
    assert_same_rows(table.read(), expected_rows)
    assert spark.read.parquet(*map(str, list_data_files(store))).count() == 4


def test_merge_reads_only_affected_shard(spark, store):
    state = plans.StateTable(store.database, "state")
    state.merge(make_log(spark, *[make_version(str(n), {}, 5) for n in range(40)]))
    hrefs_by_file = {
        path: pq.read_table(path)["entity_href"].to_pylist()
        for path in list_data_files(store)
    }
    other_shard_files = [
        path for path in hrefs_by_file if "7" not in hrefs_by_file[path]
    ]
    for shard_file in other_shard_files:
        # Corrupt the file so that any read that does not prune this shard fails.
        shard_file.write_bytes(b"not parquet")

    updates_df = make_log(spark, make_version("7", {"x": 1}, 6))
    state.merge(updates_df)
    merged_df = state.table.read_near(updates_df).where("entity_href = '7'")
    assert len(other_shard_files) > 10
    assert_same_rows(merged_df.select("event_moment", "outcome"), [(day(6), "updated")])
