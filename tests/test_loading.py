"""Tests for file ingestion, loading and export. All inputs, valid or malformed, are synthetic."""

import json
import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import lit

from logloom import cli, plans, sources
from logloom.model import FEED_SPEC_SCHEMA, MASK_RULE_SCHEMA, SENT_SCHEMA
from logloom.operators.envelopes import to_envelope
from logloom.session import create_local_df
from tests.brute_force import sha256
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    day,
    make_log,
    stop,
    make_version,
    write_jsonl,
)
from tests.test_store import list_data_files

SPECS = [
    ("rocks", "rock", "keyed", "by_date", "id", "id", None),
    ("sun storms+", "storm", "array", None, "code", "code", "start"),
]

ROCKS = {
    "by_date": {
        "2024-01-01": [
            {"id": "1", "name": "A", "size": {"min": 1}},
            {"id": "2", "name": "B"},
        ],
        "2024-01-02": [{"id": "1", "name": "A2"}, {"name": "without an id"}],
    }
}

STORMS = [{"code": "a", "start": "2024-01-03T03:12Z", "links": [{"to": "b"}]}]


@pytest.fixture
def saved(tmp_path):
    folder = tmp_path / "saved"
    (folder / "sun storms+").mkdir(parents=True)
    (folder / "sun storms+" / "7.json").write_bytes(
        json.dumps(STORMS, indent=2).encode() + b"\r\n"
    )
    write_jsonl(
        folder / "2024" / "january.jsonl",
        [
            {"response_id": 1, "feed": "rocks", "body": json.dumps(ROCKS)},
            {"response_id": 2, "feed": "rocks", "body": "<html>"},
        ],
    )
    return folder


def test_reads_json_and_jsonl_responses_verbatim(spark, saved):
    (saved / "sun storms+" / "unnumbered.json").write_text("[]")
    rows = {
        row.response_id: row
        for row in sources.read_responses(spark, str(saved)).collect()
    }
    assert len(rows) == 4
    assert rows[7].feed == "sun storms+"
    assert rows[7].body.encode() == (saved / "sun storms+" / "7.json").read_bytes()
    assert rows[2].source_file.endswith("/2024/january.jsonl")


def test_load_and_publish_is_idempotent(spark, saved, tmp_path):
    specs = create_local_df(spark, SPECS, FEED_SPEC_SCHEMA)
    for _ in range(2):
        store = plans.load_and_publish(
            spark, str(saved), str(tmp_path / "store"), specs
        )
        assert store.log().count() == 4
        assert_same_rows(
            store.views.read("rock"),
            [("1", "1", day(2), "1", "A2", None), ("2", "2", day(1), "2", "B", None)],
        )
        assert_same_rows(
            store.sql(
                "SELECT response_id, date_key, ordinal, reason FROM rejected_records"
            ),
            [(1, "2024-01-02", 2, "no_href"), (2, None, None, "unreadable_body")],
        )
    assert store.views.read("storm").first().event_moment == datetime(2024, 1, 3, 3, 12)


def test_rerun_reads_only_new_files_and_keeps_values_masked(spark, store, saved):
    specs = create_local_df(spark, SPECS, FEED_SPEC_SCHEMA)
    rules = create_local_df(spark, [("rock", "name")], MASK_RULE_SCHEMA)
    assert plans.load_folder(store, str(saved), specs) == (4, 2)
    plans.mask_stored_log(store, rules)
    plans.compact_log(store, day(9))

    # Change the content but keep the size and mtime, to detect a reread of an already loaded file.
    loaded_file = saved / "2024" / "january.jsonl"
    original_stat = loaded_file.stat()
    loaded_file.write_text(loaded_file.read_text().replace("A2", "A3"))
    os.utime(loaded_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    (saved / "sun storms+" / "[8] 100%.json").write_text(
        json.dumps([STORMS[0] | {"code": "b"}])
    )
    assert plans.load_folder(store, str(saved), specs, rules) == (1, 0)
    names = store.sql("SELECT get_json_object(entity_data, '$.name') FROM log_by_type")
    assert_same_rows(names, [(sha256("A2"),), (sha256("B"),), (None,), (None,)])


def test_load_resumes_interrupted_backfill_and_ingests_appended_lines(
    spark, store, tmp_path, monkeypatch
):
    def write_responses(count):
        body = json.dumps(STORMS)
        lines = [
            {"response_id": n, "feed": "sun storms+", "body": body}
            for n in range(count)
        ]
        write_jsonl(tmp_path / "saved" / "all.jsonl", lines)
        return len(body)

    specs = create_local_df(spark, SPECS, FEED_SPEC_SCHEMA)
    folder = str(tmp_path / "saved")
    body_size = write_responses(4)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store.ledger, "append_load", stop)
        plans.load_folder(store, folder, specs, batch_bytes=2 * body_size)
    plans.load_folder(store, folder, specs)
    write_responses(5)
    assert plans.load_folder(store, folder, specs) == (1, 0)
    batches = store.ledger.read().groupBy("run_no", "batch_no").sum("logged_rows")
    assert_same_rows(batches, [(1, 1, 2), (1, 2, 2), (2, 1, 1)])
    assert store.log().count() == store.log_by_type().count() == 5


def test_quarantine_replay_with_corrected_specs_loads_records_once(spark, store, saved):
    bad_specs = create_local_df(
        spark, [(*SPECS[0][:4], "size", "id", None)], FEED_SPEC_SCHEMA
    )
    responses = sources.read_responses(spark, str(saved))
    assert plans.load_responses(store, responses, bad_specs, hold_content=True) == (
        0,
        6,
    )

    specs = create_local_df(spark, SPECS, FEED_SPEC_SCHEMA)
    first_replay = plans.replay_quarantine(store, specs).drop("feed")
    assert_same_rows(first_replay, [(1, 4, 3, 1), (2, 1, 0, 1), (7, 1, 1, 0)])
    second_replay = plans.replay_quarantine(store, specs).drop("feed")
    assert_same_rows(second_replay, [(1, 1, 0, 1), (2, 1, 0, 1)])
    assert store.log_by_type().count() == 4
    assert_same_rows(
        store.sql("SELECT ordinal, reason, content FROM rejected_records"),
        [
            (2, "no_href", '{"name":"without an id"}'),
            (None, "unreadable_body", "<html>"),
        ],
    )


def test_fields_masked_at_load_are_not_masked_again(spark, store, saved):
    specs = create_local_df(spark, SPECS, FEED_SPEC_SCHEMA)
    rules = create_local_df(spark, [("rock", "name")], MASK_RULE_SCHEMA)
    result = plans.load_responses(
        store, sources.read_responses(spark, str(saved)), specs, rules
    )
    plans.mask_stored_log(store, rules)
    names = store.sql(
        "SELECT get_json_object(entity_data, '$.name') name FROM change_log"
    ).dropna()
    assert result == (4, 2)
    assert store.sql("SELECT count(content) FROM rejected_records").first()[0] == 0
    assert_same_rows(names, [(sha256(name),) for name in ("A", "B", "A2")])


def test_invalid_envelope_lines_are_quarantined(spark, store, tmp_path):
    valid = {"entity_href": "a", "entity_type": "order", "event_moment": "2024-01-01"}
    truncated_line = json.dumps(valid)[:-1] + ', "entity_data": "{'
    lines = map(
        json.dumps,
        [valid | {"entity_data": {"x": 1.1}}, valid | {"entity_type": "None"}],
    )
    (tmp_path / "sent").mkdir()
    (tmp_path / "sent" / "1.jsonl").write_text("\n".join([*lines, truncated_line]))

    envelopes = sources.read_envelopes(spark, str(tmp_path / "sent"))
    assert plans.load_envelopes(store, envelopes) == (1, 2)
    assert_same_rows(store.log(), [make_version("a", {"x": 1.1}, entity_id=None)])
    assert_same_rows(
        store.sql("SELECT no_type, unparsed_line FROM rejected_envelopes"),
        [(True, None), (True, truncated_line)],
    )


def test_empty_batch_is_a_no_op(spark, store):
    assert plans.load_envelopes(store, create_local_df(spark, [], SENT_SCHEMA)) == (
        0,
        0,
    )
    assert store.database.names() == set()


def test_watermark_is_committed_only_after_successful_load(spark, store, monkeypatch):
    rows = [make_version("a", {}, 1), make_version("b", {}, 2)]

    def run_incremental_load(*source_rows):
        return plans.load_new_rows(
            store,
            "nightly",
            make_log(spark, *source_rows),
            "event_moment",
            lambda batch_df, load_id: plans.load_envelopes(store, batch_df, load_id),
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store.progress, "append", stop)
        run_incremental_load(rows[0])
    assert run_incremental_load(*rows) == ("nightly", 1, 2, 2, 2, 1, day(2))
    assert run_incremental_load(*rows) == ("nightly", 1, 0, 0, 2, 1, day(2))
    assert store.log_by_type().count() == 2
    assert store.progress.read().count() == 1

    for data_file in list_data_files(store):
        if "change_log__v1" in data_file.parts:
            # Corrupt the file on purpose so that any read of a previous load fails.
            data_file.write_bytes(b"not parquet")
    assert run_incremental_load(*rows, make_version("a", {}, 3, "deal")) == (
        "nightly",
        2,
        1,
        1,
        3,
        2,
        day(3),
    )


@pytest.mark.parametrize(
    ("moment", "expected"),
    [
        (date(2024, 1, 2), day(2)),
        ("2024-01-02T05:00+05:00", day(2)),
        (
            datetime(2024, 3, 10, 2, 30, 0, 7, timezone.utc),
            datetime(2024, 3, 10, 2, 30, 0, 7),
        ),
    ],
)
def test_to_envelope_normalizes_event_time_to_utc(spark, moment, expected):
    records = spark.range(1).withColumn("code", lit(None).cast("int"))
    envelopes = to_envelope(
        records,
        href="id",
        entity_id="code",
        entity_type=lit("t"),
        moment=lit(moment),
        null_text="None",
    )
    assert_same_rows(
        envelopes, [("0", "None", "t", '{"id":0,"code":null}', "None", expected)]
    )


def test_jdbc_append_preserves_existing_rows(spark, tmp_path):
    rows = [
        make_version("a", "Ж😀" * 40_000, entity_id=""),
        make_version("b", None, 9, entity_id=None),
    ]
    table = sources.JdbcTable(
        f"jdbc:derby:{tmp_path}/db;create=true", "exported", connections=3
    )
    table.append(make_log(spark, *rows), batch_rows=1)
    table.append(make_log(spark, *rows))
    assert_same_rows(table.read(spark, day(3), day(4)), rows * 2)


@pytest.mark.parametrize(
    ("scheme", "columns"),
    [
        ("mysql", "`data` LONGTEXT CHARACTER SET utf8mb4, `moment` DATETIME(6)"),
        ("sqlserver", '"data" NVARCHAR(MAX), "moment" DATETIME2(6)'),
        ("oracle:thin", '"data" NCLOB, "moment" TIMESTAMP(6)'),
        ("postgresql", '"data" TEXT, "moment" TIMESTAMP(6)'),
        ("other", '"data" CLOB, "moment" TIMESTAMP(6)'),
    ],
)
def test_jdbc_ddl_uses_lossless_column_types(spark, scheme, columns):
    schema = create_local_df(spark, [], "data string, moment timestamp_ntz").schema
    table = sources.JdbcTable(f"jdbc:{scheme}://db.invalid", "log")
    assert table.definition(schema) == f"CREATE TABLE log ({columns})"


def test_cli_loads_responses_and_runs_sql(spark, saved, tmp_path, capsys):
    specs = create_local_df(spark, SPECS, FEED_SPEC_SCHEMA)
    write_jsonl(tmp_path / "specs.jsonl", [row.asDict() for row in specs.collect()])
    store_path = str(tmp_path / "store")
    cli.main(
        [
            "load-responses",
            store_path,
            str(saved),
            "--specs",
            str(tmp_path / "specs.jsonl"),
        ]
    )
    cli.main(
        ["sql", store_path, "SELECT name FROM current_rock WHERE entity_href = '1'"]
    )
    assert "A2|" in capsys.readouterr().out
