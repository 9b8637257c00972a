"""Scalability tests: balanced partitions, minimal shuffles and pruned scans."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    input_file_name,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from logloom import plans, session
from logloom.functions.moments import timestamp_literal
from logloom.model import ENVELOPE
from logloom.operators import estimates, graphs, masking, skew
from logloom.operators.ordered_groups import OrderedGroups
from logloom.queries import payloads, privacy, records, versions, views
from tests.helpers import (
    assert_same_rows,
    day,
    make_log,
    get_physical_plan,
    make_version,
)


def max_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Return 2000 skewed rows: 80% have a null key and 10% have key 0."""
    return spark.range(0, 2000, 1, 8).selectExpr(
        "id",
        "CASE WHEN id % 10 < 8 THEN NULL WHEN id % 10 = 8 THEN 0 ELSE id DIV 50 END AS key",
        "if(id % 700 = 3, hash(id), NULL) AS rare",
    )


@pytest.mark.usefixtures("small_tasks")
def test_split_groups_match_native_window_functions(skewed):
    split_groups = (
        OrderedGroups.of(skewed, ["key"], [desc("id")])
        .with_position("place")
        .with_greatest_before("greatest", col("rare"))
        .where(~col("id").between(400, 1400))
        .with_position("kept_place")
        .with_previous("previous", col("id"))
        .with_next("next", col("id"))
    )
    window = Window.partitionBy("key").orderBy(desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = (
        skewed.select(
            "*", row_number().over(window), F.max("rare").over(preceding_window)
        )
        .where(~col("id").between(400, 1400))
        .select("*", *[f.over(window) for f in (row_number(), lag("id"), lead("id"))])
    )
    assert split_groups.blocks is not None
    assert_same_rows(split_groups.rows(), expected)


@pytest.mark.usefixtures("small_tasks")
def test_duplicate_rows_are_numbered_across_partitions(spark):
    df = spark.range(0, 2000, 1, 16).selectExpr(
        "sign(id + 1) AS key", "sign(id + 2) AS value"
    )
    numbered_df = OrderedGroups.of(df, ["key"], ["value"]).with_position("place").rows()
    assert sorted(row.place for row in numbered_df.collect()) == list(range(1, 2001))
    assert max_partition_fraction(numbered_df) < 0.4


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("how", ["left", "anti"])
def test_salted_join_is_balanced_and_matches_unsalted_join(
    spark, skewed, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    lookup_df = spark.range(20).selectExpr("id AS key", "id * 2 AS value")
    joined_df = skew.salted_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.usefixtures("small_tasks")
def test_skewed_entity_type_is_written_by_multiple_tasks(spark, store):
    df = spark.range(0, 2000, 1, 16).select(
        *map(lit, make_version("a", {}, label="x")[:5])
    )
    log = df.toDF(*ENVELOPE[:5]).withColumn("event_moment", timestamp_literal(day(1)))
    store.rebuild_copy(log)
    per_file = (
        store.log_by_type()
        .select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    assert max(row["count"] for row in per_file.collect()) < 800


def test_missing_rows_matches_except_all(skewed, monkeypatch):
    monkeypatch.setattr(skew, "_COPIES_PER_TASK", 7)
    source = skewed.select("key")
    target = skewed.where("id % 3 = 0").selectExpr("key * 2 AS key")
    assert_same_rows(skew.missing_rows(source, target), source.exceptAll(target))


def test_broadcast_hint_respects_row_threshold(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "_BROADCAST_ROWS", 10)
    for num_rows, is_broadcast in ((10, True), (11, False)):
        joined_df = spark.range(100).join(
            skew.broadcast_if_small(spark.range(num_rows)), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == num_rows


def test_long_chain_of_shared_ids_forms_one_cluster(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    hrefs = [f"{n:03}" for n in random.Random(1).sample(range(200), 200)]
    chain = [
        make_version(h, {}, entity_id=str(i))
        for n, h in enumerate(hrefs)
        for i in (n, n + 1)
    ]
    clusters = graphs.find_identity_clusters(
        make_log(spark, *chain, make_version("000", {}, 1, "deal"))
    )
    expected = [("order", href, "000", 200) for href in hrefs] + [
        ("deal", "000", "000", 1)
    ]
    assert_same_rows(clusters, expected)


def test_resolve_ancestry_handles_deep_trees_and_long_cycles(spark):
    tree = [
        make_version(f"t{n}", {"parent": f"t{n - 1}" if n else None})
        for n in range(600)
    ]
    cycle = [make_version(f"c{n}", {"parent": f"c{(n + 1) % 100}"}) for n in range(110)]
    ancestry = graphs.resolve_ancestry(make_log(spark, *tree, *cycle), "order").drop(
        "parent_href"
    )
    expected = [(f"t{n}", "rooted", "t0", n) for n in range(600)]
    assert_same_rows(
        ancestry, expected + [(f"c{n}", "cyclic", None, None) for n in range(110)]
    )


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    log = spark.range(0, 300_000, 1, 6).selectExpr(
        "'a b' AS entity_type",
        "CASE WHEN id % 1000 = 0 THEN 'spread out' WHEN id < 400 THEN 'early' "
        "WHEN id % 2100 = 1 THEN 'too rare' ELSE string(id) END AS entity_href",
        "TIMESTAMP_NTZ '2024-01-01' AS event_moment",
    )
    hot_counts = {
        row.entity_href: row.approx_rows
        for row in estimates.find_hot_entities(log).collect()
    }
    assert hot_counts == pytest.approx({"spread out": 300, "early": 399}, abs=150)
    for row in estimates.estimate_entity_counts(log).collect():
        assert row.approx_entities == pytest.approx(299_162, rel=0.05)


def test_empty_log_has_no_hot_entities(spark):
    assert estimates.find_hot_entities(make_log(spark)).collect() == []


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (views.entity_view, 1),
        (versions.latest_state, 1),
        (versions.version_intervals, 1),
        (versions.field_changes, 1),
        (versions.status_durations, 2),
        (privacy.mask_fields, 0),
        (records.explode_keyed_records, 0),
    ],
)
def test_plan_has_expected_shuffle_count_and_stays_in_jvm(
    spark, tables, query, shuffles
):
    plan = get_physical_plan(query(spark, tables.folder))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        views.entity_view,
        versions.field_changes,
        versions.status_durations,
        versions.daily_status_counts,
        payloads.payload_keys,
        payloads.schema_drift,
        payloads.view_fill_rates,
        payloads.infer_column_types,
        privacy.mask_fields,
        privacy.masking_leak_audit,
        privacy.pseudonym_join,
    ],
)
def test_each_payload_is_parsed_once(spark, tables, configure, query):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    plan = get_physical_plan(query(spark, tables.folder), "formatted")
    assert plan.count("from_json(ArrayType(MapType") == 1


def test_old_versions_are_pruned_before_single_shuffle(spark, tables, store):
    store.append(make_log(spark, make_version("a", {"x": 1})))
    plans.refresh_views(store, rebuild=False)
    filtered_view = store.sql(
        "SELECT x FROM current_order WHERE x > '0' AND entity_id > ''"
    )
    for df in (versions.latest_state(spark, tables.folder), filtered_view):
        _, pre_shuffle_plan = get_physical_plan(df).split("Exchange hashpartitioning")
        assert "WindowGroupLimit" in pre_shuffle_plan


def test_scratch_space_uses_configured_checkpoint_dir(
    spark, monkeypatch, configure, tmp_path
):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.logloom.test.checkpoints")
    with monkeypatch.context() as cluster_patch, pytest.raises(
        ValueError, match="executors share"
    ):
        cluster_patch.setattr(spark.sparkContext, "master", "yarn")
        cluster_patch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        session.create_scratch_folder(spark, "test")

    configure({session.CHECKPOINT_SETTING: str(tmp_path)})
    assert all(
        str(tmp_path) in path
        for path in session.materialize(spark.range(1)).inputFiles()
    )


def test_search_for_many_values_materializes_few_false_positives(spark, monkeypatch):
    materialized_counts = []

    def materialize_and_count(df):
        materialized_df = session.materialize(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(skew, "_BROADCAST_ROWS", 5)
    monkeypatch.setattr(masking, "materialize", materialize_and_count)
    rows = [
        make_version(str(n), {key: f" {key}{n}" for key in "aAbcdefghi"})
        for n in range(500)
    ]
    search_values = spark.range(20).selectExpr("concat('A', id) AS value")
    matches = masking.find_entities_containing(
        make_log(spark, *rows, rows[0]), search_values
    )
    assert_same_rows(matches, [("order", str(n), 1 + (n == 0)) for n in range(20)])
    assert sum(materialized_counts) < 250


@pytest.mark.parametrize("cells", [1, 1 << 20])
def test_bloom_anti_join_is_exact_at_any_filter_saturation(
    spark, skewed, monkeypatch, cells
):
    monkeypatch.setattr(skew, "_MAX_CELLS", cells)
    excluded_keys = spark.range(0, 600, 3).selectExpr("nullif(id, 3) AS key")
    expected = skewed.join(excluded_keys, "key", "anti").select(*skewed.columns)
    assert_same_rows(skew.bloom_anti_join(skewed, excluded_keys, ["key"]), expected)
