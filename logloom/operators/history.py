"""Entity version history and change tracking.

These jobs process each entity's versions in order. They use `OrderedGroups`, so a hot entity with a
large share of the log is spread across many tasks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    map_filter,
    map_zip_with,
    sequence,
    struct,
    transform,
    when,
)

from logloom.functions import nodes
from logloom.functions.hashes import fingerprint
from logloom.functions.moments import seconds_between
from logloom.functions.payloads import json_scalar
from logloom.model import ENTITY, VERSION, VERSION_ORDER
from logloom.operators.ordered_groups import OrderedGroups
from logloom.operators.state import (
    get_latest_per_period,
    timed_versions,
    version_struct,
)
from logloom.session import materialize

_ARRIVAL_ORDER = ("sent_at", "envelope_id")


def _entity_timelines(log: DataFrame) -> OrderedGroups:
    """Group versions by entity, one per distinct timestamp, oldest first."""
    return OrderedGroups.of(
        log.select(*VERSION), ENTITY, ["event_moment"], timed_versions
    )


def _filter_changed_versions(timelines: OrderedGroups, *columns: str) -> OrderedGroups:
    """Keep first versions and those that differ from the previous version in any of `columns`."""
    value = struct(*columns)
    return timelines.with_previous("previous", value).where(
        ~value.eqNullSafe(col("previous"))
    )


def rank_history(log: DataFrame) -> DataFrame:
    """Sort all rows by entity, newest first, and add `version_rank` (1 is the current version)."""
    newest_first = [desc(name) for name in VERSION_ORDER]
    versions = OrderedGroups.of(log.select(*VERSION), ENTITY, newest_first)
    return (
        versions.with_position("version_rank").rows().orderBy(*ENTITY, "version_rank")
    )


def build_version_intervals(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history table with `version_no`, `valid_from` and `valid_to`.

    Versions that repeat the previous id and payload are dropped. The last interval is open-ended.
    """
    return (
        _filter_changed_versions(_entity_timelines(log), "entity_id", "entity_data")
        .with_position("version_no")
        .with_next("valid_to", col("event_moment"))
        .rows()
        .withColumnRenamed("event_moment", "valid_from")
        .select(
            *ENTITY, "version_no", "entity_id", "entity_data", "valid_from", "valid_to"
        )
    )


def get_field_changes(log: DataFrame) -> DataFrame:
    """Return an audit trail with one row per version and top-level key whose cell value changed."""
    members = coalesce(nodes.parse_object("entity_data"), create_map())
    versions = (
        _entity_timelines(log)
        .with_column("members", members)
        .drop("entity_id", "entity_data")
        .with_previous("previous", col("members"))
        .rows()
    )
    pairs = map_zip_with(
        "previous",
        "members",
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    raw_diffs = map_filter(pairs, lambda _, pair: ~pair.old.eqNullSafe(pair.new))

    def to_cells(entry: Column) -> Column:
        return struct(
            entry.json_key.alias("json_key"),
            nodes.cell(entry.node.old).alias("old_cell"),
            nodes.cell(entry.node.new).alias("new_cell"),
        )

    return versions.select(
        *ENTITY,
        "event_moment",
        inline(transform(nodes.get_entries(raw_diffs), to_cells))
    ).where(~col("old_cell").eqNullSafe(col("new_cell")))


def compute_status_durations(log: DataFrame, status_key: str = "status") -> DataFrame:
    """Aggregate the time spent in each status, grouped by type and next status.

    An interval runs from the version that sets a status to the first version with a different one.
    Open intervals are excluded.
    """
    statuses = _entity_timelines(log).with_column(
        "status", json_scalar("entity_data", status_key)
    )
    intervals = (
        _filter_changed_versions(statuses.drop("entity_id", "entity_data"), "status")
        .with_next("next", struct("status", "event_moment"))
        .rows()
        .where(col("status").isNotNull() & col("next").isNotNull())
    )
    seconds = seconds_between(col("event_moment"), col("next.event_moment"))
    return intervals.groupBy(
        "entity_type", "status", col("next.status").alias("next_status")
    ).agg(
        count("*").alias("spells"),
        F.sum(seconds).alias("total_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


def compute_daily_status_counts(
    log: DataFrame, start_date: date, end_date: date, status_key: str = "status"
) -> DataFrame:
    """Count entities per type and status at the end of each day in a date range.

    No snapshots are built. Each transition emits +1 for the new status and -1 for the old one, and
    running sums of these deltas give the counts. Window partitions hold at most one row per day.
    """
    day = col("event_moment").cast("date")
    daily_latest = get_latest_per_period(
        log.where(day <= end_date), greatest(day, lit(start_date)).alias("day")
    )
    deltas = (
        daily_latest.select(
            *ENTITY, "day", json_scalar("entity_data", status_key).alias("entered")
        )
        .withColumn(
            "exited", lag("entered").over(Window.partitionBy(*ENTITY).orderBy("day"))
        )
        .where(~col("entered").eqNullSafe(col("exited")))
        .selectExpr(
            "entity_type", "day", "stack(2, entered, 1, exited, -1) AS (status, change)"
        )
        .where(col("status").isNotNull())
    )
    status_window = Window.partitionBy("entity_type", "status").orderBy("day")
    interval_end = coalesce(date_sub(lead("day").over(status_window), 1), lit(end_date))
    return (
        deltas.groupBy("entity_type", "status", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {"entities": F.sum("change").over(status_window), "until": interval_end}
        )
        .where(col("entities") > 0)
        .withColumn("snapshot_date", explode(sequence("day", "until")))
        .select("snapshot_date", "entity_type", "status", "entities")
    )


def build_change_feed(log: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Classify each valid envelope's effect on current state, given the log and earlier arrivals.

    `effect` is 'new' for an unknown entity, 'replay' for a known version, 'update' for a version
    that supersedes all previous ones, and otherwise 'late'. Rows already in the log have null
    arrival columns, so they sort first.
    """
    incoming = envelopes.select(*VERSION, *_ARRIVAL_ORDER)
    first_occurrences = (
        incoming.unionByName(log.select(*VERSION), allowMissingColumns=True)
        .groupBy(fingerprint(*VERSION))
        .agg(F.min(struct(*_ARRIVAL_ORDER)).envelope_id.alias("envelope_id"))
        .where(col("envelope_id").isNotNull())
        .select("envelope_id", lit(True).alias("is_first"))
    )
    # Spark would push this join below a ranking window and shuffle all versions of a hot entity.
    affected_state = get_latest_per_period(log).join(
        incoming.select(*ENTITY).distinct(), list(ENTITY), "semi"
    )
    with_state = incoming.unionByName(
        materialize(affected_state), allowMissingColumns=True
    )
    compared = (
        OrderedGroups.of(with_state, ENTITY, _ARRIVAL_ORDER)
        .with_greatest_before("best", version_struct())
        .rows()
        .where(col("envelope_id").isNotNull())
        .withColumn("wins", version_struct() > col("best"))
        .withColumn("previous_moment", col("best.event_moment"))
    )
    effect = (
        when(col("previous_moment").isNull(), "new")
        .when(col("is_first").isNull(), "replay")
        .when(col("wins"), "update")
        .otherwise("late")
    )
    return compared.join(first_occurrences, "envelope_id", "left").select(
        "envelope_id",
        *ENTITY,
        "event_moment",
        effect.alias("effect"),
        "previous_moment"
    )
