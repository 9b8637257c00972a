"""Entity graphs: parent hierarchies within a type, and connected components over shared ids.

Both jobs shorten paths by a constant factor per iteration instead of traversing one edge at a time,
and neither has a depth limit. Every iteration is materialized, so losing an executor only requires
recomputing part of one.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from logloom.model import ENTITY, MISSING_TEXT
from logloom.operators.flatten import flatten_payload
from logloom.operators.skew import salted_join
from logloom.operators.state import get_latest_state, scan_type
from logloom.session import materialize


def _extend_paths(
    pending: DataFrame, all_paths: DataFrame, row_count: int
) -> DataFrame:
    """Extend each pending path with the path that starts at its `next_href` (pointer jumping)."""
    next_paths = all_paths.select(
        col("entity_href").alias("next_href"),
        struct("top_href", "next_href", "depth", "outcome").alias("ahead"),
    )
    return salted_join(
        pending, next_paths, ["next_href"], row_count=row_count
    ).selectExpr(
        "entity_href",
        "parent_href",
        "coalesce(ahead.top_href, top_href) AS top_href",
        "ahead.next_href",
        "depth + coalesce(ahead.depth + 1, 0) AS depth",
        "coalesce(outcome, if(ahead IS NULL, 'orphaned', ahead.outcome)) AS outcome",
    )


def resolve_ancestry(
    log: DataFrame, entity_type: str, parent_key: str = "parent"
) -> DataFrame:
    """Resolve each current entity's topmost ancestor by following parent references.

    `outcome` is 'rooted' if the path ends at an entity without a parent and 'orphaned' if it ends
    at one whose parent is unknown; `top_href` is that entity and `depth` the distance to it. A path
    that never ends is 'cyclic'. Path lengths at least double per iteration. If an iteration
    resolves no path, only cyclic ones remain, as the shortest finite path would have been resolved.
    """
    state = get_latest_state(scan_type(log, entity_type))
    paths = materialize(
        flatten_payload(state, {parent_key: "parent_href"}, ["entity_href"])
    )
    paths = paths.withColumns(
        {
            "top_href": col("entity_href"),
            "next_href": col("parent_href"),
            "depth": lit(0),
            "outcome": when(col("parent_href").isNull(), "rooted"),
        }
    )
    is_pending = col("outcome").isNull()
    resolved = paths.where(~is_pending)
    pending = paths.where(is_pending)
    pending_count = pending.count()
    previous_count = None
    while pending_count not in (0, previous_count):
        paths = materialize(
            _extend_paths(pending, resolved.unionByName(pending), pending_count)
        )
        resolved = resolved.unionByName(paths.where(~is_pending))
        pending = paths.where(is_pending)
        pending_count, previous_count = pending.count(), pending_count

    cyclic = pending.select(
        "entity_href", "parent_href", lit("cyclic").alias("outcome")
    )
    return resolved.select(
        "entity_href", "parent_href", "outcome", "top_href", "depth"
    ).unionByName(cyclic, allowMissingColumns=True)


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Contract each batch of edges into star graphs with union-find to save iterations."""

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find_root(node: tuple[str, str]) -> tuple[str, str]:
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for batch in batches:
            parents = {}
            for entity_type, high, low in zip(*batch.to_pydict().values()):
                low_root, high_root = sorted(
                    [find_root((entity_type, high)), find_root((entity_type, low))]
                )
                if low_root != high_root:
                    parents[high_root] = low_root
            stars = [
                dict(zip(batch.schema.names, (*node, find_root(node)[1])))
                for node in parents
            ]
            yield pa.RecordBatch.from_pylist(stars, batch.schema)

    return edges.mapInArrow(to_stars, edges.schema)


def _with_min_neighbour(edges: DataFrame, endpoint: str, edge_count: int) -> DataFrame:
    """Add `least`, the minimum lower neighbour of each edge's `endpoint`, or null if none."""
    min_neighbours = edges.groupBy("entity_type", col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    return salted_join(
        edges, min_neighbours, ["entity_type", endpoint], row_count=edge_count
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire `(entity_type, high, low)` edges until every node points to its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step increases the edge count.
    """
    edges = materialize(_contract_locally(edges).withColumn("moved", lit(True)))
    while True:
        edge_count, changed = edges.agg(count("*"), bool_or("moved")).first()
        if not changed:
            return edges.drop("moved")
        large_star_edges = _with_min_neighbour(edges, "low", edge_count).select(
            "entity_type",
            "high",
            coalesce("least", "low").alias("low"),
            col("least").isNotNull().alias("moved"),
        )
        is_min_edge = col("low") == col("least")
        edges = materialize(
            _with_min_neighbour(large_star_edges, "high", edge_count)
            .groupBy(
                "entity_type",
                when(is_min_edge, col("high")).otherwise(col("low")).alias("high"),
                col("least").alias("low"),
            )
            .agg(bool_or(col("moved") | ~is_min_edge).alias("moved"))
        )


def find_identity_clusters(log: DataFrame) -> DataFrame:
    """Cluster entities of the same type that ever shared an id, directly or transitively.

    Returns each entity with its cluster's minimum href and size. Entities sharing an id are linked
    to their minimum href rather than pairwise, so a widely shared id adds one edge per entity.
    """
    id_keys = ["entity_type", "entity_id"]
    entity_ids = materialize(log.select(*ENTITY, "entity_id").distinct())
    valid_ids = entity_ids.where(col("entity_id") != MISSING_TEXT)
    shared_ids = (
        valid_ids.groupBy(*id_keys)
        .agg(F.min("entity_href").alias("low"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    stars = _contract_to_stars(
        salted_join(valid_ids, shared_ids, id_keys, "inner")
        .select("entity_type", col("entity_href").alias("high"), "low")
        .where(col("high") != col("low"))
        .distinct()
    )
    cluster_sizes = stars.groupBy("entity_type", "low").agg(
        (count("*") + 1).alias("size")
    )
    clustered = (
        salted_join(stars, cluster_sizes, ["entity_type", "low"])
        .unionByName(cluster_sizes.withColumn("high", col("low")))
        .withColumnRenamed("high", "entity_href")
    )
    return (
        entity_ids.select(*ENTITY)
        .distinct()
        .join(clustered, list(ENTITY), "left")
        .select(
            *ENTITY,
            coalesce("low", "entity_href").alias("cluster_href"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )
