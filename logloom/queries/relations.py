"""Queries for relationships between entities."""

from pyspark.sql import DataFrame, SparkSession

from logloom import plans
from logloom.operators import graphs, links
from logloom.queries import shared_sql as sql
from logloom.queries.inputs import change_log, create_scratch_store

DANGLING_REFERENCES_SQL = f"""
    SELECT link.*
    FROM (
      SELECT entity_type, entity_href, json_key AS target_type, {sql.scalar_text("item")} AS target_href
      FROM {sql.fields(sql.latest_versions())}
      WHERE json_key IN (SELECT entity_type FROM entity_log) AND target_href IS NOT NULL) link
    ANTI JOIN entity_log known
      ON known.entity_type = target_type AND known.entity_href = target_href
"""


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references from current entities to entities that were never loaded."""
    return links.find_dangling_references(change_log(spark, data_dir))


ORDER_LINES_SQL = f"""
    WITH state AS {sql.latest_versions()},
    lines AS (
      SELECT entity_href, generate_subscripts(items, 1)::INT AS line_no,
             unnest(items) AS entity_data
      FROM (
        SELECT entity_href, {sql.json_elements("members['lines']")} AS items
        FROM state WHERE entity_type = 'order')),
    products AS (
      SELECT entity_href AS product, {sql.scalar_text_at("name")} AS product_name
      FROM state WHERE entity_type = 'product')
    SELECT *
    FROM (
      SELECT entity_href, line_no, {sql.scalar_text_at("product")} AS product,
             {sql.scalar_text_at("qty")} AS qty, {sql.scalar_text_at("price")} AS price
      FROM {sql.with_members("lines")})
    LEFT JOIN products USING (product)
"""


def nested_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the line items of current orders as a child table, enriched with product names."""
    log_df = change_log(spark, data_dir)
    lines_df = links.explode_child_table(
        log_df, "order", "lines", ["product", "qty", "price"]
    )
    enriched_df = links.join_current_values(
        lines_df, "product", log_df, "product", {"name": "product_name"}
    )
    return plans.save_table(create_scratch_store(spark), "order_lines", enriched_df)


COMPANY_AS_OF_SQL = f"""
    WITH versions AS {sql.VERSIONS_PER_TIMESTAMP},
    companies AS (
      SELECT entity_href AS company, event_moment AS company_moment,
             {sql.scalar_text_at("segment")} AS segment, {sql.scalar_text_at("credit")} AS credit
      FROM versions WHERE entity_type = 'company')
    SELECT o.*, company_moment, segment, credit
    FROM (
      SELECT entity_href, event_moment, {sql.scalar_text_at("company")} AS company
      FROM versions WHERE entity_type = 'order') o
    ASOF LEFT JOIN companies c ON o.company = c.company AND o.event_moment >= c.company_moment
"""


def reference_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order version to its company's segment and credit as of the event time."""
    log_df = change_log(spark, data_dir)
    return links.join_as_of(
        log_df, "order", "company", "company", ["segment", "credit"]
    )


FOLDER_ANCESTRY_SQL = f"""
    WITH RECURSIVE folders AS MATERIALIZED (
      SELECT entity_href, {sql.scalar_text_at("parent")} AS parent_href
      FROM {sql.latest_versions()} WHERE entity_type = 'folder'),
    trees AS (
      SELECT entity_href, if(parent_href IS NULL, 'rooted', 'orphaned') AS outcome,
             entity_href AS top_href, 0 AS depth
      FROM folders WHERE parent_href IS NULL OR parent_href NOT IN (SELECT entity_href FROM folders)
      UNION ALL
      SELECT child.entity_href, outcome, top_href, depth + 1
      FROM trees JOIN folders child ON child.parent_href = trees.entity_href)
    SELECT entity_href, parent_href, coalesce(outcome, 'cyclic') AS outcome, top_href, depth
    FROM folders LEFT JOIN trees USING (entity_href)
"""


def folder_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each folder's root and depth, flagging orphans and cycles."""
    return graphs.resolve_ancestry(change_log(spark, data_dir), "folder")


IDENTITY_CLUSTERS_SQL = """
    WITH RECURSIVE held AS (SELECT DISTINCT entity_type, entity_href, entity_id FROM entity_log),
    links AS MATERIALIZED (
      SELECT entity_type, one.entity_href AS reached, other.entity_href AS neighbour
      FROM held one JOIN held other USING (entity_type, entity_id) WHERE entity_id <> 'None'),
    reach AS (
      SELECT entity_type, entity_href, entity_href AS reached FROM held
      UNION SELECT entity_type, entity_href, neighbour
      FROM reach JOIN links USING (entity_type, reached))
    SELECT entity_type, entity_href, min(reached) AS cluster_href, count(*) AS cluster_size
    FROM reach GROUP BY ALL
"""


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities that have ever shared an ID to detect merged and duplicate records."""
    return graphs.find_identity_clusters(change_log(spark, data_dir))


def publish_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all nested data in current payloads as child tables and return their cells."""
    child_tables = plans.ChildTables(create_scratch_store(spark).database)
    child_tables.publish(change_log(spark, data_dir))
    return child_tables.cells()
