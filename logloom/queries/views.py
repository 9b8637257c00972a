"""Queries that publish and read flattened entity views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logloom import plans
from logloom.functions.sql_text import literal
from logloom.operators import profiling, state
from logloom.queries import shared_sql as sql
from logloom.queries.inputs import (
    change_log,
    read_valid_envelopes,
    published_views,
    create_scratch_store,
)
from logloom.session import create_local_df
from logloom.store.store import Store

ORDER_KEYS = (
    "id",
    "number",
    "status",
    "total",
    "company",
    "discount",
    "urgent",
    "lines",
    "note",
    "channel",
)

PRODUCT_KEYS = ("id", "name", "sku", "price", "weight", "folder", "archived", "added")

# Pre-aggregate orders by company to avoid join skew from companies with many orders.
SALES_REPORT = r"""
    WITH per_company AS (
      SELECT company, status, count(*) AS n_orders,
             sum(if(total RLIKE r'\A-?[0-9]{1,18}\z', total, '0')::decimal(38, 0)) AS amount
      FROM current_order
      GROUP BY company, status)
    SELECT c.segment, o.status, sum(o.n_orders) AS n_orders, count(c.entity_href) AS n_companies,
           sum(o.amount) AS total_amount
    FROM per_company o LEFT JOIN current_company c ON c.entity_href = o.company
    GROUP BY c.segment, o.status
"""

ORDERS_BY_LAST_CHANGE = """
    SELECT substring(string(event_moment), 1, 7) AS period, count(*) AS orders,
           sum(log_rows) AS log_rows
    FROM current_order
    JOIN (
      SELECT entity_href, count(*) AS log_rows FROM log_by_type
      WHERE type_bucket = bucket_of('order') AND entity_type = 'order'
      GROUP BY entity_href) USING (entity_href)
    GROUP BY period
"""

_REPORTED_TYPES = list(
    map(literal, ["order", "price-list", "заявка", "owner's note", "invoice"])
)

TYPE_HISTORY = f"""
    WITH monthly AS (
      SELECT entity_type, entity_href, substring(string(event_moment), 1, 7) AS period,
             count(*) AS log_rows
      FROM log_by_type
      WHERE type_bucket IN ({", ".join(f"bucket_of({name})" for name in _REPORTED_TYPES)})
        AND entity_type IN ({", ".join(_REPORTED_TYPES)})
      GROUP BY ALL),
    dated AS (
      SELECT *, min(period) OVER (PARTITION BY entity_type, entity_href) AS first_period
      FROM monthly)
    SELECT entity_type, period, bucket_of(entity_type) AS type_bucket, sum(log_rows) AS log_rows,
           count(*) AS entities, count_if(period = first_period) AS new_entities
    FROM dated GROUP BY entity_type, period
"""

ORDER_CHURN = """
    SELECT o.status, count(*) AS orders, sum(h.log_rows) AS log_rows,
           min(h.created) AS first_created
    FROM current_order o
    JOIN (
      SELECT entity_href, count(*) AS log_rows, min(event_moment) AS created
      FROM log_by_type WHERE type_bucket = bucket_of('order') AND entity_type = 'order'
      GROUP BY entity_href) h USING (entity_href)
    GROUP BY o.status
"""


def _create_sales_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store from the change log and publish the order and company views."""
    store = create_scratch_store(spark)
    store.rebuild_copy(change_log(spark, data_dir))
    view_specs = [("order", ORDER_KEYS), ("company", ("id", "name", "segment", "city"))]
    store.publish(
        create_local_df(
            spark, view_specs, "entity_type string, json_keys array<string>"
        )
    )
    return store


ORDER_VIEW_SQL = f"""
    SELECT entity_href, entity_id, event_moment,
           {", ".join(f'{sql.scalar_text_at(key)} AS "{key}"' for key in ORDER_KEYS)}
    FROM {sql.latest_versions()} WHERE entity_type = 'order'
"""


def entity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of all orders as a flat table."""
    return state.build_entity_view(change_log(spark, data_dir), "order", ORDER_KEYS)


def typed_entity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of all products, with each column cast to its inferred type."""
    return profiling.build_typed_view(
        change_log(spark, data_dir), "product", PRODUCT_KEYS
    )


ALL_VIEW_CELLS_SQL = sql.view_cells("entity_log", sql.discovered_keys())


def publish_all_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view with discovered columns for each entity type and return all view cells."""
    store = create_scratch_store(spark)
    return store.views.cells(plans.refresh_views(store, change_log(spark, data_dir)))


REFRESHED_VIEWS_SQL = f"""
    WITH refreshed AS (
      SELECT entity_type, coalesce(frozen.json_keys, fresh.json_keys) AS json_keys,
             frozen.json_keys IS NULL AS is_new
      FROM published_views frozen FULL JOIN {sql.discovered_keys()} fresh USING (entity_type))
    SELECT entity_type, ordinal, json_key, is_new, coalesce(entities, 0) AS view_rows
    FROM {sql.view_keys("refreshed")} JOIN refreshed USING (entity_type)
    LEFT JOIN (
      SELECT entity_type, count(DISTINCT entity_href) AS entities FROM entity_log GROUP BY ALL
    ) USING (entity_type)
"""


def refresh_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing views without altering existing ones; return each view's keys and row count."""
    store = create_scratch_store(spark)
    store.publish(published_views(spark, data_dir))
    new_views = plans.refresh_views(store, change_log(spark, data_dir))
    is_new = (
        col("entity_type")
        .isin([view.entity_type for view in new_views])
        .alias("is_new")
    )
    return store.views.describe().select(
        "entity_type", "ordinal", "json_key", is_new, "view_rows"
    )


VIEW_CHANGES_SQL = f"""
    SELECT entity_type, json_key, frozen.ordinal AS old_ordinal, fresh.ordinal AS new_ordinal,
           CASE WHEN old_ordinal IS NULL THEN 'added'
                WHEN new_ordinal IS NULL THEN 'dropped' ELSE 'kept' END AS outcome
    FROM {sql.view_keys("published_views")} frozen
    FULL JOIN {sql.view_keys(sql.discovered_keys())} fresh USING (entity_type, json_key)
    WHERE json_key IS NOT NULL
"""


def republish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate all views with rediscovered columns, and report the schema changes."""
    store = create_scratch_store(spark)
    store.publish(published_views(spark, data_dir))
    return plans.republish_views(store, change_log(spark, data_dir))


LIVE_VIEW_CELLS_SQL = sql.view_cells(sql.LOG_AFTER_LOAD, "published_views")


def live_views_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view cells after a load without a refresh, which updates rows but not schemas."""
    store = create_scratch_store(spark)
    store.append(change_log(spark, data_dir))
    views = store.publish(published_views(spark, data_dir))
    store.append(read_valid_envelopes(spark, data_dir))
    return store.views.cells(views)


SALES_BY_SEGMENT_SQL = f"""
    WITH companies AS (
      SELECT entity_href AS company, {sql.scalar_text_at("segment")} AS segment
      FROM {sql.latest_versions()} WHERE entity_type = 'company')
    SELECT segment, status, count(*) AS n_orders, count(DISTINCT companies.company) AS n_companies,
           sum(if(regexp_full_match(total, '-?[0-9]{{1,18}}'), total, '0')::DECIMAL(38, 0))
           AS total_amount
    FROM ({ORDER_VIEW_SQL}) LEFT JOIN companies USING (company) GROUP BY segment, status
"""


def sql_report_table(
    spark: SparkSession, data_dir: str, report: str = SALES_REPORT
) -> DataFrame:
    """Save a SQL report over the order and company views (default: sales by segment)."""
    return plans.save_report(
        _create_sales_store(spark, data_dir), "sales_report", report
    )


ORDER_CHURN_SQL = f"""
    SELECT status, count(DISTINCT entity_href) AS orders, count(*) AS log_rows,
           min(history.event_moment) AS first_created
    FROM ({ORDER_VIEW_SQL}) JOIN entity_log history USING (entity_href)
    WHERE entity_type = 'order' GROUP BY status
"""


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order log rows by current status, joining the order view to its history in SQL."""
    return _create_sales_store(spark, data_dir).sql(ORDER_CHURN)


ORDERS_BY_LAST_CHANGE_SQL = """
    SELECT strftime(changed, '%Y-%m') AS period, count(*) AS orders, sum(size)::BIGINT AS log_rows
    FROM (
      SELECT max(event_moment) AS changed, count(*) AS size
      FROM entity_log WHERE entity_type = 'order' GROUP BY entity_href)
    GROUP BY period
"""


def run_user_sql(
    spark: SparkSession, data_dir: str, statement: str = ORDERS_BY_LAST_CHANGE
) -> DataFrame:
    """Run ad hoc SQL over the logs and all entity views (default: orders by last change)."""
    store = create_scratch_store(spark)
    store.append(change_log(spark, data_dir))
    store.publish(published_views(spark, data_dir))
    plans.refresh_views(store)
    return store.sql(statement)


TYPE_HISTORY_SQL = f"""
    SELECT entity_type, strftime(event_moment, '%Y-%m') AS period, {sql.TYPE_BUCKET},
           count(*) AS log_rows, count(DISTINCT entity_href) AS entities,
           count(DISTINCT entity_href) FILTER (event_moment = created) AS new_entities
    FROM (
      SELECT *, min(event_moment) OVER (PARTITION BY entity_type, entity_href) AS created
      FROM entity_log
      WHERE entity_type IN ('order', 'price-list', 'заявка', 'owner''s note', 'invoice'))
    GROUP BY ALL
"""


def sql_type_history(
    spark: SparkSession, data_dir: str, report: str = TYPE_HISTORY
) -> DataFrame:
    """Run a SQL report that scans only the requested types' buckets (default: monthly counts)."""
    store = create_scratch_store(spark)
    store.rebuild_copy(change_log(spark, data_dir))
    return store.sql(report)
