"""Publish views and report tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from logloom.functions.hashes import bucket_of
from logloom.operators.discovery import SAMPLE_ROWS, discover_keys
from logloom.session import create_local_df, materialize
from logloom.store.store import Store
from logloom.store.tables import Table
from logloom.store.views import View


def _update_copy(store: Store, log: DataFrame | None, rebuild: bool | None) -> None:
    if log is not None or (rebuild and store.keeps_copy):
        store.rebuild_copy(log)
    elif rebuild is None:
        store.bring_copy_in_step()


def _rows_without_view(store: Store) -> DataFrame:
    """Return rows whose type has no view yet, reading payloads only from those types' buckets."""
    log = store.log_by_type()
    if not store.views.registry.exists():
        return log
    unpublished = store.views.unpublished(log.select("entity_type").distinct())
    types = [row.entity_type for row in unpublished.collect()]
    bucket_filter = col("type_bucket").isin(set(map(bucket_of, types)))
    return log.where(bucket_filter & col("entity_type").isin(types))


def refresh_views(
    store: Store,
    log: DataFrame | None = None,
    rebuild: bool | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> list[View]:
    """Publish a view for every type that lacks one, and return the new views.

    Existing views keep their schemas. A stored by-type copy of the log is rebuilt first if it is
    stale. `rebuild=True` forces a rebuild, which repairs external corruption and compacts small
    files, while `rebuild=False` skips it. Pass `log` to publish an external change log.
    """
    _update_copy(store, log, rebuild)
    return store.publish(discover_keys(_rows_without_view(store), sample_rows))


def republish_views(store: Store, log: DataFrame | None = None) -> DataFrame:
    """Recreate all views with rediscovered schemas, so that new payload keys become columns.

    The old views remain available until the rebuild and schema discovery complete.
    Returns each type's old and new keys with their ordinals, marked 'added', 'dropped' or 'kept'.
    """

    def build_key_ordinals(views: list[View], ordinal_col: str) -> DataFrame:
        rows = [
            (v.entity_type, key, n)
            for v in views
            for n, key in enumerate(v.json_keys, 1)
        ]
        return create_local_df(
            store.spark, rows, f"entity_type string, json_key string, {ordinal_col} int"
        )

    old = build_key_ordinals(store.views.published(), "old_ordinal")
    _update_copy(store, log, rebuild=None)
    discovered_keys = materialize(discover_keys(store.log_by_type()))
    store.reset()
    new = build_key_ordinals(store.publish(discovered_keys), "new_ordinal")
    outcome = (
        when(col("old_ordinal").isNull(), "added")
        .when(col("new_ordinal").isNull(), "dropped")
        .otherwise("kept")
    )
    return old.join(new, ["entity_type", "json_key"], "full").withColumn(
        "outcome", outcome
    )


def save_table(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Save a DataFrame as a table alongside the views, atomically replacing any previous version.

    The table is user-owned and is preserved when the store is reset.
    """
    table = Table(store.database, name, df.schema)
    is_reserved = name in {internal_table.name for internal_table in store.tables()}
    if is_reserved or (store.database.has(name) and not table.exists()):
        raise ValueError(f"The name {name} is taken by another table or view")
    table.replace(df)
    return table.read()


def save_report(store: Store, name: str, query: str) -> DataFrame:
    """Run a SQL query over the store's views and logs, and save the result as a table."""
    return save_table(store, name, store.sql(query))
