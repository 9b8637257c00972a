"""Predefined queries over a folder of Parquet tables. Each is a function of `(spark, data_dir)`.

They show how to compose the library's operators and jobs, using the tables declared in
`logloom.sources.tables`. Queries that need a store use a scratch store.

Constants ending in `_SQL` hold equivalent DuckDB queries, used to verify results independently.
"""
