"""Read saved API responses. Two file formats are supported, anywhere under one folder:

- `<feed>/<response_id>.json` holds one raw response body. The file's modification time is used as
  the fetch time. If the file name is not numeric, the id is a hash of its path.
- `*.jsonl`, and the `part-*` files that Spark writes, hold one response per line, as an object with
  response_id, feed, url, fetched_at, http_status and body.

Each response keeps its `source_file`. Bodies are not parsed here, so a bad one cannot fail a scan.
"""

import re
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_substr,
    replace,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from logloom.functions.moments import to_utc_timestamp_ntz
from logloom.model import RESPONSE_SCHEMA
from logloom.sources.envelopes import FILES_PER_BATCH, file_stream


def _load_responses(
    reader: Callable[[], DataFrameReader | DataStreamReader], folder: str | list[str]
) -> DataFrame:
    path = col("_metadata.file_path")
    jsonl_df = reader().json(
        folder,
        RESPONSE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter="{*.jsonl*,part-*}",
    )
    raw_df = reader().text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    parsed_id = regexp_substr(path, lit(r"(?<=/)-?\d+(?=\.json$)")).try_cast("bigint")
    parent_dir = regexp_extract(path, "([^/]*)/[^/]*$", 1)
    json_df = raw_df.where(~col("_metadata.file_name").startswith("part-")).select(
        coalesce(parsed_id, xxhash64(path)).alias("response_id"),
        url_decode(replace(parent_dir, lit("+"), lit("%2B"))).alias("feed"),
        to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias(
            "fetched_at"
        ),
        col("value").alias("body"),
        path.alias("source_file"),
    )
    return jsonl_df.withColumn("source_file", path).unionByName(
        json_df, allowMissingColumns=True
    )


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read all responses currently in the folder, one row per response."""
    return _load_responses(lambda: spark.read, folder)


def list_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each `source_file` with its size and modification time, without reading its content."""
    glob_pattern = "{*.json,*.jsonl*,part-*}"
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=glob_pattern)
    return reader.load(folder, "binaryFile").select(
        col("_metadata.file_path").alias("source_file"),
        col("length").alias("file_bytes"),
        to_utc_timestamp_ntz(col("modificationTime")).alias("modified_at"),
    )


def read_response_files(spark: SparkSession, source_files: Iterable[str]) -> DataFrame:
    """Read one row per response from the given files, escaping glob characters in their paths."""
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(name)) for name in source_files
    ]
    return _load_responses(lambda: spark.read, paths)


def stream_responses(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the folder's responses in bounded micro-batches, oldest files first."""
    return _load_responses(
        lambda: file_stream(spark, files_per_batch, bytes_per_batch), folder
    )
