"""Read envelopes that loaders write as JSON Lines files anywhere under one folder.

`entity_data` may be a JSON string or a nested object. A line that does not match the schema is kept
as `unparsed_line` with a null href, so that a load quarantines it instead of dropping it.
"""

from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when
from pyspark.sql.streaming import DataStreamReader

from logloom.model import SENT_SCHEMA

FILES_PER_BATCH = 1000

# By default Spark skips files that are more than a week older than the latest file it has seen.
_UNLIMITED_FILE_AGE = "1000000d"


def file_stream(
    spark: SparkSession, files_per_batch: int, bytes_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader with no age limit, capping batches by bytes if set, else by files."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if bytes_per_batch is None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", bytes_per_batch)


def _load_envelopes(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Load envelopes, adding `inbox` (source folder) and `file_time` (mtime in microseconds)."""
    raw_df = reader.json(
        folder,
        schema=f"{SENT_SCHEMA}, unparsed_line string",
        columnNameOfCorruptRecord="unparsed_line",
        recursiveFileLookup=True,
    )
    return raw_df.withColumns(
        {
            "entity_href": when(col("unparsed_line").isNull(), col("entity_href")),
            "inbox": lit(folder),
            "file_time": unix_micros("_metadata.file_modification_time"),
        }
    )


def read_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Read all envelopes currently in the folder."""
    return _load_envelopes(spark.read, folder).drop("inbox", "file_time")


def stream_envelopes(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the folder's envelopes in bounded micro-batches, oldest files first."""
    return _load_envelopes(file_stream(spark, files_per_batch, bytes_per_batch), folder)


def with_pending_files(batch_df: DataFrame) -> DataFrame:
    """Return a `stream_envelopes` micro-batch plus the backlog of files awaiting later batches.

    A batch from any other source is returned unchanged.
    """
    if "inbox" not in batch_df.columns:
        return batch_df
    pending_dfs = [
        _load_envelopes(batch_df.sparkSession.read, inbox).where(
            col("file_time") >= min_time
        )
        for inbox, min_time in batch_df.groupBy("inbox")
        .agg(F.min("file_time"))
        .collect()
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df), pending_dfs)
        if pending_dfs
        else batch_df
    )
