"""Spark session helpers and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Use RocksDB because the streaming queries never drop late rows, so their state outgrows the heap.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults. Any other session also works."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("logloom")
        .config(map=merged_settings)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under `spark.checkpoint.dir` that is deleted when the application exits."""
    folder = f"{_scratch_root(spark).rstrip('/')}/logloom-{purpose}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def materialize(rows: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Write DataFrames with the same schema to scratch Parquet files and read back their union.

    This computes each input once, truncates the lineage and tolerates executor loss. It also gives
    the planner accurate size statistics for deciding whether to broadcast the result.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    for df in (rows, *other_dfs):
        df.write.parquet(folder, mode="append")
    return spark.read.schema(rows.schema).parquet(folder)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, with size statistics for the planner."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
