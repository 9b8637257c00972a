"""Mitigate data skew caused by keys that account for a large share of all rows.

Plain aggregations do not need this, because they partially aggregate before the shuffle. Joins and
windows send all rows for a key to one task. These helpers detect hot keys by sampling and split
them across tasks. Sampling only affects partitioning; it never changes a result.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from logloom import files

HOT_KEY_SETTING = "spark.logloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_SAMPLED_ROWS_PER_HOT_KEY = 200
_SPLITS_PER_TASK = 8
_BROADCAST_ROWS = 100_000
_BROADCAST_BYTES = 32 << 20
_SPLITTABLE_BYTES = 4 << 20
_COPIES_PER_TASK = 5_000
_KEYS_PER_CELL, _MAX_CELLS = 4, 1 << 20

# Temporary columns: a hot key's group ID, its number of salt buckets, and a row's salt.
GROUP, PIECES, SALT = "_group", "_pieces", "_salt"


def spread(rows: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores before expensive per-row work.

    Input that Spark already splits is returned unchanged, so this never causes a large shuffle.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    paths = rows.inputFiles()
    if not 0 < len(paths) < cores:
        return rows
    is_small = (
        sum(files.size(spark, unquote(path)) for path in paths)
        < cores * _SPLITTABLE_BYTES
    )
    return rows.repartition(cores) if is_small else rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark the input for broadcast if its measured size is small; otherwise return it unchanged."""
    head = rows.limit(_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > _BROADCAST_ROWS or head.nbytes > _BROADCAST_BYTES:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def _word_index_and_mask(keys: Sequence[str], word_count: int) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions
    ]
    return pmod(key_hash, lit(word_count)), reduce(lambda a, b: a.bitwiseOR(b), masks)


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter on a table's join keys that keeps most non-matching rows out of the shuffle.

    It is capped at about a million 64-bit words regardless of table size, so it can be broadcast.
    It has no false negatives, provided that the key types match on both sides.
    """

    keys: Sequence[str]
    cell_count: int
    cells: DataFrame

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Self:
        """Build the filter. `table` is read more than once, so materialize it if expensive."""
        word_count = min(table.count() // _KEYS_PER_CELL + 1, _MAX_CELLS)
        word_index, mask = _word_index_and_mask(keys, word_count)
        words = table.groupBy(word_index.alias("_cell")).agg(
            bit_or(mask).alias("_bits")
        )
        return cls(keys, word_count, broadcast(words))

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the table, plus a few false positives."""
        return self._join(rows, "semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows excluded by `candidates`, whose keys are definitely not in the table."""
        return self._join(rows, "anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, mask = _word_index_and_mask(self.keys, self.cell_count)
        all_bits_set = (col("_cell") == word_index) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(self.cells, all_bits_set, how)


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def fits_one_task(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` is small enough that no key can be hot."""
    return row_count <= _get_hot_key_threshold(spark)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, or None if there are none.

    The result is capped at the number of shuffle partitions, so it is safe to broadcast. Any key
    excluded by that cap has no more rows than an average partition.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    threshold = _get_hot_key_threshold(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    hot_keys = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / (fraction * threshold) * _SPLITS_PER_TASK).alias(PIECES))
        .where(col(PIECES) > _SPLITS_PER_TASK)
        .orderBy(desc(PIECES))
        .limit(num_partitions)
        .withColumn(PIECES, least(PIECES, lit(num_partitions)))
        .withColumn(GROUP, monotonically_increasing_id())
    )
    collected = hot_keys.toArrow()
    return (
        spark.createDataFrame(collected, hot_keys.schema)
        if collected.num_rows
        else None
    )


def mark_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each hot key's group ID and salt bucket count to its rows. Null keys can be hot too."""
    aliases = {key: f"_hot_{key}" for key in keys}
    keys_match = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    )
    hot_key_lookup = broadcast(hot_keys.withColumnsRenamed(aliases))
    return rows.join(hot_key_lookup, keys_match, "left").drop(*aliases.values())


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_count: int | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with one or a few rows per key, salting the hot keys.

    `how` is 'left', 'inner', 'semi' or 'anti'. `rows` is read twice, so materialize it if it is
    expensive to compute. Pass a known `row_count` to skip hot key detection on small inputs.
    """
    is_small = row_count is not None and fits_one_task(rows.sparkSession, row_count)
    hot_keys = None if is_small else find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(table, list(keys), how)
    num_salts = coalesce(PIECES, lit(1))
    hashable_cols = [
        name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
    ]
    row_salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = mark_hot_keys(rows, hot_keys, keys).select(
        *rows.columns, row_salt.alias(SALT)
    )
    replicated = mark_hot_keys(table, hot_keys, keys).select(
        *table.columns, all_salts.alias(SALT)
    )
    return salted.join(replicated, [*keys, SALT], how).drop(SALT)


def bloom_anti_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join with `salted_join`, using a Bloom filter to shuffle only the likely matches.

    Both sides are read more than once, and their join keys must have the same types.
    """
    bloom = KeyBloomFilter.of(table, keys)
    return bloom.others(rows).unionByName(
        salted_join(bloom.candidates(rows), table, keys, "anti")
    )


def missing_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the multiset difference of `expected` minus `actual`, preserving duplicates.

    Unlike `exceptAll`, this distributes a very large group of identical rows across many tasks.
    """
    missing_count = col("_lacking")
    offset = col("_made")
    return (
        expected.withColumn("_lacking", lit(1))
        .unionByName(actual.select(*expected.columns, lit(-1).alias("_lacking")))
        .groupBy(*expected.columns)
        .agg(F.sum(missing_count).alias("_lacking"))
        .where(missing_count > 0)
        .withColumn(
            "_made", explode(sequence(lit(0), missing_count - 1, lit(_COPIES_PER_TASK)))
        )
        .repartition(*expected.columns, offset)
        .withColumn(
            "_copy",
            explode(
                sequence(offset + 1, least(missing_count, offset + _COPIES_PER_TASK))
            ),
        )
        .select(*expected.columns)
    )
