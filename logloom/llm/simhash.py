"""Near-duplicate document detection with SimHash.

Two fingerprints within Hamming distance k differ in at most k blocks. Each combination of all but k
blocks is used as a join key, so a near-duplicate pair matches on at least one (Manku et al., 2007).
Buckets too large to self-join are split the same way, using the bits outside their key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    forall,
    lit,
    sequence,
    struct,
    xxhash64,
)

from logloom.llm.batches import map_batches, stored
from logloom.llm.components import propagate_component_min
from logloom.llm.documents import doc_id, pack_rows, sanitise_text, prepare_texts
from logloom.operators.skew import salted_join
from logloom.session import create_local_df

SHINGLE_WORDS, MAX_DISTANCE = 3, 2

_HASH_SEED = 42
_KEY_BLOCKS = 3
_SPLITS = 3
_TABLE_SCHEMA = "table int, key_mask bigint, skipped array<bigint>"


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    """Return the bitwise majority of the text's shingle hashes as little-endian bytes."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the 64-bit SimHash `fingerprint` for each row.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle. Null texts and texts with no words get a fingerprint
    of zero.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        encoded_texts = batch["text"].cast(pa.binary()).to_pylist()
        fingerprint_bytes = b"".join(
            _compute_simhash(text, shingle_words) for text in encoded_texts
        )
        return [
            batch["doc_id"],
            batch["text_hash"],
            np.frombuffer(fingerprint_bytes, "<i8"),
        ]

    texts = prepare_texts(documents).withColumn("text_hash", xxhash64("text"))
    return map_batches(
        texts, fingerprint_batch, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


@dataclass(frozen=True)
class _Table:
    """A hash table keyed on one combination of fingerprint blocks.

    Pairs that match on a `skipped` block are already covered by an earlier table.
    """

    key_mask: int = 0
    skipped: tuple[int, ...] = ()

    def split(self, max_distance: int) -> Iterator["_Table"]:
        """Yield child tables that together cover all near-duplicate pairs in this table's buckets."""
        bits = [*(1 << position for position in range(63)), -(1 << 63)]
        free_bits = [bit for bit in bits if not bit & self.key_mask]
        num_blocks = max_distance + _KEY_BLOCKS
        blocks = [sum(free_bits[offset::num_blocks]) for offset in range(num_blocks)]
        for key_indices in combinations(range(num_blocks), _KEY_BLOCKS):
            skipped = [
                blocks[index]
                for index in range(key_indices[-1])
                if index not in key_indices
            ]
            key_mask = self.key_mask | sum(blocks[index] for index in key_indices)
            yield _Table(key_mask, (*self.skipped, *skipped))


def _find_candidate_buckets(fingerprints: DataFrame, tables: DataFrame) -> DataFrame:
    """Assign each fingerprint to a bucket in its `table` and drop singleton buckets."""
    bucket_key = col("fingerprint").bitwiseAND(col("key_mask"))
    entries = fingerprints.join(tables, "table").select(
        "table", bucket_key.alias("key"), "fingerprint"
    )
    bucket_sizes = entries.groupBy("table", "key").agg(count("*").alias("size"))
    return stored(
        salted_join(
            entries, bucket_sizes.where(col("size") > 1), ["table", "key"], "inner"
        )
    )


def _verify_candidate_pairs(
    entries: DataFrame, tables: DataFrame, max_distance: int
) -> DataFrame:
    left = entries.join(tables, "table").selectExpr(
        "table", "key", "skipped", "fingerprint high"
    )
    right = entries.selectExpr("table", "key", "fingerprint low")
    differing_bits = col("high").bitwiseXOR(col("low"))
    return (
        left.join(right, ["table", "key"])
        .where((col("high") > col("low")) & (bit_count(differing_bits) <= max_distance))
        .where(forall("skipped", lambda block: differing_bits.bitwiseAND(block) != 0))
        .select("high", "low")
    )


def find_near_duplicate_pairs(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = 256,
) -> DataFrame:
    """Return each `(high, low)` pair of distinct fingerprints within `max_distance` bits once.

    `bucket_limit` only controls which buckets are split further and does not affect the result.
    For a Hamming distance of 2, a bucket has at most six free bits after the final split, and
    therefore at most 64 members.
    """
    fan_out = math.comb(max_distance + _KEY_BLOCKS, _KEY_BLOCKS)
    first_child_id = col("table") * fan_out
    child_ids = explode(sequence(first_child_id, first_child_id + fan_out - 1))
    pending = distinct_fingerprints.select(lit(0).alias("table"), "fingerprint")
    tables, table_ids_to_split, pairs_by_level = {0: _Table()}, [0], []
    while table_ids_to_split:
        tables = {
            table_id: table
            for parent_id in table_ids_to_split
            for table_id, table in enumerate(
                tables[parent_id].split(max_distance), parent_id * fan_out
            )
        }
        table_rows = [
            (table_id, table.key_mask, table.skipped)
            for table_id, table in tables.items()
        ]
        table_lookup = broadcast(
            create_local_df(
                distinct_fingerprints.sparkSession, table_rows, _TABLE_SCHEMA
            )
        )
        entries = _find_candidate_buckets(
            pending.withColumn("table", child_ids), table_lookup
        )
        needs_split = (col("size") > bucket_limit) & lit(
            len(pairs_by_level) + 1 < _SPLITS
        )
        pairs_by_level.append(
            _verify_candidate_pairs(
                entries.where(~needs_split), table_lookup, max_distance
            )
        )
        pending = entries.where(needs_split).select("table", "fingerprint")
        table_ids_to_split = pending.agg(collect_set("table")).first()[0]
    return reduce(lambda acc, df: acc.unionByName(df), pairs_by_level)


def _row_key(text_hash: Column) -> Column:
    """Build a key that identifies rows by id and text hash, and sorts by id with nulls last."""
    return struct(
        doc_id().isNull().alias("unnamed"),
        doc_id().alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def _find_representative_rows(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct `fingerprint` to `first`, the minimum row key in its component."""
    min_row_key = F.min(_row_key(col("text_hash"))).alias("first")
    distinct_fingerprints = stored(fingerprints.groupBy("fingerprint").agg(min_row_key))
    return propagate_component_min(
        distinct_fingerprints,
        find_near_duplicate_pairs(distinct_fingerprints, max_distance),
        "fingerprint",
        "first",
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row.

    `component_id` is the minimum `doc_id` in the connected component of near-duplicate
    fingerprints. Texts are not truncated. Null and empty texts share a fingerprint and therefore a
    component. Duplicate rows and ids are kept, and sharing an id does not connect rows. A component
    containing only null ids has a null `component_id`. Other columns are ignored.
    """
    fingerprints = stored(compute_fingerprints(documents, shingle_words))
    representatives = _find_representative_rows(fingerprints, max_distance)
    labels = representatives.select(
        "fingerprint", col("first.doc_id").alias("component_id")
    )
    labelled = salted_join(
        fingerprints.drop("text_hash"), labels, ["fingerprint"], "inner"
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the lowest id is kept, with nulls last. Ties are broken by text hash.
    """
    representatives = _find_representative_rows(
        stored(compute_fingerprints(documents, shingle_words)), max_distance
    )
    # Cast both join keys to string so their types match and the join reuses the preceding shuffle.
    keys = representatives.select(col("first").cast("string").alias("key")).distinct()
    packed_rows = pack_rows(
        documents, key=_row_key(xxhash64(sanitise_text("text"))).cast("string")
    )
    return packed_rows.dropDuplicates(["key"]).join(keys, "key", "semi").select("row.*")
