"""Link similar shingle sets: MinHash LSH finds candidates and exact Jaccard verifies them.

To avoid an all-pairs comparison within a bucket, every member is compared with the bucket's leader,
and then only a subset, the *probes*, is compared with the other members. Two choices of probes
preserve connectivity, and each bucket uses the smaller:

- Members not similar to the leader, since all others are already connected. This subset is small
  for near-duplicates.
- Members not flagged `peculiar`. A flagged set has too many unique shingles to be similar to any
  other flagged set. This subset is small for templated documents filled with unique values.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    size,
    sqrt,
    struct,
    when,
)

from logloom.llm.batches import from_lists, map_batches, stored
from logloom.llm.components import build_spanning_stars
from logloom.llm.words import mix_bits
from logloom.operators.skew import salted_join

TILE_MEMBERS = 512

_SHINGLES_PER_MEMBER = 1_024
_MATRIX_COLUMNS = 4_096
_TIE_BITS = 48


@dataclass(frozen=True)
class BandingConfig:
    """LSH parameters for `bands` x `rows` MinHash values. Sets collide if a whole band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float = 0.999, max_hashes: int = 64
    ) -> Self:
        """Return the most selective banding that achieves `recall` at the given similarity."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_rate(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {similarity}"
        )

    def collision_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute one row of band keys per non-empty set from the concatenated shingle hashes."""
        hashes = shingles.astype(np.uint32)
        offsets = np.cumsum(sizes) - sizes
        seeds = mix_bits(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        keys = np.tile(seeds[: self.bands, None], len(sizes))
        for hash_index, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            band = hash_index % self.bands
            keys[band] = mix_bits(
                keys[band] + np.minimum.reduceat(hashes * multiplier, offsets)
            )
        return keys.view(np.int64).T


def find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Assign each distinct `item` to LSH buckets by its `bands`, dropping singleton buckets.

    Each bucket has a `size` and a `leader`: the item with the most `copies`, which is the most
    likely original. The bucket id depends only on the members, so items that collide in several
    bands produce a single bucket.
    """
    # Pack (copies, item) into one integer; a struct would force a sort-based aggregation.
    copies = least(col("copies").cast("bigint"), lit((1 << 63 - _TIE_BITS) - 1))
    priority = shiftleft(copies, _TIE_BITS) + col("item").bitwiseAND(
        (1 << _TIE_BITS) - 1
    )
    entries = signatures.select("item", "copies", explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        bit_xor("item").alias("bucket"),
        count("*").alias("size"),
        max_by("item", priority).alias("leader"),
    )
    collisions = stored(buckets.where(col("size") > 1))
    return (
        salted_join(entries.drop("copies"), collisions, ["band"], "inner")
        .drop("band")
        .distinct()
    )


def _find_similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Return the indices of similar pairs as a 2 x N array, using matmul to count intersections."""
    sizes = np.array(list(map(len, sets)), np.float64)
    _, shingles, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingles] > 1
    rows = np.repeat(np.arange(len(sets)), sizes.astype(int))[is_shared]
    chunks, columns = np.divmod(
        (np.cumsum(doc_freq > 1) - 1)[shingles[is_shared]], _MATRIX_COLUMNS
    )
    overlap = np.zeros((len(sets), len(sets)))
    for chunk in range(chunks.max(initial=-1) + 1):
        incidence = np.zeros((len(sets), columns.max() + 1), np.float32)
        incidence[rows[chunks == chunk], columns[chunks == chunk]] = 1
        overlap += incidence @ incidence.T
    is_similar = overlap / (sizes + sizes[:, None] - overlap) >= similarity
    return np.argwhere(np.triu(is_similar, 1)).T


def _find_dissimilar_items(sets: DataFrame, similarity: float) -> DataFrame:
    """Find items with so many unique shingles that no two of them can be similar.

    The similarity of two sets is at most the greater of their
    `(length - num_unique) / (length + num_unique)`.
    """
    exploded = sets.selectExpr(
        "item", "size(shingles) AS length", "explode(shingles) AS shingle"
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("item").alias("item"),
        F.min("length").alias("length"),
    )
    unique_counts = (
        shingle_stats.where(col("holders") == 1).groupBy("item", "length").count()
    )
    length = col("length")
    num_unique = col("count")
    return unique_counts.where(
        (length - num_unique) / (length + num_unique) < similarity
    ).select("item")


def _assign_blocks(members: DataFrame, tile_members: int) -> DataFrame:
    """Assign each member a `block` and the number of blocks to compare it with (`meets`).

    Probes fill the first blocks, which are compared with every block. The remaining blocks are
    compared only with the probe blocks. Buckets without probes are dropped.
    """

    def estimate_blocks(condition: Column) -> Column:
        # Integer sums are order-independent, so block assignment is deterministic on recomputation.
        weight = when(condition, col("length") + _SHINGLES_PER_MEMBER).otherwise(0)
        return F.sum(weight) / (tile_members * _SHINGLES_PER_MEMBER)

    is_unlinked = ~col("linked")
    is_unflagged = col("peculiar").isNull()
    unlinked, unflagged, total = map(
        estimate_blocks, (is_unlinked, is_unflagged, lit(True))
    )
    probes = least(unlinked, unflagged)
    layouts = members.groupBy("bucket", "size").agg(
        (unflagged < unlinked).alias("plain_probe"),
        ceil(probes).alias("probing"),
        when(total <= 1, 1)
        .otherwise(ceil(probes) + ceil(total - probes))
        .alias("blocks"),
    )
    probe_blocks = col("probing")
    blocks = col("blocks")
    num_salts = floor(sqrt("size"))
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_layouts = layouts.where(probe_blocks > 0).withColumn("salt", all_salts)
    salted_members = members.withColumn("salt", pmod("item", num_salts))

    is_probe = when(col("plain_probe"), is_unflagged).otherwise(is_unlinked) | (
        blocks == probe_blocks
    )
    non_probe_block = probe_blocks + pmod("item", blocks - probe_blocks)
    return salted_members.join(replicated_layouts, ["bucket", "size", "salt"]).select(
        "bucket",
        "item",
        when(is_probe, pmod("item", probe_blocks))
        .otherwise(non_probe_block)
        .alias("block"),
        when(is_probe, blocks).otherwise(probe_blocks).alias("meets"),
    )


def _links_in_tiles(members: DataFrame, similarity: float) -> DataFrame:
    """Return just enough edges to connect the similar sets in each tile (a pair of blocks)."""
    # A single struct key forces a new shuffle, so a bucket's tiles don't stay in one partition.
    tile_key = struct("bucket", least("block", "partner"), greatest("block", "partner"))
    tiles = (
        members.withColumn("partner", explode(sequence(lit(0), col("meets") - 1)))
        .groupBy(tile_key)
        .agg(collect_list(struct("item", "shingles")).alias("members"))
    )

    def build_edges(batch: pa.RecordBatch) -> np.ndarray:
        edges = []
        for tile in batch["members"]:
            items, sets = tile.values.flatten()
            edges.append(
                items.to_numpy()[_find_similar_pairs(from_lists(sets), similarity)]
            )
        return build_spanning_stars(np.hstack(edges))

    return map_batches(tiles.select("members"), build_edges, "high bigint, low bigint")


def build_verified_edges(
    buckets: DataFrame,
    sets: DataFrame,
    similarity: float,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Build `(high, low)` edges with the same connected components as the buckets' similar pairs.

    `sets` holds the distinct `shingles` of each `item` from `find_candidate_buckets`.
    `tile_members` limits how many sets a task compares at once and does not affect connectivity.
    """
    leaders = sets.select(col("item").alias("leader"), col("shingles").alias("leading"))
    pairs = buckets.select("item", "leader").distinct().join(sets, "item")
    length = size("shingles")
    overlap = size(array_intersect("shingles", "leading"))
    is_linked = (overlap / (length + size("leading") - overlap) >= similarity).alias(
        "linked"
    )
    compared = salted_join(pairs, leaders, ["leader"], "inner")
    compared = stored(
        compared.select("item", "leader", length.alias("length"), is_linked)
    )

    members = buckets.where(col("size") > 2).join(compared, ["item", "leader"])
    large_bucket_unlinked = members.where(~col("linked") & (col("size") > tile_members))
    dissimilar = stored(
        _find_dissimilar_items(
            sets.join(large_bucket_unlinked, "item", "semi"), similarity
        )
    )
    members = members.join(dissimilar.withColumn("peculiar", lit(True)), "item", "left")
    leader_edges = compared.where(col("linked") & (col("item") != col("leader")))
    return leader_edges.selectExpr("item AS high", "leader AS low").unionByName(
        _links_in_tiles(
            stored(_assign_blocks(members, tile_members)).join(sets, "item"), similarity
        )
    )
