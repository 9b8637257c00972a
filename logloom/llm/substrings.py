"""Substring deduplication: remove passages that also appear in an earlier document.

**Paragraphs** are the lines of a text. They are compared using MinHash LSH and exact Jaccard
similarity, then clustered into connected components. Each cluster is kept only in its earliest
document.

**Exact substring matches** catch what paragraph-level comparison misses: a passage embedded in a
paragraph or spanning several short ones. Each sliding window of words is represented by a seed, the
minimum hash of the shorter n-grams inside it, which many adjacent windows share (winnowing;
Schleimer et al., 2003). Only windows whose seed occurs in another document are then compared
individually.
"""

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    nvl2,
    when,
)

from logloom.llm import minhash
from logloom.llm.batches import map_batches, map_column, stored, to_lists
from logloom.llm.components import propagate_component_min
from logloom.llm.documents import doc_id, pack_rows, sanitise_text, prepare_texts
from logloom.llm.words import (
    Characters,
    distinct_per_row,
    hash_spans,
    is_visible,
    concat_ranges,
    row_keys,
)
from logloom.operators.flatten import with_parsed
from logloom.operators.skew import salted_join, spread

_SPACE = re.compile(r"\s*")

_Span = tuple[int, int]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Duplicate detection thresholds. Passages shorter than `min_words` words are never removed."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8

    def __post_init__(self):
        if not 0 < self.shingle_words <= self.min_words:
            raise ValueError("A shingle needs between 1 and min_words words")


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _is_in_row_list(
    hash_lists: pa.ListArray, row_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return a mask indicating whether each hash appears in the list for its row."""
    list_row_indices = np.repeat(
        np.arange(len(hash_lists)), hash_lists.value_lengths().fill_null(0).to_numpy()
    )
    return pd.Index(row_keys(row_indices, hashes)).isin(
        row_keys(list_row_indices, hash_lists.flatten().to_numpy())
    )


class _Passages:
    """Long paragraphs and sliding windows for a batch of texts, indexed by word offset."""

    def __init__(self, texts: list[str], rules: SubstringDedupConfig):
        characters = Characters(texts)
        self.words = characters.words(is_visible)
        self._rules = rules
        char_offsets = self.words.starts + characters.offsets[self.words.rows]
        ends = np.searchsorted(
            char_offsets, np.flatnonzero(characters.codes == ord("\n"))
        )
        lengths = np.diff(ends, prepend=0)
        self.lengths = lengths[lengths >= rules.min_words]
        self.firsts = ends[lengths >= rules.min_words] - self.lengths
        self.paragraphs = hash_spans(
            self.words.hashes, self.firsts, self.firsts + self.lengths
        )
        self.rows = self.words.rows[self.firsts]

    def shingles(self, selection: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected paragraphs' concatenated shingle hashes and per-paragraph counts."""
        counts = self.lengths[selection] - self._rules.shingle_words + 1
        starts = concat_ranges(self.firsts[selection], counts)
        return (
            hash_spans(self.words.hashes, starts, starts + self._rules.shingle_words),
            counts,
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starting word offset, hash and seed of each window of `min_words` words."""
        window_starts, window_hashes = self.words.runs(self._rules.min_words)
        seed_words = self._rules.min_words // 3 + 1
        ngram_starts = np.arange(len(self.words.hashes) - seed_words + 1)
        ngram_hashes = hash_spans(
            self.words.hashes, ngram_starts, ngram_starts + seed_words
        )
        seeds = _sliding_minimum(ngram_hashes, self._rules.min_words - seed_words + 1)
        return window_starts, window_hashes, seeds[window_starts]


def _compute_sketches(texts: DataFrame, rules: SubstringDedupConfig) -> DataFrame:
    """Compute each row's distinct `seeds` and the hashes and LSH band keys of its `paragraphs`."""
    banding = minhash.BandingConfig.tuned(rules.similarity)

    def sketch_batch(batch: pa.RecordBatch) -> list:
        passages = _Passages(batch["text"].to_pylist(), rules)
        window_starts, _, seeds = passages.windows()
        row_indices = passages.words.rows[window_starts]
        is_new_seed = (np.diff(seeds, prepend=0) != 0) | (
            np.diff(row_indices, prepend=-1) != 0
        )
        row_indices, seeds = distinct_per_row(
            row_indices[is_new_seed], seeds[is_new_seed]
        )
        band_keys = banding.keys(*passages.shingles(slice(None)))
        bands = to_lists(
            band_keys.ravel(),
            np.arange(len(band_keys)).repeat(banding.bands),
            len(band_keys),
        )
        signatures = pa.StructArray.from_arrays(
            [passages.paragraphs, bands], ["item", "bands"]
        )
        paragraphs = to_lists(signatures, passages.rows, len(batch))
        return [batch["doc_id"], to_lists(seeds, row_indices, len(batch)), paragraphs]

    paragraph_type = "struct<item: bigint, bands: array<bigint>>"
    schema = f"doc_id bigint, seeds array<bigint>, paragraphs array<{paragraph_type}>"
    return stored(map_batches(texts, sketch_batch, schema))


def _find_shared_hashes(doc_hashes: DataFrame) -> DataFrame:
    """Keep the `(doc_id, hash)` rows whose hash occurs in more than one document.

    Adds `first`, the minimum `doc_id` containing the hash.
    """
    id_bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    id_ranges = doc_hashes.groupBy("hash").agg(*id_bounds)
    shared_hashes = stored(id_ranges.where(col("first") < col("last")).drop("last"))
    return salted_join(doc_hashes, shared_hashes, ["hash"], "inner")


def _collect_hashes_per_document(doc_hashes: DataFrame) -> DataFrame:
    """Collect the distinct hashes for each `doc_id` into `marks`.

    The array size is bounded: it is always less than twice the document's word count.
    """
    return stored(doc_hashes.groupBy("doc_id").agg(collect_set("hash").alias("marks")))


def _extract_candidate_features(
    texts: DataFrame, candidates: DataFrame, rules: SubstringDedupConfig
) -> DataFrame:
    """Extract hashed `windows` for candidate seeds and shingle `sets` for candidate paragraphs."""

    def extract_features(batch: pa.RecordBatch) -> list:
        passages = _Passages(batch["text"].to_pylist(), rules)
        window_starts, window_hashes, seeds = passages.windows()
        row_indices = passages.words.rows[window_starts]
        window_mask = _is_in_row_list(batch["marks"], row_indices, seeds)
        row_indices, window_hashes = distinct_per_row(
            row_indices[window_mask], window_hashes[window_mask]
        )
        paragraph_mask = _is_in_row_list(
            batch["marks"], passages.rows, passages.paragraphs
        )
        shingles, counts = passages.shingles(paragraph_mask)
        paragraph_indices, shingles = distinct_per_row(
            np.arange(len(counts)).repeat(counts), shingles
        )
        fields = [
            passages.paragraphs[paragraph_mask],
            to_lists(shingles, paragraph_indices, len(counts)),
        ]
        shingle_sets = pa.StructArray.from_arrays(fields, ["item", "shingles"])
        windows = to_lists(window_hashes, row_indices, len(batch))
        return [
            batch["doc_id"],
            windows,
            to_lists(shingle_sets, passages.rows[paragraph_mask], len(batch)),
        ]

    shingle_set_type = "struct<item: bigint, shingles: array<bigint>>"
    schema = f"doc_id bigint, windows array<bigint>, sets array<{shingle_set_type}>"
    return stored(
        map_batches(
            salted_join(texts, candidates, ["doc_id"], "inner"),
            extract_features,
            schema,
        )
    )


def _find_duplicate_passages(
    documents: DataFrame, rules: SubstringDedupConfig
) -> DataFrame:
    """Return `marks` per `doc_id`: hashes of paragraphs and windows seen in an earlier document."""
    texts = prepare_texts(documents).where(col("doc_id").isNotNull())
    sketches = _compute_sketches(texts, rules)
    doc_paragraphs = sketches.select("doc_id", inline("paragraphs"))
    aggregations = F.min("doc_id").alias("first"), count("*").alias("copies")
    paragraphs = stored(doc_paragraphs.groupBy("item", "bands").agg(*aggregations))
    buckets = stored(minhash.find_candidate_buckets(paragraphs))
    candidate_paragraphs = paragraphs.join(buckets, "item", "semi").selectExpr(
        "first doc_id", "item hash"
    )
    shared_seeds = _find_shared_hashes(
        sketches.select("doc_id", explode("seeds").alias("hash"))
    ).drop("first")
    features = _extract_candidate_features(
        texts,
        _collect_hashes_per_document(candidate_paragraphs.unionByName(shared_seeds)),
        rules,
    )

    shingle_sets = stored(features.select(inline("sets")).distinct())
    edges = minhash.build_verified_edges(buckets, shingle_sets, rules.similarity)
    clusters = propagate_component_min(paragraphs, edges, "item", "first")
    clustered_paragraphs = salted_join(
        doc_paragraphs.drop("bands"), clusters, ["item"], "inner"
    )
    shared_windows = _find_shared_hashes(
        features.select("doc_id", explode("windows").alias("hash"))
    )
    occurrences = clustered_paragraphs.withColumnRenamed("item", "hash").unionByName(
        shared_windows
    )
    return _collect_hashes_per_document(occurrences.where(col("first") < col("doc_id")))


def _find_removal_spans(
    texts: list[str], duplicate_hashes: pa.ListArray, rules: SubstringDedupConfig
) -> list[list[_Span]]:
    """Merge each text's duplicate paragraphs and windows into maximal spans to remove."""
    passages = _Passages(texts, rules)
    words = passages.words
    window_starts, window_hashes = words.runs(rules.min_words)
    window_starts = window_starts[
        _is_in_row_list(duplicate_hashes, words.rows[window_starts], window_hashes)
    ]
    paragraph_mask = _is_in_row_list(
        duplicate_hashes, passages.rows, passages.paragraphs
    )
    starts = np.append(window_starts, passages.firsts[paragraph_mask])
    lengths = np.append(
        np.full_like(window_starts, rules.min_words), passages.lengths[paragraph_mask]
    )
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    is_span_start = (starts > np.roll(ends, 1)) | (
        np.diff(words.rows[starts], prepend=-1) != 0
    )
    spans = [[] for _ in texts]
    for start, end in zip(starts[is_span_start], ends[np.roll(is_span_start, -1)]):
        spans[words.rows[start]].append(
            (int(words.starts[start]), int(words.ends[end - 1]))
        )
    return spans


def _remove_spans(text: str, spans: list[_Span]) -> str:
    """Remove the spans from the text and join the remaining parts.

    The separator is a newline if the span or its surrounding whitespace contained one, and a space
    otherwise.
    """
    parts, position = [], 0
    for start, end in spans:
        before = text[position:start].rstrip()
        gap_start = position + len(before)
        position = _SPACE.match(text, end).end()
        parts.append(before)
        if before and position < len(text):
            parts.append("\n" if "\n" in text[gap_start:position] else " ")
    return "".join([*parts, text[position:]])


def _deduplicate_passages(
    documents: DataFrame, rules: SubstringDedupConfig
) -> DataFrame:
    """Return each original `row` with a `result` struct whose text is null if nothing was removed."""

    def deduplicate_batch(text_array: pa.Array, duplicate_hashes: pa.ListArray) -> list:
        texts = text_array.fill_null("").to_pylist()
        texts_with_spans = zip(
            texts, _find_removal_spans(texts, duplicate_hashes, rules)
        )
        return [
            (_remove_spans(text, spans) if spans else None, spans)
            for text, spans in texts_with_spans
        ]

    duplicates = _find_duplicate_passages(documents, rules)
    joined = salted_join(
        pack_rows(spread(documents), doc_id=doc_id()), duplicates, ["doc_id"]
    )
    text_to_clean = when(col("marks").isNotNull(), sanitise_text("row.text"))
    result_type = (
        "struct<text: string, removed: array<struct<start: bigint, end: bigint>>>"
    )
    return with_parsed(
        joined,
        "result",
        map_column(joined, deduplicate_batch, result_type, text_to_clean, "marks"),
    )


def remove_duplicate_spans(
    documents: DataFrame, rules: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and the `removed` spans for each row.

    Spans are zero-based, end-exclusive code point offsets into the original text. Words are split
    on whitespace and compared case-insensitively. The document with the lowest id keeps all its
    occurrences of a passage; rows that share an id are treated as one document. Null and empty
    texts, and rows with a null id, are left unchanged. Texts are not truncated, and other columns
    are ignored.
    """
    return _deduplicate_passages(documents, rules).select(
        col("row.doc_id").cast("bigint").alias("doc_id"),
        coalesce("result.text", "row.text").alias("text"),
        "result.removed",
    )


def drop_repeated_passages(
    documents: DataFrame,
    rules: SubstringDedupConfig = SubstringDedupConfig(),
    length_column: str = "n_chars",
) -> DataFrame:
    """Deduplicate like `remove_duplicate_spans`, keeping all columns and dropping emptied rows.

    If `length_column` exists, it is recomputed for texts that were shortened.
    """
    row = col("row")
    cleaned_text = col("result.text")
    updated_row = row.withField("text", cleaned_text)
    if length_column in documents.columns:
        length = F.length(cleaned_text).cast(documents.schema[length_column].dataType)
        updated_row = updated_row.withField(length_column, length)
    deduplicated = _deduplicate_passages(documents, rules).where(
        ~cleaned_text.eqNullSafe("")
    )
    return deduplicated.select(
        nvl2(cleaned_text, updated_row, row).alias("row")
    ).select("row.*")
