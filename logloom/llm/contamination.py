"""Detect benchmark contamination in training documents, including edited copies.

Rare word n-grams from the benchmark items serve as seeds. Documents are split into overlapping
passages, passages are joined to items with which they share at least two seeds, and each candidate
pair is verified by word-level Smith-Waterman alignment. An n-gram's frequency is its number of
distinct contexts in the corpus, so stock phrases count as common, while a leaked phrase stays rare
however often its page was duplicated.
"""

from collections import defaultdict
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    xxhash64,
)

from logloom.llm.batches import from_lists, map_batches, stored, to_lists
from logloom.llm.documents import pack_rows, sanitise_text, prepare_texts
from logloom.llm.words import Characters, Words, hash_spans, is_alphanumeric
from logloom.operators.skew import salted_join

_MATCH, _MISMATCH, _GAP = 2, -1, -1
_MIN_SEEDS = 2
_CONTEXT_WORDS = 2
_RARE_COUNT, _RARE_SHARE = 16, 1e-4
_FILTER_BITS_PER_KEY = 256
_MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for reporting a benchmark leak.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion.
    Similarity is that score divided by the score of an exact copy of the item, with the item's
    length capped at `full_words`. Regardless of similarity, the score must be at least that of
    `min_words` matching words.
    """

    similarity: float = 0.4
    min_words: int = 8
    full_words: int = 64
    seed_words: int = 3


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, and its start and exclusive end in the passage.

    Each DP cell packs the score into its high 32 bits and the alignment's start into its low 32
    bits. The gap penalty is linear, so a cumulative maximum resolves all gaps in a row at once.
    """
    zero_scores = np.arange(len(passage) + 1)
    gap_penalties = zero_scores * (_GAP << 32)
    row = zero_scores
    best = 0
    end = 0
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, _MATCH << 32, _MISMATCH << 32)
        row = np.maximum(row + (_GAP << 32), zero_scores)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[position := row.argmax()] >> 32 > best >> 32:
            best, end = int(row[position]), int(position)
    return best >> 32, best & 0xFFFFFFFF, end


@dataclass(frozen=True)
class _BloomFilter:
    """Bloom filter of at most 32 MB that rejects nearly all n-grams absent from the benchmark."""

    cells: np.ndarray

    @classmethod
    def of(cls, ngrams: DataFrame) -> Self:
        """Build a filter with two bits set per `gram`, one from each half of its hash."""
        num_bits = min(
            _FILTER_BITS_PER_KEY << ngrams.count().bit_length(), _MAX_FILTER_BITS
        )
        hash_halves = array("gram", shiftright("gram", 32))
        nonzero_cells = (
            ngrams.select(explode(hash_halves).alias("half"))
            .groupBy(shiftright(col("half").bitwiseAND(num_bits - 1), 6).alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(half & 63)))").alias("bits"))
            .toArrow()
        )
        cells = np.zeros(num_bits // 64, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def hits(self, words: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every n-gram that may be in the filter."""
        ngram_starts, ngrams = words.runs(ngram_size)
        for shift in (0, 32):
            bit_indices = ngrams >> shift & (64 * len(self.cells) - 1)
            is_set = self.cells.take(bit_indices >> 6) >> (bit_indices & 63) & 1 == 1
            ngram_starts = ngram_starts[is_set]
            ngrams = ngrams[is_set]
        return ngram_starts, ngrams


def _tokenise_words(column: pa.Array) -> Words:
    return Characters(column.to_pylist()).words(is_alphanumeric)


def _tokenise_benchmark(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Return the `words` and `grams` of each distinct benchmark text, keyed by its hash `item`."""

    def tokenise_batch(batch: pa.RecordBatch) -> list:
        words = _tokenise_words(batch["text"])
        ngram_starts, ngrams = words.runs(config.seed_words)
        word_hashes = to_lists(words.hashes, words.rows, len(batch))
        return [
            batch["item"],
            word_hashes,
            to_lists(ngrams, words.rows[ngram_starts], len(batch)),
        ]

    distinct_items = benchmark.select("item", "text").distinct()
    items = map_batches(
        distinct_items,
        tokenise_batch,
        "item bigint, words array<bigint>, grams array<bigint>",
    )
    return stored(items.where(size("words") >= config.min_words))


def _select_seeds(
    texts_df: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Select `(gram, item)` pairs whose n-gram is in the corpus but rare there and among the items.

    The rarest n-gram in each short segment of an item is also selected, so that an exact copy is
    found even if it consists of common phrases.
    """
    required_words = least(size("words"), lit(config.full_words)) * config.similarity
    seed_span = greatest(required_words, lit(config.min_words)) - config.seed_words + 2
    segment_size = greatest(floor(seed_span / (_MIN_SEEDS + 1)), lit(1)).alias(
        "stretch"
    )
    ngrams = items.select(
        "item", segment_size, posexplode("grams").alias("place", "gram")
    )
    bloom_filter = _BloomFilter.of(ngrams)

    def hash_contexts(batch: pa.RecordBatch) -> list:
        words = _tokenise_words(batch["text"])
        ngram_starts, matched_ngrams = bloom_filter.hits(words, config.seed_words)
        row_offsets = words.origins(len(batch))
        rows = words.rows[ngram_starts]
        starts = np.maximum(ngram_starts - _CONTEXT_WORDS, row_offsets[rows])
        ends = np.minimum(
            ngram_starts + config.seed_words + _CONTEXT_WORDS, row_offsets[rows + 1]
        )
        return [matched_ngrams, hash_spans(words.hashes, starts, ends)]

    contexts = map_batches(
        texts_df.select("text"), hash_contexts, "gram bigint, context bigint"
    )
    frequencies = (
        contexts.groupBy("gram")
        .agg(count_distinct("context").alias("contexts"))
        .join(ngrams.groupBy("gram").agg(count_distinct("item").alias("items")), "gram")
        .selectExpr("gram", "contexts + items AS frequency")
    )
    segment_window = Window.partitionBy("item", floor(col("place") / col("stretch")))
    rare_threshold = lit(_RARE_COUNT + _RARE_SHARE * texts_df.count())
    is_seed = col("frequency") <= greatest(
        F.min("frequency").over(segment_window), rare_threshold
    )
    flagged_df = salted_join(ngrams, stored(frequencies), ["gram"], "inner").withColumn(
        "is_seed", is_seed
    )
    return stored(flagged_df.where("is_seed").select("gram", "item").distinct())


def _find_candidate_passages(
    texts_df: DataFrame, seeds: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return passages with enough seed hits. Adjacent ones overlap by `2 * full_words` words."""
    bloom_filter = _BloomFilter.of(seeds)
    stride = 2 * config.full_words

    def extract_passages(batch: pa.RecordBatch) -> list:
        words = _tokenise_words(batch["text"])
        hits_by_passage = defaultdict(list)
        word_indices, ngrams = bloom_filter.hits(words, config.seed_words)
        row_offsets = words.origins(len(batch))
        offsets = word_indices - row_offsets[words.rows[word_indices]]
        for word_index, offset, ngram in zip(
            word_indices.tolist(), offsets.tolist(), ngrams.tolist()
        ):
            for offset_in_passage in range(
                offset % stride, min(offset + 1, 2 * stride), stride
            ):
                hits_by_passage[word_index - offset_in_passage].append(ngram)
        candidates = {
            start: hits
            for start, hits in hits_by_passage.items()
            if len(hits) >= _MIN_SEEDS
        }
        word_indices = np.fromiter(candidates, np.int64)
        rows = words.rows[word_indices]
        starts = words.starts[word_indices]
        ends = words.ends[
            np.minimum(word_indices + 2 * stride, row_offsets[rows + 1]) - 1
        ]
        text_by_row = {row: batch["text"][row].as_py() for row in set(rows)}
        passages = [
            text_by_row[row][start:end] for row, start, end in zip(rows, starts, ends)
        ]
        key_columns = batch.select(["doc_id", "text_hash"]).take(rows).columns
        return [*key_columns, starts, passages, list(candidates.values())]

    schema = "doc_id bigint, text_hash bigint, offset bigint, text string, grams array<bigint>"
    passages_df = map_batches(
        texts_df.withColumn("text_hash", xxhash64("text")), extract_passages, schema
    )
    return stored(passages_df.withColumn("passage", xxhash64("text")))


def _align_candidates(candidates: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Align each passage's `text` with an item's `words`, keeping pairs that meet the thresholds."""

    def align_batch(batch: pa.RecordBatch) -> list:
        words = _tokenise_words(batch["text"])
        row_offsets = words.origins(len(batch))[:-1]
        pairs = zip(from_lists(batch["words"]), np.split(words.hashes, row_offsets[1:]))
        scores, starts, ends = np.transpose(
            [align(item, passage) for item, passage in pairs]
        )
        full_scores = (
            np.minimum(batch["words"].value_lengths().to_numpy(), config.full_words)
            * _MATCH
        )
        span = words.starts[row_offsets + starts], words.ends[row_offsets + ends - 1]
        return [
            batch["passage"],
            batch["item"],
            scores,
            np.minimum(scores / full_scores, 1),
            *span,
        ]

    schema = "passage bigint, item bigint, score int, similarity double, start bigint, end bigint"
    return map_batches(candidates, align_batch, schema).where(
        (col("similarity") >= config.similarity)
        & (col("score") >= _MATCH * config.min_words)
    )


def _hash_benchmark_items(benchmark: DataFrame) -> DataFrame:
    text = sanitise_text("text")
    return benchmark.select("item_id", text.alias("text"), xxhash64(text).alias("item"))


def _find_leak_occurrences(
    documents: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Find every occurrence of a passage that matches an item, aligning duplicates only once."""
    texts_df = prepare_texts(documents)
    items = _tokenise_benchmark(_hash_benchmark_items(benchmark), config)
    seeds = _select_seeds(texts_df, items, config)
    occurrences = _find_candidate_passages(texts_df, seeds, config)
    passage_ngrams = occurrences.select(
        "passage", posexplode("grams").alias("place", "gram")
    ).distinct()
    pairs = (
        salted_join(passage_ngrams, seeds, ["gram"], "inner")
        .groupBy("passage", "item")
        .count()
    )
    pairs = stored(pairs.where(col("count") >= _MIN_SEEDS).drop("count"))
    passages = occurrences.select("passage", "text").distinct()
    candidates = salted_join(pairs, items.drop("grams"), ["item"], "inner").join(
        passages, "passage"
    )
    alignments = stored(_align_candidates(candidates, config))
    return salted_join(
        occurrences.drop("text", "grams"), alignments, ["passage"], "inner"
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per `doc_id` and leaked `item_id`, with its `similarity`, `start` and `end`.

    The span covers the best alignment (earliest on ties), in zero-based code points with an
    exclusive end. Matching ignores case and punctuation, and texts are never truncated. Null or
    empty texts and items shorter than `min_words` never match. Duplicate rows count once, null is
    treated as a regular id, and other columns are ignored.
    """
    span = [(col("offset") + col(name)).alias(name) for name in ("start", "end")]
    sort_key = struct((-col("score")).alias("loss"), "similarity", *span).alias("best")
    leaks = _find_leak_occurrences(documents, benchmark, config).select(
        "doc_id", "item", sort_key
    )
    return (
        salted_join(
            stored(leaks),
            _hash_benchmark_items(benchmark).drop("text").distinct(),
            ["item"],
            "inner",
        )
        .groupBy("doc_id", "item_id")
        .agg(F.min("best").alias("best"))
        .select("doc_id", "item_id", "best.similarity", "best.start", "best.end")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows whose text contains a leak according to `find_leaks`, preserving all columns."""
    contaminated_hashes = stored(
        _find_leak_occurrences(documents, benchmark, config)
        .select("text_hash")
        .distinct()
    )
    packed_df = pack_rows(documents, text_hash=xxhash64(sanitise_text("text")))
    return salted_join(packed_df, contaminated_hashes, ["text_hash"], "anti").select(
        "row.*"
    )
