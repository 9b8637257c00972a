"""Document quality classifier using regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over the transformed document statistics. Its covariance is
shrunk towards the pooled covariance and towards a diagonal matrix (Friedman, 1989), which keeps it
invertible even with very few training examples.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.batches import map_batches, to_lists
from logloom.llm.documents import prepare_texts
from logloom.llm.training import get_binary_labels, sigmoid
from logloom.llm.words import Characters, is_alphanumeric
from logloom.operators.skew import salted_join

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "repeated_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
)

_CHAR_CLASSES = _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE, _BREAK = range(7)
_PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—¿、。，"
_SHORT_WORD_LENGTH = 3
_ROW_SHIFT = 44
_MIN_VARIANCE = 1e-6


def _classify_char(character: str) -> int:
    if character.isspace():
        return _BREAK if character == "\n" else _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isnumeric():
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _count_duplicate_hashes(
    row_indices: np.ndarray, hashes: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count the duplicate hashes within each row, excluding first occurrences."""
    keys = np.sort(row_indices << _ROW_SHIFT | hashes & ((1 << _ROW_SHIFT) - 1))
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> _ROW_SHIFT, minlength=num_rows
    )


def _compute_statistics(texts: list[str]) -> np.ndarray:
    """Compute the `STATISTICS` features for each text.

    Sizes are log-transformed and ratios arcsine-transformed to make them closer to Gaussian.
    """
    num_texts = len(texts)
    characters = Characters(texts)
    bin_offsets = np.repeat(
        np.arange(num_texts) * len(_CHAR_CLASSES), np.diff(characters.offsets)
    )
    char_counts = (
        np.bincount(bin_offsets + characters.mapped(_classify_char))
        .reshape(num_texts, -1)
        .T
    )
    visible_count = char_counts[:_SPACE].sum(axis=0)
    words = characters.words(is_alphanumeric)
    word_lengths, (trigram_starts, trigram_hashes) = (
        words.ends - words.starts,
        words.runs(3),
    )
    repeats_previous = (np.diff(words.hashes, prepend=0) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    word_count = np.bincount(words.rows, minlength=num_texts)

    def log_transform(total: np.ndarray, per: np.ndarray | int = 1) -> np.ndarray:
        return np.log1p(total / np.maximum(per, 1))

    def arcsine_transform(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    return np.column_stack(
        [
            log_transform(word_count),
            log_transform(
                np.bincount(words.rows, word_lengths, num_texts), per=word_count
            ),
            log_transform(word_count, per=char_counts[_BREAK]),
            arcsine_transform(
                char_counts[_UPPER], char_counts[_UPPER] + char_counts[_LOWER]
            ),
            arcsine_transform(char_counts[_DIGIT], visible_count),
            arcsine_transform(char_counts[_PUNCTUATION], visible_count),
            arcsine_transform(char_counts[_SYMBOL], visible_count),
            arcsine_transform(
                np.bincount(words.rows, word_lengths <= _SHORT_WORD_LENGTH, num_texts),
                word_count,
            ),
            arcsine_transform(
                _count_duplicate_hashes(words.rows, words.hashes, num_texts), word_count
            ),
            arcsine_transform(
                np.bincount(words.rows, repeats_previous, num_texts), word_count
            ),
            arcsine_transform(
                _count_duplicate_hashes(
                    words.rows[trigram_starts], trigram_hashes, num_texts
                ),
                word_count,
            ),
        ]
    )


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the transformed `statistics` for each row, in `STATISTICS` order.

    Texts are not truncated; null and empty texts produce zeros. Null ids and duplicate rows are
    kept, and other columns are ignored. Persist the result to fit and score with a single pass
    over the texts.
    """

    def featurise_batch(batch: pa.RecordBatch) -> list:
        values = _compute_statistics(batch["text"].to_pylist()).ravel()
        row_indices = np.arange(batch.num_rows).repeat(len(STATISTICS))
        return [batch["doc_id"], to_lists(values, row_indices, batch.num_rows)]

    return map_batches(
        prepare_texts(documents),
        featurise_batch,
        "doc_id bigint, statistics array<double>",
    )


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class Discriminant:
    """Per-class QDA parameters.

    `means` holds the feature means, `whiteners` the inverse Cholesky factors of the covariances,
    and `offsets` the log priors minus the log determinants of the Cholesky factors.
    """

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive (good quality) class, including class priors."""
        whitened = np.einsum(
            "cij,cnj->cni", self.whiteners, features - self.means[:, None]
        )
        negative_score, positive_score = self.offsets[:, None] - 0.5 * (
            whitened**2
        ).sum(axis=2)
        return positive_score - negative_score


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer product of `(1, *statistics)` with itself over each class's examples."""
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def compute_partial_sums(batch: pa.RecordBatch) -> list:
        features = np.insert(_to_feature_matrix(batch), 0, 1, axis=1)
        labels = batch["label"].to_numpy()
        sums = np.ravel(
            [x.T @ x for x in (features[labels == 0], features[labels == 1])]
        )
        return [np.arange(len(sums)), sums]

    partial_sums = map_batches(
        examples, compute_partial_sums, "cell bigint, total double"
    )
    moments = np.zeros(shape)
    for flat_index, total in partial_sums.groupBy("cell").agg(F.sum("total")).collect():
        moments.flat[flat_index] = total
    return moments


def fit(
    statistics: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> Discriminant:
    """Fit the classifier on all labelled rows from `compute_document_statistics`.

    Only aggregated sums are collected to the driver. `pooling` is the weight of the pooled
    covariance in each class covariance, and `shrinkage` is the weight of its diagonal. Null and
    conflicting labels are ignored. If either class has no examples, the model scores every
    document with the smoothed fraction of positive examples.
    """
    moments = _compute_class_moments(
        salted_join(
            statistics, get_binary_labels(labels, label_column), ["doc_id"], "inner"
        )
    )
    counts = moments[:, 0, 0]
    sums = moments[:, 0, 1:]
    products = moments[:, 1:, 1:]
    if not counts.all():
        return Discriminant(
            np.zeros_like(sums), np.zeros_like(products), np.log1p(counts)
        )
    means = sums / counts[:, None]
    covariances = (
        products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    )
    pooled_covariance = np.average(covariances, axis=0, weights=counts)
    covariances = (1 - pooling) * covariances + pooling * pooled_covariance
    diagonal = np.diag(shrinkage * pooled_covariance.diagonal() + _MIN_VARIANCE)
    cholesky_factors = np.linalg.cholesky((1 - shrinkage) * covariances + diagonal)
    log_determinants = np.log(cholesky_factors.diagonal(axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(
        means, np.linalg.inv(cholesky_factors), np.log1p(counts) - log_determinants
    )


def score(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """Return `doc_id` and `score`, the predicted probability of good quality, for each row."""
    return map_batches(
        statistics.select("doc_id", "statistics"),
        lambda batch: [
            batch["doc_id"],
            sigmoid(model.log_odds(_to_feature_matrix(batch))),
        ],
        "doc_id bigint, score double",
    )
