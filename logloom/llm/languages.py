"""Language identification with a bidirectional GRU over bytes.

The network processes a text in windows and classifies every byte. Per-byte probabilities are
averaged over the document, so a mixed-language text is assigned its dominant language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from logloom.llm.batches import map_batches, stored
from logloom.llm.documents import sanitise_text, prepare_texts
from logloom.llm.recurrent import ByteNetwork, to_windows, train
from logloom.llm.training import sample_per_label

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WINDOWS_PER_BATCH = 384


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. `network` is None if there was no training data."""

    languages: list[str]
    network: ByteNetwork | None
    window_bytes: int

    def probabilities(self, raw_texts: list[bytes]) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes."""
        windows, text_indices = to_windows(raw_texts, self.window_bytes)
        prob_sums = np.zeros((len(raw_texts), len(self.languages)))
        for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            byte_probs = self.network.probabilities(
                np.ascontiguousarray(windows[:, batch_slice], np.intp)
            )
            np.add.at(
                prob_sums,
                text_indices[batch_slice],
                byte_probs.sum(axis=1, dtype=np.float64).T,
            )
        return prob_sums / np.maximum(prob_sums.sum(axis=1, keepdims=True), 0.5)


def fit(
    documents: DataFrame,
    max_examples: int = 8_000,
    window_bytes: int = 64,
    units: int = 16,
    steps: int = 400,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, ignoring rows with no label or no letters.

    Each text contributes one window, at an offset derived from its hash. At most `max_examples`
    distinct windows per language are collected for training, so classes are roughly balanced.
    """
    labelled_df = documents.select(
        col("lang").alias("label"), sanitise_text("text").alias("text")
    )
    num_offsets = greatest(octet_length("text") - window_bytes + 1, lit(1))
    start = (pmod(xxhash64("text"), num_offsets) + 1).cast("int")
    window = substring(col("text").cast("binary"), start, window_bytes).alias("window")
    valid_df = labelled_df.where(col("label").isNotNull() & col("text").rlike(_LETTER))
    sample = sample_per_label(
        stored(valid_df.select("label", window)), max_examples
    ).toArrow()
    if not sample.num_rows:
        return LanguageModel([], None, window_bytes)
    sample = sample.sort_by([("label", "ascending"), ("window", "ascending")])
    labels = sample["label"].combine_chunks().dictionary_encode()
    windows, _ = to_windows(sample["window"].to_pylist(), window_bytes)
    network = train(windows, labels.indices.to_numpy(), units, steps)
    return LanguageModel(labels.dictionary.to_pylist(), network, window_bytes)


def detect_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, most likely language `lang_pred` and its probability `score`.

    Texts are never truncated, and ties are broken by language name. Texts that are null or contain
    no letters get 'und' with a score of 0, as do all texts if the model is untrained. Null ids and
    duplicate rows are preserved; other columns are ignored.
    """
    texts_df = prepare_texts(documents)
    if model.network is None:
        return texts_df.select("doc_id").withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(batch: pa.RecordBatch) -> list:
        probabilities = model.probabilities(batch["text"].cast(pa.binary()).to_pylist())
        scores = probabilities.max(axis=1)
        label_indices = np.where(
            scores > 0, probabilities.argmax(axis=1), len(model.languages)
        )
        return [batch["doc_id"], labels.take(label_indices), scores]

    text_or_empty = when(col("text").rlike(_LETTER), col("text")).otherwise("")
    schema = "doc_id bigint, lang_pred string, score double"
    return map_batches(texts_df.withColumn("text", text_or_empty), predict, schema)
