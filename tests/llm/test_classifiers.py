"""Tests for toxicity, language and quality classifiers: numerics, held-out accuracy, edge cases."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from logloom.llm import languages, quality, queries, recurrent
from logloom.llm.training import get_binary_labels, sample_per_label
from logloom.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, random_words, text

EDGE_CASE_ROWS = [*EDGE_CASE_DOCUMENTS, (-7, text(random_words(1, 200_000)))]


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """Return a directory of sample documents and labels with edge cases and clashing columns."""
    target = tmp_path_factory.mktemp("labelled")
    invalid_labels = create_local_df(
        spark, [(None, 1), (-1, None), (-2, 7)], "doc_id bigint, toxic int"
    )
    for name, edge_cases in (
        ("documents", make_documents(spark, EDGE_CASE_ROWS)),
        ("labels", invalid_labels),
    ):
        df = spark.read.parquet(str(data_dir / "sf0.01" / f"{name}.parquet"))
        df.unionByName(edge_cases, allowMissingColumns=True).write.parquet(
            f"{target}/{name}.parquet"
        )
    return target


def split_scored_rows(result, folder, table, label_col):
    """Return the edge-case rows, and the held-out rows joined to their labels as `truth`."""
    scored = result.toArrow().to_pandas()
    assert len(scored) == pq.read_table(folder / "documents.parquet").num_rows
    assert scored["score"].between(0, 1).all() and scored["held_out"].notna().all()
    labels = pq.read_table(
        folder / f"{table}.parquet", columns=["doc_id", label_col]
    ).to_pandas()
    held_out = scored[scored["held_out"] & (scored["doc_id"] >= 0)].merge(labels)
    return scored[scored["doc_id"] < 0].set_index("doc_id"), held_out.rename(
        columns={label_col: "truth"}
    )


def test_language_accuracy_on_held_out_documents(spark, folder):
    result = queries.document_languages(spark, str(folder))
    edge_cases, held_out = split_scored_rows(result, folder, "documents", "lang")
    assert (held_out["lang_pred"] == held_out["truth"]).mean() >= 0.98
    assert sorted(
        edge_cases.index[edge_cases["lang_pred"] == languages.UNDETERMINED]
    ) == [-4, -3, -2, -1]


def test_quality_accuracy_on_held_out_documents(spark, folder):
    _, held_out = split_scored_rows(
        queries.quality_scores(spark, str(folder)), folder, "labels", "quality"
    )
    pass_rates = held_out.groupby("truth")["predicted"].mean()
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.1


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(5)
    weights = recurrent.ByteNetwork.untrained(3, 4, rng).weights()
    network = recurrent.ByteNetwork(*(weight.astype(np.float64) for weight in weights))
    windows, doc_indices = recurrent.to_windows([b"abcabca", b"cb"], 5)

    def compute_loss():
        target_probs = network.probabilities(windows)[
            doc_indices, :, np.arange(len(doc_indices))
        ]
        return -np.log(target_probs[target_probs > 0]).mean()

    for weight, gradient in zip(
        network.weights(), network.gradients(windows, doc_indices)
    ):
        step = rng.normal(0, 1e-7, weight.shape)
        loss_before = compute_loss()
        weight += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_padding_does_not_affect_probabilities():
    network = recurrent.ByteNetwork.untrained(3, 4, np.random.default_rng(6))
    unpadded, padded = (
        network.probabilities(recurrent.to_windows([b"abc"], n)[0]) for n in (3, 9)
    )
    assert padded[:, :3] == pytest.approx(unpadded)
    assert not padded[:, 3:].any()


def test_discriminant_matches_gaussian_log_odds(spark):
    rng = np.random.default_rng(7)
    n_features = len(quality.STATISTICS)
    classes = [
        rng.normal(size=(n, n_features)) @ rng.random((n_features, n_features))
        for n in (40, 60)
    ]
    features = np.vstack(classes)
    schema = "doc_id bigint, statistics array<double>"
    labels = spark.range(100).selectExpr("id AS doc_id", "int(id >= 40) AS quality")
    model = quality.fit(
        create_local_df(spark, enumerate(features.tolist()), schema), labels
    )

    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in classes) / 100
    )
    log_densities = []
    for samples in classes:
        covariance = 0.95 * (0.95 * np.cov(samples.T, bias=True) + 0.05 * pooled_cov)
        covariance += np.diag(0.05 * pooled_cov.diagonal() + 1e-6)
        deviations = features - samples.mean(axis=0)
        distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1)
        log_densities.append(
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    assert model.log_odds(features) == pytest.approx(
        log_densities[1] - log_densities[0]
    )


def test_training_data_is_capped_per_label_and_excludes_conflicts(spark):
    df = spark.range(5_000).selectExpr("id", "int(id < 3) AS label")
    assert_same_rows(
        sample_per_label(df, 50).groupBy("label").count(), [(0, 50), (1, 3)]
    )
    raw_labels = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 0), (4, 2), (None, 1)]
    labels = get_binary_labels(
        create_local_df(spark, raw_labels, "doc_id int, toxic int"), "toxic"
    )
    assert_same_rows(labels, [(1, 1), (3, 0)])
