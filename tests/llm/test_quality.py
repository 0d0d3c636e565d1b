"""Tests for the CRF against exhaustive enumeration and the quality classifier on held-out documents."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from stopclock.llm import quality
from stopclock.llm.crf import LinearChainCRF, ChainBatch
from stopclock.llm.queries import train_quality_model
from tests.building import table, values
from tests.llm.corpus import (
    LABELS,
    documents,
    make_junk_text,
    make_prose,
    with_conflicting_columns,
)

LENGTHS = np.array([4, 0, 1, 3])
TEXTS = [
    make_junk_text(n // 3) if n % 3 == 0 else make_prose(n, 1 + n % 4, 5 + n % 40)
    for n in range(450)
]


@pytest.fixture(scope="module")
def field():
    rng = np.random.default_rng(5)
    return ChainBatch(rng.normal(size=(8, 2)), LENGTHS), rng.normal(size=7)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with the held-out labels inverted to expose any leakage into training."""
    rows = [(n, int((n % 3 > 0) != is_held_out(n))) for n in range(len(TEXTS))]
    edge_cases = [(None, 1), (2, None), (4, 0), (5, 1), (9999, 0)]
    return train_quality_model(
        documents(spark, TEXTS),
        with_conflicting_columns(table(spark, LABELS, rows + edge_cases)),
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def build_chain_model(parameters):
    return LinearChainCRF(parameters[:-1].reshape(-1, 3), parameters[-1])


def test_marginals_and_likelihood_match_exhaustive_enumeration(field):
    chains = field[0]
    model = build_chain_model(field[1])
    chain_ids = np.repeat(range(4), LENGTHS)
    labellings = np.array(list(product([0, 1], repeat=8)))
    scores = labellings @ (chains.features @ model.weights[:, 0])
    for i, j in pairwise(range(8)):
        if chain_ids[i] == chain_ids[j]:
            scores += labellings[:, j] * (chains.features[i] @ model.weights[:, 1])
            scores += labellings[:, i] * (chains.features[j] @ model.weights[:, 2])
            scores += model.coupling * (labellings[:, i] == labellings[:, j])
    probabilities = np.exp(scores) / np.exp(scores).sum()
    assert model.marginals(chains) == pytest.approx(probabilities @ labellings)
    assert model.loss(chains, labellings[77])[0] == pytest.approx(
        -np.log(probabilities[77])
    )


def test_gradient_matches_finite_differences_and_fit_converges(field):
    (chains, parameters), labels = field, np.array([1, 1, 0, 0, 1, 0, 1, 1])
    loss, gradient = build_chain_model(parameters).loss(chains, labels)
    perturbed_losses = np.array(
        [
            build_chain_model(parameters + step).loss(chains, labels)[0]
            for step in np.eye(7) / 1e6
        ]
    )
    assert gradient == pytest.approx((perturbed_losses - loss) * 1e6, abs=1e-4)
    fitted = LinearChainCRF.fit(chains, labels, penalty=0.5, steps=100)
    penalty_gradient = 0.5 * np.append(fitted.weights, fitted.coupling)
    assert fitted.loss(chains, labels)[1] == pytest.approx(-penalty_gradient, abs=1e-3)


def test_classifies_held_out_documents_correctly_without_label_leakage(spark, model):
    docs_df = documents(spark, TEXTS)
    scored_df = quality.score_documents(docs_df.filter(quality.held_out()), model)
    predictions = values(scored_df, "doc_id", "predicted")
    assert predictions == [
        (n, int(n % 3 > 0)) for n in range(len(TEXTS)) if is_held_out(n)
    ]
    true_labels_df = table(
        spark, LABELS, [(n, int(n % 3 > 0)) for n in range(len(TEXTS)) if n != 4]
    )
    assert np.array_equal(
        train_quality_model(docs_df.repartition(3), true_labels_df).weights,
        model.weights,
    )


def test_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        *make_prose("long", 3000, 20).split("\n"),
        *(make_junk_text(4 * n + 1) for n in range(500)),
    ]
    text = "\n\n".join(lines)
    (row,) = quality.score_documents(documents(spark, [text]), model).collect()
    line_lengths = [len(line) for line in text.split("\n") if line]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=line_lengths))
    assert row.score == pytest.approx(
        sum(line_lengths[:3000]) / sum(line_lengths), abs=0.02
    )


def test_edge_case_rows_are_scored_and_filter_preserves_schema(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, make_prose(1)),
        (4, make_prose(1)),
        (None, make_prose(1)),
    ]
    docs_df = documents(spark, rows)
    scores = [
        score
        for _, score in values(
            quality.score_documents(docs_df, model), "doc_id", "score"
        )
    ]
    assert scores == [0, 0, 0, *[pytest.approx(scores[-1])] * 3]
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and values(filtered_df, "doc_id") == [
        4,
        4,
        None,
    ]
    assert quality.score_documents(documents(spark, []), model).isEmpty()


def test_model_fitted_without_labels_returns_neutral_score(spark):
    docs_df = documents(spark, ["one\ntwo"])
    model = quality.fit(docs_df, table(spark, LABELS, []))
    assert values(quality.score_documents(docs_df, model), "score", "predicted") == [
        (0.5, 1)
    ]
