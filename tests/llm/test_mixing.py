"""Tests for raking a corpus to target proportions and sampling from it."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from stopclock.llm import mixing
from stopclock.llm.mixing import Margin, RakingConfig, FixedWeights, TemperatureWeights
from tests.building import evaluate, table, values
from tests.llm.corpus import documents, make_prose

WORDS = "a b c d e f g h i j"


def run_raking(spark, token_counts, targets, config):
    """Return sampling probabilities for a token count matrix, using its indices as category names."""
    schema = {"cell": "struct<a: string, b: string>", "tokens": "bigint"}
    rows = [
        ((str(a), str(b)), int(count)) for (a, b), count in np.ndenumerate(token_counts)
    ]
    cell_rates = values(mixing.rake(table(spark, schema, rows), targets, config))
    return np.reshape(
        [probability for _, probability in cell_rates], np.shape(token_counts)
    )


def make_shares(*weights):
    return FixedWeights({str(index): weight for index, weight in enumerate(weights)})


def test_rates_match_iterative_proportional_fitting(spark):
    token_counts = np.array([[900, 300, 50], [200, 400, 150]])
    expected = token_counts.astype(float)
    for _ in range(200):
        expected *= (np.array([0.5, 0.5]) * 200 / expected.sum(axis=1))[:, None]
        expected *= np.array([0.4, 0.4, 0.2]) * 200 / expected.sum(axis=0)
    rates = run_raking(
        spark,
        token_counts,
        [make_shares(1, 1), make_shares(2, 2, 1)],
        RakingConfig(0.1, tolerance=1e-7),
    )
    np.testing.assert_allclose(rates * token_counts, expected, rtol=1e-5)


def test_category_below_target_is_fully_sampled_and_shortfall_is_redistributed(spark):
    token_counts = np.array([[10, 10], [500, 480], [700, 200], [50, 50]])
    rates = run_raking(
        spark,
        token_counts,
        [make_shares(1, 1, 1, 0), TemperatureWeights(0)],
        RakingConfig(0.5),
    )
    assert rates[0].tolist() == [1, 1] and rates[3].tolist() == [0, 0]
    np.testing.assert_allclose(
        (rates * token_counts).sum(axis=1), [20, 490, 490, 0], atol=2
    )
    np.testing.assert_allclose((rates * token_counts).sum(axis=0), [500, 500], atol=2)


def test_conflicting_margins_are_logged(spark, caplog):
    targets = [make_shares(3, 1), make_shares(1, 3)]
    rates = run_raking(
        spark, [[100, 0], [0, 100]], targets, RakingConfig(0.4, max_sweeps=4)
    )
    assert rates.diagonal() == pytest.approx([0.2, 0.6])
    assert "do not hold together" in caplog.text


def test_sample_matches_three_margins_without_python_udfs_or_hash_shuffle(
    spark, capsys
):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id % 7)) AS text",
        "if(id % 3 = 0, 'hot', string(id % 4)) AS source",
        "if(id % 6 = 0 OR id % 5 = 0, NULL, 'en') AS lang",
    )
    margins = [
        Margin("source", col("source"), TemperatureWeights(0)),
        Margin("lang", col("lang"), FixedWeights({"en": 3, None: 2, "absent": 5})),
        Margin("topic", col("doc_id") % 11 < 3, FixedWeights({"true": 1, "false": 3})),
    ]
    sample_df = mixing.calibrated_sample(
        docs_df, margins, mixing.word_count(col("text")), RakingConfig(0.3)
    )
    sample_pdf = sample_df.toPandas()
    assert sample_pdf.n_tokens.sum() == pytest.approx(0.3 * 240_000, rel=0.03)
    for name, expected in (
        ("source", [0.2] * 5),
        ("lang", [0.6, 0.4]),
        ("topic", [0.75, 0.25]),
    ):
        token_counts = sample_pdf.groupby(name, dropna=False).n_tokens.sum()
        assert list(token_counts / token_counts.sum()) == pytest.approx(
            expected, abs=0.015
        )
    sample_df.explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan and "Arrow" not in plan and "hashpartitioning" not in plan
    )


def test_mix_preserves_edge_case_rows_and_handles_empty_input(spark):
    rows = [
        (1, WORDS, "en"),
        (1, WORDS, "en"),
        (None, WORDS),
        (2, None, "en"),
        (3, "", "en"),
    ]
    rows += [(4, make_prose(1, 1, 100_000), "en"), (5, None, "only null texts")]
    docs_df = documents(spark, rows)
    margins = [Margin("lang", col("lang"))]
    token_count = mixing.word_count(col("text"))
    mixed_df = mixing.mix(docs_df, margins, token_count, RakingConfig(keep_share=1))
    assert mixed_df.dtypes == docs_df.dtypes
    assert values(mixed_df, "doc_id", "cell") == [
        (n, "own cell") for n in (1, 1, 2, 3, 4, None)
    ]
    assert mixing.mix(documents(spark, []), margins, token_count).isEmpty()


def test_word_count_and_vocabulary_topic(spark):
    texts = [" one\ttwo \n three ", "", None, "the timetable is late", "a timetable"]
    assert evaluate(spark, mixing.word_count, "string", texts) == [3, 0, None, 4, 2]
    *unassigned, topic_a, topic_b = evaluate(
        spark, mixing.vocabulary_topic, "string", texts
    )
    assert unassigned == [None] * 3 and topic_a == topic_b and topic_a in range(8)
