import math
import random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.masked_lm import TrainingSettings, fit_masked_lm, score_documents
from orderloom.llm.queries import pseudo_likelihood_scores
from orderloom.llm.window_network import WindowNetwork
from orderloom.llm.words import WHITESPACE_DELIMITED_LOWER, Words
from tests.llm.support import (
    assert_columns_pass_through,
    make_documents_df,
    edge_case_documents,
    sample_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

SMALL_TRAINING_CONFIG = TrainingSettings(
    WindowNetwork(inputs=128),
    slots=2**14,
    shard_bytes=20_000,
    batch_tokens=32,
    learning_rate=0.01,
)


def generate_word_pairs(seed, n_pairs=60):
    """Generate independent open/close word pairs, so that each word predicts only the other word in its pair."""
    return " ".join(
        f"open{pair_id} close{pair_id}"
        for pair_id in random.Random(seed).choices(range(12), k=n_pairs)
    )


def score_token_by_token(model, text):
    slots = Words(
        pa.array([text], pa.string()), WHITESPACE_DELIMITED_LOWER
    ).hashes() % len(model.class_of)
    padding = [model.network.inputs - 1] * 2
    input_ids = [*padding, *model.input_of[slots].tolist(), *padding]
    windows = [
        input_ids[i : i + 2] + input_ids[i + 3 : i + 5] for i in range(len(slots))
    ]
    if not windows:
        return 0.0
    class_log_probs = model.network.log_probabilities(
        model.weights, np.array(windows), model.class_of[slots]
    )
    return math.fsum([*class_log_probs, *model.log_share[slots]])


@pytest.fixture(scope="module")
def training_set(spark):
    return make_documents_df(
        spark, [(seed, generate_word_pairs(seed)) for seed in range(200)]
    )


@pytest.fixture(scope="module")
def model(training_set):
    return fit_masked_lm(training_set, SMALL_TRAINING_CONFIG)


def test_predicts_held_out_text_from_bidirectional_context_without_target_leakage(
    spark, model
):
    texts = [generate_word_pairs(seed) for seed in range(1000, 1020)]
    shuffled = [" ".join(random.Random(0).sample(text.split(), 120)) for text in texts]
    scored = score_documents(
        make_documents_df(spark, enumerate(texts + shuffled)), model
    ).orderBy("doc_id")
    perplexities = [row.pseudo_perplexity for row in scored.collect()]
    # Perplexity would be 24 for a unigram model and sqrt(12) with one-sided context.
    assert max(perplexities[:20]) < 1.5 and min(perplexities[20:]) > 24


def test_token_probabilities_sum_to_one(model):
    windows = np.tile([0, 5, 3, 127], (len(model.class_of), 1))
    class_log_probs = model.network.log_probabilities(
        model.weights, windows, model.class_of
    )
    assert np.exp(class_log_probs + model.log_share).sum() == pytest.approx(1, abs=1e-4)


def test_gradient_matches_finite_differences():
    network = WindowNetwork(inputs=6, embedding=2, hidden=3, classes=4)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(network.initial_weights(np.zeros(4), 0)))
    batch = rng.integers(6, size=(9, 4)), rng.integers(4, size=9)
    perturbed = [
        network.log_probabilities(weights + step, *batch).mean()
        for step in 1e-7 * np.eye(len(weights))
    ]
    numerical_gradient = (
        network.log_probabilities(weights, *batch).mean() - np.array(perturbed)
    ) / 1e-7
    assert network.gradient(weights, *batch) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_model_is_independent_of_partitioning(training_set, model):
    assert fit_masked_lm(
        training_set.repartition(5), SMALL_TRAINING_CONFIG
    ).weights == pytest.approx(model.weights, abs=1e-3)


def test_fits_edge_cases_and_matches_per_token_scores(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_documents()), "n_tokens"
    )
    fitted_model = fit_masked_lm(docs)
    scored = score_documents(docs, fitted_model)
    assert_columns_pass_through(scored, docs, ["n_tokens"])
    for row in scored.collect():
        assert row.n_tokens == len(split_words(row.text))
        assert row.pseudo_log_likelihood == pytest.approx(
            score_token_by_token(fitted_model, row.text), rel=1e-5
        )
        assert (row.pseudo_perplexity is None) == (row.n_tokens == 0)


def test_empty_corpus_produces_uniform_model(spark):
    uniform_model = fit_masked_lm(make_documents_df(spark, []), SMALL_TRAINING_CONFIG)
    assert score_documents(make_documents_df(spark, []), uniform_model).collect() == []
    scored = score_documents(make_documents_df(spark, [(1, "a b")]), uniform_model)
    assert scored.first().pseudo_perplexity == pytest.approx(
        SMALL_TRAINING_CONFIG.slots, rel=1e-3
    )


def test_network_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    rows = sample_documents(data_root)
    train_df = make_documents_df(spark, rows[:800])
    test_df = make_documents_df(spark, rows[800:])
    baseline_scores, network_scores = (
        score_documents(
            test_df, fit_masked_lm(train_df, TrainingSettings(epochs=epochs))
        )
        .toArrow()
        .to_pandas()
        for epochs in (0, 1)
    )
    gain = (
        network_scores.pseudo_log_likelihood.sum()
        - baseline_scores.pseudo_log_likelihood.sum()
    )
    assert gain / baseline_scores.n_tokens.sum() > 0.1


def test_report_scores_every_word_of_every_document(spark, data_root):
    report = pseudo_likelihood_scores(spark, str(data_root / "sf0.01")).toArrow()
    expected = [
        (doc_id, len(split_words(text))) for doc_id, text in sample_documents(data_root)
    ]
    assert_same_rows(collect_rows(report, "doc_id", "n_tokens"), expected)
    assert all(
        -math.inf < score < 0
        for (score,) in collect_rows(report, "pseudo_log_likelihood")
    )
