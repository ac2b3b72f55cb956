"""Tests for the analytic gradients and for the language model's normalization and use of hidden state."""

import numpy as np
import pytest

from meterlake.llm import word_network
from meterlake.llm.recurrent import GruPass, init_gru_weights
from meterlake.llm.toxicity import run_network
from meterlake.llm.word_network import END, WordNetwork


def perturb_weights(weights: dict, rng) -> dict:
    return {
        name: values + 0.3 * rng.standard_normal(values.shape)
        for name, values in weights.items()
    }


def assert_gradients(loss_fn, params: dict, gradients: dict, rng) -> None:
    for name, param in params.items():
        delta = 1e-6 * rng.standard_normal(param.shape)
        baseline_loss = loss_fn()
        param += delta
        assert loss_fn() - baseline_loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        ), name
        param -= delta


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    untrained = WordNetwork.untrained(1 / np.arange(1, 41)[rng.permutation(40)])
    return WordNetwork(
        perturb_weights(untrained.weights, rng), untrained.rows, untrained.class_starts
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("scale", [0, 1, 1000], ids=["silent", "usual", "saturated"])
def test_gru_forward_pass_matches_reference_equations(scale):
    rng = np.random.default_rng(6)
    weights = {
        name: values.astype(np.float32)
        for name, values in perturb_weights(
            init_gru_weights(rng, "gru", 4, 3), rng
        ).items()
    }
    inputs = scale * rng.standard_normal((9, 4, 5), np.float32)
    carry_mask = (rng.random((9, 5)) < 0.8).astype(np.float32)
    state = np.zeros((3, 5))
    for step, actual_state in enumerate(
        GruPass(weights, "gru", inputs, carry_mask).states
    ):
        state = state * carry_mask[step]
        input_proj = weights["gru.input"] @ inputs[step] + weights["gru.bias"]
        hidden_proj = weights["gru.state"] @ state
        reset_gate, update_gate = np.split(
            (1 + np.tanh(input_proj[:6] + hidden_proj[:6])) / 2, 2
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[6:] + reset_gate * hidden_proj[6:]
        )
        assert actual_state == pytest.approx(state, abs=1e-4)


def test_attention_network_has_correct_gradients_and_ignores_padding():
    rng = np.random.default_rng(1)
    weights = init_gru_weights(rng, "ahead", 4, 3) | init_gru_weights(rng, "back", 4, 3)
    weights = perturb_weights(
        weights | {"heads": np.zeros((2, 6)), "bias": np.zeros(1)}, rng
    )
    inputs = rng.standard_normal((7, 4, 3))
    logit_gradients = rng.standard_normal(3)
    word_mask = (np.arange(7)[:, None] < [7, 4, 1]).astype(float)
    logits, backward = run_network(weights, inputs, word_mask)
    gradients, input_gradients = backward(logit_gradients)
    assert logits[1] == pytest.approx(
        run_network(weights, inputs[:4], np.ones((4, 3)))[0][1]
    )

    def compute_loss():
        return run_network(weights, inputs, word_mask)[0] @ logit_gradients

    assert_gradients(
        compute_loss,
        weights | {"inputs": inputs},
        gradients | {"inputs": input_gradients},
        rng,
    )


def test_language_model_gradients_match_finite_differences(network):
    token_ids = np.array([5, 17, 39, 5, END, 8, 2, END, 1, 1, 30, 22, 9, 4, 3, END])
    lengths = np.array([5, 3, 8])
    gradients, _ = network.gradients(
        np.roll(token_ids, 1).reshape(2, 8).T, token_ids.reshape(2, 8).T, None
    )

    def compute_loss():
        return -network.log_likelihoods(token_ids, lengths).sum() / len(token_ids)

    assert_gradients(compute_loss, network.weights, gradients, np.random.default_rng(2))


def test_factored_probabilities_sum_to_one(network):
    state = np.random.default_rng(3).standard_normal((1, word_network.HIDDEN_SIZE, 1))
    log_probs, _, _ = network._predict(
        np.tile(state, 40), np.arange(40)[None], learn=False
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_log_likelihoods_are_independent_of_windowing_and_batching(
    network, monkeypatch
):
    rng = np.random.default_rng(4)
    lengths = np.array([1, 300, 7, 300, 41])
    sequences = [np.append(rng.integers(1, 40, length - 1), END) for length in lengths]
    unbatched_scores = [
        network.log_likelihoods(sequence, np.array([len(sequence)]))[0]
        for sequence in sequences
    ]
    monkeypatch.setattr(word_network, "_SCORED_LANES", 3)
    monkeypatch.setattr(word_network, "_SCORED_SYMBOLS", 10)
    assert network.log_likelihoods(np.concatenate(sequences), lengths) == pytest.approx(
        unbatched_scores
    )


def test_language_model_learns_long_range_dependency():
    # The fifth token repeats the first and the three in between are constant, so predicting it needs the hidden state.
    first_tokens = np.random.default_rng(5).integers(1, 5, 12_000)
    stream = np.column_stack(
        [
            first_tokens,
            *np.full((3, len(first_tokens)), 5),
            first_tokens,
            np.full(len(first_tokens), END),
        ]
    ).ravel()
    network = WordNetwork.untrained(np.bincount(stream).astype(float))
    assert network.learn([stream], lanes=8, rate=0.02) == len(stream)
    match_score, mismatch_score = network.log_likelihoods(
        np.array([2, 5, 5, 5, 2, END, 2, 5, 5, 5, 3, END]), np.array([6, 6])
    )
    assert np.exp(match_score) > 0.15 and np.exp(mismatch_score) < 0.01
