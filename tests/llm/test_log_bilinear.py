from __future__ import annotations

import numpy as np
import pytest

from eventlake.llm.log_bilinear import SCORING_BATCH_SIZE, LogBilinearModel


@pytest.mark.parametrize("width", [1, 2, 3, 6])
@pytest.mark.parametrize("spread", [0.3, 1.5])
def test_batched_log_probabilities_match_per_token_softmax(width, spread):
    rng = np.random.default_rng(width)
    n_classes = 40
    n_tokens = 2 * SCORING_BATCH_SIZE + 7
    model = LogBilinearModel(
        rng.dirichlet(np.ones(n_classes)), width, dimensions=8, seed=0
    )
    model.state = rng.normal(0, spread, len(model.state))
    contexts = rng.integers(0, n_classes, (n_tokens, width), np.uint8)
    targets = rng.integers(0, n_classes, n_tokens, np.uint8)
    input_embeddings, position_matrices, output_embeddings, biases = model._weights()

    def reference_log_probability(context: np.ndarray, target: int) -> float:
        predicted = sum(
            input_embeddings[token] @ matrix
            for token, matrix in zip(context, position_matrices)
        )
        logits = output_embeddings @ predicted + biases + np.log(model.prior)
        return logits[target] - np.logaddexp.reduce(logits)

    expected = list(map(reference_log_probability, contexts, targets))
    assert model.log_probabilities(contexts, targets) == pytest.approx(
        expected, abs=1e-9
    )
    assert model.log_probabilities(contexts[:0], targets[:0]).size == 0
