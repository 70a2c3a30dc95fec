"""Multiple-instance classifier over bags of passages, with gated attention pooling.

Implements Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018).
Labels are document-level only; the attention layer learns which passages determine them.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tickstrata.llm.passages import Bags

HIDDEN, GATES = 32, 16
STEPS, DOCUMENTS_PER_STEP = 800, 64
LEARNING_RATE, WEIGHT_DECAY = 0.005, 0.05
# Prevents standardisation from amplifying features with near-zero variance in the sample.
MIN_SCALE = 0.05


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per passage, the last two per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Feature standardisation parameters and the encoder, attention and classifier weights."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, bags: Bags, labels: np.ndarray, seed: int = 0) -> "AttentionModel":
        """Fit the model by minimising log loss with Adam. With no labels, every score is 0.5."""
        rng = np.random.default_rng(seed)
        n_features = bags.features.shape[1]

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=1 / math.sqrt(shape[0]), size=shape)

        weights = {
            "encoder": init_weights(n_features, HIDDEN),
            "encoder_bias": np.zeros(HIDDEN),
            "content": init_weights(HIDDEN, GATES),
            "gate": init_weights(HIDDEN, GATES),
            "attention": init_weights(GATES),
            "output": np.zeros(HIDDEN),
            "output_bias": np.zeros(1),
        }
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), weights)
        mean = bags.features.mean(axis=0, dtype=np.float64)
        std = bags.features.std(axis=0)
        model = cls(mean, np.maximum(std, MIN_SCALE), weights)
        first_moments = dict.fromkeys(weights, 0.0)
        second_moments = dict.fromkeys(weights, 0.0)
        for step in range(1, STEPS + 1):
            batch_indices = rng.integers(len(labels), size=DOCUMENTS_PER_STEP)
            learning_rate = LEARNING_RATE * (1 - (step - 1) / STEPS)
            for name, gradient in model.gradients(
                bags.take(batch_indices), labels[batch_indices]
            ).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = (
                    0.999 * second_moments[name] + 0.001 * gradient**2
                )
                denominator = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
                update = first_moments[name] / (1 - 0.9**step) / denominator
                weights[name] -= learning_rate * (update + WEIGHT_DECAY * weights[name])
        return model

    def forward(self, bags: Bags) -> Activations:
        """Encode the passages, apply attention pooling per document, and score the result."""
        weights = self.weights
        starts = bags.bounds[:-1]
        sizes = np.diff(bags.bounds)
        encoded = np.tanh(
            self._inputs(bags) @ weights["encoder"] + weights["encoder_bias"]
        )
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        attention_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, starts).repeat(sizes)
        )
        attention /= np.add.reduceat(attention, starts).repeat(sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(encoded, content, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean log loss for each weight; ``grad_x`` is dLoss/dx."""
        weights = self.weights
        sizes = np.diff(bags.bounds)
        encoded, content, gate, attention, pooled, scores = self.forward(bags)
        grad_logit = (scores - labels) / len(labels)
        weighted_grad = attention * grad_logit.repeat(sizes)
        grad_attention_logits = weighted_grad * (
            (encoded - pooled.repeat(sizes, axis=0)) @ weights["output"]
        )
        grad_product = np.outer(grad_attention_logits, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = np.outer(weighted_grad, weights["output"])
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return {
            "encoder": self._inputs(bags).T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": (content * gate).T @ grad_attention_logits,
            "output": pooled.T @ grad_logit,
            "output_bias": grad_logit.sum(keepdims=True),
        }

    def _inputs(self, bags: Bags) -> np.ndarray:
        return (bags.features - self.centre) / self.scale


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
