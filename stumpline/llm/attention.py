"""A gated-attention network for multiple instance learning, which learns instance weights from bag-level labels.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). Instances from all bags are
stacked as the rows of one matrix, and `offsets` marks the bag boundaries. Bags must be non-empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stumpline.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, ranges
from stumpline.llm.training import sigmoid

HIDDEN_UNITS, ATTENTION_UNITS = 32, 16
STEPS, BAGS_PER_STEP = 800, 64
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.001
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
MOMENTUM, SQUARES_MOMENTUM = 0.9, 0.999

Weights = dict[str, np.ndarray]


class Activations(NamedTuple):
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialise the weights so that attention is uniform within each bag."""

    def lecun_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encoder": lecun_normal(num_features, HIDDEN_UNITS),
        "encoder_bias": np.zeros(HIDDEN_UNITS),
        "content": lecun_normal(HIDDEN_UNITS, ATTENTION_UNITS),
        "gate": lecun_normal(HIDDEN_UNITS, ATTENTION_UNITS),
        "attention": np.zeros(ATTENTION_UNITS),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }


def forward(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray
) -> Activations:
    bag_ids = offsets_to_segment_ids(offsets)
    starts = offsets[:-1]
    hidden = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(hidden @ weights["content"])
    gate = sigmoid(hidden @ weights["gate"])
    scores = (content * gate) @ weights["attention"]
    attention = np.exp(scores - np.maximum.reduceat(scores, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * hidden, starts)
    return Activations(
        hidden,
        content,
        gate,
        attention,
        pooled,
        pooled @ weights["output"] + weights["output_bias"],
    )


def compute_gradients(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean bag-level cross-entropy loss with respect to the weights."""
    bag_ids = offsets_to_segment_ids(offsets)
    hidden, content, gate, attention, pooled, logits = forward(
        weights, instances, offsets
    )
    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_instance_logits = d_logits[bag_ids] * attention
    d_scores = d_instance_logits * ((hidden - pooled[bag_ids]) @ weights["output"])
    d_gated = np.outer(d_scores, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_hidden = (
        np.outer(d_instance_logits, weights["output"])
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_preactivation = d_hidden * (1 - hidden**2)
    return {
        "encoder": instances.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(axis=0),
        "content": hidden.T @ d_content,
        "gate": hidden.T @ d_gate,
        "attention": d_scores @ (content * gate),
        "output": d_logits @ pooled,
        "output_bias": d_logits.sum(keepdims=True),
    }


def train(instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> Weights:
    """Train with mini-batch Adam and learning rate decay. Deterministic given the same bags in the same order."""
    rng = np.random.default_rng(0)
    weights = init_weights(instances.shape[1], rng)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    bag_sizes = np.diff(offsets)
    for step in range(1, STEPS + 1 if len(labels) else 0):
        bag_ids = rng.integers(len(labels), size=BAGS_PER_STEP)
        batch = instances[ranges(offsets[bag_ids], bag_sizes[bag_ids])].astype(
            np.float64
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * (1 - SQUARES_MOMENTUM**step) ** 0.5
            / (1 - MOMENTUM**step)
        )
        for name, grad in compute_gradients(
            weights, batch, lengths_to_offsets(bag_sizes[bag_ids]), labels[bag_ids]
        ).items():
            grad = grad + WEIGHT_DECAY * weights[name]
            first_moments[name] = MOMENTUM * first_moments[name] + (1 - MOMENTUM) * grad
            second_moments[name] = (
                SQUARES_MOMENTUM * second_moments[name]
                + (1 - SQUARES_MOMENTUM) * grad**2
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
