"""A multiple-instance learning classifier with gated attention (Ilse, Tomczak and Welling, 2018).

Labels exist only at the bag level. The model encodes each instance, learns its attention weight, and classifies
the weighted mean of the encodings. Instances are rows of a matrix, and ``offsets`` defines the bag boundaries.
Every bag must contain at least one instance.
"""

from dataclasses import dataclass

import numpy as np

from farelane.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges

_HIDDEN, _GATES = 32, 16
_STEPS, _BAGS_PER_STEP = 800, 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.1
# Prevents a feature with near-zero training variance from dominating when it varies at inference time.
_MIN_STD = 0.05

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Activations:
    """A forward pass over a batch of bags, with the intermediate values needed for backpropagation."""

    def __init__(self, weights: Weights, instances: np.ndarray, offsets: np.ndarray):
        self.weights, self.instances = weights, instances
        self.starts = offsets[:-1]
        self.bag = sizes_to_segment_ids(np.diff(offsets))
        self.encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        relevance = (self.content * self.gate) @ weights["relevance"]
        exp_relevance = np.exp(
            relevance - np.maximum.reduceat(relevance, self.starts)[self.bag]
        )
        self.attention = (
            exp_relevance / np.add.reduceat(exp_relevance, self.starts)[self.bag]
        )
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, self.starts
        )
        self.scores = sigmoid(self.pooled @ weights["output"] + weights["output_bias"])

    def gradient(self, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean cross-entropy loss with respect to the weights."""
        weights = self.weights
        grad_logit = (self.scores - labels) / len(labels)
        grad_pooled = np.outer(grad_logit, weights["output"])[self.bag]
        grad_relevance = self.attention * np.sum(
            grad_pooled * (self.encoded - self.pooled[self.bag]), axis=1
        )
        grad_product = np.outer(grad_relevance, weights["relevance"])
        grad_content = grad_product * self.gate * (1 - self.content**2)
        grad_gate = grad_product * self.content * self.gate * (1 - self.gate)
        grad_encoded = self.attention[:, None] * grad_pooled
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoder = grad_encoded * (1 - self.encoded**2)
        return {
            "encoder": self.instances.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": self.encoded.T @ grad_content,
            "gate": self.encoded.T @ grad_gate,
            "relevance": (self.content * self.gate).T @ grad_relevance,
            "output": self.pooled.T @ grad_logit,
            "output_bias": grad_logit.sum(keepdims=True),
        }


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zero output layer, so every bag scores 0.5 before training."""
    shapes = {
        "encoder": (num_features, _HIDDEN),
        "content": (_HIDDEN, _GATES),
        "gate": (_HIDDEN, _GATES),
    }
    shapes["relevance"] = (_GATES,)
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "encoder_bias": np.zeros(_HIDDEN),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass(frozen=True)
class AttentionModel:
    """Network weights, plus the mean (``centre``) and standard deviation (``spread``) for feature scaling."""

    weights: Weights
    centre: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0

    @classmethod
    def fit(
        cls, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "AttentionModel":
        """Train with AdamW on random mini-batches of bags. A fixed seed makes training deterministic."""
        rng = np.random.default_rng(0)
        weights = init_weights(instances.shape[1], rng)
        if not len(labels):
            return cls(weights)
        model = cls(
            weights, instances.mean(axis=0), np.maximum(instances.std(axis=0), _MIN_STD)
        )
        sizes = np.diff(offsets)
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(values) for name, values in weights.items()}
            for _ in range(2)
        )
        for step in range(1, _STEPS + 1):
            bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
            outputs = model.apply(
                instances[concat_ranges(offsets[bags], sizes[bags])],
                sizes_to_offsets(sizes[bags]),
            )
            lr = _LEARNING_RATE * (1 - step / (_STEPS + 1))
            for name, grad in outputs.gradient(labels[bags]).items():
                exp_avg[name] += 0.1 * (grad - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
                denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8
                weights[name] -= lr * (
                    exp_avg[name] / (1 - 0.9**step) / denom
                    + _WEIGHT_DECAY * weights[name]
                )
        return model

    def apply(self, instances: np.ndarray, offsets: np.ndarray) -> Activations:
        return Activations(
            self.weights, (instances - self.centre) / self.spread, offsets
        )
