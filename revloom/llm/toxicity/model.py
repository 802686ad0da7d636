"""Training and scoring for the toxicity model, which learns from document-level labels."""

from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa

from revloom.llm.support.arrays import is_run_start
from revloom.llm.toxicity.inputs import (
    Encoded,
    WindowBatch,
    select_features,
    compute_duplicate_weights,
)
from revloom.llm.toxicity.network import (
    Adam,
    ForwardPass,
    Weights,
    init_weights,
    sigmoid,
)

# Windows are wide enough for the network to distinguish one potentially toxic word from several.
WINDOW_WORDS, STRIDE_WORDS = 128, 96
EMBEDDING_SIZE, HIDDEN_SIZE = 8, 16
EPOCHS = 3
STEPS_PER_EPOCH = 50
WINDOWS_PER_STEP = 64
LEARNING_RATE, EMBEDDING_LEARNING_RATE = 0.02, 0.1
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: word and n-gram `keys` in ascending order, their `embeddings`, and network `weights`."""

    keys: np.ndarray
    embeddings: np.ndarray
    weights: Weights

    @classmethod
    def constant(cls, score: float) -> "ToxicityModel":
        """Create a model with no features that predicts `score` for every text containing words."""
        weights = init_weights(
            2 * EMBEDDING_SIZE, HIDDEN_SIZE, np.random.default_rng(0)
        )
        weights["output"][:], weights["output_bias"][:] = 0, np.log(
            (score + 1e-6) / (1 - score + 1e-6)
        )
        return cls(
            np.zeros(0, np.uint64), np.zeros((0, EMBEDDING_SIZE), np.float32), weights
        )

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, toxic_prior: float, seed: int = 0
    ) -> "ToxicityModel":
        """Train on texts with 0/1 labels, where `toxic_prior` is the fraction of toxic texts in the population.

        Labels do not locate the toxic span, so this uses multiple-instance learning: a text's score is its maximum
        window score, and each epoch minimises the cross-entropy on each text's top-scoring window. One embedding
        dimension is initialised from each feature's log odds to guide window selection in the first epoch.
        """
        rng = np.random.default_rng(seed)
        text_weights = compute_duplicate_weights(texts, labels)
        keys, log_odds = select_features(texts, labels, text_weights)
        encoded = Encoded.of(texts, keys)
        text_ids, starts = encoded.window_starts(WINDOW_WORDS, STRIDE_WORDS)
        if len(set(labels[text_ids])) < 2:
            return cls.constant(toxic_prior)

        embeddings = rng.normal(0, 0.01, (len(keys), EMBEDDING_SIZE)).astype(np.float32)
        embeddings[:, 0] = log_odds / 10
        model = cls(
            keys, embeddings, init_weights(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng)
        )
        optimiser = Adam(model.weights)
        for epoch in range(EPOCHS):
            scores = (
                model._logits(encoded, text_ids, starts)
                if epoch
                else model._evidence(encoded, text_ids, starts)
            )
            top_windows = np.lexsort((-scores, text_ids))[is_run_start(text_ids)]
            window_labels = labels[text_ids[top_windows]]
            window_weights = text_weights[text_ids[top_windows]]
            # Sample both classes equally often, then reweight the loss to match the population's class priors.
            sampling_probs = (
                window_weights
                / np.bincount(window_labels, window_weights)[window_labels]
                / 2
            )
            for sample in rng.choice(
                top_windows, (STEPS_PER_EPOCH, WINDOWS_PER_STEP), p=sampling_probs
            ):
                batch = WindowBatch(
                    encoded, text_ids[sample], starts[sample], WINDOW_WORDS
                )
                targets = labels[text_ids[sample]]
                forward = ForwardPass(
                    model.weights,
                    batch.inputs(embeddings),
                    batch.windows,
                    keep_gates=True,
                )
                loss_weights = (
                    np.where(targets, toxic_prior, 1 - toxic_prior)
                    * 2
                    / WINDOWS_PER_STEP
                )
                gradients, grad_inputs = forward.gradients(
                    np.float32(loss_weights * (sigmoid(forward.logits) - targets))
                )
                optimiser.step(gradients, LEARNING_RATE * (1 - epoch / EPOCHS))
                embeddings -= EMBEDDING_LEARNING_RATE * batch.embedding_gradient(
                    grad_inputs, len(keys)
                )
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over each text's windows, or 0 for a text without words."""
        encoded = Encoded.of(texts, self.keys)
        text_ids, starts = encoded.window_starts(WINDOW_WORDS, STRIDE_WORDS)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, text_ids, self._logits(encoded, text_ids, starts))
        return sigmoid(max_logits)

    def to_bytes(self) -> bytes:
        np.savez(
            buffer := BytesIO(),
            keys=self.keys,
            embeddings=self.embeddings,
            **self.weights,
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "ToxicityModel":
        arrays = dict(np.load(BytesIO(content)))
        return cls(arrays.pop("keys"), arrays.pop("embeddings"), arrays)

    def _logits(
        self, encoded: Encoded, text_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        batches = _iter_window_batches(encoded, text_ids, starts)
        return np.concatenate(
            [
                [],
                *(
                    ForwardPass(
                        self.weights, b.inputs(self.embeddings), b.windows
                    ).logits
                    for b in batches
                ),
            ]
        )

    def _evidence(
        self, encoded: Encoded, text_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the squared norm of each window's inputs, a proxy for its words' log odds before training."""
        batches = _iter_window_batches(encoded, text_ids, starts)
        return np.concatenate(
            [
                (b.inputs(self.embeddings) ** 2).sum(axis=1)[b.windows].sum(axis=0)
                for b in batches
            ]
        )


def _iter_window_batches(encoded: Encoded, text_ids: np.ndarray, starts: np.ndarray):
    for offset in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
        batch_slice = slice(offset, offset + _WINDOW_BATCH_SIZE)
        yield WindowBatch(
            encoded, text_ids[batch_slice], starts[batch_slice], WINDOW_WORDS
        )
