"""Tests for the toxicity classifier. The toxic terms in the test data are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from revloom.llm.toxicity.inputs import Encoded
from revloom.llm.toxicity.jobs import score_toxicity, train_toxicity
from revloom.llm.toxicity.model import ToxicityModel
from revloom.llm.toxicity.network import ForwardPass, init_weights
from tests.llm.corpora import to_multiset, random_text, table

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ("grumpox", "grumpoxes", "zibbwit", "fnordle")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(16)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(4, 3))
    grad_logits = np.array([0.7, -1.3])
    windows = np.array([[1, 3], [2, 1], [3, 0], [2, 0]])
    grad_weights, grad_inputs = ForwardPass(
        weights, inputs, windows, keep_gates=True
    ).gradients(grad_logits)
    for values, gradient in [
        (inputs, grad_inputs),
        *((weights[name], grad_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(
                    ForwardPass(weights, inputs, windows).logits @ grad_logits
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_windows_overlap_and_cover_every_word():
    encoded = Encoded.of(
        pa.array(["a " * 11, None, "a a", "a " * 4]), np.zeros(0, np.uint64)
    )
    text_indices, starts = encoded.window_starts(width=4, stride=3)
    assert list(zip(text_indices, starts)) == [
        (0, 0),
        (0, 3),
        (0, 6),
        (0, 7),
        (2, 11),
        (3, 13),
    ]


def test_classifies_held_out_texts_regardless_of_toxic_word_position(spark):
    rng = random.Random(17)

    def make_text(toxic: bool) -> str:
        words = random_text(rng, rng.randint(5, 200)).split() + rng.choices(
            TOXIC_WORDS, k=toxic * rng.randint(1, 2)
        )
        return " ".join(rng.sample(words, len(words)))

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    rows = [(doc_id, make_text(toxic)) for doc_id, toxic in labels]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (5, 1),
        (999, 1),
        (500, 1),
    ]
    model = train_toxicity(
        table(spark, [*rows, rows[0], (500, None)]),
        table(spark, labels + edge_case_labels, LABEL_SCHEMA),
    )

    long_text = random_text(rng, 30_000)
    cases = [(make_text(toxic), toxic) for toxic in [0, 1] * 40]
    cases += [
        (long_text, 0),
        (f"{long_text} ZIBBWIT!", 1),
        (f"{random_text(rng, 20)} grumpoxish {random_text(rng, 9)}", 1),
    ]
    cases += [(None, 0), (None, 0), ("", 0), ("12 %", 0)]
    scored = score_toxicity(
        table(spark, [(None, text) for text, _ in cases]), model
    ).collect()
    assert to_multiset((row.text, row.predicted) for row in scored) == to_multiset(
        cases
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )


def test_learns_toxicity_from_long_range_word_repetition():
    rng = random.Random(19)

    def make_text(occurrences: int) -> str:
        first, second = (
            " grumpox " * (i < occurrences) or " " for i in rng.sample(range(2), 2)
        )
        return (
            random_text(rng, rng.randint(1, 20))
            + first
            + random_text(rng, 80)
            + second
            + random_text(rng, 10)
        )

    occurrence_counts = np.tile([0, 0, 0, 0, 0, 0, 1, 2], 100)
    texts = pa.array([make_text(int(count)) for count in occurrence_counts])
    labels = (occurrence_counts == 2).astype(int)
    model = ToxicityModel.fit(texts[:640], labels[:640], labels.mean())
    assert ((model.score(texts[640:]) >= 0.3) == labels[640:]).all()


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1), ([(2, 1)], 1)]
)
def test_falls_back_to_class_prior_when_a_class_is_missing(spark, labels, predicted):
    docs = table(spark, [(1, "some words"), (2, "")])
    model = train_toxicity(docs, table(spark, labels, LABEL_SCHEMA))
    assert to_multiset(
        score_toxicity(docs, model), "doc_id", "predicted"
    ) == to_multiset([(1, predicted), (2, 0)])
    assert score_toxicity(docs.limit(0), model).collect() == []
