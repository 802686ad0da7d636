import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from revloom.llm.ngram.corpus import encode_corpus
from revloom.llm.ngram.elias_fano import EliasFano
from revloom.llm.ngram.model import TrigramModel
from revloom.llm.ngram.smoothing import STEPS_PER_LOG10, smoothing_strength
from revloom.llm.ngram.trie import Bigrams, Trie, Trigrams
from tests.llm.corpora import (
    lower_ascii,
    edge_case_documents,
    random_text,
    table,
    split_words,
)

fast_settings = settings(max_examples=80, deadline=None, database=None)
END = " end "


class ReferenceNgramModel:
    """Dictionary-based reference for TrigramModel, with the same smoothing but no quantisation."""

    def __init__(self, texts: list[str | None]):
        self.counts = Counter(
            gram[start:]
            for text in texts
            for gram in self.trigrams(text)
            for start in range(3)
        )
        self.total = sum(count for gram, count in self.counts.items() if len(gram) == 1)
        self.vocabulary = [gram[0] for gram in self.counts if len(gram) == 1]

    @staticmethod
    def trigrams(text: str | None) -> list[tuple]:
        tokens = [END, END, *split_words(lower_ascii(text)), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def unigram(self, w: str) -> float:
        return (self.counts[w,] + 1) / (self.total + len(self.vocabulary) + 1)

    def trigram(self, u: str, v: str, w: str) -> float:
        c = self.counts
        bigram = (c[v, w] + smoothing_strength(c[v,]) * self.unigram(w)) / (
            c[v,] + smoothing_strength(c[v,])
        )
        prior = smoothing_strength(c[u,] * c[v,] / self.total)
        return bigram if v == END else (c[u, v, w] + prior * bigram) / (c[u, v] + prior)

    def assert_scored(self, scored: list, rows: list[tuple]) -> None:
        actual = sorted(scored, key=lambda row: (str(row.doc_id), row.n_tokens))
        expected = sorted(
            ((doc_id, self.trigrams(text)) for doc_id, text in rows),
            key=lambda x: (str(x[0]), len(x[1])),
        )
        for row, (doc_id, grams) in zip(actual, expected, strict=True):
            n_known = sum(self.counts[w,] > 0 for *_, w in grams)
            assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens) == (
                doc_id,
                len(grams),
                n_known,
                self.total,
            )
            assert row.base_score == pytest.approx(
                sum(math.log10(self.unigram(w)) for *_, w in grams)
            )
            quantisation_error = (
                sum(math.log10(self.trigram(*gram)) for gram in grams) - row.score
            )
            assert -1e-6 <= quantisation_error <= len(grams) / STEPS_PER_LOG10


@fast_settings
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**45), max_size=60),
    st.lists(st.integers(0, 2**46), max_size=20),
)
def test_elias_fano_round_trips_and_finds_successors(values, extra_targets):
    values = np.array(sorted(values), np.int64)
    sequence = EliasFano(np.frombuffer(EliasFano.encode(values), np.uint8))
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(12).integers(0, 2000, 10_000))
    assert 8 * len(EliasFano.encode(values)) / len(values) < math.log2(1000) + 2.1


@fast_settings
@given(st.sets(st.tuples(*[st.integers(0, 5)] * 3), max_size=40))
def test_trie_returns_longest_stored_match(grams):
    pairs = sorted({gram[1:] for gram in grams})
    triples = [gram for gram in grams if gram[0]]
    values = {gram: -i for i, gram in enumerate([*pairs, *triples], 1)}

    def to_columns(rows: list[tuple]) -> np.ndarray:
        return np.array(rows, np.int64).reshape(-1, 3).T

    bigrams = Bigrams(*to_columns([(*pair, values[pair]) for pair in pairs]))
    trigrams = Trigrams(
        *to_columns(
            [(pairs.index(gram[1:]), gram[0], values[gram]) for gram in triples]
        )
    )
    queries = list(np.ndindex(7, 7, 7))
    actual, is_stored = Trie(Trie.encode(bigrams, trigrams)).longest_matches(
        *to_columns(queries)
    )
    assert actual.tolist() == [
        values.get(gram, values.get(gram[1:], 0)) for gram in queries
    ]
    assert is_stored.tolist() == [gram[1:] in values for gram in queries]


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceNgramModel(["a b a b c", "b a", "", "c c c a b"])
    for context in [
        (END, END),
        (END, "b"),
        ("a", "b"),
        ("c", "b"),
        ("new", "a"),
        ("a", "new"),
    ]:
        assert sum(
            model.trigram(*context, word) for word in [*model.vocabulary, "new"]
        ) == pytest.approx(1)


def test_sharded_scores_match_reference_before_and_after_reload(spark, tmp_path):
    rng = random.Random(13)
    phrases = [random_text(rng, rng.randint(1, 6)) for _ in range(40)] + ["Of The"] * 30
    rows = [
        (doc_id, " ".join(rng.choices(phrases, k=rng.randint(1, 60))))
        for doc_id in range(120)
    ]
    rows += edge_case_documents(1000, phrases[0])
    model_dir = str(tmp_path / "trigram model")
    corpus = encode_corpus(table(spark, rows), col("doc_id") % 4 != 1)
    model = TrigramModel.train(corpus, model_dir, shard_tokens=1000)
    reference = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 4 != 1]
    )
    assert reference.counts["of", "the"] in model.shards.hot_counts
    reference.assert_scored(model.score(corpus).collect(), rows)

    fluent_text = " ".join(phrases[:40])
    unseen_rows = [
        (1, fluent_text),
        (2, " ".join(reversed(fluent_text.split()))),
        (3, "wholly unknown"),
    ]
    scored = (
        TrigramModel.load(spark, model_dir)
        .score(table(spark, unseen_rows))
        .orderBy("doc_id")
        .collect()
    )
    reference.assert_scored(scored, unseen_rows)
    assert scored[0].score > scored[0].base_score > scored[1].score


@pytest.mark.parametrize("rows", [[], [(1, "never trained on")]])
def test_scores_are_zero_without_training_data(spark, tmp_path, rows):
    corpus = encode_corpus(table(spark, rows), lit(False))
    scored = TrigramModel.train(corpus, str(tmp_path / "model")).score(corpus).collect()
    assert [tuple(row) for row in scored] == [(1, 4, 0, 0, 0.0, 0.0)] * len(rows)
