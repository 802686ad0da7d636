"""Compare the matcher with a reference TF-IDF model fitted per question. All questions are synthetic."""

import math
import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from revloom.crosscheck import load_crosscheck_sql
from revloom.matching import matcher, relevance
from tests.comparing import get_physical_plan, collect_sorted_rows, run_sql


def compute_cosine_similarities(question: str, descriptions: list[str]) -> list[float]:
    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w\w+", text.lower())
        return Counter([*words, *pairwise(words)])

    corpus = [count_terms(text) for text in (question, *descriptions)]
    doc_freq = Counter(term for term_counts in corpus for term in term_counts)
    query_vector, *description_vectors = [
        {
            term: count * (math.log((len(corpus) + 1) / (doc_freq[term] + 1)) + 1)
            for term, count in term_counts.items()
        }
        for term_counts in corpus
    ]
    return [
        sum(weight * query_vector.get(term, 0) for term, weight in vector.items())
        / (math.hypot(*query_vector.values()) * math.hypot(*vector.values()) or 1)
        for vector in description_vectors
    ]


def write_single_model_tables(
    tables, descriptions: list[str | None], questions: list[str | None]
) -> str:
    return tables(
        semantic_models=[
            {
                "model_id": "m",
                "model_columns": [{"description": text} for text in descriptions],
            }
        ],
        query_log=[
            {"query_id": str(i), "model_id": "m", "prompt": text}
            for i, text in enumerate(questions)
        ],
    )


@pytest.fixture
def large_model(tables) -> tuple[str, dict]:
    rng = Random(7)
    words = [f"word{i}" for i in range(60)]
    descriptions = [
        " ".join(["the"] * rng.randint(0, 2) + rng.choices(words, k=3) + ["of"])
        for _ in range(150)
    ]
    questions = ["the", "of the of", "", " ".join(descriptions * 3)]
    questions += [
        "{} the {} of {} unheard words".format(*rng.choices(words, k=3))
        for _ in range(30)
    ]
    expected = {
        (str(i), ordinal): round(similarity, 4)
        for i, question in enumerate(questions)
        for ordinal, similarity in enumerate(
            compute_cosine_similarities(question, descriptions), start=1
        )
        if similarity
    }
    return write_single_model_tables(tables, descriptions, questions), expected


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_scores_match_reference_tfidf_with_and_without_broadcast(
    spark, large_model, monkeypatch, limit, join
):
    monkeypatch.setattr(relevance, "MAX_BROADCAST_CHARACTERS", limit)
    source_dir, expected = large_model
    scores = matcher.column_relevance(spark, source_dir)
    assert {
        (row.query_id, row.ordinal): row.match_score for row in scores.collect()
    } == expected
    assert join in get_physical_plan(scores)


def test_pruning_drops_most_low_scoring_pairs_and_keeps_all_high_scoring_pairs(
    spark, large_model
):
    source_dir, expected = large_model
    matches = matcher.approx_column_matches(spark, source_dir, count=150).collect()
    actual = {(row.query_id, row.ordinal): row.match_score for row in matches}
    assert actual.items() <= expected.items()
    assert all(pair in actual for pair, score in expected.items() if score >= 0.2)
    assert len(actual) < len(expected) / 3


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_approximate_matching_preserves_ranks_of_high_scoring_matches(
    spark, request, dataset
):
    source_dir = request.getfixturevalue(dataset)
    matches = collect_sorted_rows(matcher.approx_column_matches(spark, source_dir))
    exact_matches = run_sql(source_dir, load_crosscheck_sql("matching/column_matches"))
    expected = collect_sorted_rows(
        exact_matches.select(["query_id", "ordinal", "match_rank", "match_score"])
    )
    assert [row for row in matches if row[3] >= 0.2] == [
        row for row in expected if row[3] >= 0.2
    ]
    scores = run_sql(
        source_dir, load_crosscheck_sql("matching/column_relevance")
    ).drop_columns("shared_terms")
    assert {
        (query_id, ordinal, score) for query_id, ordinal, _, score in matches
    } <= set(collect_sorted_rows(scores))


def test_ranks_and_scores_match_known_example(spark, tables):
    source_dir = write_single_model_tables(
        tables, ["account name", "contract value"], ["Contract status?"]
    )
    matches = matcher.match_prompts_to_columns(spark, source_dir)
    assert collect_sorted_rows(
        matches.select("match_rank", "ordinal", "match_score", "query_tokens")
    ) == [
        (1, 2, 0.2243, "contract status"),
        (2, 1, 0.0, "contract status"),
    ]


def test_ties_and_zero_scores_follow_catalog_order(spark, tables):
    source_dir = write_single_model_tables(
        tables, [None, "due date", "owner", "due date", ""], ["due", None]
    )
    matches = matcher.match_prompts_to_columns(spark, source_dir, count=3).select(
        "query_id", "match_rank", "ordinal"
    )
    assert [ordinal for *_, ordinal in collect_sorted_rows(matches)] == [
        2,
        4,
        1,
        1,
        2,
        3,
    ]
