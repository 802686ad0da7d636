"""Validate the LLM queries on the sample tables against reference SQL or held-out labels."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from revloom.crosscheck import load_crosscheck_sql
from revloom.llm import queries
from tests.comparing import assert_matches_sql
from tests.llm.corpora import split_words


@pytest.fixture(scope="module")
def corpus(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, "llm/repeated_window_removal"),
        (queries.near_duplicates, "llm/near_duplicate_components"),
        (queries.nearest_vectors, "llm/top_inner_products"),
        (queries.benchmark_contamination, "llm/benchmark_hits"),
    ],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    assert (
        assert_matches_sql(query(spark, corpus), corpus, load_crosscheck_sql(statement))
        > 0
    )


def test_language_detection_is_accurate_on_held_out_data(spark, corpus):
    held_out_df = queries.languages(spark, corpus).filter("held_out")
    labeled_df = held_out_df.join(
        queries.read_table(spark, corpus, "documents"), "doc_id"
    )
    assert (
        labeled_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )


def test_toxicity_model_beats_all_negative_baseline_on_held_out_data(spark, corpus):
    held_out_df = queries.toxicity_scores(spark, corpus).filter("held_out")
    rows = held_out_df.join(
        queries.read_table(spark, corpus, "labels"), "doc_id"
    ).collect()
    assert sum(row.predicted != row.toxic for row in rows) < 0.6 * sum(
        row.toxic for row in rows
    )


def test_unigram_scores_match_sql_and_trigrams_score_higher_on_held_out_data(
    spark, corpus
):
    scored_df = queries.language_model_scores(spark, corpus)
    assert (
        assert_matches_sql(
            scored_df.drop("score"), corpus, load_crosscheck_sql("llm/unigram_scores")
        )
        > 0
    )
    score, base_score = (
        scored_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0


def test_source_mix_meets_targets_with_at_most_3x_upsampling(spark, corpus):
    docs = {
        row.doc_id: row
        for row in queries.read_table(spark, corpus, "documents").collect()
    }
    rows = queries.source_mix(spark, corpus).collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        assert (
            row.size == len(split_words(docs[row.doc_id].text))
            and 0 <= row.taken <= 3 * row.size
        )
        source_sizes[docs[row.doc_id].source] += row.size
        sampled_sizes[docs[row.doc_id].source] += row.taken
    sources = {(docs[row.doc_id].source, row.source_size, row.target) for row in rows}
    assert len(rows) == len(docs) and sum(
        target for *_, target in sources
    ) == pytest.approx(source_sizes.total())
    assert all(
        size == source_sizes[source] and abs(sampled_sizes[source] - target) <= 0.5
        for source, size, target in sources
    )
