"""Tests for the corpus pipeline. The toxic term in the test data is a made-up word."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revloom.storage.scratch import materialize
from tests.llm.corpora import random_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_source_tables(
    spark, source_dir, texts: dict, labels: list, benchmark_items: list
) -> str:
    rows = [
        (doc_id, text, None, f"s{(doc_id or 0) % 3}", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    table(spark, rows + rows[1:2], DOCUMENTS_SCHEMA).write.parquet(
        f"{source_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{source_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{source_dir}/benchmark.parquet"
    )
    return str(source_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(18)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    question = random_text(rng, 20)
    texts = {
        doc_id: f"{random_text(rng, 40)}{' grumpox' * toxic} {random_text(rng, 40)}"
        for doc_id, toxic in labels
    }
    texts |= {
        300: texts[1],
        301: f"{texts[2]}.\nbut this is new",
        302: f"{texts[3]} and so on",
        303: f"Q: {question}",
    }
    texts |= {304: None, 305: "", None: random_text(rng, 30), 306: " \t\n"}
    texts |= {doc_id: random_text(rng, 30_000) for doc_id in (307, 308, 309)}
    texts |= {310: f"{texts[307]} and so on"}
    source_dir = write_source_tables(spark, tmp_path, texts, labels, [(1, question)])
    dropped_ids_by_stage = [
        {doc_id for doc_id, toxic in labels if toxic},
        {300},
        {302, 310},
        {303},
    ]

    docs, remaining_ids = spark.read.parquet(f"{source_dir}/documents.parquet"), set(
        texts
    )
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        schema, docs, remaining_ids = (
            docs.schema,
            materialize(stage(spark, docs, source_dir)),
            remaining_ids - dropped_ids,
        )
        assert (
            docs.schema == schema
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )
    assert docs.count() == len(remaining_ids)
    assert docs.filter("doc_id = 301").select("text", "n_chars").first() == (
        "but this is new",
        15,
    )

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, source_dir)
    word_counts = dict(mixed_df.groupBy("source").agg(F.sum("words")).collect())
    assert [
        word_counts["s1"] / word_counts["s0"],
        word_counts["s2"] / word_counts["s0"],
    ] == pytest.approx([2, 3], abs=0.01)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_source_tables(spark, tmp_path, {}, [], [])
        ).collect()
        == []
    )
