import random
from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit

from revloom.llm.mixing import mixture
from revloom.llm.mixing.mixture import assign_cyclic_weights, mix_sources
from revloom.llm.mixing.splitting_tree import (
    assign_blocks_to_shards,
    hypergeometric,
    multivariate_hypergeometric,
)
from revloom.session import literal_rows
from tests.comparing import get_physical_plan
from tests.llm.corpora import to_multiset, random_text, table, split_words

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def long_literal(value: int):
    return lit(value).cast("long")


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    sample_col = multivariate_hypergeometric(
        array(long_literal(2), long_literal(0), long_literal(5), long_literal(3)),
        long_literal(10),
        long_literal(4),
        col("id"),
    )
    observed_counts = Counter(
        tuple(row[0]) for row in spark.range(6000).select(sample_col).collect()
    )
    for a, b, c in (
        (a, 4 - a - c, c) for a in range(3) for c in range(4) if a + c <= 4
    ):
        assert observed_counts.pop((a, 0, b, c)) / 6000 == pytest.approx(
            comb(2, a) * comb(5, b) * comb(3, c) / 210, abs=0.02
        )
    assert not observed_counts


def test_large_samples_have_expected_mean_and_variance(spark):
    sample_col = hypergeometric(
        long_literal(100_000), long_literal(30_000), long_literal(50_000), col("id")
    )
    mean, variance = (
        spark.range(400)
        .select(sample_col.alias("x"))
        .agg(avg("x"), F.variance("x"))
        .first()
    )
    assert mean == pytest.approx(15_000, abs=15) and variance == pytest.approx(
        50_000 * 0.3 * 0.7 / 2, rel=0.25
    )


def test_assigns_each_block_once_to_balanced_shuffled_shards(spark):
    block_ranges_df = literal_rows(
        spark, [(0, 3000), (3000, 0), (3000, 2), (3002, 3005)], "base long, size long"
    )
    assignments = assign_blocks_to_shards(block_ranges_df, 6007, 300, seed=1).collect()
    assert sorted(row.block for row in assignments) == list(range(6007))
    assert Counter(Counter(row.shard for row in assignments).values()) == {
        21: 7,
        20: 293,
    }
    first_range_counts = Counter(row.shard for row in assignments if row.block < 3000)
    assert (
        3.5
        < sum((first_range_counts[shard] - 10) ** 2 for shard in range(300)) / 300
        < 6.5
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    rows = [(1, "", source) for source in (None, "b", "a10", "a2", "B", "é", "b")]
    weights = dict(
        assign_cyclic_weights(table(spark, rows, SOURCED_DOCUMENT_SCHEMA)).collect()
    )
    assert weights == {"B": 1, "a10": 2, "a2": 3, "b": 1, "é": 2, None: 3}


def test_word_counts_match_capped_targets_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = random.Random(15)
    doc_lengths = {
        "a": [30_000] + [100] * 92,
        "b": [40] * 10,
        "c": [7] * 10,
        "d": [],
        None: [33] * 10,
    }
    rows = [
        (rng.randrange(50), random_text(rng, length), source)
        for source in doc_lengths
        for length in doc_lengths[source]
    ]
    rows = [*rows[:-1], rows[-2], (None, None, "d"), (None, " \n", "a")]
    weights_df = table(
        spark,
        [("a", 100), ("b", 2), ("c", 3), ("d", 50), (None, 1)],
        "source string, weight int",
    )
    monkeypatch.setattr(mixture, "MAX_PILES", 3)
    mix, repartitioned_mix = (
        mix_sources(
            table(spark, rows, SOURCED_DOCUMENT_SCHEMA, n),
            weights_df,
            block_words=64,
            min_shards=5,
        )
        for n in (2, 7)
    )

    # Of the 40,000-word budget, c is capped at 210 and d at 0. The other sources split the rest by weight (total 103).
    targets = {
        "a": 39_790 * 100 / 103,
        "b": 39_790 * 2 / 103,
        "c": 210,
        "d": 0,
        None: 39_790 / 103,
    }
    documents = mix.documents.collect()
    assert len(documents) == len(rows) and {
        row.source: row.target for row in documents
    } == pytest.approx(targets)

    shards_df = mix.shards()
    mixed_rows = shards_df.collect()
    word_counts = Counter()
    positions_by_shard = defaultdict(list)
    for row in mixed_rows:
        assert row.words == len(split_words(row.text))
        assert any(
            text.startswith(row.text)
            for doc_id, text, source in rows
            if (doc_id, source) == row[2:4]
        )
        word_counts[row.source] += row.words
        positions_by_shard[row.shard].append(row.position)
    assert word_counts == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert set(
        Counter(row.text for row in mixed_rows if row.source == "c").values()
    ) == {3}
    assert len(positions_by_shard) == 5 and all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert to_multiset(mixed_rows) == to_multiset(
        repartitioned_mix.shards().collect()
    ) and "Python" not in get_physical_plan(shards_df)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words_produces_no_shards(spark, rows):
    docs_df = table(spark, rows, SOURCED_DOCUMENT_SCHEMA)
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df))
    assert to_multiset(mix.documents, "size", "source_size", "target") == to_multiset(
        [(0, 0, 0.0)] * len(rows)
    )
    assert mix.shards().collect() == []
