import random
from itertools import combinations

import numpy as np

from revloom.llm.near_dedup import prefix_filter
from revloom.llm.near_dedup.components import merge_components, empty_components
from revloom.llm.near_dedup.groups import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from revloom.llm.near_dedup.signatures import TensoredBanding
from revloom.session import literal_rows
from revloom.storage.scratch import Steps
from tests.llm.corpora import (
    to_multiset,
    lower_ascii,
    edge_case_documents,
    random_text,
    table,
    split_words,
)


def is_similar(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 75 * (
        len(left) + len(right) - len(left & right)
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    doc_words = [split_words(lower_ascii(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in doc_words
    ]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(
        (i for i, (doc_id, _) in enumerate(rows) if doc_id is not None), 2
    ):
        if b not in groups[a] and is_similar(shingle_sets[a], shingle_sets[b]):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    group_ids = [min(rows[member][0] for member in group) for group in groups]
    return [
        (doc_id, len(shingles), group_id, doc_id == group_id)
        for (doc_id, _), shingles, group_id in zip(rows, shingle_sets, group_ids)
    ]


def mutate_words(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(3)}"
    return " ".join(words)


def test_matches_brute_force_on_borderline_groups_and_edge_cases(spark):
    rng = random.Random(8)
    base_text = random_text(rng, 120)
    passage = random_text(rng, 60)
    chain_words = random_text(rng, 600).split()
    texts = [mutate_words(rng, base_text, rng.randint(1, 5)) for _ in range(80)]
    texts += [f"{passage} {random_text(rng, rng.randint(4, 40))}" for _ in range(80)]
    # Adjacent sliding windows share exactly 60 of 80 shingles, so the first and last are only connected transitively.
    texts += [
        " ".join(chain_words[start : start + 74]) for start in range(0, 400, 10)
    ] + [" ".join(chain_words[401:475])]
    texts += [
        "Short  text",
        "short TEXT",
        "text short",
        "ÉÉ",
        "éé",
        *[passage.upper()] * 5,
    ]
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        *edge_case_documents(1000, texts[0]),
    ]
    expected = brute_force(rows)
    assert to_multiset(
        find_near_duplicate_groups(table(spark, rows)).collect()
    ) == to_multiset(expected)
    assert 50 < sum(is_canonical for *_, is_canonical in expected) < len(rows) - 80


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b c"),
        (1, "A b c"),
        (1, "A b c"),
        (3, None),
        (4, None),
        (None, "a b c"),
        (2, "d e f"),
    ]
    docs_df = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and to_multiset(
        deduplicated_df, "doc_id", "text"
    ) == to_multiset(rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


def test_half_key_collision_rate_follows_jaccard_similarity():
    banding = TensoredBanding()
    shingle_hashes = np.random.default_rng(9).integers(2**63, size=(3000, 80))
    collisions = banding.half_keys(list(shingle_hashes[:, :70])) == banding.half_keys(
        list(shingle_hashes[:, 10:])
    )
    assert abs(collisions.mean() - 0.75**2) < 0.01
    assert abs(collisions.sum(axis=1).var() / (32 * 0.75**2 * (1 - 0.75**2)) - 1) < 0.1
    assert collisions.sum(axis=1).min() >= banding.fewest_equal_halves(0.75)
    assert banding.miss_probability(0.75) < 4e-6


def test_prefix_filter_has_no_false_negatives_and_ignores_shared_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(10)
    shingle_sets = [set(rng.sample(range(14), rng.randint(6, 12))) for _ in range(60)]
    shingle_sets += [
        set(range(100, 130)) | set(range(1000 * node, 1000 * node + 20))
        for node in range(60, 120)
    ]
    rows = [
        (node, len(shingles), sorted(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    index_df = prefix_filter.build_prefix_index(
        literal_rows(spark, rows, "node long, size long, shingles array<long>"), 75
    )
    monkeypatch.setattr(prefix_filter, "TILE_SIDE", 8)
    candidate_pairs = set(
        map(
            tuple,
            prefix_filter.generate_remaining_pairs(
                index_df.selectExpr("*", "node % 7 AS component")
            ).collect(),
        )
    )
    similar_pairs = {
        (b, a)
        for a, b in combinations(range(120), 2)
        if (a - b) % 7 and is_similar(shingle_sets[a], shingle_sets[b])
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert all(node < 60 and (node - other) % 7 for node, other in candidate_pairs)


def test_merges_components_of_long_shuffled_path_across_two_batches(spark):
    path = random.Random(11).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((100 + i, 101 + i) for i in range(40))]
    with Steps(spark) as steps:
        components_df = empty_components(spark)
        for batch in (edges[:50], edges[50:]):
            components_df = merge_components(
                components_df,
                literal_rows(spark, batch, "node long, other long"),
                steps,
            )
        assert dict(components_df.collect()) == {
            **dict.fromkeys(range(1, 60), 0),
            **dict.fromkeys(range(101, 141), 100),
        }
