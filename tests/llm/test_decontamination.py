import random
import re

import pytest

from revloom.llm.decontamination import find_contamination
from tests.llm.corpora import (
    to_multiset,
    lower_ascii,
    edge_case_documents,
    random_text,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def normalised_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(doc_id: int | None, text: str | None, items: list[tuple]) -> tuple:
    words = normalised_tokens(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = normalised_tokens(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    item_ids = tuple(sorted(str(item_id) for item_id in matched_ids - {None}))
    return (
        doc_id,
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_pattern_bytes", [10**6, 1000])
def test_matches_brute_force_with_single_or_multiple_automata(spark, max_pattern_bytes):
    rng = random.Random(4)
    long_item = random_text(rng, 30)
    short_item = "What is 2+2?"
    items = [
        (9, long_item),
        (9, long_item),
        (10, long_item[20:]),
        (3, short_item),
        (3, "four"),
        (None, "lo ka"),
    ]
    items += [(5, None), (6, "?!"), (7, "ha ha")]
    fragments = [
        long_item,
        long_item[7:120],
        long_item.upper().replace(" ", ",\n"),
        short_item,
        "fourth",
        "ha ha ha",
    ]
    rows = [
        (doc_id, f"{rng.choice(fragments)} {random_text(rng, rng.randint(0, 300))}")
        for doc_id in range(40)
    ]
    rows += [
        (50, "four" + " x" * 19),
        (51, "four" + " x" * 20),
        *edge_case_documents(100, long_item),
    ]
    result = find_contamination(
        table(spark, rows),
        table(spark, items, ITEM_SCHEMA),
        max_pattern_bytes=max_pattern_bytes,
    )
    actual = to_multiset(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in result.collect()
    )
    assert actual == to_multiset(brute_force(*row, items) for row in rows)
    assert {(50, 20, 1, ("3",), True), (51, 21, 1, ("3",), False)} <= set(actual)


def test_hit_offsets_refer_to_original_text(spark):
    text = "😀 Déjà vu -- WHAT  is\n2 + 2? I say: Four."
    items_df = table(spark, [(1, "what is 2+2"), (1, "four")], ITEM_SCHEMA)
    (row,) = find_contamination(table(spark, [(1, text)]), items_df).collect()
    assert [text[hit.start_char : hit.end_char] for hit in row.hits] == [
        "WHAT  is\n2 + 2",
        "Four",
    ]
    assert row["a.b"] == "extra"


def test_handles_empty_inputs(spark):
    docs_df = table(spark, [(1, "some words")])
    items_df = table(spark, [(1, "some words")], ITEM_SCHEMA)
    assert to_multiset(
        find_contamination(docs_df, items_df.limit(0)),
        "n_words",
        "n_hit",
        "contaminated",
    ) == to_multiset([(2, 0, False)])
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
