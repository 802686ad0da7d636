import random

from revloom.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpora import (
    to_multiset,
    edge_case_documents,
    random_text,
    table,
    split_words,
)


def brute_force_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    def get_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in get_windows(split_words(text)) if doc_id is not None else []:
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, window in enumerate(get_windows(words))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                tuple(w for i, w in enumerate(words) if i not in removed_indices),
            )
        )
    return results


def test_matches_brute_force_on_shared_passages_and_edge_cases(spark):
    rng = random.Random(1)
    passages = [random_text(rng, length) for length in (12, 13, 14, 60)] + ["ha " * 40]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice([*passages, random_text(rng, 9), random_text(rng, 30)])
                for _ in range(4)
            ),
        )
        for doc_id in rng.sample(range(-50, 200), 80)
    ]
    rows += [
        *edge_case_documents(1000, passages[3]),
        (2**62, passages[3].upper()),
        (-(2**62), passages[2]),
    ]
    result = remove_repeated_windows(table(spark, rows)).collect()
    actual = to_multiset(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in result
    )
    assert actual == to_multiset(brute_force_substring_dedup(rows, 13))
    assert [row.text for row in result if row.doc_id == 1000] == [None]


def test_merges_overlapping_windows_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c x b c d"),
        (2, "Keep\tthis: a b  c d\n\nand this, x b c"),
        (3, "p q r p q r"),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_windows(table(spark, rows), window=3).collect()
    }
    assert result[2].text == "Keep\tthis: \n\nand this, "
    assert result[2].removed == [(2, 6), (8, 11)]
    assert (result[1].text, result[3].text, result[3].removed) == (
        rows[0][1],
        rows[2][1],
        [],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(table(spark, [])).collect() == []
