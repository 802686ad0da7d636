import random
from itertools import product

import duckdb
import pytest

from revloom.llm import line_dedup
from revloom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, to_multiset, random_text, table


def within_one_edit(left: str, right: str) -> bool:
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        left[prefix_len + a :] == right[prefix_len + b :]
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def test_edit_distance_checks_match_levenshtein():
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab", repeat=length)
    ]
    sql = "SELECT one, other, levenshtein(one, other) FROM unnest($1) a(one), unnest($1) b(other)"
    for left, right, distance in duckdb.sql(sql, params=[texts]).fetchall():
        assert (
            line_dedup.within_one_edit(left, right)
            == within_one_edit(left, right)
            == (distance <= 1)
        )
        assert all(
            line_dedup.within_edits(left, right, max_edits) == (distance <= max_edits)
            for max_edits in range(4)
        )


def brute_force(rows: list[tuple], min_chars: int) -> list[tuple]:
    seen_lines, results = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for raw_line in text.split("\n"):
            line = raw_line.strip(" \t\r\v\f")
            candidates = (
                other for other in seen_lines if min(len(line), len(other)) >= min_chars
            )
            if line not in seen_lines and not any(
                within_one_edit(line, other) for other in candidates
            ):
                retained_lines.append(raw_line)
            if line:
                seen_lines.add(line)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return results


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.choice(
            [0, len(line) // 2, len(line) - 1, len(line), rng.randrange(len(line))]
        )
        line = (
            line[:position]
            + rng.choice(["", "a", "b", "é", "😀"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


def test_matches_brute_force_on_edited_lines(spark):
    rng = random.Random(2)
    # A two-letter alphabet produces long runs, and lines that share a deletion variant despite being two edits apart.
    base_lines = [
        "".join(rng.choices("ab", k=length))
        for length in (9, 10, 11, 15, 16, 17, 31, 32, 33, 48)
    ]
    base_lines += [random_text(rng, 40) for _ in range(10)]
    rows = []
    for doc_id in rng.sample(range(-100, 400), 150):
        lines = [
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3))
            for _ in range(4)
        ]
        rows.append(
            (
                doc_id,
                "\n".join(
                    rng.choice(["{}", " {}\r", "{}\n"]).format(line) for line in lines
                ),
            )
        )
    result = remove_repeated_lines(table(spark, rows))
    assert to_multiset(result, "doc_id", "text", "n_lines_removed") == to_multiset(
        brute_force(rows, 10)
    )


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 10), (2, 10), (3, 1)])
def test_custom_edit_thresholds_match_levenshtein(spark, max_edits, min_chars):
    rng = random.Random(4)
    base_lines = [
        "".join(rng.choices("abcdef", k=length))
        for length in (6, 7, 9, 10, 11, 12, 15, 16, 23, 24, 60, 200)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5))
        for _ in range(300)
    ] + ["xy", "z", "wxyz"]
    # DuckDB measures edit distance in bytes, so map multibyte characters to ASCII.
    ascii_lines = [line.translate(str.maketrans("é😀", "ES")) for line in lines]
    sql = """
        WITH lines AS (SELECT unnest($1) AS line, generate_subscripts($1, 1) - 1 AS id)
        SELECT a.id FROM lines a JOIN lines b ON b.id < a.id
        WHERE levenshtein(a.line, b.line) <= if(least(length(a.line), length(b.line)) >= $3, $2, 0)
    """
    duplicate_ids = {
        doc_id
        for (doc_id,) in duckdb.sql(
            sql, params=[ascii_lines, max_edits, min_chars]
        ).fetchall()
    }
    rows = list(enumerate(lines))
    result = remove_repeated_lines(table(spark, rows), min_chars, max_edits)
    assert to_multiset(result, "doc_id", "text") == to_multiset(
        (doc_id, "" if doc_id in duplicate_ids else line) for doc_id, line in rows
    )


def test_deduplicates_short_lines_by_exact_match_only(spark):
    # The boilerplate lines are synthetic test data.
    rows = [
        (1, "Menu\n\n" + "Buy it.\n" * 50 + "x"),
        (2, " Menu\r\n \nMenus\n\nx\ny"),
        (3, "Buy it."),
    ]
    expected = [(1, "Menu\n\nBuy it.\nx", 49), (2, " \nMenus\n\ny", 2), (3, "", 1)]
    assert to_multiset(
        remove_repeated_lines(table(spark, rows)), "doc_id", "text", "n_lines_removed"
    ) == to_multiset(expected)


def test_handles_edge_case_rows(spark):
    line = "a line that repeats"
    long_line = random_text(random.Random(3), 30_000)
    cases = [
        (None, line, line),
        (1, None, None),
        (2, "", ""),
        (3, f"{line}\nok\nok\n\n{line}!", f"{line}\nok\n"),
        (3, f"{line}\nok\nok\n\n{line}!", f"{line}\nok\n"),
        (4, line, ""),
        (4, "a line taht repeats", "a line taht repeats"),
        (5, long_line, long_line),
        (6, f"{long_line}.\nend", "end"),
    ]
    result = remove_repeated_lines(table(spark, [case[:2] for case in cases]))
    assert to_multiset(result, "doc_id", "text") == to_multiset(
        (doc_id, expected_text) for doc_id, _, expected_text in cases
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines_removed",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []
