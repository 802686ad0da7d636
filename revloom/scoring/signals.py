"""Column expressions for the six quality signals and their underlying features.

`sql` is always the output of `normalize_sql`. Signals use text matching, so SQL comments and literals also match.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    concat,
    forall,
    lit,
    regexp_count,
    size,
    sort_array,
    substring,
    transform,
    upper,
    when,
)

from revloom.functions.text import WORD_CHARACTER, find_all, contains_any_phrase

# The token after FROM or JOIN is treated as a table name, unless it is one of these keywords.
TABLE_PATTERN = r'(?:FROM|JOIN) ([A-Z0-9_$."]+)'
NON_TABLE_KEYWORDS = ("WHERE", "ON", "SET", "SELECT", "WITH", "LATERAL", "UNNEST")

# A keyword is four or more consecutive letters, and is matched on its first four (its stem).
STEM_LENGTH = 4


def referenced_large_tables(sql: Column, large_tables: Sequence[str]) -> Column:
    """Return the `large_tables` names found in the SQL, including as substrings of longer identifiers."""
    names = dict.fromkeys(name.upper() for name in large_tables)
    matches = array(*[when(sql.contains(name), name).otherwise("") for name in names])
    return array_remove(matches, "")


def has_filter(sql: Column) -> Column:
    return contains_any_phrase(sql, "WHERE", "ON")


def extract_table_references(sql: Column) -> Column:
    """Extract the table names after FROM and JOIN, preserving order, quotes and duplicates."""
    return F.filter(
        find_all(sql, TABLE_PATTERN, 1), lambda name: ~name.isin(*NON_TABLE_KEYWORDS)
    )


def is_qualified(table: Column) -> Column:
    """Check whether a table name is fully qualified with a database and schema."""
    return table.like("%.%.%")


def extract_stems(upper_text: Column, stop_words: Sequence[str] = ()) -> Column:
    """Extract the first four letters of each keyword in uppercase text, preserving duplicates."""
    if not stop_words:
        return find_all(upper_text, f"([A-Z]{{{STEM_LENGTH}}})[A-Z]*", 1)
    keywords = find_all(upper_text, f"[A-Z]{{{STEM_LENGTH},}}")
    content_words = F.filter(
        keywords, lambda word: ~word.isin(*map(str.upper, stop_words))
    )
    return transform(content_words, lambda word: substring(word, 1, STEM_LENGTH))


def count_matched_stems(prompt_stems: Column, sql_stems: Column) -> Column:
    """Count the prompt stems that also appear in the SQL, including duplicates.

    A per-stem search would take quadratic time on long texts. Instead, prompt stems are tagged with `+` and sorted
    together with the shared stems, as in `LEAD LEAD+ LEAD+`. Tagged stems that follow their shared stem are counted.
    """
    tagged = transform(prompt_stems, lambda stem: concat(stem, lit("+")))
    sorted_stems = array_join(
        sort_array(concat(array_intersect(sql_stems, prompt_stems), tagged)), " "
    )
    matched = array_join(find_all(sorted_stems, r"([A-Z]+)(?: \1\+)++"), "")
    return regexp_count(matched, lit(r"\+"))


def no_cross_join(sql: Column) -> Column:
    return ~(sql.contains("CROSS JOIN") & contains_any_phrase(sql, "CROSS JOIN"))


def filters_on_large_tables(sql: Column, large_tables: Column) -> Column:
    return (size(large_tables) == 0) | has_filter(sql)


def fully_qualified_names(tables: Column) -> Column:
    return (size(tables) > 0) & forall(tables, is_qualified)


def table_names_match_prompt(
    keyword_count: Column, matched_count: Column, min_percent: int
) -> Column:
    return (keyword_count > 0) & (
        matched_count.cast("long") * 100 >= keyword_count.cast("long") * min_percent
    )


def no_select_star(sql: Column) -> Column:
    return ~sql.rlike(rf"SELECT (?:{WORD_CHARACTER}+\.)?\*")


def execution_success(status: Column) -> Column:
    return upper(status).eqNullSafe("SUCCESS")
