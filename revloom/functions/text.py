"""Unicode-aware text expressions. Null text is treated as empty."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    trim,
    upper,
)

from revloom.functions import ColumnOrName

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WORD_CHARACTER = r"[\p{L}\p{N}_]"
_NON_WORD_CHARACTER = r"[^\p{L}\p{N}_]"


def coalesce_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    return btrim(coalesce_empty(text), lit(WHITE_SPACE))


def to_single_line(text: ColumnOrName) -> Column:
    return regexp_replace(coalesce_empty(text), r"[\r\n]+", " ")


def normalize_sql(text: ColumnOrName) -> Column:
    """Convert SQL to uppercase, then collapse and trim whitespace. Comments and literals are not removed."""
    return trim(regexp_replace(upper(coalesce_empty(text)), r"(?U)\s+", " "))


def contains_any_phrase(text: Column, *phrases: str) -> Column:
    """Check whether any phrase matches at word boundaries, with no adjacent letter, digit or underscore."""
    return text.rlike(
        f"(?:^|{_NON_WORD_CHARACTER})(?:{'|'.join(phrases)})(?!{WORD_CHARACTER})"
    )


def find_all(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(coalesce_empty(text), lit(pattern), group)


def word_tokens(text: ColumnOrName) -> Column:
    """Extract lowercase tokens of two or more letters, digits or underscores, preserving their order."""
    return find_all(lower(text), WORD_CHARACTER + "{2,}")


def slugify(text: ColumnOrName, max_length: int = 40) -> Column:
    """Build a filename-safe slug of a-z, 0-9 and underscores. It is truncated last, so it may end in an underscore."""
    slug = array_join(find_all(lower(text), "[a-z0-9]+"), "_")
    return substring(slug, 1, max_length)
