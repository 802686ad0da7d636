"""Small synthetic corpora and pure Python helpers for the operators' brute-force reference implementations."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from revloom.session import literal_rows

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "keys",
    "label",
    "row",
    "score",
    "size",
    "version",
    "hits",
    "lines",
    "node",
    "count",
    "a.b",
)
SYLLABLES = ("ka", "lo", "mi", "né", "ru", "sa", "tu")


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCUMENT_SCHEMA,
    num_partitions: int = 3,
) -> DataFrame:
    """Create a repartitioned DataFrame with extra columns whose names collide with intermediate column names."""
    df = literal_rows(spark, rows, schema).repartition(num_partitions)
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def to_multiset(result: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    return Counter(
        map(
            tuple,
            (
                result.select(*columns).collect()
                if isinstance(result, DataFrame)
                else result
            ),
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def edge_case_documents(first_id: int, text: str) -> list[tuple]:
    """Return rows covering nulls, blanks, a duplicate row, an ID collision, unusual characters and a very long text."""
    long_text = random_text(random.Random(first_id), 30_000)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "  \u0000 😀 É",
        "x" * 5000 + " " + "x" * 4999 + "y",
        long_text,
    ]
    rows = [(first_id + offset, doc_text) for offset, doc_text in enumerate(texts)]
    duplicate_id = first_id + 10
    conflicting_id = first_id + 11
    duplicate_id_rows = [
        (duplicate_id, text),
        (duplicate_id, text),
        (conflicting_id, text),
        (conflicting_id, "other words"),
    ]
    return [*rows, *duplicate_id_rows, (None, text), (None, None)]
