"""Readers for UTF-8 CSV exports with a header row, quotes escaped by doubling, and multiline quoted fields.

Multiline CSV files are not splittable, so Spark reads each in one task. Export large tables as multiple files.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import DecimalType, StructField, StructType

from revloom.functions.text import coalesce_empty
from revloom.operators.stacking import union_by_name
from revloom.session import run_concurrently
from revloom.sources.schemas import EXTRACTS, TABLES
from revloom.storage.tables import Store

# Disabling `enforceSchema` makes Spark validate every file's header against the schema. If unset,
# `charToEscapeQuoteEscaping` defaults to U+0000, so that character would be dropped next to a quote.
_STRICT_CSV = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
}
_WIDE_DECIMAL = DecimalType(38, 18)

# The query log fields used for scoring, and defaults for optional columns missing from an export.
QUERY_LOG_FIELDS = ("query_id", "prompt", "query_text", "execution_status")
QUERY_LOG_FALLBACKS = {"prompt": "", "execution_status": "UNKNOWN"}


def read_extract(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an extract with an explicit schema. Empty fields become null, and whitespace in strings is preserved.

    The job fails if a header or value does not match the schema, or if a decimal exceeds its column's scale.
    """
    declared = StructType.fromDDL(schema)
    decimals = [field for field in declared if isinstance(field.dataType, DecimalType)]
    widened = StructType(
        [
            StructField(field.name, _WIDE_DECIMAL) if field in decimals else field
            for field in declared
        ]
    )
    df = _reader(spark, path).schema(widened).csv(path)
    return df.withColumns({field.name: _narrow_decimal(field) for field in decimals})


def _reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Build a strict reader using the header's line ending. Spark's auto-detection converts quoted CRLF to LF."""
    header = spark.read.text(path, lineSep="\n").first()
    return spark.read.options(
        **_STRICT_CSV,
        lineSep="\r\n" if header and header.value.endswith("\r") else "\n",
    )


def _narrow_decimal(field: StructField) -> Column:
    value = col(field.name)
    narrowed = value.try_cast(field.dataType)
    error_msg = concat(
        lit(f"{field.name} does not fit {field.dataType.simpleString()}: "),
        value.cast("string"),
    )
    return when(narrowed.eqNullSafe(value), narrowed).otherwise(raise_error(error_msg))


def load_extracts(
    input_dir: str, store: Store, tables: Sequence[str] = EXTRACTS
) -> dict[str, DataFrame]:
    """Load each `<input_dir>/<table>` into a typed table of the same name in `store`, overwriting existing data."""

    def load(table: str) -> DataFrame:
        return store.table(table).replace(
            read_extract(store.spark, f"{input_dir}/{table}", TABLES[table].schema)
        )

    return dict(
        zip(
            tables,
            run_concurrently(store.spark, [partial(load, table) for table in tables]),
        )
    )


def read_query_log(spark: SparkSession, *paths: str) -> DataFrame:
    """Read query history exports into the four non-null columns used for scoring.

    Each export is a file or a directory of files with the same header. Columns are resolved by name, and extra
    columns are ignored. Raises `ValueError` if an export is missing `query_id` or `query_text`.
    """
    return union_by_name(_read_query_export(spark, path) for path in paths)


def _read_query_export(spark: SparkSession, path: str) -> DataFrame:
    df = _reader(spark, path).csv(path)
    missing = [name for name in QUERY_LOG_FIELDS if name not in df.columns]
    if missing_required := [
        name for name in missing if name not in QUERY_LOG_FALLBACKS
    ]:
        raise ValueError(
            f"the export {path} has no column {' or '.join(missing_required)}"
        )
    filled_df = df.withColumns(
        {name: lit(QUERY_LOG_FALLBACKS[name]) for name in missing}
    )
    return filled_df.select(
        *[coalesce_empty(name).alias(name) for name in QUERY_LOG_FIELDS]
    )
