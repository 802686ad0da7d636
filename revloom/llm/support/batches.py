"""Helpers for applying vectorised Python functions to texts in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revloom.llm.support.arrays import lengths_to_offsets, find_runs

# Bounds Python worker memory: a slice's intermediate arrays are tens of times larger than its text.
SLICE_BYTES = 2 << 20


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about `max_bytes` of text each.

    Texts are never split, so a slice can exceed the limit by up to the length of its last text.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // max_bytes)):
        yield slice(start, start + length)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their `text` column, using `iter_text_slices`."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], max_bytes):
            yield batch[rows]


def with_computed_columns(
    docs: DataFrame, compute_fn: Callable[..., dict], schema: str, *input_cols: str
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to slices of `text` and `input_cols`.

    `compute_fn` returns a dict keyed by column name, and existing columns with those names are replaced. All other
    columns stay in the JVM, and no shuffle is needed.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_schema))

    def compute_batch(*columns: pa.Array) -> pa.Array:
        parts = (
            compute_fn(*[column[rows] for column in columns])
            for rows in iter_text_slices(columns[0])
        )
        arrays = (
            [pa.array(part[field.name], field.type) for field in fields]
            for part in parts
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(part, fields=fields) for part in arrays]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a downstream filter on its result.
    compute_udf = arrow_udf(compute_batch, result_schema).asNondeterministic()
    passthrough_cols = [
        quote_identifier(name) for name in docs.drop(*result_schema.names).columns
    ]
    temp_col = "_" * max(map(len, docs.columns)) + "result"
    return docs.select(
        *passthrough_cols, compute_udf("text", *input_cols).alias(temp_col)
    ).select(*passthrough_cols, f"{temp_col}.*")


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes, which operators use to size their partitioning."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0
