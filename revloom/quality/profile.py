"""Column profiling, used to verify that a load preserved every value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, length, lit, struct, when

from revloom.functions.arithmetic import coalesce_zero
from revloom.operators.stacking import union_by_name
from revloom.quality.checks import Tables
from revloom.session import literal_rows


def profile_columns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each column's row, null and exact distinct counts and, for strings, the total length in code points.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    columns = [
        (table, column, dtype == "string")
        for table, df in tables.items()
        for column, dtype in df.dtypes
    ]
    column_ids = {
        (table, column): column_id
        for column_id, (table, column, _) in enumerate(columns)
    }

    def unpivot_table(table: str) -> DataFrame:
        pairs = [
            struct(
                lit(column_ids[table, column]).alias("number"),
                col(column).cast("string").alias("value"),
            )
            for column in tables[table].columns
        ]
        return tables[table].select(inline(array(*pairs)))

    column_stats = (
        union_by_name(map(unpivot_table, tables))
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.sum(length("value") * col("count")).alias("total_chars"),
        )
    )
    column_metadata = literal_rows(
        spark,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        "number int, table_name string, column_name string, is_text boolean",
    )
    return column_metadata.join(column_stats, "number", "left").select(
        "table_name",
        "column_name",
        *[
            coalesce_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        when(col("is_text"), coalesce_zero("total_chars")).alias("total_chars"),
    )
