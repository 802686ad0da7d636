"""Incremental connected components over batches of edges.

Components are stored as (`node`, `root`) rows, where the root is the smallest node. Roots have no row of their own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from revloom.operators.skew import lookup
from revloom.storage.scratch import Steps

JUMPS_PER_PASS = 3


def empty_components(spark: SparkSession) -> DataFrame:
    return (
        spark.range(0).select(col("id").alias("node"), col("id").alias("root")).limit(0)
    )


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component root."""
    joined = lookup(
        df, roots.select(col("node").alias(column), col("root").alias("_root")), column
    )
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)


def merge_components(roots: DataFrame, edges: DataFrame, steps: Steps) -> DataFrame:
    """Merge the components connected by each (`node`, `other`) edge and return the updated roots.

    Each pass attaches every component to its smallest neighbour with a lower id, which halves the component count at
    least every two passes. All steps are aggregations or skew-aware joins that spread a hot node across tasks.
    """
    while True:
        root_edges = map_to_roots(
            map_to_roots(edges, "node", roots), "other", roots
        ).filter("node != other")
        oriented_edges = root_edges.select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        edges = steps.store(oriented_edges.distinct(), replacing=edges)
        if edges.isEmpty():
            return roots
        parents = _compress_paths(
            steps.store(edges.groupBy("node").agg(F.min("other").alias("root"))), steps
        )
        roots = steps.store(
            map_to_roots(roots, "root", parents).unionByName(parents.drop("moved")),
            replacing=roots,
        )
        steps.release(parents)


def _compress_paths(parents: DataFrame, steps: Steps) -> DataFrame:
    """Point every node in a forest directly at its root, using pointer jumping."""
    while True:
        ancestors = parents
        for _ in range(JUMPS_PER_PASS):
            ancestors = map_to_roots(
                ancestors.withColumn("before", col("root")), "root", parents
            )
        parents = steps.store(
            ancestors.selectExpr("node", "root", "root != before AS moved"),
            replacing=parents,
        )
        if parents.filter("moved").isEmpty():
            return parents
