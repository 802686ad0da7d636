"""Root lookup for parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from revloom.operators.skew import lookup
from revloom.operators.stacking import union_by_name
from revloom.storage.scratch import materialize

JUMPS_PER_PASS = 3


def find_roots(nodes: DataFrame) -> DataFrame:
    """For a forest given as (`node`, `parent`, `label`), return each `node`, its root's `label` and its `depth`.

    Roots have a null parent; every other parent must exist as a node, and the graph must be acyclic. Uses pointer
    jumping: in each pass, unresolved nodes follow the previous pass's ancestor pointers three times, quadrupling
    the distance covered. The number of passes is logarithmic in the depth, and each pass materializes only
    the nodes that were still unresolved.
    """
    is_unresolved = col("parent").isNotNull()
    current = materialize(
        nodes.select(
            "node", "parent", "label", is_unresolved.cast("int").alias("depth")
        )
    )
    resolved = []
    while not current.filter(is_unresolved).isEmpty():
        ancestors = union_by_name([*resolved, current]).select(
            col("node").alias("parent"),
            struct("parent", "label", "depth").alias("above"),
        )
        resolved.append(current.filter(~is_unresolved))
        unresolved = current.filter(is_unresolved)
        for _ in range(JUMPS_PER_PASS):
            unresolved = lookup(unresolved, ancestors, "parent").select(
                "node",
                "above.parent",
                when(is_unresolved, col("above.label"))
                .otherwise(col("label"))
                .alias("label"),
                (col("depth") + coalesce("above.depth", lit(0))).alias("depth"),
            )
        current = materialize(unresolved)
    return union_by_name([*resolved, current]).drop("parent")
