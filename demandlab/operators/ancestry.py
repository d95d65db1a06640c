"""Root and depth resolution for a table of parent-child edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, struct, when

from demandlab.operators.joins import lookup_join
from demandlab.session import materialize

_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the ``root`` and ``depth`` of every node that has a root.

    A node is a root if its parent is null or missing from the table. Nodes that are in a cycle or
    lead into one are excluded.

    Uses pointer jumping, so the number of passes is logarithmic in the maximum depth. If any
    unresolved nodes have a root, the next pass resolves at least the one closest to it, so
    iteration can stop as soon as a pass resolves none.
    """
    known_nodes = edges.select(
        col(node_col).alias(parent_col), lit(True).alias("_known")
    )
    is_root = col("_known").isNull()
    pointers = materialize(
        lookup_join(
            edges.select(node_col, parent_col), known_nodes, [parent_col], "left"
        ).select(
            node_col,
            when(is_root, col(node_col)).otherwise(col(parent_col)).alias("root"),
            (~is_root).cast("bigint").alias("depth"),
            is_root.alias("settled"),
        )
    )
    resolved = pointers.where("settled")
    while all(pointers.agg(bool_or("settled"), bool_or(~col("settled"))).first()):
        unresolved = pointers.where(~col("settled"))
        targets = resolved.unionByName(unresolved).select(
            col(node_col).alias("root"),
            struct("root", "depth", "settled").alias("next"),
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved = lookup_join(unresolved, targets, ["root"]).selectExpr(
                node_col, "next.root", "depth + next.depth as depth", "next.settled"
            )
        pointers = materialize(unresolved)
        resolved = resolved.unionByName(pointers.where("settled"))
    return resolved.drop("settled")
