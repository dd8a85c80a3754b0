"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and the number of iterations is logarithmic in the longest path length.
Each step is a per-node minimum and a lookup join, so a node's neighbours are never collected in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from dealmill.functions.columns import named
from dealmill.operators.joins import lookup_join, splittable_join
from dealmill.sources.scratch import pin, unpin


def build_edges_by_shared_value(
    node_values: DataFrame, node_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Connect nodes that share a value to the lowest such node, which avoids generating all pairs."""
    node_bounds = node_values.groupBy(*value_columns).agg(
        *named(low=F.min(node_column), _highest=F.max(node_column))
    )
    shared_values = node_bounds.filter(col("low") < col("_highest")).drop("_highest")
    edges = splittable_join(node_values, shared_values, value_columns).select(
        col(node_column).alias("high"), "low"
    )
    return edges.filter(col("high") > col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the lowest node in its ``component``, given edges from ``high`` to ``low``.

    The lowest node of each component has no output row.
    """
    edges = pin(edges)
    while True:
        prev_edges = edges
        edges = pin(_small_star(_large_star(edges.select("high", "low"))))
        unpin(prev_edges)
        if edges.filter("moved").isEmpty():
            return edges.select(*named(node="high", component="low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's lowest neighbour, if it has a lower one."""
    parents = (
        edges.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .withColumnRenamed("high", "low")
    )
    updated_columns = named(
        low=coalesce("parent", "low"), moved=col("parent").isNotNull()
    )
    return lookup_join(edges, parents, "low").select("high", *updated_columns)


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its lowest neighbour, and connect its other lower neighbours to that neighbour."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    is_non_parent = col("low") != col("parent")
    high = when(is_non_parent, col("low")).otherwise(col("high"))
    updated_edges = lookup_join(edges, parents, "high").select(
        *named(high=high, low="parent", moved=col("moved") | is_non_parent)
    )
    return updated_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
