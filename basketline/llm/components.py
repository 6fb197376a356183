"""Connected components of a graph represented as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.llm.skew import settle


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``parent``. These root nodes have no row.

    Each input edge points from a ``node`` to a smaller ``parent``. Each iteration links every node to its
    smallest neighbour, applies pointer jumping, and reconnects the remaining edges to the parents of their
    endpoints. The edge count never grows, and even a long chain converges to a star in O(log n) iterations.
    """
    while True:
        edges_df = settle(edges_df.distinct())
        parents_df = settle(
            edges_df.unionByName(
                edges_df.select(F.col("parent").alias("node")), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(F.min("parent").alias("parent"), F.count("*").alias("degree"))
            .filter(F.col("parent").isNotNull())
        )
        if parents_df.filter(F.col("degree") > 1).isEmpty():
            return edges_df
        pointers_df = parents_df.drop("degree")
        src = F.when(F.col("parent") == F.col("hook"), F.col("node")).otherwise(
            F.col("hook")
        )
        dst = F.coalesce("grandparent", "parent")
        edges_df = (
            edges_df.join(pointers_df.toDF("node", "hook"), "node")
            .join(pointers_df.toDF("parent", "grandparent"), "parent", "left")
            .filter(src != dst)
            .select(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
            )
        )
