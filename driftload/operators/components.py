"""Find connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
grows with the logarithm of a component's size, not with its diameter. Neighbours are aggregated to
their minimum and hot keys are salted, so no single task has to collect a node's neighbours.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from driftload.functions.aggregates import row_count
from driftload.operators.skew import ROWS_PER_SALT, find_hot_keys, salted_join
from driftload.scratch import materialize, create_scratch_folder


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own.
    """
    src, dst = (F.col(name) for name in edge_list.columns)
    edges = edge_list.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    previous_folder = None
    while True:
        folder = create_scratch_folder(edge_list.sparkSession, "components")
        edges = materialize(edges.distinct(), folder)
        if previous_folder:
            previous_folder.remove()
        endpoints = edges.select(
            F.posexplode(F.array("node", "root")).alias("end", "name")
        )
        unconverged_count, max_degree = _convergence_stats(endpoints)
        if not unconverged_count:
            return edges
        hot_keys = (
            find_hot_keys(endpoints, ["name"]) if max_degree > ROWS_PER_SALT else []
        )
        edges = _small_star(_large_star(edges, hot_keys), hot_keys)
        previous_folder = folder


def _large_star(edges: DataFrame, hot_keys: Sequence[Row]) -> DataFrame:
    """Redirect each edge to the smallest node that its target points to, if there is one."""
    min_targets = edges.groupBy("node").agg(F.min("root")).toDF("root", "smaller")
    joined = salted_join(edges, min_targets, ["root"], "left", hot_keys)
    return joined.select("node", F.coalesce("smaller", "root").alias("root"))


def _small_star(edges: DataFrame, hot_keys: Sequence[Row]) -> DataFrame:
    """Connect each node and its other targets to its smallest target."""
    min_targets = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    new_src = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(edges, min_targets, ["node"], "inner", hot_keys)
    return joined.select(new_src.alias("node"), F.col("smallest").alias("root"))


def _convergence_stats(endpoints: DataFrame) -> Row:
    """Return the number of nodes that are neither a root nor a leaf, and the maximum degree."""
    nodes = endpoints.groupBy("name").agg(
        F.min("end").alias("end"), row_count().alias("links")
    )
    return nodes.agg(
        F.count_if((F.col("end") == 0) & (F.col("links") > 1)), F.max("links")
    ).first()
