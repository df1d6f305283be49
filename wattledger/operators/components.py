"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, min_by, when, xxhash64

from wattledger.operators.joins import lookup
from wattledger.runtime import materialize_as_parquet


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in an edge list (`node`, `other`), ignoring self-loops.

    Each component is labelled with one of its node ids. In each step, every node merges into its
    lowest-ranked neighbour, using a different ranking each time. The graph is expected to shrink by
    a constant factor per step, so the number of steps is logarithmic in the path length.
    """
    symmetric_df = graph_df.filter("node != other").selectExpr(
        "stack(2, node, other, other, node)"
    )
    edges_df = materialize_as_parquet(symmetric_df.toDF("node", "other").distinct())
    mappings = []
    while not edges_df.isEmpty():
        mappings.append(_find_merge_targets(edges_df, step=len(mappings)))
        contracted_df = _relabel(
            _relabel(edges_df, "node", mappings[-1]), "other", mappings[-1]
        )
        edges_df = materialize_as_parquet(
            contracted_df.filter("node != other").distinct()
        )

    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        labels_df = _relabel(mapping_df, "component", labels_df)
    return labels_df


def _find_merge_targets(edges_df: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours.

    Step 0 ranks by id, so a star centred on its lowest id contracts in a single step.
    """
    node_rank, neighbour_rank = (
        xxhash64(endpoint, lit(step)) if step else col(endpoint)
        for endpoint in ("node", "other")
    )
    min_endpoint = when(node_rank < neighbour_rank, col("node")).otherwise(col("other"))
    return edges_df.groupBy("node").agg(
        min_by(min_endpoint, least(node_rank, neighbour_rank)).alias("component")
    )


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    labelled_df = lookup(df, labels_df.toDF(column, "_label"), [column])
    return labelled_df.withColumn(column, coalesce("_label", column)).drop("_label")
