"""Root and depth resolution for parent-pointer forests of arbitrary depth."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattledger.operators.joins import lookup
from wattledger.runtime import (
    materialize,
    materialize_as_parquet,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

_ANCESTOR_SCHEMA = "node bigint, ancestor bigint, depth bigint, at_root boolean"


def find_roots(nodes_df: DataFrame, locality_cols: Sequence[str]) -> DataFrame:
    """Return the `root` and `depth` of each `node`, whose `parent` is another node or null.

    Nodes are sorted by `locality_cols`, which should co-locate related nodes, and ancestors are
    first resolved within each Arrow batch. Only the few boundary nodes, those referenced from
    another batch, take part in the distributed pointer doubling that follows.
    """
    sorted_df = nodes_df.repartitionByRange(*locality_cols).sortWithinPartitions(
        *locality_cols
    )
    paths_df = materialize(
        sorted_df.select("node", "parent").mapInArrow(
            _resolve_batch_ancestors, _ANCESTOR_SCHEMA
        )
    )
    boundary_nodes_df = (
        paths_df.filter("NOT at_root").select(col("ancestor").alias("node")).distinct()
    )
    boundary_paths_df = materialize(
        paths_df.join(boundary_nodes_df, "node", "left_semi")
    )
    while not boundary_paths_df.filter("NOT at_root").isEmpty():
        boundary_paths_df = materialize_as_parquet(
            _extend_ancestor_paths(boundary_paths_df, boundary_paths_df)
        )
    return _extend_ancestor_paths(paths_df, boundary_paths_df).select(
        "node", col("ancestor").alias("root"), "depth"
    )


def _extend_ancestor_paths(
    paths_df: DataFrame, ancestor_paths_df: DataFrame
) -> DataFrame:
    """Extend each node's path with the path of its current ancestor."""
    next_paths_df = ancestor_paths_df.toDF(
        "ancestor", "next_ancestor", "next_depth", "next_at_root"
    )
    return lookup(paths_df, next_paths_df, ["ancestor"]).selectExpr(
        "node",
        "coalesce(next_ancestor, ancestor) AS ancestor",
        "depth + coalesce(next_depth, 0) AS depth",
        "coalesce(next_at_root, true) AS at_root",
    )


def _resolve_batch_ancestors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, parent = batch["node"], batch["parent"]
        parent_index = pc.index_in(parent, value_set=node).fill_null(-1).to_numpy()
        depth = (parent_index >= 0).astype(np.int64)
        ancestor_index = np.where(
            parent_index >= 0, parent_index, np.arange(len(batch))
        )
        for _ in range(len(batch).bit_length()):
            depth = depth + depth[ancestor_index]
            ancestor_index = ancestor_index[ancestor_index]
        external_parent = parent.take(ancestor_index)
        yield pa.record_batch(
            {
                "node": node,
                "ancestor": pc.coalesce(external_parent, node.take(ancestor_index)),
                "depth": depth
                + external_parent.is_valid().to_numpy(zero_copy_only=False),
                "at_root": external_parent.is_null(),
            }
        )
