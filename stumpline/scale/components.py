"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size, regardless of its diameter, and no component has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.scale.scratch import materialize
from stumpline.scale.skew import splittable_join
from stumpline.scale.workers import pickle_module_by_value

pickle_module_by_value(__name__)

LINKS_PER_TASK = 250_000
BYTES_AT_ONCE = 16 << 20


def find_connected_components(
    edges: DataFrame, group_cols: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Return `group_cols`, `node` and `root`, the minimum node in its component, for each non-root node.

    Each distinct value of `group_cols`, which must be non-null, defines a separate graph.
    """
    directed_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        *group_cols,
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    directed_edges = materialize(directed_edges)
    # Larger partitions let each task contract more edges locally, which saves iterations.
    num_partitions = 1 + directed_edges.count() // LINKS_PER_TASK
    while True:
        directed_edges = (
            directed_edges.distinct()
            .coalesce(num_partitions)
            .sortWithinPartitions(*group_cols, "root")
        )
        directed_edges = materialize(
            directed_edges.mapInArrow(
                _contract_batches, directed_edges.schema.toNullable()
            )
        )
        if _has_converged(directed_edges, group_cols):
            return directed_edges
        directed_edges = _small_star(
            materialize(_large_star(directed_edges, group_cols)), group_cols
        )


def with_component(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component root of each row's `node_col` as `output_col`."""
    join_keys = [
        node_col if column == "node" else column
        for column in roots.columns
        if column != "root"
    ]
    labelled = df.join(
        roots.withColumnsRenamed({"node": node_col, "root": output_col}),
        join_keys,
        "left",
    )
    return labelled.withColumn(output_col, F.coalesce(output_col, node_col))


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = (
        edges.groupBy(*group_cols, "node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    joined = splittable_join(edges, min_neighbours, [*group_cols, "root"], "left")
    return joined.select(
        *group_cols, "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy(*group_cols, "node").agg(
        F.min("root").alias("lowest")
    )
    member = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = splittable_join(edges, min_neighbours, [*group_cols, "node"])
    return joined.select(
        *group_cols, member.alias("node"), F.col("lowest").alias("root")
    )


def _has_converged(edges: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every node has at most one outgoing edge, and none if it has incoming edges."""
    endpoints = edges.selectExpr(
        *group_cols, "stack(2, node, 1, 0, root, 0, 1) AS (node, outgoing, is_root)"
    )
    role_counts = endpoints.groupBy(*group_cols, "node").agg(
        (F.sum("outgoing") + F.max("is_root")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch's edges into star graphs with the same connectivity, which saves iterations."""
    for edges in _coalesce_batches(batches):
        nodes, endpoint_indices = _index_nodes(edges)
        roots = _union_find(len(nodes), *endpoint_indices.reshape(2, -1))
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield from nodes.take(non_roots).append_column(
            "root", nodes["node"].take(roots[non_roots])
        ).to_batches()


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= BYTES_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _index_nodes(edges: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the sorted distinct nodes with their group columns, and the index of each edge endpoint among them.

    The indices of all `node` endpoints come first, followed by those of all `root` endpoints.
    """
    *group_arrays, node, root = edges.columns
    names = edges.column_names[:-1]
    endpoints = pa.concat_tables(
        [pa.table([*group_arrays, node], names), pa.table([*group_arrays, root], names)]
    )
    order = pc.sort_indices(
        endpoints, [(name, "ascending") for name in names]
    ).to_numpy()
    endpoints = endpoints.take(order)
    differs = [
        pc.not_equal(column[1:], column[:-1]).to_numpy() for column in endpoints.columns
    ]
    is_new = np.append(True, np.logical_or.reduce(differs))
    endpoint_indices = np.empty(len(endpoints), np.int64)
    endpoint_indices[order] = np.cumsum(is_new) - 1
    return endpoints.filter(is_new), endpoint_indices


def _union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's component, alternating vectorised unions with full path compression."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return parents
