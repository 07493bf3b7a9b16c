"""Distributed connected components for graphs too large for a single task.

Each task first contracts the edges in its partition into stars. Alternating large-star and
small-star steps then merge stars across partitions, in a number of steps logarithmic in the graph
size. See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when

from tallyport.llm.frames import Materializer
from tallyport.operators.skew import salted_join

LINKS_PER_TASK = 1_000_000


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Connect each node directly to the smallest node reachable within its partition."""
    if not (buffered_batches := list(batches)):
        return
    edges = np.stack(
        [
            column.to_numpy()
            for column in pa.Table.from_batches(buffered_batches).columns
        ]
    )
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    yield pa.record_batch([nodes[is_leaf], nodes[roots[is_leaf]]], ["node", "root"])


def connected_components(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return each connected ``node`` with the smallest node in its component as ``root``.

    ``edges`` must be materialized and have non-null long columns ``node`` and ``root``. Edges may
    be in any order and contain duplicates; self-loops are ignored. Every step is materialized
    with ``checkpoint``.
    """
    node = col("node")
    root = col("root")
    min_root = col("least")
    edges = edges.select(node, root).filter(node != root)
    num_partitions = edges.count() // LINKS_PER_TASK + 1
    edges = checkpoint(
        edges.repartition(num_partitions).mapInArrow(
            _contract_local_components, "node long, root long"
        )
    )
    for is_large_star in cycle([True, False]):
        endpoints = edges.select(explode(array(node, root)).alias("end"), root)
        parent_count = count_if(root < col("end"))
        is_in_star = (parent_count == 0) | (count("*") == 1)
        nodes = checkpoint(
            endpoints.groupBy("end").agg(
                F.min(root).alias("least"), is_in_star.alias("done")
            )
        )
        if nodes.filter("not done").isEmpty():
            return nodes.select(col("end").alias("node"), min_root.alias("root"))
        join_key = "root" if is_large_star else "node"
        lookup = nodes.select(col("end").alias(join_key), min_root)
        joined = salted_join(edges, lookup, [join_key], spread_by=["node", "root"])
        source_node = (
            node if is_large_star else when(root == min_root, node).otherwise(root)
        )
        edges = checkpoint(
            joined.select(source_node.alias("node"), min_root.alias("root")).distinct()
        )
