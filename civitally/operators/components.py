"""Connected components of a graph of any size and diameter."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from civitally import settings
from civitally.operators.joins import join_lookup
from civitally.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's lowest node ID.

    ``edges`` must have bigint columns ``src`` and ``dst``.

    Each task contracts a bounded partition of the edges into trees. Nodes shared between
    partitions link the roots of their trees, forming a smaller graph that is solved recursively.
    Long chains shrink by whole segments per pass, and no task has to hold all edges of a
    high-degree node.
    """
    edges = materialize(
        edges.select(
            greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
        )
    )
    num_partitions = math.ceil(
        edges.count() / settings.EDGES_PER_TASK.get(edges.sparkSession)
    )
    if num_partitions <= 1:
        return _contract_partitions(edges.coalesce(1))

    trees = _contract_partitions(edges.repartitionByRange(num_partitions, "src", "dst"))
    min_root = F.min("component").over(Window.partitionBy("node"))
    trees = materialize(trees.withColumn("parent", min_root).distinct())
    is_min_root = col("component") == col("parent")
    links = (
        trees.filter(~is_min_root)
        .selectExpr("component AS src", "parent AS dst")
        .distinct()
    )
    root_lookup = connected_components(links).withColumnRenamed("node", "parent")
    nodes = join_lookup(
        trees.filter(is_min_root).drop("component"), root_lookup, ["parent"], "left"
    )
    return nodes.select("node", coalesce("component", "parent").alias("component"))


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Compute connected components independently within each partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract_partition(batches):
        endpoints = [
            np.column_stack([column.to_numpy() for column in b.columns])
            for b in batches
        ]
        if not endpoints:
            return
        nodes, node_indices = np.unique(
            np.concatenate(endpoints).ravel(), return_inverse=True
        )
        src, dst = node_indices[0::2], node_indices[1::2]
        root = np.arange(len(nodes))
        while len(src):
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(root, next_root := root[root]):
                root = next_root
            roots_differ = root[src] != root[dst]
            src = root[src[roots_differ]]
            dst = root[dst[roots_differ]]
        yield pa.record_batch([nodes, nodes[root]], names=["node", "component"])

    return edges.mapInArrow(contract_partition, "node bigint, component bigint")
