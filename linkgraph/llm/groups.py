"""Groups of linked items: inside one task with NumPy, over the whole table with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.graph import connected_components


class LocalGroups:
    """Connected groups among the items ``0 .. n - 1`` of one task.

    ``label`` holds the smallest item of each item's group at all times.
    """

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of ``a[i]`` and ``b[i]`` for every i."""
        label = self.label
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label[:] = label[label]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Each item that is not the smallest of its group, and that smallest item."""
        rest = np.flatnonzero(self.label != np.arange(len(self.label)))
        return rest, self.label[rest]


def smallest_linked_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Attach ``component_id`` to ``nodes (node, id)``: the smallest ``id`` reachable over ``edges (a, b)``.

    ``node`` is a long and unique, and so are the ends of the edges.  Nodes without an edge form
    groups of their own.
    """
    groups = connected_components(edges, "a", "b").select(
        F.col("page_id").alias("node"), F.col("component_id").alias("group")
    )
    placed = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    smallest = placed.groupBy("group").agg(F.min("id").alias("component_id"))
    return placed.join(smallest, "group").drop("group")
