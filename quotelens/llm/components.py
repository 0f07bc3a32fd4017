"""Connected components of a large graph by contracting edges towards small ids.

Each round points every edge's larger end at the smallest neighbour known. All
groupings are minima, which are taken before a shuffle as well, and what a
round leaves is written to the shared folder, so a node with very many edges is
no burden and lost executors cost a re-read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.tables import store


def local_components(linked: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each row of a symmetric matrix of links."""
    size = len(linked)
    label = np.arange(size)
    while True:
        lowest = np.minimum(label, np.where(linked, label[None, :], size).min(axis=1))
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest


def _downwards(a, b) -> list:
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b) that isn't the smallest of its own.

    The component is its smallest node. Loops and repeated edges do no harm.
    """
    edges = store(edges.select(*_downwards(F.col("a"), F.col("b"))).filter("a <> b").distinct(), "edges")
    while True:
        lowest = store(edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")), "lowest")
        tangled = lowest.filter("n > 1").limit(1).count() or edges.select("b").join(lowest, F.col("b") == lowest.a, "left_semi").limit(1).count()
        if not tangled:
            return lowest.select(F.col("a").alias("node"), F.col("low").alias("component"))
        least = lowest.select(F.col("a").alias("node"), "low")
        # the larger end of each edge goes on to the smallest neighbour of the smaller end ...
        moved = edges.join(least, F.col("b") == F.col("node"), "left").select("a", F.coalesce("low", "b").alias("b")).distinct()
        moved = store(moved, "moved")
        # ... and all smaller neighbours of a node are tied to the smallest of them
        least = store(moved.groupBy("a").agg(F.min("b").alias("low")), "lowest").withColumnRenamed("a", "node")
        tied = moved.join(least, F.col("a") == F.col("node")).select(*_downwards(F.col("b"), F.col("low"))).filter("a <> b")
        edges = store(tied.union(least.select("node", "low")).distinct(), "edges")


def with_components(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add component_id (the smallest node reachable) and kept (is it the node itself) to ``nodes``."""
    found = components(edges).withColumnRenamed("node", "__node")
    joined = nodes.join(found, F.col(key) == F.col("__node"), "left")
    component = F.coalesce("component", key)
    return joined.withColumns({"component_id": component, "kept": F.col(key) == component}).drop("__node", "component")
