"""Connected components of a graph given as links, without collecting the graph anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component_id`` for every node of ``links(a, b)``; the component is its smallest node.

    Every pass moves each node to the smallest label around it and rewrites the links
    between the labels, until no link joins two labels. Labels are hashes of the node ids
    (one-to-one for 64-bit integers), so chains of rising ids also shrink by a constant
    share per pass. Links from a node to itself, repeated links and an empty frame are fine.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    nodes = nodes.withColumn("label", F.xxhash64("node"))
    one_way = links.where("a <> b").select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    edges = stored(one_way.union(one_way.select("b", "a")).distinct(), "links")
    while not edges.isEmpty():
        nearest = edges.groupBy("a").agg(F.min("b").alias("b"))
        moves = stored(nearest.select(F.col("a").alias("old"), F.least("a", "b").alias("new")), "moves")
        nodes = stored(
            nodes.join(moves, nodes.label == moves.old, "left").select("node", F.coalesce("new", "label").alias("label")),
            "labels",
        )
        ends = moves.select(F.col("old").alias("b"), F.col("new").alias("to"))
        moved = edges.join(moves, edges.a == moves.old).select(F.col("new").alias("a"), "b").join(ends, "b")
        edges = stored(moved.where("a <> to").select("a", F.col("to").alias("b")).distinct(), "links")
    smallest = nodes.groupBy("label").agg(F.min("node").alias("component_id"))
    return nodes.join(smallest, "label").select("node", "component_id")


def spanning_links(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``n - 1`` pairs that connect exactly what the pairs ``(i, j)`` over ``n`` items connect."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if (new == label).all():
            items = np.flatnonzero(label != np.arange(n))
            return items, label[items]
        label = new
