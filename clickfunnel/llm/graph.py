"""Connected components of a distributed graph, and small ones inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfunnel.plans.storage import stage_table


def local_labels(nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``nodes`` - 1, the smallest node that the edges ``left``-``right`` connect each with."""
    labels = np.arange(nodes)
    while len(left):
        before = labels.copy()
        low = np.minimum(labels[left], labels[right])
        np.minimum.at(labels, left, low)
        np.minimum.at(labels, right, low)
        labels = labels[labels]
        if (labels == before).all():
            break
    return labels


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges (a, b)``; a component is named by its smallest node.

    Every round hangs each node's larger neighbours, then its smaller ones, on the smallest node next to it, until all
    edges point to a component's smallest node. The number of rounds grows with the logarithm of the longest path.
    Rounds are stored, so a lost executor costs no earlier round. Only one checksum a round reaches the driver.
    """
    edges = stage_table(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    known = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge"))
        edges = stage_table(smaller.select("edge.*").where("a <> b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        known = state
