"""Connected components of a large graph, by alternating star steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propval.llm.saved import save


def _smallest(edges: DataFrame) -> DataFrame:
    """Every edge (a, b) with the smallest node ``m`` among a and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").withColumn("m", F.least("a", "m"))


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node, ``component``, of every node in ``links`` (columns a and b).

    Each step links the neighbours of a node to the smallest of them: first the larger
    neighbours, then the smaller ones.  Minima are combined before the shuffle and the
    joins back can be split, so a node with very many neighbours fills no task.  The
    number of steps grows with the logarithm of the graph's diameter.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    # Each half step reads its edges several times, so they are written before it.
    edges = save(edges, "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _smallest(both).where("b > a AND b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _smallest(save(large, "larger-neighbours"))
        stars = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = save(stars.where("a != b").distinct(), "components")
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = now


def local_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that it reaches."""
    labels = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, labels, len(labels)).min(axis=1, initial=len(labels))
        if (least == labels).all():
            return labels
        labels = least
