"""Connected components of a link table, computed by joins so that no component is ever gathered in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.common import keep_table


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links with the same components: every node but the smallest of each component points to that smallest."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """node -> component (its smallest node) for every node of ``links`` (columns ``a`` and ``b``, not null).

    Each round links every neighbour of a node to the smallest node around it, first for the larger neighbours, then for
    the smaller ones, until only stars around the smallest nodes are left; the number of rounds grows with the logarithm
    of the component size. Each round's links are kept as a table, so a lost executor repeats one round at most.
    """

    def pointed(pairs: DataFrame) -> DataFrame:
        """Links (a > b) from each end of ``pairs`` (node, other) to the smallest node around ``node``."""
        lowest = pairs.groupBy("node").agg(F.min(F.least("node", "other")).alias("low"))
        joined = pairs.join(lowest, "node")
        return (
            joined.select(F.col("other").alias("a"), F.col("low").alias("b"))
            .union(lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
            .where("a > b")
            .distinct()
        )

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = keep_table(edges, "links")
    before = None
    for _ in range(max_rounds):
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        larger = pointed(both)
        edges = keep_table(pointed(larger.select(F.col("a").alias("node"), F.col("b").alias("other"))), "links")
    raise RuntimeError(f"components were not settled after {max_rounds} rounds")
