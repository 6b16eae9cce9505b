"""Connected components of link tables, in numpy for one task and in Spark for all."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.storage import stored


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as the links ``a[i]``--``b[i]``, one per node at most.

    A dense group of k nodes has k * k / 2 links; k - 1 are enough to keep it
    together, so only those leave a task.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for end in (x, y, root[x], root[y]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    own = root != np.arange(len(nodes))
    return nodes[own], nodes[root[own]]


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node``, ``root``: the smallest node that each linked node reaches.

    Large-star and small-star steps alternate until every component is a star
    around its smallest node. Both take minima that combine before the shuffle,
    and each round is stored, so lineage stays short. Nodes without links to
    others are left out.
    """
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a")).toDF("n", "m")
        low = both.groupBy("n").agg(F.least(F.min("m"), F.first("n")).alias("low"))
        large = both.where("m > n").join(low, "n").select(F.col("m").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(least.select("a", "low")).distinct(), "links")
