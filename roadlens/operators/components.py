"""Connected components of an edge list, by alternating large-star and small-star rounds.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components
in MapReduce and Beyond" (SoCC 2014). Each round is two grouped minimums and
two joins; the rounds reach stars around the smallest node id of every
component in a logarithmic number of rounds, unlike one-hop label propagation,
whose rounds grow with the length of a chain (a road of accidents).

The rounds stop as soon as the edges form stars: no node is both the smaller
end of one edge and the larger end of another. Then every component is a
centre (its smallest node) with its leaves, which both steps leave unchanged,
so one semi-join decides convergence instead of comparing edge sets.

Before the first round, each task solves the part of the edges that it reads
and passes on stars. That leaves the rounds little to do: only what joins the parts.

Every round is written to the shared folder and read back, so lineage stays
short, a lost executor only repeats the current round, and each round is
planned by the true size of its edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import settle

EDGES_PER_TASK = 1_000_000


def least_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least reachable place of every place once the links ``a`` to ``b`` are added to the forest ``root``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]


def _local_stars(edges: DataFrame, keys: list[str]) -> DataFrame:
    """The edges as stars around the smallest node of each component within a task's part."""

    def solve(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = [frame for frame in frames if len(frame)]
        if not read:
            return
        part = pd.concat(read, ignore_index=True)
        graph = part.groupby(keys, sort=False).ngroup() if keys else pd.Series(0, index=part.index)
        ends = pd.DataFrame({"graph": np.tile(graph, 2), "node": np.concatenate([part["u"], part["v"]]), "row": np.tile(part.index, 2)})
        places = ends.groupby(["graph", "node"]).ngroup().to_numpy()  # in order of the node within its graph
        firsts = ends.iloc[np.unique(places, return_index=True)[1]]
        root = least_roots(np.arange(len(firsts)), places[:len(part)], places[len(part):])
        leaves = np.flatnonzero(root != np.arange(len(root)))
        nodes = firsts["node"].to_numpy()
        yield part.iloc[firsts["row"].to_numpy()[leaves]][keys].assign(u=nodes[root[leaves]], v=nodes[leaves])

    parts = edges.count() // EDGES_PER_TASK + 1
    return edges.coalesce(parts).mapInPandas(solve, edges.schema)


def _normalised(edges: DataFrame, keys: list[str], a: str, b: str) -> DataFrame:
    return (
        edges.select(*keys, F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    both = edges.unionByName(edges.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy(*keys, "u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    out = both.join(low, [*keys, "u"]).where(F.col("v") > F.col("u")).select(*keys, F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalised(out, keys, "a", "b")


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    # edges are (u small, v big): each node v looks at its smaller neighbours
    low = edges.groupBy(*keys, "v").agg(F.min("u").alias("m"))
    spokes = edges.join(low, [*keys, "v"]).select(*keys, F.col("u").alias("a"), F.col("m").alias("b"))
    centre = low.select(*keys, F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalised(spokes.unionByName(centre), keys, "a", "b")


def _is_star_forest(edges: DataFrame, keys: list[str]) -> bool:
    centres = edges.select(*keys, "u")
    leaves = edges.select(*keys, F.col("v").alias("u"))
    return centres.join(leaves, [*keys, "u"], "left_semi").isEmpty()


def connected_components(edges: DataFrame, keys: list[str] | None = None, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node that appears in ``edges`` with the smallest node id of its component.

    ``edges``: keys, src, dst (bigint ids; an edge is undirected). Graphs under
    different ``keys`` are separate. Returns keys, node, comp.
    """
    keys = list(keys or [])
    current = settle(_normalised(edges, keys, src, dst), "components")
    current = settle(_local_stars(current, keys), "components")
    while not _is_star_forest(current, keys):
        current = settle(_small_star(_large_star(current, keys), keys), "components")
    ends = current.select(*keys, F.col("u").alias("node"), F.col("u").alias("c")).unionByName(
        current.select(*keys, F.col("v").alias("node"), F.col("u").alias("c"))
    )
    return ends.groupBy(*keys, "node").agg(F.min("c").alias("comp"))
