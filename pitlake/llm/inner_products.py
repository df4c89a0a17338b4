"""Exact search for the largest inner products with two cover trees.

The queries and the vectors of a shard are each put into a cover tree, whose
nodes know how far their points reach from their centre.  A pair of nodes is
skipped when no point of the one can score high enough with any of the other:
the bound adds what both radii can contribute to the product of the centres and
is held against the worst k-th score of the group of queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.vectors import finite, search_shards
from pitlake.sources.tables import load

HIGHEST = 5
QUERY_EVERY = 50
SCALE = 256
LEAF = 32
SHARD_ROWS = 4096
NONE = -(2**63 - 1)  # below every score


@dataclass
class Node:
    """Points within ``radius`` of ``centre``: those of this node alone, and those of its children."""

    centre: np.ndarray
    radius: float
    all: np.ndarray
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray, rows: np.ndarray) -> Node:
    """Tree over some rows: every child covers what lies within half its parent's radius of its centre."""
    centre = x[rows[0]]
    gaps = np.sqrt(((x[rows] - centre) ** 2).sum(axis=1))
    node = Node(centre, float(gaps.max()), rows, rows)
    if len(rows) <= LEAF or node.radius == 0:
        return node
    left, alone = rows, []
    while len(left):
        near = ((x[left] - x[left[0]]) ** 2).sum(axis=1) <= (node.radius / 2) ** 2
        if near.sum() > 1:
            node.children.append(cover_tree(x, left[near]))
        else:
            alone.append(left[0])
        left = left[~near]
    node.points = np.array(alone, np.int64)
    return node


class Best:
    """The k best scores of each query with their rows; of equal scores the first row counts."""

    def __init__(self, x: np.ndarray, q: np.ndarray, own: np.ndarray, k: int) -> None:
        self.x, self.q, self.own = x, q, own
        self.scores, self.rows = np.full((len(q), k), NONE), np.full((len(q), k), len(x))
        largest = np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * x.shape[1]
        self.kind = np.float64 if largest < 2**53 else np.int64  # doubles hold whole products up to 2**53

    def meet(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = (self.q[queries].astype(self.kind) @ self.x[rows].T.astype(self.kind)).astype(np.int64)
        scores[self.own[queries][:, None] == rows] = NONE
        scores = np.concatenate([self.scores[queries], scores], 1)
        places = np.concatenate([self.rows[queries], np.broadcast_to(rows, (len(queries), len(rows)))], 1)
        best = np.lexsort((places, -scores))[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, best, 1)
        self.rows[queries] = np.take_along_axis(places, best, 1)

    def worst(self, queries: np.ndarray) -> float:
        return float(self.scores[queries].min())


def search_pair(best: Best, asked: Node, data: Node) -> None:
    """Search a node of data for a node of queries; nodes that promise more come first."""
    if len(data.points):
        best.meet(asked.all, data.points)
    pairs = []
    groups = asked.children + ([Node(asked.centre, asked.radius, asked.points, asked.points)] if len(asked.points) else [])
    for a in groups:
        for d in data.children:
            reach = (np.linalg.norm(a.centre) + a.radius) * d.radius + np.linalg.norm(d.centre) * a.radius
            pairs.append((float(a.centre @ d.centre + reach), a, d))
    for bound, a, d in sorted(pairs, key=lambda p: -p[0]):
        if bound * (1 + 1e-9) + 1 >= best.worst(a.all):
            search_pair(best, a, d)


def search_trees(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int = HIGHEST) -> tuple:
    """The k rows with the largest inner product for each query; ``ids`` rise and components are whole numbers."""
    own = np.searchsorted(ids, query_ids)
    own = np.where((own < len(ids)) & (ids[np.minimum(own, len(ids) - 1)] == query_ids), own, -1)
    best = Best(x, q, own, k)
    search_pair(best, cover_tree(q, np.arange(len(q))), cover_tree(x, np.arange(len(x))))
    asked, place = np.nonzero(best.scores > NONE)
    return query_ids[asked], ids[best.rows[asked, place]], best.scores[asked, place]


def whole_components(vector: str) -> Column:
    """Components as whole numbers, rounded down after scaling by 256."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = HIGHEST) -> DataFrame:
    """The k largest inner products of each query's whole components, ties to the smaller vec_id.

    Vectors that are null or hold null or non-finite components take no part,
    neither do vectors of another length than the query's.
    """
    whole = [t.filter(finite("embedding")).select("vec_id", whole_components("embedding").alias("embedding"))
             for t in (vectors, queries)]
    return search_shards(*whole, k, "long", lambda s: s.desc(), lambda ids, x, query_ids, q: search_trees(ids, x, query_ids, q, k),
                         SHARD_ROWS)


def build_largest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector."""
    vectors = load(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return largest_products(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
