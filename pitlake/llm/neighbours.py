"""Approximate nearest neighbours by a robust-pruned directed graph.

In each shard, greedy searches from a central vector and a few others propose neighbours for
every vector.  Pruning keeps the closest one and drops those that it is much
closer to, so the edges left point in different directions.  Queries follow
the edges with a beam of the closest vectors seen.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.vectors import finite, search_shards
from pitlake.sources.tables import load

NEAREST = 10
QUERY_EVERY = 100
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 96
SHARD_ROWS = 16_384
RELAX = (1.0, 1.2)
STEP = 1024
EXPAND = 4


def _gaps(x: np.ndarray, norms: np.ndarray, q: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distance of each query to its listed rows, without the query's own norm."""
    return norms[ids] - 2 * np.matmul(x[ids], q[:, :, None])[:, :, 0]


def entries(x: np.ndarray, beam: int) -> np.ndarray:
    """Where searches begin: at the most central row and at others spread over the shard, as many as the beam holds."""
    centre = int(((x - x.mean(axis=0)) ** 2).sum(axis=1).argmin())
    spread = np.linspace(0, len(x) - 1, min(beam, len(x))).astype(np.int64)
    return np.append(centre, spread[spread != centre])[: min(beam, len(x))]


def beam_search(x: np.ndarray, edges: np.ndarray, q: np.ndarray, beam: int) -> np.ndarray:
    """Rows in the final beam of each query, -1 for none; all queries advance together."""
    n, norms = len(x), np.einsum("ij,ij->i", x, x)
    beam = min(beam, n)
    expand, start = min(EXPAND, beam), entries(x, beam)
    out = np.empty((len(q), beam), np.int64)
    for at in range(0, len(q), STEP):
        some = q[at : at + STEP]
        rows = np.arange(len(some))[:, None]
        seen = np.zeros((len(some), n), bool)
        slot = np.zeros((len(some), n), np.int16)
        ids, gap = np.full((len(some), beam), -1), np.full((len(some), beam), np.inf, x.dtype)
        todo = np.zeros((len(some), beam), bool)
        begun = len(start)
        ids[:, :begun], todo[:, :begun], seen[:, start] = start, True, True
        gap[:, :begun] = _gaps(x, norms, some, ids[:, :begun])
        while todo.any():
            pick = np.argpartition(np.where(todo, gap, np.inf), expand - 1, axis=1)[:, :expand]
            go = todo[rows, pick]
            todo[rows, pick] = False
            new = np.where(go[:, :, None], edges[ids[rows, pick]], -1).reshape(len(some), -1)
            order = np.arange(new.shape[1], dtype=np.int16)[None]
            slot[rows, new] = order
            fresh = (new >= 0) & ~seen[rows, new] & (slot[rows, new] == order)
            seen[np.broadcast_to(rows, new.shape)[fresh], new[fresh]] = True
            far = np.where(fresh, _gaps(x, norms, some, new), np.inf)
            all_ids, all_gap = np.concatenate([ids, new], 1), np.concatenate([gap, far], 1)
            all_todo = np.concatenate([todo, fresh], 1)
            best = np.argpartition(all_gap, beam - 1, axis=1)[:, :beam]
            ids, gap, todo = all_ids[rows, best], all_gap[rows, best], all_todo[rows, best]
        out[at : at + STEP] = np.where(np.isinf(gap), -1, ids)
    return out


def robust_prune(x: np.ndarray, points: np.ndarray, ids: np.ndarray, relax: float, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each point from its candidates (-1 for none)."""
    out = np.full((len(points), degree), -1)
    for at in range(0, len(points), STEP):
        own, some = points[at : at + STEP], np.sort(ids[at : at + STEP], axis=1)
        rows = np.arange(len(own))
        some[:, 1:][some[:, 1:] == some[:, :-1]] = -1
        near = x[some]
        gap = ((near - x[own][:, None]) ** 2).sum(axis=2)
        open_ = np.where((some >= 0) & (some != own[:, None]), gap, np.inf)
        norms = np.einsum("ijk,ijk->ij", near, near)
        for j in range(degree):
            best = open_.argmin(axis=1)
            live = np.isfinite(open_[rows, best])
            if not live.any():
                break
            out[at : at + STEP][live, j] = some[rows, best][live]
            chosen = near[rows, best]
            apart = norms + norms[rows, best][:, None] - 2 * np.matmul(near, chosen[:, :, None])[:, :, 0]
            open_[relax**2 * apart <= gap] = np.inf
            open_[rows, best] = np.inf
    return out


def build_graph(x: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> np.ndarray:
    """Up to ``degree`` edges of every row, -1 for none; ``x`` has no repeated rows."""
    n = len(x)
    points = np.arange(n)
    edges = np.random.default_rng(7).integers(0, n, (n, degree))
    for relax in RELAX:
        seen = beam_search(x, edges, x, beam)
        edges = robust_prune(x, points, np.concatenate([seen, edges], 1), relax, degree)
        # Each edge is also offered in the other direction, then the lists are pruned again.
        a, b = np.repeat(points, degree), edges.ravel()
        a, b = a[b >= 0], b[b >= 0]
        order = np.argsort(b, kind="stable")
        a, b = a[order], b[order]
        place = np.arange(len(b)) - np.searchsorted(b, b)
        back = np.full((n, 3 * degree), -1)
        back[b[place < 3 * degree], place[place < 3 * degree]] = a[place < 3 * degree]
        edges = robust_prune(x, points, np.concatenate([edges, back], 1), relax, degree)
    return edges


def search_graph(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int = NEAREST,
                 beam: int = SEARCH_BEAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest rows found for each query, with exact distances; equal vectors share one place in the graph."""
    distinct, place = np.unique(x, axis=0, return_inverse=True)
    members = np.argsort(place.ravel(), kind="stable")
    begins = np.searchsorted(place.ravel()[members], np.arange(len(distinct) + 1))
    small = distinct.astype(np.float32)
    found = beam_search(small, build_graph(small), q.astype(np.float32), beam)
    out = []
    for own, v, near in zip(query_ids, q, found):
        near = near[near >= 0]
        gap = np.sqrt(((distinct[near] - v) ** 2).sum(axis=1))
        order = np.argsort(gap, kind="stable")
        order = order[gap[order] <= gap[order[min(k, len(order) - 1)]]]  # with all that tie with the last place
        rows = [members[begins[j] : min(begins[j + 1], begins[j] + k + 1)] for j in near[order]]
        gaps, rows = np.repeat(gap[order], [len(r) for r in rows]), np.concatenate(rows)
        best = [i for i in np.lexsort((ids[rows], gaps)) if ids[rows[i]] != own][:k]
        out.append((np.full(len(best), own), ids[rows[best]], gaps[best]))
    return tuple(np.concatenate(c) for c in zip(*out))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The k nearest vectors found for each query by Euclidean distance, ties to the smaller vec_id.

    Vectors that are null, zero or hold null or non-finite components take no
    part, neither do vectors of another length than the query's.
    """
    ok = finite("embedding", zero=False)
    return search_shards(vectors.filter(ok), queries.filter(ok), k, "double", lambda s: s,
                         lambda ids, x, query_ids, q: search_graph(ids, x, query_ids, q, k), SHARD_ROWS)


def build_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    vectors = load(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
