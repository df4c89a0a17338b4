"""Shapley-value attribution of an isolation forest's path length (Tree SHAP).

The explained output is the forest's mean path length E[h(x)] (a shorter
path means more anomalous).  Missing features are handled as in the
path-dependent Tree SHAP of Lundberg et al. (2020): at a split on an absent
feature both branches are followed, weighted by the share of training rows
(node sizes) that went each way.

For one tree the value of a feature set S is a sum over leaves of

    value(leaf) × Π_{f on the path} (a_f(x) if f ∈ S else b_f)

where a_f(x) is 1 when x meets every split on f along the path and b_f is
the product of the size fractions of those splits.  Each leaf is therefore
a product game, whose Shapley values have a closed form:

    φ_i = value × (a_i − b_i) × Σ_k k!(D−1−k)!/D! · [z^k] Π_{j≠i} (b_j + a_j z)

Features off the path are null players (a = b = 1); they change no Shapley
value, so every leaf is padded with them to the same D slots
(D = min(tree height, number of features)).  Because each a_j is 0 or 1, a
leaf's contributions depend on the row only through the bit pattern of its
a's: each task tabulates [leaf, pattern, slot] once per tree and a batch of
rows is attributed by lookup and one matrix product per tree.

A row outside the range that a split keeps for its feature has path length 1
there, so it meets no leaf below that split.  With a_f also 0 outside the range,
the value of a set is 1 plus the sum above over value(leaf) − 1.

The attributions of a row add up to its mean path length minus the
forest's expected path length (the size-weighted mean leaf value).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.operators.forest import ISOLATED_PATH, IsolationForestModel, average_path_length
from pitlake.session import ship_library


def leaf_paths(model: IsolationForestModel) -> tuple[list[dict], int, float]:
    """Per tree: leaf values, slot features, bounds and absent-feature weights.

    Returns the per-tree arrays, the slot count D and the expected path
    length.  The node tables hold at most trees × (2·sample_size − 1) rows.
    """
    n_features = len(model.features)
    height = int(model.nodes["depth"].max()) if len(model.nodes) else 0
    slots = max(1, min(height, n_features))
    trees = []
    expected = 0.0
    for _, nodes in model.nodes.groupby("tree", sort=True):
        nodes = nodes.set_index("node").sort_index()
        root_size = float(nodes.loc[0, "size"])
        leaves = []
        stack = [(0, {})]
        while stack:
            node, cond = stack.pop()
            row = nodes.loc[node]
            f = int(row["feature"])
            if f < 0:
                value = float(row["depth"]) + float(average_path_length([row["size"]])[0])
                leaves.append((value, float(row["size"]) / root_size if root_size else 0.0, cond))
                continue
            size = float(row["size"])
            thr = float(row["threshold"])
            for child, is_left in ((int(row["left"]), True), (int(row["right"]), False)):
                lo, hi, b = cond.get(f, (float(row["low"]), float(row["high"]), 1.0))
                share = float(nodes.loc[child, "size"]) / size if size else 0.0
                new = dict(cond)
                new[f] = (lo, min(hi, thr), b * share) if is_left else (max(lo, thr), hi, b * share)
                stack.append((child, new))
        n_leaves = len(leaves)
        feat = np.full((n_leaves, slots), -1, dtype=np.int64)
        lo = np.full((n_leaves, slots), -np.inf)
        hi = np.full((n_leaves, slots), np.inf)
        b = np.ones((n_leaves, slots))
        value = np.zeros(n_leaves)
        for i, (v, _, cond) in enumerate(leaves):
            value[i] = v - ISOLATED_PATH
            for s, (f, (l, h, w)) in enumerate(sorted(cond.items())):
                feat[i, s], lo[i, s], hi[i, s], b[i, s] = f, l, h, w
        expected += sum(v * w for v, w, _ in leaves)
        cuts = {int(f): np.unique(np.r_[lo[feat == f], hi[feat == f]]) for f in np.unique(feat) if f >= 0}
        trees.append({"feat": feat, "lo": lo, "hi": hi, "b": b, "value": value, "cuts": cuts})
    n_trees = max(len(trees), 1)
    return trees, slots, expected / n_trees


def shapley_weights(slots: int) -> np.ndarray:
    """k!(D−1−k)!/D! for k = 0 … D−1."""
    return np.array([math.factorial(k) * math.factorial(slots - 1 - k) / math.factorial(slots)
                     for k in range(slots)])


def contribution_table(tree: dict, slots: int) -> np.ndarray:
    """[leaf, pattern, slot] Shapley contributions of one tree's leaves."""
    b = tree["b"]
    n_leaves = b.shape[0]
    patterns = np.arange(1 << slots)
    bits = ((patterns[:, None] >> np.arange(slots)[None, :]) & 1).astype(float)
    # Full product Π_j (b_j + a_j z), coefficients by degree.
    poly = np.zeros((n_leaves, len(patterns), slots + 1))
    poly[..., 0] = 1.0
    for j in range(slots):
        bj = b[:, j][:, None, None]
        aj = bits[:, j][None, :, None]
        shifted = np.concatenate([np.zeros_like(poly[..., :1]), poly[..., :-1]], axis=-1)
        poly = poly * bj + shifted * aj
    w = shapley_weights(slots)
    table = np.zeros((n_leaves, len(patterns), slots))
    for i in range(slots):
        bi = b[:, i][:, None]
        ai = bits[:, i][None, :]
        # Divide out (b_i + a_i z): by b_i when a_i = 0, else by (b_i + z) from the top degree down.
        q_one = np.zeros((n_leaves, len(patterns), slots))
        q_one[..., slots - 1] = poly[..., slots]
        for k in range(slots - 1, 0, -1):
            q_one[..., k - 1] = poly[..., k] - bi * q_one[..., k]
        with np.errstate(divide="ignore", invalid="ignore"):
            q_zero = np.where(bi[..., None] > 0, poly[..., :slots] / bi[..., None], 0.0)
        q = np.where(ai[..., None] == 1, q_one, q_zero)
        table[..., i] = tree["value"][:, None] * (ai - bi) * (q @ w)
    return table


def tree_cells(x: np.ndarray, tree: dict) -> tuple[np.ndarray, np.ndarray]:
    """One row of each cell of a tree that holds rows, and the place of every row's cell among them.

    The bounds of a tree's leaves part each feature into ranges.  Rows in the same ranges
    meet the same splits, so they have the same attributions.
    """
    cell, size = np.zeros(len(x), dtype=np.int64), 1
    for f, cuts in tree["cuts"].items():
        if size * (len(cuts) + 1) >= 1 << 62:
            cell = np.unique(cell, return_inverse=True)[1].astype(np.int64)
            size = len(x)
        cell = cell * (len(cuts) + 1) + np.searchsorted(cuts, x[:, f], side="right")
        size *= len(cuts) + 1
    return np.unique(cell, return_index=True, return_inverse=True)[1:]


def attribute_rows(x: np.ndarray, trees: list[dict], slots: int, n_features: int) -> np.ndarray:
    """Per row and feature: Shapley value of the mean path length (rows × features)."""
    n = len(x)
    phi = np.zeros((n, n_features))
    if n == 0:
        return phi
    shifts = (1 << np.arange(slots))[None, None, :]
    every_row = x
    for tree in trees:
        feat = tree["feat"]
        some, place = tree_cells(every_row, tree)
        x, n = every_row[some], len(some)
        n_leaves = feat.shape[0]
        pad = feat < 0
        xs = x[:, np.where(pad, 0, feat)]
        bits = ((xs >= tree["lo"][None]) & (xs < tree["hi"][None])) | pad[None]
        if slots <= 8:
            pattern = np.packbits(bits, axis=2, bitorder="little")[..., 0].astype(np.int64)
        else:
            pattern = (bits.astype(np.int64) * shifts).sum(axis=2)
        flat_index = pattern + (np.arange(n_leaves) * (1 << slots))[None, :]
        contrib = np.take(tree["table"].reshape(-1, slots), flat_index.reshape(-1), axis=0)
        to_feature = np.zeros((n_leaves * slots, n_features))
        flat = feat.reshape(-1)
        valid = np.flatnonzero(flat >= 0)
        to_feature[valid, flat[valid]] = 1.0
        phi += (contrib.reshape(n, -1) @ to_feature)[place]
    return phi / len(trees)


def _attributor(features: list[str], paths_bc, slots: int, expected: float, keep: list[str]):
    def run(batches):
        trees = [dict(t, table=contribution_table(t, slots)) for t in paths_bc.value]
        for pdf in batches:
            x = np.nan_to_num(pdf[features].to_numpy(dtype=float), nan=0.0)
            phi = attribute_rows(x, trees, slots, len(features))
            out = pdf[keep].copy()
            out["expected_path_length"] = expected
            for j, f in enumerate(features):
                out[f"shap_{f}"] = phi[:, j]
            yield out
    return run


def forest_attribution(spark: SparkSession, model: IsolationForestModel, df: DataFrame,
                       keep: list[str]) -> DataFrame:
    """``keep`` columns, the expected path length and ``shap_{feature}`` per model feature.

    Only the trees' leaf paths are broadcast (bounded by trees × leaves ×
    slots); rows are attributed where they lie, in Arrow batches.
    """
    ship_library(spark)
    trees, slots, expected = leaf_paths(model)
    paths_bc = spark.sparkContext.broadcast(trees)
    data = df.select(*[F.col(c) for c in keep],
                     *[F.col(f).cast("double").alias(f) for f in model.features if f not in keep])
    keep_schema = data.select(*keep).schema.simpleString()[len("struct<"):-1]
    shap_schema = ", ".join(f"shap_{f} double" for f in model.features)
    out_schema = ", ".join(p for p in (keep_schema, "expected_path_length double", shap_schema) if p)
    return data.mapInPandas(_attributor(model.features, paths_bc, slots, expected, keep), out_schema)


def attribution_long(wide: DataFrame, features: list[str], id_col: str = "pk") -> DataFrame:
    """One row per (row id, feature) with its Shapley value."""
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f"shap_{f}").alias("shap_value")) for f in features]
    return wide.select(id_col, F.explode(F.array(*entries)).alias("_e")).select(id_col, "_e.*")


def feature_ranking(long: DataFrame) -> DataFrame:
    """Features by mean absolute Shapley value (rank 1 is the most influential).

    One row per model feature: the window runs over that small aggregate,
    never over the attributed rows.
    """
    agg = long.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    return agg.withColumn("importance_rank",
                          F.row_number().over(Window.orderBy(F.desc("mean_abs_shap"), "feature")))
