"""Whitening of vectors: their largest principal components, each with variance one.

The covariance matrix is never formed.  The eigenpairs come from products of
the matrix with a few columns at a time, each one pass over the vectors on the
executors; only sums with a row per dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.common import written
from pitlake.llm.eigenpairs import largest_eigenpairs
from pitlake.llm.vectors import matrix
from pitlake.session import ship_library
from pitlake.sources.tables import load

COMPONENTS = 8
SCALE = 1024
OFFSET = 100_000
LARGEST = 2.0**40  # scaled components beyond it have no exact whole number in double precision
FLAT = 1e-12  # share of the largest variance below which a component counts as constant


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and ``x``, the components as whole numbers floor(1024 c) + 100000.

    Vectors that are null, empty or hold null or non-finite components are left
    out, and so are components of 2**40 or more and vectors of another length
    than most have (of equally common lengths the greatest counts).
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)) & (F.size("embedding") > 0)
    x = written(vectors.filter(usable).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + OFFSET).alias("x")), "whole-vectors")
    widths = x.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return x.filter(F.size("x") == (widths["width"] if widths else 0))


def summed(vectors: DataFrame, shape: tuple[int, ...], kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part(x)`` over all blocks of rows x, added up on the executors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(matrix(pa.chunked_array([batch["x"]]))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"place": pa.array(np.arange(len(total))), "value": pa.array(total)})

    rows = (vectors.select("x").mapInArrow(sums, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
            .toPandas())
    out = np.zeros(int(np.prod(shape)), np.int64 if kind == "long" else np.float64)
    out[rows["place"]] = rows["value"]
    return out.reshape(shape)


def squared_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[Decimal]:
    """Exact sum over dimensions of (n x - sum)^2 for each row."""
    base = sums // n
    gap, rest = x - base, sums - n * base
    if (n * (float(np.abs(gap).max(initial=0)) + 1)) ** 2 * x.shape[1] < 2**62:
        return [Decimal(int(v)) for v in ((n * gap - rest) ** 2).sum(axis=1)]
    return [Decimal(sum((n * int(g) - int(r)) ** 2 for g, r in zip(row, rest))) for row in gap]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's place along the largest components, scaled to variance one.

    Returns vec_id, component (from 1, by falling variance), n (vectors fitted),
    deviation (exact squared distance from the mean, times n squared), whitened,
    explained (the component's share of the whole variance) and identity_error (how
    far the covariance of all whitened values is from the identity).  Vectors
    that :func:`whole_vectors` leaves out have no rows, repeated rows count as often
    as they occur.  A component along which all vectors agree explains 0 and
    has null for ``whitened``.  ``deviation`` is null from 38 digits on.
    """
    ship_library(vectors.sparkSession)
    x = whole_vectors(vectors)
    shape = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    n, first = x.count(), x.first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], shape)
    size = len(first["x"])
    sums = summed(x, (size,), "long", lambda rows: rows.astype(np.int64).sum(axis=0))
    base, rest = sums // n, (sums % n) / n

    def centred(rows: np.ndarray) -> np.ndarray:
        return (rows - base) - rest

    def product(columns: np.ndarray) -> np.ndarray:
        return summed(x, columns.shape, "double", lambda rows: centred(rows).T @ (centred(rows) @ columns)) / n

    variances, axes = largest_eigenpairs(product, size, components)
    total = float(summed(x, (1,), "double", lambda rows: np.array([(centred(rows) ** 2).sum()]))[0]) / n
    live = variances > FLAT * max(variances.max(), 0)
    scaled = axes[:, live] / np.sqrt(variances[live])
    width = int(live.sum())
    spread = summed(x, (width, width), "double", lambda rows: (centred(rows) @ scaled).T @ (centred(rows) @ scaled)) / n
    error = float(np.abs(spread - np.eye(width)).max(initial=0))
    explained = np.where(live, variances / (total or 1), 0)
    kinds = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.decimal128(38, 0)),
                       ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])
    k = len(variances)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(pa.chunked_array([batch["x"]])) if len(batch) else np.zeros((0, size))
            white = np.full((len(rows), k), np.nan)
            white[:, live] = centred(rows) @ scaled
            away = [d if d < 10**38 else None for d in squared_deviations(rows.astype(np.int64), n, sums)]
            each = np.repeat(np.arange(len(rows)), k)
            yield pa.record_batch([
                batch["vec_id"].cast(pa.int64()).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), n)), pa.array(away, pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(white.ravel(), from_pandas=True), pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(len(each), error))], schema=kinds)

    return x.select("vec_id", "x").mapInArrow(place, shape)


def build_whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All vectors along their 8 largest components; ``deviation`` is null where it passes a long."""
    white = whiten(load(spark, base_dir, "embeddings").select("vec_id", "embedding"))
    return white.withColumn("deviation", F.expr("try_cast(deviation as long)"))
