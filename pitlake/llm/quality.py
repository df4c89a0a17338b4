"""Text quality by regularised quadratic discriminant analysis.

Each document becomes a vector of statistics, transformed so that they are
close to normal.  Each class has a mean and a covariance, shrunk towards the
diagonal and towards a common scale.  The score compares the two log densities,
from Mahalanobis distances by the Cholesky factors kept with the model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.common import free_name, written
from pitlake.session import ship_library
from pitlake.sources.tables import load

FOLDS = 5
THRESHOLD = 0.3
SHRINK = 0.05
FLOOR = 1e-3
SPACES = np.array([9, 10, 11, 12, 13, 32])
DIGITS = np.arange(48, 58)
UPPER = np.arange(65, 91)
LOWER = np.arange(97, 123)
STOPS = np.frombuffer(b".,;:", np.uint8)
QUOTES = np.frombuffer(b"'\"()-", np.uint8)
MARKS = np.setdiff1d(np.arange(33, 127), np.concatenate([DIGITS, UPPER, LOWER, STOPS, QUOTES]))
N_STATS = 13


def text_statistics(text: bytes) -> list[float]:
    """Transformed statistics of a UTF-8 text: shares as log odds, counts as logarithms."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(counts[:128].sum() + counts[192:].sum())
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    n, inner = len(words), max(1, chars - int(counts[SPACES].sum()))
    letters = int(counts[UPPER].sum() + counts[LOWER].sum() + counts[192:].sum())

    def odds(part: int, whole: int) -> float:
        return float(np.log((part + 0.5) / (whole - part + 0.5)) if whole >= part else np.log(part + 0.5))

    lengths = np.fromiter(map(len, words), np.float64, n)
    return [
        float(np.log1p(n)),
        odds(int(counts[MARKS].sum()), inner),
        odds(int(counts[UPPER].sum()), max(1, letters)),
        odds(int(counts[DIGITS].sum()), inner),
        odds(int(counts[STOPS].sum()), inner),
        odds(int(counts[QUOTES].sum()), inner),
        odds(letters, inner),
        float(np.log1p(lengths.mean() if n else 0)),
        float(np.log1p(lengths.std() if n else 0)),
        odds(len(set(words)), n),
        odds(len(set(lines)), len(lines)),
        float(np.log1p(n / max(1, len(lines)))),
        float(np.log1p(lengths.max() if n else 0)),
    ]


def statistics_column(text: Column) -> Column:
    """Array of statistics of a text column; null texts count as empty."""

    @F.arrow_udf("array<double>")
    def stats(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))

    return stats(text)


@dataclass(frozen=True)
class QualityModel:
    """Class priors, means, inverse Cholesky factors and log determinants; class 1 is good text."""

    log_prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        log = np.stack([self.log_prior[k] - self.log_det[k] - 0.5 * (((x - self.mean[k]) @ self.whiten[k].T) ** 2).sum(axis=1)
                        for k in (0, 1)])
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def fit_quality(rows: DataFrame) -> QualityModel:
    """Fit on rows with ``stats`` and a ``quality`` of 0 or 1.

    Moments are summed on the executors; the driver gets one row for each class
    and pair of statistics.  A class without rows, or rows without a label,
    leave the prior undecided and the model neutral.
    """
    one = F.array_append("stats", F.lit(1.0))
    pairs = rows.select("quality", one.alias("x")).select("quality", *[
        (F.col("x")[i] * F.col("x")[j]).alias(f"m{i}_{j}") for i in range(N_STATS + 1) for j in range(i, N_STATS + 1)])
    sums = {r["quality"]: r for r in pairs.groupBy("quality").agg(*[F.sum(c).alias(c) for c in pairs.columns[1:]]).collect()}
    means, covariances, n = np.zeros((2, N_STATS)), np.stack([np.eye(N_STATS)] * 2), np.zeros(2)
    for k in (0, 1):
        if k in sums:
            m = np.array([[sums[k][f"m{min(i, j)}_{max(i, j)}"] for j in range(N_STATS + 1)] for i in range(N_STATS + 1)])
            n[k] = m[-1, -1]
            means[k] = m[-1, :-1] / n[k]
            covariances[k] = m[:-1, :-1] / n[k] - np.outer(means[k], means[k])
    if not n.all():
        means, covariances, n = np.zeros((2, N_STATS)), np.stack([np.eye(N_STATS)] * 2), np.ones(2)
    whiten, log_det = [], []
    for c in covariances:
        scale = np.trace(c) / N_STATS
        c = (1 - SHRINK) * c + SHRINK * (0.5 * np.diag(np.diag(c)) + 0.5 * scale * np.eye(N_STATS)) + FLOOR * np.eye(N_STATS)
        factor = np.linalg.cholesky(c)
        whiten.append(np.linalg.inv(factor))
        log_det.append(np.log(np.diag(factor)).sum())
    return QualityModel(np.log(n / n.sum()), means, np.stack(whiten), np.array(log_det))


def score_column(model: QualityModel, stats: Column) -> Column:
    """Probability that a document with these statistics is good."""

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATS)), pa.float64())

    return score(stats)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by the checksum of its id, never teaches the model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def learned_model(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """The model of all labelled rows outside the held-out fold."""
    taught = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    return fit_quality(stats.filter(~held_out()).join(taught, "doc_id"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out and score of every row of ``docs``.

    The model learns from all labelled rows outside the held-out fold.  Null
    texts are scored as empty ones; labels other than 0 and 1 are ignored.  A row
    without an id has a score and null for ``held_out``.
    """
    ship_library(docs.sparkSession)
    stats = written(docs.select("doc_id", statistics_column(F.col("text")).alias("stats")), "text-statistics")
    model = learned_model(stats, labels)
    return stats.select("doc_id", held_out().alias("held_out"), score_column(model, F.col("stats")).alias("score"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``; each row is judged by its own text.

    Equal texts have equal scores, so poor texts are told by a 128-bit hash and no
    table of texts is written on the way.
    """
    ship_library(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    hashes = [F.xxhash64(F.lit(seed), text) for seed in (1, 2)]
    stats = written(docs.select("doc_id", *[h.alias(f"hash{i}") for i, h in enumerate(hashes)], statistics_column(F.col("text")).alias("stats")),
                    "text-statistics")
    good = (stats.filter(score_column(learned_model(stats, labels), F.col("stats")) >= threshold)
            .select(F.struct("hash0", "hash1").alias("good")).distinct())
    key = free_name(docs, "key")
    rows = docs.withColumn(key, F.struct(*[h.alias(f"hash{i}") for i, h in enumerate(hashes)]))
    return rows.join(good.withColumnRenamed("good", key), key, "left_semi").select(*docs.columns)


def build_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    scored = score_documents(load(spark, base_dir, "documents"), load(spark, base_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
