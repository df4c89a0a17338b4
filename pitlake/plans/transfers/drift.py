"""Drift of the anomaly model's inputs: do recent days still look like the transfers before them?

Each input is parted into ten bins that hold equal shares of the earlier transfers.
The population stability index of a day compares its shares with those; a model is
usually trained again when it passes 0.2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.operators.quantiles import cut_points
from pitlake.plans.transfers.events import prepared_events
from pitlake.plans.transfers.models import last_days
from pitlake.plans.transfers.scoring import COMPACT_FEATURES, compact_features, training_rows
from pitlake.sources.parquet_io import stored
from pitlake.sources.tables import load

BINS = 10
SMALLEST_SHARE = 0.0001
RECENT_DAYS = 7


def complete_rows(rows: DataFrame, features: list[str]) -> DataFrame:
    """Rows with a number in every feature."""
    return rows.replace(float("nan"), None, features).dropna(subset=features)


def stability_index(expected: Column, found: Column) -> Column:
    """Population stability index of two arrays of counts over the same bins."""
    def shares(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, b: a + b)
        return F.transform(counts, lambda c: F.greatest(c / total, F.lit(SMALLEST_SHARE)))

    terms = F.zip_with(shares(expected), shares(found), lambda p, q: (q - p) * F.ln(q / p))
    return F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)


def feature_drift(rows: DataFrame, features: list[str], days: int = RECENT_DAYS) -> DataFrame:
    """Stability index of every feature on each of the last days, against all rows of earlier days.

    ``rows`` has creation_date and the features; rows that lack one are left out.  Equal
    values are counted once per day, so later steps depend on the number of different values.
    Without earlier rows there is nothing to compare with, and the result is empty.
    """
    rows = stored(complete_rows(rows, features).select("creation_date", *[F.col(f).cast("double").alias(f) for f in features]), "drift-rows")
    recent = F.when(F.col("creation_date").isin(last_days(rows, days)), F.col("creation_date"))
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features]))
    counts = stored(rows.where("creation_date IS NOT NULL").select(recent.alias("day"), pairs.alias("_p"))
                    .groupBy("day", "_p.feature", "_p.value").agg(F.count("*").alias("n")), "drift-counts")
    cuts = cut_points(counts.where("day IS NULL").drop("day"), "feature", "value", "n", BINS)  # a row per feature
    place = F.size(F.filter("cuts", lambda c: c < F.col("value")))
    binned = counts.join(F.broadcast(cuts), "feature").withColumn("_bin", place).groupBy("day", "feature").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("_bin") == b, F.col("n"))), F.lit(0)) for b in range(BINS)]).alias("bins"),
        F.sum("n").alias("transfers"))
    before = binned.where("day IS NULL").select("feature", F.col("bins").alias("expected"))
    return binned.where("day IS NOT NULL").join(F.broadcast(before), "feature").select(
        "day", "feature", "transfers", stability_index(F.col("expected"), F.col("bins")).alias("psi"))


def build_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of the compact anomaly model's inputs on the last seven days with transfers it could be trained on."""
    columns = ["pk", "creation_date", "creation_ts", "debtor_id", "creditor_id", "transaction_amount", "transaction_type", "same_customer_flag"]
    events = stored(prepared_events(load(spark, base_dir, "transfers"), columns), "events")
    return feature_drift(training_rows(compact_features(events)), COMPACT_FEATURES)
