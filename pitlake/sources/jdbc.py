"""Relational sources and sinks over JDBC (connection details come from the caller)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 8) -> DataFrame:
    """Load a table in parallel: with a numeric partition column, one range per partition."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()


def prediction_rows(predictions: DataFrame, model_version: str) -> DataFrame:
    """Add the model version and fill a null person type with ``-``."""
    out = predictions.withColumn("model_version", F.lit(model_version))
    if "debtor_type_person" in out.columns:
        out = out.withColumn("debtor_type_person", F.coalesce("debtor_type_person", F.lit("-")))
    return out


def append_predictions(predictions: DataFrame, model_version: str, url: str, table: str,
                       trial_table: str | None = None, trial: bool = False,
                       properties: Mapping[str, str] | None = None) -> None:
    """Append predictions to the main table, or to the trial table when ``trial``."""
    rows = prediction_rows(predictions, model_version)
    rows.write.jdbc(url, trial_table if trial and trial_table else table, mode="append",
                    properties=dict(properties or {}))
