"""Exact quantiles of counted values, whatever their number.

Values are counted first, then dealt to tasks by range: each task adds up its own
range and starts from the total of the ranges before it.  No task sees all values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.sources.parquet_io import stored


def running_counts(counts: DataFrame, group: str, value: str, n: str) -> DataFrame:
    """Add ``rank``, the group's rows at or below each value, and ``total``, all its rows.

    ``counts`` has one row per group and value.
    """
    ranges = stored(counts.repartitionByRange(group, value).withColumn("_range", F.spark_partition_id()), "value-ranges")
    by_range = Window.partitionBy(group).orderBy("_range")
    before = ranges.groupBy(group, "_range").agg(F.sum(n).alias("_n")).select(
        group, "_range", (F.sum("_n").over(by_range) - F.col("_n")).alias("_before"), F.sum("_n").over(Window.partitionBy(group)).alias("total"))
    within = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (ranges.withColumn("_within", F.sum(n).over(within)).join(before, [group, "_range"])
            .select(*counts.columns, (F.col("_before") + F.col("_within")).alias("rank"), "total"))


def cut_points(counts: DataFrame, group: str, value: str, n: str, bins: int) -> DataFrame:
    """Per group the ``bins`` - 1 values that part its rows into equal shares, in ascending order, as ``cuts``.

    Cut k is the smallest value with at least k / ``bins`` of the rows at or below it; cuts may be equal.
    """
    reached = [F.min(F.when(F.col("rank") * bins >= F.col("total") * k, F.col(value))) for k in range(1, bins)]
    return running_counts(counts, group, value, n).groupBy(group).agg(F.array(*reached).alias("cuts"))
