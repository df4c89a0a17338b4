"""Helpers that several text jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.session import scratch_path, shuffles_freed

# Rows of a lookup table that may be sent to every executor.
BROADCAST_ROWS = 200_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    Cuts the lineage, so later steps read the files instead of repeating the
    work, also after the loss of an executor.  The shuffle files of the work are deleted.
    """
    path = scratch_path(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of the table has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def lookup_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A table made from rows on the driver, marked for broadcast only while it is small."""
    df = spark.createDataFrame(rows, schema)
    return F.broadcast(df) if len(rows) <= BROADCAST_ROWS else df


def hash_bucket(hashed: Column, bits: int = 12) -> Column:
    """The leading bits of a 64-bit hash: buckets in the order of the hash itself."""
    return F.shiftright(hashed, 64 - bits)


def with_prefix_sums(df: DataFrame, group: list[str], bucket: Column, order: list[str], **sums: Column) -> DataFrame:
    """Add, under each name in ``sums``, the sum of its column over the rows before each row of its group.

    ``bucket`` must rise with ``order``.  Bucket totals are summed first, then
    each bucket is summed by itself, so no task holds a whole group.  ``df`` is
    read twice and its group columns must not be null.
    """
    part = df.withColumns({"_bucket": bucket} | {f"_value_{k}": v for k, v in sums.items()})
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = (Window.partitionBy(*group, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))

    def earlier(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    bases = (part.groupBy(*group, "_bucket").agg(*[F.sum(f"_value_{k}").alias(f"_total_{k}") for k in sums])
             .select(*group, "_bucket", *[earlier(f"_total_{k}", before).alias(f"_base_{k}") for k in sums]))
    return part.join(bases, [*group, "_bucket"]).select(
        *df.columns, *[(F.col(f"_base_{k}") + earlier(f"_value_{k}", inside)).alias(k) for k in sums])
