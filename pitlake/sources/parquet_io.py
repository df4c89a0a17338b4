"""Parquet datasets partitioned by period: writes, single-period refresh, compaction."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlake.session import scratch_path, shuffles_freed


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str] = ("periodo",),
                      mode: str = "overwrite") -> None:
    """Write one folder per partition value.

    Rows are clustered by partition value so that each task writes few files;
    a large partition is split over several tasks.
    """
    (df.hint("rebalance", *[F.col(c) for c in partition_cols]).write.mode(mode).partitionBy(*partition_cols).parquet(path))


def stored(df: DataFrame, name: str, partition_cols: Sequence[str] = (), path: str | None = None) -> DataFrame:
    """Write a result as a table and read it back, with the same columns and types.

    Without a path the table gets a new folder below the shared checkpoint root.
    Writing the same rows to a path again leaves the table as it is.  Shuffle files of the
    work are deleted.
    """
    path = path or scratch_path(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        if partition_cols:
            write_partitioned(df, path, partition_cols)
        else:
            df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_partitioned(spark: SparkSession, path: str, periods: Sequence[int] | None = None,
                     partition_col: str = "periodo") -> DataFrame:
    """Read a partitioned dataset; a period list becomes a partition filter."""
    df = spark.read.parquet(path)
    return df.where(F.col(partition_col).isin(*periods)) if periods else df


def refresh_period(df: DataFrame, path: str, period: int | None = None, partition_col: str = "periodo") -> int:
    """Replace one period of a dataset and keep the others; with no period, rebuild all.

    Dynamic partition overwrite rewrites only the partitions present in the
    new rows.  A period that has no rows any more is overwritten with an
    empty table.  Returns the number of rows written.
    """
    spark = df.sparkSession
    if period is None:
        write_partitioned(df, path, [partition_col], "overwrite")
        return spark.read.parquet(path).count()
    part = df.where(F.col(partition_col) == period)
    n = part.count()
    if n == 0:
        part.drop(partition_col).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={period}")
        return 0
    (part.hint("rebalance", F.col(partition_col)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    return n


def _promote(df: DataFrame, target: T.StructType) -> DataFrame:
    cols = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for f in target.fields:
        cols.append(F.col(f.name).cast(f.dataType).alias(f.name) if f.name in types
                    else F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


# Whole-number types and the digits they need as decimals.
WHOLE_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 20}
FILE_BYTES = 256 << 20


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type that holds the values of both; text when nothing else does.

    Whole numbers and decimals stay exact; with a float or double they become double.
    """
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    kinds = {a.simpleString(), b.simpleString()}
    if kinds <= set(WHOLE_DIGITS):
        return max(a, b, key=lambda t: WHOLE_DIGITS[t.simpleString()])
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        if kinds & {"float", "double"}:
            return T.DoubleType()
        exact = [t if isinstance(t, T.DecimalType) else T.DecimalType(WHOLE_DIGITS[t.simpleString()], 0) for t in (a, b)]
        scale = max(t.scale for t in exact)
        digits = max(t.precision - t.scale for t in exact) + scale
        return T.DecimalType(digits, scale) if digits <= 38 else T.StringType()
    if kinds == {"date", "timestamp"}:
        return T.TimestampType()
    return T.StringType()


def folder_bytes(spark: SparkSession, paths: Sequence[str]) -> int:
    """Size of everything below the paths."""
    sizes = []
    for path in paths:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        sizes.append(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength())
    return sum(sizes)


def compact_dataset(spark: SparkSession, paths: Sequence[str], out_root: str, name: str,
                    file_bytes: int = FILE_BYTES, stamp: str | None = None) -> str:
    """Union Parquet inputs with type promotion into a time-stamped snapshot of few files.

    Columns added over time are filled with null, and a column whose type changed gets one
    that holds all its values.  Inputs with the same columns are read together.  The number
    of files follows from the size of the inputs.  Returns the snapshot path.
    """
    alike: dict[str, list[str]] = {}
    merged: dict[str, T.DataType] = {}
    for path in paths:
        schema = spark.read.parquet(path).schema
        alike.setdefault(schema.json(), []).append(path)
        for f in schema.fields:
            merged[f.name] = wider_type(merged[f.name], f.dataType) if f.name in merged else f.dataType
    target = T.StructType([T.StructField(n, t) for n, t in merged.items()])
    out = None
    for same in alike.values():
        part = _promote(spark.read.parquet(*same), target)
        out = part if out is None else out.unionByName(part)
    stamp = stamp or datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    dest = f"{out_root.rstrip('/')}/{name}_{stamp}"
    files = -(-folder_bytes(spark, paths) // file_bytes)
    out.repartition(max(1, files)).write.mode("errorifexists").parquet(dest)
    return dest
