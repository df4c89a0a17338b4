"""Compaction of parts whose columns changed over time, made up for this test."""

from decimal import Decimal

from pyspark.sql import functions as F

from pitlake.sources.parquet_io import compact_dataset


def test_types_are_widened_without_loss(spark, tmp_path):
    parts = ["SELECT 1 AS n, CAST(1.25 AS DECIMAL(5,2)) AS m, 'a' AS t, date'2024-01-01' AS d",
             "SELECT 5000000000 AS n, 7 AS m, 2 AS t, date'2024-01-02' AS d",
             "SELECT CAST(0.125 AS DECIMAL(6,3)) AS n, 0.1234BD AS m, 'c' AS t, 9 AS extra"]
    paths = [str(tmp_path / str(k)) for k in range(len(parts))]
    for sql, path in zip(parts, paths):
        spark.sql(sql).write.parquet(path)
    out = spark.read.parquet(compact_dataset(spark, paths, str(tmp_path / "out"), "all"))
    assert dict(out.dtypes) == {"n": "decimal(23,3)", "m": "decimal(14,4)", "t": "string", "d": "date", "extra": "int"}
    assert sorted((r.n, r.m, r.t, r.extra) for r in out.collect()) == [
        (Decimal("0.125"), Decimal("0.1234"), "c", 9), (1, Decimal("1.25"), "a", None), (5000000000, 7, "2", None)]
    small = compact_dataset(spark, paths, str(tmp_path / "out"), "split", file_bytes=1000)
    assert spark.read.parquet(small).select(F.col("_metadata.file_path")).distinct().count() > 1
