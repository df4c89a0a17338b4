"""Searching a table of vectors shard by shard.

Vectors are dealt to shards of bounded size by hash.  A task gets one shard and
one block of queries, searches it by the given method and returns its nearest
rows; the best of all shards are the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.session import ship_library

QUERY_ROWS = 32_768


def finite(vector: str, zero: bool = True) -> Column:
    """True for vectors without null or non-finite components, and without ``zero`` not all 0."""
    ok = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return ok if zero else ok & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of an array column, all of one length, in double precision."""
    rows = column.combine_chunks()
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def search_shards(vectors: DataFrame, queries: DataFrame, k: int, score_type: str, best_first: Callable[[Column], Column],
                  search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple], shard_rows: int) -> DataFrame:
    """The k best rows for each query: query_id, rank (from 1), vec_id, score.

    Both tables have ``vec_id`` and ``embedding``; a vec_id names one vector, and
    repeated rows count once.  Only vectors of equal length meet.  ``search(ids, vectors, query_ids, queries)`` gets a shard by rising id
    and returns arrays of query ids, ids and scores without a query's own row.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    vectors, queries = (t.select("vec_id", "embedding").distinct() for t in (vectors, queries))
    shards = -(-vectors.count() // shard_rows) or 1
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64() if score_type == "double" else pa.int64())])

    def task(data: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(data) or not len(asked):
            return kind.empty_table()
        data = data.sort_by("vec_id")
        found = search(data["vec_id"].to_numpy(), matrix(data["embedding"]), asked["vec_id"].to_numpy(), matrix(asked["embedding"]))
        return pa.table([pa.array(x) for x in found], names=kind.names).cast(kind)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select("vec_id", "embedding", F.size("embedding").alias("width"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    keys = ["width", "shard", "block"]
    data = dealt(vectors, "shard", shards, "block", blocks).groupBy(*keys)
    asked = dealt(queries, "block", blocks, "shard", shards).groupBy(*keys)
    found = data.cogroup(asked).applyInArrow(task, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(best_first(F.col("score")), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
