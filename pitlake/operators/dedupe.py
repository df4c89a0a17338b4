"""Keeping one row per key by priority.

Priorities are sort keys resolved with ``min`` of a struct inside a
``groupBy``.  Unlike a ``row_number`` window this is an aggregate, so Spark
combines map-side before the shuffle: a key repeated a million times costs
one row per map task, never a whole group held in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class By:
    """One sort key: column name, direction, and where nulls go."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def _sortable(df: DataFrame, spec: By) -> list[Column]:
    c = F.col(spec.column)
    null_part = c.isNull() if spec.nulls_last else c.isNotNull()
    if not spec.descending:
        return [null_part, c]
    dtype = df.schema[spec.column].dataType
    if isinstance(dtype, T.DateType):
        neg = -F.unix_date(c)
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        neg = -F.unix_micros(c.cast("timestamp"))
    elif isinstance(dtype, T.NumericType):
        neg = -c
    else:
        raise TypeError(f"descending order on {dtype} is not supported for {spec.column}")
    return [null_part, neg]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[By]) -> DataFrame:
    """One row per ``keys``: the first row in ``order``.

    Rows tied on every sort key are resolved by the remaining columns in
    table order, so the choice never depends on input order.
    """
    payload = [c for c in df.columns if c not in keys]
    sort_parts: list[Column] = []
    for spec in order:
        sort_parts += _sortable(df, spec)
    fields = [p.alias(f"_k{i}") for i, p in enumerate(sort_parts)]
    for c in payload:  # full tie-break, nulls last; the winner's values are read from it
        fields += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}")]
    best = F.min(F.struct(*fields)).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in payload]))


def latest_by(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version_col``, ties resolved as in :func:`keep_first`.

    Most keys have one version, so there is little to combine before the shuffle: rows are
    moved once and sorted once.  An aggregate of whole rows would sort them on both sides.
    """
    payload = [c for c in df.columns if c not in keys]
    order = [*_sortable(df, By(version_col, descending=True)), *[F.col(c).asc_nulls_last() for c in payload]]
    # A running count, as Spark sorts rows before the shuffle too for a row_number that is 1.
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_place", F.count("*").over(so_far)).where(F.col("_place") == 1).select(*keys, *payload)
