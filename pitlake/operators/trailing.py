"""Trailing day-window aggregates at event granularity.

The trailing N-day frame of an event holds the key's events dated from its
date minus N−1 days to the day before, plus the same day's events up to and
including it in (timestamp, id) order.  No single Spark window frame does
this (a range over days leaks later events of the same day; a range over
seconds starts at the wrong time), so the frame is split in three parts:

* earlier days: per (key, day) totals, then a ``rangeBetween(-(N-1), -1)``
  window over days.  A key's partition holds one row per active day, so
  its size is bounded by the calendar, not by the key's traffic;
* earlier minutes of the same day: per (key, day, minute) totals with a
  running window inside the day (at most 1,440 rows per key and day);
* the event's own minute: a running window partitioned by (key, day,
  minute), the only window over raw events.

Totals are aggregates with map-side combine, so a key holding a third of
all rows is spread over every map task and then over day and minute
partitions; nothing holds a whole key in one task.

Exact distinct counts over the frame (:func:`trailing_distinct`) use no
sets: each (key, item) stay adds +1 the day after an active day and −1 when
the item would drop out of the window, and a running sum over days counts
items seen on earlier days; items first seen today are counted by a
running sum of "new today" flags.

Where every event gets several such columns, :func:`with_key_columns` moves the
events themselves once per key, and all frames are windows over them in place.  Only
keys with more than ``MOST_EVENTS`` events take the way above.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_DAYS = (1, 7, 30, 90)
MOST_EVENTS = 1_000_000
# Day of an event and the group of events that lie together: those with its key.
DAY, GROUP = "_day", "_group"


def windowed_rows(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows that have a frame: a timestamp and every key present.

    Windows and joins then use plain equality on the same key columns, so a
    join reuses the hash partitioning of the window before it instead of
    re-shuffling on null-safe key expressions.
    """
    return df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in [ts, *keys]))


def with_day_and_minute(events: DataFrame, ts: str) -> DataFrame:
    t = F.col(ts)
    return events.withColumn("_day", F.unix_date(F.to_date(t))).withColumn(
        "_min", (F.hour(t) * 60 + F.minute(t)).cast("int"))


def trailing_sums(events: DataFrame, keys: Sequence[str], values: Mapping[str, Column],
                  days: Sequence[int] = DEFAULT_DAYS, ts: str = "creation_ts", pk: str = "pk",
                  keep: Sequence[str] = ()) -> DataFrame:
    """Sum of each value over each event's trailing N-day frame, for N in ``days``.

    Returns one row per event with a timestamp and non-null keys: ``pk``,
    the ``keep`` columns and ``{name}_{N}d`` per value and N.  Null values
    add nothing.
    """
    names = list(values)
    vcols = [f"_v{i}" for i in range(len(names))]
    keys = list(keys)
    base = windowed_rows(events, keys, ts)
    extra = [c for c in keep if c not in keys and c not in (pk, "_day", "_min")]
    ev = with_day_and_minute(
        base.select(pk, ts, *keys, *extra, *[values[n].alias(v) for n, v in zip(names, vcols)]), ts)
    zero = F.lit(0)
    mins = ev.groupBy(*keys, "_day", "_min").agg(*[F.sum(v).alias(v) for v in vcols])
    wm = Window.partitionBy(*keys, "_day").orderBy("_min").rowsBetween(Window.unboundedPreceding, -1)
    prior = mins.select(*keys, "_day", "_min", *[F.coalesce(F.sum(v).over(wm), zero).alias(f"{v}_m") for v in vcols])
    long_days = [n for n in days if n > 1]
    if long_days:
        daily = mins.groupBy(*keys, "_day").agg(*[F.sum(v).alias(v) for v in vcols])
        wd = Window.partitionBy(*keys).orderBy("_day")
        prior_days = daily.select(*keys, "_day", *[
            F.coalesce(F.sum(v).over(wd.rangeBetween(-(n - 1), -1)), zero).alias(f"{v}_d{n}")
            for v in vcols for n in long_days])
        prior = prior.join(prior_days.hint("merge"), keys + ["_day"])
    wr = (Window.partitionBy(*keys, "_day", "_min").orderBy(ts, pk)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run = ev.select(pk, *keys, *extra, "_day", "_min",
                    *[F.coalesce(F.sum(v).over(wr), zero).alias(f"{v}_r") for v in vcols])
    # Both sides grow with the events and are hash-partitioned on these keys
    # already, so a sort-merge join moves neither; a size estimate taken
    # before an explode must not turn it into a broadcast.
    j = run.join(prior.hint("merge"), keys + ["_day", "_min"])
    out = []
    for name, v in zip(names, vcols):
        today = F.col(f"{v}_r") + F.col(f"{v}_m")
        for n in days:
            total = today if n == 1 else today + F.col(f"{v}_d{n}")
            out.append(total.alias(f"{name}_{n}d"))
    return j.select(pk, *keep, *out) if keep else j.select(pk, *out)


def trailing_distinct(events: DataFrame, keys: Sequence[str], item: str,
                      days: Sequence[int] = DEFAULT_DAYS, ts: str = "creation_ts", pk: str = "pk",
                      name: str = "distinct") -> DataFrame:
    """Exact number of distinct non-null ``item`` values in each event's trailing frame.

    Returns ``pk`` and ``{name}_{N}d`` for each N.
    """
    keys = list(keys)
    base = windowed_rows(events, keys, ts)
    ev = with_day_and_minute(base.select(pk, ts, *keys, item), ts)
    firsts = (ev.where(F.col(item).isNotNull()).groupBy(*keys, item, "_day")
              .agg(F.min(F.struct(F.col(ts).alias("t"), F.col(pk).alias("p"))).alias("_first")))
    w = Window.partitionBy(*keys, item).orderBy("_day")
    firsts = firsts.withColumn("_prev", F.lag("_day").over(w)).withColumn("_next", F.lead("_day").over(w))
    long_days = [n for n in days if n > 1]

    # Items seen on earlier days inside the window, per key and day.
    delta_fields = [f"_a{n}" for n in long_days]
    if long_days:
        def delta_row(t: Column, which: int | None) -> Column:
            vals = [F.lit(1 if which is None else (-1 if n == which else 0)).alias(f"_a{n}") for n in long_days]
            return F.struct(t.alias("t"), *vals)
        rows = [delta_row(F.col("_day") + 1, None)]
        for n in long_days:
            end = F.least(F.col("_day") + n, F.coalesce(F.col("_next") + 1, F.col("_day") + n))
            rows.append(delta_row(end, n))
        deltas = firsts.select(*keys, F.explode(F.array(*rows)).alias("_d")).select(*keys, "_d.*")
        event_days = ev.select(*keys, F.col("_day").alias("t")).distinct().select(
            *keys, "t", *[F.lit(0).alias(f) for f in delta_fields])
        per_day = deltas.unionByName(event_days).groupBy(*keys, "t").agg(*[F.sum(f).alias(f) for f in delta_fields])
        wd = Window.partitionBy(*keys).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        earlier = per_day.select(*keys, F.col("t").alias("_day"), *[F.sum(f).over(wd).alias(f) for f in delta_fields])

    # Items first seen today and not seen on earlier days inside the window.
    new_flags = firsts.select(F.col("_first.p").alias(pk), *[
        (F.col("_prev").isNull() | (F.col("_day") - F.col("_prev") >= n)).cast("int").alias(f"_n{n}")
        for n in days])
    ev2 = ev.join(new_flags, pk, "left")
    today = trailing_sums(ev2, keys, {f"_n{n}": F.col(f"_n{n}") for n in days}, days=(1,), ts=ts, pk=pk,
                          keep=list(keys) + ["_day"])
    if long_days:
        today = today.join(earlier.hint("merge"), keys + ["_day"], "left")
    out = []
    for n in days:
        c = F.col(f"_n{n}_1d")
        if n > 1:
            c = c + F.coalesce(F.col(f"_a{n}"), F.lit(0))
        out.append(c.cast("bigint").alias(f"{name}_{n}d"))
    return today.select(pk, *out)


def busy_keys(events: DataFrame, key: str, most_events: int) -> list:
    """Keys with more than ``most_events`` events; at most one per ``most_events`` rows reaches the driver."""
    return [r[0] for r in events.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > most_events).select(key).collect()]


def with_key_columns(rows: DataFrame, events: DataFrame, key: str, together: Callable[[DataFrame], DataFrame],
                     spread: Callable[[DataFrame], DataFrame], ts: str = "creation_ts", pk: str = "pk") -> DataFrame:
    """``rows`` with columns that follow from all events of their key; the rows are moved once.

    ``together`` adds the columns to rows that lie in one task per key, with :func:`with_trailing_sums` and
    the like.  Keys are text.  For keys with more than ``MOST_EVENTS`` events, ``spread`` computes them, with ``pk``, from
    ``events``, a stored table of the same events.  Rows without a key are no group: each has a frame of its own.
    """
    busy = busy_keys(events, key, MOST_EVENTS)
    is_busy = F.coalesce(F.col(key).isin(busy), F.lit(False))
    usual = (rows.where(~is_busy) if busy else rows).withColumns(
        {GROUP: F.coalesce(F.col(key), F.concat(F.lit("\0"), F.col(pk))), DAY: F.unix_date(F.to_date(ts))})
    found = together(usual.repartition(GROUP)).drop(GROUP, DAY)
    if not busy:
        return found
    return found.unionByName(rows.where(is_busy).join(spread(events.where(is_busy)), pk, "left").select(*found.columns))


def _with_counts(rows: DataFrame, terms: Mapping[str, tuple[str, str, int]], ts: str, pk: str, within: Sequence[str] = ()) -> DataFrame:
    """Per name (a, b, N): the sum of ``a`` up to each event less the sum of ``b`` over days at least N before."""
    by_day = Window.partitionBy(GROUP, *within).orderBy(DAY)
    so_far = Window.partitionBy(GROUP, *within).orderBy(DAY, ts, pk).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = {a: f"_begun{a}" for a, _, _ in terms.values()}
    ended = {name: f"_ended_{name}" for name in terms}
    rows = rows.withColumns({c: F.sum(a).over(so_far) for a, c in begun.items()})
    rows = rows.withColumns({ended[name]: F.sum(b).over(by_day.rangeBetween(Window.unboundedPreceding, -n))
                             for name, (_, b, n) in terms.items()})
    zero = F.lit(0)
    return rows.withColumns({name: F.coalesce(begun[a], zero) - F.coalesce(ended[name], zero)
                             for name, (a, _, _) in terms.items()}).drop(*begun.values(), *ended.values())


def with_trailing_sums(rows: DataFrame, values: Mapping[str, Column], days: Sequence[int] = DEFAULT_DAYS,
                       ts: str = "creation_ts", pk: str = "pk", within: Sequence[str] = ()) -> DataFrame:
    """The columns of :func:`trailing_sums`, added in place to rows that :func:`with_key_columns` has moved.

    With ``within``, a frame holds only the events of its key that also agree in these columns.
    Whole numbers are differences of running totals.  Fractions would lose digits that
    way, so each day adds up the days of its frame.
    """
    parts = {name: f"_v{i}" for i, name in enumerate(values)}
    rows = rows.withColumns({v: values[name] for name, v in parts.items()})
    fractions = {n: v for n, v in parts.items() if isinstance(rows.schema[v].dataType, (T.DoubleType, T.FloatType))}
    if fractions:
        by_day = Window.partitionBy(GROUP, *within).orderBy(DAY)
        today = Window.partitionBy(GROUP, *within, DAY).orderBy(ts, pk).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        zero = F.lit(0)
        rows = rows.withColumns({f"{v}_today": F.coalesce(F.sum(v).over(today), zero) for v in fractions.values()})
        rows = rows.withColumns({f"{name}_{n}d": F.coalesce(F.sum(v).over(by_day.rangeBetween(1 - n, -1)), zero) if n > 1 else zero
                                 for name, v in fractions.items() for n in days})
        rows = rows.withColumns({f"{name}_{n}d": F.col(f"{v}_today") + F.col(f"{name}_{n}d") for name, v in fractions.items() for n in days})
        rows = rows.drop(*[f"{v}_today" for v in fractions.values()])
    whole = {f"{name}_{n}d": (v, v, n) for name, v in parts.items() if name not in fractions for n in days}
    return (_with_counts(rows, whole, ts, pk, within) if whole else rows).drop(*parts.values())


def with_trailing_distinct(rows: DataFrame, item: str, days: Sequence[int] = DEFAULT_DAYS,
                           ts: str = "creation_ts", pk: str = "pk", name: str = "distinct") -> DataFrame:
    """The columns of :func:`trailing_distinct`, added in place to rows that :func:`with_key_columns` has moved.

    An item stays in the N-day frame from an event that follows a gap of N days or more
    until N days after the last event before the next such gap.  The items in a frame are the stays begun less those ended.
    """
    own = Window.partitionBy(GROUP, item).orderBy(DAY, ts, pk)
    rows = rows.withColumns({"_since": F.col(DAY) - F.lag(DAY).over(own), "_until": F.lead(DAY).over(own) - F.col(DAY)})
    rows = rows.withColumns({f"_{side}{n}": (F.col(item).isNotNull() & F.coalesce(F.col(side) >= n, F.lit(True))).cast("int")
                             for side in ("_since", "_until") for n in days})
    rows = _with_counts(rows, {f"{name}_{n}d": (f"__since{n}", f"__until{n}", n) for n in days}, ts, pk)
    return rows.drop("_since", "_until", *[f"_{side}{n}" for side in ("_since", "_until") for n in days])
