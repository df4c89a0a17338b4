"""Trailing-window behaviour features of payers and payees.

All features use the trailing N-day frame of
:mod:`pitlake.operators.trailing`: earlier days from N−1 days back, plus the
same day's events up to and including the current one in (creation_ts, pk)
order.  Rates divide the frame count by N days.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.functions.timeparts import DAY_PARTS
from pitlake.operators.shared_values import shared_value_counts, with_shared_values
from pitlake.operators.trailing import (
    DEFAULT_DAYS, trailing_distinct, trailing_sums, with_key_columns, with_trailing_distinct, with_trailing_sums,
)
from pitlake.plans.transfers.events import ORDINARY_TRANSFER, PLACEHOLDER_PAYEE, prepared_events
from pitlake.sources.parquet_io import stored
from pitlake.sources.tables import load

PAYER = "debtor_id"
PAYEE = "creditor_id"
# Channels with their own share column; anything else is "other".
SHARE_CHANNELS = ("91", "15", "90", "10")
# Hours starting each part of the day (0-5, 6-11, 12-17, 18-23).
DAY_PART_NAMES = [p.replace(" ", "_") for p in DAY_PARTS]
# Habit-ratio attributes, in naming order; pairs are named "a|b".
HABIT_ATTRIBUTES = ("creditor_participant_code", "currency", "channel", "response_code",
                    "debtor_participant_code", "weekday", "hour_band", "creditor_cci")
HABIT_DAYS = 91


def payee_key(col: str = PAYEE) -> F.Column:
    """Payee id with null taken as the placeholder payee."""
    return F.coalesce(F.col(col), F.lit(PLACEHOLDER_PAYEE))


def _daypart_values() -> dict[str, F.Column]:
    part = (F.hour("creation_ts") / 6).cast("int")
    return {p: F.when(part == i, 1).otherwise(0) for i, p in enumerate(DAY_PART_NAMES)}


def _channel_values() -> dict[str, F.Column]:
    ch = F.col("channel")
    vals = {c: F.coalesce((ch == c), F.lit(False)).cast("int") for c in SHARE_CHANNELS}
    return vals | {"other": (~F.coalesce(ch.isin(*SHARE_CHANNELS), F.lit(False))).cast("int")}


def _velocity_columns(days) -> list[F.Column]:
    return [(F.col(f"n_{n}d") / n).alias(f"f{n}d") for n in days]


def _daypart_columns(days) -> list[F.Column]:
    return [(F.col(f"{p}_{n}d") / n).alias(f"f{n}d_{p}") for n in days for p in DAY_PART_NAMES]


def _channel_columns(days) -> list[F.Column]:
    return [(F.col(f"{c}_{n}d") / F.col(f"n_{n}d")).alias(f"prop_{c}_{n}d") for n in days for c in (*SHARE_CHANNELS, "other")]


def _amount_columns(days) -> list[F.Column]:
    return [F.when(F.col(f"amt_{n}d") != 0, F.col("transaction_amount") / F.col(f"amt_{n}d")).alias(f"prop{n}d_amount")
            for n in days]


def payer_velocity(events: DataFrame, days=DEFAULT_DAYS) -> DataFrame:
    """``f{N}d``: the payer's frame events divided by N."""
    return trailing_sums(events, [PAYER], {"n": F.lit(1)}, days).select("pk", *_velocity_columns(days))


def daypart_velocity(events: DataFrame, days=DEFAULT_DAYS) -> DataFrame:
    """``f{N}d_{part}``: frame events in each part of the day, divided by N."""
    return trailing_sums(events, [PAYER], _daypart_values(), days).select("pk", *_daypart_columns(days))


def channel_share(events: DataFrame, days=DEFAULT_DAYS) -> DataFrame:
    """``prop_{channel}_{N}d``: share of the payer's frame events in each channel."""
    return trailing_sums(events, [PAYER], _channel_values() | {"n": F.lit(1)}, days).select("pk", *_channel_columns(days))


def _payer_values() -> dict[str, F.Column]:
    return {"n": F.lit(1), "amt": F.col("transaction_amount")} | _daypart_values() | _channel_values()


def payer_sums(events: DataFrame, days=DEFAULT_DAYS) -> DataFrame:
    """Trailing sums behind :func:`payer_profile_columns`, in one pass."""
    return trailing_sums(events, [PAYER], _payer_values(), days)


def payer_profile_columns(days=DEFAULT_DAYS) -> list[F.Column]:
    """Velocity, day parts, channel shares and amount shares of the payer, from :func:`payer_sums` and the amount."""
    return [*_velocity_columns(days), *_daypart_columns(days), *_channel_columns(days), *_amount_columns(days)]


def pair_velocity(events: DataFrame, days=DEFAULT_DAYS) -> DataFrame:
    """``f{N}d_to_creditor``: the payer's frame events to the same payee, divided by N."""
    ev = events.withColumn("_payee", payee_key())
    t = trailing_sums(ev, [PAYER, "_payee"], {"n": F.lit(1)}, days)
    return t.select("pk", *[(F.col(f"n_{n}d") / n).alias(f"f{n}d_to_creditor") for n in days])


def amount_share(events: DataFrame, days=DEFAULT_DAYS) -> DataFrame:
    """``prop{N}d_amount``: this amount over the payer's frame total (null if 0)."""
    t = trailing_sums(events, [PAYER], {"amt": F.col("transaction_amount")}, days,
                      keep=["transaction_amount"])
    return t.select("pk", *_amount_columns(days))


def payee_fan_in(events: DataFrame, days=DEFAULT_DAYS) -> DataFrame:
    """``unique_debtors_past_{N}d``: exact distinct payers of the payee in the frame."""
    ev = events.withColumn("_payee", payee_key())
    t = trailing_distinct(ev, ["_payee"], PAYER, days, name="unique_debtors_past")
    return t


def with_payee_fan_in(events: DataFrame, days=DEFAULT_DAYS) -> DataFrame:
    """Stored events with the columns of :func:`payee_fan_in`."""
    keyed = events.withColumn("_payee", payee_key())
    return with_key_columns(
        keyed, keyed, "_payee", lambda rows: with_trailing_distinct(rows, PAYER, days, name="unique_debtors_past"),
        lambda busy: payee_fan_in(busy, days)).drop("_payee")


def with_payer_velocity(rows: DataFrame, events: DataFrame, days=DEFAULT_DAYS) -> DataFrame:
    """Rows that have a payer with the columns of :func:`payer_velocity`; ``events`` are the same ones as a stored table."""
    def together(rows: DataFrame) -> DataFrame:
        return with_trailing_sums(rows, {"n": F.lit(1)}, days).withColumns(
            {f"f{n}d": F.col(f"n_{n}d") / n for n in days}).drop(*[f"n_{n}d" for n in days])
    return with_key_columns(rows.where(F.col(PAYER).isNotNull()), events, PAYER, together, lambda busy: payer_velocity(busy, days))


def habit_attribute_sets(attrs=HABIT_ATTRIBUTES) -> list[tuple[str, ...]]:
    """Single attributes, then pairs in list order."""
    return [(a,) for a in attrs] + list(combinations(attrs, 2))


def habit_counts(events: DataFrame, attrs=HABIT_ATTRIBUTES, days: int = HABIT_DAYS, optional=()) -> DataFrame:
    """``pk``, ``in_frame`` and ``shared``: the payer's frame events, and per attribute set those sharing this event's values.

    Ordinary transfers only; rows with a null attribute are dropped from history and
    output, but a null in one of the ``optional`` attributes only gives the sets that have it a 0.
    ``shared`` follows :func:`habit_attribute_sets`.
    """
    derived = _time_attributes()
    ev = events.where(F.col("transaction_type") == ORDINARY_TRANSFER)
    ev = ev.select("pk", PAYER, "creation_ts", *[derived.get(a, F.col(a)).alias(a) for a in attrs])
    return shared_value_counts(ev.where(_has_habits(attrs, optional)), PAYER, habit_attribute_sets(attrs), days)


def _time_attributes() -> dict[str, F.Column]:
    ts = F.col("creation_ts")
    return {"weekday": F.weekday(ts).cast("string"), "hour_band": (F.hour(ts) / 3).cast("int").cast("string")}


def _has_habits(attrs, optional) -> F.Column:
    return F.expr(" AND ".join(f"`{a}` IS NOT NULL" for a in attrs if a not in optional))


def with_payer_behaviour(rows: DataFrame, events: DataFrame, attrs, optional=(), days=DEFAULT_DAYS) -> DataFrame:
    """Ordinary transfers among the rows with the columns of :func:`payer_sums`, :func:`pair_velocity` and :func:`habit_counts`.

    ``rows`` hold all events, as other transfers count in trailing sums; ``events`` are the same ones as a stored table.
    """
    ordinary = F.col("transaction_type") == ORDINARY_TRANSFER

    def together(rows: DataFrame) -> DataFrame:
        rows = with_trailing_sums(rows.withColumn("_payee", payee_key()), {"pair": F.lit(1)}, days, within=["_payee"])
        rows = rows.withColumns({f"f{n}d_to_creditor": F.col(f"pair_{n}d") / n for n in days}).drop("_payee", *[f"pair_{n}d" for n in days])
        rows = with_trailing_sums(rows, _payer_values(), days).where(ordinary).withColumns(_time_attributes())
        return with_shared_values(rows, PAYER, habit_attribute_sets(attrs), HABIT_DAYS, _has_habits(attrs, optional)).drop(*_time_attributes())

    def spread(busy: DataFrame) -> DataFrame:
        return payer_sums(busy, days).join(pair_velocity(busy, days), "pk").join(habit_counts(busy, attrs, optional=optional), "pk", "left")

    found = with_key_columns(rows, events, PAYER, together, spread).where(ordinary)
    # Without a payer there is no behaviour.
    new = [c for c in found.columns if c not in rows.columns]
    return found.withColumns({c: F.when(F.col(PAYER).isNotNull(), F.col(c)) for c in new})


def habit_ratios(events: DataFrame, attrs=HABIT_ATTRIBUTES, days: int = HABIT_DAYS) -> DataFrame:
    """``pk``, ``attributes`` (names joined by ``|``) and ``ratio``, one row per event and set.

    ``events`` are read twice, so pass a stored table.
    """
    labels = F.array(*[F.lit("|".join(s)) for s in habit_attribute_sets(attrs)])
    counts = habit_counts(events, attrs, days)
    return counts.select("pk", "in_frame", F.posexplode("shared").alias("_set", "_n")).select(
        "pk", F.element_at(labels, F.col("_set") + 1).alias("attributes"), (F.col("_n") / F.col("in_frame")).alias("ratio"))


# --- jobs over a lake folder -------------------------------------------------------

def _events(spark, base_dir):
    return prepared_events(load(spark, base_dir, "transfers"))


def build_payer_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    return payer_velocity(_events(spark, base_dir))


def build_daypart_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    return daypart_velocity(_events(spark, base_dir))


def build_channel_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_share(_events(spark, base_dir))


def build_pair_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    return pair_velocity(_events(spark, base_dir))


def build_amount_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return amount_share(_events(spark, base_dir))


def build_payee_fan_in(spark: SparkSession, base_dir: str) -> DataFrame:
    return payee_fan_in(_events(spark, base_dir))


def build_habit_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    used = ["pk", PAYER, "creation_ts", "transaction_type", *[a for a in HABIT_ATTRIBUTES if a not in ("weekday", "hour_band")]]
    return habit_ratios(stored(_events(spark, base_dir).where(F.col("transaction_type") == ORDINARY_TRANSFER).select(*used), "events"))


# --- reference SQL (DuckDB, brute force over frame pairs) --------------------------

def _days_sql(expr_for_n) -> str:
    return ", ".join(expr_for_n(n) for n in DEFAULT_DAYS)


def _sql():
    from pitlake.plans.sql_support import frame_join_sql, frame_sql, latest_events_cte
    head = "WITH " + latest_events_cte() + "\n"
    payer = frame_join_sql("a.debtor_id = b.debtor_id")
    out = {}
    out["payer_velocity"] = head + "SELECT a.pk, " + _days_sql(
        lambda n: f"count(*) FILTER (WHERE {frame_sql(n)}) / {n}.0 AS f{n}d") + f" {payer} GROUP BY a.pk"
    parts = ["early_morning", "morning", "afternoon", "evening"]
    out["daypart_velocity"] = head + "SELECT a.pk, " + ", ".join(
        f"count(*) FILTER (WHERE {frame_sql(n)} AND hour(b.creation_ts) // 6 = {i}) / {n}.0 AS f{n}d_{p}"
        for n in DEFAULT_DAYS for i, p in enumerate(parts)) + f" {payer} GROUP BY a.pk"
    chans = ["91", "15", "90", "10"]
    share_cols = []
    for n in DEFAULT_DAYS:
        for c in chans + ["other"]:
            cond = (f"b.channel = '{c}'" if c != "other" else
                    "NOT coalesce(b.channel IN ('91', '15', '90', '10'), false)")
            share_cols.append(f"count(*) FILTER (WHERE {frame_sql(n)} AND {cond}) / "
                              f"count(*) FILTER (WHERE {frame_sql(n)}) AS prop_{c}_{n}d")
    out["channel_share"] = head + "SELECT a.pk, " + ", ".join(share_cols) + f" {payer} GROUP BY a.pk"
    pair = frame_join_sql("a.debtor_id = b.debtor_id AND coalesce(a.creditor_id, '00000000') = "
                          "coalesce(b.creditor_id, '00000000')")
    out["pair_velocity"] = head + "SELECT a.pk, " + _days_sql(
        lambda n: f"count(*) FILTER (WHERE {frame_sql(n)}) / {n}.0 AS f{n}d_to_creditor") + f" {pair} GROUP BY a.pk"
    out["amount_share"] = head + "SELECT a.pk, " + _days_sql(
        lambda n: f"CASE WHEN sum(b.transaction_amount) FILTER (WHERE {frame_sql(n)}) <> 0 THEN "
                  f"any_value(a.transaction_amount) / sum(b.transaction_amount) FILTER (WHERE {frame_sql(n)}) "
                  f"END AS prop{n}d_amount") + f" {payer} GROUP BY a.pk"
    payee = frame_join_sql("coalesce(a.creditor_id, '00000000') = coalesce(b.creditor_id, '00000000')")
    out["payee_fan_in"] = head + "SELECT a.pk, " + _days_sql(
        lambda n: f"count(DISTINCT b.debtor_id) FILTER (WHERE {frame_sql(n)}) AS unique_debtors_past_{n}d"
    ) + f" {payee} GROUP BY a.pk"
    return out


_REFERENCE = _sql()
PAYER_VELOCITY_SQL = _REFERENCE["payer_velocity"]
DAYPART_VELOCITY_SQL = _REFERENCE["daypart_velocity"]
CHANNEL_SHARE_SQL = _REFERENCE["channel_share"]
PAIR_VELOCITY_SQL = _REFERENCE["pair_velocity"]
AMOUNT_SHARE_SQL = _REFERENCE["amount_share"]
PAYEE_FAN_IN_SQL = _REFERENCE["payee_fan_in"]
