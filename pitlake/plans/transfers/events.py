"""Transfer events: latest versions, event time, code decoding and simple encodings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.functions.text import trim_text
from pitlake.functions.timeparts import (
    cyclic_columns, day_part, event_timestamp, hour_band, valid_time_text, weekday_monday0,
)
from pitlake.operators.contract import flag_any_equal
from pitlake.operators.dedupe import latest_by
from pitlake.operators.lookup import broadcast_if_small
from pitlake.sources.parquet_io import stored
from pitlake.sources.tables import load

ORDINARY_TRANSFER = "320"
OWN_ACCOUNT = "M"
PLACEHOLDER_PAYEE = "00000000"
INVALID = "invalid"

# Code lists used to decode each transfer field, and the output column name.
DECODED_FIELDS = [
    ("debtor_participant_code", "participants", "debtor_bank"),
    ("creditor_participant_code", "participants", "creditor_bank"),
    ("transaction_type", "transaction_type", "transaction_type"),
    ("currency", "currency", "currency"),
    ("channel", "channel", "channel"),
    ("response_code", "response_code", "response"),
    ("reason_code", "reason_code", "reason"),
]

# Fixed one-hot vocabulary of raw codes per field.
ONE_HOT_VOCABULARY = {
    "channel": ("91", "15", "90", "10"),
    "currency": ("604", "840"),
    "transaction_type": ("320", "321", "330"),
}


def latest_versions(transfers: DataFrame) -> DataFrame:
    """One row per ``pk``: the version with the greatest ``last_modified``.

    Exact repeats are interchangeable.  Resolved with an aggregate, so
    repeats collapse map-side before the shuffle.
    """
    return latest_by(transfers, ["pk"], "last_modified")


def with_event_time(df: DataFrame) -> DataFrame:
    """Adds ``creation_ts`` from ``creation_date`` and the ``HHmmss`` / ``HH:mm:ss`` time."""
    return df.withColumn("creation_ts", event_timestamp("creation_date", "creation_time"))


def prepared_events(transfers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest versions with an event time; rows without one are dropped.

    With ``columns``, only those are read and moved.  Versions of a message with the same time of change are copies.
    """
    if columns is not None:
        read = dict.fromkeys(["pk", "last_modified", "creation_date", "creation_time", *columns])
        return prepared_events(transfers.select(*[c for c in read if c != "creation_ts"])).select(*columns)
    return with_event_time(latest_versions(transfers)).where(F.col("creation_ts").isNotNull())


def latest_transfer_versions(transfers: DataFrame) -> DataFrame:
    return with_event_time(latest_versions(transfers)).select(
        "pk", "run_id", "creation_ts", "debtor_id", "creditor_id", "response_code", "last_modified")


# --- code list --------------------------------------------------------------

def code_lookup(code_list: DataFrame) -> DataFrame:
    """Trimmed (list, code, value) entries, one per (list, code)."""
    return (code_list.select(trim_text(F.col("list")).alias("list"), trim_text(F.col("code")).alias("code"),
                             trim_text(F.col("value")).alias("value"))
            .groupBy("list", "code").agg(F.min("value").alias("value")))


def decode_codes(events: DataFrame, code_list: DataFrame, keep=("pk",)) -> DataFrame:
    """Replace codes by labels; unknown, empty or null codes become ``invalid``.

    The reason code is null when it is null or empty.  Each list is a
    size-checked broadcast join, so the event table is never shuffled.
    """
    lookup = code_lookup(code_list)
    out = events
    for src, lst, dst in DECODED_FIELDS:
        part = broadcast_if_small(lookup.where(F.col("list") == lst).select(
            F.col("code").alias(f"_code_{dst}"), F.col("value").alias(f"_label_{dst}")))
        out = out.withColumn(f"_key_{dst}", trim_text(F.col(src))).join(
            part, F.col(f"_key_{dst}") == F.col(f"_code_{dst}"), "left")
    cols = list(keep)
    for src, lst, dst in DECODED_FIELDS:
        key = F.col(f"_key_{dst}")
        label = F.col(f"_label_{dst}")
        if dst == "reason":
            val = F.when(key.isNull() | (key == ""), F.lit(None).cast("string")).otherwise(F.coalesce(label, F.lit(INVALID)))
        else:
            val = F.coalesce(label, F.lit(INVALID))
        cols.append(val.alias(dst))
    return out.select(*cols)


def flag_invalid_rows(decoded: DataFrame) -> DataFrame:
    """1 when any decoded field but the reason is ``invalid``."""
    fields = [dst for _, _, dst in DECODED_FIELDS if dst != "reason"]
    return decoded.select("pk", flag_any_equal(fields, INVALID).alias("invalid_flag"))


# --- encodings ----------------------------------------------------------------

def time_buckets(events: DataFrame) -> DataFrame:
    ts = F.col("creation_ts")
    return events.select("pk", hour_band(ts).alias("hour_band"), day_part(ts).alias("day_part"),
                         weekday_monday0(ts).alias("weekday"))


def cyclic_time(events: DataFrame) -> DataFrame:
    return events.select("pk", *cyclic_columns("creation_ts"))


def one_hot(events: DataFrame, vocabulary=ONE_HOT_VOCABULARY) -> DataFrame:
    """``{field}_{code}`` is 1 when the raw code equals it exactly, else 0."""
    cols = [F.coalesce((F.col(f) == code), F.lit(False)).cast("int").alias(f"{f}_{code}")
            for f, codes in vocabulary.items() for code in codes]
    return events.select("pk", *cols)


# --- watch lists ------------------------------------------------------------------

def listed_ids(watch_list: DataFrame, side: str) -> DataFrame:
    return watch_list.where(F.col("side") == side).select(F.col("person_id").alias("_listed_id")).distinct()


def watchlist_flags(events: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Whether the payer, and the payee, is listed on its side of the watch list."""
    deb = broadcast_if_small(listed_ids(watch_list, "debtor").withColumn("_d", F.lit(1)))
    cre = broadcast_if_small(listed_ids(watch_list, "creditor").withColumn("_c", F.lit(1)))
    j = (events.join(deb, F.col("debtor_id") == deb["_listed_id"], "left").drop("_listed_id")
         .join(cre, F.col("creditor_id") == cre["_listed_id"], "left").drop("_listed_id"))
    return j.select("*", F.coalesce("_d", F.lit(0)).alias("debtor_listed"),
                    F.coalesce("_c", F.lit(0)).alias("creditor_listed")).drop("_d", "_c")


# --- ingestion ------------------------------------------------------------------

VALID_CURRENCIES = ("604", "840")


def ingest_reasons(df: DataFrame) -> DataFrame:
    """Validation reasons per message version, in a fixed order; valid when none apply."""
    checks = [
        ("creation_time", ~valid_time_text("creation_time")),
        ("participant", ~(F.coalesce(F.col("debtor_participant_code").rlike(r"\A[0-9]{4}\z"), F.lit(False))
                          & F.coalesce(F.col("creditor_participant_code").rlike(r"\A[0-9]{4}\z"), F.lit(False)))),
        ("creditor_cci", ~F.coalesce(F.col("creditor_cci").rlike(r"\A[0-9]{20}\z"), F.lit(False))),
        ("amount", F.col("transaction_amount").isNull() | (F.col("transaction_amount") < 0)),
        ("currency", ~F.coalesce(F.col("currency").isin(*VALID_CURRENCIES), F.lit(False))),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def transfer_ingest(transfers: DataFrame) -> DataFrame:
    """One row per message version with its validation result."""
    versions = transfers.dropDuplicates(["pk", "last_modified"])
    return with_event_time(ingest_reasons(versions))


# --- jobs over a lake folder -------------------------------------------------------

def _events(spark, base_dir):
    return prepared_events(load(spark, base_dir, "transfers"))


def build_latest_transfer_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_transfer_versions(load(spark, base_dir, "transfers"))


def build_decode_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_codes(latest_versions(load(spark, base_dir, "transfers")), load(spark, base_dir, "code_list"))


def build_flag_invalid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return flag_invalid_rows(build_decode_codes(spark, base_dir))


def build_time_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_buckets(_events(spark, base_dir))


def build_cyclic_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return cyclic_time(_events(spark, base_dir))


def build_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    return one_hot(latest_versions(load(spark, base_dir, "transfers")))


def build_watchlist_flags(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write flagged transfers as two outputs, ``listed=true`` and ``listed=false``; return the flags of all."""
    flagged = watchlist_flags(latest_versions(load(spark, base_dir, "transfers")), load(spark, base_dir, "watch_list"))
    listed = (F.col("debtor_listed") == 1) | (F.col("creditor_listed") == 1)
    return stored(flagged.withColumn("listed", listed), "watchlist-flags", ["listed"], path).select(
        "pk", "debtor_listed", "creditor_listed")


def build_transfer_ingest(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write message versions by validity and creation date; return the checks of all.

    Folder ``valid=true`` is the typed transfer table, ``valid=false`` the
    quarantine with reasons.  One write makes both, so no version is in neither
    or both.
    """
    checked = transfer_ingest(load(spark, base_dir, "transfers"))
    return stored(checked, "transfer-ingest", ["valid", "creation_date"], path).select(
        "pk", "last_modified", "run_id", "creation_ts", "valid", "reasons")
