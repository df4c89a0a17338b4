"""Histories of many payers at many times in one pass, and the case files made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.plans.transfers.events import prepared_events, watchlist_flags
from pitlake.sources.parquet_io import stored
from pitlake.sources.tables import load

HISTORY_DAYS = 90


def payer_history(events: DataFrame, requests: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Each request with its payer's events up to ``as_of``, from ``days`` days before its date on.

    ``requests`` has debtor_id, as_of and any columns that events lack.  Dates are cut
    into stretches as long as a history, so a request meets the events of two
    stretches at most, not the payer's whole past; the join key (payer, stretch) also
    splits busy payers.  Requests and events without a payer or time have no history.
    """
    width = days + 1

    def stretch(day):
        return F.floor(F.unix_date(day) / width)

    last = F.to_date("as_of")
    asked = requests.where(F.col("as_of").isNotNull()).withColumn(
        "stretch", F.explode(F.array_distinct(F.array(stretch(F.date_sub(last, days)), stretch(last)))))
    found = asked.join(events.withColumn("stretch", stretch(F.to_date("creation_ts"))), ["debtor_id", "stretch"])
    return found.where((F.col("creation_ts") <= F.col("as_of")) & (F.to_date("creation_ts") >= F.date_sub(last, days))).drop("stretch")


def alert_case_files(events: DataFrame, watch_list: DataFrame) -> DataFrame:
    """For each payer and day with a watch-list alert: the payer's transfers of the 90 days up to its latest alert."""
    flagged = watchlist_flags(events, watch_list)
    alert = F.greatest("debtor_listed", "creditor_listed")
    rows = flagged.select("pk", "debtor_id", "creation_date", "creation_ts", "creditor_id", "transaction_amount", alert.alias("alert"))
    cases = rows.where("alert = 1 AND debtor_id IS NOT NULL").groupBy("debtor_id", F.col("creation_date").alias("case_day")).agg(
        F.max("creation_ts").alias("as_of"))
    return payer_history(rows, cases).select(
        "debtor_id", "case_day", "as_of", "pk", "creation_ts", "creditor_id", "transaction_amount", "alert")


def build_alert_case_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case files of all payers and days with an alert."""
    events = stored(prepared_events(load(spark, base_dir, "transfers")), "events")
    return alert_case_files(events, load(spark, base_dir, "watch_list"))
