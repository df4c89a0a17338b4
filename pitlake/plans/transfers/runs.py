"""Scoring runs: picking the next run, run status, and the history a run needs."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.plans.transfers.events import latest_versions, with_event_time
from pitlake.sources.parquet_io import stored
from pitlake.sources.tables import load

HISTORY_DAYS = 90
RANKING_SHARES = 32
SAMPLE_DAYS = 7
STATUS_PENDING = 0
STATUS_STARTED = 1
STATUS_DONE = 2
STATUS_EMPTY = -1


def pending_runs(runs: DataFrame) -> DataFrame:
    s = F.col("run_process_status")
    return runs.where(s.isNull() | (s == STATUS_PENDING))


def next_pending_run(runs: DataFrame) -> DataFrame:
    """Every pending run starting at the earliest start among pending runs."""
    p = pending_runs(runs)
    first = p.agg(F.min("run_start_datetime").alias("_first"))  # one row
    return (p.join(F.broadcast(first), F.col("run_start_datetime") == F.col("_first"))
            .select("run_id", "run_start_datetime", "run_end_datetime"))


def run_event_counts(transfers: DataFrame) -> DataFrame:
    """Distinct messages per run id (late rows count in the run holding them)."""
    return (transfers.select("run_id", "pk").distinct()
            .groupBy("run_id").agg(F.count(F.lit(1)).alias("events")))


def run_status(runs: DataFrame, transfers: DataFrame) -> DataFrame:
    """Status of every run once all runs with events are scored: 2 done, −1 empty."""
    counts = run_event_counts(transfers)
    j = runs.select("run_id").join(counts, "run_id", "left")
    events = F.coalesce("events", F.lit(0)).cast("bigint")
    return j.select("run_id", events.alias("events"),
                    F.when(events > 0, STATUS_DONE).otherwise(STATUS_EMPTY).cast("int").alias("status"))


def mark_runs(runs: DataFrame, status: int, path: str) -> None:
    """Add one mark per run to the table of marks."""
    (runs.select("run_id").distinct().select("run_id", F.lit(status).alias("status"), F.current_timestamp().alias("marked_at"))
     .write.mode("append").parquet(path))


def marked_status(marks: DataFrame) -> DataFrame:
    """Latest mark of each run."""
    return marks.groupBy("run_id").agg(F.max_by("status", F.struct("marked_at", "status")).alias("status"))


def score_runs(runs: DataFrame, transfers: DataFrame, score: Callable[[DataFrame], object], path: str) -> DataFrame:
    """Score all runs that have events and mark each run's progress in the table at ``path``.

    Runs without events are marked −1.  The others are marked 1, handed to
    ``score``, which writes its predictions, and then marked 2.  If scoring
    fails, the error is passed on and its runs stay at 1.
    """
    counts = stored(run_status(runs, transfers).select("run_id", "events"), "run-events")
    full = counts.where(F.col("events") > 0)
    mark_runs(counts.where(F.col("events") == 0), STATUS_EMPTY, path)
    mark_runs(full, STATUS_STARTED, path)
    score(full)
    mark_runs(full, STATUS_DONE, path)
    return counts.join(marked_status(runs.sparkSession.read.parquet(path)), "run_id").select("run_id", "events", "status")


def first_pending_run(spark: SparkSession, runs: DataFrame):
    """The run to score next (first by run id among the earliest), as a Row, or None.

    Collecting is bounded: at most one row reaches the driver.  Its bounds
    become literal filters, so the history scan is pruned at the source.
    """
    rows = next_pending_run(runs).join(runs.select("run_id", "run_date"), "run_id").orderBy("run_id").limit(1).collect()
    return rows[0] if rows else None


def near_run(transfers: DataFrame, run) -> DataFrame:
    """Messages that a run or its history can use, in their latest version.

    The filter reaches the scan.  A later version may have another date or run and lie
    outside it, so each message's latest time of change is looked up among all
    rows, of which only two columns are read.
    """
    first = run["run_date"] - datetime.timedelta(days=HISTORY_DAYS)
    near = transfers.where((F.col("creation_date") >= F.lit(first)) & (F.col("creation_date") <= F.lit(run["run_end_datetime"].date()))
                           | (F.col("run_id") == run["run_id"]))
    newest = transfers.groupBy("pk").agg(F.max("last_modified").alias("last_modified"))
    return latest_versions(near).join(newest, ["pk", "last_modified"], "left_semi").select(*transfers.columns)


def run_history(events: DataFrame, run) -> DataFrame:
    """The run's events plus its payers' other events of the preceding 90 days."""
    start: datetime.date = run["run_date"] - datetime.timedelta(days=HISTORY_DAYS)
    end = run["run_end_datetime"]
    in_run = events.where(F.col("run_id") == run["run_id"])
    payers = in_run.select("debtor_id").distinct()
    window = events.where((F.col("creation_date") >= F.lit(start)) & (F.col("creation_ts") <= F.lit(end)))
    hist = window.join(payers, "debtor_id", "left_semi")
    both = in_run.unionByName(hist).dropDuplicates(["pk"])
    return both.select("pk", "debtor_id", "creation_ts", (F.col("run_id") == run["run_id"]).alias("in_run"))


def top_payees(transfers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` payee ids receiving the most distinct messages; ties by id."""
    counts = (transfers.where(F.col("creditor_id").isNotNull()).select("creditor_id", "pk").distinct()
              .groupBy("creditor_id").agg(F.count(F.lit(1)).alias("transfers")))
    top = counts.orderBy(F.col("transfers").desc(), F.col("creditor_id").asc()).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("transfers").desc(), F.col("creditor_id").asc())
    # At most k rows reach this single-partition window.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "creditor_id",
                      F.col("transfers").cast("bigint").alias("transfers"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Null share and exact distinct non-null count per column; constant when ≤ 1 value.

    Columns are unpivoted to (column, value) pairs and counted with two
    aggregations, so distinct counts run as partial hash aggregates rather
    than one expansion per column.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in df.columns]))
    long = df.select(pairs.alias("_p")).select("_p.column_name", "_p.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    g = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("_nulls"),
        F.count("value").alias("distinct_values"))
    return g.select("column_name", (F.col("_nulls") / F.col("_rows")).cast("double").alias("null_share"),
                    F.col("distinct_values").cast("bigint").alias("distinct_values"),
                    (F.col("distinct_values") <= 1).alias("constant"))


def sample_training_set(events: DataFrame, first_day=None, last_day=None, seed: int = 12494328,
                        payers_per_day: int = 15000, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Up to ``payers_per_day`` random payers per sample day, with their recent events.

    Sample days are the given ones, or else the last 7 days that have transfers.
    Ordinary, not-own-account transfers.  Payers are ranked per day by a
    seeded hash, so the pick is reproducible and independent of partitioning.
    They are ranked within shares of each day first: the final ranking of a day
    gets at most ``RANKING_SHARES × payers_per_day`` payers however many there are.
    """
    from pyspark.sql import Window
    from pitlake.plans.transfers.events import ORDINARY_TRANSFER, OWN_ACCOUNT
    ev = events.where((F.col("transaction_type") == ORDINARY_TRANSFER)
                      & ~F.coalesce(F.col("same_customer_flag") == OWN_ACCOUNT, F.lit(False)))
    active = ev.select(F.col("creation_date").alias("sample_day"), "debtor_id").distinct()
    if first_day is None:
        until = F.lit(True) if last_day is None else F.col("sample_day") <= F.lit(last_day)
        days = [r[0] for r in active.where(until).select("sample_day").distinct().orderBy(F.desc("sample_day")).limit(SAMPLE_DAYS).collect()]
        active = active.where(F.col("sample_day").isin(days))
    else:
        active = active.where(F.col("sample_day").between(F.lit(first_day), F.lit(last_day or datetime.date.max)))
    draw = [F.xxhash64(F.lit(seed), "sample_day", "debtor_id"), F.col("debtor_id")]
    share = F.pmod(F.xxhash64("debtor_id"), F.lit(RANKING_SHARES))
    picked = active
    for group in (["sample_day", share], ["sample_day"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*draw))
        picked = picked.withColumn("_r", rank).where(F.col("_r") <= payers_per_day).drop("_r")
    j = ev.select("pk", "debtor_id", "creation_date").join(picked, "debtor_id")
    j = j.where((F.col("creation_date") <= F.col("sample_day"))
                & (F.col("creation_date") >= F.date_sub(F.col("sample_day"), history_days)))
    return j.select("sample_day", "pk", "debtor_id")


# --- jobs over a lake folder -------------------------------------------------------

def build_next_pending_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return next_pending_run(load(spark, base_dir, "fraud_runs"))


def build_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = load(spark, base_dir, "fraud_runs")
    run = first_pending_run(spark, runs)
    transfers = load(spark, base_dir, "transfers")
    if run is None:
        return with_event_time(transfers).select("pk", "debtor_id", "creation_ts", F.lit(True).alias("in_run")).limit(0)
    return run_history(with_event_time(near_run(transfers, run)), run)


def build_top_payees(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_payees(load(spark, base_dir, "transfers"))


def build_profile_and_prune(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_columns(latest_versions(load(spark, base_dir, "transfers")))


def build_sample_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_training_set(latest_versions(load(spark, base_dir, "transfers")))
