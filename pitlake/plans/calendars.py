"""Snapshot calendars of academic periods.

Features are taken at a period-end cut-off and at weekly cut-offs (every
Monday).  Calendars of adjacent periods overlap, so a cut-off is always
keyed by (periodo, cutoff), never by date alone.

Size bound: a period has at most 38 weekly cut-offs and one period-end
cut-off, and there are three periods a year, so calendars are tiny and are
broadcast wherever they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.functions.periods import (
    parse_period, period_end_cutoff, period_end_date, period_term, period_year,
)
from pitlake.sources.tables import load

# Weekly calendar bounds per term, as (start month, start day, end month,
# end day, end year offset): term 00 runs 1 Jan to 31 Mar, term 01 1 Mar to
# 20 Aug, term 02 1 Jul to 10 Mar of the next year.
WEEKLY_BOUNDS = {0: (1, 1, 3, 31, 0), 1: (3, 1, 8, 20, 0), 2: (7, 1, 3, 10, 1)}

# Teaching dates per term, as (start month, start day, end month, end day):
# 00: 7 Jan to 25 Feb; 01: 10 Mar to 7 Jul; 02: 10 Aug to 7 Dec.
TEACHING_DATES = {0: (1, 7, 2, 25), 1: (3, 10, 7, 7), 2: (8, 10, 12, 7)}

# Target days of the month flagged in the weekly calendar.
FLAG_DAYS = (5, 10, 15, 20, 23, 25, 30)


def periods_of(df: DataFrame, col: str = "periodo") -> DataFrame:
    """Distinct valid periods of a raw table (integer ``YYYYTT``)."""
    return df.select(parse_period(col).alias("periodo")).where("periodo IS NOT NULL").distinct()


def period_end_calendar(periods: DataFrame) -> DataFrame:
    """One row per period: ``period_end`` and the period-end ``cutoff`` (15 days later)."""
    p = F.col("periodo")
    return periods.select(p, period_end_date(p).alias("period_end"), period_end_cutoff(p).alias("cutoff"))


def _by_term(bounds: dict, pick) -> F.Column:
    t = period_term("periodo")
    expr = None
    for term, b in bounds.items():
        expr = (F.when(t == term, pick(b)) if expr is None else expr.when(t == term, pick(b)))
    return expr


def weekly_calendar(periods: DataFrame) -> DataFrame:
    """Every Monday between the term's bounds, both included, with ``week_index``."""
    y = period_year("periodo")
    start = _by_term(WEEKLY_BOUNDS, lambda b: F.make_date(y, F.lit(b[0]), F.lit(b[1])))
    end = _by_term(WEEKLY_BOUNDS, lambda b: F.make_date(y + b[4], F.lit(b[2]), F.lit(b[3])))
    first_monday = F.next_day(F.date_sub(start, 1), "Mon")
    mondays = F.sequence(first_monday, end, F.expr("INTERVAL 7 DAYS"))
    return (periods.select("periodo", F.posexplode(mondays).alias("pos", "cutoff"))
            .select("periodo", "cutoff", (F.col("pos") + 1).cast("int").alias("week_index")))


def day_flags(weekly: DataFrame, days=FLAG_DAYS) -> DataFrame:
    """Per period and calendar month, flag the cut-offs nearest to each target day.

    The target is day ``t`` of the cut-off's month, clamped to the month's
    last day; all cut-offs tied at the smallest distance are flagged.
    """
    c = F.col("cutoff")
    month_w = Window.partitionBy("periodo", F.year(c), F.month(c))
    cols = []
    for t in days:
        target = F.make_date(F.year(c), F.month(c), F.least(F.lit(t), F.dayofmonth(F.last_day(c))))
        dist = F.abs(F.datediff(c, target))
        cols.append(F.when(dist == F.min(dist).over(month_w), 1).otherwise(0).alias(f"flag_{t}"))
    return weekly.select("periodo", "cutoff", *cols)


def week_numbers(weekly: DataFrame) -> DataFrame:
    """Teaching week, ISO week and engagement week of each weekly cut-off.

    ``teaching_week`` is ceil(days since teaching start / 7) inside the
    teaching dates, else 0.  ``engagement_week`` counts cut-offs from the
    first one in teaching week 1 to the period's last cut-off, else 0.
    """
    y = period_year("periodo")
    start = _by_term(TEACHING_DATES, lambda b: F.make_date(y, F.lit(b[0]), F.lit(b[1])))
    end = _by_term(TEACHING_DATES, lambda b: F.make_date(y, F.lit(b[2]), F.lit(b[3])))
    c = F.col("cutoff")
    teaching = F.when((c > start) & (c <= end), F.ceil(F.datediff(c, start) / 7)).otherwise(0).cast("int")
    first_w = Window.partitionBy("periodo")
    with_tw = weekly.withColumn("teaching_week", teaching)
    first_idx = F.min(F.when(F.col("teaching_week") == 1, F.col("week_index"))).over(first_w)
    engagement = F.when(F.col("week_index") >= first_idx, F.col("week_index") - first_idx + 1).otherwise(0)
    return with_tw.select(
        "periodo", "cutoff", "teaching_week",
        F.weekofyear(c).cast("int").alias("iso_week"),
        F.coalesce(engagement, F.lit(0)).cast("int").alias("engagement_week"),
    )


# --- jobs over a lake folder -------------------------------------------------

def enrollment_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods_of(load(spark, base_dir, "enrollments"))


def build_calendar_period_end(spark: SparkSession, base_dir: str) -> DataFrame:
    return period_end_calendar(enrollment_periods(spark, base_dir))


def build_calendar_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_calendar(enrollment_periods(spark, base_dir))


def build_calendar_day_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return day_flags(weekly_calendar(enrollment_periods(spark, base_dir)))


def build_calendar_week_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return week_numbers(weekly_calendar(enrollment_periods(spark, base_dir)))
