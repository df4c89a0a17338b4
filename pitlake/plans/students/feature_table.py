"""Features of several sources side by side, one row for every enrolled student.

Every source is reduced to one row per student and period first.  The joins share
one key, so each result is shuffled once, and they start from all enrolled students:
a source without a row leaves nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.functions.periods import is_summer
from pitlake.operators.lookup import bounded_broadcast
from pitlake.plans.calendars import enrollment_periods, period_end_calendar, periods_of, weekly_calendar
from pitlake.plans.students import attendance, billing, cleaning, courses, enrollment
from pitlake.sources.parquet_io import refresh_period, stored
from pitlake.sources.tables import load

KEY = ["periodo", "cod_alumno"]
WINDOW_SIZES = (2, 3, 4)
CUMULATIVE_LEVELS = (1, 3, 6)
DELAY_INSTALLMENTS = (1, 10)


def published(features: DataFrame, name: str, path: str | None, period: int | None) -> DataFrame:
    """Write features by period; with a path and a period, replace that period and keep the others."""
    if path and period is not None:
        refresh_period(features, path, period)
        return features.sparkSession.read.schema(features.schema).parquet(path).select(*features.columns)
    return stored(features, name, ["periodo"], path)


# --- withdrawals -------------------------------------------------------------------

def term_withdrawal_windows(features: DataFrame) -> DataFrame:
    """Withdrawals over the student's previous 2, 3 and 4 enrollments: sums, and how often the running count was high.

    ``features`` has withdrew and cum_withdrawals of every enrollment.  Summers count inside the frames but have no row.
    """
    each = Window.partitionBy("cod_alumno").orderBy("periodo")
    values = {f"sum_{c}": F.col(c) for c in ("withdrew", "cum_withdrawals")}
    values |= {f"count_cum_ge_{t}": (F.col("cum_withdrawals") >= t).cast("int") for t in CUMULATIVE_LEVELS}
    columns = [F.coalesce(F.sum(value).over(each.rowsBetween(-n, -1)), F.lit(0)).cast("bigint").alias(f"{name}_{n}p_ant")
               for name, value in values.items() for n in WINDOW_SIZES]
    return features.select(*KEY, *columns).where(~is_summer("periodo"))


def weekly_term_withdrawals(requests: DataFrame, spine: DataFrame, weekly: DataFrame) -> DataFrame:
    """Whether and how often students with a withdrawal have left a term by each weekly cut-off.

    Full withdrawals count from their latest date on, one per student and period.
    """
    left = (requests.where((F.col("cod_tipo_retciclo") == enrollment.WITHDRAWAL_TYPE) & F.col("fec_retciclo").isNotNull())
            .groupBy(*KEY).agg(F.max("fec_retciclo").alias("since")))
    return courses.known_by_cutoff(left, spine, weekly).groupBy(*KEY, "cutoff").agg(
        F.max((F.col("of_periodo") == F.col("periodo")).cast("int")).alias("withdrew"),
        F.count("*").cast("int").alias("cum_withdrawals"))


def weekly_withdrawals(spine: DataFrame, enrolled: DataFrame, term_requests: DataFrame, course_requests: DataFrame,
                       weekly: DataFrame) -> DataFrame:
    """Term and course withdrawals of every enrolled student as known at each weekly cut-off."""
    snapshot = [*KEY, "cutoff"]
    rows = spine.select(*KEY).join(bounded_broadcast(weekly.select("periodo", "cutoff")), "periodo")
    term = weekly_term_withdrawals(term_requests, spine, weekly)
    course = courses.weekly_course_withdrawals(enrolled, course_requests, spine, weekly)
    counts = [c for part in (term, course) for c in part.columns if c not in snapshot]
    known = rows.join(term, snapshot, "left").join(course, snapshot, "left").fillna(0, counts)
    return courses.withdrawn_shares(known, enrolled).select(*snapshot, *counts, "course_share", "credit_share")


# --- period-end features -----------------------------------------------------------

def grade_means(assessments: DataFrame, period_ends: DataFrame) -> DataFrame:
    """Mean value of the assessments dated by the period-end cut-off."""
    dated = assessments.join(bounded_broadcast(period_ends.select("periodo", "cutoff")), "periodo").where("fecha_creacion <= cutoff")
    return dated.groupBy(*KEY).agg(F.avg("value").cast("double").alias("mean_grade"))


def payment_measures(documents: DataFrame) -> DataFrame:
    """Arrears, shares of receipts and invoices paid and paid on time, and mean delay of installments 1 to 10.

    One pass over the documents of a period-end snapshot.  A share without such
    documents is 0; arrears without a valid document and a delay without a payment are null.
    """
    valid = ~F.col("state").isin(*billing.INVALID_STATES)
    delay = F.datediff("paid_date", "due")
    paid = F.col("state").isin(*billing.PAID_STATES)
    owed = F.when(valid & (F.col("tuition") == 1), billing.arrears(F.col("due"), F.col("paid_date"), F.col("cutoff")))

    def share(part: Column, kind: str) -> Column:
        of_kind = F.col("first_type") == kind
        return F.coalesce(F.try_divide(F.count_if(of_kind & part), F.count_if(of_kind)), F.lit(0.0)).cast("double")

    shares = [share(part, kind).alias(f"{kind.lower()}_{name}_share")
              for kind in ("BV", "FC") for name, part in (("paid", paid), ("on_time", paid & (delay <= billing.GRACE_DAYS)))]
    return documents.groupBy(*KEY).agg(
        F.when(F.count_if(valid) > 0, F.coalesce(F.sum(owed), F.lit(0))).cast("bigint").alias("tuition_arrears_sum"), *shares,
        F.avg(F.when(F.col("installment").between(*DELAY_INSTALLMENTS), delay)).cast("double").alias("installment_delay_mean"))


def student_feature_table(spine: DataFrame, *sources: DataFrame) -> DataFrame:
    """All columns of the sources for every enrolled student and period; each source has at most one row for them."""
    table = spine.select(*KEY)
    for source in sources:
        table = table.join(source, KEY, "left")
    return table


# --- jobs over a lake folder -------------------------------------------------------

def build_term_withdrawal_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Withdrawals over each student's previous enrollments."""
    spine = cleaning.enrollment_spine(load(spark, base_dir, "enrollments"))
    return term_withdrawal_windows(enrollment.term_withdrawal_features(
        spine, cleaning.clean_term_withdrawals(load(spark, base_dir, "term_withdrawals"))))


def build_weekly_withdrawals(spark: SparkSession, base_dir: str, path: str | None = None, period: int | None = None) -> DataFrame:
    """Write the weekly withdrawals of all students by period, or replace one period."""
    features = weekly_withdrawals(
        cleaning.enrollment_spine(load(spark, base_dir, "enrollments")),
        cleaning.clean_enrolled_courses(load(spark, base_dir, "enrolled_courses")),
        cleaning.typed_term_withdrawals(load(spark, base_dir, "term_withdrawals")),
        cleaning.typed_course_withdrawals(load(spark, base_dir, "course_withdrawals")),
        weekly_calendar(enrollment_periods(spark, base_dir)))
    return published(features, "weekly-withdrawals", path, period)


def build_student_feature_table(spark: SparkSession, base_dir: str, path: str | None = None, period: int | None = None) -> DataFrame:
    """Write the period-end feature table by period, or replace one period."""
    def raw(name: str) -> DataFrame:
        return load(spark, base_dir, name)

    spine = cleaning.enrollment_spine(raw("enrollments"))
    grades = raw("assessments")
    sessions = raw("class_sessions")
    session_ends = period_end_calendar(periods_of(sessions)).select("periodo", F.lit("EOP").alias("snapshot"), "cutoff")
    table = student_feature_table(
        spine,
        enrollment.enrollment_state(spine).select(*KEY, "state"),
        courses.course_load(cleaning.clean_enrolled_courses(raw("enrolled_courses"))).select(*KEY, "courses", "credits"),
        grade_means(cleaning.clean_assessments(grades), period_end_calendar(periods_of(grades))),
        enrollment.term_withdrawal_features(spine, cleaning.clean_term_withdrawals(raw("term_withdrawals"))),
        attendance.attendance_features(cleaning.clean_absences(raw("absences")), cleaning.clean_class_sessions(sessions), session_ends)
        .select(*KEY, "absences", "absence_rate"),
        payment_measures(billing.BillingSnapshots(spark, base_dir).documents()))
    return published(table, "student-features", path, period)
