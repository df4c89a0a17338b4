"""Assessment features: grading formulas, course progress and grade summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.functions.periods import is_summer
from pitlake.operators.lookup import bounded_broadcast, broadcast_if_small
from pitlake.operators.windows import prior_rows_aggregates
from pitlake.plans.calendars import enrollment_periods, period_end_calendar, periods_of, weekly_calendar
from pitlake.plans.students.cleaning import PASS_MARK, clean_assessments_full
from pitlake.sources.tables import load

KEY = ["periodo", "cod_alumno"]
COMPONENT_KEY = ["periodo", "cod_alumno", "cod_curso", "cod_tipo_prueba", "num_prueba"]

# Grading-formula terms: "w% (X)" and "w% PROM(T,n,...)" (spaces removed first).
SIMPLE_TERM = r"^([0-9]+(?:\.[0-9]+)?)%\(([A-Za-z0-9]+)\)$"
AVERAGE_TERM = r"(?i)^([0-9]+(?:\.[0-9]+)?)%PROM\(([A-Za-z]+),([0-9]+)(?:,[^)]*)?\)$"
ABSENT_CODE = 88.0
MOST_FORMULAS = 200_000  # that are broadcast

# Assessment families by type code.
FAMILIES = {
    "practice": ("PC", "CL", "LB", "CC"),
    "exam": ("EB", "EA", "NU"),
    "coursework": ("TF", "TA", "TB", "TP"),
    "participation": ("DD", "PA", "EX", "EC", "CD", "ED"),
}


def formula_weights(formulas: DataFrame) -> DataFrame:
    """(formula, component, weight) rows from distinct formula texts.

    Terms are separated by ``+``.  ``w% (X)`` gives X weight w; ``w%
    PROM(T,n,...)`` gives T1..Tn each round(w/n, 2) half to even.  A term
    that reads as neither is skipped; a repeated component keeps its last
    weight.
    """
    f = formulas.select(F.trim("formula").alias("formula")).where("formula IS NOT NULL AND formula != ''").distinct()
    terms = f.select("formula", F.posexplode(F.split(F.regexp_replace("formula", r"\s+", ""), r"\+"))
                     .alias("pos", "term"))
    simple = terms.where(F.col("term").rlike(SIMPLE_TERM)).select(
        "formula", "pos", F.lit(0).alias("sub"),
        F.upper(F.regexp_extract("term", SIMPLE_TERM, 2)).alias("component"),
        F.regexp_extract("term", SIMPLE_TERM, 1).cast("double").alias("weight"))
    avg = terms.where(F.col("term").rlike(AVERAGE_TERM)).select(
        "formula", "pos",
        F.upper(F.regexp_extract("term", AVERAGE_TERM, 2)).alias("_t"),
        F.regexp_extract("term", AVERAGE_TERM, 3).cast("int").alias("_n"),
        F.regexp_extract("term", AVERAGE_TERM, 1).cast("double").alias("_w")).where("_n >= 1")
    avg = avg.select("formula", "pos", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("sub"), "_t", "_n", "_w")
    avg = avg.select("formula", "pos", "sub", F.concat("_t", F.col("sub").cast("string")).alias("component"),
                     F.bround(F.col("_w") / F.col("_n"), 2).alias("weight"))
    both = simple.unionByName(avg)
    return both.groupBy("formula", "component").agg(
        F.max_by("weight", F.struct("pos", "sub")).alias("weight"))


def graded_components(assess: DataFrame) -> DataFrame:
    """Cleaned grades for progress: code 88 counts as 0, other codes and 20.5 are dropped."""
    nota = F.col("nota")
    grade = F.when(nota == ABSENT_CODE, F.lit(0.0)).when(nota.between(0, 20), nota)
    return assess.select(*COMPONENT_KEY, "formula", "fecha_creacion", grade.alias("grade"),
                         F.concat("cod_tipo_prueba", F.col("num_prueba").cast("string")).alias("component")
                         ).where("grade IS NOT NULL")


def course_progress(grades: DataFrame, weights: DataFrame, extra_keys=()) -> DataFrame:
    """Weight completed, grade so far, remaining attainable and best attainable per course.

    Components outside the formula are ignored; formula components with no
    grade count as remaining.  Grades of a course travel as one map, so nothing is
    moved where ``grades`` are partitioned by student and period.
    """
    gkeys = KEY + list(extra_keys) + ["cod_curso", "formula"]
    known = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in [*gkeys, "component"]))  # a missing key matches no component
    courses = (grades.groupBy(*gkeys, "component").agg(F.max("grade").alias("grade"))
               .groupBy(*gkeys).agg(F.map_from_entries(F.collect_list(F.when(known, F.struct("component", "grade")))).alias("_grades")))
    # Components come in order, so that sums of the same numbers are always the same.
    parts = weights.groupBy("formula").agg(F.array_sort(F.collect_list(F.struct("component", "weight"))).alias("_parts"))
    j = (courses.join(broadcast_if_small(parts, MOST_FORMULAS), "formula").select(*gkeys, "_grades", F.inline("_parts"))
         .select(*gkeys, "weight", F.try_element_at("_grades", F.col("component")).alias("grade")))
    graded = F.col("grade").isNotNull()
    agg = j.groupBy(*gkeys).agg(
        F.coalesce(F.sum(F.when(graded, F.col("weight"))), F.lit(0.0)).alias("_done"),
        F.coalesce(F.sum(F.col("grade") * F.col("weight")), F.lit(0.0)).alias("_score"),
        F.coalesce(F.sum(F.when(~graded, F.col("weight"))), F.lit(0.0)).alias("_left"))
    progress = F.when(F.col("_done") >= 99, F.lit(100.0)).otherwise(F.bround("_done", 2))
    current = F.bround(F.col("_score") / 100, 2)
    remaining = F.bround(F.col("_left") * 20 / 100, 2)
    return agg.select(*gkeys, progress.alias("progress"), current.alias("current"),
                      remaining.alias("remaining"), F.bround(current + remaining, 2).alias("best"))


def snapshot_expand(assess: DataFrame, weekly: DataFrame) -> DataFrame:
    """Each assessment at every weekly cut-off of its period on or after its date."""
    cal = bounded_broadcast(weekly.select("periodo", "cutoff"))
    return (assess.join(cal, "periodo").where(F.col("fecha_creacion") <= F.col("cutoff"))
            .select(*COMPONENT_KEY, "cutoff"))


def _rate(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def assessment_summary(assess: DataFrame, keys=KEY) -> DataFrame:
    """Counts, attendance and pass rates and mean grades, overall and per family.

    The overall mean divides by all assessments (absences count as 0); pass
    rates and family figures cover attended assessments.  Undefined means
    are null and undefined rates 0.
    """
    present = F.col("present") == 1
    passed = F.col("passed") == 1
    t = F.col("cod_tipo_prueba")
    aggs = [
        F.count(F.lit(1)).cast("int").alias("assessments"),
        F.count_if(present).cast("int").alias("attended"),
        F.count_if(present & passed).cast("int").alias("passed"),
        F.sum("value").alias("_value_sum"),
        F.avg(F.when(passed, F.col("value"))).alias("mean_passing_grade"),
    ]
    for fam, codes in FAMILIES.items():
        inf = t.isin(*codes) & present
        aggs += [F.count_if(inf).cast("int").alias(f"{fam}_attended"),
                 F.count_if(inf & passed).cast("int").alias(f"_{fam}_passed"),
                 F.avg(F.when(inf, F.col("value"))).alias(f"{fam}_mean_grade"),
                 F.avg(F.when(inf & passed, F.col("value"))).alias(f"{fam}_mean_passing_grade")]
    g = assess.groupBy(*keys).agg(*aggs)
    cols = [*keys, "assessments", "attended",
            _rate(F.col("attended"), F.col("assessments")).alias("attendance_rate"),
            _rate(F.col("passed"), F.col("attended")).alias("pass_rate"),
            (F.col("_value_sum") / F.col("assessments")).alias("mean_grade"), "mean_passing_grade"]
    for fam in FAMILIES:
        cols += [f"{fam}_attended", _rate(F.col(f"_{fam}_passed"), F.col(f"{fam}_attended")).alias(f"{fam}_pass_rate"),
                 f"{fam}_mean_grade", f"{fam}_mean_passing_grade"]
    return g.select(*cols)


def progress_summary(progress: DataFrame, keys=KEY) -> DataFrame:
    """Five per-student figures of course progress."""
    return progress.groupBy(*keys).agg(
        F.avg("progress").alias("mean_progress"), F.avg("current").alias("mean_current_grade"),
        F.avg("best").alias("mean_best_grade"),
        F.count_if(F.col("best") < PASS_MARK).cast("int").alias("courses_at_risk"),
        F.count_if(F.col("progress") >= 100).cast("int").alias("courses_completed"))


ASSESSMENT_WINDOW_COLUMNS = (
    "assessments", "attended", "attendance_rate", "pass_rate", "mean_grade", "practice_attended",
    "practice_pass_rate", "exam_attended", "exam_pass_rate", "coursework_attended",
    "coursework_pass_rate", "participation_attended", "mean_progress", "mean_best_grade")
ASSESSMENT_WINDOW_SPECS = [(c, (2, 3, 4), ("sum", "avg", "count")) for c in ASSESSMENT_WINDOW_COLUMNS]


def assessment_features(assess: DataFrame, eop_cal: DataFrame, weekly: DataFrame) -> DataFrame:
    """Assessment and course-progress features at period end and each weekly cut-off.

    Assessments are moved to their student and period before each is repeated for its
    weekly cut-offs; the repeated rows are summed up where they are.
    """
    weights = formula_weights(assess.select("formula"))
    assess = assess.repartition(*KEY)
    eop_rows = assess.join(bounded_broadcast(eop_cal.select("periodo", "cutoff")), "periodo")
    k = KEY + ["cutoff"]
    eop = (assessment_summary(eop_rows, k)
           .join(progress_summary(course_progress(graded_components(eop_rows).withColumn(
               "cutoff", F.lit(None)), weights), KEY), KEY, "left"))
    eop = prior_rows_aggregates(eop, ["cod_alumno"], "periodo", ASSESSMENT_WINDOW_SPECS, only=~is_summer("periodo"))
    eop = eop.withColumn("snapshot", F.lit("EOP"))
    cal = bounded_broadcast(weekly.select("periodo", "cutoff"))
    wk_rows = assess.join(cal, "periodo").where(F.col("fecha_creacion") <= F.col("cutoff"))
    wk_grades = graded_components(assess).join(cal, "periodo").where(F.col("fecha_creacion") <= F.col("cutoff"))
    week = (assessment_summary(wk_rows, k)
            .join(progress_summary(course_progress(wk_grades, weights, ["cutoff"]), k), k, "left")
            .withColumn("snapshot", F.lit("WEEK")))
    return eop.unionByName(week, allowMissingColumns=True)


# --- jobs over a lake folder -------------------------------------------------------

def _assess(spark, base_dir):
    return clean_assessments_full(load(spark, base_dir, "assessments"))


def build_formula_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return formula_weights(load(spark, base_dir, "assessments").select("formula"))


def build_course_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    a = _assess(spark, base_dir)
    return course_progress(graded_components(a), formula_weights(load(spark, base_dir, "assessments")))


def build_snapshot_expand(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_expand(_assess(spark, base_dir), weekly_calendar(enrollment_periods(spark, base_dir)))


def build_assessment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return assessment_summary(_assess(spark, base_dir))


def build_assessment_features(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir, "assessments")
    return assessment_features(clean_assessments_full(raw), period_end_calendar(periods_of(raw)),
                               weekly_calendar(enrollment_periods(spark, base_dir)))
