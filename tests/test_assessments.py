"""Course progress and assessment features on made-up grades."""

import datetime

from pitlake.plans.calendars import period_end_calendar, weekly_calendar
from pitlake.plans.students.assessments import assessment_features, course_progress
from pitlake.plans.students.cleaning import clean_assessments_full

RAW = "periodo string, cod_alumno string, cod_curso string, cod_tipo_prueba string, num_prueba string, fecha_creacion date, formula string, nota double"


def test_progress_counts_missing_components_as_remaining(spark):
    grades = spark.createDataFrame(
        [(202101, "a", "m", "f", "PC1", 10.0), (202101, "a", "m", "f", "PC1", 12.0), (202101, "a", "m", "f", "XX1", 20.0),
         (202101, "b", None, "f", "PC1", 12.0), (202101, "c", "m", "f", None, 12.0)],
        "periodo int, cod_alumno string, cod_curso string, formula string, component string, grade double")
    weights = spark.createDataFrame([("f", "PC1", 40.0), ("f", "EB1", 60.0), ("g", "PC1", 1.0)], "formula string, component string, weight double")
    rows = course_progress(grades, weights).orderBy("cod_alumno").select("cod_alumno", "progress", "current", "remaining", "best").collect()
    assert [tuple(r) for r in rows] == [("a", 40.0, 4.8, 12.0, 16.8), ("b", 0.0, 0.0, 20.0, 20.0), ("c", 0.0, 0.0, 20.0, 20.0)]


def test_assessments_are_moved_before_they_are_repeated_for_each_week(spark):
    day = datetime.date(2021, 3, 2)
    raw = spark.createDataFrame([("202101", f"s{i}", "m", "PC", str(n), day, "50% (PC1) + 50% (PC2)", 14.0)
                                 for i in range(200) for n in (1, 2)], RAW)
    periods = spark.createDataFrame([(202101,)], "periodo int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = assessment_features(clean_assessments_full(raw), period_end_calendar(periods), weekly_calendar(periods))
        rows = out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    weeks = weekly_calendar(periods).filter("cutoff >= date'2021-03-02'").count()
    assert len(rows) == 200 * (weeks + 1)
    assert {(r["assessments"], r["mean_progress"], r["mean_current_grade"]) for r in rows} == {(2, 100.0, 14.0)}
    # Only sums per student and week may be moved afterwards, never by course or component.
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "cutoff" in line and "cod_curso" in line]
