"""Enrollment history features per student and period.

Rows are ordered per student by period.  Windows partition by student, so
a partition holds a student's few enrollments (three periods a year) and
never grows with the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.functions.periods import is_summer, period_ordinal, period_term, period_year
from pitlake.operators.windows import asof_backward, fill_nearest, most_frequent, prior_rows_aggregates, running_sums
from pitlake.plans.students.cleaning import (
    clean_enrollments, clean_enrollments_full, clean_term_withdrawals, enrollment_spine,
)
from pitlake.sources.parquet_io import refresh_period, stored
from pitlake.sources.tables import load

KEY = ["periodo", "cod_alumno"]
# Longest run of consecutive regular periods that the state label tells apart.
MAX_STREAK_LABEL = 10
# Undergraduate study modality and the programme-name marker of the working-adults unit.
UNDERGRADUATE = "PREGRADO"
WORKING_ADULTS_MARK = "WS"


def _by_student() -> Window:
    return Window.partitionBy("cod_alumno").orderBy("periodo")


def enrollment_state(spine: DataFrame) -> DataFrame:
    """NEW_00, REG_k (k consecutive one-period gaps), REI_nn / REI_XX after a gap, REG_VERANO.

    Gaps are counted over regular periods only (two a year).
    """
    regular = spine.where(~is_summer("periodo")).withColumn("_ord", period_ordinal("periodo", 2))
    w = _by_student()
    g = regular.withColumn("_gap", F.col("_ord") - F.lag("_ord").over(w))
    g = g.withColumn("_island", F.sum(F.when(F.coalesce(F.col("_gap"), F.lit(0)) != 1, 1).otherwise(0))
                     .over(w.rowsBetween(Window.unboundedPreceding, 0)))
    k = F.row_number().over(Window.partitionBy("cod_alumno", "_island").orderBy("periodo")) - 1
    gap = F.col("_gap")
    state = (F.when(gap.isNull(), F.lit("NEW_00"))
             .when(gap == 1, F.format_string("REG_%02d", F.least(k, F.lit(MAX_STREAK_LABEL))))
             .when(gap <= 6, F.format_string("REI_%02d", gap - 1))
             .otherwise(F.lit("REI_XX")))
    reg = g.select(*KEY, state.alias("state"))
    summer = spine.where(is_summer("periodo")).select(*KEY, F.lit("REG_VERANO").alias("state"))
    return reg.unionByName(summer)


def prior_year_flag(spine: DataFrame) -> DataFrame:
    """1 when one of the three previous enrollments is a regular period of the previous year."""
    w = _by_student()
    year = period_year("periodo")
    hit = F.lit(False)
    for n in (1, 2, 3):
        p = F.lag("periodo", n).over(w)
        hit = hit | F.coalesce((period_term(p) != 0) & (period_year(p) == year - 1), F.lit(False))
    return spine.select(*KEY, hit.cast("int").alias("prior_year_flag"))


def enrollment_streak(spine: DataFrame) -> DataFrame:
    """Regular enrollments in the current streak; a gap above two periods starts a new one."""
    w = _by_student()
    o = period_ordinal("periodo", 3)
    s = spine.withColumn("_new", F.when(o - F.lag(o).over(w) > 2, 1).otherwise(0))
    s = s.withColumn("_streak_id", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ws = (Window.partitionBy("cod_alumno", "_streak_id").orderBy("periodo")
          .rowsBetween(Window.unboundedPreceding, 0))
    return s.select(*KEY, F.sum(F.when(~is_summer("periodo"), 1).otherwise(0)).over(ws).cast("int").alias("streak"))


def running_totals(spine: DataFrame) -> DataFrame:
    """Cumulative enrollments: all, regular and summer."""
    out = running_sums(spine, ["cod_alumno"], "periodo", {
        "cum_enrollments": F.lit(1),
        "cum_regular": F.when(~is_summer("periodo"), 1).otherwise(0),
        "cum_summer": F.when(is_summer("periodo"), 1).otherwise(0),
    })
    return out.select(*KEY, *[F.col(c).cast("int").alias(c) for c in ("cum_enrollments", "cum_regular", "cum_summer")])


def summer_in_year(spine: DataFrame) -> DataFrame:
    """1 on every row of a year in which the student took a summer period."""
    w = Window.partitionBy("cod_alumno", period_year("periodo"))
    return spine.select(*KEY, F.max(F.when(is_summer("periodo"), 1).otherwise(0)).over(w).alias("summer_in_year"))


def fill_mode_birth_date(enr: DataFrame) -> DataFrame:
    """The student's most frequent birth date (earliest on ties), else the period's."""
    student = most_frequent(enr, ["cod_alumno"], "fecha_nacimiento", "_student_mode")
    period = most_frequent(enr, ["periodo"], "fecha_nacimiento", "_period_mode")
    return (enr.select(*KEY).join(student, "cod_alumno", "left").join(period, "periodo", "left")
            .select(*KEY, F.coalesce("_student_mode", "_period_mode").alias("birth_date")))


WINDOW_SPECS = [("cant_creditos", (2, 3, 4), ("sum", "avg", "count"))]


def prior_period_windows(enr: DataFrame, specs=WINDOW_SPECS) -> DataFrame:
    """Sum, mean and count over the student's previous N enrollments; summer rows get no output."""
    cols = [c for c, _, _ in specs]
    out = prior_rows_aggregates(enr.select(*KEY, *cols), ["cod_alumno"], "periodo", specs)
    return out.where(~is_summer("periodo")).drop(*cols)


def derived_attributes(enr_full: DataFrame) -> DataFrame:
    """Age, scholarship share and flag, and business unit of each enrollment."""
    birth = F.col("fecha_nacimiento")
    unit = (F.when(F.col("modalidad_estudio") == UNDERGRADUATE, "PG")
            .when(F.coalesce(F.col("carrera").contains(WORKING_ADULTS_MARK), F.lit(False)), "WS")
            .otherwise("EPE"))
    share = F.col("porcentaje_beca") / 100.0
    return enr_full.select(
        *KEY,
        (period_year("periodo") - F.year(birth)).alias("age"),
        share.alias("scholarship_share"),
        F.when(F.col("porcentaje_beca") > 0, 1).otherwise(0).alias("scholarship_flag"),
        unit.alias("business_unit"),
        F.col("flag_riesgo").alias("risk_flag"),
    )


# --- term withdrawals ---------------------------------------------------------------

WITHDRAWAL_TYPE = "R"


def asof_term_withdrawal(spine: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Latest term withdrawal of the student in the same or an earlier period."""
    w = withdrawals.select("cod_alumno", "periodo", F.col("periodo").alias("withdrawal_periodo"),
                           F.col("cod_tipo_retciclo").alias("withdrawal_type"))
    return asof_backward(spine.select(*KEY), w, ["cod_alumno"], "periodo",
                         ["withdrawal_periodo", "withdrawal_type"])


def term_withdrawal_features(spine: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Withdrew this period (type R) and cumulative type-R withdrawals up to it."""
    r = withdrawals.where(F.col("cod_tipo_retciclo") == WITHDRAWAL_TYPE).select(*KEY)
    rows = (spine.select(*KEY, F.lit(0).alias("_w"), F.lit(True).alias("_spine"))
            .unionByName(r.select(*KEY, F.lit(1).alias("_w"), F.lit(False).alias("_spine"))))
    w = Window.partitionBy("cod_alumno").orderBy("periodo").rangeBetween(Window.unboundedPreceding, 0)
    cum = rows.withColumn("cum_withdrawals", F.sum("_w").over(w)).where("_spine")
    withdrew = r.distinct().withColumn("withdrew", F.lit(1))
    return (cum.join(withdrew, KEY, "left")
            .select(*KEY, F.coalesce("withdrew", F.lit(0)).cast("int").alias("withdrew"),
                    F.col("cum_withdrawals").cast("int").alias("cum_withdrawals")))


# --- assembled enrollment features ------------------------------------------------

# Attributes imputed from the nearest period of the same student.
IMPUTED_ATTRIBUTES = ("campus", "carrera", "distrito", "facultad", "modalidad_estudio",
                      "tipo_colegio", "categoria_pago")
ENROLLMENT_WINDOW_SPECS = [(c, (2, 3, 4), ("sum", "avg", "count")) for c in
                           ("cant_creditos", "cant_cursos", "porcentaje_beca", "ponderado_actual")]


def enrollment_features(raw: DataFrame) -> DataFrame:
    """Features of every enrolled student and period; summers have no prior-period windows."""
    full = clean_enrollments_full(raw)
    spine = full.select(*KEY)
    imputed = full.select(*KEY, *IMPUTED_ATTRIBUTES)
    for c in IMPUTED_ATTRIBUTES:
        imputed = fill_nearest(imputed, ["cod_alumno"], "periodo", c, f"{c}_filled").drop(c)
    numeric = full.select(*KEY, "cant_cursos", "cant_creditos", "porcentaje_beca", "ponderado_actual",
                          "ponderado_acumulado")
    windows = prior_rows_aggregates(numeric.select(*KEY, *[c for c, _, _ in ENROLLMENT_WINDOW_SPECS]),
                                    ["cod_alumno"], "periodo", ENROLLMENT_WINDOW_SPECS, only=~is_summer("periodo")).drop(
        *[c for c, _, _ in ENROLLMENT_WINDOW_SPECS])
    return (numeric.join(imputed, KEY).join(fill_mode_birth_date(full), KEY)
            .join(derived_attributes(full), KEY).join(enrollment_state(spine), KEY)
            .join(enrollment_streak(spine), KEY).join(prior_year_flag(spine), KEY)
            .join(running_totals(spine), KEY).join(summer_in_year(spine), KEY)
            .join(windows, KEY))


# --- jobs over a lake folder -------------------------------------------------------

def _spine(spark, base_dir):
    return enrollment_spine(load(spark, base_dir, "enrollments"))


def build_enrollment_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrollment_state(_spine(spark, base_dir))


def build_prior_year_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return prior_year_flag(_spine(spark, base_dir))


def build_enrollment_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrollment_streak(_spine(spark, base_dir))


def build_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_totals(_spine(spark, base_dir))


def build_fill_nearest(spark: SparkSession, base_dir: str) -> DataFrame:
    enr = clean_enrollments(load(spark, base_dir, "enrollments"))
    return fill_nearest(enr, ["cod_alumno"], "periodo", "campus", "campus_filled").select(*KEY, "campus_filled")


def build_fill_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_mode_birth_date(clean_enrollments(load(spark, base_dir, "enrollments")))


def build_prior_period_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return prior_period_windows(clean_enrollments(load(spark, base_dir, "enrollments")))


def build_derived_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return derived_attributes(clean_enrollments_full(load(spark, base_dir, "enrollments")))


def build_enrollment_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrollment_features(load(spark, base_dir, "enrollments"))


def build_asof_backward(spark: SparkSession, base_dir: str) -> DataFrame:
    w = clean_term_withdrawals(load(spark, base_dir, "term_withdrawals"))
    return asof_term_withdrawal(_spine(spark, base_dir), w)


def build_term_withdrawal_features(spark: SparkSession, base_dir: str, path: str | None = None,
                                   period: int | None = None) -> DataFrame:
    """Write withdrawal features by period; with a path and a period, replace that period and keep the others."""
    w = clean_term_withdrawals(load(spark, base_dir, "term_withdrawals"))
    features = term_withdrawal_features(_spine(spark, base_dir), w)
    if path and period is not None:
        refresh_period(features, path, period)
        return spark.read.schema(features.schema).parquet(path).select(*features.columns)
    return stored(features, "term-withdrawal-features", ["periodo"], path)
