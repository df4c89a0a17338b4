"""Bronze-to-silver cleaning of the raw student extracts.

Raw extracts are text.  Each ``clean_*`` function takes the raw table and
returns typed silver rows: periods validated, text normalised, numbers and
dates parsed, and repeated rows resolved with a deterministic priority.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.functions.periods import parse_period
from pitlake.functions.text import (
    clean_date, clean_int, clean_money, clean_number, clean_text, trim_text, yes_flag, yes_no_flag,
)
from pitlake.operators.dedupe import By, keep_first
from pitlake.sources.parquet_io import stored
from pitlake.sources.tables import load

# Billing document types and states that the billing job leaves out.
EXCLUDED_DOCUMENT_TYPES = ("XB", "XD", "PE")
ANNULLED_STATE = "AN"


def _text_columns(df: DataFrame, skip=("periodo",)) -> list[str]:
    return [c for c in df.columns if c not in skip]


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("periodo", parse_period("periodo")).where(F.col("periodo").isNotNull())


def cleaned_text(df: DataFrame, columns=None) -> DataFrame:
    """Period validated and every (or the listed) text column cleaned."""
    cols = columns if columns is not None else _text_columns(df)
    out = _with_period(df)
    return out.select(*[clean_text(c).alias(c) if c in cols else F.col(c) for c in out.columns])


# --- billing ------------------------------------------------------------------

def _billing_drop_conditions(tipo, estado, cobranza, monto) -> dict[str, F.Column]:
    """Reasons a billing line is dropped; each is null-safe (null type/state keeps the row)."""
    no_collection = cobranza.isNull()
    return {
        "excluded_type": tipo.isin(*EXCLUDED_DOCUMENT_TYPES),
        "annulled": estado == ANNULLED_STATE,
        "zero_or_missing_amount": monto.isNull() | (monto == 0),
        "unpaid_receipt_marked_collected": no_collection & (tipo == "BV") & (estado == "CO"),
        "unpaid_debit_note": no_collection & (tipo == "ND"),
    }


def _any_true(conds) -> F.Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def typed_billing(raw: DataFrame) -> DataFrame:
    """Billing lines typed and cleaned, before any line is dropped."""
    nro = F.coalesce(clean_int(raw["nro_cuota"]), F.lit(0))
    typed = _with_period(raw).select(
        "periodo",
        *[clean_text(c).alias(c) for c in ("cod_alumno", "tipo_documento", "cod_documento",
                                          "estado_documento", "cod_cobranza", "est_cobranza",
                                          "cod_documento_asociado")],
        yes_flag("matricula").alias("matricula"),
        F.when(nro >= 1, 1).otherwise(yes_flag("tuition")).alias("tuition"),
        clean_money("monto").alias("monto"),
        F.coalesce(clean_money("monto_pagado"), F.lit(0).cast("decimal(18,2)")).alias("monto_pagado"),
        nro.alias("nro_cuota"),
        clean_date("fecha_documento").alias("fecha_documento"),
        clean_date("fecha_vencimiento").alias("fecha_vencimiento"),
        clean_date("fecha_pago").alias("fecha_pago"),
    )
    return typed.where(F.col("cod_alumno").isNotNull())


BILLING_COLUMNS = ["periodo", "cod_alumno", "tipo_documento", "cod_documento", "estado_documento",
                   "cod_cobranza", "cod_documento_asociado", "matricula", "tuition", "monto",
                   "monto_pagado", "nro_cuota", "fecha_vencimiento", "fecha_pago"]


def clean_billing(raw: DataFrame) -> DataFrame:
    """Typed billing lines without excluded types, annulled and zero-amount lines.

    When there is no collection id, receipts (BV) marked collected and all
    debit notes (ND) are dropped too.  Repeated lines stay: a document may
    legitimately have two payment lines.
    """
    t = typed_billing(raw)
    conds = _billing_drop_conditions(F.col("tipo_documento"), F.col("estado_documento"),
                                     F.col("cod_cobranza"), F.col("monto"))
    return t.where(~_any_true(conds.values())).select(*BILLING_COLUMNS)


def billing_rejections(raw: DataFrame) -> DataFrame:
    """Rejected billing lines counted per reason (a line may have several)."""
    t = typed_billing(raw)
    conds = _billing_drop_conditions(F.col("tipo_documento"), F.col("estado_documento"),
                                     F.col("cod_cobranza"), F.col("monto"))
    return t.select(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in conds.items()])


def billing_row_filter(raw: DataFrame) -> DataFrame:
    """Which raw billing lines the billing job keeps, one row per raw line.

    Codes compare after trimming with their case kept.
    """
    tipo = trim_text(F.col("tipo_documento"))
    estado = trim_text(F.col("estado_documento"))
    cobranza = F.col("cod_cobranza")
    conds = _billing_drop_conditions(tipo, estado, cobranza, clean_number("monto"))
    return raw.select("cod_documento", "tipo_documento", (~_any_true(conds.values())).alias("kept"))


# --- enrollments --------------------------------------------------------------

ENROLLMENT_COLUMNS = ["periodo", "cod_alumno", "carrera", "campus", "distrito", "cant_creditos",
                      "porcentaje_beca", "fecha_nacimiento", "fecha_ingreso", "flag_riesgo"]


def most_complete_enrollments(raw: DataFrame) -> DataFrame:
    """Text-cleaned enrollment rows, one per (periodo, cod_alumno).

    The row with the fewest nulls (after text cleaning) wins; ties go to the
    row whose cleaned values sort first, column by column, nulls last.
    """
    cols = _text_columns(raw)
    df = cleaned_text(raw).where(F.col("cod_alumno").isNotNull())
    nulls = sum(F.col(c).isNull().cast("int") for c in raw.columns)
    df = df.withColumn("_nulls", nulls)
    best = keep_first(df, ["periodo", "cod_alumno"],
                      [By("_nulls")] + [By(c) for c in cols if c != "cod_alumno"])
    return best.drop("_nulls")


def type_enrollments(df: DataFrame) -> DataFrame:
    """Numbers, dates and flags of text-cleaned enrollment rows."""
    numbers = ("cant_cursos", "cant_creditos", "porcentaje_beca", "ponderado_actual", "ponderado_acumulado")
    dates = ("fecha_nacimiento", "fecha_ingreso", "fecha_matricula")
    out = []
    for c in df.columns:
        if c in numbers:
            out.append(clean_number(c).alias(c))
        elif c in dates:
            out.append(clean_date(c).alias(c))
        elif c == "flag_riesgo":
            out.append(yes_no_flag(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def clean_enrollments_full(raw: DataFrame) -> DataFrame:
    """Every enrollment column, cleaned and typed, one row per student and period."""
    return type_enrollments(most_complete_enrollments(raw))


def clean_enrollments(raw: DataFrame) -> DataFrame:
    return clean_enrollments_full(raw).select(*ENROLLMENT_COLUMNS)


def enrollment_spine(raw: DataFrame) -> DataFrame:
    """Distinct enrolled (periodo, cod_alumno) pairs."""
    alumno = F.upper(trim_text(F.col("cod_alumno")))
    return (raw.select(parse_period("periodo").alias("periodo"),
                       F.when(alumno != "", alumno).alias("cod_alumno"))
            .where("periodo IS NOT NULL AND cod_alumno IS NOT NULL").distinct())


# --- enrolled courses ---------------------------------------------------------

def clean_enrolled_courses_full(raw: DataFrame) -> DataFrame:
    cols = _text_columns(raw)
    df = cleaned_text(raw).where("cod_alumno IS NOT NULL AND cod_curso IS NOT NULL")
    others = [c for c in cols if c not in ("cod_alumno", "cod_curso")]
    first = keep_first(df, ["periodo", "cod_alumno", "cod_curso"], [By(c) for c in others])
    credits = clean_number("cant_creditos")
    return first.select(
        *[F.col(c) for c in first.columns if c not in ("cant_creditos", "tipo_curso", "ciclo_curso")],
        credits.alias("cant_creditos"),
        F.when(credits == 0, F.lit("NO_CRED")).otherwise(F.col("tipo_curso")).alias("tipo_curso"),
        clean_int("ciclo_curso").alias("ciclo_curso"),
    )


def clean_enrolled_courses(raw: DataFrame) -> DataFrame:
    """One row per student, period and course; zero-credit courses typed ``NO_CRED``."""
    return clean_enrolled_courses_full(raw).select(
        "periodo", "cod_alumno", "cod_curso", "cant_creditos", "tipo_curso", "ciclo_curso")


# --- assessments --------------------------------------------------------------

# Grade codes kept besides grades 0 to 20.5: 55, 77, 88 (absent) and 99.
GRADE_CODES = (55.0, 77.0, 88.0, 99.0)
MAX_GRADE = 20.5
PASS_MARK = 13.0
DROPPED_ASSESSMENT_TYPE = "PF"


def typed_assessments(raw: DataFrame) -> DataFrame:
    """Assessment rows with codes cleaned, number, date and grade parsed; no rows dropped."""
    df = _with_period(raw)
    return df.select(
        "periodo",
        clean_text("cod_alumno").alias("cod_alumno"),
        clean_text("cod_curso").alias("cod_curso"),
        clean_text("cod_tipo_prueba").alias("cod_tipo_prueba"),
        clean_int("num_prueba").alias("num_prueba"),
        clean_date("fecha_creacion").alias("fecha_creacion"),
        trim_text(F.col("formula")).alias("formula"),
        clean_number("nota").alias("nota"),
    ).where("cod_alumno IS NOT NULL")


def clean_assessments_full(raw: DataFrame) -> DataFrame:
    """One row per graded component, the highest grade winning, with sentinel flags."""
    nota = F.col("nota")
    df = typed_assessments(raw).where(
        F.coalesce(F.col("cod_tipo_prueba") != DROPPED_ASSESSMENT_TYPE, F.lit(True))
        & (nota.between(0, MAX_GRADE) | nota.isin(*GRADE_CODES)))
    best = keep_first(df, ["periodo", "cod_alumno", "cod_curso", "cod_tipo_prueba", "num_prueba"],
                      [By("nota", descending=True), By("fecha_creacion", descending=True)])
    value = F.when(nota >= MAX_GRADE, F.lit(0.0)).otherwise(nota)
    return best.select(
        "*",
        F.when(nota <= MAX_GRADE, 1).otherwise(0).alias("present"),
        value.alias("value"),
        F.when(value >= PASS_MARK, 1).otherwise(0).alias("passed"),
    )


def clean_assessments(raw: DataFrame) -> DataFrame:
    return clean_assessments_full(raw).select(
        "periodo", "cod_alumno", "cod_curso", "cod_tipo_prueba", "num_prueba", "fecha_creacion",
        "nota", "present", "value", "passed")


# --- schedule and absences ----------------------------------------------------

def clean_class_sessions(raw: DataFrame) -> DataFrame:
    """Schedule rows without room and session type, exact repeats removed."""
    text_cols = ("cod_sesion", "modalidad_estudio", "cod_seccion", "cod_grupo", "cod_curso", "des_curso")
    rows = _with_period(raw.drop("cod_aula", "cod_tipo_sesion", "des_tipo_sesion")).select(
        "periodo", *[clean_text(c).alias(c) for c in text_cols],
        clean_date("fec_inicio_sesion").alias("fec_inicio_sesion"),
    ).distinct()
    return rows.select("periodo", "cod_sesion", "modalidad_estudio", "cod_seccion", "cod_grupo",
                       "cod_curso", "fec_inicio_sesion")


ABSENCE_COLUMNS = ["periodo", "cod_alumno", "cod_sesion", "modalidad_estudio", "cod_curso",
                   "cod_seccion", "cod_grupo"]


def clean_absences(raw: DataFrame) -> DataFrame:
    """Absence rows with text cleaned; a repeated absence counts once."""
    return (_with_period(raw).select("periodo", *[clean_text(c).alias(c) for c in ABSENCE_COLUMNS[1:]])
            .where("cod_alumno IS NOT NULL").distinct())


# --- withdrawals --------------------------------------------------------------

def typed_term_withdrawals(raw: DataFrame) -> DataFrame:
    """Every term withdrawal with codes cleaned and dates parsed."""
    return _with_period(raw).select(
        "periodo",
        clean_text("cod_alumno").alias("cod_alumno"),
        clean_text("cod_tipo_retciclo").alias("cod_tipo_retciclo"),
        clean_date("fec_sol_retciclo").alias("fec_sol_retciclo"),
        clean_date("fec_retciclo").alias("fec_retciclo"),
        clean_int("cod_motivo_retciclo").alias("cod_motivo_retciclo"),
    ).where("cod_alumno IS NOT NULL")


def clean_term_withdrawals(raw: DataFrame) -> DataFrame:
    """Term withdrawals, the latest request per student and period."""
    return keep_first(typed_term_withdrawals(raw), ["periodo", "cod_alumno"],
                      [By("fec_retciclo", descending=True), By("fec_sol_retciclo", descending=True),
                       By("cod_tipo_retciclo")])


def typed_course_withdrawals(raw: DataFrame) -> DataFrame:
    """Every course withdrawal with dates parsed; text columns are only trimmed."""
    dates = ("fec_solicitud", "fec_retiro", "fec_creacion", "fec_modificacion")
    df = _with_period(raw)
    df = df.select(*[clean_date(c).alias(c) if c in dates else
                     (F.col(c) if c == "periodo" else trim_text(F.col(c)).alias(c)) for c in df.columns])
    return df.where("cod_alumno IS NOT NULL AND cod_alumno != ''")


def earliest_requests(withdrawals: DataFrame) -> DataFrame:
    """The earliest request per student, period and course."""
    return keep_first(withdrawals, ["periodo", "cod_alumno", "cod_curso"],
                      [By("fec_solicitud"), By("cod_retiro_curso")])


def clean_course_withdrawals(raw: DataFrame) -> DataFrame:
    """Course withdrawals, one per student, period and course."""
    return earliest_requests(typed_course_withdrawals(raw)).select(
        "periodo", "cod_alumno", "cod_curso", "cod_retiro_curso", "cod_estado_retiro",
        "fec_solicitud", "fec_retiro")


# --- jobs over a lake folder --------------------------------------------------

def build_clean_billing(spark: SparkSession, base_dir: str, path: str | None = None,
                        rejections_path: str | None = None) -> DataFrame:
    """Write the billing silver table by period and the number of rejected lines per reason."""
    raw = load(spark, base_dir, "billing")
    stored(billing_rejections(raw), "billing-rejections", path=rejections_path)
    return stored(clean_billing(raw), "billing-silver", ["periodo"], path)


def build_billing_row_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_row_filter(load(spark, base_dir, "billing"))


def build_clean_enrollments(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the enrollment silver table by period."""
    return stored(clean_enrollments(load(spark, base_dir, "enrollments")), "enrollments-silver", ["periodo"], path)


def build_enrollment_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrollment_spine(load(spark, base_dir, "enrollments"))


def build_clean_enrolled_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_enrolled_courses(load(spark, base_dir, "enrolled_courses"))


def build_clean_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_assessments(load(spark, base_dir, "assessments"))


def build_clean_class_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_class_sessions(load(spark, base_dir, "class_sessions"))


def build_clean_absences(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_absences(load(spark, base_dir, "absences"))


def build_clean_term_withdrawals(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_term_withdrawals(load(spark, base_dir, "term_withdrawals"))


def build_clean_course_withdrawals(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_course_withdrawals(load(spark, base_dir, "course_withdrawals"))


def build_refresh_period(spark: SparkSession, base_dir: str, period: int | None = None) -> DataFrame:
    """Build the billing silver table, then recompute and replace one period.

    The silver table is written partitioned by period under the checkpoint
    root; the refresh rewrites only the chosen period (default: the latest)
    and leaves the others as written.
    """
    from pitlake.session import scratch_path
    from pitlake.sources.parquet_io import refresh_period, write_partitioned
    silver = scratch_path(spark, "billing-silver")
    lines = clean_billing(load(spark, base_dir, "billing"))
    write_partitioned(lines, silver)
    if period is None:
        period = spark.read.parquet(silver).agg(F.max("periodo")).first()[0]
    refresh_period(clean_billing(load(spark, base_dir, "billing")), silver, period)
    return spark.read.parquet(silver)
