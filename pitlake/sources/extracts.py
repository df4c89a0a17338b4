"""Loading deliveries of the student datasets: text files with their own headers, one folder per dataset."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.sources.delimited import PERIOD_IN_NAME, conform_headers, missing_columns, read_delimited
from pitlake.sources.parquet_io import refresh_period, write_partitioned

# Header names of the delivered files and the columns they become, per dataset.
DELIVERED_HEADERS = {
    "enrollments": {
        "COD_PERIODO_MATRICULA": "periodo",
        "COD_ALUMNO": "cod_alumno",
        "DES_COLEGIO": "colegio",
        "DES_TIPO_GESTION_COLEGIO": "tipo_colegio",
        "MODALIDAD_ESTUDIO": "modalidad_estudio",
        "MODALIDAD_FORMATIVA": "modalidad_formativa",
        "ESTADO_INCIAL_DETALLE": "estado",
        "DES_TIPO_INGRESO": "tipo_ingreso",
        "COD_CATEGORIA_PAGO": "categoria_pago",
        "COD_CARRERA": "cod_carrera",
        "CARRERA": "carrera",
        "DES_ESTADO_MATRICULA": "estado_matricula",
        "DES_BECA": "desc_beca",
        "CANTIDAD_CURSOS_MATRICULADOS": "cant_cursos",
        "CREDITOS_MATRICULADOS": "cant_creditos",
        "PCT_BECA": "porcentaje_beca",
        "FEC_NACIMIENTO": "fecha_nacimiento",
        "FEC_INGRESO_ADMISION": "fecha_ingreso",
        "FECHA_MATRICULA": "fecha_matricula",
        "FLG_RIESGO": "flag_riesgo",
        "FACULTAD": "facultad",
        "DES_CAMPUS": "campus",
        "NRO_PONDERADO_ACTUAL": "ponderado_actual",
        "NRO_PONDERADO_ACUMULADO": "ponderado_acumulado",
        "DES_DISTRITO": "distrito",
    },
    "enrolled_courses": {
        "COD_PERIODO_MATRICULA": "periodo",
        "COD_ALUMNO": "cod_alumno",
        "COD_CARRERA": "cod_carrera",
        "COD_CURSO": "cod_curso",
        "DES_CURSO": "descr_curso",
        "CANT_CREDITOS_CURSO": "cant_creditos",
        "TIPO_CURSO": "tipo_curso",
        "DES_CICLO": "ciclo_curso",
    },
    "assessments": {
        "COD_PERIODO": "periodo",
        "COD_ALUMNO": "cod_alumno",
        "FECHA_CREACION": "fecha_creacion",
        "COD_CURSO": "cod_curso",
        "DES_CURSO": "curso",
        "DES_FORMULA": "formula",
        "COD_TIPO_PRUEBA": "cod_tipo_prueba",
        "NUM_TIPO_PRUEBA": "num_prueba",
        "NOTA": "nota",
    },
    "billing": {
        "COD_PERIODO": "periodo",
        "COD_ALUMNO": "cod_alumno",
        "COD_TIPODOCUMENTO": "tipo_documento",
        "BOLETAS_PROGRAMADAS": "cod_documento",
        "ESTADO_BOLETA": "estado_documento",
        "COD_COBRANZA": "cod_cobranza",
        "EST_COBRANZADETALLE": "est_cobranza",
        "BOLETA_ASOCIADA": "cod_documento_asociado",
        "MATRICULA": "matricula",
        "TUITION": "tuition",
        "MONTO": "monto",
        "MTO_PAGADO": "monto_pagado",
        "NRO_CUOTA": "nro_cuota",
        "FEC_DOCUMENTO": "fecha_documento",
        "FEC_VENCIMIENTO": "fecha_vencimiento",
        "FECHA_PAGO": "fecha_pago",
    },
    "term_withdrawals": {
        "COD_PERIODO_ACADEMICO": "periodo",
        "COD_ALUMNO": "cod_alumno",
        "COD_TIPO_RETIRO": "cod_tipo_retciclo",
        "FEC_SOLCITUD": "fec_sol_retciclo",
        "FEC_RETIRO": "fec_retciclo",
        "COD_MOTIVO_RETIRO": "cod_motivo_retciclo",
    },
    "course_withdrawals": {
        "COD_PERIODO_ACADEMICO": "periodo",
        "COD_ALUMNO": "cod_alumno",
        "COD_CORPORATIVO": "cod_corporativo",
        "COD_LINEA_NEGOCIO": "cod_linea_negocio",
        "COD_MODALIDAD_ESTUDIO": "cod_modalidad_estudio",
        "COD_PRODUCTO": "cod_producto",
        "COD_CURSO": "cod_curso",
        "COD_RETIRO_CURSO": "cod_retiro_curso",
        "COD_ESTADO_RETIRO": "cod_estado_retiro",
        "COD_USR_CREACION": "cod_usr_creacion",
        "COD_USR_MODIFICACION": "cod_usr_modificacion",
        "FEC_SOLCITUD": "fec_solicitud",
        "FEC_RETIRO": "fec_retiro",
        "FEC_CREACION": "fec_creacion",
        "FEC_MODIFICACION": "fec_modificacion",
    },
    "class_sessions": {
        "COD_PERIODO_ACADEMICO": "periodo",
        "COD_SESION": "cod_sesion",
        "COD_MODALIDAD_ESTUDIO": "modalidad_estudio",
        "COD_TIPO_SESION": "cod_tipo_sesion",
        "DES_TIPO_SESION": "des_tipo_sesion",
        "FEC_INICIO_SESION": "fec_inicio_sesion",
        "COD_AULA": "cod_aula",
        "COD_SECCION": "cod_seccion",
        "COD_GRUPO": "cod_grupo",
        "COD_CURSO": "cod_curso",
        "DES_CURSO": "des_curso",
    },
    "absences": {
        "COD_PERIODO_MATRICULA": "periodo",
        "COD_ALUMNO": "cod_alumno",
        "ID_SESION": "cod_sesion",
        "ID_MATRICULA": "id_matricula",
        "COD_MODALIDAD_ESTUDIO": "modalidad_estudio",
        "COD_PRODUCTO_MATRICULA": "producto_matricula",
        "COD_CURSO": "cod_curso",
        "COD_SECCION": "cod_seccion",
        "COD_GRUPO": "cod_grupo",
    },
}
# Further names that some files use.
OTHER_HEADERS = {"CODIGO_PERIODO": "periodo", "CODIGO_ALUMNO": "cod_alumno", "TIPO_DOC": "tipo_documento"}
BILLING_REQUIRED = ("periodo", "cod_alumno", "tipo_documento", "cod_documento", "monto")
REPORT = "dataset string, periodo int, missing array<string>"


def read_extracts(spark: SparkSession, dataset: str, path: str, required=BILLING_REQUIRED) -> tuple[DataFrame | None, list]:
    """A dataset's files as one text table, and the files that lack a required column, with the columns they lack."""
    return conform_headers(read_delimited(spark, path), OTHER_HEADERS | DELIVERED_HEADERS[dataset], required)


def _period(file: str) -> int | None:
    found = re.search(PERIOD_IN_NAME, file)
    return int(found.group(1)) if found else None


def load_extract(spark: SparkSession, dataset: str, delivery: str, path: str, period: int | None = None) -> DataFrame:
    """Load one dataset's files into a table partitioned by period, and report on each file.

    The report has the columns a file lacks, the rows loaded, and how many of their values are
    neither null nor empty.  A file that lacks any column of the table loads nothing.  The
    period comes from the file's name; files named otherwise are left alone.  With a period,
    only its file is loaded and all others stay; if it is rejected, the period stays too.
    """
    aliases, columns = OTHER_HEADERS | DELIVERED_HEADERS[dataset], list(DELIVERED_HEADERS[dataset].values())
    groups = read_delimited(spark, f"{delivery.rstrip('/')}/{dataset}", f"{period or '[0-9]' * 6}.csv")
    missing = {_period(f): missing_columns(g.header, aliases, columns) for g in groups for f in g.files}
    report = spark.createDataFrame([(dataset, p, lacking) for p, lacking in missing.items()], REPORT)
    rows, _ = conform_headers(groups, aliases, columns)
    if rows is None:
        return report.select("*", F.lit(0).cast("bigint").alias("loaded"), F.lit(0).cast("bigint").alias("filled"))
    rows = rows.withColumn("periodo", F.regexp_extract("_file", PERIOD_IN_NAME, 1)).select(*columns)
    if period:
        refresh_period(rows, path, period)
    else:
        write_partitioned(rows, path)
    accepted = [p for p, lacking in missing.items() if not lacking]
    table = spark.read.schema(rows.schema).parquet(path).where(F.col("periodo").cast("int").isin(accepted))
    filled = sum((F.coalesce(F.col(c) != "", F.lit(False)).cast("bigint") for c in columns), F.lit(0))
    counts = table.groupBy(F.col("periodo").cast("int").alias("periodo")).agg(F.count("*").alias("loaded"), F.sum(filled).alias("filled"))
    return report.join(counts, "periodo", "left").select("dataset", "periodo", "missing", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("loaded", "filled")])


def load_extracts(spark: SparkSession, delivery: str, path: str, period: int | None = None) -> DataFrame:
    """Load a delivery of all datasets into one table each, ``<path>/<dataset>.parquet``, and report on every file."""
    out = None
    for dataset in DELIVERED_HEADERS:
        report = load_extract(spark, dataset, delivery, f"{path.rstrip('/')}/{dataset}.parquet", period)
        out = report if out is None else out.unionByName(report)
    return out
