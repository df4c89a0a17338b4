"""Student features on small made-up rows with results worked out by hand."""

import pytest
from pitlake.sources.parquet_io import refresh_period, write_partitioned


COURSES = [(202200, "a", "m", 4, "OBLIGATORIO", 1), (202200, "a", "e", 2, "ELECTIVO", 2), (202201, "a", "m", 4, "OBLIGATORIO", 1)]
COURSE_SCHEMA = "periodo int, cod_alumno string, cod_curso string, cant_creditos int, tipo_curso string, ciclo_curso int"


def test_refreshing_a_period_without_rows_empties_it(spark, tmp_path):
    rows = spark.createDataFrame([(202101, 1), (202102, 2), (202102, 3)], "periodo int, x int")
    write_partitioned(rows, str(tmp_path / "t"))
    assert refresh_period(rows.filter("periodo = 202101"), str(tmp_path / "t"), 202102) == 0
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "t")).select("periodo", "x").collect()] == [(202101, 1)]
