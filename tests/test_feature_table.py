"""Student features over several sources against plain Python versions, on rows made up for these tests."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from pitlake.plans.students import billing, feature_table
from pitlake.sources.parquet_io import refresh_period

PERIODS = (202201, 202202, 202300, 202301)


def test_windows_of_the_worked_example(spark):
    """A withdrawal in the first of three periods only; a summer counts but has no row."""
    rows = [(202201, "a", 1, 1), (202202, "a", 0, 1), (202300, "b", 1, 3), (202301, "a", 0, 1), (202301, "b", 0, 3)]
    out = {(r["cod_alumno"], r["periodo"]): r for r in feature_table.term_withdrawal_windows(
        spark.createDataFrame(rows, "periodo int, cod_alumno string, withdrew int, cum_withdrawals int")).collect()}
    assert [out["a", p]["sum_withdrew_2p_ant"] for p in (202201, 202202, 202301)] == [0, 1, 1]
    assert [out["a", p]["sum_cum_withdrawals_2p_ant"] for p in (202201, 202202, 202301)] == [0, 1, 2]
    assert ("b", 202300) not in out and out["b", 202301]["count_cum_ge_3_4p_ant"] == 1 and out["b", 202301]["count_cum_ge_6_4p_ant"] == 0


def test_weekly_withdrawals_equal_a_count_of_all_requests(spark):
    rng = random.Random(8)
    day = lambda: rng.choice([None, date(2022, 1, 1) + timedelta(days=rng.randrange(500))])
    students, codes = "abcde", "xyz"
    spine = sorted({(rng.choice(PERIODS), rng.choice(students)) for _ in range(14)})
    enrolled = sorted({(p, s, c): (rng.choice([None, 0.0, 2.0, 3.0]), rng.choice(["OBLIGATORIO", "ELECTIVO", None]))
                       for p, s in spine for c in codes if rng.random() < 0.7}.items())
    term = [(rng.choice(PERIODS), rng.choice(students), rng.choice("RRA"), day()) for _ in range(25)]
    course = [(rng.choice(PERIODS), rng.choice(students), rng.choice(codes), rng.choice("RRP"), day()) for _ in range(60)]
    weekly = [(p, date(p // 100, 1, 3) + timedelta(days=40 * k)) for p in PERIODS for k in range(8)]
    out = feature_table.weekly_withdrawals(
        spark.createDataFrame(spine, "periodo int, cod_alumno string"),
        spark.createDataFrame([(*k, *v) for k, v in enrolled], "periodo int, cod_alumno string, cod_curso string, cant_creditos double, tipo_curso string"),
        spark.createDataFrame(term, "periodo int, cod_alumno string, cod_tipo_retciclo string, fec_retciclo date"),
        spark.createDataFrame(course, "periodo int, cod_alumno string, cod_curso string, cod_estado_retiro string, fec_retiro date"),
        spark.createDataFrame(weekly, "periodo int, cutoff date"))
    load = dict(enrolled)
    left = {}
    for p, s, kind, at in term:
        if kind == "R" and at:
            left[p, s] = max(at, left.get((p, s), at))
    dropped = {}
    for p, s, c, state, at in course:
        if state == "R" and at and (p, s, c) in load:
            dropped[p, s, c] = min(at, dropped.get((p, s, c), at))

    def share(part, whole):
        return float(Decimal(part / whole).quantize(Decimal("0.001"), ROUND_HALF_EVEN)) if whole else None

    want = []
    for p, s in spine:
        for cutoff in (c for q, c in weekly if q == p):
            terms = [q for (q, t), at in left.items() if t == s and q <= p and at <= cutoff]
            courses = [k for k, at in dropped.items() if k[1] == s and k[0] <= p and at <= cutoff]
            now = [load[k] for k in courses if k[0] == p]
            credits, all_now = sum(c or 0 for c, _ in now), [v for k, v in load.items() if k[:2] == (p, s)]
            mandatory = sum(t == "OBLIGATORIO" for _, t in now)
            want.append((p, s, cutoff, int(p in terms), len(terms), len(now), mandatory, len(now) - mandatory, credits, len(courses),
                         share(len(now), len(all_now)), share(credits, sum(c or 0 for c, _ in all_now))))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(want, key=str)


def test_payment_measures(spark):
    cutoff, due = date(2023, 8, 1), date(2023, 5, 1)
    paid, late = date(2023, 5, 7), date(2023, 5, 11)
    docs = [("a", "BV", billing.STATE_PAID, 1, 1, due, paid), ("a", "BV", billing.STATE_PAID, 1, 2, due, late),
            ("a", "BV", billing.STATE_NOT_PAID, 0, 0, due, None), ("a", "FC", billing.STATE_CANCELLED, 1, 11, due, date(2023, 4, 1)),
            ("b", "LC", billing.STATE_CANCELLED, 1, 1, due, None)]
    df = spark.createDataFrame([(202301, s, cutoff, *r) for s, *r in docs],
                               "periodo int, cod_alumno string, cutoff date, first_type string, state string, tuition int, installment int, due date, paid_date date")
    out = {r["cod_alumno"]: tuple(r)[2:] for r in feature_table.payment_measures(df).collect()}
    assert out == {"a": (4, 2 / 3, 1 / 3, 0.0, 0.0, 8.0), "b": (None, 0.0, 0.0, 0.0, 0.0, None)}


def test_documents_change_on_due_and_payment_dates(spark):
    """Two lines due on different days, one paid before it was due and one late; a third has no payment date."""
    d = lambda m, n: date(2023, m, n)
    lines = [("BV", 100, 60, 1, d(4, 10), d(4, 20), "k"), ("LC", 80, 40, 2, d(5, 1), d(3, 1), None), ("FC", 90, 5, 3, d(6, 1), None, "k"),
             ("BV", 1, 1, 1, None, None, None), ("NC", -5, 0, 0, d(4, 1), None, None)]
    df = spark.createDataFrame([(202301, "a", "doc", *r, 0, 1) for r in lines],
                               "periodo int, cod_alumno string, cod_documento string, tipo_documento string, monto int, monto_pagado int, nro_cuota int, "
                               "fecha_vencimiento date, fecha_pago date, cod_cobranza string, matricula int, tuition int")
    df = df.withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("monto", "monto_pagado")})
    cuts = spark.createDataFrame([(202301, d(*c)) for c in ((4, 9), (4, 10), (4, 20), (5, 1), (7, 1))], "periodo int, cutoff date")
    out = billing.at_cutoffs(billing.document_changes(df), cuts).orderBy("cutoff").collect()
    assert [(r["cutoff"], int(r["amount"]), int(r["paid"]), r["paid_date"], r["installment"], r["has_collection"], r["lines"], r["first_type"])
            for r in out] == [(d(4, 10), 100, 0, None, 1, 0, 1, "BV"), (d(4, 20), 100, 60, d(4, 20), 1, 1, 1, "BV"),
                              (d(5, 1), 100, 100, d(4, 20), 2, 1, 2, "LC"), (d(7, 1), 100, 105, d(4, 20), 3, 1, 3, "FC")]


def test_feature_table_has_every_enrolled_student_and_replaces_one_period(spark, odd, tmp_path):
    path = str(tmp_path / "table")
    first = feature_table.build_student_feature_table(spark, odd, path)
    spine = feature_table.cleaning.build_enrollment_spine(spark, odd)
    rows = {tuple(r) for r in first.collect()}
    assert len(rows) == first.count() == spine.count() == first.select("periodo", "cod_alumno").distinct().count()
    period = max(r[0] for r in rows)
    # Wrong values put into one period for this test.
    refresh_period(first.where(F.col("periodo") == period).withColumn("state", F.lit("wrong")).checkpoint(), path, period)
    assert {tuple(r) for r in feature_table.build_student_feature_table(spark, odd, path, period).collect()} == rows
