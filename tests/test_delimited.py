"""Delivered text files, invented for these tests: two encodings, aliased headers, ragged lines."""

import pytest

from pitlake.sources.delimited import periods_from_files, read_delimited
from pitlake.sources.extracts import DELIVERED_HEADERS, load_extract, read_extracts

FILES = {
    "202301.csv": ("latin-1", ["#COD_PERIODO|COD_ALUMNO|COD_TIPODOCUMENTO|BOLETAS_PROGRAMADAS|MONTO|MTO_PAGADO",
                               "202301|Ñ1|BV|D1|10.5|0", "202301|A2|BV|D2|7|7|one field too many", "202301|A3|FA|D3|8"]),
    "202302.csv": ("utf-8", ["periodo|cod_alumno|tipo_documento|COD_DOCUMENTO|monto", "202302|Ñ1|BV|D4|1"]),
    "202401.csv": ("utf-8", ["periodo|cod_alumno|monto", "202401|A9|5"]),
}


def _deliver(folder):
    for name, (encoding, lines) in FILES.items():
        (folder / name).write_bytes("\n".join([*lines, ""]).encode(encoding))
    return str(folder)


def test_aliased_headers_are_joined_and_incomplete_files_are_rejected(spark, tmp_path):
    out, rejected = read_extracts(spark, "billing", _deliver(tmp_path))
    got = {tuple(r) for r in out.select("periodo", "cod_alumno", "tipo_documento", "cod_documento", "monto", "monto_pagado").collect()}
    assert got == {("202301", "Ñ1", "BV", "D1", "10.5", "0"), ("202301", "A3", "FA", "D3", "8", None),
                   ("202302", "Ñ1", "BV", "D4", "1", None)}
    assert [(f.rsplit("/", 1)[1], missing) for f, missing in rejected] == [("202401.csv", ["tipo_documento", "cod_documento"])]
    assert {r.periodo for r in periods_from_files(out).collect()} == {202301, 202302}


def test_files_are_grouped_by_header_and_encoding(spark, tmp_path):
    groups = read_delimited(spark, _deliver(tmp_path))
    assert sorted((len(g.header), g.rows.count()) for g in groups) == [(3, 1), (5, 1), (6, 2)]


# Values that a delivery must not change: accents, quotes, separators, line breaks and outer spaces.
AWKWARD = ["Ñandú", 'a "quoted" word', "a|b", "two\nlines", "carriage\r\nreturn", "  outer  ", 'ends in "', "back\\slash\\", "#x", '"', "a,b", "x\ry"]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("encoding", ["utf-8-sig", "latin-1"])
def test_awkward_values_arrive_unchanged(spark, tmp_path, encoding, end):
    names = list(DELIVERED_HEADERS["term_withdrawals"])
    values = [v for v in AWKWARD if end == "\n" or "\r" not in v]
    lines = ["|".join(names), *["|".join(["202302", f"s{k}", *['"' + v.replace('"', '""') + '"'] * 3, ""]) for k, v in enumerate(values)]]
    (tmp_path / "in" / "term_withdrawals").mkdir(parents=True)
    (tmp_path / "in" / "term_withdrawals" / "202302.csv").write_bytes((end.join(lines) + end).encode(encoding))
    report = load_extract(spark, "term_withdrawals", str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in report] == [("term_withdrawals", 202302, [], len(values), 5 * len(values))]
    rows = spark.read.parquet(str(tmp_path / "out")).select("cod_alumno", "fec_sol_retciclo", "cod_tipo_retciclo", "cod_motivo_retciclo").collect()
    assert {tuple(r) for r in rows} == {(f"s{k}", v, v, None) for k, v in enumerate(values)}


def test_one_period_is_replaced_and_rejected_files_load_nothing(spark, tmp_path):
    names = list(DELIVERED_HEADERS["term_withdrawals"])
    folder = tmp_path / "in" / "term_withdrawals"
    folder.mkdir(parents=True)

    def deliver(period, students, header=names):
        (folder / f"{period}.csv").write_text("\n".join(["|".join(header), *[f"{period}|{s}|R" for s in students]]))

    def table():
        return sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).select("periodo", "cod_alumno").collect()))

    args = spark, "term_withdrawals", str(tmp_path / "in"), str(tmp_path / "out")
    deliver(202301, "ab")
    deliver(202302, "c")
    deliver(202400, "d", names[:3])
    (folder / "202401.csv").touch()
    columns = list(DELIVERED_HEADERS["term_withdrawals"].values())
    assert sorted(tuple(r)[1:] for r in load_extract(*args).collect()) == [
        (202301, [], 2, 6), (202302, [], 1, 3), (202400, columns[3:], 0, 0), (202401, columns, 0, 0)]
    assert table() == [(202301, "a"), (202301, "b"), (202302, "c")]
    deliver(202301, "x")
    deliver(202302, "y")
    assert [tuple(r)[1:] for r in load_extract(*args, period=202301).collect()] == [(202301, [], 1, 3)]
    assert table() == [(202301, "x"), (202302, "c")]
    deliver(202301, "z", names[1:])
    assert [tuple(r)[1:] for r in load_extract(*args, period=202301).collect()] == [(202301, ["periodo"], 0, 0)]
    assert table() == [(202301, "x"), (202302, "c")]
