"""Pipe-delimited extracts: encoding per file, ragged rows, header aliases, periods.

Delivered files are text with a header line, one file per dataset and
period, named ``YYYYTT.csv``.  Everything is read as text.  One distributed pass
over the lines finds out how each file is written; no file is opened on Spark's driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pitlake.functions.periods import parse_period

SEPARATOR = "|"
FALLBACK_ENCODING = "ISO-8859-1"
PERIOD_IN_NAME = r"(?:^|/)([0-9]{6})\.csv(?:/|$)"


@dataclass(frozen=True)
class FileGroup:
    """Files that are written alike, and their rows with columns named as in the header, plus ``_file``."""

    header: list[str]
    files: list[str]
    rows: DataFrame


def inspect_files(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    """One row per file: its encoding, header names and line end, and whether values hold line breaks.

    A file is UTF-8 when every line is valid UTF-8, else Latin-1.  A line with an odd
    number of quotes is part of a longer record; such files cannot be read in splits.
    An empty file has one column without a name.  ``names`` is a pattern for file names.
    """
    value, file = F.col("value"), F.col("_metadata.file_path").alias("file")
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", names).option("lineSep", "\n").text(path)
    files = spark.createDataFrame([(f,) for f in text.inputFiles()], "file string")  # names only; scans pass over empty files
    lines = text.select(
        file, value, F.is_valid_utf8(value).alias("_utf8"),
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("_place"),
        (F.octet_length(value) - F.octet_length(F.replace(value, F.lit('"'), F.lit("")))).alias("_quotes"))
    found = lines.groupBy("file").agg(
        F.min_by(value.cast("binary"), "_place").alias("_first"), F.bool_and("_utf8").alias("_utf8"),
        F.bool_or(F.col("_quotes") % 2 == 1).alias("broken_lines"))
    encoding = F.when(F.col("_utf8"), F.lit("UTF-8")).otherwise(F.lit(FALLBACK_ENCODING))
    first = F.when(F.col("_utf8"), F.decode("_first", "UTF-8")).otherwise(F.decode("_first", FALLBACK_ENCODING))
    header = F.transform(F.split(F.regexp_replace(first, r"^﻿|\r$", ""), r"\|"), lambda n: F.trim(F.btrim(F.trim(n), F.lit('"'))))
    # Local paths are written file:/x in one place and file:///x in the other.
    one_form = [F.regexp_replace(df["file"], "^file:/+", "file:/") for df in (files, found)]
    return files.join(found, one_form[0] == one_form[1], "left").select(
        files["file"], encoding.alias("encoding"), F.coalesce(header, F.array(F.lit(""))).alias("header"),
        F.coalesce(first.endswith("\r"), F.lit(False)).alias("crlf"), F.coalesce("broken_lines", F.lit(False)).alias("broken_lines"))


def _field_count(col: F.Column) -> F.Column:
    unquoted = F.regexp_replace(col, r'"[^"]*"', "")
    return F.size(F.split(unquoted, r"\|"))


def _read_group(spark: SparkSession, files: list[str], like: Row) -> DataFrame:
    """Rows of files written alike; quotes inside values are doubled."""
    width = len(like["header"])
    schema = ", ".join(f"`c{i}` string" for i in range(width)) + ", `_corrupt` string"
    df = (spark.read.option("sep", SEPARATOR).option("header", True).option("encoding", like["encoding"])
          .option("escape", '"').option("lineSep", "\r\n" if like["crlf"] else "\n").option("multiLine", like["broken_lines"])
          .option("columnPruning", False)  # a parser that skips columns does not see surplus fields
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt")
          .schema(schema).csv(files))
    # Rows with more fields than the header are skipped; short rows stay padded with nulls.
    # The test also reads a data column: Spark refuses plans that read only
    # the corrupt-record column from a raw CSV scan.
    too_long = F.col("_corrupt").isNotNull() & (
        _field_count(F.coalesce(F.col("_corrupt"), F.col("c0"))) > width)
    df = df.where(~too_long)
    return df.select(*[F.col(f"c{i}").alias(h) for i, h in enumerate(like["header"])],
                     F.col("_metadata.file_path").alias("_file"))


def read_delimited(spark: SparkSession, path: str, names: str = "*") -> list[FileGroup]:
    """Read a folder of delimited files, grouped by the way they are written; ``names`` is a pattern for file names."""
    groups: dict[tuple, list[Row]] = {}
    for row in inspect_files(spark, path, names).collect():  # one row per file
        groups.setdefault((tuple(row["header"]), row["encoding"], row["crlf"], row["broken_lines"]), []).append(row)
    out = []
    for _, like in sorted(groups.items()):
        files = sorted(r["file"] for r in like)
        out.append(FileGroup(like[0]["header"], files, _read_group(spark, files, like[0])))
    return out


def _columns(header: Sequence[str], aliases: Mapping[str, str]) -> dict[str, str]:
    """The column that each header name stands for.

    Names compare without case and without a leading ``#``; one that has no alias is put in lower case.
    """
    known = {k.lstrip("#").strip().lower(): v for k, v in aliases.items()}
    return {h: known.get(name := h.lstrip("#").strip().lower(), name) for h in header}


def missing_columns(header: Sequence[str], aliases: Mapping[str, str], required: Sequence[str]) -> list[str]:
    """Required columns that no name of the header stands for."""
    found = _columns(header, aliases).values()
    return [c for c in required if c not in found]


def conform_headers(groups: Sequence[FileGroup], aliases: Mapping[str, str],
                    required: Sequence[str]) -> tuple[DataFrame | None, list[tuple[str, list[str]]]]:
    """Rename header names to columns and union the groups.

    Files missing a required column are rejected; the list of them with the
    columns they lack is returned beside the union.
    """
    out: DataFrame | None = None
    rejected: list[tuple[str, list[str]]] = []
    for group in groups:
        if missing := missing_columns(group.header, aliases, required):
            rejected += [(f, missing) for f in group.files]
            continue
        rows = group.rows.withColumnsRenamed(_columns(group.header, aliases))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out, rejected


def periods_from_files(df: DataFrame, file_col: str = "_file") -> DataFrame:
    """Distinct periods named by ``YYYYTT.csv`` files (or folders of that name)."""
    return df.select(parse_period(F.regexp_extract(F.col(file_col), PERIOD_IN_NAME, 1)).alias("periodo")).where("periodo IS NOT NULL").distinct()
