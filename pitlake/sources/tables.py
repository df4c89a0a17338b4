"""Loading the raw tables of a lake folder.

A lake folder holds one Parquet dataset per table, ``<base>/<name>.parquet``.
Callers pass the folder; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRANSFER_TABLES = ("transfers", "fraud_runs", "code_list", "watch_list")
STUDENT_TABLES = (
    "enrollments", "enrolled_courses", "assessments", "billing",
    "term_withdrawals", "course_withdrawals", "class_sessions", "absences",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))
