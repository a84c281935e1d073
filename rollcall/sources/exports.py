"""Exports: key-value records for a cache, and report documents as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON text layout of stored reports: ISO 8601 dates and zone-less timestamps
# with microseconds.
JSON_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def key_value_export(rows: DataFrame, prefix: str, key: str, fields: list[str]) -> DataFrame:
    """key = '<prefix>:<key value>', value = JSON object of ``fields`` with nulls written as null."""
    return rows.select(
        F.concat(F.lit(prefix + ":"), F.col(key).cast("string")).alias("key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"),
    )


def student_key_values(students: DataFrame) -> DataFrame:
    """One 'student:<id>' key per student with its row as JSON."""
    return key_value_export(students, "student", "student_id", ["student_id", "full_name", "code", "group_id"])


def report_to_json(report: DataFrame) -> DataFrame:
    """One JSON text line per report row (``value``)."""
    return report.select(F.to_json(F.struct(*report.columns), JSON_OPTIONS).alias("value"))


def write_report_json(report: DataFrame, path: str) -> None:
    """Store report rows as JSON lines at path (a new folder)."""
    report.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)


def read_report_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read stored report rows back with their declared schema."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).option("mode", "FAILFAST").json(path)
