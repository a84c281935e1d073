"""Nested organisation documents and nested report documents.

Organisation documents hold one university each, with institutes and their
departments as arrays of structs. Flattening uses ``explode`` (not
``explode_outer``): universities without institutes and institutes without
departments give no rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_departments(documents: DataFrame) -> DataFrame:
    """One row per department listing: university_id, institute_id, department_id, name, head, phone."""
    inst = documents.select("university_id", F.explode("institutes").alias("i"))
    dep = inst.select(
        "university_id", F.col("i.institute_id").alias("institute_id"), F.explode("i.departments").alias("d")
    )
    return dep.select(
        "university_id",
        "institute_id",
        F.col("d.department_id").alias("department_id"),
        F.col("d.name").alias("name"),
        F.col("d.head").alias("head"),
        F.col("d.phone").alias("phone"),
    )


def department_listings(documents: DataFrame) -> DataFrame:
    """Department listings with their position: university_id, ipos, dpos, institute_id, department_id, name."""
    inst = documents.select("university_id", F.posexplode("institutes").alias("ipos", "i"))
    dep = inst.select(
        "university_id",
        "ipos",
        F.col("i.institute_id").alias("institute_id"),
        F.posexplode("i.departments").alias("dpos", "d"),
    )
    return dep.select(
        "university_id",
        "ipos",
        "dpos",
        "institute_id",
        F.col("d.department_id").alias("department_id"),
        F.col("d.name").alias("name"),
    )


def department_names(documents: DataFrame) -> DataFrame:
    """department_id, department_name: the last listing by university, institute and position wins.

    A listed null name stays null.
    """
    rows = department_listings(documents).filter(F.col("department_id").isNotNull())
    order = F.struct("university_id", "ipos", "dpos")
    return rows.groupBy("department_id").agg(
        F.max_by(F.struct("name"), order).getField("name").alias("department_name")
    )


def department_lookup(rows: DataFrame, documents: DataFrame, key: str = "dept_id") -> DataFrame:
    """Add ``department`` to rows by their ``key`` from the documents; "" when not listed."""
    names = department_names(documents).select(
        F.col("department_id").alias(key), F.col("department_name").alias("department"), F.lit(True).alias("_found")
    )
    out = rows.join(names, key, "left")
    return out.withColumn(
        "department", F.when(F.col("_found").isNull(), F.lit("")).otherwise(F.col("department"))
    ).drop("_found")


def nest_group_report(rows: DataFrame) -> DataFrame:
    """Fold flat group hours rows into one document per group_id.

    students: one element per student_id ascending, each with courses: one
    element per course_id ascending. Arrays are sorted by their leading id, so
    the result does not depend on row order.
    """
    per_student = rows.groupBy("group_id", "group_name", "student_id", "student_name").agg(
        F.sort_array(
            F.collect_list(
                F.struct("course_id", "course_title", "planned_hours", "attended_hours")
            )
        ).alias("courses")
    )
    return per_student.groupBy("group_id", "group_name").agg(
        F.sort_array(F.collect_list(F.struct("student_id", "student_name", "courses"))).alias(
            "students"
        )
    )


def utc_wall_time(as_of: _dt.datetime | str | None) -> Column:
    """A ``timestamp_ntz`` holding UTC wall time, whatever the session time zone.

    ``as_of`` may be an aware datetime (converted to UTC), a naive datetime or
    an ISO string (taken as UTC wall time), or None for the current instant.
    """
    if as_of is None:
        return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.isoformat(sep=" ")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def nest_attendance_report(
    ranked: DataFrame,
    total_lectures: DataFrame,
    term: str,
    start: str,
    end: str,
    as_of: _dt.datetime | str | None = None,
) -> DataFrame:
    """Wrap ranked report rows into one document row.

    ``ranked`` carries rank and the report columns; ``total_lectures`` is a one-row
    frame. An empty ranking gives an empty list, never a missing row. The list
    holds at most k elements, the ranking size.
    """
    students = ranked.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("rank").cast("int").alias("rank"),
                    "student_id",
                    "code",
                    "full_name",
                    "group",
                    "specialty",
                    "department",
                    "attendance_percent",
                )
            )
        ).alias("students")
    )
    return students.select(
        F.lit(term).alias("term"),
        F.struct(F.to_date(F.lit(start)).alias("start"), F.to_date(F.lit(end)).alias("end")).alias(
            "period"
        ),
        "students",
        total_lectures.select("total_lectures").scalar().alias("total_lectures"),
        utc_wall_time(as_of).alias("timestamp"),
    )
