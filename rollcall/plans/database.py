"""Loading the raw tables into one store whose rows keep the database's constraints.

Rows that name a parent that is not loaded, or hold a text that is too long,
are set aside with the constraints they break. Parents are loaded before their
children, so a rejected row takes everything that depends on it along. Of
several marks for one student and session the earliest is loaded.

Every table is a function of the input and of its loaded parents, and replaces
the stored one only if its contents differ: a run that was stopped is finished
by the next, and loading the same input again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.marks import PAIR, earliest_rows
from rollcall.schemas import TABLES
from rollcall.sources import storage

# Tables in load order. A column that is another table's key refers to it.
KEYS = {
    "universities": "university_id",
    "institutes": "institute_id",
    "departments": "dept_id",
    "specialties": "spec_id",
    "courses": "course_id",
    "study_groups": "group_id",
    "students": "student_id",
    "classes": "class_id",
    "materials": "material_id",
    "schedule": "schedule_id",
    "attendances": None,
}
# Most characters of a text; blanks beyond them are cut off.
LENGTHS = {("universities", "name"): 255, ("institutes", "name"): 255, ("specialties", "code"): 10, ("students", "code"): 20}
REJECTED = "rejected"


def references(name: str) -> dict[str, str]:
    """The columns of a table that refer to other tables, with those tables."""
    return {key: parent for parent, key in KEYS.items() if key in TABLES[name].names and parent != name}


def _broken(checks: dict[str, Column]) -> Column:
    """The names of the constraints whose check says that the row breaks them."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks.items()])).cast("array<string>")


def check_rows(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of table ``name`` with texts cut to length and ``broken``, the constraints each breaks.

    ``parents`` are the loaded tables. A null reference breaks nothing.
    """
    checks, columns = {}, rows.columns
    for (table, column), most in LENGTHS.items():
        if table == name:
            checks[f"{name}.{column} has at most {most} characters"] = F.coalesce(F.char_length(F.rtrim(F.substring(column, most + 1, 1 << 30))) > 0, F.lit(False))
            rows = rows.withColumn(f"_{column}", F.substring(column, 1, most))
    for column, parent in references(name).items():
        known = parents[parent].select(F.col(column).alias(f"_{column}")).distinct()
        rows = rows.join(known, F.col(column) == F.col(f"_{column}"), "left")
        checks[f"{name}.{column} refers to {parent}"] = F.col(column).isNotNull() & F.col(f"_{column}").isNull()
    cut = {c for t, c in LENGTHS if t == name}
    broken = _broken(checks) if checks else F.array().cast("array<string>")
    whole = rows.withColumn("broken", broken)
    kept = [F.when(F.size("broken") == 0, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in cut else F.col(c) for c in columns]
    return whole.select(*kept, "broken")


def _split_marks(marks: DataFrame, parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(marks to load, rejected marks).

    References are looked up once per pair of student and session, so a session
    that a tenth of all marks belong to brings one row per student.
    """
    earliest = earliest_rows(marks)
    checked = check_rows("attendances", earliest, parents)
    bad = checked.where(F.size("broken") > 0).select(*[F.col(c).alias(f"_{c}") for c in PAIR], "broken")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PAIR]
    return checked.where(F.size("broken") == 0).drop("broken"), marks.join(bad, same).select(*marks.columns, "broken")


def load_database(t, folder: str) -> DataFrame:
    """Load all tables of ``t`` into the store under ``folder``; returns what happened to the rows of each.

    Loaded rows are in ``<folder>/<table>``, rejected ones with ``broken`` in
    ``<folder>/rejected/<table>``. One row per table: table_name, rows_read,
    rows_loaded, rows_rejected, rows_repeated.
    """
    loaded: dict[str, DataFrame] = {}
    counts = []
    for name, key in KEYS.items():
        rows = getattr(t, name)
        spark = rows.sparkSession
        if key is None:
            good, bad = _split_marks(rows, loaded)
        else:
            checked = check_rows(name, rows, loaded)
            good, bad = checked.where(F.size("broken") == 0).drop("broken"), checked.where(F.size("broken") > 0)
        storage.replace_if_changed(good, f"{folder}/{name}")
        storage.replace_if_changed(bad, f"{folder}/{REJECTED}/{name}")
        loaded[name] = storage.read_current(spark, f"{folder}/{name}", TABLES[name])
        rejected = storage.read_current(spark, f"{folder}/{REJECTED}/{name}")
        counts.append((name, *(df.count() for df in (rows, loaded[name], rejected))))
    report = spark.createDataFrame(counts, "table_name string, rows_read long, rows_loaded long, rows_rejected long")
    return report.withColumn("rows_repeated", F.col("rows_read") - F.col("rows_loaded") - F.col("rows_rejected"))
