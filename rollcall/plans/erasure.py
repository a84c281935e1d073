"""Erasing former students from every store that holds their personal data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators import graph, joins
from rollcall.sources import exports, storage

# The column of each store that names a student, and what it holds for a student_id.
# Students go last: a stopped erasure can still tell from them who was to be erased.
STORES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "attendances": ("student_id", lambda s: s),
    "key_values": ("key", lambda s: F.concat(F.lit("student:"), s.cast("string"))),
    "vertices": ("id", lambda s: s),
    "edges": ("src", lambda s: s),
    "students": ("student_id", lambda s: s),
}


def students_of_year(students: DataFrame, groups: DataFrame, year: int) -> DataFrame:
    """student_id of all students whose group started in ``year``."""
    return students.join(groups.where(F.col("year") == year), "group_id", "left_semi").select("student_id")


class StudentStores:
    """Stores of personal data, written from the tables ``t`` into a new folder, and their erasure.

    ``students`` and ``attendances`` hold every row as it is, ``key_values``
    one record per student, ``vertices`` the students whose group exists, and
    ``edges`` their groups and the sessions they attended.
    """

    def __init__(self, t):
        self.spark = t.students.sparkSession
        self.folder = storage.job_folder(self.spark, "student-stores")
        members = t.students.join(t.study_groups, "group_id", "left_semi")
        sessions = joins.taken_sessions(t.schedule, t.classes, t.courses, t.study_groups)
        first = {
            "students": t.students,
            "attendances": t.attendances,
            "key_values": exports.student_key_values(t.students),
            "vertices": members.select(F.lit("Student").alias("label"), F.col("student_id").alias("id"), F.col("full_name").alias("name")),
            "edges": graph.belongs_to(t.students, t.study_groups).unionByName(graph.attended(t.attendances, members, sessions)),
        }
        for name, rows in first.items():
            storage.replace_table(rows, self.path(name))

    def path(self, store: str) -> str:
        return f"{self.folder}/{store}"

    def read(self, store: str) -> DataFrame:
        return storage.read_current(self.spark, self.path(store))

    def erase(self, student_ids: DataFrame) -> DataFrame:
        """Erase all rows about the students in ``student_ids`` (one column); returns store, rows_before, rows_erased.

        Each store gets a new version in one step, in which only the data files
        that held such a row are written anew. Then the files of earlier
        versions go. After a stop, the same call does what is left to do; ids
        that no store knows change nothing. Nobody should read or write the
        stores meanwhile.
        """
        ids, counts = student_ids.toDF("student").dropna().distinct(), []
        for name, (column, value) in STORES.items():
            before = self.read(name).count()
            storage.remove_keys(self.path(name), ids.select(value(F.col("student")).alias(column)))
            self._forget_versions(name)
            counts.append((name, before, before - self.read(name).count()))
        return self.spark.createDataFrame(counts, "store string, rows_before long, rows_erased long")

    def _forget_versions(self, store: str) -> None:
        """Delete data files that the store's current version does not use; all were written by this object."""
        for file in storage.superseded_files(self.spark, self.path(store)):
            fs, p = storage._fs(self.spark, file)
            fs.delete(p, False)
