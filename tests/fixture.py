"""A small university built in memory: ten of each entity with known answers.

For each n in 1..10, group n and course n belong to specialty n of
department n; class n of course n lasts 120 minutes and has material n and
session n on the class date. Names and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from rollcall.plans.tableset import TableSet
from rollcall.schemas import GENERAL, LAB, LECTURE, SEMINAR, SPECIAL, TABLES

KINDS = {1: (LECTURE, SPECIAL), 2: (SEMINAR, SPECIAL), 3: (LECTURE, SPECIAL), 4: (LAB, GENERAL),
         5: (LECTURE, GENERAL), 6: (SEMINAR, SPECIAL), 7: (LECTURE, GENERAL), 8: (LECTURE, GENERAL),
         9: (SEMINAR, GENERAL), 10: (LECTURE, SPECIAL)}
DATES = {1: "2023-09-01", 2: "2023-09-05", 3: "2023-09-10", 4: "2023-09-15", 5: "2023-09-20",
         6: "2023-09-25", 7: "2023-10-01", 8: "2023-10-05", 9: "2023-10-10", 10: "2023-10-15"}
TERM_IN_TEXT = {1, 3, 5, 7, 8, 10}
MEMBERS = {1: [1, 2, 3], 2: [4, 5], 3: [6, 7], 4: [8], 5: [9], 6: [10]}
PRESENT = [(1, 1), (2, 1), (6, 3), (1, 2), (5, 3), (8, 5), (9, 6)]
ABSENT = [(3, 1), (4, 2), (7, 4)]


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def seed_rows() -> dict[str, list[tuple]]:
    rng = range(1, 11)
    rows = {
        "universities": [(n, f"University {n}") for n in rng],
        "institutes": [(n, f"Institute {n}", (n + 1) // 2) for n in rng],
        "departments": [(n, f"Department {n}", f"Head {n}", f"ext-{n}", (n + 1) // 2) for n in rng],
        "specialties": [(n, f"Specialty {n}", f"SP-{n}", n) for n in rng],
        "courses": [(n, f"Course {n}", n) for n in rng],
        "study_groups": [(n, f"G-{n}", 2022, n) for n in rng],
        "students": [(s, f"Student {s}", f"S{s:09d}", g) for g, ss in MEMBERS.items() for s in ss],
        "classes": [
            (n, KINDS[n][0], f"Topic {n}, part 1", f"needs {n}", d(DATES[n]), 120, KINDS[n][1], n) for n in rng
        ],
        "schedule": [(n, f"Topic {n}, part 1", d(DATES[n]), d(DATES[n]), n) for n in rng],
        "materials": [
            (n, f"Notes {n}", ("Введение: " if n in TERM_IN_TEXT else "Обзор: ") + f"text of material {n}", n)
            for n in rng
        ],
        "attendances": [(s, c, True, d(DATES[c]), ts(DATES[c] + "T10:00:00")) for s, c in PRESENT]
        + [(s, c, False, d(DATES[c]), ts(DATES[c] + "T10:00:00")) for s, c in ABSENT],
    }
    docs = []
    layout = {1: {1: [1, 2], 2: [3, 4]}, 2: {3: [5], 4: [6]}, 3: {5: [7], 6: [8]}, 4: {7: [9], 8: [10]},
              5: {9: [], 10: []}}
    for u in rng:
        insts = [
            (i, f"Institute {i}", [(dep, f"Department {dep}", f"Head {dep}", f"ext-{dep}") for dep in deps])
            for i, deps in layout.get(u, {}).items()
        ]
        docs.append((u, f"University {u}", insts))
    rows["org_documents"] = docs
    rows["teaching_days"] = [(n, d(DATES[n]), 3) for n in rng]
    return rows


def table_set(spark: SparkSession, **overrides: list[tuple]) -> TableSet:
    rows = seed_rows()
    rows.update(overrides)
    return TableSet(**{name: spark.createDataFrame(r, TABLES[name]) for name, r in rows.items()})
