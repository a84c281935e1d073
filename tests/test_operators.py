"""Operators on hand-built rows: search, patterns, documents, loads, sampling, storage."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from rollcall.functions.text import contains_pattern
from rollcall.operators import filters, loads, marks, nested, sampling, search
from rollcall.schemas import TABLES
from rollcall.sources import storage
from rollcall.sources.tables import SchemaMismatch, read_parquet_typed
from tests.fixture import d, seed_rows, table_set, ts


def materials(spark, rows):
    return spark.createDataFrame(rows, TABLES["materials"])


def test_whole_token_match(spark):
    m = materials(
        spark,
        [
            (1, "t", "ВВЕДЕНИЕ в курс", 1),
            (2, "t", "о введению", 2),
            (3, "введение", "только заголовок", 3),
            (4, "t", "(введение)", 4),
            (5, "t", None, 5),
            (6, "t", "введе́ние с ударением", 6),
        ],
    )
    assert {r.material_id for r in search.text_match(m, "введение").collect()} == {1, 4}
    assert {r.material_id for r in search.text_match(m, "курс введение").collect()} == {1, 4}


def test_bm25_by_brute_force(spark):
    import math

    texts = ["a b a", "b c", "a", "c c c c", "", "d a"]
    m = materials(spark, [(i + 1, "t", s, i + 1) for i, s in enumerate(texts)])
    got = {r.material_id: r.score for r in search.text_search_top_n(m, "a c", 10).collect()}
    toks = [s.split() for s in texts]
    n = len(toks)
    avgdl = sum(len(t) for t in toks) / n
    want = {}
    for i, t in enumerate(toks):
        s = 0.0
        for w in ("a", "c"):
            tf = t.count(w)
            if tf:
                nt = sum(1 for x in toks if w in x)
                idf = math.log(1 + (n - nt + 0.5) / (nt + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(t) / avgdl))
        if s:
            want[i + 1] = s
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)
    top2 = [r.material_id for r in search.text_search_top_n(m, "a c", 2).collect()]
    assert top2 == sorted(want, key=lambda k: (-want[k], k))[:2]


def test_index_search_agrees_with_text_search(spark):
    rows = seed_rows()["materials"] + [(11, "t", "введение введение лекция", 11), (12, "t", "", 12)]
    m = materials(spark, rows)
    direct = {r.material_id: r.score for r in search.bm25_scores(m, "введение").collect()}
    indexed = {
        r.material_id: r.score
        for r in search.search_index(search.text_index(m), search.index_documents(m), "введение").collect()
    }
    assert direct.keys() == indexed.keys()
    for k in direct:
        assert indexed[k] == pytest.approx(direct[k], rel=1e-12)


def test_postings(spark):
    m = materials(spark, [(1, "t", "Введение. введение, Курс", None), (2, "t", None, 2)])
    got = sorted(tuple(r) for r in search.text_index(m).collect())
    assert got == [("введение", 1, None, 2, 3), ("курс", 1, None, 1, 3)]


@pytest.mark.parametrize(
    "text,title,match",
    [("a_c", "ABC", True), ("a\\b", "ab", True), ("a\\%", "a%", True), ("a\\%", "ab", False), ("", "x", True)],
)
def test_contains_with_wildcards(spark, text, title, match):
    df = spark.createDataFrame([(1, title, 1)], TABLES["courses"])
    assert filters.filter_contains_ci(df, "title", text).count() == (1 if match else 0)
    assert contains_pattern("a\\b").count("\\") == 0


def test_semester_bounds_and_errors(spark):
    df = spark.createDataFrame([(d("2023-06-30"),), (d("2023-07-01"),), (None,)], "date date")
    assert filters.filter_semester(df, 1).count() == 1
    assert filters.filter_semester(df, 2).count() == 1
    with pytest.raises(ValueError):
        filters.filter_optional(df, semester=3)


def test_period_keeps_both_end_days(spark):
    df = spark.createDataFrame([(d("2023-09-01"),), (d("2023-10-16"),), (d("2023-10-17"),)], "start_time date")
    assert filters.filter_period(df, "2023-09-01", "2023-10-16").count() == 2


def test_department_names_last_listing_wins(spark):
    docs = spark.createDataFrame(
        [
            (2, "U2", [(20, "I20", [(7, "Later", None, None)])]),
            (1, "U1", [(10, "I10", [(7, "Earlier", "h", "p"), (8, None, None, None)]), (11, "I11", [])]),
            (3, "U3", []),
        ],
        TABLES["org_documents"],
    )
    names = {r.department_id: r.department_name for r in nested.department_names(docs).collect()}
    assert names == {7: "Later", 8: None}
    flat = nested.flatten_departments(docs).collect()
    assert len(flat) == 3
    rows = spark.createDataFrame([(1, 7), (2, 9), (3, None)], "spec_id long, dept_id long")
    got = {r.spec_id: r.department for r in nested.department_lookup(rows, docs).collect()}
    assert got == {1: "Later", 2: "", 3: ""}


def test_nest_then_flatten_is_identity(spark):
    rows = [(1, "G", s, f"S{s}", c, f"C{c}", 2 * c, c) for s in (3, 1, 2) for c in (2, 1)]
    df = spark.createDataFrame(
        rows,
        "group_id long, group_name string, student_id long, student_name string, course_id long, "
        "course_title string, planned_hours long, attended_hours long",
    )
    doc = nested.nest_group_report(df)
    flat = doc.select("group_id", "group_name", F.explode("students").alias("s")).select(
        "group_id", "group_name", "s.student_id", "s.student_name", F.explode("s.courses").alias("c")
    ).select("group_id", "group_name", "student_id", "student_name", "c.*")
    assert sorted(map(tuple, flat.collect())) == sorted(rows)
    assert [s.student_id for s in doc.first().students] == [1, 2, 3]


def mark_rows():
    # Made-up marks: a copy, a later re-mark, equal instants with different presence.
    return [
        (1, 1, False, d("2023-09-01"), ts("2023-09-01T10:00:00")),
        (1, 1, False, d("2023-09-01"), ts("2023-09-01T10:00:00")),
        (1, 1, True, d("2023-09-01"), ts("2023-09-02T10:00:00")),
        (2, 1, None, d("2023-09-03"), ts("2023-09-01T10:00:00")),
        (2, 1, False, None, ts("2023-09-01T10:00:00")),
        (3, 1, None, None, ts("2023-09-01T10:00:00")),
        (3, 1, None, d("2023-09-05"), ts("2023-09-01T10:00:00")),
        (99, 1, True, d("2023-09-01"), ts("2023-09-01T09:00:00")),
    ]


def test_earliest_marks(spark):
    a = spark.createDataFrame(mark_rows(), TABLES["attendances"])
    got = {(r.student_id, r.schedule_id): (r.presence, r.date) for r in marks.earliest_marks_dated(a).collect()}
    assert got[(1, 1)] == (False, d("2023-09-01"))
    assert got[(2, 1)] == (False, None)
    assert got[(3, 1)] == (None, d("2023-09-05"))
    simple = {(r.student_id, r.schedule_id): r.presence for r in marks.earliest_marks(a).collect()}
    assert simple == {k: v[0] for k, v in got.items()}


def test_keyed_load_quarantines_unknown_ids(spark):
    t = table_set(spark, attendances=mark_rows())
    keyed = marks.keyed_attendance(t.attendances, t.students, t.schedule)
    assert {r.student_id for r in keyed.collect()} == {1, 2, 3}
    bad = marks.unknown_marks(t.attendances, t.students, t.schedule).collect()
    assert [(r.student_id, r.reason) for r in bad] == [(99, "unknown_student")]


def test_insert_if_absent_and_upsert(spark):
    target = spark.createDataFrame([(1, 1, True, d("2023-09-01"))], "student_id long, schedule_id long, presence boolean, date date")
    batch = spark.createDataFrame(
        [
            (1, 1, False, d("2023-09-01"), ts("2024-02-01T00:00:00")),
            (2, 1, False, d("2023-09-01"), ts("2024-02-01T00:00:00")),
            (2, 1, True, d("2023-09-01"), ts("2024-03-01T00:00:00")),
        ],
        TABLES["attendances"],
    )
    ins = {(r.student_id, r.schedule_id): r.presence for r in loads.insert_marks_if_absent(target, batch).collect()}
    assert ins == {(1, 1): True, (2, 1): False}
    up = {(r.student_id, r.schedule_id): r.presence for r in loads.upsert_marks(target, batch).collect()}
    assert up == {(1, 1): False, (2, 1): True}
    again = loads.upsert_marks(loads.upsert_marks(target, batch), batch)
    assert {(r.student_id, r.schedule_id): r.presence for r in again.collect()} == up


def test_dense_positions_by_brute_force(spark):
    ids = [7, 3, 1000, 5, 42, 999, 12345, 6, 2, 77]
    df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(4)
    got = {r.k: r.position for r in loads.dense_positions(df, "k").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(ids))}
    stored = spark.createDataFrame([(50,)], "class_id long")
    keyed = loads.assign_keys(stored, df.withColumnRenamed("k", "source_id"), "class_id", "source_id")
    assert sorted(r.new_id for r in keyed.collect()) == list(range(51, 61))


def test_dense_positions_with_clustered_and_outlying_ids(spark):
    # A dense cluster, a far outlier and negative ids: positions stay 1..n in order.
    ids = list(range(1, 3001)) + [10**15, -5, -10**12] + list(range(10**9, 10**9 + 500))
    df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(7)
    got = {r.k: r.position for r in loads.dense_positions(df, "k", partitions=5).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(ids))}


def test_derived_materials(spark):
    classes = spark.createDataFrame(
        [(5, "Лекция", "Тема, часть 1", None, d("2023-09-01"), 90, "общая", 1),
         (6, "Лекция", None, None, None, 90, "общая", 1)],
        TABLES["classes"],
    )
    stored = spark.createDataFrame([(10, "x", "y", 1)], TABLES["materials"])
    rows = {r.class_id: r for r in loads.derive_materials(classes, stored, 7).collect()}
    assert rows[5].material_id == 11 and rows[6].material_id == 12
    assert rows[6].content is None
    text = rows[5].content
    assert text.startswith("Тема, часть 1. Это автоматически") and "«Тема»" in text
    words = text.split(" — ")[1].split(" по теме")[0].split(" ")
    assert all(w in loads.MATERIAL_KEYWORDS for w in words)
    again = {r.class_id: r.content for r in loads.derive_materials(classes.repartition(3), stored, 7).collect()}
    assert again[5] == text


def test_sampling_is_repeatable_under_any_partitioning(spark):
    pairs = spark.range(1, 2001).select(
        (F.col("id") % 50).alias("student_id"), F.col("id").alias("schedule_id")
    )
    a = sampling.sample_per_key(pairs, 5, 20, 3)
    b = sampling.sample_per_key(pairs.repartition(7), 5, 20, 3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per = {r.student_id: r.n for r in a.groupBy("student_id").agg(F.count("*").alias("n")).collect()}
    assert all(5 <= n <= 20 for n in per.values())
    kids = sampling.expand_children(spark.range(400).withColumnRenamed("id", "group_id"), "group_id", 3, 5, 1)
    sizes = {r.n for r in kids.groupBy("group_id").agg(F.count("*").alias("n")).collect()}
    assert sizes == {3, 4, 5}


def test_fill_fraction_and_existing_rows(spark):
    pairs = spark.range(200000).select(F.col("id").alias("student_id"), F.lit(1).cast("long").alias("schedule_id"))
    marks_df = spark.createDataFrame([(0, 1, True, None, ts("2023-01-01T00:00:00"))], TABLES["attendances"])
    filled = sampling.fill_missing_attendance(pairs, marks_df, 0.35, 5)
    n = filled.count()
    assert abs(n / 199999 - 0.35) < 0.01
    assert filled.filter("student_id = 0").count() == 0


def test_top_up_skips_empty_groups_and_existing_marks(spark):
    t = table_set(spark)
    sg = spark.createDataFrame([(1, 1), (1, 7)], "schedule_id long, group_id long")
    out = sampling.stratified_top_up(sg, t.students, t.attendances, 0.3, 0.6, 1).collect()
    assert {r.student_id for r in out} <= {3}
    assert all(r.presence for r in out)


def test_typed_scan_rejects_drifted_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, "x")], "class_id int, title string").write.parquet(f"{folder}/c.parquet")
    with pytest.raises(SchemaMismatch):
        read_parquet_typed(spark, f"{folder}/c.parquet", TABLES["classes"])


def test_replace_and_append_commit_whole_versions(spark):
    folder = storage.job_folder(spark, "test-table")
    a = spark.createDataFrame([(1,), (2,)], "x long")
    storage.replace_table(a, folder)
    storage.append_table(spark.createDataFrame([(3,)], "x long"), folder)
    assert sorted(r.x for r in storage.read_current(spark, folder).collect()) == [1, 2, 3]
    storage.replace_table(spark.createDataFrame([(9,)], "x long"), folder)
    assert [r.x for r in storage.read_current(spark, folder).collect()] == [9]


def _class_rows(spark, rows):
    return spark.createDataFrame(rows, TABLES["classes"])


def test_class_batch_load_finishes_a_stopped_run(spark):
    from rollcall.plans import class_load

    # Classes, sessions and materials made up for the test.
    stored = _class_rows(
        spark,
        [
            (1, "Лекция", "Основы, часть 1", None, d("2023-09-04"), 90, "общая", 1),
            (5, "Семинар", "Основы, часть 2", "", d("2023-09-11"), 90, "общая", 1),
        ],
    )
    schedule = spark.createDataFrame([(7, "Основы, часть 1", d("2023-09-04"), None, 1)], TABLES["schedule"])
    mats = materials(spark, [(4, "Основы, часть 1", "введение в основы", 1)])
    batch = spark.createDataFrame(
        [
            (30, "Лекция", "Теория, часть 1", None, d("2023-10-02"), 120, "специальная", 2),
            (20, "Лабораторная", "Практика", "ноутбук", None, None, "специальная", 2),
            (40, "Семинар", None, None, d("2023-10-09"), 60, None, 2),
        ],
        "source_id long, type string, title string, requirements string, date date, "
        "duration int, tag string, course_id long",
    )
    folder = storage.job_folder(spark, "test-class-load")
    class_load.store_tables(folder, classes=stored, schedule=schedule, materials=mats)

    # A run that stopped right after committing its key map and its classes.
    storage.append_table(class_load.new_keys(spark, folder, batch), f"{folder}/{class_load.KEY_MAP}")
    keyed = storage.read_current(spark, f"{folder}/{class_load.KEY_MAP}").join(batch, "source_id")
    storage.append_table(keyed.select(*TABLES["classes"].names), f"{folder}/classes")

    for _ in range(2):
        keys = {r.source_id: r for r in class_load.load_class_batch(spark, folder, batch, 7).collect()}
    assert {s: (k.class_id, k.schedule_id, k.material_id) for s, k in keys.items()} == {
        20: (6, 8, 5),
        30: (7, 9, 6),
        40: (8, 10, 7),
    }
    for name, key, n in [("classes", "class_id", 5), ("schedule", "schedule_id", 4), ("materials", "material_id", 4)]:
        ids = [getattr(r, key) for r in storage.read_current(spark, f"{folder}/{name}").collect()]
        assert len(ids) == n and len(set(ids)) == n
    postings, docs = class_load.read_text_index(spark, folder)
    # Material 7 comes from a class without a title: no content, so no index document.
    assert sorted(r.material_id for r in docs.collect()) == [4, 5, 6]
    rebuilt = search.text_index(storage.read_current(spark, f"{folder}/materials", TABLES["materials"]))
    assert sorted(postings.collect()) == sorted(rebuilt.collect())


def test_documents_json_round_trip_keeps_empty_lists(spark):
    from rollcall.sources.tables import document_scan, write_documents

    docs = table_set(spark).org_documents
    path = f"{storage.job_folder(spark, 'test-documents')}/documents"
    write_documents(docs, path)
    back = document_scan(spark, path)
    assert sorted(back.collect()) == sorted(docs.collect())
    empty = {r.university_id: r.institutes for r in back.collect() if r.university_id >= 5}
    assert empty[5][0].departments == [] and empty[6] == []
    assert nested.flatten_departments(back).filter(F.col("university_id") >= 5).count() == 0
