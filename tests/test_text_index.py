"""A stored text index that follows its materials. All texts are made up for the tests."""

import shutil

from rollcall import jobs
from rollcall.operators import search
from rollcall.plans import insights, text_index
from rollcall.schemas import TABLES
from rollcall.sources import storage
from tests.compare import diff
from tests.fixture import table_set


def state(spark, folder):
    rows = lambda name: sorted(map(str, storage.read_current(spark, f"{folder}/{name}").collect()))
    return [rows(name) for name in ("postings", "documents", "statistics")]


def versions(spark, folder):
    return [storage.current_version(spark, f"{folder}/{name}") for name in ("postings", "documents", "statistics")]


def test_an_updated_index_equals_a_new_one(spark):
    table = lambda rows: spark.createDataFrame(rows, TABLES["materials"])
    old = [(n, "t", f"common word{n} old{n} old{n}", n) for n in range(1, 30)] + [(30, "t", None, 1)]
    batch = [(1, "t", "common new", 1), (2, "t", None, 2), (3, "t", old[2][2], 3), (4, "t", old[3][2], 44), (30, "t", "filled", 1), (31, "t", "Common, later", None), (32, "t", None, 1), (33, "t", "", 1)]
    folder, fresh = storage.job_folder(spark, "test-index"), storage.job_folder(spark, "test-index")
    text_index.build_index(table(old).repartitionByRange(4, "material_id"), folder)
    text_index.update_index(table(batch), folder, removed=spark.createDataFrame([(5,), (77,)], "material_id long"))
    now = {r[0]: r for r in old + batch if r[0] != 5}
    text_index.build_index(table([*now.values()]), fresh)
    assert state(spark, folder) == state(spark, fresh)
    words = {r.token for r in text_index.read_index(spark, folder)[0].collect()}
    assert "new" in words and not words & {"old1", "old2", "old5"}
    assert {r.material_id for r in search.scores(None, "later", text_index.read_index(spark, folder)).collect()} == {31}
    before = versions(spark, folder)
    text_index.update_index(table(batch), folder)
    assert versions(spark, folder) == before


def test_each_text_is_split_into_tokens_once(spark):
    rows = [(1, "t", "Common one one", 1), (1, "t", "Common one one", 1), (1, "t", "Common one one", 2), (2, "t", None, 1), (3, "t", "", 1), (4, "t", "...", 1), (5, "t", "common", None)]
    postings = search.text_index(spark.createDataFrame(rows, TABLES["materials"]))
    assert postings._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    found = {tuple(r) for r in postings.collect()}  # a material that comes twice counts twice
    assert found == {("common", 1, 1, 2, 3), ("one", 1, 1, 4, 3), ("common", 1, 2, 1, 3), ("one", 1, 2, 2, 3), ("common", 5, None, 1, 1)}


def test_texts_are_dealt_out_once_to_as_many_tasks_as_their_length_asks_for(spark, monkeypatch):
    monkeypatch.setattr(text_index, "TASK_CHARACTERS", 40)
    rows = [(n // 2, "t", f"common word{n % 3} common", n % 4) for n in range(40)] + [(50, "t", None, 1)]
    postings = text_index._postings(spark.createDataFrame(rows, TABLES["materials"]))
    assert postings._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert 10 < postings.rdd.getNumPartitions() <= 21
    assert sum(r.tf for r in postings.collect()) == 120  # also of the materials that come twice
    nothing = text_index._postings(spark.createDataFrame(rows[-1:], TABLES["materials"]))
    assert nothing.isEmpty()


def test_searches_follow_the_materials_without_reading_their_texts(spark, data_dir, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in TABLES:
        shutil.copyfile(f"{data_dir}/sf0.001/{name}.parquet", folder / f"{name}.parquet")
    first = jobs.text_search_top_n(spark, str(folder)).collect()
    assert diff(first, search.text_search_top_n(jobs.read_table(spark, str(folder), "materials"), jobs.DEFAULT_TERM).collect()) == ""
    new = spark.createDataFrame([(10**9, "t", "Введение", 1)], TABLES["materials"]).toPandas()
    (folder / "materials.parquet").unlink()
    both = jobs.read_table(spark, f"{data_dir}/sf0.001", "materials").unionByName(spark.createDataFrame(new, TABLES["materials"]))
    both.write.parquet(str(folder / "materials.parquet"))
    found = jobs.text_search_top_n(spark, str(folder))
    assert {r.material_id for r in found.collect()} == {r.material_id for r in first} | {10**9}
    assert "materials.parquet" not in found._jdf.queryExecution().toString()


def test_search_terms_of_courses_with_odd_materials(spark):
    texts = [(1, "t", "alpha beta beta", 1), (1, "t", "alpha beta beta", 1), (1, "t", "alpha gamma", 2), (2, "t", "alpha", 1), (3, "t", "beta delta", None), (4, "t", "alpha", 99), (5, "t", None, 1), (6, "t", "...", 1), (7, "t", "Delta", 3)]
    t, folder = table_set(spark, materials=texts), storage.job_folder(spark, "test-index")
    text_index.build_index(t.materials, folder)
    t.text_index = text_index.read_index(spark, folder)
    course_of = {c.class_id: c.course_id for c in t.classes.collect()}
    held = {(word, n, c) for n, _, text, c in texts for word in (text or "").lower().replace(".", "").split()}
    own = {(course_of[c], word, n) for word, n, c in held if c in course_of}
    expected = set()
    for course, word in {x[:2] for x in own}:
        found, hits = len({n for c, w, n in own if (c, w) == (course, word)}), len({n for w, n, _ in held if w == word})
        expected.add((course, word, found, hits, 2 * found / (hits + len({n for c, _, n in own if c == course}))))
    terms = insights.course_search_terms(t)
    assert terms._jdf.queryExecution().executedPlan().toString().count("ReadSchema: struct<token") == 2  # a course's materials are counted without words
    assert {tuple(r) for r in terms.collect()} == expected and len(expected) > 3
