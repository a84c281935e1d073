"""Catching up on missed sessions, and new days for sessions that don't fit."""

from collections import Counter, defaultdict

from rollcall.plans import timetable
from rollcall.plans.tableset import TableSet
from rollcall.sources.tables import Tables
from tests.compare import duckdb_over
from tests.fixture import d, seed_rows, table_set


def walked(sessions, slots):
    """The new day of each session that moves: every one walks from day to day until a slot is free."""
    room, moving = {}, []
    for spec in {s[1] for s in sessions}:
        room[spec] = dict(slots)
        own = defaultdict(list)
        for i, _, day in sorted(s for s in sessions if s[1] == spec):
            own[day].append(i)
        for day, ids in own.items():
            if day in slots:
                moving += [(spec, day, i) for i in ids[slots[day]:]]
                room[spec][day] -= min(len(ids), slots[day])
    out = {}
    for spec, day, i in sorted(moving):
        new = next((n for n in sorted(slots) if n > day and room[spec][n] > 0), None)
        if new:
            room[spec][new] -= 1
        out[i] = (spec, day, new)
    return out


def test_crowded_days_are_relieved(spark):
    rows = seed_rows()
    # Five sessions of specialty 1 on a day for two; made-up days with one slot, none, null and two rows.
    schedule = [(n, "x", d("2023-09-01"), None, 1) for n in (11, 12, 13, 14, 15)] + [(16, "x", d("2023-09-03"), None, 1), (17, "x", None, None, 1), (18, "x", d("2023-09-03"), None, 99)]
    days = [(1, d("2023-09-01"), 2), (2, d("2023-09-02"), 0), (3, d("2023-09-03"), 2), (4, d("2023-09-04"), None), (5, d("2023-09-05"), 0), (6, d("2023-09-05"), 1)]
    found = timetable.timetable_repair(table_set(spark, schedule=schedule, teaching_days=days)).collect()
    old = d("2023-09-01")
    assert {tuple(r) for r in found} == {(13, 1, old, d("2023-09-03")), (14, 1, old, d("2023-09-05")), (15, 1, old, None)}


def test_repair_equals_a_walk_from_day_to_day(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duckdb_over(root)
    sessions = con.execute(
        "SELECT s.schedule_id, co.spec_id, s.start_time FROM schedule s JOIN classes c USING (class_id) JOIN courses co USING (course_id)"
        " WHERE s.start_time IS NOT NULL AND co.spec_id IN (SELECT spec_id FROM study_groups)"
    ).fetchall()
    # A third of the announced slots, so that days are crowded and lines get long.
    slots = dict(con.execute("SELECT date, max(slots) // 3 FROM teaching_days WHERE slots IS NOT NULL GROUP BY date").fetchall())
    t = Tables(spark, root)
    few = t.teaching_days.selectExpr("day_id", "date", "slots div 3 AS slots")
    names = ("study_groups", "courses", "classes", "schedule")
    found = timetable.timetable_repair(TableSet(teaching_days=few, **{n: getattr(t, n) for n in names})).collect()
    want = walked(sessions, slots)
    assert len(want) > 50 and {r.schedule_id: (r.spec_id, r.old_date, r.new_date) for r in found} == want


def test_missed_sessions_are_caught_up_on_a_free_day(spark):
    rows = seed_rows()
    # Session 1 again on a day when specialty 1 is busy, twice on a free day, and on an earlier one.
    title = "Topic 1, part 1"
    more = [(21, "other", d("2023-09-02"), None, 1), (22, title, d("2023-09-02"), None, 2), (24, title, d("2023-09-04"), None, 3), (23, title, d("2023-09-04"), None, None), (25, title, d("2023-08-01"), None, 3)]
    found = timetable.catch_up_sessions(table_set(spark, schedule=rows["schedule"] + more)).where("student_id IN (1, 3)").collect()
    assert Counter(map(tuple, found)) == Counter([(3, 1, 23, d("2023-09-04")), (1, 21, None, None), (3, 21, None, None)])
