"""Contact tracing against a walk through the days, and on a case worked out by hand. All visits are made up."""

import datetime as dt
import random

import pytest

from rollcall.operators.sizing import checkpointed
from rollcall.plans import contacts
from tests.fixture import d, table_set, ts

SCHEMA = "student_id long, schedule_id long, day date"


def walked(visits, first):
    """Day by day: whoever met someone infectious that day is reached, and infectious from the next day."""
    reached = {first: dt.date.min}
    for day in sorted({v[2] for v in visits}):
        today = [v for v in visits if v[2] == day]
        spreading = {s for who, s, _ in today if reached.get(who, dt.date.max) < day}
        for who, session, _ in today:
            if session in spreading:
                reached.setdefault(who, day)
    return {who: day for who, day in reached.items() if who != first}


@pytest.mark.parametrize("seed", range(4))
def test_reached_students_equal_a_walk_through_the_days(spark, seed):
    r = random.Random(seed)
    day = {s: d("2023-09-01") + dt.timedelta(r.randrange(25)) for s in range(60)}
    visits = sorted({(r.randrange(150), s, day[s]) for s in day for _ in range(4)})
    first = visits[0][0]
    found = contacts.reached_students(checkpointed(spark.createDataFrame(visits, SCHEMA)), first).collect()
    want = walked(visits, first)
    assert {(x.student_id, x.reached_on) for x in found} == {*want.items()} and len(found) == len(want) > 5


def test_an_infection_takes_a_day_and_needs_known_students(spark):
    # Student 1 meets 2 on the 1st; 2 meets 3 on the same day and 4 on the 2nd; 99 does not exist; 5 meets 4 too early.
    days = {1: "2023-09-01", 2: "2023-09-01", 3: "2023-09-02", 4: "2023-09-01", 5: None, 6: "2023-11-01"}
    schedule = [(s, "t", x and d(x), None, 1) for s, x in days.items()]
    present = [(1, 1), (2, 1), (2, 2), (3, 2), (2, 3), (4, 3), (99, 3), (4, 4), (5, 4), (1, 5), (6, 5), (1, 6), (7, 6)]
    marks = [(a, s, True, None, ts("2023-09-05T10:00:00")) for a, s in present] + [(8, 1, False, None, ts("2023-09-05T10:00:00")), (8, 1, True, None, ts("2023-09-06T10:00:00"))]
    t = table_set(spark, schedule=schedule, attendances=marks)
    assert {tuple(r) for r in contacts.contact_tracing(t, first=1).collect()} == {(2, d("2023-09-01")), (4, d("2023-09-02"))}
    assert {tuple(r) for r in contacts.contact_tracing(t).collect()} == {(1, d("2023-09-01")), (3, d("2023-09-01")), (4, d("2023-09-02"))}
    assert contacts.contact_tracing(t, "2020-01-01", "2020-02-01").count() == 0
    assert contacts.contact_tracing(t, first=12345).count() == 0
