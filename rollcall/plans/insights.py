"""Attendance insights built from the same operators as the reports.

Rates per course, department and week, percentile summaries, per-session audience
gaps, off-timetable attendance, runs of consecutive absences, how late marks
are recorded, data-quality counts of raw marks, group namesakes and the
check of organisation documents against the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.expressions import attendance_percent
from rollcall.operators import aggregates, joins, nested, search
from rollcall.operators.marks import PAIR, known_marks, mark_order, presence_of, present_pairs
from rollcall.sources.storage import shuffle_tasks

QUANTILE_ACCURACY = 10000


def _present_expected(t, extra: list[str]) -> DataFrame:
    """Present pairs where the student is expected, with session columns ``extra``."""
    sess = joins.session_courses(t.schedule, t.classes, t.courses)
    sg = joins.student_groups(t.students, t.study_groups)
    return aggregates._present_expected(
        t.attendances, sess.select("schedule_id", "spec_id", *extra), sg, extra
    )


def student_planned_counts(t) -> DataFrame:
    """student_id, attended, total over the whole timetable (students with an expected session)."""
    return aggregates.attendance_counts_planned(
        t.schedule, t.students, t.study_groups, t.classes, t.courses, t.attendances
    )


def attendance_percent_quantiles(t, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """q25, q50, q75 of students' planned attendance percentages (approximate, rank error 1/accuracy)."""
    p = student_planned_counts(t).select(
        (F.lit(100.0) * F.col("attended") / F.col("total")).alias("p")
    )
    q = p.agg(F.percentile_approx("p", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select(
        F.col("q")[0].cast("double").alias("q25"),
        F.col("q")[1].cast("double").alias("q50"),
        F.col("q")[2].cast("double").alias("q75"),
    )


def attendance_rate_by_course(t) -> DataFrame:
    """course_id, course_title, planned, attended, attendance_percent per course with an expected pair.

    planned = sessions of the course times students of the specialty's groups,
    counted without building the pairs.
    """
    sess = joins.session_courses(t.schedule, t.classes, t.courses)
    per_course = sess.groupBy("course_id", "course_title", "spec_id").agg(F.count("*").alias("_s"))
    per_spec = (
        joins.student_groups(t.students, t.study_groups).groupBy("spec_id").agg(F.count("*").alias("_m"))
    )
    planned = per_course.join(per_spec, "spec_id").select(
        "course_id", "course_title", (F.col("_s") * F.col("_m")).cast("bigint").alias("planned")
    )
    att = _present_expected(t, ["course_id"]).groupBy("course_id").agg(F.count("*").alias("attended"))
    return planned.join(att, "course_id", "left").select(
        "course_id",
        "course_title",
        "planned",
        F.coalesce("attended", F.lit(0)).cast("bigint").alias("attended"),
        attendance_percent(F.coalesce("attended", F.lit(0)), "planned").alias("attendance_percent"),
    )


def department_attendance_summary(t) -> DataFrame:
    """dept_id, department, planned, attended, attendance_percent rolled up over specialties."""
    sess = joins.session_courses(t.schedule, t.classes, t.courses)
    per_spec_sessions = sess.groupBy("spec_id").agg(F.count("*").alias("_s"))
    per_spec_students = (
        joins.student_groups(t.students, t.study_groups).groupBy("spec_id").agg(F.count("*").alias("_m"))
    )
    spec = t.specialties.filter(F.col("dept_id").isNotNull()).select("spec_id", "dept_id")
    planned = (
        per_spec_sessions.join(per_spec_students, "spec_id")
        .join(spec, "spec_id")
        .groupBy("dept_id")
        .agg(F.sum(F.col("_s") * F.col("_m")).cast("bigint").alias("planned"))
    )
    att = (
        _present_expected(t, [])
        .join(spec, "spec_id")
        .groupBy("dept_id")
        .agg(F.count("*").alias("attended"))
    )
    rows = planned.join(att, "dept_id", "left").select(
        "dept_id", "planned", F.coalesce("attended", F.lit(0)).cast("bigint").alias("attended")
    )
    rows = nested.department_lookup(rows, t.org_documents, "dept_id")
    return rows.select(
        "dept_id",
        "department",
        "planned",
        "attended",
        attendance_percent("attended", "planned").alias("attendance_percent"),
    )


def _students_with_specialty(t) -> DataFrame:
    """student_id, student_spec of every student; null where the group is missing."""
    sg = joins.student_groups(t.students, t.study_groups).select("student_id", F.col("spec_id").alias("student_spec"))
    return t.students.select("student_id").join(sg, "student_id", "left")


def _sessions_with_specialty(t) -> DataFrame:
    """schedule_id, session_spec of every session; null where its class or course is missing."""
    sess = joins.session_courses(t.schedule, t.classes, t.courses).select(
        "schedule_id", F.col("spec_id").alias("session_spec")
    )
    return t.schedule.select("schedule_id").join(sess, "schedule_id", "left")


def session_audience_gap(t) -> DataFrame:
    """schedule_id, expected, present_expected, present_other for every existing session.

    Present students are counted per (session, specialty of the student)
    before sessions are joined, so a mass lecture brings one row per specialty.
    """
    per_spec_students = (
        joins.student_groups(t.students, t.study_groups)
        .groupBy(F.col("spec_id").alias("session_spec"))
        .agg(F.count("*").alias("expected"))
    )
    present = (
        present_pairs(t.attendances)
        .join(_students_with_specialty(t), "student_id")
        .groupBy("schedule_id", "student_spec")
        .agg(F.count("*").alias("_n"))
    )
    expected_here = F.coalesce(F.col("student_spec") == F.col("session_spec"), F.lit(False))
    return (
        _sessions_with_specialty(t)
        .join(per_spec_students, "session_spec", "left")
        .join(present, "schedule_id", "left")
        .groupBy("schedule_id")
        .agg(
            F.coalesce(F.max("expected"), F.lit(0)).cast("bigint").alias("expected"),
            F.coalesce(F.sum(F.when(expected_here, F.col("_n"))), F.lit(0)).cast("bigint").alias("present_expected"),
            F.coalesce(F.sum(F.when(~expected_here, F.col("_n"))), F.lit(0)).cast("bigint").alias("present_other"),
        )
    )


def off_timetable_attendance(t) -> DataFrame:
    """student_id, off_sessions: present marks of existing students on existing sessions they are not expected at.

    Pairs meet the sessions in one join, which adaptive execution can split
    where a mass lecture holds many of them.
    """
    present = (
        present_pairs(t.attendances)
        .join(_sessions_with_specialty(t), "schedule_id")
        .join(_students_with_specialty(t), "student_id")
    )
    off = ~F.coalesce(F.col("student_spec") == F.col("session_spec"), F.lit(False))
    return present.filter(off).groupBy("student_id").agg(F.count("*").alias("off_sessions"))


def group_namesakes(t) -> DataFrame:
    """name, groups, students for group names held by two or more groups (exact comparison)."""
    g = t.study_groups.filter(F.col("name").isNotNull()).select("group_id", "name")
    shared = g.groupBy("name").agg(F.count("*").alias("groups")).filter(F.col("groups") >= 2)
    members = t.students.groupBy("group_id").agg(F.count("*").alias("_m"))
    students = (
        g.join(shared.select("name"), "name", "left_semi")
        .join(members, "group_id", "left")
        .groupBy("name")
        .agg(F.sum(F.coalesce("_m", F.lit(0))).cast("bigint").alias("students"))
    )
    return shared.join(students, "name").select("name", F.col("groups").cast("bigint"), "students")


def attendance_quality_summary(t, late_days: int = 8) -> DataFrame:
    """One row of counts of the kinds of bad or repeated raw marks.

    total_marks, unknown_student, unknown_session, exact_copies (rows beyond
    the first of fully equal rows), repeated_pairs (marks beyond the first per
    pair), conflicting_pairs (pairs with both true and false), null_presence,
    late_marks (known sessions: recorded at or after start_time + late_days,
    start_time read as midnight UTC).
    """
    a = t.attendances
    # Equal rows are counted once; pairs and students are then counted from those counts.
    # Marks are dealt out by pair before that: counting first where they are read would hold whole files in memory.
    rows = a.repartition(shuffle_tasks(a), *PAIR).groupBy(*a.columns).agg(F.count("*").alias("_n"))
    per_pair = rows.groupBy(*PAIR).agg(
        F.sum("_n").alias("marks"),
        F.sum(F.col("_n") - 1).alias("copies"),
        F.sum(F.when(F.col("presence").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        (F.coalesce(F.bool_or("presence") & ~F.bool_and("presence"), F.lit(False))).cast("int").alias("conflict"),
    )
    per_student = per_pair.groupBy("student_id").agg(
        F.sum("marks").alias("marks"),
        F.sum("copies").alias("copies"),
        F.sum("nulls").alias("nulls"),
        F.sum("conflict").alias("conflicts"),
        F.sum(F.col("marks") - 1).alias("repeats"),
    )
    known = t.students.select("student_id").distinct().withColumn("_known", F.lit(True))
    # Sessions are looked up per (session, recording day), so no raw mark is
    # shuffled by a crowded session.
    day = F.floor(F.unix_micros("recorded_at") / F.lit(86_400_000_000)).cast("bigint")
    per_session_day = a.groupBy("schedule_id", day.alias("_day")).agg(F.count("*").alias("_n")).join(
        t.schedule.select("schedule_id", "start_time", F.lit(True).alias("_kc")), "schedule_id", "left"
    )
    late = F.col("_day") >= F.unix_date(F.col("start_time")).cast("bigint") + late_days
    sessions = per_session_day.agg(
        F.struct(
            F.sum(F.when(F.col("_kc").isNull(), F.col("_n"))).alias("unknown"),
            F.sum(F.when(F.col("_kc").isNotNull() & late, F.col("_n"))).alias("late"),
        ).alias("s")
    ).scalar()

    def total(count: Column, name: str) -> Column:
        return F.coalesce(count, F.lit(0)).cast("bigint").alias(name)

    return (
        per_student.join(known, "student_id", "left")
        .agg(
            total(F.sum("marks"), "total_marks"),
            total(F.sum(F.when(F.col("_known").isNull(), F.col("marks"))), "unknown_student"),
            total(F.sum("copies"), "exact_copies"),
            total(F.sum("repeats"), "repeated_pairs"),
            total(F.sum("conflicts"), "conflicting_pairs"),
            total(F.sum("nulls"), "null_presence"),
        )
        .select(
            "total_marks",
            "unknown_student",
            total(sessions["unknown"], "unknown_session"),
            "exact_copies",
            "repeated_pairs",
            "conflicting_pairs",
            "null_presence",
            total(sessions["late"], "late_marks"),
        )
    )


def org_document_reconcile(t) -> DataFrame:
    """dept_id, status for departments whose table row and document listings disagree.

    status, first applicable: missing (table only), extra (documents only),
    repeated (listed more than once), moved (listed under another institute),
    renamed (the single listing's name differs; null equals null).
    """
    listings = nested.department_listings(t.org_documents).filter(F.col("department_id").isNotNull())
    per_id = listings.groupBy(F.col("department_id").alias("dept_id")).agg(
        F.count("*").alias("_n"),
        F.first("institute_id").alias("_inst"),
        F.first("name").alias("_name"),
    )
    table = t.departments.select(
        "dept_id", F.col("institute_id").alias("_tinst"), F.col("name").alias("_tname"), F.lit(True).alias("_in_table")
    )
    both = table.join(per_id, "dept_id", "full")
    status = (
        F.when(F.col("_n").isNull(), F.lit("missing"))
        .when(F.col("_in_table").isNull(), F.lit("extra"))
        .when(F.col("_n") > 1, F.lit("repeated"))
        .when(~F.col("_inst").eqNullSafe(F.col("_tinst")), F.lit("moved"))
        .when(~F.col("_name").eqNullSafe(F.col("_tname")), F.lit("renamed"))
    )
    return both.select("dept_id", status.alias("status")).filter(F.col("status").isNotNull())


def absence_streaks(t) -> DataFrame:
    """student_id, expected, attended, longest_absence_run, trailing_absence_run.

    For every student with an expected session, the expected sessions are put
    in timetable order (start_time, nulls last, then schedule_id); a session
    is attended when the pair's earliest mark is present. longest_absence_run
    is the longest run of consecutive expected sessions without attendance,
    trailing_absence_run the run at the end of the timetable (0 when the last
    session was attended). A long trailing run marks a student who stopped
    coming, where scattered absences do not.

    Sessions are numbered within their specialty, and the runs are the gaps
    between the numbers a student attended, before the first and after the
    last. Only attended pairs are built, never all pairs of students and
    sessions.
    """
    timetable = joins.session_courses(t.schedule, t.classes, t.courses).select(
        "schedule_id", "start_time", "spec_id"
    )
    order = Window.partitionBy("spec_id").orderBy(F.col("start_time").asc_nulls_last(), "schedule_id")
    numbered = timetable.withColumn("_no", F.row_number().over(order))
    members = joins.student_groups(t.students, t.study_groups)
    attended = aggregates._present_expected(t.attendances, numbered, members, ["_no"])
    previous = F.lag("_no", 1, 0).over(Window.partitionBy("student_id").orderBy("_no"))
    per_student = (
        attended.select("student_id", "_no", (F.col("_no") - previous - 1).alias("_gap"))
        .groupBy("student_id")
        .agg(F.count("*").alias("attended"), F.max("_gap").alias("_gap"), F.max("_no").alias("_last"))
    )
    totals = members.join(timetable.groupBy("spec_id").agg(F.count("*").alias("expected")), "spec_id")
    trailing = F.col("expected") - F.coalesce("_last", F.lit(0))
    return totals.join(per_student, "student_id", "left").select(
        "student_id",
        F.col("expected").cast("bigint"),
        F.coalesce("attended", F.lit(0)).cast("bigint").alias("attended"),
        F.greatest(F.coalesce("_gap", F.lit(0)), trailing).cast("bigint").alias("longest_absence_run"),
        trailing.cast("bigint").alias("trailing_absence_run"),
    )


def mark_latency_by_department(t) -> DataFrame:
    """dept_id, department, marks, q25_days, median_days, q75_days, max_days.

    Latency of a raw mark: days from its session's start_time to the UTC date
    of recorded_at (repeated marks count each time; marks before the session
    are negative). Over marks of existing sessions with a date, whose course's
    specialty names a department. Quartiles are exact, interpolated between
    neighbouring values; department is named from the organisation documents,
    "" when they lack it. This says how long a stream must accept late marks.

    Marks are first counted per (session, recording date): the counting is
    partial per task, so a session holding a large share of all marks becomes
    a few hundred rows before any shuffle. The quartiles then run over
    (latency, count) pairs with ``percentile``'s frequency argument, whose
    state is one entry per distinct latency.
    """
    per_day = t.attendances.groupBy("schedule_id", F.to_date("recorded_at").alias("_rec")).agg(
        F.count("*").alias("_n")
    )
    sessions = (
        joins.session_courses(t.schedule, t.classes, t.courses)
        .filter(F.col("start_time").isNotNull())
        .join(t.specialties.filter(F.col("dept_id").isNotNull()).select("spec_id", "dept_id"), "spec_id")
        .select("schedule_id", "start_time", "dept_id")
    )
    per_dept_day = (
        per_day.join(sessions, "schedule_id")
        .groupBy("dept_id", F.datediff("_rec", "start_time").alias("days"))
        .agg(F.sum("_n").alias("_n"))
    )
    q = per_dept_day.groupBy("dept_id").agg(
        F.sum("_n").cast("bigint").alias("marks"),
        F.percentile("days", [0.25, 0.5, 0.75], F.col("_n")).alias("_q"),
        F.max("days").alias("max_days"),
    )
    rows = nested.department_lookup(q, t.org_documents, "dept_id")
    return rows.select(
        "dept_id",
        "department",
        "marks",
        F.col("_q")[0].alias("q25_days"),
        F.col("_q")[1].alias("median_days"),
        F.col("_q")[2].alias("q75_days"),
        F.col("max_days").cast("int").alias("max_days"),
    )


def weekly_attendance_trend(t) -> DataFrame:
    """spec_id, week_start, planned, attended, attendance_percent per specialty and week.

    week_start is the Monday of the session's start_time (sessions without a
    date are left out). planned = sessions of the specialty's courses that
    week times the specialty's students; attended = those expected pairs
    whose earliest mark is present. Only weeks with planned > 0 appear.
    Like the other rates, the planned side is a product of two counts; only
    attended pairs are ever materialised.
    """
    week = F.date_trunc("week", F.col("start_time")).cast("date")
    sess = (
        joins.session_courses(t.schedule, t.classes, t.courses)
        .filter(F.col("start_time").isNotNull())
        .select("schedule_id", "spec_id", week.alias("week_start"))
    )
    per_week = sess.groupBy("spec_id", "week_start").agg(F.count("*").alias("_s"))
    sg = joins.student_groups(t.students, t.study_groups)
    per_spec = sg.groupBy("spec_id").agg(F.count("*").alias("_m"))
    planned = per_week.join(per_spec, "spec_id").select(
        "spec_id", "week_start", (F.col("_s") * F.col("_m")).cast("bigint").alias("planned")
    )
    att = (
        aggregates._present_expected(t.attendances, sess, sg, ["week_start"])
        .groupBy("spec_id", "week_start")
        .agg(F.count("*").alias("attended"))
    )
    return planned.join(att, ["spec_id", "week_start"], "left").select(
        "spec_id",
        "week_start",
        "planned",
        F.coalesce("attended", F.lit(0)).cast("bigint").alias("attended"),
        attendance_percent(F.coalesce("attended", F.lit(0)), "planned").alias("attendance_percent"),
    )


def classes_without_materials(t) -> DataFrame:
    """class_id, course_id, course_title, title, type, date of classes no material points to.

    Such classes can never be selected by a term search, so they drop out of
    the low-attendance reports. One anti-join on class_id; a class of a
    missing course keeps a null course_title.
    """
    bare = t.classes.join(
        t.materials.filter(F.col("class_id").isNotNull()).select("class_id"), "class_id", "left_anti"
    )
    return bare.join(
        t.courses.select("course_id", F.col("title").alias("course_title")), "course_id", "left"
    ).select("class_id", "course_id", "course_title", "title", "type", "date")


def timetable_clashes(t) -> DataFrame:
    """group_id, date, sessions, slots of the days on which a group has more sessions than the day can hold.

    Sessions are counted per specialty and day, which all its groups share. A
    day listed several times holds the largest number given; days that are not
    listed, or only with null slots, have no clashes.
    """
    days = t.teaching_days.groupBy("date").agg(F.max("slots").alias("slots"))
    sessions = joins.session_courses(t.schedule, t.classes, t.courses)
    daily = sessions.groupBy("spec_id", F.col("start_time").alias("date")).agg(F.count("*").alias("sessions"))
    clashes = daily.join(days, "date").where("sessions > slots")
    return clashes.join(t.study_groups.select("group_id", "spec_id"), "spec_id").select("group_id", "date", "sessions", "slots")


def ignored_corrections(t) -> DataFrame:
    """student_id, schedule_id, presence_kept, presence_last, corrected_at of pairs whose last mark differs from the kept first.

    Both marks come from one pass over the raw marks. The last one is the
    latest that says whether the student was there; a first mark without
    presence differs from it either way.
    """
    last = F.when(F.col("presence").isNotNull(), F.unix_micros("recorded_at") * 2 + F.col("presence").cast("int"))
    pairs = t.attendances.select(*PAIR, mark_order().alias("first"), last.alias("last")).groupBy(*PAIR).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    told = pairs.select(
        *PAIR,
        presence_of(F.col("first")).alias("presence_kept"),
        (F.pmod("last", F.lit(2)) == 1).alias("presence_last"),
        F.timestamp_micros(F.shiftright("last", 1)).alias("corrected_at"),
    )
    changed = told.where(F.col("presence_last").isNotNull() & ~F.col("presence_last").eqNullSafe(F.col("presence_kept")))
    return known_marks(changed, t.students, t.schedule)


def topic_attendance(t) -> DataFrame:
    """token, sessions, planned, attended, attendance_percent over the sessions whose class has a material with the token.

    Sessions are summed up per class first, so a word meets one row for each
    class that has it, and the sums per word start in the tasks that hold
    these rows. No students or sessions are paired with words.
    """
    members = joins.student_groups(t.students, t.study_groups).groupBy("spec_id").agg(F.count("*").alias("members"))
    held = joins.session_courses(t.schedule, t.classes, t.courses).groupBy("class_id", "spec_id").agg(F.count("*").alias("sessions"))
    came = _present_expected(t, ["class_id"]).groupBy("class_id").agg(F.count("*").alias("attended"))
    classes = held.join(members, "spec_id").join(came, "class_id", "left").select(
        "class_id", "sessions", (F.col("sessions") * F.col("members")).alias("planned"), F.coalesce("attended", F.lit(0)).alias("attended")
    )
    index = getattr(t, "text_index", None)
    postings = index[0] if index else search.text_index(t.materials)
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("sessions", "planned", "attended")]
    words = postings.select("token", "class_id").distinct().join(classes, "class_id").groupBy("token").agg(*sums)
    return words.withColumn("attendance_percent", F.lit(100.0) * F.col("attended") / F.col("planned"))


def course_search_terms(t, k: int = 10) -> DataFrame:
    """course_id, token, found, hits, score of the ``k`` words that find each course's materials best.

    The score weighs how many of the course's materials a search for the word
    finds (``found``) against all that it finds (``hits``): twice the first
    over the sum of the second and the number of the course's materials. These
    are counted without their words, which only the other two need.
    """
    index = getattr(t, "text_index", None)
    postings = index[0] if index else search.text_index(t.materials)
    hits = postings.groupBy("token").agg(F.count_distinct("material_id").alias("hits"))
    owners = t.classes.select("class_id", "course_id").join(t.courses.select("course_id"), "course_id")
    materials = postings.select("material_id", "class_id").distinct().join(owners, "class_id").select("course_id", "material_id").distinct()
    sizes = materials.groupBy("course_id").agg(F.count("*").alias("materials"))
    # Postings hardly repeat: grouping them before they are dealt out would only take memory beside the join.
    own = postings.join(owners, "class_id").select("course_id", "token", "material_id").repartition("course_id", "token", "material_id")
    found = own.groupBy("course_id", "token").agg(F.count_distinct("material_id").alias("found"))
    scored = found.join(hits, "token").join(sizes, "course_id").withColumn("score", 2 * F.col("found") / (F.col("hits") + F.col("materials")))
    best = Window.partitionBy("course_id").orderBy(F.desc("score"), F.desc("found"), "token")
    return scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).select("course_id", "token", "found", "hits", "score")
