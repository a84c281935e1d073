"""Reports read the tables as they are at each call, also when files were replaced in the same session."""

import shutil

import pytest

from rollcall import jobs
from rollcall.schemas import TABLES
from tests.compare import diff

REPORTS = ["low_attendance_report", "course_audience_actual", "text_search_top_n", "attendance_sessions", "group_hours_report"]


def copy(source, target):
    """The contents only: the source may be read-only, and is copied over an earlier copy."""
    target.mkdir(exist_ok=True)
    for table in TABLES:
        shutil.copyfile(f"{source}/{table}.parquet", target / f"{table}.parquet")


@pytest.mark.parametrize("name", REPORTS)
def test_replaced_tables_change_the_answer(spark, data_dir, tmp_path, name):
    job, folder = getattr(jobs, name), tmp_path / "tables"
    copy(f"{data_dir}/sf0.001", folder)
    job(spark, str(folder)).collect()
    copy(f"{data_dir}/sf0.01", folder)
    assert diff(job(spark, str(folder)).collect(), job(spark, f"{data_dir}/sf0.01").collect()) == ""
