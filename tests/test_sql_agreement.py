"""Every job against its SQL statement, evaluated by DuckDB over the same stored tables."""

import pytest

from rollcall import jobs
from rollcall.sqlcheck import statements
from tests.compare import diff, duckdb_over

STATEMENTS = statements()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    expected = duckdb_over(root).execute(STATEMENTS[name]).fetchall()
    got = getattr(jobs, name)(spark, root).collect()
    assert diff(got, expected) == ""
