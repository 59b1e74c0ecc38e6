"""Jobs against their plain-SQL statements over the small copy of the tables with nulls and repeats."""

from __future__ import annotations

import pytest

from bidscope.plans import ingest
from bidscope.plans import reports as P
from conftest import assert_same
from test_oracles import CASES
from test_reports import REPORTS


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, job, sql):
    assert_same(job(spark, odd_dir), odd_duck, sql)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, name):
    assert_same(getattr(P, name)(spark, odd_dir), odd_duck, getattr(P, name.upper() + "_SQL"))


def test_log_scan_matches_sql_on_odd_rows(spark, odd_dir, odd_duck):
    assert_same(ingest.log_scan(spark, odd_dir), odd_duck, ingest.LOG_SCAN_SQL)
