"""Every job runs on the small table set full of nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from newsindex.__main__ import _jobs
from tests.conftest import data_dir

JOBS = _jobs()


def test_jobs_are_discovered():
    assert len(JOBS) >= 80


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_rows(spark, name):
    df = JOBS[name](spark, data_dir("odd"))
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
