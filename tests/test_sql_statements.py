"""Every job with a SQL statement beside its code returns the same rows as the statement.

The statements run in DuckDB over the same tables; rows compare as
multisets, floating-point values within a relative 1e-9.
"""

from __future__ import annotations

import pytest

from newsindex.plans import articles, coverage, events, files, intake, mentions, network, panel, patterns, quality, vintages
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck

MODULES = (events, mentions, articles, files, quality, panel, network, intake, coverage, patterns, vintages)


def _cases():
    for module in MODULES:
        for name in sorted(vars(module)):
            if name.endswith("_SQL") and hasattr(module, name[:-4].lower()):
                yield pytest.param(module, name[:-4].lower(), getattr(module, name),
                                   id=name[:-4].lower())


CASES = list(_cases())


def test_every_module_has_cases():
    assert len(CASES) >= 60


@pytest.mark.parametrize("module,job,sql", CASES)
def test_job_matches_sql(spark, module, job, sql):
    root = data_dir("sf0.01")
    got = getattr(module, job)(spark, root).toPandas()
    want = duck(root).execute(sql).df()
    assert_same_rows(got, want)


@pytest.mark.parametrize("module,job,sql", CASES)
def test_job_matches_sql_on_odd_rows(spark, module, job, sql):
    """The small table set with nulls, repeated rows and repeated keys."""
    root = data_dir("odd")
    got = getattr(module, job)(spark, root).toPandas()
    want = duck(root).execute(sql).df()
    assert_same_rows(got, want)
