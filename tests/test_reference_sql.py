"""Every job with reference SQL returns what that SQL returns, on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from panelwright.plans import jobs
from panelwright.plans.oracle import oracle_queries
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

ORACLE = oracle_queries()
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in FOLDERS if os.path.isdir(os.path.join(data_root, f))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE))
def test_job_matches_reference_sql(spark, data_root, connections, folder, name):
    if folder not in connections:
        pytest.skip(f"no {folder} tables")
    got = getattr(jobs, name)(spark, os.path.join(data_root, folder))
    cols, want = rows_of_duck(connections[folder], ORACLE[name])
    assert got.columns == cols
    problem = diff(rows_of_spark(got), want, tol=1e-6)
    assert problem is None, f"{name} on {folder}: {problem}"
