"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from budgetlens.plans.catalog import JOBS
from budgetlens.plans.reference_sql import reference_sql
from tests.compare import assert_same
from tests.conftest import data_root

CASES = [(name, sf) for name in sorted(set(reference_sql()) & set(JOBS)) for sf in ("sf0.01", "odd")]


@pytest.mark.parametrize("name,folder", CASES)
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(JOBS[name](spark, data_dir), reference_sql()[name], data_dir)
