"""Every job that has expected-result SQL returns exactly what the SQL returns at sf0.01."""

from __future__ import annotations

import pytest

from loglens.catalog import JOBS, all_expected_sql
from tests.compare import assert_same

EXPECTED = all_expected_sql()


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_matches_expected_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, EXPECTED[name])
