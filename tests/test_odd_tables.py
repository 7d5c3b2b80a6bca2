"""Every job runs on the odd tables (nulls, repeated rows and keys) and agrees with its SQL."""

from __future__ import annotations

import os

import pytest

from loglens.catalog import JOBS, all_expected_sql
from tests.compare import assert_same
from tests.conftest import data_root

EXPECTED = all_expected_sql()


@pytest.fixture(scope="module")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_odd_tables(spark, odd, name):
    df = JOBS[name](spark, odd)
    if name in EXPECTED:
        assert_same(df, odd, EXPECTED[name])
    else:
        df.count()
