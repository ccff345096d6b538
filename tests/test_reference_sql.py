"""Every job with reference SQL gives the same rows as that SQL in DuckDB.

Each job runs on the small data folder and on the odd one, which holds
nulls, repeated deliveries, repeated keys and one very heavy customer.
"""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import jobs, loads
from ledgerlens.plans.reference import reference_sql
from tests.compare import assert_same
from tests.conftest import data_root

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    source = os.path.join(data_root(), folder)
    job = getattr(jobs, name, None) or getattr(loads, name)
    assert_same(job(spark, source), source, sql)
