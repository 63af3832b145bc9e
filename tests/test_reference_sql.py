"""Every query with reference SQL returns exactly what the SQL returns over the same raw tables."""

from __future__ import annotations

import pytest

from solarledger import jobs
from solarledger.sql import reference_sql
from tests.compare import diff
from tests.conftest import sf_dir

SQL = reference_sql()


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, dataset):
    base = sf_dir(dataset)
    result = getattr(jobs, name)(spark, base)
    problem = diff(result, SQL[name], base)
    assert problem is None, problem
