"""Every job with a reference statement returns exactly its rows, on the
regular tables and on the small tables with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from matchmart import jobs
from matchmart.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_over

NAMES = available()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root
    import os
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, folder, name):
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, duckdb_over(folder), reference_sql(name))
