"""Every query with reference SQL returns the same rows as DuckDB running that SQL on the same tables."""

from __future__ import annotations

import pytest

from fundspark.plans import queries
from fundspark.plans.oracle import reference_sql
from tests.compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_dir

    path = data_dir(folder)
    result = getattr(queries, name)(spark, path)
    assert_same(result, path, SQL[name])
