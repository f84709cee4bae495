"""Every query with reference SQL returns the same rows as DuckDB running it."""

import pytest

from barlake.plans import lake_queries
from barlake.plans.reference_sql import names, reference_sql
from tests.frames import duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, tables, name):
    root = request.getfixturevalue(tables)
    query = getattr(lake_queries, name)
    s_cols, s_rows = spark_rows(query(spark, root))
    d_cols, d_rows = duck_rows(duck(root), reference_sql(name))
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    assert s_rows == d_rows
