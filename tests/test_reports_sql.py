"""Each query with a plain-SQL statement matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from registrar import jobs
from registrar.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, scale, name):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    cursor = duck(folder).execute(reference_sql(name))
    expected = cursor.fetchall()
    assert_same_rows(spark_rows(df), expected, f"{name} {scale}")
    assert df.columns == [d[0] for d in cursor.description]
