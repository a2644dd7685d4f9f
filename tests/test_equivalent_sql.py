"""Check every query that has a SQL equivalent against DuckDB."""

import pytest

from ranklake.queries import get_all_queries, list_queries_with_sql
from tests.support import assert_same_rows, run_reference_sql


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_query_matches_reference_sql(spark, data_dir, name):
    expected_columns, expected_rows = run_reference_sql(data_dir, name)

    result_df = get_all_queries()[name](spark, data_dir)

    assert expected_rows
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)
