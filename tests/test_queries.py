"""Tests for catalog queries that have reference SQL, compared with DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daybook.queries.catalog import all_queries, sql_of
from tests.helpers import assert_matches_sql, get_physical_plan


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("query", list(filter(sql_of, all_queries().values())))
def test_query_matches_reference_sql(spark, data_root, hostile_dir, empty_dir, query):
    def check_query(data_dir):
        actual_df = query(spark, str(data_dir))
        plan = get_physical_plan(actual_df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert_matches_sql(actual_df, sql_of(query), data_dir)

    # Planning and scheduling dominate on tables this small, so check the three datasets concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_query, [data_root / "sf0.001", hostile_dir, empty_dir]))
